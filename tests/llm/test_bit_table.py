"""The table of bits lets every given key pass and few others."""

from __future__ import annotations

import numpy as np
import pytest

from groundsweep.llm.bit_table import BitTable


@pytest.mark.parametrize("n", [0, 1, 5_000])
def test_given_keys_pass_and_few_others(spark, n):
    keys = np.random.default_rng(n).integers(0, 2**64, 10_000, dtype=np.uint64)
    given = spark.createDataFrame([(int(k),) for k in keys[:n].view(np.int64)], "key long")
    table = BitTable(given)
    assert table.may_hold(keys[:n]).all() and table.may_hold(keys[n:]).mean() < 0.05
