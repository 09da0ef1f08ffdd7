"""Two-level running sums against a plain running total, across many small blocks."""

from __future__ import annotations

import random

import pytest

from groundsweep.operators.summaries import running_sums


@pytest.mark.parametrize("block", [1, 2, 5, 1000])
def test_running_sums_cross_block_boundaries(spark, block):
    rng = random.Random(block)
    keys = sorted(rng.sample(range(0, 200), 60))  # gaps between batch ids, as idle batches leave
    rows = [(k, rng.randint(0, 9), rng.randint(0, 3)) for k in keys]
    df = spark.createDataFrame(rows, "batch_id bigint, a bigint, b bigint")
    got = [tuple(r) for r in running_sums(df, "batch_id", ["a", "b"], block=block).orderBy("batch_id").collect()]
    expected, ta, tb = [], 0, 0
    for k, a, b in rows:
        ta, tb = ta + a, tb + b
        expected.append((k, ta, tb))
    assert got == expected
