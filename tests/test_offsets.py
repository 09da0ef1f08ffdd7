"""Lines that arrive in any order, and the ranges of offsets a stream has seen. All records are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import scratch
from groundsweep.operators import history, triage
from groundsweep.operators.flatten import flatten_readings
from groundsweep.sources import transport
from groundsweep.sources.tables import read_table
from groundsweep.streaming import offsets
from groundsweep.streaming.triage import TriageJob


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ranges_merge_and_find_what_is_new(spark):
    seen = [5, 6, 7, 9, 4095, 4096, 4097, 100_000, *range(8190, 8194)]
    rows = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in seen * 2], "topic string, partition int, offset long")
    ranges = offsets.ranges_of(rows)
    expected = {(5, 7), (9, 9), (4095, 4097), (8190, 8193), (100_000, 100_000)}
    assert {tuple(r) for r in ranges.where("partition = 1").select("first", "last").collect()} == expected
    asked = spark.createDataFrame([("t", 0, o) for o in (4, 5, 8, 9, 4096, 8194, 99_999)] + [("u", 0, 5)], rows.schema)
    assert {tuple(r) for r in offsets.outside(asked, ranges).collect()} == {
        ("t", 0, 4), ("t", 0, 8), ("t", 0, 8194), ("t", 0, 99_999), ("u", 0, 5)}
    more = spark.createDataFrame([("t", 0, 8, 8), ("t", 0, 6, 9)], offsets.RANGES)
    joined = offsets.merged(ranges.where("partition = 0 AND last < 10").unionByName(more))
    assert [tuple(r) for r in joined.select("first", "last").collect()] == [(5, 9)]


@pytest.mark.parametrize("cut", ["offset % 2", "floor(-offset / 5000)", "hash(offset) % 3"])
def test_lines_in_any_order_give_the_batch_result(spark, small_tables, cut):
    folder = scratch()
    records = read_table(spark, small_tables, "sensor_lines")
    job = TriageJob(spark, f"{folder}/checkpoint", f"{folder}/out", "lines", console=False, block_lines=100)
    parts = records.withColumn("cut", F.expr(cut))
    for number, row in enumerate(parts.select("cut").distinct().orderBy("cut").collect()):
        some = parts.where(F.col("cut") == row.cut).drop("cut")
        job.process_batch(some, number)
    job.process_batch(some, number)  # delivered again
    expected = history.history_rows(triage.detections(flatten_readings(transport.parse_line_runs(records))))
    assert bag(job.history()) == bag(expected) and expected.count() > 0
    rejects = job.quarantined(ended=True).drop("stream_id", "batch_id")
    assert bag(rejects) == bag(transport.quarantine_line_runs(records))


def test_history_is_empty_before_the_first_detection(spark):
    folder = scratch()
    job = TriageJob(spark, f"{folder}/checkpoint", f"{folder}/out", "record", console=False)
    message = spark.createDataFrame([("t", 0, 1, None, bytearray(b"[]"), None)],
                                    "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    job.process_batch(message, 0)
    assert job.history().count() == 0
