"""Console reports per arrival batch: the same result for any cut and order of the input. Messages are made up."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import scratch
from groundsweep.operators import summaries
from groundsweep.operators.flatten import flatten_readings
from groundsweep.plans import streams
from groundsweep.schema import TRANSPORT_SCHEMA
from groundsweep.sources import schema_inference, transport
from groundsweep.sources.tables import read_table
from groundsweep.streaming.console import ConsoleReport


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_reports_do_not_depend_on_cut_or_order(spark, small_tables):
    records = read_table(spark, small_tables, "sensor_messages")
    whole = streams.batch_console_report(spark, small_tables).collect()
    cut = ConsoleReport(scratch(), console=False)
    parts = records.withColumn("cut", F.expr("hash(offset) % 2"))
    for number, part in enumerate([parts.where("cut >= 0"), parts.where("cut < 0 OR offset % 5 = 0")]):
        cut.process_batch(part.drop("cut"), number)
    cut.process_batch(part.drop("cut"), number)  # delivered again
    assert bag(cut.reports(spark)) == Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in whole)

    # Independent figures: totals by record-wise parsing, the schema of single batches by the plain job.
    timed = transport.distinct_records(records).withColumn("batch_id", F.floor(F.unix_micros("timestamp") / 10_000_000))
    flat = flatten_readings(transport.parse_readings(records), *transport.RECORD_KEY).join(timed.select(*transport.RECORD_KEY, "batch_id"), transport.RECORD_KEY)
    added = {r.batch_id: r for r in summaries.totals_by(flat, "batch_id").collect()}
    whole.sort(key=lambda r: r.batch_id)
    for column in ("total_messages", "high_alarms", "false_alarms"):
        so_far = 0
        for row in whole:
            so_far += added[row.batch_id][column] if row.batch_id in added else 0
            assert row[column] == so_far
    assert whole[-1].stored_detections == flat.where("confidence > 2").count()
    for row in whole[::40]:
        plain = schema_inference.infer_schema(timed.where(F.col("batch_id") == row.batch_id).drop("batch_id")).collect()
        assert row.schema == sorted(f"{r.path} {r.data_type}" for r in plain)


def test_an_object_without_fields_still_makes_a_report(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    texts = ["{}", "[1, 2]", json.dumps([{"a": {"b": 1}, "c": None}, {"a": {"b": 2.0}}]), json.dumps({"a": "text", "guid": "p"})]
    rows = [("t", 0, k, None, bytearray(t.encode()), start + timedelta(seconds=10 * k)) for k, t in enumerate(texts)]
    report = ConsoleReport(scratch(), console=True)
    report.process_batch(spark.createDataFrame(rows, TRANSPORT_SCHEMA), 0)
    got = {r.batch_id % 1000: r for r in report.reports(spark).collect()}
    first = int(start.timestamp()) // 10 % 1000
    assert {k - first: r.schema for k, r in got.items()} == {
        0: [], 2: ["a.b double", "c string"], 3: ["a string", "guid string"]}
    assert [got[first + k].total_messages for k in (0, 2, 3)] == [1, 3, 4]


@pytest.mark.parametrize("texts,expected", [
    (['{"a": {"b": 1}}', '{"a": 5}'], {"a": "string"}),
    (['{"a": {"b": {"c": 1}}}', '{"a": {"b": "x"}}', '{"a": null}'], {"a.b": "string"}),
    (['{"a": [1]}', '{"a": null, "B": true, "b": 1e3}'], {"a": "string", "B": "string", "b": "double"}),
])
def test_types_are_merged_per_path(spark, texts, expected):
    rows = [("t", 0, k, None, bytearray(t.encode()), None) for k, t in enumerate(texts)]
    found = schema_inference.infer_schema(spark.createDataFrame(rows, TRANSPORT_SCHEMA)).collect()
    assert {r.path: r.data_type for r in found} == expected
