"""Records in any order, text around documents, inferred number types and replayed feeds. All messages are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import scratch
from groundsweep.functions.rules import bandwidth_ok
from groundsweep.plans.common import flat_readings
from groundsweep.operators import summaries
from groundsweep.schema import TRANSPORT_SCHEMA
from groundsweep.sources import replay, schema_inference, transport
from groundsweep.sources.tables import READINGS, read_table
from groundsweep.streaming.triage import TriageJob


def records(spark, texts, offsets=None):
    rows = [("t", 0, o, None, bytearray(x.encode()), None) for o, x in zip(offsets or range(len(texts)), texts)]
    return spark.createDataFrame(rows, TRANSPORT_SCHEMA)


def reading(k: int) -> str:
    data = {"confidence": 5, "nitrogenLevel": "high", "depth": 1.5, "height": 15.0, "latitude": float(k), "longitude": 1.0, "metal": 1}
    return json.dumps({"guid": f"p{k}", "payload": {"data": data}})


def test_records_below_earlier_offsets_are_kept(spark):
    folder = scratch()
    job = TriageJob(spark, f"{folder}/checkpoint", f"{folder}/out", "record", console=False)
    job.process_batch(records(spark, [reading(k) for k in (1, 3, 5)], [1, 3, 5]), 0)
    job.process_batch(records(spark, [reading(k) for k in (0, 2, 3, 4)], [0, 2, 3, 4]), 1)
    job.process_batch(records(spark, [reading(k) for k in (0, 2, 3, 4)], [0, 2, 3, 4]), 1)
    assert sorted(r.latitude for r in job.history().collect()) == [0, 1, 2, 3, 4, 5]


def test_an_emptied_checkpoint_gets_a_new_stream_id(spark):
    folder = scratch()
    first = TriageJob(spark, f"{folder}/a", f"{folder}/out", "record", console=False).stream_id
    assert TriageJob(spark, f"{folder}/a", f"{folder}/out", "record", console=False).stream_id == first
    assert TriageJob(spark, f"{folder}/b", f"{folder}/out", "record", console=False).stream_id != first


@pytest.mark.parametrize("text", ['{"guid":"x"}]', '[[{"guid":"y"}]]]', '{"guid":"z"}],[junk', '{"guid":"a"} {"guid":"b"}', "1,2"])
def test_text_around_a_document_is_malformed(spark, text):
    readings, rejects = transport.parse_records(records(spark, [text]))
    assert readings.count() == 0 and [r.reason for r in rejects.collect()] == ["malformed"]


def test_whole_valued_fractions_are_doubles(spark):
    texts = ['{"a": 15.0, "b": 3, "c": {"d": 1}}', '{"a": 7, "b": 4, "c": {"d": 2.5}, "e": null}']
    found = {r.path: r.data_type for r in schema_inference.infer_schema(records(spark, texts)).collect()}
    assert found == {"a": "double", "b": "bigint", "c.d": "double", "e": "string"}


def test_a_replayed_feed_gives_the_totals_of_its_readings(spark, small_tables):
    folder = scratch()
    replay.write_replay_feed(replay.encode_readings(read_table(spark, small_tables, READINGS)), f"{folder}/feed")
    feed = spark.read.schema(TRANSPORT_SCHEMA).parquet(f"{folder}/feed")
    job = TriageJob(spark, f"{folder}/checkpoint", f"{folder}/out", "record", console=False)
    job.process_batch(feed, 0)
    assert job.totals().first().total_messages == summaries.observation_count(flat_readings(spark, small_tables)).first()[0]


def test_feeds_of_one_topic_follow_each_other(spark, small_tables):
    folder = scratch()
    messages = replay.encode_readings(read_table(spark, small_tables, READINGS))
    job = TriageJob(spark, f"{folder}/checkpoint", f"{folder}/out", "record", console=False)
    replay.write_replay_feed(messages, f"{folder}/feed/first")
    first = spark.read.schema(TRANSPORT_SCHEMA).parquet(f"{folder}/feed/first")
    job.process_batch(first, 0)
    once = job.totals().first().total_messages
    replay.write_replay_feed(messages, f"{folder}/feed/second", earlier=first)
    job.process_batch(spark.read.schema(TRANSPORT_SCHEMA).parquet(f"{folder}/feed/second"), 1)
    assert job.totals().first().total_messages == 2 * once > 0


def test_a_line_feed_is_no_part_of_a_bandwidth(spark):
    rows = spark.createDataFrame([("1000",), ("1000\n",)], "b string")
    assert [r[0] for r in rows.select(bandwidth_ok("b", F.lit(1000))).collect()] == [True, False]
