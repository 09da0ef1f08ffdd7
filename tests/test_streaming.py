"""The streaming triage job over several micro-batches equals the batch pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import scratch
from groundsweep.operators import history, triage
from groundsweep.operators.flatten import flatten_readings
from groundsweep.plans import streams as plans
from groundsweep.sources import transport
from groundsweep.sources.tables import read_table
from groundsweep.streaming.sources import readings_stream, transport_stream
from groundsweep.streaming.triage import TriageJob


def _stage(frame, folder, parts, order):
    """Write ``frame`` as ``parts`` files in ``order``, so a stream reads them as separate batches."""
    staged = frame.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)) - 1)
    for p in range(parts):
        staged.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/in/{p:03d}")
    return f"{folder}/in/*"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_line_stream_across_batches_equals_batch(spark, small_tables):
    folder = scratch()
    records = read_table(spark, small_tables, "sensor_lines")
    source = _stage(records, folder, 4, ["partition", "offset"])
    job = TriageJob(spark, f"{folder}/ck", f"{folder}/out", "lines", console=False, block_lines=100)
    q = job.start(transport_stream(spark, source, max_files_per_trigger=1), available_now=True)
    q.awaitTermination()
    expected = history.history_rows(triage.detections(flatten_readings(transport.parse_line_runs(records))))
    assert _bag(job.history()) == _bag(expected)
    batches = spark.read.parquet(f"{folder}/out/batch_counts").select("batch_id").distinct().count()
    assert batches == 4


def test_record_stream_replay_changes_nothing(spark, small_tables):
    folder = scratch()
    records = read_table(spark, small_tables, "sensor_messages")
    source = _stage(records, folder, 3, ["partition", "offset"])
    job = TriageJob(spark, f"{folder}/ck", f"{folder}/out", "record", console=False)
    job.start(transport_stream(spark, source, max_files_per_trigger=1), available_now=True).awaitTermination()
    before = _bag(job.history())
    totals = job.totals().first()
    job.process_batch(spark.read.parquet(f"{folder}/in/002"), 2)  # the last batch, delivered again
    assert _bag(job.history()) == before
    assert job.totals().first() == totals
    expected = history.history_rows(triage.detections(flatten_readings(transport.parse_readings(records))))
    assert before == _bag(expected)
    quarantined = job.quarantined().drop("stream_id", "batch_id")
    assert _bag(quarantined) == _bag(transport.quarantine(records))


def test_readings_stream_totals(spark, small_tables):
    folder = scratch()
    readings = read_table(spark, small_tables, "readings")
    source = _stage(readings, folder, 2, ["received_at"])
    job = TriageJob(spark, f"{folder}/ck", f"{folder}/out", "readings", console=True)
    job.start(readings_stream(spark, source, max_files_per_trigger=1), available_now=True).awaitTermination()
    t = job.totals().first()
    assert t.total_messages == readings.count()
    flat = flatten_readings(readings)
    assert t.false_alarms == flat.where("confidence <= 2").count()
    assert job.history().count() == flat.where("confidence > 2").count()


@pytest.fixture(scope="module")
def foldered_tables(spark, small_tables):
    """The landed tables, each as a folder of two files."""
    folder = scratch()
    for name in ("readings", "sensor_messages", "sensor_lines"):
        read_table(spark, small_tables, name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "batch_console_report",
    "detection_report_stream",
    "false_alarm_report_stream",
    "running_totals",
    "marker_stream",
    "running_totals_by_sensor",
    "stream_source",
    "triage_line_stream",
    "triage_readings_stream",
    "triage_record_stream",
])
def test_tables_stored_as_folders_stream_like_single_files(spark, small_tables, foldered_tables, job):
    run = getattr(plans, job)
    expected = run(spark, small_tables)
    assert not expected.isEmpty()
    assert _bag(run(spark, foldered_tables).select(F.to_json(F.struct("*")))) == _bag(expected.select(F.to_json(F.struct("*"))))
