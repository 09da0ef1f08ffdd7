"""History table: replay-safe appends, untouched neighbours, compaction and markers."""

from __future__ import annotations

import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from conftest import scratch
from groundsweep.operators import history, markers
from groundsweep.schema import HISTORY_SCHEMA

DETECTIONS = "latitude double, longitude double, height double, length double, " \
             "type_of_material string, depth string, alarm_status string, mine_status string"


def _detections(spark, rows):
    return spark.createDataFrame(rows, DETECTIONS)


def _table(spark, folder):
    return history.create_history(spark, f"triage.h_{uuid.uuid4().hex[:10]}", folder)


def test_append_replaces_only_its_partition(spark):
    folder = scratch() + "/history"
    table = _table(spark, folder)
    a = _detections(spark, [(13.83, 109.05, 1.0, 2.0, "Metal", "Buried", "High Alarm", "ALERT:Start Detonation")])
    b = _detections(spark, [(13.84, 109.06, 3.0, 4.0, None, None, "Low Alarm", "More data needed")] * 2)
    history.append_history(a, table, "s1", 0)
    history.append_history(b, table, "s1", 1)
    history.append_history(b, table, "s1", 1)  # delivered again
    rows = history.scan_history(spark, table).collect()
    assert len(rows) == 3
    assert Counter(r.alarm for r in rows) == Counter({"High Alarm": 1, "Low Alarm": 2})
    # an empty redelivery of batch 0 empties that partition only
    history.append_history(a.limit(0), table, "s1", 0)
    assert Counter(r.alarm for r in history.scan_history(spark, table).collect()) == Counter({"Low Alarm": 2})


def test_positions_are_stored_as_float(spark):
    folder = scratch() + "/history"
    table = _table(spark, folder)
    history.append_history(_detections(spark, [(13.8375401, 109.0156712, 1.0, 2.0, None, None, "x", "y")]),
                           table, "s", 7)
    stored = spark.table(table)
    assert dict(stored.dtypes)["latitude"] == "float"
    popup = markers.map_markers(stored).first().popup
    assert popup == "y\nlat:13.83754\nlong:109.01567"


def test_batch_append_matches_per_batch_appends(spark):
    rows = [(13.8 + i / 1000, 109.0, 1.0, 1.0, None, "Buried", "Low Alarm", "More data needed", i % 3)
            for i in range(12)]
    df = spark.createDataFrame(rows, DETECTIONS + ", batch_id bigint")
    one = _table(spark, scratch() + "/h")
    history.append_batches(df, one, "s")
    history.append_batches(df, one, "s")
    other = _table(spark, scratch() + "/h")
    for b in range(3):
        history.append_history(df.where(F.col("batch_id") == b), other, "s", b)
    assert Counter(map(tuple, spark.table(one).collect())) == Counter(map(tuple, spark.table(other).collect()))


def test_compaction_keeps_rows_and_reduces_files(spark):
    base = scratch()
    table = _table(spark, base + "/v0")
    rows = [(13.8, 109.0, 1.0, 1.0, None, "Buried", "Low Alarm", "More data needed", "s", 1)] * 4
    frame = spark.createDataFrame(rows, DETECTIONS.replace("alarm_status", "alarm") + ", stream_id string, batch_id bigint")
    for _ in range(3):  # three small appends: three files in one partition
        history.import_history(frame, table)
    before = history.files_per_partition(spark, table)
    content = Counter(map(tuple, spark.table(table).collect()))
    history.compact_history(spark, table, base + "/v1")
    after = history.files_per_partition(spark, table)
    assert max(before.values()) >= 3 and max(after.values()) == 1
    assert Counter(map(tuple, spark.table(table).collect())) == content
    assert os.path.isdir(base + "/v0")  # old files are left for retention


def test_published_layer_is_geojson_lines(spark):
    layer = scratch() + "/layer"
    found = spark.createDataFrame(
        [(13.83754, 109.01567, "ALERT:Start Detonation"), (None, 109.0, "More data needed")],
        "latitude float, longitude float, mine_status string")
    markers.publish_marker_layer(markers.map_markers(found), layer)
    markers.publish_marker_layer(markers.map_markers(found), layer)  # replaces, never adds
    lines = [r.value for r in spark.read.text(layer).collect()]
    assert len(lines) == 1
    assert '"coordinates":[109.01567,13.83754]' in lines[0] and '"type":"Feature"' in lines[0]


def test_batches_that_share_a_folder_are_replaced_one_by_one(spark):
    folder = scratch() + "/history"
    table = history.create_history(spark, f"triage.h_{uuid.uuid4().hex[:10]}", folder, by_batch=False)
    many = history.BATCHES_PER_FOLDER

    def batches(alarm, *numbers):
        return spark.createDataFrame([(13.8, 109.0, 1.0, 1.0, None, "Buried", alarm, "x", n) for n in numbers],
                                     DETECTIONS + ", batch_id bigint")

    history.append_batches(batches("old", 1, 1, 2, many, many + 1), table, "a")
    history.append_batches(batches("old", 1, 2), table, "b")
    untouched = {path for path in spark.table(table).inputFiles() if "stream_id=b" in path or "batch_range=1" in path}
    for _delivery in range(2):
        history.append_batches(batches("new", 1, 3), table, "a")
    rows = Counter(map(tuple, spark.table(table).select("stream_id", "batch_id", "alarm").collect()))
    assert rows == Counter([("a", 1, "new"), ("a", 2, "old"), ("a", 3, "new"), ("a", many, "old"), ("a", many + 1, "old"),
                            ("b", 1, "old"), ("b", 2, "old")])
    assert len(untouched) == 2 and untouched < set(spark.table(table).inputFiles())


def test_compaction_joins_the_files_of_small_batches(spark):
    base = scratch()
    table = _table(spark, base + "/v0")
    rows = [(13.8, 109.0, 1.0, 1.0, None, "Buried", "Low Alarm", "More data needed", f"s{i % 2}", i) for i in range(40)]
    history.import_history(spark.createDataFrame(rows, HISTORY_SCHEMA), table)
    assert len(spark.table(table).inputFiles()) == 40
    history.compact_history(spark, table, base + "/v1", by_batch=False)
    assert len(spark.table(table).inputFiles()) == 2
    kept = spark.table(table).select(*HISTORY_SCHEMA.fieldNames())
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, spark.createDataFrame(rows, HISTORY_SCHEMA).collect()))
