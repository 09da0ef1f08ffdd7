"""Streaming jobs over a folder of landed tables.

Each job reads one landed table as a stream (the file source stands in for
a Kafka topic), processes everything available, stops, and returns what its
sinks hold. Checkpoints and outputs go to a new folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundsweep.plans.common import ACTION_SQL, ALARM_SQL, DEPTH_SQL, MATERIAL_SQL, TOTALS_SQL, with_flat
from groundsweep.sources.tables import READINGS, SENSOR_LINES, SENSOR_MESSAGES, run_folder, table_path
from groundsweep.streaming import reports
from groundsweep.streaming.console import ConsoleReport
from groundsweep.streaming.sources import readings_stream, transport_stream
from groundsweep.streaming.triage import TriageJob


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _landed(tables: str, name: str) -> str:
    """A path pattern for one table, which a stream can read whether the table is a file or a folder of files."""
    return table_path(tables, f"{{{name}}}")


def _report_stream(spark: SparkSession, tables: str, job: str, writer_for) -> DataFrame:
    folder = run_folder(spark, job)
    out = f"{folder}/out"
    query = (
        readings_stream(spark, _landed(tables, READINGS))
        .writeStream.foreachBatch(writer_for(out))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    return reports.read_slices(spark, out).drop(reports.SLICE)


def detection_report_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The detection report of every arrival batch, as emitted while readings stream in."""
    return _report_stream(spark, tables, "detection_report_stream", reports.detection_report_writer)


def false_alarm_report_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The false-alarm list of every arrival batch, as emitted while readings stream in."""
    return _report_stream(spark, tables, "false_alarm_report_stream", reports.false_alarm_report_writer)


def marker_stream(spark: SparkSession, tables: str) -> DataFrame:
    """All map markers written batch by batch while readings stream in."""
    return _report_stream(spark, tables, "marker_stream", reports.marker_writer)


def _counter_stream(spark: SparkSession, tables: str, job: str, counter, mode: str) -> DataFrame:
    folder = run_folder(spark, job)
    out = f"{folder}/out"
    query = (
        counter(readings_stream(spark, _landed(tables, READINGS)))
        .writeStream.outputMode(mode)
        .foreachBatch(reports.slice_writer(out))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    return reports.read_slices(spark, out)


def running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The final row of the streaming totals over all readings."""
    emitted = _counter_stream(spark, tables, "running_totals", reports.running_totals, "complete")
    return reports.latest_totals(emitted)


def running_totals_by_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """The final per-probe streaming totals."""
    emitted = _counter_stream(spark, tables, "running_totals_by_sensor",
                              reports.running_totals_by_sensor, "update")
    return reports.latest_per_key(emitted, "guid")


def stream_source(spark: SparkSession, tables: str) -> DataFrame:
    """Every line record delivered through a stream with the declared transport schema."""
    folder = run_folder(spark, "stream_source")
    query = (
        transport_stream(spark, _landed(tables, SENSOR_LINES))
        .writeStream.format("parquet")
        .option("path", f"{folder}/out")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    return spark.read.parquet(f"{folder}/out")


def _triage(spark: SparkSession, tables: str, job: str, framing: str, source) -> DataFrame:
    folder = run_folder(spark, job)
    triage_job = TriageJob(spark, f"{folder}/checkpoint", f"{folder}/outputs", framing)
    _finish(triage_job.start(source, available_now=True))
    return triage_job.history()


def batch_console_report(spark: SparkSession, tables: str) -> DataFrame:
    """The console report of every arrival batch, as it stands once all messages have streamed in."""
    report = ConsoleReport(run_folder(spark, "batch_console_report"))
    source = transport_stream(spark, _landed(tables, SENSOR_MESSAGES))
    _finish(source.writeStream.foreachBatch(report.process_batch)
            .option("checkpointLocation", f"{report.folder}/checkpoint").trigger(availableNow=True).start())
    return report.reports(spark)


def triage_readings_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Final detection history of the triage job run over landed readings as a stream."""
    source = readings_stream(spark, _landed(tables, READINGS))
    return _triage(spark, tables, "triage_readings_stream", "readings", source)


def triage_record_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Final detection history of the triage job on record-framed messages."""
    source = transport_stream(spark, _landed(tables, SENSOR_MESSAGES))
    return _triage(spark, tables, "triage_record_stream", "record", source)


def triage_line_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Final detection history of the triage job on line-framed records."""
    source = transport_stream(spark, _landed(tables, SENSOR_LINES))
    return _triage(spark, tables, "triage_line_stream", "lines", source)


# Reference SQL (DuckDB, over views named like the tables) for the streams
# whose final output SQL can state.
_BATCH = "CAST(epoch_us(received_at) // 10000000 AS BIGINT)"
_POSITION = "latitude, longitude, height, length"
DETECTION_REPORT_STREAM_SQL = with_flat(
    f"SELECT {_BATCH} AS batch_id, {_POSITION}, {MATERIAL_SQL} AS type_of_material, {DEPTH_SQL} AS depth, "
    f"alarm_status, {ACTION_SQL} AS mine_status "
    f"FROM (SELECT *, {ALARM_SQL} AS alarm_status FROM flat WHERE confidence > 2)"
)
FALSE_ALARM_REPORT_STREAM_SQL = with_flat(
    f"SELECT {_BATCH} AS batch_id, {_POSITION}, {MATERIAL_SQL} AS type_of_material, {DEPTH_SQL} AS depth "
    "FROM flat WHERE confidence <= 2"
)
MARKER_STREAM_SQL = with_flat(
    f"SELECT batch_id, lat AS latitude, lon AS longitude, "
    f"mine_status || chr(10) || 'lat:' || CAST(round(lat, 6) AS VARCHAR) "
    f"|| chr(10) || 'long:' || CAST(round(lon, 6) AS VARCHAR) AS popup FROM ("
    f"SELECT {_BATCH} AS batch_id, CAST(latitude AS FLOAT) AS lat, CAST(longitude AS FLOAT) AS lon, "
    f"{ACTION_SQL} AS mine_status FROM (SELECT *, {ALARM_SQL} AS alarm_status FROM flat WHERE confidence > 2))"
)
RUNNING_TOTALS_SQL = with_flat(f"SELECT {TOTALS_SQL} FROM flat")
RUNNING_TOTALS_BY_SENSOR_SQL = with_flat(f"SELECT guid, {TOTALS_SQL} FROM flat GROUP BY guid")
TRIAGE_READINGS_STREAM_SQL = with_flat(
    "SELECT CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude, "
    "CAST(height AS FLOAT) AS height, CAST(length AS FLOAT) AS length, "
    f"{MATERIAL_SQL} AS type_of_material, {DEPTH_SQL} AS depth, alarm_status AS alarm, {ACTION_SQL} AS mine_status "
    f"FROM (SELECT *, {ALARM_SQL} AS alarm_status FROM flat WHERE confidence > 2)"
)
STREAM_SOURCE_SQL = 'SELECT topic, partition, "offset", key, value, "timestamp" FROM sensor_lines'
