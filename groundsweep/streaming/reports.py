"""Per-batch reports and counters over a stream of readings.

Reports are written from ``foreachBatch`` into one slice per micro-batch,
replaced when the batch is delivered again, so the union of slices is
exactly one copy of every reading's row. Counters are Structured Streaming
aggregations whose state lives in the checkpoint, so a restart continues
them instead of starting from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundsweep.functions.rules import report_totals
from groundsweep.operators import markers, summaries, triage
from groundsweep.operators.flatten import flatten_readings

SLICE = "micro_batch"


def _slice_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{SLICE}={int(batch_id)}"


def write_slice(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the slice of ``folder`` that belongs to micro-batch ``batch_id``."""
    rows.write.mode("overwrite").parquet(_slice_path(folder, batch_id))


def read_slices(spark: SparkSession, folder: str) -> DataFrame:
    """All slices of ``folder``, with the micro-batch that wrote each row."""
    return spark.read.parquet(folder)


def _flat_with_batch(batch: DataFrame) -> DataFrame:
    return summaries.with_arrival_batch(flatten_readings(batch))


def detection_report_writer(folder: str):
    """A ``foreachBatch`` function writing each arrival batch's detection report, in position order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        report = triage.detections(_flat_with_batch(batch), "batch_id").orderBy(
            "batch_id", F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first()
        )
        write_slice(report, folder, batch_id)

    return write


def false_alarm_report_writer(folder: str):
    """A ``foreachBatch`` function writing each arrival batch's false-alarm list."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_slice(triage.false_alarm_report(_flat_with_batch(batch), "batch_id"), folder, batch_id)

    return write


def marker_writer(folder: str):
    """A ``foreachBatch`` function writing only the new markers of each batch's detections."""

    def write(batch: DataFrame, batch_id: int) -> None:
        found = triage.detections(_flat_with_batch(batch), "batch_id")
        stored = found.select(
            "batch_id",
            F.col("latitude").cast("float").alias("latitude"),
            F.col("longitude").cast("float").alias("longitude"),
            "mine_status",
        )
        write_slice(markers.map_markers(stored, "batch_id"), folder, batch_id)

    return write


def slice_writer(folder: str):
    """A ``foreachBatch`` function storing whatever rows a streaming query emits per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_slice(batch, folder, batch_id)

    return write


def running_totals(readings: DataFrame) -> DataFrame:
    """The five totals since the job first started, as one continuously updated row."""
    return flatten_readings(readings).agg(*report_totals())


def running_totals_by_sensor(readings: DataFrame) -> DataFrame:
    """The five totals per probe, kept in keyed state."""
    return flatten_readings(readings).groupBy("guid").agg(*report_totals())


def latest_totals(emitted: DataFrame) -> DataFrame:
    """The last row a totals query emitted."""
    last = emitted.agg(F.max(SLICE).alias("__last"))
    return emitted.join(last, emitted[SLICE] == last["__last"]).drop(SLICE, "__last")


def latest_per_key(emitted: DataFrame, key: str) -> DataFrame:
    """For each key, the row of the latest micro-batch that updated it."""
    values = [c for c in emitted.columns if c not in (key, SLICE)]
    latest = emitted.groupBy(key).agg(F.max_by(F.struct(*values), F.col(SLICE)).alias("__v"))
    return latest.select(key, *[F.col(f"__v.{c}").alias(c) for c in values])
