"""The streaming triage job.

Every micro-batch is fanned out, inside ``foreachBatch``, to: quarantine,
detection history, per-batch counts, the environment and false-alarm
console reports, running totals and the map-marker layer. Each output owns
one ``(stream_id, batch_id)`` slice and replaces it, so a batch that is
delivered again after a failure rewrites the same rows: history, totals and
quarantine never count a batch twice. The checkpoint makes a restart resume
at the next batch, and the stream id is kept inside the checkpoint, so a
fresh checkpoint gets a fresh id and never collides with old batches.

Framing:

* ``readings`` -- landed nested readings, one row per reading.
* ``record``   -- transport records with one JSON document each (default).
* ``lines``    -- transport records with one text line each. Lines wait in a
  *carry* slice until their run is whole, so runs cut by a batch boundary or a
  restart, or whose lines arrive in any order, come out as if all lines had
  come at once. Lines that belong to no whole run are quarantined as soon as
  the offsets on both sides of them have been seen.

Transport records are deduplicated on (topic, partition, offset) within a
batch, and against the offsets of earlier batches, which are kept as ranges.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from groundsweep.functions.rules import (
    INSUFFICIENT_DATA,
    SUMMARY_LABELS,
    alarm_level,
    is_detection,
    report_totals,
)
from groundsweep.operators import history, markers, summaries, triage
from groundsweep.operators.flatten import flatten_readings
from groundsweep.schema import DETECTION_COLUMNS, HISTORY_SCHEMA, TRANSPORT_SCHEMA
from groundsweep.sources import transport
from groundsweep.streaming import offsets

FRAMINGS = ("readings", "record", "lines")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class TriageJob:
    """One triage job: its checkpoint, its outputs and its batch function.

    ``outputs`` is the folder of the job's tables: ``history`` (a catalog
    table named ``table``), ``quarantine``, ``batch_counts``, ``markers``
    (GeoJSON lines), and for transport framings ``offsets`` and ``carry``.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, outputs: str, framing: str = "record",
                 table: str | None = None, console: bool = True,
                 block_lines: int = transport.DEFAULT_BLOCK_LINES):
        if framing not in FRAMINGS:
            raise ValueError(f"framing must be one of {FRAMINGS}")
        self.spark = spark
        self.checkpoint = checkpoint.rstrip("/")
        self.outputs = outputs.rstrip("/")
        self.framing = framing
        self.console = console
        self.block_lines = block_lines
        self.table = table or f"triage.history_{uuid.uuid4().hex[:12]}"
        history.create_history(spark, self.table, self.path("history"))
        self.stream_id = self._stream_id()

    # ----------------------------------------------------------------- layout

    def path(self, name: str) -> str:
        return f"{self.outputs}/{name}"

    def _slice(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}/stream_id={self.stream_id}/batch_id={int(batch_id)}"

    def _stream_id(self) -> str:
        """The id kept inside the checkpoint; a new or emptied checkpoint gets a new id."""
        marker = f"{self.checkpoint}/stream_id"
        found = _read_or_none(self.spark, marker)
        if found is not None:
            return found.first()["stream_id"]
        sid = uuid.uuid4().hex
        self.spark.createDataFrame([(sid,)], "stream_id string").coalesce(1).write.parquet(marker)
        return sid

    def _previous_batch(self, spark: SparkSession, batch_id: int) -> int | None:
        """The latest batch of this stream before ``batch_id`` that wrote its counts."""
        if _read_or_none(spark, self._slice("batch_counts", batch_id - 1)) is not None:
            return batch_id - 1
        counts = _read_or_none(spark, self.path("batch_counts"))
        if counts is None:
            return None
        return counts.where(
            (F.col("stream_id") == self.stream_id) & (F.col("batch_id") < batch_id)
        ).agg(F.max("batch_id")).first()[0]

    def _slice_rows(self, spark: SparkSession, name: str, batch_id: int | None) -> DataFrame | None:
        if batch_id is None:
            return None
        return _read_or_none(spark, self._slice(name, batch_id))

    # ----------------------------------------------------------------- stages

    def _new_records(self, records: DataFrame, batch_id: int, previous: int | None) -> tuple[DataFrame, DataFrame]:
        """(records that no earlier batch has processed, once per offset; all offsets seen so far, as ranges)."""
        spark = records.sparkSession
        fresh = transport.distinct_records(records.select(*TRANSPORT_SCHEMA.fieldNames()))
        seen = self._slice_rows(spark, "offsets", previous)
        if seen is not None:
            fresh = offsets.outside(fresh, seen)
        fresh = fresh.persist()
        ranges = offsets.ranges_of(fresh)
        ranges = ranges if seen is None else offsets.merged(ranges.unionByName(seen))
        ranges.coalesce(1).write.mode("overwrite").parquet(self._slice("offsets", batch_id))
        return fresh, spark.read.schema(offsets.RANGES).parquet(self._slice("offsets", batch_id))

    def _framed(self, lines: DataFrame, seen: DataFrame, batch_id: int) -> DataFrame:
        """Pieces of documents, ``settled`` if no later line can change them; the lines of others go to the carry slice."""
        pieces = offsets.with_range(transport.frame_pieces(lines, self.block_lines), "first_record", seen)
        bounded = (F.col("first") < F.col("first_record")) & (F.col("last") > F.col("last_record"))
        pieces = pieces.withColumn("settled", bounded | F.coalesce(F.col("status") == transport.OK, F.lit(False))).persist()
        waiting = pieces.where("NOT settled").select("topic", "partition", F.explode("records").alias("line"))
        waiting.select("topic", "partition", "line.offset", F.encode("line.text", "UTF-8").alias("value")).write.mode(
            "overwrite").parquet(self._slice("carry", batch_id))
        return pieces

    def _parse(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None, list]:
        """(flat readings, rejects, frames to release) of one micro-batch."""
        if self.framing == "readings":
            return flatten_readings(batch), None, []
        previous = self._previous_batch(batch.sparkSession, batch_id)
        fresh, seen = self._new_records(batch, batch_id, previous)
        if self.framing == "record":
            nested, rejects = transport.parse_records(fresh)
            return flatten_readings(nested), rejects, [fresh]
        lines = fresh.select(*transport.RECORD_KEY, "value")
        carried = self._slice_rows(batch.sparkSession, "carry", previous)
        if carried is not None:
            lines = lines.unionByName(carried)
        pieces = self._framed(lines, seen, batch_id)
        nested, rejects = transport.parse_line_documents(pieces.where("settled AND status IS NOT NULL"))
        return flatten_readings(nested), rejects, [fresh, pieces]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to call again with the same ``batch_id``."""
        spark = batch.sparkSession
        flat, rejects, held = self._parse(batch, batch_id)
        flat = flat.persist()
        held.append(flat)
        try:
            if rejects is not None:
                rejects.write.mode("overwrite").parquet(self._slice("quarantine", batch_id))
            history.append_history(triage.detections(flat), self.table, self.stream_id, batch_id)
            alarm = alarm_level("confidence", "nitrogen_level")
            counts = flat.agg(
                *report_totals(),
                F.count_if(is_detection("confidence") & (alarm == INSUFFICIENT_DATA)).alias("insufficient"),
            )
            counts.coalesce(1).write.mode("overwrite").parquet(self._slice("batch_counts", batch_id))
            stored = _read_or_none(spark, self._slice("history", batch_id))
            if stored is not None:
                markers.publish_marker_layer(markers.map_markers(stored), self._slice("markers", batch_id))
            if self.console:
                self._report(spark, flat, batch_id)
        finally:
            for frame in held:
                frame.unpersist()

    def _report(self, spark: SparkSession, flat: DataFrame, batch_id: int) -> None:
        print(f"========= batch {batch_id} of stream {self.stream_id} =========")
        flat.printSchema()
        print("Ground conditions")
        summaries.environment_snapshot(flat).show()
        print("Clutter in this batch")
        triage.false_alarm_report(flat).show()
        stored = self.history()
        print(f"Stored detections: {stored.count()}")
        triage.sort_by_position(stored).show()
        print("Totals so far")
        totals = self.totals(spark).first()
        for label, column in SUMMARY_LABELS:
            print(f"{label}: {totals[column]}")

    # ----------------------------------------------------------------- outputs

    def totals(self, spark: SparkSession | None = None) -> DataFrame:
        """Running totals of this stream: the per-batch counts summed, one row."""
        spark = spark or self.spark
        counts = _read_or_none(spark, self.path("batch_counts"))
        names = ["total_messages", "high_alarms", "moderate_alarms", "low_alarms", "false_alarms"]
        if counts is None:
            return spark.createDataFrame([tuple([0] * len(names))], ", ".join(f"{n} bigint" for n in names))
        mine = counts.where(F.col("stream_id") == self.stream_id)
        return mine.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])

    def history(self) -> DataFrame:
        """Stored detections of every stream in the table, eight columns."""
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path("history")).select(*DETECTION_COLUMNS)

    def quarantined(self, ended: bool = False) -> DataFrame | None:
        """Everything rejected so far; once the input has ended, also the lines that still wait for others."""
        stored = _read_or_none(self.spark, self.path("quarantine"))
        last = self._previous_batch(self.spark, 1 << 62) if ended and self.framing == "lines" else None
        waiting = self._slice_rows(self.spark, "carry", last)
        if stored is None or waiting is None:
            return stored
        rejects = transport.quarantine_line_runs(waiting, block_lines=self.block_lines)
        return stored.unionByName(rejects.withColumns({"stream_id": F.lit(self.stream_id), "batch_id": F.lit(last)}))

    def start(self, source: DataFrame, processing_time: str | None = "10 seconds",
              available_now: bool = False):
        """Start the streaming query over ``source`` with this job's batch function."""
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()
