"""The console report of each arrival batch while messages stream in, corrected when records come late.

An arrival batch is ten seconds of broker time. It need not arrive in one
micro-batch, nor in order, so each micro-batch stores what it adds to every
arrival batch it touches, as slices of three tables: ``totals`` (counts),
``environments`` and ``kinds`` (what the schema is inferred from). Counts add
up and sets unite, so the report of an arrival batch is the same however the
stream is cut, and a late record corrects it and the running totals after it.
A redelivered micro-batch replaces its slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundsweep.functions.rules import SUMMARY_LABELS, TOTAL_COLUMNS, is_detection, report_totals
from groundsweep.functions.text import is_blank, utf8_text
from groundsweep.functions.time import arrival_batch
from groundsweep.operators import summaries, triage
from groundsweep.operators.flatten import flatten_readings
from groundsweep.schema import ENVIRONMENT_COLUMNS, TRANSPORT_SCHEMA
from groundsweep.sources import transport
from groundsweep.sources.schema_inference import kinds_of, leaf_types
from groundsweep.streaming import offsets
from groundsweep.streaming.reports import SLICE, write_slice

RUNNING = ["stored_detections", *TOTAL_COLUMNS]
KEY = [*transport.RECORD_KEY, "batch_id"]


class ConsoleReport:
    """Collects, prints and returns the reports; ``folder`` holds its tables."""

    def __init__(self, folder: str, console: bool = True):
        self.folder = folder.rstrip("/")
        self.console = console

    def _table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")

    def process_batch(self, batch: DataFrame, number: int) -> None:
        """Add one micro-batch of record-framed messages; safe to call again with the same number."""
        spark = batch.sparkSession
        fresh = transport.distinct_records(batch.select(*TRANSPORT_SCHEMA.fieldNames()))
        if number > 0:
            # A stream numbers its micro-batches without gaps.
            seen = spark.read.schema(offsets.RANGES).parquet(f"{self.folder}/seen/{SLICE}={number - 1}")
            fresh = offsets.outside(fresh, seen)
        fresh = fresh.withColumn("batch_id", arrival_batch("timestamp")).persist()
        ranges = offsets.ranges_of(fresh)
        write_slice(offsets.merged(ranges.unionByName(seen)) if number > 0 else ranges, f"{self.folder}/seen", number)

        texts = fresh.select(*KEY, utf8_text("value").alias("text")).where(~is_blank("text"))
        items = transport.split_documents(texts, "text", KEY)[0].persist()
        flat = flatten_readings(transport.type_elements(items, KEY)[0], "batch_id").persist()
        objects = items.where(F.schema_of_variant("__e").startswith("OBJECT"))
        write_slice(kinds_of(objects, "batch_id"), f"{self.folder}/kinds", number)
        write_slice(flat.select("batch_id", *ENVIRONMENT_COLUMNS).distinct(), f"{self.folder}/environments", number)
        write_slice(flat.groupBy("batch_id").agg(F.count_if(is_detection("confidence")).alias("stored_detections"), *report_totals()),
                    f"{self.folder}/totals", number)
        write_slice(triage.detections(flat, "batch_id"), f"{self.folder}/detections", number)
        if self.console:
            self._print(spark, flat, number)
        for frame in (fresh, items, flat):
            frame.unpersist()

    def _print(self, spark: SparkSession, flat: DataFrame, number: int) -> None:
        touched = self._table(spark, "kinds").where(F.col(SLICE) == number).select("batch_id").distinct()
        print(f"========= micro-batch {number} =========")
        print("Schema")
        leaf_types(self._table(spark, "kinds").join(touched, "batch_id").select("path", "kind").distinct()).orderBy("path").show(50, False)
        print("Ground conditions")
        summaries.environment_snapshot(flat).show()
        print("Clutter in this batch")
        triage.false_alarm_report(flat).show()
        print("Stored detections")
        triage.sort_by_position(self._table(spark, "detections").drop("batch_id", SLICE)).show()
        print("Totals so far")
        totals = self._table(spark, "totals").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTAL_COLUMNS]).first()
        for label, column in SUMMARY_LABELS:
            print(f"{label}: {totals[column]}")

    def reports(self, spark: SparkSession) -> DataFrame:
        """One row per arrival batch with at least one JSON object, from all that has arrived so far."""
        kinds = self._table(spark, "kinds").select("batch_id", "path", "kind").distinct()
        lines = leaf_types(kinds, "batch_id").groupBy("batch_id").agg(
            F.array_sort(F.collect_list(F.concat_ws(" ", "path", "data_type"))).alias("schema"))
        seen = self._table(spark, "environments").select("batch_id", *ENVIRONMENT_COLUMNS).distinct().groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("environments"))
        added = self._table(spark, "totals").groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in RUNNING])
        batches = kinds.select("batch_id").distinct().join(added, "batch_id", "left").fillna(0, RUNNING)
        return (
            summaries.running_sums(batches, "batch_id", RUNNING).join(lines, "batch_id", "left").join(seen, "batch_id", "left")
            .select("batch_id", F.coalesce("schema", F.array().cast("array<string>")).alias("schema"),
                    F.coalesce("environments", F.lit(0)).alias("environments"), *RUNNING))
