"""The detection history table: create, append replay-safely, read, count and compact.

History is a Parquet table partitioned by ``(stream_id, batch_id)``. Each
micro-batch of the triage job owns exactly one partition and replaces it
with a static ``INSERT OVERWRITE``, so a batch that is delivered again
rewrites the same rows instead of adding copies. A fresh checkpoint must use
a fresh ``stream_id``, or its batch numbers would collide with old ones.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundsweep.functions.rules import HIGH_ALARM, INSUFFICIENT_DATA, LOW_ALARM, MODERATE_ALARM
from groundsweep.schema import DETECTION_COLUMNS, HISTORY_SCHEMA

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")
_STREAM_ID = re.compile(r"^[A-Za-z0-9_.:-]+$")

HISTORY_DDL = (
    "latitude FLOAT, longitude FLOAT, height FLOAT, length FLOAT, "
    "type_of_material STRING, depth STRING, alarm STRING, mine_status STRING, "
    "stream_id STRING, batch_id BIGINT"
)


#: Batches of a stream that share a folder, in tables without one for each batch: over a day of ten-second batches.
BATCHES_PER_FOLDER = 10_000


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_history(spark: SparkSession, table: str, location: str, by_batch: bool = True) -> str:
    """Create the database and the partitioned history table if they do not exist.

    ``table`` may be qualified (``db.table``). Re-running is harmless, and a
    table re-created over an existing location picks its partitions up again.
    The table overwrites partitions dynamically: an ``INSERT OVERWRITE``
    replaces only the partitions its rows fall in.

    Without ``by_batch`` thousands of successive batches of a stream share a
    partition, ``batch_range``. Batches of a few rows each need no folder of their
    own; :func:`append_batches` still replaces them one by one.
    """
    _check_name(table)
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    columns, partitions = (HISTORY_DDL, "stream_id, batch_id") if by_batch else (
        HISTORY_DDL + ", batch_range BIGINT", "batch_range, stream_id")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"OPTIONS ('partitionOverwriteMode' = 'dynamic') "
        f"PARTITIONED BY ({partitions}) LOCATION {_sql_string(location)}"
    )
    try:
        spark.catalog.recoverPartitions(table)
    except Exception as err:
        # A new table over a folder nobody has written yet has nothing to recover.
        if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
            raise
    return table


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of a database."""
    _check_name(database)
    return spark.sql(f"SHOW TABLES IN {database}")


def history_rows(detections: DataFrame, *carry: str) -> DataFrame:
    """Detections in the stored layout: positions and sizes narrowed to 32-bit floats."""
    return detections.select(
        F.col("latitude").cast("float"),
        F.col("longitude").cast("float"),
        F.col("height").cast("float"),
        F.col("length").cast("float"),
        F.col("type_of_material"),
        F.col("depth"),
        F.col("alarm_status").alias("alarm"),
        F.col("mine_status"),
        *[F.col(c).cast("bigint") for c in carry],
    )


def append_history(detections: DataFrame, table: str, stream_id: str, batch_id: int) -> None:
    """Store one batch's detections as partition ``(stream_id, batch_id)``, replacing it.

    Columns are written by position, as ``INSERT`` does; other partitions
    are untouched, so delivering the same batch twice leaves one copy.
    """
    _check_name(table)
    if not _STREAM_ID.match(stream_id):
        raise ValueError(f"stream id must be plain text: {stream_id!r}")
    spark = detections.sparkSession
    view = f"history_batch_{uuid.uuid4().hex}"
    history_rows(detections).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} "
            f"PARTITION (stream_id = {_sql_string(stream_id)}, batch_id = {int(batch_id)}) "
            f"SELECT * FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def _partitions(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _with_range(rows: DataFrame) -> DataFrame:
    return rows.withColumn("batch_range", F.expr(f"batch_id div {BATCHES_PER_FOLDER}"))


def _placed(rows: DataFrame, partitions: list[str]) -> DataFrame:
    """Rows of a partition together; one larger than a task's share is split."""
    # Batches in order let readers skip the parts of a file that hold others.
    return rows.hint("rebalance", *partitions).sortWithinPartitions(*dict.fromkeys([*partitions, "batch_id"]))


def _insert(rows: DataFrame, table: str, how: str) -> None:
    """Write history rows to the partitions they fall in."""
    spark = rows.sparkSession
    view = f"history_rows_{uuid.uuid4().hex}"
    partitions = _partitions(spark, table)
    _placed(_with_range(rows).select(*spark.table(table).columns), partitions).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT {how} TABLE {table} PARTITION ({', '.join(partitions)}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_batches(detections: DataFrame, table: str, stream_id: str, batch: str = "batch_id") -> None:
    """Store detections of many batches at once, replacing each ``(stream_id, batch)`` slice.

    The set-based form of :func:`append_history`: one dynamic-partition
    ``INSERT OVERWRITE`` replaces exactly the batches present in
    ``detections``. Where batches share a partition, the others in it are
    written again as they are; partitions without any of these batches are
    untouched.
    """
    _check_name(table)
    if not _STREAM_ID.match(stream_id):
        raise ValueError(f"stream id must be plain text: {stream_id!r}")
    spark = detections.sparkSession
    rows = history_rows(detections.withColumnRenamed(batch, "__batch"), "__batch").withColumnRenamed("__batch", "batch_id")
    rows = rows.withColumn("stream_id", F.lit(stream_id))
    if "batch_range" in _partitions(spark, table):
        spark.catalog.refreshTable(table)
        delivered = _with_range(rows.select("batch_id").distinct())
        stored = spark.table(table).where(F.col("stream_id") == stream_id)
        others = stored.join(delivered.select("batch_range").distinct(), "batch_range", "left_semi").join(
            delivered.select("batch_id"), "batch_id", "left_anti")
        rows = rows.unionByName(others.select(*rows.columns))
    _insert(rows, table, "OVERWRITE")


def import_history(history: DataFrame, table: str) -> None:
    """Append stored history rows (all ten columns) to the table as they are, repeats kept."""
    _insert(history, _check_name(table), "INTO")


def scan_history(spark: SparkSession, table: str) -> DataFrame:
    """All stored detections, eight columns, unordered; the current state of the files."""
    _check_name(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*DETECTION_COLUMNS)


def history_batch_counts(history: DataFrame) -> DataFrame:
    """Per stored micro-batch: detections and the count of each exact alarm grade."""
    a = F.col("alarm")
    return history.groupBy("stream_id", "batch_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_if(a == HIGH_ALARM).alias("high_alarms"),
        F.count_if(a == MODERATE_ALARM).alias("moderate_alarms"),
        F.count_if(a == LOW_ALARM).alias("low_alarms"),
        F.count_if(a == INSUFFICIENT_DATA).alias("insufficient"),
    )


def history_alarm_totals(history: DataFrame) -> DataFrame:
    """Per (alarm, action): stored detections and the distinct batches holding them."""
    return history.groupBy("alarm", "mine_status").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct(F.col("stream_id"), F.col("batch_id")).alias("batches"),
    )


def compact_history(spark: SparkSession, table: str, new_location: str, by_batch: bool = True) -> str:
    """Rewrite the table into ``new_location`` with few files per partition, then switch to it.

    Rows are shuffled by partition key so each partition is written as one
    file, or as several where it is larger than a task's share. Without
    ``by_batch`` the files of many small batches become one, as
    :func:`create_history` describes. The table is then re-registered over the
    new folder. The old files are left in place for the operator's retention
    policy; readers that already planned against them are not disturbed.
    """
    _check_name(table)
    spark.catalog.refreshTable(table)
    partitions = ["stream_id", "batch_id"] if by_batch else ["batch_range", "stream_id"]
    columns = dict.fromkeys([*HISTORY_SCHEMA.fieldNames(), *partitions])
    _placed(_with_range(spark.table(table)).select(*columns), partitions).write.mode("errorifexists").partitionBy(
        *partitions).parquet(new_location)
    spark.sql(f"DROP TABLE {table}")
    return create_history(spark, table, new_location, by_batch)


def files_per_partition(spark: SparkSession, table: str) -> dict[str, int]:
    """Number of data files in each partition folder (from the table's file listing)."""
    spark.catalog.refreshTable(table)
    counts: dict[str, int] = {}
    for path in spark.table(table).inputFiles():
        folder = path.rsplit("/", 1)[0]
        counts[folder] = counts.get(folder, 0) + 1
    return counts
