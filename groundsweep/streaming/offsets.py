"""Which offsets of a topic a stream has processed, kept as ranges.

Records mostly arrive in order, so what has been seen of a partition is one
range, or a few while some records are late. A batch reads and writes only
these ranges, however many records came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first bigint, last bigint"
#: Offsets that are put in order, or looked up, together.
BLOCK = 4096


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK)


def merged(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("begins", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1)))
    numbered = apart.withColumn("number", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def ranges_of(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges; each block of offsets is put in order on its own."""
    placed = records.select(*PARTITION, "offset", _block("offset").alias("block")).distinct()
    in_block = Window.partitionBy(*PARTITION, "block").orderBy("offset")
    runs = placed.withColumn("run", F.col("offset") - F.row_number().over(in_block))
    return merged(runs.groupBy(*PARTITION, "block", "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")).select(*PARTITION, "first", "last"))


def _looked_up(rows: DataFrame, offset: str, ranges: DataFrame, how: str) -> DataFrame:
    """Join each row with the range that holds its offset."""
    rows = rows.withColumn("__block", _block(offset))
    touched = rows.select(*PARTITION, "__block").distinct()
    near = ranges.join(touched, PARTITION).where(
        (F.col("first") < (F.col("__block") + 1) * BLOCK) & (F.col("last") >= F.col("__block") * BLOCK))
    near = near.select(*[F.col(c).alias(f"__{c}") for c in PARTITION], F.col("__block").alias("__of"), "first", "last")
    same = (F.col("topic") == F.col("__topic")) & (F.col("partition") == F.col("__partition")) & (F.col("__block") == F.col("__of"))
    found = rows.join(near, same & F.col(offset).between(F.col("first"), F.col("last")), how)
    return found.drop("__block", "__of", "__topic", "__partition")


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset lies in no range."""
    return _looked_up(records, "offset", ranges, "left_anti")


def with_range(rows: DataFrame, offset: str, ranges: DataFrame) -> DataFrame:
    """Add ``first`` and ``last`` of the range that holds ``offset``."""
    return _looked_up(rows, offset, ranges, "left")
