"""Bring stored history to one layout: undo batches written twice and correct legacy values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundsweep.functions.rules import HIGH_ALARM, INSUFFICIENT_DATA, LOW_ALARM, MODERATE_ALARM, action_for
from groundsweep.functions.text import WHITESPACE_CLASS, trim_whitespace
from groundsweep.schema import HISTORY_SCHEMA

_BATCH = ["stream_id", "batch_id"]
#: Copies of one row that are written out at a time.
_COPIES = 10_000


def greatest_common_divisor(numbers: str) -> Column:
    """The greatest common divisor of an array of positive whole numbers, by Euclid's method."""
    # Two 64-bit numbers take at most 92 steps.
    pair = "aggregate(sequence(1, 92), struct(a AS x, b AS y), (s, _) -> IF(s.y = 0, s, struct(s.y AS x, s.x % s.y AS y))).x"
    return F.expr(f"aggregate({numbers}, 0L, (a, b) -> {pair})")


def without_repeated_writes(history: DataFrame) -> DataFrame:
    """Undo batches that were written several times.

    If every distinct row of a batch occurs a multiple of n times, the batch was
    written n times and one copy in n stays. A row repeated beside others that
    are not is a real repeat and stays as it is.
    """
    columns = history.columns
    counts = history.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    writes = counts.groupBy(*_BATCH).agg(F.collect_set("copies").alias("copies")).select(
        *[F.col(c).alias(f"of_{c}") for c in _BATCH], greatest_common_divisor("copies").alias("writes"))
    same = [counts[c].eqNullSafe(writes[f"of_{c}"]) for c in _BATCH]
    kept = counts.join(writes, same[0] & same[1]).select(*columns, F.expr("copies div writes").alias("left"))
    # In two steps, so that no row becomes one endless array.
    parts = kept.withColumn("part", F.explode(F.expr(f"sequence(0L, (left - 1) div {_COPIES})")))
    return parts.select(*columns, F.explode(F.expr(f"sequence(1L, least({_COPIES}, left - part * {_COPIES}))")).alias("copy")).drop("copy")


def current_depth(depth: str) -> Column:
    """The depth class of a legacy depth in centimetres; other text stays."""
    surfaced = r"^(-[0-9]+(\.[0-9]+)?|0*[0-2](\.[0-9]+)?|0*3(\.0+)?)\z"
    return F.when(F.col(depth).rlike(surfaced), "Surfaced").when(
        F.col(depth).rlike(r"^[0-9]+(\.[0-9]+)?\z"), "Buried").otherwise(F.col(depth))


def current_alarm(alarm: str) -> Column:
    """The alarm grade a legacy spelling means, whatever its case and spacing; other text stays."""
    plain = F.lower(F.regexp_replace(trim_whitespace(alarm), WHITESPACE_CLASS + "+", " "))
    grades = [HIGH_ALARM, MODERATE_ALARM, LOW_ALARM, INSUFFICIENT_DATA]
    return F.coalesce(*[F.when(plain == grade.lower(), grade) for grade in grades], F.col(alarm))


def repaired(history: DataFrame) -> DataFrame:
    """History with repeated writes undone, and depths, alarm grades and actions in today's terms."""
    rows = without_repeated_writes(history.select(*HISTORY_SCHEMA.fieldNames()))
    return (rows.withColumn("depth", current_depth("depth")).withColumn("alarm", current_alarm("alarm"))
            .withColumn("mine_status", action_for("alarm")))
