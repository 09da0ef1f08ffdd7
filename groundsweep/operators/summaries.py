"""Counts and summaries over flat readings.

Every summary is one aggregation pass. Spark aggregates partially on the
map side before it shuffles, so a probe or ground condition that holds a
large share of all readings costs one partial row per task, not a hot
reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundsweep.functions.rules import (
    HIGH_ALARM,
    LOW_ALARM,
    MODERATE_ALARM,
    SUMMARY_LABELS,
    TOTAL_COLUMNS,
    alarm_level,
    depth_class,
    graded_count,
    is_detection,
    is_false_alarm,
    material_class,
    report_totals,
)
from groundsweep.functions.time import arrival_batch
from groundsweep.schema import ENVIRONMENT_COLUMNS


def environment_snapshot(flat: DataFrame) -> DataFrame:
    """Distinct sensor settings and ground conditions; NULLs equal, text exact."""
    return flat.select(*ENVIRONMENT_COLUMNS).distinct()


def with_arrival_batch(flat: DataFrame, column: str = "batch_id") -> DataFrame:
    """Add the 10-second arrival batch of each reading."""
    return flat.withColumn(column, arrival_batch("received_at"))


def environment_per_batch(flat: DataFrame) -> DataFrame:
    """Distinct environments within each 10-second arrival batch."""
    return with_arrival_batch(flat).select("batch_id", *ENVIRONMENT_COLUMNS).distinct()


def alarm_counts(flat: DataFrame) -> DataFrame:
    """One row: detections graded High, Moderate and Low."""
    alarm = alarm_level("confidence", "nitrogen_level")
    return flat.agg(
        graded_count("confidence", alarm, HIGH_ALARM).alias("high_alarms"),
        graded_count("confidence", alarm, MODERATE_ALARM).alias("moderate_alarms"),
        graded_count("confidence", alarm, LOW_ALARM).alias("low_alarms"),
    )


def false_alarm_count(flat: DataFrame) -> DataFrame:
    """One row: readings judged to be clutter."""
    return flat.agg(F.count_if(is_false_alarm("confidence")).alias("false_alarms"))


def observation_count(flat: DataFrame) -> DataFrame:
    """One row: readings received, whatever their content."""
    return flat.agg(F.count(F.lit(1)).alias("total_messages"))


def totals(flat: DataFrame) -> DataFrame:
    """One row with the five report totals, from a single scan."""
    return flat.agg(*report_totals())


def summary_report(flat: DataFrame) -> DataFrame:
    """The five totals as (metric, value) rows under their printed labels."""
    pairs = ", ".join(f"'{label}', {column}" for label, column in SUMMARY_LABELS)
    return totals(flat).selectExpr(f"stack({len(SUMMARY_LABELS)}, {pairs}) AS (metric, value)")


def totals_by(flat: DataFrame, *keys: str) -> DataFrame:
    """The five report totals per group; NULL keys form their own group."""
    return flat.groupBy(*keys).agg(*report_totals())


def summary_by_sensor(flat: DataFrame) -> DataFrame:
    """The five totals per probe id, ids compared exactly."""
    return totals_by(flat, "guid")


def summary_by_environment(flat: DataFrame) -> DataFrame:
    """The five totals per ground condition."""
    return totals_by(flat, "soil_type", "soil_moisture", "cover", "weather")


def detections_by_class(flat: DataFrame) -> DataFrame:
    """Detections per (material, depth class, alarm grade)."""
    return (
        flat.where(is_detection("confidence"))
        .groupBy(
            material_class("metal").alias("type_of_material"),
            depth_class("depth_cm").alias("depth"),
            alarm_level("confidence", "nitrogen_level").alias("alarm_status"),
        )
        .agg(F.count(F.lit(1)).alias("detections"))
    )


def running_sums(per_key: DataFrame, order: str, columns: list[str],
                 block: int = 8640) -> DataFrame:
    """Running sums of ``columns`` in ``order``, computed as a two-level prefix scan.

    A window ordered over the whole input would run in a single task. Here
    rows are cut into blocks of ``block`` consecutive keys: each block is
    summed once, a window over those block sums (``block`` times fewer rows)
    gives every block its carry from all earlier blocks, and a window
    partitioned by block adds the running sum inside it. ``order`` must be an
    integral column with one row per value.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    keyed = per_key.withColumn("__block", blk)
    block_sums = keyed.groupBy("__block").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_sums.select(
        "__block",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__carry_{c}") for c in columns],
    )
    inside = Window.partitionBy("__block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        keyed.join(carry, "__block")
        .select(
            order,
            *[(F.sum(c).over(inside) + F.col(f"__carry_{c}")).cast("bigint").alias(c) for c in columns],
        )
    )


def cumulative_summary(flat: DataFrame) -> DataFrame:
    """The five totals as they stood after each non-empty 10-second arrival batch."""
    per_batch = totals_by(with_arrival_batch(flat), "batch_id")
    return running_sums(per_batch, "batch_id", TOTAL_COLUMNS)
