"""Triage: split flat readings into clutter and probable hazards, class and grade them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.functions.rules import (
    action_for,
    alarm_level,
    depth_class,
    is_detection,
    is_false_alarm,
    material_class,
)

REPORT_POSITION = ["latitude", "longitude", "height", "length"]
FALSE_ALARM_COLUMNS = REPORT_POSITION + ["type_of_material", "depth"]
DETECTION_COLUMNS = FALSE_ALARM_COLUMNS + ["alarm_status", "mine_status"]


def filter_false_alarms(flat: DataFrame) -> DataFrame:
    """Rows judged to be clutter: confidence not NULL and at most 2."""
    return flat.where(is_false_alarm("confidence"))


def filter_detections(flat: DataFrame) -> DataFrame:
    """Rows judged to be probable hazards: confidence not NULL and above 2."""
    return flat.where(is_detection("confidence"))


def with_material(flat: DataFrame) -> DataFrame:
    return flat.withColumn("type_of_material", material_class("metal"))


def with_depth_class(flat: DataFrame) -> DataFrame:
    return flat.withColumn("depth", depth_class("depth_cm"))


def with_alarm(flat: DataFrame) -> DataFrame:
    return flat.withColumn("alarm_status", alarm_level("confidence", "nitrogen_level"))


def with_action(graded: DataFrame) -> DataFrame:
    return graded.withColumn("mine_status", action_for("alarm_status"))


def false_alarm_report(flat: DataFrame, *carry: str) -> DataFrame:
    """Clutter objects with position, size, material and depth class; unordered."""
    return filter_false_alarms(flat).select(
        *carry,
        *REPORT_POSITION,
        material_class("metal").alias("type_of_material"),
        depth_class("depth_cm").alias("depth"),
    )


def detections(flat: DataFrame, *carry: str) -> DataFrame:
    """Probable hazards with class, grade and action; unordered.

    This is the detection report before its sort, for sinks that store
    rows (the history table) where an ordering would be a wasted shuffle.
    """
    alarm = alarm_level("confidence", "nitrogen_level")
    return filter_detections(flat).select(
        *carry,
        *REPORT_POSITION,
        material_class("metal").alias("type_of_material"),
        depth_class("depth_cm").alias("depth"),
        alarm.alias("alarm_status"),
        action_for(alarm).alias("mine_status"),
    )


def sort_by_position(df: DataFrame) -> DataFrame:
    """Order by latitude, then longitude, ascending with NULLs first.

    The other columns break ties, so rows at one position can be sorted by
    several tasks.
    """
    position = ["latitude", "longitude"]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in position + [c for c in df.columns if c not in position]])


def detection_report(flat: DataFrame) -> DataFrame:
    """The main report: probable hazards, classed and graded, ordered by position."""
    return sort_by_position(detections(flat))


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in position order, values in full.

    ``orderBy(...).limit(n)`` plans as a top-k per partition followed by a
    single merge of at most ``n`` rows per partition, so it never sorts the
    whole input.
    """
    return sort_by_position(report).limit(n)
