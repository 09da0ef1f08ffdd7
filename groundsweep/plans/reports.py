"""Reading reports: flat readings, the triage filters and rules, and the two reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundsweep.functions.rules import action_for, alarm_level, depth_class, material_class
from groundsweep.operators import triage
from groundsweep.plans.common import (
    ACTION_SQL,
    ALARM_SQL,
    DEPTH_SQL,
    MATERIAL_SQL,
    flat_readings,
    with_flat,
)
from groundsweep.schema import FLAT_COLUMNS
from groundsweep.sources.tables import READINGS, read_table

_FLAT = ", ".join(FLAT_COLUMNS)


def flatten_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Nested readings as flat columns with a parsed event time."""
    return flat_readings(spark, tables)


FLATTEN_READINGS_SQL = with_flat(f"SELECT {_FLAT} FROM flat")


def filter_false_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Flat readings judged to be clutter (confidence at most 2)."""
    return triage.filter_false_alarms(flat_readings(spark, tables))


FILTER_FALSE_ALARMS_SQL = with_flat(f"SELECT {_FLAT} FROM flat WHERE confidence <= 2")


def filter_detections(spark: SparkSession, tables: str) -> DataFrame:
    """Flat readings judged to be probable hazards (confidence above 2)."""
    return triage.filter_detections(flat_readings(spark, tables))


FILTER_DETECTIONS_SQL = with_flat(f"SELECT {_FLAT} FROM flat WHERE confidence > 2")


def material_class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's metal code with its material name."""
    return flat_readings(spark, tables).select("metal", material_class("metal").alias("type_of_material"))


MATERIAL_CLASS_SQL = with_flat(f"SELECT metal, {MATERIAL_SQL} AS type_of_material FROM flat")


def depth_class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's depth with its surfaced/buried class."""
    return flat_readings(spark, tables).select("depth_cm", depth_class("depth_cm").alias("depth"))


DEPTH_CLASS_SQL = with_flat(f"SELECT depth_cm, {DEPTH_SQL} AS depth FROM flat")


def alarm_level_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each detection's confidence and nitrogen level with its alarm grade."""
    return triage.filter_detections(flat_readings(spark, tables)).select(
        "confidence", "nitrogen_level", alarm_level("confidence", "nitrogen_level").alias("alarm_status")
    )


ALARM_LEVEL_SQL = with_flat(
    f"SELECT confidence, nitrogen_level, {ALARM_SQL} AS alarm_status FROM flat WHERE confidence > 2"
)


def action_lookup_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each detection's alarm grade with its field action."""
    alarm = alarm_level("confidence", "nitrogen_level")
    return triage.filter_detections(flat_readings(spark, tables)).select(
        alarm.alias("alarm_status"), action_for(alarm).alias("mine_status")
    )


ACTION_LOOKUP_SQL = with_flat(
    f"SELECT alarm_status, {ACTION_SQL} AS mine_status "
    f"FROM (SELECT {ALARM_SQL} AS alarm_status FROM flat WHERE confidence > 2)"
)


def false_alarm_report(spark: SparkSession, tables: str) -> DataFrame:
    """Clutter objects with position, size, material and depth class."""
    return triage.false_alarm_report(flat_readings(spark, tables))


FALSE_ALARM_REPORT_SQL = with_flat(
    f"SELECT latitude, longitude, height, length, {MATERIAL_SQL} AS type_of_material, "
    f"{DEPTH_SQL} AS depth FROM flat WHERE confidence <= 2"
)


def detection_report(spark: SparkSession, tables: str) -> DataFrame:
    """Probable hazards classed and graded, ordered by position: the main report."""
    return triage.detection_report(flat_readings(spark, tables))


_DETECTIONS_SQL = (
    f"SELECT latitude, longitude, height, length, {MATERIAL_SQL} AS type_of_material, "
    f"{DEPTH_SQL} AS depth, alarm_status, {ACTION_SQL} AS mine_status "
    f"FROM (SELECT *, {ALARM_SQL} AS alarm_status FROM flat WHERE confidence > 2)"
)
DETECTION_REPORT_SQL = with_flat(
    _DETECTIONS_SQL + " ORDER BY latitude ASC NULLS FIRST, longitude ASC NULLS FIRST"
)


def sort_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Flat detections ordered by latitude, then longitude, NULLs first."""
    return triage.sort_by_position(triage.filter_detections(flat_readings(spark, tables)))


SORT_BY_POSITION_SQL = with_flat(
    f"SELECT {_FLAT} FROM flat WHERE confidence > 2 "
    "ORDER BY latitude ASC NULLS FIRST, longitude ASC NULLS FIRST"
)


def preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the detection report, values in full."""
    return triage.preview(triage.detections(flat_readings(spark, tables)), n)


def sql_view(spark: SparkSession, tables: str, view: str = "minedsensortable") -> DataFrame:
    """Run the environment query through SQL on readings exposed under ``view``.

    The name is dropped again before returning; the returned frame keeps
    the plan it was analysed with. Field names in the query are resolved
    without regard to case, as Spark SQL does by default.
    """
    read_table(spark, tables, READINGS).createOrReplaceTempView(view)
    try:
        return spark.sql(
            "SELECT DISTINCT emi_frequency AS emi_frequency, gpr_bandwidth AS gpr_bandwidth, "
            "Cover AS cover, Soil.Moisture AS soil_moisture, Soil.Type AS soil_type, "
            f"Weather AS weather, Destination AS destination FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)

