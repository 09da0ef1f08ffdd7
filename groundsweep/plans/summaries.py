"""Summary jobs over readings: environments, counts, totals and their breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundsweep.operators import summaries
from groundsweep.plans.common import ALARM_SQL, DEPTH_SQL, MATERIAL_SQL, TOTALS_SQL, flat_readings, with_flat

_ENV = "emi_frequency, gpr_bandwidth, cover, soil_moisture, soil_type, weather, destination"
_BATCH_SQL = "CAST(epoch_us(received_at) // 10000000 AS BIGINT)"


def environment_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sensor settings and ground conditions over all readings."""
    return summaries.environment_snapshot(flat_readings(spark, tables))


ENVIRONMENT_SNAPSHOT_SQL = with_flat(f"SELECT DISTINCT {_ENV} FROM flat")


def environment_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct environments per 10-second arrival batch."""
    return summaries.environment_per_batch(flat_readings(spark, tables))


ENVIRONMENT_PER_BATCH_SQL = with_flat(f"SELECT DISTINCT {_BATCH_SQL} AS batch_id, {_ENV} FROM flat")


def alarm_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Detections per alarm grade: high, moderate, low."""
    return summaries.alarm_counts(flat_readings(spark, tables))


ALARM_COUNTS_SQL = with_flat(
    "SELECT high_alarms, moderate_alarms, low_alarms FROM (SELECT " + TOTALS_SQL + " FROM flat)"
)


def false_alarm_count(spark: SparkSession, tables: str) -> DataFrame:
    """Readings judged to be clutter."""
    return summaries.false_alarm_count(flat_readings(spark, tables))


FALSE_ALARM_COUNT_SQL = with_flat("SELECT CAST(count_if(coalesce(confidence <= 2, false)) AS BIGINT) AS false_alarms FROM flat")


def observation_count(spark: SparkSession, tables: str) -> DataFrame:
    """Readings received."""
    return summaries.observation_count(flat_readings(spark, tables))


OBSERVATION_COUNT_SQL = with_flat("SELECT CAST(count(*) AS BIGINT) AS total_messages FROM flat")


def summary_report(spark: SparkSession, tables: str) -> DataFrame:
    """The five totals under their printed labels."""
    return summaries.summary_report(flat_readings(spark, tables))


SUMMARY_REPORT_SQL = with_flat(
    "SELECT metric, value FROM (SELECT " + TOTALS_SQL + " FROM flat) t, LATERAL (VALUES "
    "('Total messages', t.total_messages), "
    "('No. of High Priority Land Mines', t.high_alarms), "
    "('No. of Moderate Priority Land Mines', t.moderate_alarms), "
    "('No. of Low Priority Land Mines', t.low_alarms), "
    "('No. of False Alarms', t.false_alarms)) AS v(metric, value)"
)


def cumulative_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The five totals after each non-empty arrival batch."""
    return summaries.cumulative_summary(flat_readings(spark, tables))


CUMULATIVE_SUMMARY_SQL = with_flat(
    "SELECT batch_id, "
    + ", ".join(
        f"CAST(sum({c}) OVER (ORDER BY batch_id) AS BIGINT) AS {c}"
        for c in ["total_messages", "high_alarms", "moderate_alarms", "low_alarms", "false_alarms"]
    )
    + f" FROM (SELECT {_BATCH_SQL} AS batch_id, " + TOTALS_SQL + " FROM flat GROUP BY 1)"
)


def summary_by_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """The five totals per probe."""
    return summaries.summary_by_sensor(flat_readings(spark, tables))


SUMMARY_BY_SENSOR_SQL = with_flat("SELECT guid, " + TOTALS_SQL + " FROM flat GROUP BY guid")


def summary_by_environment(spark: SparkSession, tables: str) -> DataFrame:
    """The five totals per soil type, moisture, cover and weather."""
    return summaries.summary_by_environment(flat_readings(spark, tables))


SUMMARY_BY_ENVIRONMENT_SQL = with_flat(
    "SELECT soil_type, soil_moisture, cover, weather, " + TOTALS_SQL
    + " FROM flat GROUP BY soil_type, soil_moisture, cover, weather"
)


def detections_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Detections per material, depth class and alarm grade."""
    return summaries.detections_by_class(flat_readings(spark, tables))


DETECTIONS_BY_CLASS_SQL = with_flat(
    f"SELECT {MATERIAL_SQL} AS type_of_material, {DEPTH_SQL} AS depth, {ALARM_SQL} AS alarm_status, "
    "CAST(count(*) AS BIGINT) AS detections FROM flat WHERE confidence > 2 GROUP BY ALL"
)
