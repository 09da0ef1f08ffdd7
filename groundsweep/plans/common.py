"""Shared pieces of the jobs: flat readings from a folder, and their SQL counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundsweep.operators.flatten import flatten_readings
from groundsweep.sources.tables import READINGS, read_table


def flat_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Flat readings of ``<tables>/readings.parquet``."""
    return flatten_readings(read_table(spark, tables, READINGS))


# Flat readings in DuckDB SQL, over a view named ``readings``. Used as the
# first step of the reference SQL of the reading reports.
FLAT_READINGS_SQL = r"""
SELECT
  EMI_frequency AS emi_frequency,
  GPR_bandwidth AS gpr_bandwidth,
  cover,
  destination,
  guid,
  weather,
  struct_extract(soil, 'moisture') AS soil_moisture,
  struct_extract(soil, 'type') AS soil_type,
  struct_extract(payload, 'format') AS payload_format,
  CASE WHEN regexp_full_match(eventTime,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z')
       THEN try_cast(replace(eventTime, 'Z', '') AS TIMESTAMP) END AS event_time,
  payload.data.latitude AS latitude,
  payload.data.longitude AS longitude,
  payload.data.depth AS depth_cm,
  payload.data.length AS length,
  payload.data.height AS height,
  payload.data.nitrogenLevel AS nitrogen_level,
  payload.data.metal AS metal,
  payload.data.confidence AS confidence,
  timezone('UTC', received_at) AS received_at
FROM readings
"""

MATERIAL_SQL = """CASE metal WHEN 0 THEN 'Plastic' WHEN 1 THEN 'Partial Metal' WHEN 2 THEN 'Metal' END"""
DEPTH_SQL = """CASE WHEN depth_cm <= 3 THEN 'Surfaced' WHEN depth_cm > 3 THEN 'Buried' END"""
ALARM_SQL = """CASE WHEN confidence = 6 AND nitrogen_level = 'high' THEN 'High Alarm'
     WHEN confidence < 6 AND nitrogen_level = 'high' THEN 'Moderate Alarm'
     WHEN confidence < 6 AND nitrogen_level = 'low' THEN 'Low Alarm'
     ELSE 'Insufficient Data' END"""
ACTION_SQL = """CASE alarm_status WHEN 'High Alarm' THEN 'ALERT:Start Detonation'
     WHEN 'Moderate Alarm' THEN 'Start Detonation after High Alarm'
     ELSE 'More data needed' END"""

# The five totals over a relation of flat readings, as DuckDB aggregates.
TOTALS_SQL = f"""
  CAST(count(*) AS BIGINT) AS total_messages,
  CAST(count_if(coalesce(confidence > 2 AND ({ALARM_SQL}) = 'High Alarm', false)) AS BIGINT) AS high_alarms,
  CAST(count_if(coalesce(confidence > 2 AND ({ALARM_SQL}) = 'Moderate Alarm', false)) AS BIGINT)
    AS moderate_alarms,
  CAST(count_if(coalesce(confidence > 2 AND ({ALARM_SQL}) = 'Low Alarm', false)) AS BIGINT) AS low_alarms,
  CAST(count_if(coalesce(confidence <= 2, false)) AS BIGINT) AS false_alarms"""


def with_flat(select_sql: str) -> str:
    """Reference SQL that reads flat readings as ``flat``."""
    return f"WITH flat AS ({FLAT_READINGS_SQL})\n{select_sql}"
