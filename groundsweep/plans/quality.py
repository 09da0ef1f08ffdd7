"""Data-quality jobs over readings: bandwidth checks and field-domain violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundsweep.operators import quality
from groundsweep.plans.common import flat_readings, with_flat
from groundsweep.schema import FLAT_COLUMNS

_EXPECTED_SQL = (
    "CAST(CASE WHEN soil_type = 'clay' AND soil_moisture = 'wet' THEN 500 "
    "WHEN soil_type = 'sand' AND soil_moisture = 'dry' THEN 2000 ELSE 1000 END AS INTEGER)"
)
_OK_SQL = (
    f"coalesce(regexp_full_match(trim(gpr_bandwidth), '[+-]?[0-9]+') "
    f"AND try_cast(trim(gpr_bandwidth) AS BIGINT) = {_EXPECTED_SQL}, false)"
)


def bandwidth_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's soil, reported bandwidth, implied bandwidth and whether they agree."""
    checked = quality.with_bandwidth_check(flat_readings(spark, tables))
    return checked.select("soil_type", "soil_moisture", "gpr_bandwidth", "expected_bandwidth", "bandwidth_ok")


BANDWIDTH_CHECK_SQL = with_flat(
    f"SELECT soil_type, soil_moisture, gpr_bandwidth, {_EXPECTED_SQL} AS expected_bandwidth, "
    f"{_OK_SQL} AS bandwidth_ok FROM flat"
)


def bandwidth_mismatch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per soil condition: readings and bandwidth mismatches."""
    return quality.bandwidth_mismatch_summary(flat_readings(spark, tables))


BANDWIDTH_MISMATCH_SUMMARY_SQL = with_flat(
    f"SELECT soil_type, soil_moisture, CAST(count(*) AS BIGINT) AS readings, "
    f"CAST(count_if(NOT {_OK_SQL}) AS BIGINT) AS mismatches FROM flat GROUP BY soil_type, soil_moisture"
)


def validate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Flat readings with the names of the field domains each one breaks."""
    return quality.validate_readings(flat_readings(spark, tables))


def _fail(column: str, ok: str) -> str:
    return f"CASE WHEN {column} IS NULL OR NOT ({ok}) THEN '{column}' END"


_CHECKS_SQL = [
    _fail("guid", "guid <> ''"),
    _fail("destination", "destination <> ''"),
    _fail("payload_format", "payload_format <> ''"),
    _fail("gpr_bandwidth", "coalesce(regexp_full_match(gpr_bandwidth, '[0-9]+') AND "
                           "try_cast(gpr_bandwidth AS BIGINT) BETWEEN 500 AND 2000, false)"),
    _fail("emi_frequency", "emi_frequency = '75'"),
    _fail("weather", "weather IN ('clear', 'overcast', 'rain')"),
    _fail("soil_type", "soil_type IN ('clay', 'sand', 'silt', 'loam')"),
    _fail("soil_moisture", "soil_moisture IN ('wet', 'dry')"),
    _fail("cover", "cover IN ('none', 'vegetative', 'rocks', 'water')"),
    _fail("event_time", "true"),
    _fail("latitude", "latitude BETWEEN 13.82 AND 13.842828"),
    _fail("longitude", "longitude BETWEEN 109.0 AND 109.136699"),
    _fail("depth_cm", "depth_cm BETWEEN 0 AND 7"),
    _fail("length", "length BETWEEN 0 AND 30"),
    _fail("height", "height BETWEEN 0 AND 20"),
    _fail("nitrogen_level", "nitrogen_level IN ('low', 'high')"),
    _fail("metal", "metal IN (0, 1, 2)"),
    _fail("confidence", "confidence BETWEEN 0 AND 6"),
]

VALIDATE_READINGS_SQL = with_flat(
    f"SELECT {', '.join(FLAT_COLUMNS)}, "
    f"list_filter([{', '.join(_CHECKS_SQL)}], lambda x: x IS NOT NULL) AS violations FROM flat"
)


def violation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Readings failing each field-domain check, for checks that fail at least once."""
    return quality.violation_summary(flat_readings(spark, tables))


VIOLATION_SUMMARY_SQL = with_flat(
    "SELECT violation, CAST(count(*) AS BIGINT) AS failing_rows FROM ("
    f"SELECT unnest(list_filter([{', '.join(_CHECKS_SQL)}], lambda x: x IS NOT NULL)) AS violation FROM flat"
    ") GROUP BY violation"
)
