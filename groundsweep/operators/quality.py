"""Data-quality checks: implied radar bandwidth and documented field domains.

Checks flag rows and never drop them, so a dashboard can count problems
without losing the readings that carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundsweep.functions.rules import bandwidth_ok, expected_bandwidth

# Allowed text values of the categorical fields.
WEATHER_VALUES = ["clear", "overcast", "rain"]
SOIL_TYPE_VALUES = ["clay", "sand", "silt", "loam"]
SOIL_MOISTURE_VALUES = ["wet", "dry"]
COVER_VALUES = ["none", "vegetative", "rocks", "water"]
NITROGEN_VALUES = ["low", "high"]
METAL_VALUES = [0, 1, 2]

# Inclusive numeric bounds of the documented domains.
DEFAULT_BOUNDS = {
    "gpr_bandwidth": (500, 2000),
    "latitude": (13.82, 13.842828),
    "longitude": (109.0, 109.136699),
    "depth_cm": (0.0, 7.0),
    "length": (0.0, 30.0),
    "height": (0.0, 20.0),
    "confidence": (0, 6),
}


def with_bandwidth_check(flat: DataFrame) -> DataFrame:
    """Add ``expected_bandwidth`` from the soil and ``bandwidth_ok`` for the reported value."""
    expected = expected_bandwidth("soil_type", "soil_moisture")
    return flat.withColumn("expected_bandwidth", expected).withColumn(
        "bandwidth_ok", bandwidth_ok("gpr_bandwidth", F.col("expected_bandwidth"))
    )


def bandwidth_mismatch_summary(flat: DataFrame) -> DataFrame:
    """Per (soil type, moisture): readings, and those whose bandwidth the soil does not imply."""
    ok = bandwidth_ok("gpr_bandwidth", expected_bandwidth("soil_type", "soil_moisture"))
    return flat.groupBy("soil_type", "soil_moisture").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(~ok).alias("mismatches")
    )


def _fails(value: Column, ok: Column) -> Column:
    return F.when(value.isNull(), F.lit(True)).otherwise(~ok)


def domain_checks(bounds: dict | None = None) -> list[tuple[str, Column]]:
    """(column name, failure condition) for every documented domain, in report order."""
    b = dict(DEFAULT_BOUNDS)
    b.update(bounds or {})
    c = F.col

    def between(name: str) -> Column:
        lo, hi = b[name]
        return c(name).between(F.lit(lo), F.lit(hi))

    digits = c("gpr_bandwidth").rlike(r"^[0-9]+\z")
    bandwidth = c("gpr_bandwidth").try_cast("bigint")
    lo_bw, hi_bw = b["gpr_bandwidth"]
    checks = [
        ("guid", c("guid") != ""),
        ("destination", c("destination") != ""),
        ("payload_format", c("payload_format") != ""),
        ("gpr_bandwidth", digits & F.coalesce(bandwidth.between(lo_bw, hi_bw), F.lit(False))),
        ("emi_frequency", c("emi_frequency") == "75"),
        ("weather", c("weather").isin(WEATHER_VALUES)),
        ("soil_type", c("soil_type").isin(SOIL_TYPE_VALUES)),
        ("soil_moisture", c("soil_moisture").isin(SOIL_MOISTURE_VALUES)),
        ("cover", c("cover").isin(COVER_VALUES)),
        ("event_time", F.lit(True)),
        ("latitude", between("latitude")),
        ("longitude", between("longitude")),
        ("depth_cm", between("depth_cm")),
        ("length", between("length")),
        ("height", between("height")),
        ("nitrogen_level", c("nitrogen_level").isin(NITROGEN_VALUES)),
        ("metal", c("metal").isin(METAL_VALUES)),
        ("confidence", between("confidence")),
    ]
    return [(name, _fails(c(name), ok)) for name, ok in checks]


def validate_readings(flat: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Add ``violations``: the names of the columns whose domain check fails, in order."""
    flags = [F.when(fails, F.lit(name)) for name, fails in domain_checks(bounds)]
    return flat.withColumn("violations", F.array_compact(F.array(*flags)))


def violation_summary(flat: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Rows failing each check, for checks that fail at least once.

    One aggregation counts every check at once; the wide row is then turned
    into (violation, failing_rows) pairs.
    """
    checks = domain_checks(bounds)
    counted = flat.agg(*[F.count_if(fails).alias(name) for name, fails in checks])
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return counted.selectExpr(
        f"stack({len(checks)}, {pairs}) AS (violation, failing_rows)"
    ).where(F.col("failing_rows") > 0)
