"""Triage rules as Spark column expressions.

All rules are plain ``CASE`` expressions, so they stay inside whole-stage
code generation and Catalyst can fold and push them like any other
predicate. Comparisons are exact: case and surrounding spaces matter, and a
NULL input never matches a branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confidence at or below this value is clutter; above it, a probable hazard.
FALSE_ALARM_MAX_CONFIDENCE = 2
# The confidence a reading needs, with high nitrogen, for the top alarm.
HIGH_ALARM_CONFIDENCE = 6
# Depth in centimetres up to which an object counts as surfaced.
SURFACED_MAX_DEPTH_CM = 3

# Material names by metal code: 0 none, 1 low, 2 high.
MATERIAL_BY_METAL = {0: "Plastic", 1: "Partial Metal", 2: "Metal"}

# Alarm grades.
HIGH_ALARM = "High Alarm"
MODERATE_ALARM = "Moderate Alarm"
LOW_ALARM = "Low Alarm"
INSUFFICIENT_DATA = "Insufficient Data"

# Field action for each alarm grade; any other grade gets the default.
ACTION_BY_ALARM = {
    HIGH_ALARM: "ALERT:Start Detonation",
    MODERATE_ALARM: "Start Detonation after High Alarm",
}
DEFAULT_ACTION = "More data needed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_false_alarm(confidence: Column | str) -> Column:
    """True for clutter: confidence not null and at most 2."""
    return _col(confidence) <= F.lit(FALSE_ALARM_MAX_CONFIDENCE)


def is_detection(confidence: Column | str) -> Column:
    """True for a probable hazard: confidence not null and above 2."""
    return _col(confidence) > F.lit(FALSE_ALARM_MAX_CONFIDENCE)


def material_class(metal: Column | str) -> Column:
    """Material name for a metal code; NULL for unknown codes and NULL."""
    m = _col(metal)
    expr = None
    for code, name in MATERIAL_BY_METAL.items():
        expr = (F.when(m == code, name) if expr is None else expr.when(m == code, name))
    return expr


def depth_class(depth_cm: Column | str) -> Column:
    """'Surfaced' at or above 3 cm deep, 'Buried' below, NULL when unknown."""
    d = _col(depth_cm)
    return F.when(d <= SURFACED_MAX_DEPTH_CM, "Surfaced").when(
        d > SURFACED_MAX_DEPTH_CM, "Buried"
    )


def alarm_level(confidence: Column | str, nitrogen_level: Column | str) -> Column:
    """Alarm grade from confidence and nitrogen level.

    Confidence 6 with high nitrogen is a High Alarm; below 6 high nitrogen is
    Moderate and low nitrogen is Low. Everything else, including confidence
    6 with low nitrogen, other spellings and NULLs, is Insufficient Data.
    """
    c, n = _col(confidence), _col(nitrogen_level)
    return (
        F.when((c == HIGH_ALARM_CONFIDENCE) & (n == "high"), HIGH_ALARM)
        .when((c < HIGH_ALARM_CONFIDENCE) & (n == "high"), MODERATE_ALARM)
        .when((c < HIGH_ALARM_CONFIDENCE) & (n == "low"), LOW_ALARM)
        .otherwise(INSUFFICIENT_DATA)
    )


def action_for(alarm_status: Column | str) -> Column:
    """Field action for an alarm grade, with a default for anything else."""
    a = _col(alarm_status)
    expr = None
    for grade, action in ACTION_BY_ALARM.items():
        expr = F.when(a == grade, action) if expr is None else expr.when(a == grade, action)
    return expr.otherwise(DEFAULT_ACTION)


def graded_count(confidence: Column | str, alarm_status: Column | str, grade: str) -> Column:
    """Aggregate: detections of one grade (the confidence guard is kept)."""
    return F.count_if(is_detection(confidence) & (_col(alarm_status) == grade))


def report_totals(confidence: Column | str = "confidence",
                  nitrogen_level: Column | str = "nitrogen_level") -> list[Column]:
    """The five report totals as aggregate columns, for one pass over readings.

    ``total_messages`` counts every row; the three grades count detections
    only; ``false_alarms`` counts clutter. Insufficient-data detections and
    NULL confidences appear in the total only.
    """
    alarm = alarm_level(confidence, nitrogen_level)
    return [
        F.count(F.lit(1)).alias("total_messages"),
        graded_count(confidence, alarm, HIGH_ALARM).alias("high_alarms"),
        graded_count(confidence, alarm, MODERATE_ALARM).alias("moderate_alarms"),
        graded_count(confidence, alarm, LOW_ALARM).alias("low_alarms"),
        F.count_if(is_false_alarm(confidence)).alias("false_alarms"),
    ]


TOTAL_COLUMNS = ["total_messages", "high_alarms", "moderate_alarms", "low_alarms", "false_alarms"]

# Printed labels of the five totals, in report order.
SUMMARY_LABELS = [
    ("Total messages", "total_messages"),
    ("No. of High Priority Land Mines", "high_alarms"),
    ("No. of Moderate Priority Land Mines", "moderate_alarms"),
    ("No. of Low Priority Land Mines", "low_alarms"),
    ("No. of False Alarms", "false_alarms"),
]


def expected_bandwidth(soil_type: Column | str, soil_moisture: Column | str) -> Column:
    """Radar bandwidth in MHz that the soil implies: wet clay 500, dry sand 2000, else 1000."""
    t, m = _col(soil_type), _col(soil_moisture)
    return (
        F.when((t == "clay") & (m == "wet"), F.lit(500))
        .when((t == "sand") & (m == "dry"), F.lit(2000))
        .otherwise(F.lit(1000))
        .cast("int")
    )


def bandwidth_ok(gpr_bandwidth: Column | str, expected: Column) -> Column:
    """True when the reported bandwidth, spaces trimmed, is an integer equal to ``expected``."""
    text = F.trim(_col(gpr_bandwidth))
    is_integer = text.rlike(r"^[+-]?[0-9]+\z")
    value = text.try_cast("bigint")
    return F.coalesce(is_integer & (value == expected.cast("bigint")), F.lit(False))
