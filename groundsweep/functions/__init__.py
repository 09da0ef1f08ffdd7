"""Column-level rules and helpers, all built from Spark's own functions."""

from groundsweep.functions.rules import (
    action_for,
    alarm_level,
    bandwidth_ok,
    depth_class,
    expected_bandwidth,
    is_detection,
    is_false_alarm,
    material_class,
    report_totals,
)
from groundsweep.functions.text import (
    float_text,
    marker_popup,
    strip_all_whitespace,
    trim_whitespace,
    utf8_text,
)
from groundsweep.functions.time import arrival_batch, parse_event_time

__all__ = [
    "action_for",
    "alarm_level",
    "arrival_batch",
    "bandwidth_ok",
    "depth_class",
    "expected_bandwidth",
    "float_text",
    "is_detection",
    "is_false_alarm",
    "marker_popup",
    "material_class",
    "parse_event_time",
    "report_totals",
    "strip_all_whitespace",
    "trim_whitespace",
    "utf8_text",
]
