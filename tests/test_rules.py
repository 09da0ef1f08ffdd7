"""Rule boundaries and text helpers on small hand-built rows, NULLs and odd spellings included."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from groundsweep.functions import (
    action_for,
    alarm_level,
    arrival_batch,
    bandwidth_ok,
    depth_class,
    expected_bandwidth,
    float_text,
    material_class,
    parse_event_time,
    strip_all_whitespace,
    trim_whitespace,
)


def test_material_class(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (-1,), (None,)], "metal bigint")
    got = {r.metal: r.m for r in df.select("metal", material_class("metal").alias("m")).collect()}
    assert got == {0: "Plastic", 1: "Partial Metal", 2: "Metal", 3: None, -1: None, None: None}


def test_depth_class_boundaries(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (3.0,), (3.01,), (7.0,), (None,)], "d double")
    got = {r.d: r.c for r in df.select("d", depth_class("d").alias("c")).collect()}
    assert got == {-1.0: "Surfaced", 0.0: "Surfaced", 3.0: "Surfaced", 3.01: "Buried", 7.0: "Buried", None: None}


def test_alarm_and_action_truth_table(spark):
    rows = [
        (3, "high", "Moderate Alarm", "Start Detonation after High Alarm"),
        (5, "high", "Moderate Alarm", "Start Detonation after High Alarm"),
        (3, "low", "Low Alarm", "More data needed"),
        (5, "low", "Low Alarm", "More data needed"),
        (6, "high", "High Alarm", "ALERT:Start Detonation"),
        (6, "low", "Insufficient Data", "More data needed"),
        (7, "high", "Insufficient Data", "More data needed"),
        (4, None, "Insufficient Data", "More data needed"),
        (4, "HIGH", "Insufficient Data", "More data needed"),
        (4, " high", "Insufficient Data", "More data needed"),
        (4, "medium", "Insufficient Data", "More data needed"),
        (None, "high", "Insufficient Data", "More data needed"),
    ]
    df = spark.createDataFrame(rows, "c bigint, n string, alarm string, action string")
    out = df.select("alarm", "action", alarm_level("c", "n").alias("a"))
    out = out.select("alarm", "action", "a", action_for("a").alias("b")).collect()
    for r in out:
        assert (r.a, r.b) == (r.alarm, r.action)


def test_action_for_null_grade(spark):
    df = spark.createDataFrame([(None,)], "a string")
    assert df.select(action_for("a")).first()[0] == "More data needed"


def test_event_time_parsing(spark):
    rows = [
        ("2026-03-02T03:43:29.845445Z", dt.datetime(2026, 3, 2, 3, 43, 29, 845445)),
        ("2026-03-02T03:43:29Z", dt.datetime(2026, 3, 2, 3, 43, 29)),
        ("2026-03-02T03:43:29.8Z", dt.datetime(2026, 3, 2, 3, 43, 29, 800000)),
        ("2026-02-30T03:43:29Z", None),
        ("2026-03-02T24:00:00Z", None),
        ("2026-03-02 03:43:29Z", None),
        ("2026-03-02T03:43:29.1234567Z", None),
        ("2026-03-02T03:43:29+01:00", None),
        ("", None),
        (None, None),
        ("garbage", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [r[1] for r in rows]


def test_float_text_is_shortest_plain_decimal(spark):
    values = [13.83754, 109.01567, 109.0, 0.0, 13.8212345, 1.0e-5, 13.842828, 109.136699]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(F.col("x").cast("float").alias("f"))
    got = [r.t for r in df.select(float_text("f").alias("t")).collect()]
    expected = []
    for v in values:
        rounded = np.float32(round(float(np.float32(v)), 6))
        expected.append(np.format_float_positional(rounded, unique=True, trim="0"))
    assert got == expected
    assert got[:4] == ["13.83754", "109.01567", "109.0", "0.0"]


def test_expected_bandwidth_and_check(spark):
    rows = [
        ("clay", "wet", "500", 500, True),
        ("clay", "wet", " 500 ", 500, True),
        ("sand", "dry", "2000", 2000, True),
        ("silt", "dry", "1000", 1000, True),
        ("Clay", "wet", "500", 1000, False),
        (None, None, "1000", 1000, True),
        ("loam", "wet", "1500", 1000, False),
        ("loam", "wet", "n/a", 1000, False),
        ("loam", "wet", None, 1000, False),
        ("loam", "wet", "1000.0", 1000, False),
    ]
    df = spark.createDataFrame(rows, "t string, m string, bw string, exp int, ok boolean")
    e = expected_bandwidth("t", "m")
    for r in df.select("exp", "ok", e.alias("e"), bandwidth_ok("bw", e).alias("o")).collect():
        assert (r.e, r.o) == (r.exp, r.ok)


def test_whitespace_helpers(spark):
    text = "  {\t\"cover\": \"tall grass \"}\r\n\x1c"
    df = spark.createDataFrame([(text,), ("   ",), (None,)], "s string")
    rows = df.select(strip_all_whitespace("s").alias("a"), trim_whitespace("s").alias("b")).collect()
    assert rows[0].a == '{"cover":"tallgrass"}'
    assert rows[0].b == '{\t"cover": "tall grass "}'
    assert rows[1].a == "" and rows[1].b == ""
    assert rows[2].a is None
    twice = df.select(strip_all_whitespace(strip_all_whitespace("s")).alias("x")).collect()
    assert [r.x for r in twice] == [r.a for r in rows]


def test_arrival_batch(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 0, 0, 9, 999999),), (dt.datetime(2026, 3, 2, 0, 0, 10),)], "t timestamp"
    )
    got = [r.b for r in df.select(arrival_batch("t").alias("b")).collect()]
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) // 10
    assert got == [base, base + 1]
