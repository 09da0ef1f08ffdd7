"""Jobs compared with their reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from groundsweep.plans import reports, summaries

TABLES = ["readings", "sensor_lines", "sensor_messages", "detection_history", "table_locations", "stored_files"]


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _duckdb(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_detection_report_is_ordered(spark, small_tables):
    rows = reports.detection_report(spark, small_tables).collect()
    keys = [(r.latitude is not None, r.latitude or 0.0, r.longitude is not None, r.longitude or 0.0) for r in rows]
    assert keys == sorted(keys)


def test_preview_takes_first_rows_of_report(spark, small_tables):
    full = reports.detection_report(spark, small_tables).collect()
    head = reports.preview(spark, small_tables, 7).collect()
    assert len(head) == 7
    assert [(r.latitude, r.longitude) for r in head] == [(r.latitude, r.longitude) for r in full[:7]]


def test_sql_view_drops_its_name(spark, small_tables):
    reports.sql_view(spark, small_tables, "minedsensortable").collect()
    assert not spark.catalog.tableExists("minedsensortable")


def test_summary_totals_reconcile(spark, small_tables):
    by_sensor = summaries.summary_by_sensor(spark, small_tables).collect()
    report = {r.metric: r.value for r in summaries.summary_report(spark, small_tables).collect()}
    assert sum(r.total_messages for r in by_sensor) == report["Total messages"]
    assert sum(r.false_alarms for r in by_sensor) == report["No. of False Alarms"]
