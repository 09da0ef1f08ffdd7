"""Close detections, hazard sites, survey passes, repaired history and unused folders on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from conftest import scratch
from groundsweep.operators import proximity, repair, retention, surveys
from groundsweep.schema import HISTORY_SCHEMA

ACTIONS = ["More data needed", "Start Detonation after High Alarm", "ALERT:Start Detonation"]


def detections(spark, places):
    rows = [(lat, lon, float(k), None, None, "Buried", "x", ACTIONS[k % 3], "s", k % 3) for k, (lat, lon) in enumerate(places)]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def apart(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def scattered(seed):
    pick = random.Random(seed)
    # Around a field, the date line, both poles and the origin; most within a few metres of others.
    centres = [(13.83, 109.05), (10.0, 180.0), (10.0, -180.0), (90.0, 0.0), (89.99999, 170.0), (-90.0, 5.0), (0.0, 0.0)]
    places = []
    for lat, lon in centres:
        for _ in range(25):
            a, b = lat + pick.uniform(-8e-5, 8e-5), lon + pick.uniform(-8e-5, 8e-5)
            places.append((max(-90.0, min(90.0, a)), max(-180.0, min(180.0, b))))
    return places + [(13.83, 109.05)] * 30 + [(None, 1.0), (math.nan, 1.0), (91.0, 0.0), (109.0, 13.8)]


@pytest.fixture
def odd_history(spark):
    found = detections(spark, scattered(5))
    return found.union(found.where("height < 10"))  # repeated rows are one detection


@pytest.mark.parametrize("limit,block", [(3.0, 2048), (3.0, 7), (40.0, 16), (0.0, 7)])
def test_close_pairs_and_sites_equal_brute_force(odd_history, limit, block):
    found = [r for r in odd_history.distinct().collect()
             if r.latitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180]
    site = list(range(len(found)))
    pairs = Counter()
    for i, a in enumerate(found):
        for j in range(i):
            b = found[j]
            if apart((a.latitude, a.longitude), (b.latitude, b.longitude)) <= limit:
                sides = sorted((r.latitude, r.longitude, r.stream_id, r.batch_id) for r in (a, b))
                pairs[tuple(sides)] += 1
                old, new = site[i], site[j]
                site = [new if s == old else s for s in site]
    got = proximity.detections_near(odd_history, limit, block).collect()
    assert Counter(((r.latitude_a, r.longitude_a, r.stream_id_a, r.batch_id_a),
                    (r.latitude_b, r.longitude_b, r.stream_id_b, r.batch_id_b)) for r in got) == pairs
    expected = set()
    for s in set(site):
        rows = [r for r, at in zip(found, site) if at == s]
        expected.add((*min((r.latitude, r.longitude) for r in rows), len(rows), len({r.batch_id for r in rows}),
                      max((r.mine_status for r in rows), key=ACTIONS.index)))
    assert {tuple(r) for r in proximity.hazard_sites(odd_history, limit, block).collect()} == expected


@pytest.mark.parametrize("columns", [
    ["*"],
    ["latitude", "longitude"],
])
def test_rows_multiplied_for_their_neighbours_are_not_broadcast(spark, columns):
    folder = scratch() + "/history"
    detections(spark, scattered(5)).write.parquet(folder)
    pairs = proximity._close_pairs(proximity.located_detections(spark.read.parquet(folder)).select(*columns), 3.0, 2048)
    joins = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [cube" in line and ", i#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_thousands_of_detections_at_one_position_are_one_site(spark):
    sites = proximity.hazard_sites(detections(spark, [(13.83, 109.05)] * 20_000 + [(13.9, 109.0)])).collect()
    assert sorted(r.detections for r in sites) == [1, 20_000]


def test_a_chain_of_links_is_one_site(spark):
    chain = [(13.0 + k * 2.5e-5, 109.0) for k in range(60)]  # 2.8 m from one to the next
    assert [r.detections for r in proximity.hazard_sites(detections(spark, chain)).collect()] == [60]
    assert proximity.hazard_sites(detections(spark, [])).count() == 0


def test_a_pause_of_exactly_ten_minutes_does_not_split(spark):
    start, ten = datetime(2024, 5, 1, 12, 3), timedelta(minutes=10)
    times = [start, start, start + ten, start + 2 * ten + timedelta(microseconds=1)]
    rows = [(guid, c, t) for guid in ("a", " a", "", None) for t, c in zip(times, (3, 2, None, 6))]
    got = surveys.survey_passes(spark.createDataFrame(rows, "guid string, confidence long, received_at timestamp")).collect()
    assert sorted((str(r.guid), r.readings, r.detections, r.false_alarms) for r in got) == sorted(
        (g, *counts) for g in ("a", " a", "", "None") for counts in ((3, 1, 1), (1, 1, 0)))


def test_coverage_lists_every_cell(spark):
    rows = [(13.821, 109.0, "a", 3, None), (13.8209999, 109.0, "b", 1, None), (13.82, 109.136699, None, None, None),
            (13.8428284, 109.0, "a", 3, None), (13.842829, 109.0, "a", 3, None), (None, 109.0, "a", 3, None),
            (math.nan, math.inf, "a", 3, None), (1e300, 109.0, "a", 3, None)]
    got = surveys.survey_coverage(spark.createDataFrame(
        rows, "latitude double, longitude double, guid string, confidence long, received_at timestamp")).collect()
    assert len(got) == 3_151
    assert {(r.lat_cell, r.lon_cell, r.readings, r.detections, r.probes) for r in got if r.readings} == {
        (13821, 109000, 2, 1, 2), (13820, 109136, 1, 0, 0), (13842, 109000, 1, 1, 1)}


def history_row(depth="Buried", alarm="High Alarm", batch=1, height=1.0):
    return (1.0, 2.0, height, None, None, depth, alarm, "?", "s", batch)


def test_batches_written_twice_are_halved_and_real_repeats_stay(spark):
    rows = [history_row()] * 4 + [history_row(height=2.0)] * 6 + [history_row(batch=2)] * 3 + [history_row(batch=2, height=9.0)]
    got = Counter((r.batch_id, r.height) for r in repair.repaired(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect())
    assert got == {(1, 1.0): 2, (1, 2.0): 3, (2, 1.0): 3, (2, 9.0): 1}


def test_many_copies_of_one_row_are_written_out(spark):
    rows = spark.createDataFrame([history_row()], HISTORY_SCHEMA).crossJoin(spark.range(25_001)).drop("id")
    other = spark.createDataFrame([history_row(height=2.0)], HISTORY_SCHEMA)
    assert repair.without_repeated_writes(rows.union(other)).count() == 25_002


@pytest.mark.parametrize("old,new", [("4.52", "Buried"), ("3.00", "Surfaced"), ("3.0000000000000000001", "Buried"), ("-7", "Surfaced"),
                                     ("2.9", "Surfaced"), ("0003", "Surfaced"), ("30", "Buried"), ("3.", "3."), ("1e3", "1e3"),
                                     ("Buried", "Buried"), ("3\n", "3\n"), (None, None)])
def test_legacy_depths(spark, old, new):
    assert spark.createDataFrame([(old,)], "d string").select(repair.current_depth("d")).first()[0] == new


@pytest.mark.parametrize("old,new,action", [(" high   alarm", "High Alarm", ACTIONS[2]), ("Moderate  Alarm", "Moderate Alarm", ACTIONS[1]),
                                            ("HighAlarm", "HighAlarm", ACTIONS[0]), ("INSUFFICIENT DATA", "Insufficient Data", ACTIONS[0])])
def test_legacy_alarm_spellings(spark, old, new, action):
    row = repair.repaired(spark.createDataFrame([history_row(alarm=old)], HISTORY_SCHEMA)).first()
    assert (row.alarm, row.mine_status) == (new, action)


def test_unused_folders(spark):
    day = [datetime(2024, 1, d) for d in range(1, 9)]
    moves = [("a", day[0], "/x/v1/"), ("a", day[1], "/x/v2"), ("a", day[2], "/x/v2/"), ("a", day[3], "/x/v10"),
             ("b", day[0], "/y"), ("b", day[1], "/y/v1"), ("c", day[0], "/z/old/in"), ("c", day[4], "/z/old"),
             ("d", day[0], "/gone"), ("d", day[5], None), ("e", day[0], "/empty"), ("e", day[1], "/kept")]
    files = [(p, 10, day[6]) for p in ("/x/v1/f", "/x/v1/deep/f", "/x/v10/f", "/x/v2/f", "/y/f", "/y/v1/f", "/z/old/in/f", "/gone/f", "/new/f")]
    got = retention.unused_folders(
        spark.createDataFrame(moves + moves[:3], "table_name string, set_at timestamp, location string"),
        spark.createDataFrame(files * 2, "path string, bytes long, modified_at timestamp")).collect()
    assert {(r.folder, r.released_at, r.files, r.bytes) for r in got} == {
        ("/x/v1", day[1], 2, 20), ("/x/v2", day[3], 1, 10), ("/gone", day[5], 1, 10)}
