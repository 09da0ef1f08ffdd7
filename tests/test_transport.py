"""Framing, parsing and quarantine, checked against a plain-Python brute-force version.

The small records built here are made up for the tests: they mimic a
console producer's pretty-printed runs, including damaged ones.
"""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from groundsweep.sources import schema_inference, transport
from groundsweep.sources.replay import encode_readings
from groundsweep.sources.tables import read_table
from groundsweep.schema import TRANSPORT_SCHEMA, READING_SCHEMA

WS = set(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0     　") | {
    chr(c) for c in range(0x2000, 0x200B)
}


def _trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and text[start] in WS:
        start += 1
    while end > start and text[end - 1] in WS:
        end -= 1
    return text[start:end]


# --------------------------------------------------------------------------- brute force


def frame(rows, strip=False):
    """Documents from (topic, partition, offset, value bytes) rows, by a sequential scan."""
    lines = {}
    for topic, part, offset, value in rows:
        if value is None:
            continue
        text = value.decode("utf-8")
        if strip:
            text = "".join(ch for ch in text if ch not in WS)
        if _trim(text) == "":
            continue
        lines[(topic, part, offset)] = text
    docs = []
    by_part = {}
    for (topic, part, offset), text in sorted(lines.items()):
        by_part.setdefault((topic, part), []).append((offset, text))
    for (topic, part), items in by_part.items():
        current = []
        for offset, text in items:
            if current and (_trim(text) == "[" or _trim(current[-1][1]) == "]"):
                docs.append((topic, part, current))
                current = []
            current.append((offset, text))
        if current:
            docs.append((topic, part, current))
    out = []
    for topic, part, items in docs:
        first, last = _trim(items[0][1]), _trim(items[-1][1])
        status = "unframed" if first != "[" else ("truncated" if last != "]" else "ok")
        out.append((topic, part, items[0][0], items[-1][0], len(items), "\n".join(t for _, t in items), status))
    return out


def _no_constants(name):
    raise ValueError(name)


def _typed_element(e):
    """The reading of one element as a tuple, or None when a field has the wrong JSON type."""
    if not isinstance(e, dict):
        return None

    def text(v):
        if v is None or isinstance(v, str):
            return True, v
        if isinstance(v, bool):
            return True, "true" if v else "false"
        if isinstance(v, int):
            return True, str(v)
        return False, None

    def whole(v):
        if v is None:
            return True, None
        if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
            return True, v
        return False, None

    def number(v):
        if v is None:
            return True, None
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return True, float(v)
        return False, None

    def struct(v):
        return (v is None or isinstance(v, dict)), v

    values = []
    for name in ["EMI_frequency", "GPR_bandwidth", "cover", "destination", "eventTime", "guid"]:
        ok, v = text(e.get(name))
        if not ok:
            return None
        values.append(v)
    ok, payload = struct(e.get("payload"))
    if not ok:
        return None
    payload_value = None
    if payload is not None:
        ok, data = struct(payload.get("data"))
        if not ok:
            return None
        data_value = None
        if data is not None:
            fields = []
            for name, check in [("confidence", whole), ("depth", number), ("height", number),
                                ("latitude", number), ("length", number), ("longitude", number),
                                ("metal", whole), ("nitrogenLevel", text)]:
                ok, v = check(data.get(name))
                if not ok:
                    return None
                fields.append(v)
            data_value = tuple(fields)
        ok, fmt = text(payload.get("format"))
        if not ok:
            return None
        payload_value = (data_value, fmt)
    values.append(payload_value)
    ok, soil = struct(e.get("soil"))
    if not ok:
        return None
    soil_value = None
    if soil is not None:
        fields = []
        for name in ["moisture", "type"]:
            ok, v = text(soil.get(name))
            if not ok:
                return None
            fields.append(v)
        soil_value = tuple(fields)
    values.append(soil_value)
    ok, weather = text(e.get("weather"))
    if not ok:
        return None
    values.append(weather)
    return tuple(values)


def parse_text(text):
    """(elements or None when the text is not one JSON array or object)."""
    try:
        doc = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        return [doc]
    return None


def brute_parse_records(rows):
    readings, rejects = Counter(), Counter()
    seen = {}
    for topic, part, offset, value in rows:
        seen[(topic, part, offset)] = value
    for (topic, part, offset), value in seen.items():
        if value is None or _trim(value.decode("utf-8")) == "":
            continue
        elements = parse_text(value.decode("utf-8"))
        if elements is None:
            rejects[(topic, part, offset, None, "malformed")] += 1
            continue
        for pos, e in enumerate(elements):
            typed = _typed_element(e)
            if typed is None:
                rejects[(topic, part, offset, pos, "type_mismatch")] += 1
            else:
                readings[(topic, part, offset, pos) + typed] += 1
    return readings, rejects


def _row_tuple(r):
    d = r.asDict(recursive=True)
    payload = d["payload"]
    if payload is not None:
        data = payload["data"]
        payload = (None if data is None else tuple(data[k] for k in [
            "confidence", "depth", "height", "latitude", "length", "longitude", "metal", "nitrogenLevel"]),
            payload["format"])
    soil = d["soil"]
    if soil is not None:
        soil = (soil["moisture"], soil["type"])
    return (d["EMI_frequency"], d["GPR_bandwidth"], d["cover"], d["destination"], d["eventTime"], d["guid"],
            payload, soil, d["weather"])


def _records(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").select(
        "topic", "partition", "offset", *[], "value")


# --------------------------------------------------------------------------- framing


def _run_lines(reading_count, start=0, indent="  ", eol=""):
    """Records of one pretty-printed run of ``reading_count`` readings (made-up values)."""
    lines = ["["]
    for i in range(reading_count):
        body = json.dumps({"guid": "4-TST00000001", "cover": "tall grass", "payload": {
            "data": {"confidence": 3 + i % 4, "depth": 2.5, "latitude": 13.83, "longitude": 109.05,
                     "metal": i % 3, "nitrogenLevel": "high"}}}, indent=indent)
        body_lines = body.split("\n")
        if i < reading_count - 1:
            body_lines[-1] += ","
        lines += [indent + x + eol for x in body_lines]
    lines.append("]")
    return lines


def _as_rows(lines, start_offset, partition=0, topic="t"):
    return [(topic, partition, start_offset + i, line.encode("utf-8")) for i, line in enumerate(lines)]


@pytest.mark.parametrize("block_lines", [3, 7, 1 << 16])
def test_framing_matches_sequential_scan(spark, block_lines):
    rng = random.Random(7)
    rows = []
    # a partition joined mid-run, then a whole run, a run without its ']', and a whole run
    rows += _as_rows(_run_lines(2)[5:], 100)
    rows += _as_rows(_run_lines(3, eol="\r"), 100 + len(_run_lines(2)[5:]))
    tail = rows[-1][2] + 1
    rows += _as_rows(_run_lines(2)[:-4], tail)
    tail = rows[-1][2] + 1
    rows += _as_rows(_run_lines(1, indent="\t"), tail)
    # a second partition: blank lines, a NULL value and one run
    second = _as_rows(_run_lines(2), 5, partition=1)
    second.insert(3, ("t", 1, 1000, b"   "))
    second.insert(4, ("t", 1, 1001, None))
    rows += second
    # redelivered copies of a few records
    rows += rng.sample(rows, 5)
    rng.shuffle(rows)
    got = transport.reassemble_documents(_records(spark, rows), block_lines=block_lines).collect()
    assert Counter(tuple(r) for r in got) == Counter(frame(rows))
    assert Counter(r.status for r in got) == Counter({"ok": 3, "unframed": 1, "truncated": 1})


def test_framing_on_landed_lines(spark, medium_tables):
    records = read_table(spark, medium_tables, "sensor_lines")
    rows = [tuple(r) for r in records.select("topic", "partition", "offset", "value").collect()]
    got = transport.reassemble_documents(records, block_lines=1000).collect()
    assert Counter(tuple(r) for r in got) == Counter(frame(rows))


def test_parse_line_runs_matches_brute_force(spark, medium_tables):
    records = read_table(spark, medium_tables, "sensor_lines")
    rows = [tuple(r) for r in records.select("topic", "partition", "offset", "value").collect()]
    expected = Counter()
    for topic, part, start, _end, _n, text, status in frame(rows):
        if status != "ok":
            continue
        elements = parse_text(text) or []
        for pos, e in enumerate(elements):
            typed = _typed_element(e)
            if typed is not None:
                expected[(topic, part, start, pos) + typed] += 1
    got = Counter((r.topic, r.partition, r.start_offset, r.position) + _row_tuple(r)
                  for r in transport.parse_line_runs(records).collect())
    assert got == expected


# --------------------------------------------------------------------------- record parsing

# Made-up records for the test, several deliberately damaged or mistyped.
ODD_RECORDS = [
    '{"guid": "a", "payload": {"data": {"confidence": 4, "depth": 3, "metal": 1}}}',
    '[{"guid": "b"}, {"guid": "c", "payload": {"data": {"confidence": "n/a"}}}, 5, null]',
    "[]",
    "",
    "   ",
    "heartbeat ok",
    '[{"guid": "d"}] trailing',
    '[{"guid": "e"}][{"guid": "f"}]',
    '[{"guid": "g", "battery_pct": 81, "GUID": "ignored"}]',
    '{"guid": "h", "soil": "dry"}',
    '{"guid": "i", "cover": {"kind": "rocks"}}',
    '{"guid": "j", "payload": {"data": {"depth": 2.5e1, "confidence": 1.5}}}',
    '{"guid": "k", "payload": {"data": {"depth": "3.0"}}}',
    '{"guid": "l", "GPR_bandwidth": 1000, "weather": true}',
    '{"guid": "m\\u00a0", "cover": "rocks\\u2003"}',
    '[{"guid": "n", "payload": {"data": {"latitude": 13.8, "metal": 2}}}',
    "null",
    "42",
    '"text"',
]


def test_parse_and_quarantine_odd_records(spark):
    rows = [("m", 0, i, text.encode("utf-8")) for i, text in enumerate(ODD_RECORDS)]
    rows.append(("m", 0, 100, None))
    rows.append(rows[0])  # a redelivered record counts once
    records = _records(spark, rows)
    readings, rejects = transport.parse_records(records)
    exp_readings, exp_rejects = brute_parse_records(rows)
    got = Counter((r.topic, r.partition, r.offset, r.position) + _row_tuple(r) for r in readings.collect())
    assert got == exp_readings
    got_rejects = Counter((r.topic, r.partition, r.offset, r.position, r.reason) for r in rejects.collect())
    assert got_rejects == exp_rejects
    assert {r.raw for r in rejects.collect() if r.reason == "malformed" and r.offset == 5} == {"heartbeat ok"}


def test_parse_readings_matches_brute_force(spark, medium_tables):
    records = read_table(spark, medium_tables, "sensor_messages")
    rows = [tuple(r) for r in records.select("topic", "partition", "offset", "value").collect()]
    readings, rejects = transport.parse_records(records)
    exp_readings, exp_rejects = brute_parse_records(rows)
    got = Counter((r.topic, r.partition, r.offset, r.position) + _row_tuple(r) for r in readings.collect())
    assert got == exp_readings
    assert Counter((r.topic, r.partition, r.offset, r.position, r.reason) for r in rejects.collect()) == exp_rejects


def test_quarantine_law(spark, medium_tables):
    """Parsed readings plus type mismatches are all elements of valid records."""
    records = read_table(spark, medium_tables, "sensor_messages")
    readings, rejects = transport.parse_records(records)
    items, _ = transport.split_documents(transport.record_documents(records), "text", transport.RECORD_KEY)
    mismatched = rejects.where("reason = 'type_mismatch'").count()
    assert readings.count() + mismatched == items.count()


def test_each_document_is_parsed_once(spark, capsys):
    records = _records(spark, [("t", 0, 0, b'[{"cover": "Grass"}, 5]')])
    transport.parse_readings(records).explain()
    assert capsys.readouterr().out.lower().count("parsejson") == 1


def test_fields_beside_the_known_ones_hide_no_wrong_type(spark):
    # Made up: names that look like types, unknown fields and fields of a wrong type.
    elements = [
        {"cover": "Grass", "payload": {"data": {"metal": 1, "depth": 1.5}, "format": None}, "soil": None},
        {"cover: STRING, guid": {"a": 1}, "cover": "Sand"},
        {"cover: STRING": 1, "cover": ["Sand"]},
        {"extra": [1], "soil": {"type": "Clay", "more": {}}},
        {"extra": [1], "soil": {"type": {}}},
        {"payload": {"data": {"metal": 1.5}}},
        {},
    ]
    records = _records(spark, [("t", 0, 0, json.dumps(elements).encode())])
    readings, rejects = transport.parse_records(records)
    assert sorted(r.position for r in readings.collect()) == [0, 1, 3, 6]
    assert sorted(r.position for r in rejects.collect()) == [2, 4, 5]


def test_infer_schema_of_odd_records(spark):
    rows = [("m", 0, i, text.encode("utf-8")) for i, text in enumerate(ODD_RECORDS)]
    got = {r.path: r.data_type for r in schema_inference.infer_schema(_records(spark, rows)).collect()}
    assert got["guid"] == "string"
    assert got["battery_pct"] == "bigint"
    assert got["soil"] == "string"          # an object in no place, text in one: text
    assert got["cover"] == "string"         # text in one place, an object in another
    assert got["payload.data.confidence"] == "string"
    assert got["payload.data.depth"] == "string"
    assert "payload.data.latitude" not in got  # only in a record that is not valid JSON
    assert got["payload.data.metal"] == "bigint"
    assert got["GPR_bandwidth"] == "bigint"  # only ever a whole number here
    assert got["weather"] == "string"


def test_replay_round_trip(spark, small_tables):
    """Encoding readings and parsing the messages back gives the same readings."""
    readings = read_table(spark, small_tables, "readings")
    messages = encode_readings(readings)
    from pyspark.sql import functions as F

    back = messages.select(F.from_json("value", READING_SCHEMA).alias("r")).select("r.*")
    original = readings.drop("received_at")
    assert Counter(tuple(_row_tuple(r)) for r in back.collect()) == Counter(
        tuple(_row_tuple(r)) for r in original.collect())
    keys = messages.select("key").collect()
    guids = readings.select("guid").collect()
    assert Counter(None if k.key is None else bytes(k.key).decode() for k in keys) == Counter(g.guid for g in guids)


def test_transport_schema_is_kafka_layout():
    assert TRANSPORT_SCHEMA.fieldNames() == ["topic", "partition", "offset", "key", "value", "timestamp"]
