"""Transport records: decode, frame into JSON documents, parse into readings, quarantine.

Two framings exist. *Record framing* (the default) takes one JSON document
per record: an array of readings or one lone reading. *Line framing* is the
wire format of a console producer, which sends a pretty-printed JSON array
one text line per record; documents are rebuilt from consecutive offsets of
one partition, cut at ``[`` and ``]`` lines.

Parsing goes through Spark's VARIANT type. A document is parsed once; each
field's JSON type is then checked exactly against the reading schema before
its value is read, so a mistyped element is rejected whole instead of being
half-filled with NULLs, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundsweep.functions.text import is_blank, strip_all_whitespace, trim_whitespace, utf8_text

PARTITION_KEY = ["topic", "partition"]
RECORD_KEY = ["topic", "partition", "offset"]
DOCUMENT_KEY = ["topic", "partition", "start_offset"]

# Lines per framing block; see reassemble_documents.
DEFAULT_BLOCK_LINES = 1 << 16

MALFORMED = "malformed"
TYPE_MISMATCH = "type_mismatch"
UNFRAMED = "unframed"
TRUNCATED = "truncated"
OK = "ok"

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]

# Reading leaves: (JSON path, kind) in schema order within each struct.
_DATA_LEAVES = [
    ("confidence", "long"),
    ("depth", "double"),
    ("height", "double"),
    ("latitude", "double"),
    ("length", "double"),
    ("longitude", "double"),
    ("metal", "long"),
    ("nitrogenLevel", "string"),
]
_TOP_STRINGS_BEFORE = ["EMI_frequency", "GPR_bandwidth", "cover", "destination", "eventTime", "guid"]
_SOIL_LEAVES = ["moisture", "type"]


# --------------------------------------------------------------------------- records


def record_values(records: DataFrame) -> DataFrame:
    """Drop the key; keep each record's value as UTF-8 text with its position."""
    return records.select("topic", "partition", "offset", utf8_text("value").alias("value"))


def strip_whitespace(records: DataFrame) -> DataFrame:
    """Record text with every whitespace character deleted, inside JSON strings too."""
    return records.select(
        "topic", "partition", "offset", strip_all_whitespace(utf8_text("value")).alias("value")
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered record counts once."""
    return records.dropDuplicates(RECORD_KEY)


# --------------------------------------------------------------------------- framing


def reassemble_documents(records: DataFrame, strip: bool = False,
                         block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Rebuild JSON documents from line records, per partition in offset order.

    NULL and blank lines are dropped. Within a topic partition a document
    starts at the first line, at a line that trims to ``[``, and at the line
    after one that trims to ``]``. Redelivered copies of a line are removed
    inside their document. ``strip=True`` deletes all whitespace from every
    line first.
    """
    lines = _with_document(records, strip, block_lines).where("NOT blank")
    docs = lines.groupBy(*PARTITION_KEY, "doc").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("offset", "text")))).alias("lines"))
    return _as_documents(docs)


def frame_pieces(records: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Documents as far as their lines are there: each unbroken run of offsets is a piece of its own.

    A piece whose status is 'ok' is a whole document, whatever else is still
    missing. The columns are those of documents, then ``first_record`` and
    ``last_record``, the offsets it spans with the blank lines in it, and
    ``records``, the lines themselves. Offsets must be distinct.
    """
    in_document = Window.partitionBy(*PARTITION_KEY, "doc").orderBy("offset")
    lines = _with_document(records, False, block_lines).withColumn("run", F.col("offset") - F.row_number().over(in_document))
    pieces = lines.groupBy(*PARTITION_KEY, "doc", "run").agg(
        F.array_sort(F.collect_list(F.struct("offset", "text", "blank"))).alias("records"))
    pieces = pieces.withColumn("lines", F.filter("records", lambda line: ~line["blank"]))
    return _as_documents(pieces, F.col("records")[0]["offset"].alias("first_record"),
                         F.element_at("records", -1)["offset"].alias("last_record"), F.col("records"))


def _with_document(records: DataFrame, strip: bool, block_lines: int) -> DataFrame:
    """Line records with ``text``, ``blank`` and ``doc``, which is equal for the lines of a document.

    ``doc`` is the greatest offset, at or before the line, of an opening line,
    or strictly before it, of a closing line: a running maximum. It is computed
    as a two-level scan so that no Kafka partition, however large, lands in one
    task: offsets are cut into blocks of ``block_lines``; one aggregate gives
    each block its last opening and closing offsets; a window over those few
    block rows gives each block its carry from earlier blocks; a window
    partitioned by block finishes the scan. Lines are then grouped by document,
    which is bounded by the size of one producer run.
    """
    text = utf8_text("value")
    if strip:
        text = strip_all_whitespace(text)
    lines = (
        records.select("topic", "partition", "offset", text.alias("text"))
        .withColumn("blank", is_blank("text"))
        .withColumn("__trim", trim_whitespace("text"))
        .withColumn("__block", F.floor(F.col("offset") / F.lit(block_lines)).cast("bigint"))
        .withColumn("__open", F.when(F.col("__trim") == "[", F.col("offset")))
        .withColumn("__close", F.when(F.col("__trim") == "]", F.col("offset")))
        .drop("__trim")
    )
    block_marks = lines.groupBy(*PARTITION_KEY, "__block").agg(
        F.max("__open").alias("__open"), F.max("__close").alias("__close")
    )
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_marks.select(
        *PARTITION_KEY,
        "__block",
        F.max("__open").over(earlier).alias("__carry_open"),
        F.max("__close").over(earlier).alias("__carry_close"),
    )
    in_block = Window.partitionBy(*PARTITION_KEY, "__block").orderBy("offset")
    return lines.join(carry, [*PARTITION_KEY, "__block"]).select(
        *PARTITION_KEY,
        "offset",
        "text",
        "blank",
        F.greatest(
            F.max("__open").over(in_block.rangeBetween(Window.unboundedPreceding, 0)),
            F.max("__close").over(in_block.rangeBetween(Window.unboundedPreceding, -1)),
            F.col("__carry_open"),
            F.col("__carry_close"),
        ).alias("doc"),
    )


def _as_documents(docs: DataFrame, *more: Column) -> DataFrame:
    """Documents with their text and status, from the ordered ``lines`` of each."""
    first, last = F.try_element_at("lines", F.lit(1)), F.try_element_at("lines", F.lit(-1))
    status = (
        F.when(trim_whitespace(first["text"]) != "[", F.lit(UNFRAMED))
        .when(trim_whitespace(last["text"]) != "]", F.lit(TRUNCATED))
        .otherwise(F.lit(OK))
    )
    return docs.select(
        *PARTITION_KEY,
        first["offset"].alias("start_offset"),
        last["offset"].alias("end_offset"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.array_join(F.transform("lines", lambda x: x["text"]), "\n").alias("document"),
        F.when(F.size("lines") > 0, status).alias("status"),
        *more,
    )


# --------------------------------------------------------------------------- parsing


def _type_of(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for null, NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_object_type(t: Column) -> Column:
    return t.startswith("OBJECT")


def _accepts(t: Column, kind: str) -> Column:
    """Whether a JSON value of type ``t`` may fill a field of ``kind``; absent and null always may."""
    absent = t.isNull() | (t == "VOID")
    if kind == "long":
        ok = t.isin(_INTEGER_TYPES)
    elif kind == "double":
        ok = t.isin(_INTEGER_TYPES + _FLOAT_TYPES) | t.startswith("DECIMAL")
    elif kind == "string":
        ok = ~(t.startswith("OBJECT") | t.startswith("ARRAY"))
    elif kind == "struct":
        ok = _is_object_type(t)
    else:
        raise ValueError(kind)
    return absent | ok


_SPARK_TYPE = {"long": "bigint", "double": "double", "string": "string"}


def _leaf(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, _SPARK_TYPE[kind])


def _object_pattern(fields: dict[str, str]) -> str:
    """Pattern of the type of a JSON object with no other fields than these, whose own types are given as patterns."""
    return f"OBJECT<(?:(?:{'|'.join(f'{name}: (?:VOID|{t})' for name, t in fields.items())})(?:, )?)*>"


def _usual_element() -> str:
    """Pattern of the types of elements that hold only known fields, each of its own type."""
    number = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
    types = {"long": "BIGINT", "double": number, "string": "STRING"}
    data = _object_pattern({name: types[kind] for name, kind in _DATA_LEAVES})
    return "^" + _object_pattern({
        **dict.fromkeys([*_TOP_STRINGS_BEFORE, "weather"], "STRING"),
        "payload": _object_pattern({"data": data, "format": "STRING"}),
        "soil": _object_pattern(dict.fromkeys(_SOIL_LEAVES, "STRING")),
    }) + "$"


def _element_fields(e: Column) -> tuple[Column, list[Column]]:
    """(accepted, reading columns) for one element variant ``e``.

    The type of a usual element tells at once that all its fields are right;
    only others have their fields checked one by one.
    """
    checks = [_is_object_type(F.schema_of_variant(e))]
    for name in _TOP_STRINGS_BEFORE + ["weather"]:
        checks.append(_accepts(_type_of(e, f"$.{name}"), "string"))
    payload_t = _type_of(e, "$.payload")
    data_t = _type_of(e, "$.payload.data")
    soil_t = _type_of(e, "$.soil")
    checks += [_accepts(payload_t, "struct"), _accepts(soil_t, "struct")]
    checks.append(_accepts(data_t, "struct"))
    checks.append(_accepts(_type_of(e, "$.payload.format"), "string"))
    for name, kind in _DATA_LEAVES:
        checks.append(_accepts(_type_of(e, f"$.payload.data.{name}"), kind))
    for name in _SOIL_LEAVES:
        checks.append(_accepts(_type_of(e, f"$.soil.{name}"), "string"))
    accepted = checks[0]
    for c in checks[1:]:
        accepted = accepted & c
    accepted = F.when(F.schema_of_variant(e).rlike(_usual_element()), True).otherwise(accepted)

    data = F.when(
        _is_object_type(data_t),
        F.struct(*[_leaf(e, f"$.payload.data.{n}", k).alias(n) for n, k in _DATA_LEAVES]),
    )
    payload = F.when(
        _is_object_type(payload_t),
        F.struct(data.alias("data"), _leaf(e, "$.payload.format", "string").alias("format")),
    )
    soil = F.when(
        _is_object_type(soil_t),
        F.struct(*[_leaf(e, f"$.soil.{n}", "string").alias(n) for n in _SOIL_LEAVES]),
    )
    cols = [_leaf(e, f"$.{n}", "string").alias(n) for n in _TOP_STRINGS_BEFORE]
    cols += [payload.alias("payload"), soil.alias("soil"), _leaf(e, "$.weather", "string").alias("weather")]
    return accepted, cols


#: Closes the wrapper around a document; no sender writes it.
_END_MARKER = "end of document 7c1e9a54"


def split_documents(docs: DataFrame, text: str, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Parse document text; return (elements, malformed documents).

    A document must be exactly one JSON value: it is parsed as the first item
    of an array whose second and last item is an end marker. The parser stops
    at the end of the first value it finds, so text that closes the array early
    loses the marker, and a second value moves it. An array gives one element per item, a lone
    object one element at position 0; anything else is malformed.
    Elements are (key..., position, element VARIANT).
    """
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{_END_MARKER}"]'))),
                                "$", "array<variant>")
    parsed = docs.select(*key, F.col(text).alias("__raw"), wrapped.alias("__w"))
    doc = F.try_element_at("__w", F.lit(1))
    end = F.try_variant_get(F.try_element_at("__w", F.lit(2)), "$", "string")
    whole = (F.size("__w") == 2) & (end == _END_MARKER)
    as_array = F.try_variant_get(doc, "$", "array<variant>")
    elements = F.when(whole, F.coalesce(
        as_array, F.when(_is_object_type(F.schema_of_variant(doc)), F.array(doc))))
    typed = parsed.select(*key, "__raw", elements.alias("__elements"))
    malformed = typed.where(F.col("__elements").isNull()).select(
        *key,
        F.lit(None).cast("int").alias("position"),
        F.col("__raw").alias("raw"),
        F.lit(MALFORMED).alias("reason"),
    )
    # A condition on the elements before they are listed would parse each document again.
    items = typed.select(*key, F.posexplode_outer("__elements").alias("position", "__e")).where("position IS NOT NULL")
    return items, malformed


def type_elements(items: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split parsed elements into (readings, type-mismatch rejects)."""
    accepted, cols = _element_fields(F.col("__e"))
    checked = items.withColumn("__ok", F.coalesce(accepted, F.lit(False)))
    readings = checked.where("__ok").select(*key, F.col("position").cast("int"), *cols)
    rejects = checked.where(~F.col("__ok")).select(
        *key,
        F.col("position").cast("int"),
        F.to_json("__e").alias("raw"),
        F.lit(TYPE_MISMATCH).alias("reason"),
    )
    return readings, rejects


def record_documents(records: DataFrame) -> DataFrame:
    """Distinct records as text, with NULL and blank values removed."""
    return (
        distinct_records(records)
        .select(*RECORD_KEY, utf8_text("value").alias("text"))
        .where(~is_blank("text"))
    )


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record framing: (nested readings, rejects) from one JSON document per record."""
    items, malformed = split_documents(record_documents(records), "text", RECORD_KEY)
    readings, mismatched = type_elements(items, RECORD_KEY)
    return readings, malformed.unionByName(mismatched)


def parse_readings(records: DataFrame) -> DataFrame:
    """Nested readings from record-framed messages, keyed by (topic, partition, offset, position)."""
    return parse_records(records)[0]


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected record-framed input: whole records as 'malformed', elements as 'type_mismatch'."""
    return parse_records(records)[1]


def parse_line_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nested readings, rejects) from reassembled line documents.

    Only documents with status 'ok' are parsed; unframed and truncated
    documents are rejected whole with their status as the reason.
    """
    key = DOCUMENT_KEY
    complete = docs.where(F.col("status") == OK)
    incomplete = docs.where(F.col("status") != OK).select(
        *key,
        F.lit(None).cast("int").alias("position"),
        F.col("document").alias("raw"),
        F.col("status").alias("reason"),
    )
    items, malformed = split_documents(complete, "document", key)
    readings, mismatched = type_elements(items, key)
    return readings, incomplete.unionByName(malformed).unionByName(mismatched)


def parse_line_runs(records: DataFrame, strip: bool = False,
                    block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Nested readings from line-framed runs, keyed by (topic, partition, start_offset, position)."""
    return parse_line_documents(reassemble_documents(records, strip, block_lines))[0]


def quarantine_line_runs(records: DataFrame, strip: bool = False,
                         block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Rejected line-framed input: unframed, truncated and malformed documents, mistyped elements."""
    return parse_line_documents(reassemble_documents(records, strip, block_lines))[1]


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Per reason: reject rows and the distinct records among them."""
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("topic", "partition", "offset").alias("records"),
    )
