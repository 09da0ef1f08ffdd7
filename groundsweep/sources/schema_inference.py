"""Infer the nested schema of the readings in record-framed messages.

Every JSON object that is a lone record value or an element of an array value
gets a short description of its own types. Each distinct description is turned
into (path, kind) rows, and the kinds of a path are merged in Spark with these
rules: text and booleans are 'string'; a path that is an object in some places
and a scalar in others, or that is only ever null, is 'string'; a number
written with a fraction or an exponent anywhere makes the path 'double'; whole
numbers alone are 'bigint'; arrays count as text; only leaves are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.sources.transport import RECORD_KEY, record_documents, split_documents

OBJECT, NULL = "object", "null"


def _read_type(text: str, i: int) -> tuple[object, int]:
    """Read one type of a variant schema description starting at ``i``.

    Returns (type, next index): a dict of field name to type for OBJECT, the
    string 'ARRAY' for arrays, or the scalar type name (DECIMAL keeps its
    scale as 'DECIMAL(p,s)').
    """
    if text.startswith("OBJECT<", i):
        i += len("OBJECT<")
        fields: dict[str, object] = {}
        while text[i] != ">":
            if text[i] == "`":
                j = i + 1
                name = []
                while True:
                    if text[j] == "`" and text.startswith("``", j):
                        name.append("`")
                        j += 2
                    elif text[j] == "`":
                        break
                    else:
                        name.append(text[j])
                        j += 1
                key, i = "".join(name), j + 1
            else:
                j = text.index(":", i)
                key, i = text[i:j], j
            if not text.startswith(": ", i):
                raise ValueError(f"unexpected type text at {i}: {text[i:i + 20]!r}")
            value, i = _read_type(text, i + 2)
            fields[key] = value
            if text.startswith(", ", i):
                i += 2
        return fields, i + 1
    if text.startswith("ARRAY<", i):
        depth, j = 1, i + len("ARRAY<")
        while depth:
            depth += {"<": 1, ">": -1}.get(text[j], 0)
            j += 1
        return "ARRAY", j
    j = i
    while j < len(text) and text[j] not in ",>":
        if text[j] == "(":
            j = text.index(")", j)
        j += 1
    return text[i:j], j


def _data_type(t: str) -> str:
    """The type of one value. A whole number of up to 64 bits is a BIGINT, so a short decimal was written with a fraction."""
    if t in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return "bigint"
    if t in ("DOUBLE", "FLOAT"):
        return "double"
    if t.startswith("DECIMAL"):
        precision, scale = t[t.index("(") + 1:t.index(")")].split(",")
        return "double" if int(scale) > 0 or int(precision) < 19 else "bigint"
    return "null" if t == "VOID" else "string"


def _kinds(description: str) -> set[tuple[str, str]]:
    """(path, kind) of everything in one object; the object itself has the empty path."""
    found = set()

    def walk(node: object, path: str) -> None:
        found.add((path, OBJECT if isinstance(node, dict) else _data_type(str(node))))
        for key, child in node.items() if isinstance(node, dict) else ():
            walk(child, f"{path}.{key}" if path else key)

    walk(_read_type(description, 0)[0], "")
    return found


def kinds_of(objects: DataFrame, *keys: str) -> DataFrame:
    """Distinct (``keys``, path, kind) of the parsed objects ``__e``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, *pair) for k, text in enumerate(batch.column("shape").to_pylist()) for pair in _kinds(text)]
            rows, paths, kinds = (list(c) for c in zip(*found)) if found else ([], [], [])
            of = batch.drop_columns(["shape"]).take(pa.array(rows, pa.int64())) if keys else None
            yield pa.RecordBatch.from_arrays([*(of.columns if keys else []), pa.array(paths, pa.string()), pa.array(kinds, pa.string())],
                                             [*keys, "path", "kind"])

    # The digits of a decimal don't matter beyond the two cases told apart below.
    shape = F.regexp_replace(F.schema_of_variant("__e"), r"DECIMAL\([0-9]+,[1-9][0-9]*\)", "DOUBLE")
    shapes = objects.select(*keys, shape.alias("shape")).distinct()
    given = "".join(f"`{k}` {shapes.schema[k].dataType.simpleString()}, " for k in keys)
    return shapes.mapInArrow(run, f"{given}path string, kind string").distinct()


def leaf_types(kinds: DataFrame, *keys: str) -> DataFrame:
    """(``keys``, path, data_type, nullable) for every leaf, from (``keys``, path, kind) rows."""
    paths = kinds.where("path <> ''").groupBy(*keys, "path").agg(F.collect_set("kind").alias("kinds"))
    paths = paths.withColumn("kinds", F.array_remove("kinds", NULL))
    mixed = paths.where(F.array_contains("kinds", OBJECT) & (F.size("kinds") > 1))
    above = F.expr("transform(sequence(1, size(split(path, '[.]'))), n -> array_join(slice(split(path, '[.]'), 1, n), '.'))")
    below_mixed = (paths.select(*keys, "path", F.explode(above).alias("above")).where("above <> path")
                   .join(mixed.select(*keys, F.col("path").alias("above")), [*keys, "above"], "left_semi").select(*keys, "path"))
    leaves = paths.where(~F.array_contains("kinds", OBJECT) | (F.size("kinds") > 1)).join(below_mixed, [*keys, "path"], "left_anti")
    numbers = F.size(F.array_except("kinds", F.array(F.lit("bigint"), F.lit("double")))) == 0
    data_type = (F.when((F.size("kinds") == 0) | ~numbers, "string")
                 .when(F.array_contains("kinds", "double"), "double").otherwise("bigint"))
    return leaves.select(*keys, "path", data_type.alias("data_type"), F.lit(True).alias("nullable"))


def reading_objects(records: DataFrame) -> DataFrame:
    """Every JSON object that is a lone record value or an array element of a valid record."""
    items, _ = split_documents(record_documents(records), "text", RECORD_KEY)
    return items.where(F.schema_of_variant("__e").startswith("OBJECT"))


def infer_schema(records: DataFrame) -> DataFrame:
    """(path, data_type, nullable) of all readings in record-framed messages."""
    return leaf_types(kinds_of(reading_objects(records)))
