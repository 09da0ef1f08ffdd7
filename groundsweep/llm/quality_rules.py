"""Quality rules whose cutoffs follow the corpus: quantile sketches per language and source set the limits.

Each text is measured. The share of symbols, the share of repeated lines and
the mean length of words then go into mergeable
KLL sketches per (language, source). A group's limits are its quartiles plus or minus a
multiple of their distance, as for outliers in a box plot. Groups with few
documents take the limits of their language's merged sketch, and rare languages
those of the whole corpus. A document beyond any limit is rejected.

Null and empty texts have no words and fail the base rule. Null languages and
sources form groups of their own. Repeated rows are measured like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from groundsweep.llm import textarrays as ta

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

# What the limits are set on: the rate, and the least distance that counts as one step beyond the quartile.
RATES = {
    "symbol_rate": ("try_divide(measures.n_symbols, measures.word_chars)", 0.01),
    "dup_line_rate": ("try_divide(measures.n_dup_lines, measures.n_lines)", 0.15),
    "word_length": ("try_divide(measures.word_chars, measures.n_words)", 1.5),
}


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """All measures of each text of an Arrow column."""
    out = {name: np.zeros(len(column), np.int64) for name in MEASURES}
    for part in ta.slices(column):
        rows = slice(part.start, part.stop)
        sums = ta.running_hash(part)
        words = ta.words(part, sums=sums)
        out["n_words"][rows] = np.diff(words.first)
        solid = ~ta.SPACE[part.data]
        out["word_chars"][rows] = ta.per_text(solid & ((part.data & 0xC0) != 0x80), part.offsets)
        out["n_symbols"][rows] = ta.per_text(SYMBOLS[part.data], part.offsets)
        lines, filled, text = ta.line_hashes(part, sums)
        lines, text = lines[filled], text[filled]
        out["n_lines"][rows] = np.bincount(text, minlength=part.stop - part.start)
        _, again = ta.repeated(lines, text)
        out["n_dup_lines"][rows] = np.bincount(text[again], minlength=part.stop - part.start)
        starts = ta.window_starts(words.first, WINDOW)
        more, _ = ta.repeated(ta.combine(words.hash, list(range(WINDOW)), starts), ta.owners(words.first)[starts])
        covered = np.zeros(len(words.start), bool)
        for k in range(WINDOW):
            covered[starts[more] + k] = True
        out["n_repeat_words"][rows] = ta.per_text(covered, words.first)
    return out


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row and column of ``docs`` with a struct ``measures`` of the counts in its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(text))
            counts = pa.StructArray.from_arrays([pa.array(found[name]) for name in MEASURES], MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, "measures"])

    kept = docs.drop("measures")
    counts = StructType([StructField(name, LongType()) for name in MEASURES])
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("measures", counts)]))


def adaptive_limits(measured: DataFrame, keys: tuple[str, str] = ("lang", "source"), steps: float = 3.0,
                    min_docs: int = 200, sketch_size: int = 200) -> DataFrame:
    """One row per pair of keys, with the ``low`` and ``high`` limit of each rate.

    Sketches of ``sketch_size`` are built in every task and merged, so a group
    that holds most documents costs no more than another. A group with under
    ``min_docs`` documents takes the limits of the first key's merged sketches,
    and if that has too few as well, those of all documents.
    """
    first, second = keys
    rates = measured.select(*keys, *[F.expr(rate).alias(name) for name, (rate, _) in RATES.items()])
    groups = rates.groupBy(*keys).agg(F.count(F.lit(1)).alias("docs"), *[
        F.expr(f"kll_sketch_agg_double({name}, {sketch_size})").alias(name) for name in RATES])

    def merged(*by: str) -> DataFrame:
        return groups.groupBy(*by).agg(F.sum("docs").alias("docs"), *[
            F.expr(f"kll_merge_agg_double({name})").alias(name) for name in RATES])

    def limits(sketches: DataFrame, prefix: str) -> DataFrame:
        quartile = "IF(coalesce(kll_sketch_get_n_double({0}), 0) > 0, kll_sketch_get_quantile_double({0}, CAST({1} AS DOUBLE)), NULL)"
        out = [F.col("docs").alias(f"{prefix}_docs")]
        for name, (_, least) in RATES.items():
            low, high = quartile.format(name, 0.25), quartile.format(name, 0.75)
            step = f"{steps} * greatest({high} - {low}, {least})"
            out.append(F.expr(f"struct({low} - {step} AS low, {high} + {step} AS high)").alias(f"{prefix}_{name}"))
        return sketches.select(*[c for c in keys if c in sketches.columns], *out)

    own, wide, all_docs = limits(groups, "own"), limits(merged(first), "wide"), limits(merged(), "all")
    joined = (own.join(wide.withColumnRenamed(first, "wide_key"), F.col(first).eqNullSafe(F.col("wide_key")))
              .join(F.broadcast(all_docs)))  # a single row
    return joined.select(*keys, *[
        F.when(F.col("own_docs") >= min_docs, F.col(f"own_{name}"))
        .when(F.col("wide_docs") >= min_docs, F.col(f"wide_{name}"))
        .otherwise(F.col(f"all_{name}")).alias(f"{name}_limits") for name in RATES])


def judge(measured: DataFrame, limits: DataFrame, keys: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents by joining them with their group's limits."""
    named = limits.select(*[F.col(k).alias(f"limit_{k}") for k in keys], F.struct(
        *[f"{name}_limits" for name in RATES]).alias("limits"))
    joined = measured.drop("base_failed", "kept", "limits").join(
        named, [F.col(k).eqNullSafe(F.col(f"limit_{k}")) for k in keys], "left")
    m = F.col("measures")
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)
    beyond = F.lit(False)
    for name, (rate, _) in RATES.items():
        value = F.expr(rate)
        beyond |= F.coalesce(~value.between(F.col(f"limits.{name}_limits.low"), F.col(f"limits.{name}_limits.high")),
                             F.lit(False))
    return (joined.withColumns({"base_failed": failed, "kept": ~failed & ~beyond})
            .drop("limits", *[f"limit_{k}" for k in keys]))
