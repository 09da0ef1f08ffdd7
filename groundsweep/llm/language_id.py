"""Language identification by Bloom filters of character n-grams that answer for all languages at once.

Every position of the filter holds a bitmask with one bit per language, in as
many 64-bit numbers as the languages need. Looking
up an n-gram reads ``PROBES`` masks and keeps the bits they share: the languages
whose n-gram sets hold it. The hits of a text are counted per language, the
hits expected from false positives are taken off, and the language with most
hits left wins.

An n-gram is ``NGRAM`` bytes of the lower-case text, with a space before and
after the text. It belongs to a language if it makes up at least ``MIN_RATE`` of
that language's n-grams, so no language has over ``1 / MIN_RATE`` of them, and
if no other language uses it ``MAX_LEAD`` times as often.

A text that is null or has no letter is ``und`` with score 0. A text that no
language knows gets the most common language with score 0. Equal counts go to
the language with more documents. Input columns named ``lang_pred`` or ``score``
are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.llm import textarrays as ta

NGRAM = 4
MIN_RATE = 1e-5
MAX_LEAD = 4.0
PROBES = 3
POSITIONS = 1 << 21
UNKNOWN = "und"


class LanguageFilter(NamedTuple):
    """Languages in order of size, the masks of each 64 of them at each position, and each language's rate of false positives."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray


def _padded(column: pa.Array) -> pa.Array:
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    edge = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(edge, column, edge, pa.scalar("", pa.large_string()))


def _ngrams(part: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a slice as numbers, and where each text's begin; n-grams over the edge of two texts are left out."""
    n = max(len(part.data) - NGRAM + 1, 0)
    code = np.zeros(n, np.uint32)
    for k in range(NGRAM):
        code |= part.data[k:k + n].astype(np.uint32) << np.uint32(8 * k)
    inside = np.ones(n + NGRAM, bool)
    for k in range(1, NGRAM):
        inside[np.maximum(part.offsets[1:] - k, 0)] = False
    inside = inside[:n]
    counts = np.zeros(n + 1, np.int64)
    np.cumsum(inside, out=counts[1:])
    return code[inside], counts[np.minimum(part.offsets, n)]


def _bit(masks: np.ndarray, language: int) -> np.ndarray:
    return (masks[language // 64] >> np.uint64(language % 64)) & np.uint64(1)


def _positions(code: np.ndarray) -> list[np.ndarray]:
    mixed = ta.mix(code.astype(np.uint64))
    return [((mixed >> np.uint64(21 * k)) & np.uint64(POSITIONS - 1)).astype(np.int64) for k in range(PROBES)]


def ngram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Occurrences of each n-gram in each language (``lang``, ``ngram``, ``n``), summed per batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            for k, name in enumerate(names.dictionary.to_pylist()):
                own = batch.column("text").filter(pc.equal(names.indices, k))
                for part in ta.slices(_padded(own), 4 * ta.SLICE_BYTES):
                    codes, n = np.unique(_ngrams(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                         pa.array(n.astype(np.int64))], ["lang", "ngram", "n"])

    chosen = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    return chosen.mapInArrow(run, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Build the filter from labelled documents. At most ``1 / MIN_RATE`` n-grams of each language reach the driver."""
    counts = ngram_counts(docs, text, lang).persist()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda name: (-totals[name], name))
    masks = np.zeros((-(-len(languages) // 64), POSITIONS), np.uint64)
    if languages:
        total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
        rates = counts.select("lang", "ngram", (F.col("n") / total[F.col("lang")]).alias("rate")).where(f"rate >= {MIN_RATE}")
        found = rates.toArrow()
        code, rate = found["ngram"].to_numpy(), found["rate"].to_numpy()
        own = pc.index_in(found["lang"].combine_chunks(), pa.array(languages)).to_numpy()
        distinct, at = np.unique(code, return_inverse=True)
        most = np.zeros(len(distinct))
        np.maximum.at(most, at, rate)
        kept = rate * MAX_LEAD >= most[at]
        for positions in _positions(code[kept]):
            np.bitwise_or.at(masks, (own[kept] // 64, positions), np.uint64(1) << (own[kept] % 64).astype(np.uint64))
    counts.unpersist()
    filled = np.array([np.mean(_bit(masks, k)) for k in range(len(languages))])
    return LanguageFilter(languages, masks, filled ** PROBES)


def _identify(column: pa.Array, known: LanguageFilter) -> tuple[pa.Array, np.ndarray]:
    best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
    for part in ta.slices(_padded(column)) if known.languages else ():
        codes, first = _ngrams(part)
        shared = np.full((len(known.masks), len(codes)), np.uint64(2**64 - 1))
        for positions in _positions(codes):
            for own, masks in zip(shared, known.masks):
                own &= masks[positions]
        length = np.diff(first)
        hits = np.stack([ta.per_text(_bit(shared, k), first) for k in range(len(known.languages))])
        false = known.false_rate[:, None]
        hits = np.maximum((hits - length * false) / (1 - false + 1e-9), 0)
        rows = slice(part.start, part.stop)
        best[rows] = hits.argmax(axis=0)
        most, total = hits.max(axis=0), hits.sum(axis=0)
        score[rows] = np.divide(most, total, out=np.zeros(len(most)), where=total > 0)
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False)
    names = pa.array([*known.languages, UNKNOWN]).take(pa.array(best))
    return (pc.if_else(lettered, names, UNKNOWN), score * lettered.to_numpy(zero_copy_only=False))


def with_language(docs: DataFrame, known: LanguageFilter, text: str = "text") -> DataFrame:
    """Replace the text column by ``lang_pred`` and ``score`` (0 to 1: the winner's share of all hits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = _identify(batch.column(text), known)
            rows = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rows.columns, names, pa.array(score)],
                                             [*rows.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    others = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{others}lang_pred string, score double")
