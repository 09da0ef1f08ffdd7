"""Phrases whose words keep company: frequent word sequences, scored by how much more often they occur than by chance.

Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into words
at spaces and tabs; A-Z count as a-z. Everything is counted per language, a
null being ``und``. A phrase of 2 to ``LONGEST`` words that occurs at least
``LEAST_COUNT`` times is scored at its weakest cut: how often it occurs, times
all words, over the product of how often its two parts occur. A phrase that
never occurs outside a longer one is left out.

A phrase can only be frequent if its parts are, so words are counted first, then
pairs of frequent words, then triples of frequent pairs. Longer phrases are
counted with FM-indexes over runs of frequent triples: each task builds them over
the word ids of its share of the texts and lists all phrases with their counts by
extending intervals word by word. Which words, pairs and triples are frequent
reaches the tasks as bit tables of bounded size. These may let rare ones through,
which costs work and changes no result.

Until then a phrase is the keys of its words. Only frequent phrases are spelled
out, each once, however many tasks found it.

Null and empty texts hold no words. Repeated rows count each time. A task holds
about ``SHARE`` words at once, or the words of one text if that is longer, and
the counts of about as many phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundsweep.llm import textarrays as ta
from groundsweep.llm.bit_table import BitTable
from groundsweep.sources.tables import stored

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: Words indexed together.
SHARE = 500_000
#: Parts in which a language's phrases are ranked before they are ranked together.
RANKED_APART = 64
#: How far the keys of later words are shifted in the key of a sequence, so that its leading bits depend on all of them.
SHIFT = 20

BETWEEN_PIECES = np.zeros(256, bool)
BETWEEN_PIECES[list(b".,;:!?\n\v\f\r")] = True
BETWEEN_WORDS = BETWEEN_PIECES.copy()
BETWEEN_WORDS[list(b" \t")] = True


class Words(NamedTuple):
    """Words in order: a key that tells word and language, whether the word before is next to it, and its text."""

    key: np.ndarray
    joined: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def where(self, keep: np.ndarray) -> Words:
        return Words(*[column[keep] for column in self])


def words_of(part: ta.Slice, langs: list[str]) -> Words:
    """All words of a slice of texts, whose languages are given."""
    inside = ~BETWEEN_WORDS[part.data]
    cut = np.zeros(len(part.data) + 1, bool)
    cut[part.offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    text = np.searchsorted(part.offsets, start, "right") - 1
    breaks = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(BETWEEN_PIECES[part.data], out=breaks[1:])
    joined = np.zeros(len(start), bool)
    joined[1:] = (breaks[start[1:]] == breaks[start[:-1]]) & (text[1:] == text[:-1])
    of_lang = {lang: zlib.crc32(lang.encode()) << 20 for lang in set(langs)}
    salt = np.array([of_lang[lang] for lang in langs], np.uint64)
    return Words(ta.mix(ta.span_hash(ta.running_hash(part, fold_case=True), start, end) + salt[text]), joined, start, end, text)


def _spellings(part: ta.Slice, words: Words) -> pa.Array:
    """The words as text, with A-Z as a-z."""
    # Words and what lies between them alternate in the buffer, so it can be read as one array.
    bounds = np.stack([words.start, words.end], axis=1).ravel()
    if not len(bounds):
        return pa.array([], pa.string())
    whole = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(part.data)))
    return pc.ascii_lower(whole.take(pa.array(np.arange(0, len(bounds), 2)))).cast(pa.string())


def _sequence_ends(words: Words, size: int) -> np.ndarray:
    """Where ``size`` joined words end."""
    whole = words.joined.copy()
    for k in range(1, size - 1):
        whole[k:] &= words.joined[:-k]
    return np.flatnonzero(whole)


def _may_be_frequent(words: Words, last: np.ndarray, size: int, frequent: BitTable) -> np.ndarray:
    """Whether the sequences of ``size`` words that end there may be in the table."""
    key = words.key[last - size + 1]
    for k in range(1, size):
        key = key ^ (words.key[last - size + 1 + k] << np.uint64(SHIFT * k))
    return frequent.may_hold(key)


def _sequence_key(size: int) -> Column:
    """The key by which a table of frequent sequences knows the columns of one."""
    return reduce(Column.bitwiseXOR, [F.shiftleft(column, SHIFT * k) for k, column in enumerate(_columns(size))])


def _with_neighbour(words: Words) -> Words:
    """Drop words that stand alone between breaks."""
    return words.where(words.joined | np.append(words.joined[1:], False))


def in_frequent_runs(words: Words, frequent: list[BitTable]) -> Words:
    """Runs of words in which every word, and every pair and triple as far as their tables are given, may be frequent.

    Two runs may share a word, but each pair of neighbours lies in one.
    """
    keep = frequent[0].may_hold(words.key)
    joined = words.joined.copy()
    joined[1:] &= keep[1:] & keep[:-1]
    words = words._replace(joined=joined)
    if len(frequent) > 1:
        last = _sequence_ends(words, 2)
        joined[last[~_may_be_frequent(words, last, 2, frequent[1])]] = False
    words = _with_neighbour(words)
    if len(frequent) > 2:
        last = _sequence_ends(words, 3)
        copies = np.ones(len(words.key), np.int64)
        copies[last[~_may_be_frequent(words, last, 3, frequent[2])] - 1] = 2
        again = np.cumsum(copies)[copies == 2] - 1
        words = words.where(np.repeat(np.arange(len(copies)), copies))
        words.joined[again] = False
    return words


def _in_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """Every place of a text, ordered by the ``depth`` words that begin there."""
    rank, known = ids, 1
    while True:
        step = min(known, depth - known)
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        both = rank * (int(rank.max()) + 1) + later
        order = np.argsort(both, kind="stable")
        known += step
        if known == depth:
            return order
        both = both[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(False, both[1:] != both[:-1]))


class PhraseIndex:
    """FM-indexes of a text of word ids and of its reverse, in which phrases grow word by word.

    ``ids`` are positive; 0 stands before, between and after runs. A phrase is
    an interval of places in each index: those where it begins, and, in the
    reverse, those where it ends. Both orders look ``depth`` words far.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids, self.depth = ids, depth
        self.places = _in_order(ids, depth)
        turned = ids[::-1]
        self.following = turned[_in_order(turned, depth) - 1]
        by_word = np.argsort(self.following, kind="stable")
        self.extended = np.empty_like(by_word)
        self.extended[by_word] = np.arange(len(ids))

    def phrases(self, shortest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, one place, number of places) of all distinct phrases of ``shortest`` to ``depth`` words."""
        size = np.bincount(self.ids)
        begin = np.cumsum(size) - size
        begin, size = begin[1:], size[1:]
        end = begin.copy()
        for length in range(1, self.depth + 1):
            if length > 1:
                begin, end, size = self._extend(begin, end, size)
            if length >= shortest:
                yield length, self.places[begin], size

    def _extend(self, begin: np.ndarray, end: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases with one more word at their right end: where their intervals begin in both indexes, and their sizes."""
        if not len(size):
            return begin, end, size
        first = np.cumsum(size) - size
        phrase = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(phrase)) + (end - first)[phrase]
        key = phrase * (int(self.ids.max()) + 1) + self.following[at]
        order = np.argsort(key, kind="stable")
        group = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        of, found = phrase[order[group]], at[order[group]]
        # In the forward index the phrases with a smaller next word come first.
        grown = begin[of] + group - first[of]
        sizes = np.diff(np.append(group, len(key)))
        real = self.following[found] > 0
        return grown[real], self.extended[found[real]], sizes[real]


def _listed(held: list[Words], longest: int) -> Iterator[pa.Table]:
    """Count the phrases of more than three of the words held, by an index over all of them."""
    key = np.concatenate([words.key for words in held])
    joined = np.concatenate([words.joined for words in held])
    known, ids = np.unique(key, return_inverse=True)
    text = np.zeros(len(key) + np.count_nonzero(~joined) + 1, np.int64)
    text[np.arange(len(key)) + np.cumsum(~joined)] = ids + 1
    for length, at, size in PhraseIndex(text, longest).phrases(4):
        words = [pa.array(known[text[at + k] - 1].view(np.int64)) for k in range(length)]
        yield pa.table([*words, *[pa.nulls(len(at), pa.int64())] * (longest - length), pa.array(size)], [*_columns(longest), "n"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[ta.Slice, list[str], Words]]:
    """Slices of texts with their languages and words."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for part in ta.slices(batch.column("text")):
            of = langs[part.start:part.stop]
            yield part, of, words_of(part, of)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``key`` and ``n`` of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, langs, words in _slices(batches):
            key, seen, counts = np.unique(words.key, return_index=True, return_counts=True)
            order = np.argsort(seen)
            some = words.where(seen[order])
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()).take(pa.array(some.text)), _spellings(part, some),
                                              pa.array(key[order].view(np.int64)), pa.array(counts[order])], ["lang", "phrase", "key", "n"])

    counted = docs.mapInArrow(run, "lang string, phrase string, key long, n long")
    return counted.groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def _columns(size: int) -> list[str]:
    """Names of the columns that hold the keys of a phrase's words."""
    return [f"word_{k}" for k in range(size)]


def _summed(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], size: int) -> DataFrame:
    """``n`` of every phrase that tasks list, with the keys of its words."""
    listed = docs.mapInArrow(run, ", ".join(f"{column} long" for column in [*_columns(size), "n"]))
    return listed.groupBy(*_columns(size)).agg(F.sum("n").alias("n"))


def _sequence_counts(docs: DataFrame, size: int, frequent: list[BitTable]) -> DataFrame:
    """Count every sequence of two or three words whose parts may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _slices(batches):
            words = in_frequent_runs(words, frequent)
            last = _sequence_ends(words, size)
            _, seen, counts = np.unique(ta.combine(words.key, list(range(size)), last - size + 1), return_index=True, return_counts=True)
            first = last[seen] - size + 1
            yield pa.RecordBatch.from_arrays([*[pa.array(words.key[first + k].view(np.int64)) for k in range(size)], pa.array(counts)],
                                             [*_columns(size), "n"])

    return _summed(docs, run, size)


def listed_phrases(parts: Iterator[Words], longest: int, share: int) -> Iterator[pa.Table]:
    """Counts of phrases of four words or more, summed over shares as long as no more than ``share`` phrases are known."""
    held, size, found = [], 0, []

    def summed() -> pa.Table:
        table = pa.concat_tables([*found, *_listed(held, longest)])
        return table.group_by(_columns(longest)).aggregate([("n", "sum")]).rename_columns([*_columns(longest), "n"])

    for words in parts:
        held.append(words)
        size += len(words.key)
        if size > share:
            found = [summed()]
            held, size = [], 0
            if found[0].num_rows > share:
                yield found.pop()
    if size:
        found = [summed()]
    yield from found


def _phrase_counts(docs: DataFrame, longest: int, frequent: list[BitTable], share: int) -> DataFrame:
    """Count the phrases of four words or more in frequent runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in listed_phrases((in_frequent_runs(words, frequent) for _, _, words in _slices(batches)), longest, share):
            yield from table.to_batches()

    return _summed(docs, run, longest)


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of phrases that are given as arrays of word keys."""
    placed = phrases.select("words", "n", F.posexplode("words").alias("at", "key")).join(words.select("key", "lang", "phrase"), "key")
    in_order = F.array_sort(F.collect_list(F.struct("at", "phrase")))
    return placed.groupBy("words", "n").agg(F.first("lang").alias("lang"), F.array_join(in_order["phrase"], " ").alias("phrase")).select(
        "lang", "phrase", "n")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST,
                     lang: str = "lang", text: str = "text", share: int = SHARE) -> tuple[DataFrame, DataFrame]:
    """(``lang``, ``phrase``, ``size``, ``n`` of all phrases found ``least`` times or more; ``lang`` and its number of words)."""
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = stored(_word_counts(docs), "collocations")
    often = words.where(F.col("n") >= least)
    frequent, counted = [BitTable(often)], []
    for size in (2, 3):
        counted.append(stored(_sequence_counts(docs, size, frequent).where(F.col("n") >= least), "collocations"))
        frequent.append(BitTable(counted[-1].select(_sequence_key(size).alias("key"))))
    if longest > 3:
        counted.append(_phrase_counts(docs, longest, frequent, share).where(F.col("n") >= least))
    phrases = [some.select(F.array_compact(F.array(*some.columns[:-1])).alias("words"), "n") for some in counted]
    longer = _spelled(reduce(DataFrame.union, phrases).where(F.size("words") <= longest), often)
    found = often.drop("key").union(longer).select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "n")
    return stored(found, "collocations"), words.groupBy("lang").agg(F.sum("n").alias("words"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, lang: str = "lang", text: str = "text",
                 share: int = SHARE) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a``, ``l`` and ``r`` count the phrase and the parts of its weakest cut.
    Equal scores rank by ``a``, then by phrase.
    """
    found, totals = frequent_phrases(docs, least, LONGEST, lang, text, share)

    def part(first: str, length: str) -> str:
        return f"array_join(slice(split(phrase, ' '), {first}, {length}), ' ')"

    # A phrase inside any longer one is inside one that is longer by a word and at least as frequent.
    around = found.where("size > 2").select("lang", F.col("n").alias("around"), F.expr(
        f"explode(array({part('1', 'size - 1')}, {part('2', 'size - 1')}))").alias("phrase")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = found.where("size > 1").join(around, ["lang", "phrase"], "left").where("around IS NULL OR around < n").drop("around")
    cuts = free.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr(part("1", "k")).alias("first"), F.expr(part("k + 1", "size - k")).alias("rest"))
    for of, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(of), F.col("n").alias(name)), ["lang", of])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "words", "l", "r")}
    cuts = cuts.join(totals, "lang").withColumns({"over": wide["a"] * 1000 * wide["words"], "under": wide["l"] * wide["r"]})
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*best_first)
    best = scored.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
