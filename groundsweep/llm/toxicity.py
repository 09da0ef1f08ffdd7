"""Toxicity scores of restored text: disguised words are decoded by a noisy-channel model first.

**Channel.** Writers hide words by swapping letters for look-alike signs
("w0rd"), by spacing them out ("w o r d") and by repeating letters ("wooord").
Every span that shows such a trace becomes a lattice: a sign may stand for each
letter it resembles, a separator for nothing or a word break, a run of one letter for one or
two; an exclamation mark or bar at the end may also stay what it is. Viterbi decoding picks the path that a letter trigram model, counted over
the whole corpus, finds most likely. The decoded word takes the span's place.

**Score.** Words and word beginnings of the restored text are evidence. A
piece counts only if toxic documents hold it more often than chance allows and
no stronger piece explains them. A logistic regression over the counts of the
few pieces that remain gives the score.

Null and empty texts score like any document without evidence. Repeated rows score alike.
An input column named ``score`` is replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.llm import textarrays as ta
from groundsweep.sources.tables import stored

#: What each sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
REMEMBERED_SPANS = 100_000
REMEMBERED_LENGTH = 40
PREFIXES = (4, 5, 6, 7)
TRAINING_DOCS = 20_000
LEAST_SHARE = 0.5
LEAST_SURPRISE = 2.0

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_GAP = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

#: Letters a to z are 1 to 26, other letters 27, everything else is 0.
SYMBOLS = 28
_CODE = np.zeros(256, np.int32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = 27

_SPACED = re.compile(rb"(?<![A-Za-z0-9\x80-\xff])[A-Za-z0134578@$!|+]([ .\-_*])(?:[A-Za-z0134578@$!|+]\1){2,}[A-Za-z0134578@$!|+](?![A-Za-z0-9\x80-\xff])")
#: A character and its repetitions; the second group tells a mark that may just close the word or a table cell.
_RUN = re.compile(r"(.)\1*((?<=[!|])(?![a-z0-9@$!|+]))?", re.DOTALL)
_TOKEN = re.compile(rb"[A-Za-z0-9@$!|+\x80-\xff]+")


class LetterModel:
    """Log probabilities of a letter after the two before it, smoothed by those after one and none."""

    def __init__(self, counts: np.ndarray):
        three = counts.astype(float)
        two, one = three.sum(axis=0), three.sum(axis=(0, 1))
        base = (one + 1) / (one.sum() + SYMBOLS)
        after_one = (two + 20 * base) / (two.sum(axis=1, keepdims=True) + 20)
        self.log = np.log((three + 20 * after_one) / (three.sum(axis=2, keepdims=True) + 20)).tolist()
        self.decoded: dict[str, str] = {}

    def decode(self, span: str) -> str:
        """The likeliest letters behind a span; recent answers to short ones are remembered.

        Spaced letters may be one word or several: if they read best with breaks, the words follow the whole.
        """
        word = self.decoded.get(span)
        if word is None:
            word = self._likeliest(span)
            if span[1] in SEPARATORS and (words := self._likeliest(span, breaks=True)) != word:
                word = f"{word} {words}"
            if len(span) <= REMEMBERED_LENGTH:
                if len(self.decoded) >= REMEMBERED_SPANS:
                    self.decoded.clear()
                self.decoded[span] = word
        return word

    def _likeliest(self, span: str, breaks: bool = False) -> str:
        # A path's text is a chain of its last piece and the chain before it, so long spans take linear time.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        span = span.lower()
        for sign, run, closing, last in [(m[1], len(m[0]), m[2] is not None, m.end() == len(span)) for m in _RUN.finditer(span)]:
            if sign in SEPARATORS and not breaks:
                continue
            letters = LOOKALIKES.get(sign, sign)
            options = ["", " "] if sign in SEPARATORS else [c * n for c in letters for n in ((1, 2) if run > 2 else (run,))]
            if closing:
                # Before a quotation mark or another script there is no word's end to weigh the letter against.
                options = [*options, sign * run] if last else [sign * run]
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (weight, text) in paths.items():
                for option in options:
                    p, q, total = a, b, weight
                    for c in option:
                        k = ord(c) - 96 if "a" <= c <= "z" else 0 if c.isascii() else 27
                        total += self.log[p][q][k]
                        p, q = q, k
                    if (p, q) not in after or after[p, q][0] < total:
                        after[p, q] = total, (option, text)
            paths = after
        text, pieces = max((weight + self.log[a][b][0], n, text) for n, ((a, b), (weight, text)) in enumerate(paths.items()))[2], []
        while text:
            piece, text = text
            pieces.append(piece)
        return "".join(reversed(pieces))


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Letter trigrams of all documents; a table of ``SYMBOLS`` cubed reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for part in ta.slices(batch.column(0)):
                code = _CODE[part.data]
                if len(code) > 2:
                    counts += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])

    found = docs.select(text).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS**3, np.int64)
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape((SYMBOLS,) * 3)


def _traces(part: ta.Slice) -> np.ndarray:
    """Where a disguise may begin: words that mix letters with signs or repeat a letter, and spaced letters."""
    data = np.append(part.data, np.full(5, 32, np.uint8))
    letter, sign, folded, gap = _LETTER[data], _SIGN[data], _FOLD[data], _GAP[data]
    inside = letter | sign | (data >= 128) | ((data >= 48) & (data <= 57))
    cut = np.zeros(len(data), bool)
    cut[part.offsets] = True
    before, after = cut.copy(), np.ones(len(data), bool)
    before[1:] |= ~inside[:-1]
    after[:-1] = ~inside[1:] | cut[1:]
    start = np.flatnonzero(inside & before)
    thrice = np.zeros(len(data), bool)
    thrice[:-2] = letter[:-2] & (folded[:-2] == folded[1:-1]) & (folded[1:-1] == folded[2:])
    mixed, repeats = np.zeros((2, len(start)), bool)
    if len(start):
        mixed = np.logical_or.reduceat(letter, start) & np.logical_or.reduceat(sign, start)
        repeats = np.logical_or.reduceat(thrice, start)
    found = np.zeros(len(data), bool)
    found[start[mixed | repeats]] = True
    alone = (letter | sign) & before & after
    found[:-4] |= alone[:-4] & gap[1:-3] & alone[2:-2] & gap[3:-1] & alone[4:]
    return np.flatnonzero(found[:len(part.data)])


def restore(column: pa.Array, model: LetterModel) -> pa.Array:
    """The texts of a column with every disguised span decoded."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    changed: dict[int, str] = {}
    for part in ta.slices(column):
        at = _traces(part)
        rows = np.searchsorted(part.offsets, at, "right") - 1
        for row in np.unique(rows):
            begin, end = int(part.offsets[row]), int(part.offsets[row + 1])
            raw = part.data[begin:end].tobytes()
            pieces, done = [], 0
            for place in (at[np.searchsorted(rows, row):np.searchsorted(rows, row, "right")] - begin).tolist():
                if place < done:
                    continue
                span = _SPACED.match(raw, place) or _TOKEN.match(raw, place)
                if span and span.end() - place > 2:
                    word = model.decode(span[0].decode("utf-8", "replace"))
                    pieces += [raw[done:place], word.encode()]
                    done = span.end()
                elif span:
                    pieces.append(raw[done:span.end()])
                    done = span.end()
            changed[part.start + int(row)] = b"".join([*pieces, raw[done:]]).decode("utf-8", "replace")
    if not changed:
        return column
    rows = pa.array(sorted(changed))
    mask = np.zeros(len(column), bool)
    mask[list(changed)] = True
    return pc.replace_with_mask(column, pa.array(mask), pa.array([changed[k] for k in rows.to_pylist()], pa.large_string()))


class Evidence(NamedTuple):
    """Hashes of words and word beginnings, in order; the weight of each, and of a document without any."""

    pieces: np.ndarray
    weight: np.ndarray
    bias: float


def _pieces(part: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all letter runs and their beginnings, and the text each belongs to."""
    plain = part.data.copy()
    plain[~(_LETTER[plain] | (plain >= 128))] = 32
    part = part._replace(data=plain)
    sums = ta.running_hash(part)
    words = ta.words(part, sums=sums)
    text = ta.owners(words.first)
    hashes, owner = [words.hash], [text]
    for size in PREFIXES:
        longer = np.flatnonzero(words.end - words.start > size)
        start = words.start[longer]
        hashes.append(ta.mix(ta.span_hash(sums, start, start + size) + np.uint64(size)))
        owner.append(text[longer])
    return np.concatenate(hashes), np.concatenate(owner)


def _distinct(pieces: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each piece once for each text."""
    order = np.lexsort((pieces, owner))
    pieces, owner = pieces[order], owner[order]
    new = np.ones(len(pieces), bool)
    new[1:] = (pieces[1:] != pieces[:-1]) | (owner[1:] != owner[:-1])
    return pieces[new], owner[new]


def _surprise(toxic: np.ndarray, docs: np.ndarray, rate: float) -> np.ndarray:
    """A share as high as ``toxic / docs`` turns up by chance with probability ``exp(-surprise)``."""
    share = toxic / np.maximum(docs, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log(x / y), 0) for x, y in ((share, rate), (1 - share, 1 - rate))]
    return np.where(share > rate, docs * (parts[0] + parts[1]), 0)


def _explain(hits: np.ndarray, owner: np.ndarray, toxic: np.ndarray, pieces: int, rate: float) -> list[int]:
    """Choose pieces one by one, each by the toxic documents that no earlier one explains.

    Copies of one toxic document share all its words. Once its real reason is
    chosen, the other words have nothing left to explain.
    """
    chosen: list[int] = []
    open_docs = toxic.copy()
    clean = np.bincount(hits[~toxic[owner]], minlength=pieces)
    while True:
        left = np.bincount(hits[open_docs[owner]], minlength=pieces)
        worth = np.where(left >= LEAST_SHARE * (left + clean), _surprise(left, left + clean, rate), 0)
        best = int(worth.argmax()) if pieces else 0
        if not pieces or worth[best] < math.log(pieces) + LEAST_SURPRISE:
            return sorted(chosen)
        chosen.append(best)
        open_docs[owner[hits == best]] = False


def _fit(counts: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, the bias last, by Newton's method."""
    x = np.column_stack([counts, np.ones(len(counts))])
    penalty = np.diag([0.1] * counts.shape[1] + [1e-6])
    solved = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ solved, -30, 30)))
        slope = x.T @ (weight * (toxic - chance)) - penalty @ solved
        solved += np.linalg.solve((x * (weight * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ x + penalty, slope)
    return solved


def _counts(text: np.ndarray, piece: np.ndarray, texts: int, pieces: int) -> np.ndarray:
    """How often each text has each piece, on a logarithmic scale."""
    return np.log1p(np.bincount(text * pieces + piece, minlength=texts * pieces).reshape(texts, pieces))


def training_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """``text`` and ``toxic`` (0 or 1) of labelled documents, stored: about ``TRAINING_DOCS`` if more have a label.

    They are chosen among the labels by a hash of the id, so only their texts are
    read and moved. An id with several labels counts as toxic if one of them says
    so; of several texts with one id the smallest is taken.
    """
    one_each = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("long").alias("toxic")).where(
        "doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_DOCS / max(one_each.count(), 1))
    chosen = one_each.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    # About TRAINING_DOCS rows of two numbers, however many labels there are.
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    return stored(found.select("text", "toxic"), "toxicity")


def learn_evidence(labelled: DataFrame, model: LetterModel, text: str = "text", toxic: str = "toxic") -> Evidence:
    """Learn from all the given documents with a 0/1 label; their evidence reaches the driver, so bound them by ``training_documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for part in ta.slices(pc.utf8_lower(restore(batch.column("text"), model))):
                pieces, owner = _distinct(*_pieces(part))
                distinct, at = np.unique(pieces, return_inverse=True)
                marks = np.bincount(at, label[part.start:part.stop][owner], len(distinct)).astype(np.int64)
                docs = np.bincount(at, minlength=len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(marks), pa.array(docs)],
                                                 ["piece", "toxic", "docs"])

    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("long").alias("toxic")).where(
        "text IS NOT NULL AND toxic IS NOT NULL")
    docs, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = min(max(positive / max(docs, 1), 0.01), 0.45)
    candidates = rows.mapInArrow(count, "piece long, toxic long, docs long").groupBy("piece").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where(
        f"toxic > 2 AND toxic >= {LEAST_SHARE} * docs").select("piece").toArrow()
    pieces = np.sort(candidates["piece"].to_numpy().view(np.uint64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(pc.utf8_lower(restore(batch.column("text"), model))):
                found, owner = _pieces(part)
                order = np.argsort(owner, kind="stable")
                found, owner = found[order], owner[order]
                place = np.minimum(np.searchsorted(pieces, found), len(pieces) - 1)
                hit = np.flatnonzero(pieces[place] == found)
                bounds = np.searchsorted(owner[hit], np.arange(part.stop - part.start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic")[part.start:part.stop], pa.ListArray.from_arrays(bounds, place[hit].astype(np.int32))],
                    ["toxic", "hits"])

    none = Evidence(np.zeros(0, np.uint64), np.zeros(0), math.log(rate / (1 - rate)))
    if not len(pieces):
        return none
    found = rows.mapInArrow(find, "toxic long, hits array<int>").where("size(hits) > 0").toArrow().combine_chunks()
    hits = found["hits"].combine_chunks()
    owner = np.repeat(np.arange(len(hits)), pc.list_value_length(hits).to_numpy(zero_copy_only=False))
    hits, marks = pc.list_flatten(hits).to_numpy(), found["toxic"].to_numpy() > 0
    once = np.unique(owner * len(pieces) + hits)
    chosen = _explain(once % len(pieces), once // len(pieces), marks, len(pieces), rate)
    if not chosen:
        return none
    place = np.full(len(pieces), -1)
    place[chosen] = np.arange(len(chosen))
    own = place[hits] >= 0
    counts = _counts(owner[own], place[hits[own]], len(marks), len(chosen))
    # Documents without a hit are two weighted rows: so many toxic ones and so many others.
    silent = np.maximum([positive - marks.sum(), docs - positive - (~marks).sum()], 0)
    solved = _fit(np.vstack([counts, np.zeros((2, len(chosen)))]), np.concatenate([marks, [1.0, 0.0]]),
                  np.concatenate([np.ones(len(marks)), silent]))
    return Evidence(pieces[chosen], solved[:-1], float(solved[-1]))


def _scores(column: pa.Array, model: LetterModel, known: Evidence) -> np.ndarray:
    odds = np.full(len(column), known.bias)
    for part in ta.slices(pc.utf8_lower(restore(column, model))) if len(known.pieces) else ():
        pieces, owner = _pieces(part)
        place = np.minimum(np.searchsorted(known.pieces, pieces), len(known.pieces) - 1)
        hit = known.pieces[place] == pieces
        odds[part.start:part.stop] += _counts(owner[hit], place[hit], part.stop - part.start, len(known.pieces)) @ known.weight
    return 1 / (1 + np.exp(-odds))


def with_toxicity(docs: DataFrame, model: LetterModel, known: Evidence, text: str = "text") -> DataFrame:
    """Replace the text column by ``score``, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(_scores(batch.column(text), model, known))],
                                             [*rows.schema.names, "score"])

    docs = docs.drop("score")
    others = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{others}score double")
