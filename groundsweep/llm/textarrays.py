"""Words, lines and word windows of whole text columns, as numpy arrays.

An Arrow text column is one long byte buffer with offsets. The functions here
find and hash every word of the buffer at once, so a task spends a few
nanoseconds a byte and no Python object is made per word. A word is a run of
bytes other than space and ``\\t \\n \\v \\f \\r``; being ASCII, these never occur
inside a longer UTF-8 character.

Memory is about 40 bytes per byte of the slice being worked on. A slice holds
``SLICE_BYTES`` of text, or one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(20_177).integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = np.random.default_rng(40_433).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Slice(NamedTuple):
    """Consecutive texts of a column: rows ``start:stop``, their bytes, and where each text starts in them."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Every word of a slice: first byte, end byte, hash; ``first[t]:first[t + 1]`` are the words of text t."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Slice(i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _running_hash(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Prefix sums of a polynomial over the bytes, modulo 2**64: the hash of any span is a difference of two."""
    global _powers, _inverses
    if len(_powers) < len(data) + 1:
        n = max(len(data) + 1, SLICE_BYTES)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _powers[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end, given their prefix hashes."""
    return mix((sums[end] - sums[start]) * _inverses[start] + (end - start).astype(np.uint64))


def words(part: Slice, fold_case: bool = False, sums: np.ndarray | None = None) -> Words:
    """The words of a slice; with ``fold_case`` the hash ignores the case of A-Z."""
    inside = ~SPACE[part.data]
    cut = np.zeros(len(part.data) + 1, bool)
    cut[part.offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    sums = _running_hash(part.data, fold_case) if sums is None else sums
    return Words(start, end, span_hash(sums, start, end), np.searchsorted(start, part.offsets))


def owners(first: np.ndarray) -> np.ndarray:
    """For each item the number of its text, given where each text's items start."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def combine(hashes: np.ndarray, places: list[int], starts: np.ndarray) -> np.ndarray:
    """Hash, for each start, the words at ``start + place`` for the given places, in order."""
    total = np.zeros(len(starts), np.uint64)
    for k, place in enumerate(places):
        total += hashes[starts + place] * _PLACES[k]
    return mix(total + np.uint64(len(places)))


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Every word at which ``size`` words of the same text begin."""
    n = int(first[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    return at[at + size <= first[1:][owners(first)[:n]]]


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum flags or numbers over the items of each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def repeated(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for each key: it occurs more than once in its text; it has occurred earlier in its text."""
    keyed = mix(keys + text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    again, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    more[order[1:]] |= same
    more[order[:-1]] |= same
    return more, again


def line_hashes(part: Slice, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line between line feeds: its hash, whether it has a word, and its text's number."""
    feeds = np.flatnonzero(part.data == 10)
    start = np.sort(np.concatenate([part.offsets[:-1], feeds + 1]), kind="stable")
    text = np.searchsorted(part.offsets[:-1], start, "right") - 1
    # A feed that ends a text opens one more, empty line in it, not in the next text.
    last = np.isin(start, part.offsets[1:])
    end = np.append(start[1:], len(part.data))
    fed = np.zeros(len(part.data) + 1, bool)
    fed[feeds] = True
    end = np.maximum(start, end - fed[np.maximum(end - 1, 0)] * (end > start))
    solid = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(~SPACE[part.data], out=solid[1:])
    return span_hash(sums, start, end), (solid[end] > solid[start]) & ~(last & (end == start)), text


def running_hash(part: Slice, fold_case: bool = False) -> np.ndarray:
    """Prefix hashes of a slice, to share between ``words`` and ``line_hashes``."""
    return _running_hash(part.data, fold_case)
