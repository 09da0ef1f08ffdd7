"""Secrets in whole texts: known forms by pattern, unknown ones by how little their surroundings explain them.

Assignments to names such as ``password``, access key ids and long hexadecimal
strings are reported by their form. Other strings of letters and digits, or of
letters that keep changing between small and capital, are candidates if a
sensitive word stands near them, before or after. Each is compressed by zstandard with a
dictionary made of the text around it and of identifiers that are common in the
corpus. A name or a word that occurs nearby costs a few bytes; a generated
secret costs about as many bytes as it has characters and is reported.

Spans count characters from 0, end exclusive. Null and empty texts have none.
Repeated rows get the same spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind: string, start: int, end: int>>"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Even a well-known name takes 6 bytes, so from 8 characters on the compressed size can tell it from a secret.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*?(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_=-]{8,}")
CAPITAL_AFTER_SMALL = re.compile(r"[a-z][A-Z]")
#: Names such as ``getUserName`` have a new capital less often than every so many letters.
LETTERS_PER_CAPITAL = 4
SENSITIVE = re.compile(r"password|passwd|secret|token|api_?key|auth|bearer|credential|private|signing|session|webhook|salt|pwd|passphrase"
                       r"|(?<![a-z])(?:key|pass|pin)(?![a-z])", re.IGNORECASE)
#: Names with digits that stand near sensitive words and are no secrets.
ALGORITHMS = frozenset("""aes-128-cbc aes-128-gcm aes-256-cbc aes-256-gcm rsa-2048 rsa-4096 curve25519 secp256k1 secp256r1 argon2id
    hmac-sha1 hmac-sha256 hmac-sha512 hmacsha256 hmacsha512 sha256sum sha512sum""".split())
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9_])(?:[A-Za-z]+(?:_[A-Za-z]+)+|[a-z]+(?:[A-Z][a-z]+)+)(?![A-Za-z0-9_])")
NEAR = 48
AROUND = 400
LEAST_NOVELTY = 0.8
DICTIONARY_NAMES = 2_000


def common_identifiers(docs: DataFrame, text: str = "text") -> bytes:
    """The ``DICTIONARY_NAMES`` identifiers that most documents use, the most common last, where zstandard finds them cheapest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, int] = {}
            for value in batch.column(0).to_pylist():
                if value:
                    for name in set(IDENTIFIER.findall(value)):
                        if len(name) <= 64:
                            counts[name] = counts.get(name, 0) + 1
            yield pa.RecordBatch.from_pydict({"name": pa.array(counts, pa.string()), "docs": pa.array(counts.values(), pa.int64())})

    names = (docs.select(text).mapInArrow(run, "name string, docs long").groupBy("name").agg(F.sum("docs").alias("docs"))
             .where("docs > 1").orderBy(F.desc("docs"), "name").limit(DICTIONARY_NAMES))
    return " ".join([r["name"] for r in names.collect()][::-1]).encode()


def novelty(candidate: str, around: str, names: bytes) -> float:
    """Bytes per character that the candidate adds to its surroundings and the common identifiers."""
    primed = zstandard.ZstdCompressionDict(names + b" " + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
    return (len(packer.compress(candidate.encode())) - len(packer.compress(b""))) / len(candidate)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Secrets by form as (kind, start, end), by place."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _looks_random(word: str) -> bool:
    """Whether a string mixes letters with digits, or small with capital letters more than names do."""
    if any(c.isdigit() for c in word):
        return any(c.isalpha() for c in word) and word.lower() not in ALGORITHMS
    return LETTERS_PER_CAPITAL * len(CAPITAL_AFTER_SMALL.findall(word)) >= len(word)


def find_secrets(text: str | None, names: bytes = b"") -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end), by place; ``novel`` marks those found by novelty alone."""
    if not text:
        return []
    found = known_forms(text)
    starts, reached = [s for _, s, _ in found], [0, *accumulate((e for _, _, e in found), max)]
    novel = []
    for match in CANDIDATE.finditer(text):
        word, (start, end) = match[0], match.span()
        if (_looks_random(word) and reached[bisect_left(starts, end)] <= start
                and (SENSITIVE.search(text, max(0, start - NEAR), start) or SENSITIVE.search(text, end, end + NEAR))):
            around = text[max(0, start - AROUND):start] + " " + text[end:end + AROUND]
            if novelty(word, around, names) >= LEAST_NOVELTY:
                novel.append(("novel", start, end))
    return sorted(found + novel, key=lambda span: (span[1], (*KINDS, "novel").index(span[0]))) if novel else found


def with_secrets(docs: DataFrame, names: bytes = b"", text: str = "text") -> DataFrame:
    """Replace the text column by ``secrets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, names)] for t in batch.column(text).to_pylist()]
            rows = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, kind)], [*rows.schema.names, "secrets"])

    docs = docs.drop("secrets")
    others = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{others}secrets {SPANS}")
