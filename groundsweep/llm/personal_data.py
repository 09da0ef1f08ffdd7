"""Personal data in whole texts, also when disguised, with spans in the original text.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
pattern and checksum. Then two small transducers rewrite the text: one swaps
each look-alike character for the letter it imitates, one turns spelled digits
into digits, "[at]" and "dot" into their signs and drops invisible characters.
The second notes what it replaced, so each identifier found in the rewritten
text is traced back to the characters it came from. Plain findings always
stay; a disguised one is added unless a plain one covers it.

Spans count characters (code points) from 0, end exclusive. Null and empty
texts have none. Repeated rows get the same spans.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

#: Digit runs can only match from their first digit, so the patterns don't retry inside them.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Cyrillic and Greek letters that look like the Latin letters below them.
IMITATIONS = str.maketrans("авеикмнорстухіјѕԁԛԝАВЕКМНОРСТХІЈЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                           "abeukmhopctyxijsdqwABEKMHOPCTXIJSaeikvoptuxABEZHIKMNOPTYX")
NUMBERS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
           "eight": "8", "nine": "9"}
_NUMBER = "|".join(NUMBERS)
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = rf"(?:{_OPEN}dot{_CLOSE}|\s+dot\s+)"
_POINT = rf"(?:{_DOT}|\.)"
_HOST = rf"[\w-]+{_POINT}[\w-]"
#: What follows a plain "at": a whole domain, but not a path, a port or the name in front of a later sign.
HOST = re.compile(rf"(?>[\w-]+(?:{_POINT}[\w-]+)+)(?!@|/|:[0-9]|\s+at\s+{_HOST}|{_OPEN}at{_CLOSE})", re.IGNORECASE)
POINT = re.compile(_POINT, re.IGNORECASE)
LAST_WORD = re.compile(r"[\w.%+-]+\Z")
#: Words that no domain begins with after "at", as in "at the dot of".
NOT_HOSTS = frozenset("a all an any each every her his its my no one our some that the their these this those www your".split())
#: Common words and kinds of file that are no top-level domains.
NOT_ENDINGS = frozenset("""about above after and are before below but for from had has have if near not of on or over she that the then
    there they this under was we were when where which while who with you
    class cpp css csv dll exe gif htm html java jpg js json log pdf php png txt xml yaml yml""".split())
#: Before "at" these lead to a place or a website, not from a name to its domain.
NOT_NAMES = frozenset("""a about access aim aimed am and announced answers are arrive arrived article available back based be blog book bought
    browse business buy call check click code company contact details discussed documentation documented download downloads email error
    example explained files find forum found free go guide he help her here him home hosted i info information is it join learn listed live
    located look looked looking looks mail me meet more news now office official on online or order out page pages photos points post
    posted product project published read register registered released reported reviews run runs say see seen shop sign site sold source
    start stay store story support talk tested that the them there these they this tickets today up updates us version video view visit was
    we website were work worked working works write written you""".split())
DISGUISE = re.compile(rf"""
    (?P<nothing>[­​-‏⁠﻿])
    |(?P<at>{_OPEN}at{_CLOSE}|(?P<word>\s+at\s+(?={_HOST})))
    |(?P<dot>{_DOT})
    |(?P<plus>\bplus\s+(?=(?:{_NUMBER}|[0-9])\b))
    |\b(?P<number>{_NUMBER})(?:[\s-]+(?=(?:{_NUMBER})\b)|\b)""", re.VERBOSE | re.IGNORECASE)
#: Without one of these there is nothing for the second transducer to do.
HINT = re.compile(rf"\bdot\b|\bat\s+[\w-]+\.[\w-]|[\[({{<]\s*(?:at|dot)\s*[\])}}>]|\b(?:{_NUMBER})[\s-]+(?:{_NUMBER})\b|[­​-‏⁠﻿]", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ so that a long word without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers as (kind, start, end), by kind and then by place."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() > 12 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return found


def _imitated(text: str) -> str:
    """Replace each look-alike by one character; the length stays."""
    strange = {c for c in set(text) if ord(c) > 0x17F}
    forms = {ord(c): folded for c in strange if len(folded := unicodedata.normalize("NFKC", c)) == 1}
    return text.translate(forms).translate(IMITATIONS) if strange else text


def _is_sign(text: str, start: int, end: int) -> bool:
    """Whether the plain "at" between two places joins a name to its domain."""
    name, host = LAST_WORD.search(text, max(0, start - 64), start), HOST.match(text, end)
    if not name or not host or name[0].lower() in NOT_NAMES:
        return False
    first, *_, last = POINT.split(host[0])
    # "at noon.It" is a sentence without a space after it.
    return (first.lower() not in NOT_HOSTS and len(last) > 1 and last.isascii() and last.isalpha() and last.lower() not in NOT_ENDINGS
            and not (last.istitle() and first.islower()))


def rewritten(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The text without disguises, as pieces: where each begins in it, and its source span and whether it was replaced."""
    plain = _imitated(text)
    out, begins, sources, length, done = [], [], [], 0, 0

    def add(piece: str, start: int, end: int, replaced: bool) -> None:
        nonlocal length
        if piece:
            out.append(piece)
            begins.append(length)
            sources.append((start, end, replaced))
            length += len(piece)

    for match in DISGUISE.finditer(plain) if HINT.search(plain) else ():
        if match["word"] and not _is_sign(plain, *match.span()):
            continue
        add(plain[done:match.start()], done, match.start(), False)
        kind = match.lastgroup
        sign = NUMBERS[match["number"].lower()] if kind == "number" else {"at": "@", "dot": ".", "plus": "+", "nothing": ""}[kind]
        end = match.end("number") if kind == "number" else match.end()
        add(sign, match.start(), end, True)
        done = match.end()
    add(plain[done:], done, len(plain), False)
    return "".join(out), begins, sources


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text as (kind, start, end, disguised), by kind and then by place."""
    if not text:
        return []
    plain = [(*span, False) for span in identifiers(text)]
    if text.isascii() and not HINT.search(text):
        return plain
    clean, begins, sources = rewritten(text)
    if clean == text:
        return plain
    found = plain.copy()
    in_order = sorted(span[1:3] for span in plain)
    starts, reached = [start for start, _ in in_order], [0, *accumulate((end for _, end in in_order), max)]
    for kind, start, end in identifiers(clean):
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        a, b = sources[first], sources[last]
        source = a[0] + (0 if a[2] else start - begins[first]), b[1] if b[2] else b[0] + end - begins[last]
        # Of the plain spans that begin no later, the one that reaches furthest decides.
        if reached[bisect_right(starts, source[0])] < source[1]:
            found.append((kind, *source, True))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def redact(text: str | None, spans: list[tuple[str, int, int, bool]]) -> str | None:
    """The text with each span replaced by its kind in brackets; of spans that overlap, the first counts."""
    pieces, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1:3]):
        if start >= done:
            pieces += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*pieces, text[done:]]) if spans else text


def with_personal_data(docs: DataFrame, text: str = "text", redacted: bool = False) -> DataFrame:
    """Add ``spans`` to every row; the text column is left out, or kept with all spans replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
        for batch in batches:
            texts = batch.column(text).to_pylist()
            found = [find_spans(t) for t in texts]
            rows = batch.drop_columns([text])
            spans = pa.array([[dict(zip(("kind", "start", "end", "disguised"), s)) for s in spans] for spans in found], kind)
            columns, names = [*rows.columns, spans], [*rows.schema.names, "spans"]
            if redacted:
                columns.append(pa.array([redact(t, s) for t, s in zip(texts, found)], batch.column(text).type))
                names.append(text)
            yield pa.RecordBatch.from_arrays(columns, names)

    docs = docs.drop("spans")
    others = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{others}spans {SPANS}" + (f", `{text}` string" if redacted else ""))
