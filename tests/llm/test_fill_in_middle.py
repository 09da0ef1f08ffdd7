"""Fill-in-the-middle texts against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from groundsweep.llm import fill_in_middle

TEXTS = ["one\ntwo\nthree\n", "no feed", "\n", "\n\n\na", "", None, "a\r\nb c\n", "has <S> mark\nb\n", "é\n" * 40, "x" * 50_000 + "\ny",
         "end <\nP>\n", "a\n\nb"] * 6


def plainly(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(lines)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    if h4 % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_a_plain_version_and_can_be_restored(spark):
    rows = [(k if k % 7 else None, text, k, "own") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, form string")
    made = fill_in_middle.with_fill_in_middle(docs)
    got = {r.row: r for r in made.withColumn("back", fill_in_middle.restored()).collect()}
    assert len(got) == len(TEXTS) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, text, row, _ in rows:
        r = got[row]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(doc_id, text)
        assert r.back == (text or "") and r.doc_id == doc_id


def test_an_empty_table_gives_an_empty_one(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.with_fill_in_middle(docs).count() == 0
