"""Phrases against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from groundsweep.llm import collocations
from groundsweep.llm import textarrays as ta


def plainly(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and b >= f[q[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    pick = random.Random(3)
    words = ["a", "B", "ça", "dé", "e\x1cf", "of", "The", "x" * 90, "ß", "#"]
    rows = []
    for k in range(300):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", ";"]) for _ in range(pick.randint(0, 60)))
        rows.append((pick.choice(["en", "en", "fr", None]), text + pick.choice(["", "New York city hall", "new york city"])))
    return rows + [("en", None), ("de", ""), ("en", "the the the the the the the"), ("fr", ".,;")]


@pytest.mark.parametrize("share,top", [(500_000, 2000), (0, 7), (200, 2000)])
def test_phrases_equal_plain_counting(spark, share, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "own", k) for k, r in enumerate(rows)], "lang string, text string, phrase string, n long")
    got = collocations.collocations(docs.repartition(3), least=12, top=top, share=share).collect()
    assert sorted(tuple(r) for r in got) == plainly(rows, 12, top) and len(got) > 10


def test_an_index_counts_every_phrase():
    pick = np.random.default_rng(1)
    ids = np.concatenate([[0], pick.integers(0, 4, 500), [0]])
    expected = Counter()
    for size in range(1, 6):
        windows = [tuple(map(int, ids[k:k + size])) for k in range(len(ids) - size + 1)]
        expected.update(w for w in windows if 0 not in w)
    found = {}
    for length, at, size in collocations.PhraseIndex(ids, 5).phrases(1):
        found.update({tuple(map(int, ids[k:k + length])): int(n) for k, n in zip(at, size)})
    assert found == expected


def test_a_phrase_in_many_shares_is_listed_once():
    part = next(ta.slices(pa.array(["a b c d e f, g h", "b c d e"])))
    words = collocations.words_of(part, ["en", "en"])
    tables = list(collocations.listed_phrases(iter([words] * 50), 5, share=30))
    assert sorted(n for table in tables for n in table["n"].to_pylist()) == [50, 50, 50, 50, 100]


def test_scores_beyond_64_bits_are_exact(spark):
    value = spark.sql("SELECT CAST(4000000000001 AS DECIMAL(19,0)) * 1000 * CAST(90000000000007 AS DECIMAL(19,0)) "
                      "div (CAST(4000000000003 AS DECIMAL(19,0)) * CAST(5000000000009 AS DECIMAL(19,0))) AS v").first().v
    assert value == 4000000000001 * 1000 * 90000000000007 // (4000000000003 * 5000000000009)


def test_an_empty_table_gives_an_empty_one(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
