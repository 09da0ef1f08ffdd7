"""The exact similarity join against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

from groundsweep.llm import similarity_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def plainly(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 80 * (len(a) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return {(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def words(pick, n):
    return ["".join(pick.choices("abcdefghij", k=4)) for _ in range(n)]


def made_up_texts(seed):
    pick = random.Random(seed)
    texts = [None, "", "  \n", "one two", "ONE two", "one two three", "a b c d e", "a b c d e f"] * 2
    passage = words(pick, 30)
    for _ in range(14):
        base = words(pick, pick.choice([6, 40, 150]))
        for _ in range(pick.choice([1, 2, 9, 40])):  # chains of copies with more and more changes
            changed = base.copy()
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                changed[pick.randrange(len(changed))] = "new" + str(pick.random())
            if pick.random() < 0.3:
                base = changed
            texts.append(" ".join(changed))
    # A passage that many otherwise different documents share.
    texts += [" ".join(words(pick, 40) + passage + words(pick, 20)) for _ in range(40)]
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, node string")
    got = [tuple(r) for r in similarity_join.similar_groups(docs).collect()]
    assert len(got) == len(texts) and set(got) == plainly(texts)


def test_sets_with_only_a_common_passage_are_ruled_out_within_the_join(spark, monkeypatch):
    pick = random.Random(3)
    passage = words(pick, 30)
    texts = [" ".join(words(pick, 40) + passage) for _ in range(40)] + [" ".join(passage)] * 2 + [None, ""]
    plans, met_groups = [], similarity_join._met_groups

    def watched(*args):
        met = met_groups(*args)
        plans.append(met._jdf.queryExecution().optimizedPlan().toString())
        return met

    monkeypatch.setattr(similarity_join, "_met_groups", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in similarity_join.similar_groups(docs).collect()} == plainly(texts)
    assert len([line for line in plans[0].splitlines() if "Join Inner" in line and "token" in line and "bit_count" in line]) == 1


def test_derived_overlaps_equal_direct_ones():
    pick = np.random.default_rng(4)
    base = pick.choice(10_000, 200, replace=False)

    def near():
        return np.sort(np.concatenate([pick.choice(base, 180, replace=False), pick.integers(10_000, 20_000, pick.integers(1, 40))]))

    members = pd.DataFrame({"node": range(30), "shingles": [np.unique(near()) for _ in range(30)]})
    asked = pd.DataFrame({"a": range(100, 140), "shingles": [np.unique(near()) for _ in range(39)] + [np.arange(50_000, 50_100)]})
    expected = {}
    for name, one in zip(asked["a"], asked["shingles"]):
        for node, other in zip(members["node"], members["shingles"]):
            both = len(np.intersect1d(one, other))
            if 100 * both >= 80 * (len(one) + len(other) - both):
                expected.setdefault(name, node)
    found = similarity_join.derived_links(asked, members)
    assert dict(zip(found["a"], found["b"])) == expected and 0 < len(expected) < 40


def test_an_empty_table_gives_an_empty_one(spark):
    assert similarity_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
