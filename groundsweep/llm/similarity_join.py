"""Exact similarity join of documents on five-word shingles, by a prefix index whose answers are reused.

Two documents link if their sets of distinct shingles have a Jaccard similarity
of ``SIMILAR_PERCENT`` or more. All shingles are put in one order, those that
many documents share last. Of two similar sets, the first shingle they have in
common stands among the first fifth of both, so only that prefix is indexed and
no link can be missed.

*Lists are skipped in blocks by position.* The list of a shingle holds the sets
that have it in their prefix, with its position there. Sets of one group and of
about one size form a block, which knows its least position and its range of
sizes. What still follows a shared shingle bounds the overlap, so most blocks
are ruled out without looking at their sets.

*Answers are derived from those of similar sets.* Each set is first compared
with a few leads of its lists, which groups nearly all similar sets. Only sets
that meet another group in some list are compared with its members. The members
of a block are kept as differences from one of them: a set's overlap with that
one gives its overlap with the others by looking at the differences alone.
Pairs within a group need no test, so a large group of near copies costs about
as much as its number of sets, and no list of all pairs arises.

Which shingles are shared, and which by many, is counted over all documents and
reaches the tasks as bit tables of bounded size. A wrong bit changes the order
or costs work; it loses nothing. Texts of fewer than five words are one shingle;
null and empty texts have none and are linked with nothing. Repeated rows and
equal texts belong together and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundsweep.llm import textarrays as ta
from groundsweep.llm.bit_table import BitTable
from groundsweep.llm.near_duplicates import PARITIES, parities, shingle_sets
from groundsweep.operators.components import connected_components
from groundsweep.sources.tables import stored

SIMILAR_PERCENT = 80
#: Shingles in more documents than this come last in the order.
COMMON = 16
#: Shingles are counted in this share of all hash values, where nearly all prefixes lie.
COUNTED = int(0.25 * 2**64)
#: Leads, the most similar first, that every set is compared with.
FIRST_LEADS = 3
#: Sets compared at once with as many others.
BLOCK = 256

SETS = "high long, low long, n_shingles long, tokens array<long>, places array<int>, parities array<long>"


def _shingle_counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``n``, the number of documents, of the counted shingles that at least two documents share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                hashes, _ = shingle_sets(part)
                key, n = np.unique(ta.mix(hashes[hashes < COUNTED]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")


def _lists(values: np.ndarray, starts: np.ndarray, present: np.ndarray) -> pa.Array:
    """One list for each text, or null; ``starts`` has one more item than texts."""
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32), mask=np.append(~present, False)), pa.array(values))


def _indexed(part: ta.Slice, shared: BitTable, common: BitTable) -> list[pa.Array]:
    """The columns ``SETS`` for the texts of a slice; sets without a shared shingle in their prefix need no lists."""
    hashes, first = shingle_sets(part)
    size, text = np.diff(first), ta.owners(first)
    key = ta.mix(hashes)
    order = np.lexsort((hashes, common.may_hold(key), text))
    place = np.arange(len(hashes)) - first[text]
    prefix = size - (SIMILAR_PERCENT * size + 99) // 100 + 1
    listed = (place < prefix[text]) & (shared.may_hold(key[order]) | (hashes[order] >= COUNTED))
    entries = np.searchsorted(text[listed], np.arange(len(first)))
    meets = np.diff(entries) > 0
    halves = [np.zeros(len(size), np.uint64) for _ in range(2)]
    full = np.flatnonzero(size)
    sketches = np.zeros((0, PARITIES // 64), np.int64)
    if len(full):
        for half, salt in zip(halves, (0x51, 0xC3A5)):
            half[full] = np.add.reduceat(ta.mix(hashes ^ np.uint64(salt)), first[full])
    if meets.any():
        chosen = meets[text]
        some = hashes[chosen]
        sketches = parities(some, np.concatenate([[0], np.cumsum(size[meets])[:-1]]))
    words = np.concatenate([[0], np.cumsum(meets)]) * (PARITIES // 64)
    return [pa.array(halves[0].view(np.int64)), pa.array(halves[1].view(np.int64)), pa.array(size.astype(np.int64)),
            _lists(hashes[order][listed].view(np.int64), entries, meets), _lists(place[listed].astype(np.int32), entries, meets),
            _lists(sketches.ravel(), words, meets)]


def shingle_index(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and, for the set of each document, its name in two numbers, its size and what the index needs."""
    counts = stored(_shingle_counts(docs), "similarity_join")
    shared, common = BitTable(counts), BitTable(counts.where(F.col("n") > COMMON))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("row_key"), *_indexed(part, shared, common)],
                                                 ["doc_id", "row_key", "high", "low", "n_shingles", "tokens", "places", "parities"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, {SETS}")


def _whole_sets(docs: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and all ``shingles`` of the given nodes, read from one text of each."""
    chosen = stored(sets.select("node", F.col("row_key").alias("key")).join(nodes.distinct(), "node", "left_semi"), "similarity_join")
    wanted = BitTable(chosen.select(F.xxhash64("key").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column("spread").to_numpy().view(np.uint64))))
            for part in ta.slices(batch.column("text")):
                hashes, first = shingle_sets(part)
                yield pa.RecordBatch.from_arrays([batch.column("row_key").slice(part.start, part.stop - part.start),
                                                  _lists(hashes.view(np.int64), first, np.ones(len(first) - 1, bool))], ["key", "shingles"])

    texts = docs.select("text", "row_key", F.xxhash64("row_key").alias("spread")).mapInArrow(run, "key long, shingles array<long>")
    return stored(texts.join(chosen, "key").select("node", "shingles").dropDuplicates(["node"]), "similarity_join")


def _least_overlap(a: str, b: str) -> str:
    """How many shingles two sets of these sizes must share."""
    return f"{SIMILAR_PERCENT} * ({a} + {b}) / {100 + SIMILAR_PERCENT}"


def _alike(a: str, b: str) -> Column:
    """Whether sizes and parities allow two sets to be similar enough; true for all that are."""
    differ = " + ".join(f"bit_count({a}.parities[{w}] ^ {b}.parities[{w}])" for w in range(PARITIES // 64))
    return F.expr(f"100 * least({a}.n_shingles, {b}.n_shingles) >= {SIMILAR_PERCENT} * greatest({a}.n_shingles, {b}.n_shingles) AND "
                  f"{100 + SIMILAR_PERCENT} * ({differ}) <= {100 - SIMILAR_PERCENT} * ({a}.n_shingles + {b}.n_shingles)")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("both"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return both.where(f"100 * both >= {SIMILAR_PERCENT} * (sizes - both)").select("a", "b")


def _hopes(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set and a lead of its lists that may be similar enough, and by how many parities they ``differ``."""
    light = sets.select("node", "n_shingles", "parities")
    a, b = light.alias("a"), light.alias("b")
    leads = lists.where("node <> lead").select("node", "lead").distinct()
    differ = " + ".join(f"bit_count(a.parities[{w}] ^ b.parities[{w}])" for w in range(PARITIES // 64))
    near = leads.join(a, leads.node == F.col("a.node")).join(b, leads.lead == F.col("b.node")).where(_alike("a", "b"))
    return stored(near.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.expr(differ).alias("differ")), "similarity_join")


def _links_by_leads(hopes: DataFrame, whole: DataFrame) -> DataFrame:
    """Groups (``node``, ``component``) found by comparing each set with the leads of its lists."""
    best = hopes.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("differ", "b"))).alias("best")).select(
        "a", F.explode(F.slice("best.b", 1, FIRST_LEADS)).alias("b"))
    groups = connected_components(_confirmed(best, whole))
    alone = hopes.join(groups.select(F.col("node").alias("a")), "a", "left_anti").select("a", "b")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_confirmed(alone, whole)))


def _met_groups(lists: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets (``a``) and other groups (``home``) with a common list in which they may be similar."""
    placed = lists.join(groups, "node", "left").withColumn("home", F.coalesce("component", "node")).drop("component", "lead")
    blocks = placed.withColumn("size", F.floor(F.log("n_shingles") * 10)).groupBy("token", "home", "size").agg(
        F.count(F.lit(1)).alias("n"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.min("place").alias("place"),
        F.min("node").alias("node"))
    # Sets outside the largest group of a list look for the others in it; that is enough to meet each pair of groups.
    mixed = blocks.groupBy("token", "home").agg(F.sum("n").alias("n")).groupBy("token").agg(
        F.max_by("home", F.struct("n", "home")).alias("main"), F.count(F.lit(1)).alias("homes")).where("homes > 1").drop("homes")
    odd = placed.join(mixed, "token").where("home <> main").join(sets.select("node", "parities"), "node").alias("a")
    # Sets that share only a common passage meet in many lists. The parities of blocks of one set rule them out within the join.
    single = sets.select("node", "n_shingles", "parities", F.lit(1).cast("long").alias("n"))
    blocks = blocks.join(mixed.select("token"), "token", "left_semi").join(single, ["node", "n"], "left").alias("b")
    near = F.expr(f"100 * a.n_shingles >= {SIMILAR_PERCENT} * b.least AND 100 * b.most >= {SIMILAR_PERCENT} * a.n_shingles AND "
                  f"least(a.n_shingles - a.place, b.most - b.place) >= {_least_overlap('a.n_shingles', 'b.least')}")
    near = near & (F.col("b.parities").isNull() | _alike("a", "b"))
    return odd.join(blocks, (F.col("a.token") == F.col("b.token")) & (F.col("a.home") != F.col("b.home")) & near).select(
        F.col("a.node").alias("a"), F.col("b.home").alias("home")).distinct()


def derived_links(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """For each set asked about, the first member that is similar enough.

    The members are kept as differences from the first of them.
    """
    if not len(asked) or not len(members):
        return pd.DataFrame({"a": [], "b": []})
    # Sets are in the order of unsigned numbers.
    of_members = [shingles.view(np.uint64) for shingles in members["shingles"]]
    sizes = np.array([len(shingles) for shingles in of_members])
    first, every = of_members[0], np.concatenate(of_members)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.minimum(np.searchsorted(first, every), len(first) - 1)
    same = first[place] == every
    added, added_to = every[~same], owner[~same]
    missing = np.ones((len(sizes), len(first)), bool)
    missing[owner[same], place[same]] = False
    missing_from, missing_at = np.nonzero(missing)
    more = np.bincount(added_to, minlength=len(sizes))
    links = []
    for name, shingles in zip(asked["a"], (of.view(np.uint64) for of in asked["shingles"])):
        def held(values: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(shingles, values), len(shingles) - 1)
            return shingles[at] == values

        in_first = held(first)
        needed = SIMILAR_PERCENT * (len(shingles) + sizes) / (100 + SIMILAR_PERCENT)
        if not (in_first.sum() + more >= needed).any():
            continue
        both = (in_first.sum() - np.bincount(missing_from, in_first[missing_at], len(sizes))
                + np.bincount(added_to, held(added), len(sizes)))
        similar = 100 * both >= SIMILAR_PERCENT * (len(shingles) + sizes - both)
        if similar.any():
            links.append((name, members["node"].iloc[int(similar.argmax())]))
    return pd.DataFrame(links, columns=["a", "b"])


def _links_across(met: DataFrame, groups: DataFrame, whole: DataFrame) -> DataFrame:
    """Links between sets and the groups they meet: every set against all members, in blocks of about ``BLOCK``."""
    placed = whole.join(groups, "node", "left").select("node", "shingles", F.coalesce("component", "node").alias("home"))
    blocks = (met.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rows"))
              .join(placed.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("columns")), "home"))

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    asked = (met.join(blocks, "home").withColumn("row", F.pmod(F.xxhash64("a"), "rows")).withColumn("column", each("columns"))
             .join(whole.withColumnRenamed("node", "a"), "a").select("home", "row", "column", "a", "shingles"))
    members = (placed.join(blocks, "home").withColumn("column", F.pmod(F.xxhash64("node"), "columns")).withColumn("row", each("rows"))
               .select("home", "row", "column", "node", "shingles"))
    key = ["home", "row", "column"]
    return asked.groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(derived_links, "a long, b long")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for every row."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = stored(shingle_index(docs), "similarity_join")
    sets = found.where("tokens IS NOT NULL").drop("doc_id").dropDuplicates(["high", "low"])
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "similarity_join")

    entries = sets.select("node", "n_shingles", F.explode(F.arrays_zip("tokens", "places")).alias("entry")).select(
        "node", "n_shingles", F.col("entry.tokens").alias("token"), F.col("entry.places").alias("place"))
    # Each list orders its sets in its own way, so a large group has many leads and not one.
    turned = F.expr(f"node ^ (token & {2**62 - 1}L)")
    shared = entries.groupBy("token").agg(F.min(turned).alias("lead"), F.max(turned).alias("last")).where("lead <> last").select(
        "token", F.expr(f"lead ^ (token & {2**62 - 1}L)").alias("lead"))
    lists = stored(entries.join(shared, "token"), "similarity_join")

    hopes = _hopes(lists, sets)
    groups = _links_by_leads(hopes, _whole_sets(docs, sets, hopes.select(F.explode(F.array("a", "b")).alias("node"))))
    met = stored(_met_groups(lists, groups, sets), "similarity_join")
    members = met.select("home").distinct().join(groups, F.col("home") == F.col("component"), "left").select(F.coalesce("node", "home").alias("node"))
    whole = _whole_sets(docs, sets, members.union(met.select("a")))
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links_across(met, groups, whole))
    groups = connected_components(links)

    named = sets.select("node", "high", "low").join(groups, "node").select("high", "low", "component")
    lowest = found.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("lowest"))
    lowest = stored(lowest.join(named, ["high", "low"], "left"), "similarity_join")
    joined = lowest.where("component IS NOT NULL").groupBy("component").agg(F.min("lowest").alias("least"))
    answers = lowest.join(joined, "component", "left").select("high", "low", F.coalesce("least", "lowest").alias("component_id"))
    rows = found.select("doc_id", "n_shingles", "high", "low").join(answers, ["high", "low"], "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
