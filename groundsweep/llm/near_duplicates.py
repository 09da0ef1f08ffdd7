"""Near-duplicate documents by b-bit MinHash, with every link confirmed on whole shingle sets.

A document is its set of distinct five-word shingles. One pass sketches every
document: ``HASHES`` minima over the set, of which each band of ``BAND_ROWS``
becomes a bucket key and only the lowest ``BITS`` bits are kept, packed into
bit planes. Two sets agree by chance in ``2**-BITS`` of the kept values; the
similarity estimated from the count of differing bits corrects for that.
A second sketch holds the parity of the number of shingles in each of
``PARITIES`` cells. Two of them differ in no more cells than their sets differ
in shingles, so it rules out pairs just below the limit and never one above it.

Documents with the same set share one entry from then on, so thousands of
copies cost as much as one. Links are sought in two steps. Each set is first
compared with the most similar of its buckets' leads (one a bucket, so 32 at
most), which joins most copies; a set that stays alone is compared with all of
its leads. Where a bucket still holds several components, each set outside the
largest is compared with all members of the others, in blocks, until one is
similar enough. No candidate is given up, pairs within a component need no
test, and the pairs of a large group are never written out.

With 32 bands of 4, a pair of similarity 0.75 shares no bucket in 5.2 of a
million cases, and its estimate is too low to compare the sets in 0.2. Texts of fewer than five words are one shingle; null and empty
texts have none and are linked with nothing. Repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundsweep.llm import textarrays as ta
from groundsweep.operators.components import connected_components
from groundsweep.sources.tables import stored

SHINGLE = 5
SIMILAR_PERCENT = 75
HASHES = 128
BAND_ROWS = 4
BITS = 2
PARITIES = 1024
#: Estimates this far below the limit are beyond five standard deviations of their error.
LEAST_ESTIMATE = 0.5
#: Sets compared at once with as many others.
BLOCK = 256
#: Leads, the most similar first, that every set is compared with.
FIRST_LEADS = 3

_RANDOM = np.random.default_rng(90_001)
_FACTORS = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)

SKETCH = "set_id binary, n_shingles long, bands array<long>, planes array<long>, parities array<long>"


def shingle_sets(part: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order, and where each text's begin."""
    words = ta.words(part, fold_case=True)
    count = np.diff(words.first)
    starts = ta.window_starts(words.first, SHINGLE)
    hashes, text = [ta.combine(words.hash, list(range(SHINGLE)), starts)], [ta.owners(words.first)[starts]]
    for n in range(1, SHINGLE):  # shorter texts are one shingle
        short = np.flatnonzero(count == n)
        hashes.append(ta.combine(words.hash, list(range(n)), words.first[short]))
        text.append(short)
    hashes, text = np.concatenate(hashes), np.concatenate(text)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(count) + 1))


def _set_ids(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Sixteen bytes that name a set whatever its order."""
    halves = np.stack([np.add.reduceat(ta.mix(hashes ^ np.uint64(salt)), starts) for salt in (0x51, 0xC3A5)], axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(starts), [None, pa.py_buffer(np.ascontiguousarray(halves))]).cast(pa.binary())


def sketch(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys and packed low bits of the minima of each non-empty set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    minima, values = np.empty((HASHES, len(starts)), np.uint32), np.empty_like(short)
    for k in range(HASHES):
        np.multiply(short, _FACTORS[k], out=values)
        values += _SHIFTS[k]
        minima[k] = np.minimum.reduceat(values, starts)
    # The low bits of a product repeat those of its factors, so the minima are mixed first.
    minima = ta.mix(minima.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64)[:, None] << np.uint64(32)))
    bands = np.stack([ta.combine(minima[k:k + BAND_ROWS].T.ravel(), list(range(BAND_ROWS)),
                                 np.arange(len(starts)) * BAND_ROWS) for k in range(0, HASHES, BAND_ROWS)], axis=1)
    planes = [np.packbits(((minima >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=0).T for bit in range(BITS)]
    return bands.view(np.int64), np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.int64)


def parities(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Packed bits for each set: whether an odd number of its hashes, which ascend, lies in each equal range of values."""
    cell = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashes))) * PARITIES
    cell += (hashes // np.uint64(2**64 // PARITIES)).astype(np.int64)
    run = np.flatnonzero(np.diff(cell, prepend=-1))
    odd = cell[run[np.diff(run, append=len(cell)) % 2 == 1]]
    packed = np.zeros(len(starts) * PARITIES // 8, np.uint8)
    np.add.at(packed, odd // 8, (1 << odd % 8).astype(np.uint8))
    return packed.view(np.int64).reshape(len(starts), -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def _sketched(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    kinds = (pa.binary(), *[pa.list_(pa.int64())] * 3)
    for part in ta.slices(batch.column("text")):
        hashes, first = shingle_sets(part)
        full = np.flatnonzero(np.diff(first))
        at = np.full(len(first) - 1, -1)
        at[full] = np.arange(len(full))
        made = [pa.nulls(len(at), kind) for kind in kinds]
        if len(full):
            places = pa.array(at, mask=at < 0)
            bands, planes = sketch(hashes, first[full])
            made = [x.take(places) for x in (_set_ids(hashes, first[full]), _lists(bands), _lists(planes),
                                             _lists(parities(hashes, first[full])))]
        rows = batch.slice(part.start, part.stop - part.start).drop_columns(["text"])
        sizes = pa.array(np.diff(first).astype(np.int64))
        yield pa.RecordBatch.from_arrays([*rows.columns, made[0], sizes, *made[1:]],
                                         [*rows.schema.names, "set_id", "n_shingles", "bands", "planes", "parities"])


def sketches(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by ``set_id``, ``n_shingles`` and the sketches; the rest of a row stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sketched(batch)

    docs = docs.withColumnRenamed(text, "text")
    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{others}, {SKETCH}")


def _whole_sets(texts: DataFrame) -> DataFrame:
    """``set_id`` and all shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                hashes, first = shingle_sets(part)
                full = np.flatnonzero(np.diff(first))
                if len(full):
                    bounds = pa.array(np.append(first[full], len(hashes)).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [_set_ids(hashes, first[full]), pa.ListArray.from_arrays(bounds, pa.array(hashes.view(np.int64)))],
                        ["set_id", "shingles"])

    return texts.select("text").mapInArrow(run, "set_id binary, shingles array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity from packed low bits: a value differs if any of its bits does."""
    words = HASHES // 64
    differ = " + ".join("bit_count(" + " | ".join(
        f"({a}[{p * words + w}] ^ {b}[{p * words + w}])" for p in range(BITS)) + ")" for w in range(words))
    chance = 2.0 ** -BITS
    return F.expr(f"(1 - ({differ}) / {HASHES} - {chance}) / {1 - chance}")


def _alike(a: str, b: str) -> Column:
    """What two sketches, ``planes``, ``parities`` and ``n_shingles``, must show for their sets to be compared whole."""
    differ = " + ".join(f"bit_count({a}.parities[{w}] ^ {b}.parities[{w}])" for w in range(PARITIES // 64))
    close = F.expr(f"{100 + SIMILAR_PERCENT} * ({differ}) <= {100 - SIMILAR_PERCENT} * ({a}.n_shingles + {b}.n_shingles)")
    return (estimated_similarity(f"{a}.planes", f"{b}.planes") >= LEAST_ESTIMATE) & close


def _near(a: str, b: str) -> Column:
    """Whether two sets are of similar size and their sketches alike."""
    sizes = F.expr(f"100 * least({a}.n_shingles, {b}.n_shingles) >= {SIMILAR_PERCENT} * greatest({a}.n_shingles, {b}.n_shingles)")
    return sizes & _alike(a, b)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("of_a").alias("na"), F.size("of_b").alias("nb"),
        F.size(F.array_intersect("of_a", "of_b")).alias("both"))
    return shared.where(f"100 * both >= {SIMILAR_PERCENT} * (na + nb - both)").select("a", "b")


def _touched(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets (``a``) and other components (``home``) that share a bucket and may be similar.

    Only sets outside the largest component of a bucket are looked at, so a
    bucket filled by one component costs nothing. A component counts once in a
    bucket however many members it has there; one with a single member there
    must also look similar.
    """
    placed = members.join(groups, "node", "left").withColumn(
        "home", F.coalesce("component", "node")).drop("component")
    homes = placed.groupBy("band", "home").agg(
        F.count(F.lit(1)).alias("n"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
        F.first(F.struct("n_shingles", "planes", "parities")).alias("one"))
    mixed = homes.groupBy("band").agg(F.max_by("home", F.struct("n", "home")).alias("main"),
                                      F.count(F.lit(1)).alias("homes")).where("homes > 1").drop("homes")
    odd = placed.join(mixed, "band").where("home <> main").alias("a")
    homes = homes.join(mixed.select("band"), "band", "left_semi").alias("b")
    sizes = F.expr(f"100 * a.n_shingles >= {SIMILAR_PERCENT} * b.least AND 100 * b.most >= {SIMILAR_PERCENT} * a.n_shingles")
    alike = F.expr("b.n > 1") | _alike("a", "b.one")
    apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.home") != F.col("b.home"))
    return odd.join(homes, apart & sizes & alike).select(F.col("a.node").alias("a"), F.col("b.home").alias("home")).distinct()


def _first_links(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """For each set asked about, the first member that is similar enough, by whole sets."""
    if not len(asked) or not len(members):
        return pd.DataFrame({"a": [], "b": []})
    sizes = members["shingles"].map(len).to_numpy()
    known, at = np.unique(np.concatenate(members["shingles"].to_list()), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    links = []
    for name, shingles in zip(asked["a"], asked["shingles"]):
        place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        present = np.zeros(len(known), np.int32)
        present[place[known[place] == shingles]] = 1
        both = np.add.reduceat(present[at], starts)
        similar = 100 * both >= SIMILAR_PERCENT * (len(shingles) + sizes - both)
        if similar.any():
            links.append((name, members["node"].iloc[int(similar.argmax())]))
    return pd.DataFrame(links, columns=["a", "b"])


def _links_across(touched: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets and the components they touch: every set against all members, in blocks of about ``BLOCK``."""
    placed = sets.join(groups, "node", "left").select(
        "node", "shingles", F.coalesce("component", "node").alias("home"))
    blocks = (touched.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rows"))
              .join(placed.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("columns")), "home"))
    asked = (touched.join(blocks, "home").withColumn("row", F.pmod(F.xxhash64("a"), "rows"))
             .withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)))
             .join(sets.withColumnRenamed("node", "a"), "a").select("home", "row", "column", "a", "shingles"))
    members = (placed.join(blocks, "home").withColumn("column", F.pmod(F.xxhash64("node"), "columns"))
               .withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
               .select("home", "row", "column", "node", "shingles"))
    key = ["home", "row", "column"]
    return asked.groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(_first_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``text_key``, ``n_shingles``, ``home``, ``component_id`` and ``kept``.

    ``home`` names the group of documents reachable over links of similarity
    0.75 or more, and is null for a text without words. ``component_id`` is the
    smallest id in it, and ``kept`` marks the document that has it.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = stored(sketches(docs.withColumn("text_key", F.xxhash64("text"))), "near_duplicates")
    sets = found.where("set_id IS NOT NULL").dropDuplicates(["set_id"]).withColumn("node", F.monotonically_increasing_id())
    sets = stored(sets.select("node", "set_id", "text_key", "n_shingles", "bands", "planes", "parities"), "near_duplicates")

    in_bands = sets.select("node", F.explode("bands").alias("band"))
    # Each band orders its nodes in its own way, so a large group has many leads and not one.
    turned = F.expr(f"node ^ (band & {2**62 - 1}L)")
    shared = in_bands.groupBy("band").agg(F.min(turned).alias("lead"), F.max(turned).alias("last")).where(
        "lead <> last").select("band", F.expr(f"lead ^ (band & {2**62 - 1}L)").alias("lead"))
    in_bands = stored(in_bands.join(shared, "band"), "near_duplicates")
    light = stored(sets.join(in_bands.select("node").distinct(), "node", "left_semi").drop("bands"), "near_duplicates")
    keys = light.select(F.col("text_key").alias("key")).hint("shuffle_hash")
    chosen = docs.join(keys, F.xxhash64("text") == F.col("key"), "left_semi")
    whole = stored(_whole_sets(chosen).join(light.select("node", "set_id"), "set_id").select("node", "shingles")
                   .dropDuplicates(["node"]), "near_duplicates")
    light = light.select("node", "n_shingles", "planes", "parities")

    leads = in_bands.where("node <> lead").select("node", "lead").distinct()
    a, b = light.alias("a"), light.alias("b")
    hopes = stored(leads.join(a, leads.node == F.col("a.node")).join(b, leads.lead == F.col("b.node"))
                   .where(_near("a", "b"))
                   .select(leads.node.alias("a"), F.col("lead").alias("b"),
                           estimated_similarity("a.planes", "b.planes").alias("estimate")), "near_duplicates")
    best = (hopes.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("estimate", "b")), asc=False).alias("best"))
            .select("a", F.explode(F.slice("best.b", 1, FIRST_LEADS)).alias("b")))
    groups = connected_components(_confirmed(best, whole))
    alone = hopes.join(groups.select(F.col("node").alias("a")), "a", "left_anti").select("a", "b")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                  .union(_confirmed(alone, whole)))

    members = in_bands.select("node", "band").join(light, "node")
    touched = stored(_touched(members, groups), "near_duplicates")
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links_across(touched, groups, whole))
    groups = connected_components(links)

    named = sets.select("node", "set_id").join(groups, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("home"))
    placed = found.select("doc_id", "text_key", "n_shingles", "set_id").join(named, "set_id", "left").drop("set_id")
    lowest = placed.where("home IS NOT NULL").groupBy("home").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "home", "left").select(
        "doc_id", "text_key", "n_shingles", "home",
        F.when(F.col("home").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id, unchanged; of its repeated rows one stays.

    Documents without words are not near duplicates of anything and stay,
    except repeated rows.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    first = groups.groupBy("home", F.when(F.col("home").isNull(), F.struct("doc_id", "text_key")).alias("alone")).agg(
        F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    keyed = docs.withColumn("text_key", F.xxhash64(text))
    same = keyed[doc_id].eqNullSafe(first["doc_id"]) & (keyed["text_key"] == first["text_key"])
    return keyed.join(first, same, "left_semi").dropDuplicates([doc_id, "text_key"]).drop("text_key")
