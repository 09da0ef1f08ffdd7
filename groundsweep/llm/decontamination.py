"""Benchmark passages in training documents, found by spaced seeds and verified word by word.

A seed looks at 6 of 8 consecutive words and ignores the others by a fixed
mask, so a passage with replaced words still shares seeds with its source. The
seeds of the benchmark are joined with those of the documents; each hit fixes
how the two texts line up, and all words of the item are then compared along
that line. A document holds an item if at least half of the item's words
agree in their places, or if ``PASSAGE_WORDS`` of any ``PASSAGE_SPAN``
consecutive ones do: a long item also leaks by a part of it, and an inserted
word leaves the parts before and after it on different lines.

Only document seeds that a bitmap of the benchmark's seeds lets through are
written out. The bitmap has ``BITMAP_BITS`` bits whatever the benchmark's size;
a fuller one lets more through and the join still decides.

Words are compared in lower case. An item shorter than a seed must occur with all
its words in a row; one of under ``LEAST_INSIDE`` words, which any text may hold
by chance, only matches a document that consists of it. Null and empty texts
match nothing. Repeated rows are each reported.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.llm import textarrays as ta
from groundsweep.sources.tables import stored

MASKS = ("11101011", "11011101", "10110111")
PLACES = [[k for k, kept in enumerate(mask) if kept == "1"] for mask in MASKS]
SPAN = len(MASKS[0])
MIN_SHARE_PERCENT = 50
PASSAGE_WORDS = 13
PASSAGE_SPAN = 15
LEAST_INSIDE = 5
BITMAP_BITS = 1 << 25
SEED = "array<struct<seed: long, place: int>>"


def _seeds(words: ta.Words, short: Collection[int], inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of every mask at every word where a span begins, and that word's number in the slice.

    For each size in ``short``, so many words in a row are a seed too: anywhere in
    a text if ``inside`` and the size allow it, else only as a whole text.
    """
    starts = ta.window_starts(words.first, SPAN)
    found = [(ta.combine(words.hash, places, starts) + np.uint64(k), starts) for k, places in enumerate(PLACES)]
    for size in short:
        if inside and size >= LEAST_INSIDE:
            starts = ta.window_starts(words.first, size)
        else:
            starts = words.first[:-1][np.diff(words.first) == size]
        found.append((ta.combine(words.hash, list(range(size)), starts) + np.uint64(len(PLACES) + size), starts))
    return np.concatenate([seeds for seeds, _ in found]), np.concatenate([at for _, at in found])


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the bitmap that stand for a seed."""
    return seeds & np.uint64(BITMAP_BITS - 1), (seeds >> np.uint64(32)) & np.uint64(BITMAP_BITS - 1)


def with_seeds(table: DataFrame, text: str = "text", bitmap: np.ndarray | None = None,
               short: Collection[int] = range(1, SPAN)) -> DataFrame:
    """Replace the text column by ``words`` (hashes) and ``seeds``.

    With a bitmap, keep only rows and seeds it lets through, and look for items of
    the sizes ``short`` inside the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column(text)):
                words = ta.words(part, fold_case=True)
                seeds, at = _seeds(words, short, inside=bitmap is not None)
                if bitmap is not None:
                    low, high = _bits(seeds)
                    known = np.flatnonzero((bitmap[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8))
                                           & (bitmap[high >> np.uint64(3)] >> (high & np.uint64(7)).astype(np.uint8)) & 1)
                    seeds, at = seeds[known], at[known]
                order = np.argsort(at, kind="stable")
                seeds, at = seeds[order], at[order]
                owner = np.searchsorted(words.first, at, "right") - 1
                place = pa.array((at - words.first[owner]).astype(np.int32))
                pairs = pa.StructArray.from_arrays([pa.array(seeds.view(np.int64)), place], ["seed", "place"])
                bounds = np.searchsorted(owner, np.arange(part.stop - part.start + 1)).astype(np.int32)
                rows = batch.slice(part.start, part.stop - part.start).drop_columns([text])
                out = pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)),
                                                             pa.array(words.hash.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(bounds), pairs)], [*rows.schema.names, "words", "seeds"])
                yield out if bitmap is None else out.take(pa.array(np.flatnonzero(np.diff(bounds))))

    others = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in table.schema if f.name != text)
    return table.mapInArrow(run, f"{others}words array<long>, seeds {SEED}")


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """Bitmap of all seeds of the items, built in Spark; at most ``BITMAP_BITS`` bits reach the driver."""
    seeds = items.select(F.explode("seeds.seed").alias("seed"))
    last = BITMAP_BITS - 1
    bits = seeds.select(F.expr(f"explode(array(seed & {last}L, shiftright(seed, 32) & {last}L))").alias("bit"))
    # Spark's bitmap functions count positions from 1.
    maps = bits.select((F.col("bit") + 1).alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for bucket, found in maps.collect():
        bitmap[(bucket - 1) * len(found):bucket * len(found)] = np.frombuffer(found, np.uint8)
    return bitmap


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """One row per document and place in it that holds a benchmark item or a passage of one.

    Columns: ``doc_id``, ``item_id``, ``start_word`` (where the item's first
    word falls; negative if the document begins inside the item),
    ``matched_words`` and ``item_words``.
    """
    items = stored(with_seeds(benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")))
                   .withColumn("item", F.monotonically_increasing_id()), "decontamination")
    short = [r.n for r in items.select(F.size("words").alias("n")).where(f"n > 0 AND n < {SPAN}").distinct().collect()]
    found = with_seeds(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", seed_bitmap(items), short)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "decontamination")

    theirs = items.select("item", F.explode("seeds").alias("s")).select("item", "s.seed", F.col("s.place").alias("from"))
    ours = found.select("row", F.explode("seeds").alias("s")).select("row", "s.seed", "s.place")
    lined_up = ours.join(theirs, "seed").select("row", "item", (F.col("place") - F.col("from")).alias("start_word")).distinct()
    pairs = (lined_up.join(found.select("row", "doc_id", "words"), "row")
             .join(items.select("item", "item_id", F.col("words").alias("item_list")), "item"))
    agree = F.expr("""filter(sequence(0, size(item_list) - 1),
        k -> try_element_at(words, IF(start_word + k >= 0, start_word + k + 1, size(words) + 1)) <=> item_list[k])""")
    # The places that agree are in order, so a passage is so many of them in a row that lie close together.
    passage = F.expr(f"""size(filter(agree,
        (k, i) -> i >= {PASSAGE_WORDS - 1} AND k - agree[i - {PASSAGE_WORDS - 1}] < {PASSAGE_SPAN})) > 0""")
    lined = pairs.select("doc_id", "item_id", "start_word", agree.alias("agree"), F.size("item_list").alias("item_words"))
    return (lined.select("doc_id", "item_id", "start_word", F.size("agree").alias("matched_words"), "item_words", passage.alias("passage"))
            .where(f"passage OR 100 * matched_words >= IF(item_words < {SPAN}, 100, {MIN_SHARE_PERCENT}) * item_words").drop("passage"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item or passage of one, unchanged."""
    keyed = docs.select(F.xxhash64(text).alias("leak"), F.col(text).alias("text"))
    leaks = benchmark_matches(keyed, benchmark, "leak").select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs[text]) == leaks.leak, "left_anti")
