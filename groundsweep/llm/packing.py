"""Documents packed into training sequences of fixed capacity by first-fit decreasing.

Documents are encoded, and those longer than a sequence are cut. The pieces are
dealt at random into groups of about ``GROUP_PIECES``, whatever their text, and
each group is packed on its own: pieces from long to short, each into the first
sequence with room. A tournament tree over the room of all sequences finds it in
a logarithmic number of steps. Groups hold only lengths; ids, if the pieces
carry them, are joined to the finished places.

Null and empty texts are the end id alone. Repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.llm.tokens import END_ID, encoder
from groundsweep.sources.tables import stored

CAPACITY = 4096
GROUP_PIECES = 50_000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece. Every length is between 1 and the capacity."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room below it
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """One row per piece of each document, with a checksum of its ids; with ``with_ids`` also the ids themselves."""
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((number, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(arrays)])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, PIECE + ", ids binary" * with_ids)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; the ids of pieces that carry them come last."""
    whole = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "packing")
    pieces = whole.drop("ids") if "ids" in whole.columns else whole.drop("piece")
    groups = max(1, round(whole.count() / GROUP_PIECES))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.drop(columns="pack_group").assign(sequence_id=(group["pack_group"].to_numpy() << 32) + sequence, offset=offset)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    placed = dealt.groupBy("pack_group").applyInPandas(run, f"{fields}, sequence_id long, offset long")
    return placed.join(whole.select("piece", "ids"), "piece").drop("piece") if "ids" in whole.columns else placed


def training_sequences(pieces: DataFrame) -> DataFrame:
    """The ids of each sequence, from packed pieces that carry theirs, and where each document's piece begins."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts.ids, CAST('' AS BINARY), (all, ids) -> concat(all, ids))").alias("ids"),
        F.col("parts.offset").alias("offsets"))
