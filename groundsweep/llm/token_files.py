"""Token ids in binary files of independent zstandard frames, from which single documents can be read.

A file holds one frame per document, then two skippable frames, which any
zstandard reader passes over: the document ids, and a seek table in the
published seekable format (compressed size, size and checksum of each frame).
A reader fetches the tables, then only the frames it wants, and checks each.

Ids are little-endian unsigned 32-bit integers. Documents lie in ascending
order of id across and within files, nulls first; of equal ids the order
follows a hash of the text. Null and empty texts hold the end id alone.

Each task writes a file of its own name and reports it in the manifest, a
table. A task that runs again writes another file, and only the one that the
manifest names counts.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundsweep.llm.tokens import END_ID, encoder
from groundsweep.sources.tables import run_folder

SKIPPABLE_IDS, SKIPPABLE_SEEK = 0x184D2A50, 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NULL_ID = -(2**63)
MANIFEST = "part int, path string, documents long, tokens long"
BATCH_BYTES = 4 << 20


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to a file and closes it with its tables."""

    def __init__(self, out: BinaryIO):
        self.out, self.entries, self.ids = out, [], []
        self.packer = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, data: bytes) -> None:
        frame = self.packer.compress(data)
        self.out.write(frame)
        self.entries.append((len(frame), len(data), checksum(data)))
        self.ids.append(NULL_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        ids, entries = np.array(self.ids, "<i8").tobytes(), np.array(self.entries, ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK, len(entries) + 9) + entries)
        self.out.write(struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE_MAGIC))


class FrameReader:
    """Reads the tables of a file, then any of its documents."""

    def __init__(self, source: BinaryIO):
        self.source = source
        size = source.seek(0, 2)
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - count * ENTRY.itemsize - 8 - count * 8)
        self.ids = np.frombuffer(source.read(count * 8), "<i8")
        source.seek(8, 1)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def document(self, number: int) -> bytes:
        """The ids of one document of the file; raises ValueError if they don't match their checksum."""
        entry = self.entries[number]
        self.source.seek(int(self.starts[number]))
        data = self.unpacker.decompress(self.source.read(int(entry["packed"])), max_output_size=int(entry["size"]))
        if checksum(data) != entry["checksum"]:
            raise ValueError(f"document {number} is damaged")
        return data


def write_token_files(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and write all documents; returns the manifest with the number of ids before each file.

    The files go to a new folder under ``spark.checkpoint.dir``.
    """
    folder = run_folder(docs.sparkSession, "token_files")
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, documents, size = TaskContext.get().partitionId(), 0, 0
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        path = f"{base}/files/part-{part:06d}-{uuid.uuid4().hex}.zst"
        writer = None
        for batch in batches:
            if batch.num_rows and writer is None:
                store.create_dir(f"{base}/files", recursive=True)
                out = store.open_output_stream(path, compression=None)
                writer = FrameWriter(out)
            for number, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
                writer.add(number, ids + end)
                documents, size = documents + 1, size + len(ids) // 4 + 1
        if writer:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "documents": [documents], "tokens": [size]})

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    manifest = docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    return manifest.withColumns({"first_token": F.coalesce(before, F.lit(0)), "folder": F.lit(folder)})


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of all documents, or of those wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = pyarrow.fs.FileSystem.from_uri(row["folder"])
                with store.open_input_file(row["path"]) as source:
                    reader = FrameReader(source)
                    starts = row["first_token"] + np.concatenate([[0], np.cumsum(reader.entries["size"] // 4, dtype=np.int64)])
                    chosen = np.arange(len(reader.ids)) if wanted is None else np.flatnonzero(np.isin(reader.ids, wanted))
                    cuts = np.flatnonzero(np.diff(np.cumsum(reader.entries["size"][chosen], dtype=np.int64) // BATCH_BYTES)) + 1
                    for some in np.split(chosen, cuts):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(reader.ids[some], mask=reader.ids[some] == NULL_ID), pa.array(starts[some]),
                             pa.array([reader.document(k) for k in some], pa.binary())], ["doc_id", "start", "ids"])

    files = max(manifest.count(), 1)
    return manifest.repartitionByRange(files, "part").mapInArrow(run, "doc_id long, start long, ids binary")
