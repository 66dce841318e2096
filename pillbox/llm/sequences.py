"""Token files: Arrow's file format with sequences of one length, readable in any place without a copy.

Each file holds record batches with one row per sequence: ``ids``, a fixed-size
list of token ids (16 bits each where the vocabulary allows it, else 32), and
``mask``, a fixed-size list of bytes that tells padding from tokens and marks
the last token of each document. Both lie in the
file as plain blocks of memory, so a training job maps the file and takes any
sequence as an array. ``keys`` lists the documents that end in a sequence.

Documents follow each other in key order, across files too, and only the last
sequence of a file is padded.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillbox.llm.batches import text_slices
from pillbox.llm.words import encoder, token_ids
from pillbox.runtime import run_dir

LENGTH = 2048
# Sequences in a record batch: the unit that a reader loads where it can't map the file.
ROWS = 256
END = 2
PAD, TOKEN, LAST = 0, 1, 2
FILES = "part int, path string, sequences long, tokens long, documents long"


def id_type(tokenizer: str) -> type:
    """The type that holds every id of a tokenizer file."""
    return np.uint16 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else np.uint32


def schema_of(length: int, kind: type) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.uint8(), length)), ("keys", pa.list_(pa.int64()))])


class _Writer:
    """Puts documents one after another into sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, length: int, kind: type):
        self.length, self.schema = length, schema_of(length, kind)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.mask = np.zeros(ROWS * length, kind), np.zeros(ROWS * length, np.uint8)
        self.keys: list[list] = [[] for _ in range(ROWS)]
        self.used = self.tokens = self.documents = self.sequences = 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            n = min(len(ids) - at, len(self.ids) - self.used)
            self.ids[self.used : self.used + n] = ids[at : at + n]
            self.mask[self.used : self.used + n] = TOKEN
            at, self.used = at + n, self.used + n
            if at == len(ids):
                self.mask[self.used - 1] = LAST
                self.keys[(self.used - 1) // self.length].append(key)
            if self.used == len(self.ids):
                self.flush()
        self.tokens, self.documents = self.tokens + len(ids), self.documents + 1

    def flush(self) -> None:
        rows = -(-self.used // self.length)
        if not rows:
            return
        parts = [pa.FixedSizeListArray.from_arrays(pa.array(x[: rows * self.length]), self.length) for x in (self.ids, self.mask)]
        self.file.write_batch(pa.record_batch([*parts, pa.array(self.keys[:rows], self.schema.field("keys").type)], schema=self.schema))
        self.sequences += rows
        self.ids[:], self.mask[:], self.used, self.keys = 0, PAD, 0, [[] for _ in range(ROWS)]

    def close(self) -> None:
        self.flush()
        self.file.close()


def write(documents: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", length: int = LENGTH, end: int = END) -> DataFrame:
    """Writes the token ids of every ``text`` (null: empty), each followed by ``end``, below ``folder``; the list of files.

    ``folder`` is one that every machine reaches: a path, or a URI that Arrow's file systems know. The list has ``part`` (its
    order is that of the files), ``path``, ``sequences``, ``tokens`` and ``documents``. It names only files of tasks
    that ended well: one that a lost executor left half-written is in no list. Documents follow ``key`` (a whole
    number), nulls first; rows with equal keys are documents of their own,
    in an order that their texts fix. An empty table gives no file.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col("text"))
    ordered = rows.repartitionByRange(F.asc_nulls_first("key"), F.xxhash64("text")).sortWithinPartitions(F.asc_nulls_first("key"), F.xxhash64("text"), "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = sink = None
        for batch in batches:
            for part, texts in text_slices(batch):
                if writer is None:
                    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.arrow"
                    system, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
                    system.create_dir(base, recursive=True)
                    sink = system.open_output_stream(f"{base}/{name}")
                    writer = _Writer(sink, length, id_type(tokenizer))
                for name_of, ids in zip(part.column("key").to_pylist(), token_ids(texts, tokenizer)):
                    writer.add(name_of, np.append(ids, np.uint32(end)))
        if writer is not None:
            writer.close()
            sink.close()
            row = [[TaskContext.get().partitionId()], [f"{folder}/{name}"], [writer.sequences], [writer.tokens], [writer.documents]]
            types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], ["part", "path", "sequences", "tokens", "documents"])

    ordered.mapInArrow(work, FILES).write.parquet(f"{folder}/_files")
    return spark.read.schema(FILES).parquet(f"{folder}/_files")


class TokenFile:
    """Random access to the sequences of one file. A local file is mapped into memory: its arrays are views of it."""

    def __init__(self, path: str):
        if "://" in path or path.startswith("file:"):
            system, path = fs.FileSystem.from_uri(path)
        else:
            system = fs.LocalFileSystem()
        self.source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size

    @property
    def batches(self) -> int:
        return self.file.num_record_batches

    def batch(self, i: int) -> tuple[np.ndarray, np.ndarray, list[list]]:
        """Ids and masks (rows x length) of a record batch, and the documents that end in each row."""
        found = self.file.get_batch(i)
        ids, mask = (found.column(c).flatten().to_numpy().reshape(-1, self.length) for c in ("ids", "mask"))
        return ids, mask, found.column("keys").to_pylist()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``. Every batch but the last has ``ROWS`` of them."""
        found = self.file.get_batch(i // ROWS).slice(i % ROWS, 1)
        return found.column("ids").flatten().to_numpy(), found.column("mask").flatten().to_numpy()


def read_documents(files: DataFrame) -> DataFrame:
    """What the files of ``write``'s list hold: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (checksum of its ids as little-endian 32-bit numbers) of every document, in order within a file."""
    # One row per file: a window over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (row for batch in batches for row in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist())):
            file = TokenFile(path)
            crc = size = 0
            for i in range(file.batches):
                ids, mask, keys = file.batch(i)
                ids, mask = ids.ravel().astype("<u4"), mask.ravel()
                made, at = [], 0
                for key, last in zip((k for row in keys for k in row), np.flatnonzero(mask == LAST).tolist()):
                    size += last + 1 - at
                    made.append((key, start, size, zlib.crc32(ids[at : last + 1], crc)))
                    start, at, size, crc = start + size, last + 1, 0, 0
                # A document that goes on in the next batch.
                rest = ids[at : np.count_nonzero(mask)]
                size, crc = size + len(rest), zlib.crc32(rest, crc)
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*made)], names)

    # A task for each file.
    spread = placed.repartition(max(files.count(), 1), "path")
    return spread.mapInArrow(work, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents to token files in the shared folder; the place of each, read back from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write(spark.read.parquet(f"{folder}/documents.parquet"), path, run_dir(spark, "tokens")))
