"""Packing of documents into training sequences along a space-filling curve.

A document's hashed words are projected to a point of few dimensions, and the
position of that point on a Hilbert curve orders the documents: those that share
words lie near each other. Documents are range-partitioned by curve position,
put one after another, and cut where a sequence is full, so nothing is padded
within a partition; what is left at its end goes to sequences whose lengths are
powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.batches import joined, text_slices
from pillbox.llm.words import token_ids

DIMENSIONS, BITS = 3, 10
FEATURES = 1 << 14
END = 1
LENGTH = 2048


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer ``points`` (rows x dimensions, each below 2**bits)."""
    x = points.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations of ever smaller cubes
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def curve_positions(texts: list[bytes]) -> np.ndarray:
    """The curve position of each text: hashed beginnings of its words, projected by fixed random directions."""
    data, starts = joined([t.lower() for t in texts], b" ", b"    ")
    begins = np.flatnonzero(data[:-4] == 32) + 1
    word = sum(data[begins + i].astype(np.uint32) << np.uint32(8 * i) for i in range(4))
    ids = (word * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    directions = np.random.default_rng(11).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)
    at = np.searchsorted(begins, starts)  # every text has a space before it
    sums = np.add.reduceat(directions[ids], at[:-1], axis=0)
    centred = sums / np.sqrt(np.maximum(np.diff(at), 1))[:, None] / 4
    return hilbert(np.clip((np.tanh(centred) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1))


def pack(documents: DataFrame, path: str, key: str = "doc_id", length: int = LENGTH, end: int = END) -> DataFrame:
    """One row per piece of a document: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Ids are little-endian 32-bit numbers.

    A document's ids are those of the tokenizer file at ``path`` and then ``end``; null texts are
    empty. Sequences hold ``length`` ids (a power of two), or a smaller power of two at the end of a
    partition. Documents of one curve position are parted by key, and equal rows stay separate.
    """
    kept = documents.select(key, "text")
    kind = dict(documents.dtypes)[key]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(curve_positions(texts), pa.int64())], [*rows.schema.names, "_curve"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used, waiting = TaskContext.get().partitionId() << 40, 0, []

        def cut(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
            """The first ``size`` ids of ``pieces`` as a sequence, and the rest."""
            nonlocal sequence
            out, at = [], 0
            while at < size:
                name, start, ids, total = pieces.pop(0)
                n = min(len(ids), size - at)
                out.append((name, start, n, ids[:n].tobytes(), total, sequence, at))
                if n < len(ids):
                    pieces.insert(0, (name, start + n, ids[n:], total))
                at += n
            sequence += 1
            return out, pieces

        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def rows_of(made: list[tuple], batch_key: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*made)) or [()] * 7
            types = [batch_key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        batch_key = None
        for batch in batches:
            batch_key = batch.column(0).type
            for rows, texts in text_slices(batch):
                made = []
                for name, ids in zip(rows.column(0).to_pylist(), token_ids(texts, path)):
                    ids = np.append(ids, np.uint32(end))
                    waiting.append((name, 0, ids, len(ids)))
                    used += len(ids)
                    while used >= length:
                        full, waiting = cut(waiting, length)
                        made += full
                        used -= length
                yield rows_of(made, batch_key)
        made = []
        while used:
            size = 1 << (used.bit_length() - 1)
            full, waiting = cut(waiting, size)
            made += full
            used -= size
        if made:
            yield rows_of(made, batch_key)

    placed = kept.mapInArrow(place, f"`{key}` {kind}, text string, _curve long")
    ordered = placed.repartitionByRange("_curve", key).sortWithinPartitions("_curve", key, "text")
    return ordered.select(key, "text").mapInArrow(fill, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
