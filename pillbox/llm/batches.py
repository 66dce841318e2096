"""Helpers shared by the Arrow-batched operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows of a batch are worked on in slices of at most this many bytes of text
# (or one row, if longer), which bounds what NumPy expands at a time.
SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batch`` with their texts as UTF-8 bytes (null: empty)."""
    if not batch.num_rows:
        return
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > size:
            yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
            start, total = i, 0
        total += n
    yield batch.slice(start), texts.slice(start).to_pylist()


def joined(texts: list[bytes], before: bytes = b"", after: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each between ``before`` and ``after``, and where each begins
    (one entry more than texts)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + len(before) + len(after) for t in texts], out=starts[1:])
    return np.frombuffer(b"".join(before + t + after for t in texts), np.uint8), starts


def ends_of(lengths) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The pieces ``flat[starts[i] : starts[i] + lengths[i]]`` of every ``i`` in ``chosen``, one after another."""
    n = lengths[chosen]
    ends = np.cumsum(n)
    return flat[np.repeat(starts[chosen] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, all others for U+0100 and up, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]
