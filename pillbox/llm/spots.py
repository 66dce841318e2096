"""Document fingerprints from spot signatures.

A spot is a very common word and the next content words after it. Spots come
with running text and hardly with menus or lists, and an edit changes only those
around it, so the share of common spots tells how much of two texts is the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pillbox.llm.batches import text_slices

# Articles and other very common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are be in is of that the to was "
    "das der die ein eine ist und von zu "
    "de des est et la le les un une "
    "el en los que una y".split()
)
CHAIN = 2
WORD = re.compile(r"\w+")


def spots(text: str, anchors: frozenset = ANCHORS, chain: int = CHAIN) -> frozenset[int]:
    """32-bit hashes of all spots: each anchor with the ``chain`` content words that follow. A text with
    fewer words after every anchor is described by its single words, and one without words by itself."""
    words = WORD.findall(text.lower())
    found, content = set(), []
    for word in reversed(words):
        if word in anchors:
            if len(content) >= chain:
                found.add(f"{word} {' '.join(content[-chain:])}")
        else:
            content.append(word)
    return frozenset(xxhash.xxh32_intdigest(s) for s in found or set(words) or {text})


def fingerprint(found: frozenset[int]) -> str:
    """The spots in order, eight hexadecimal digits each."""
    return "".join(f"{s:08x}" for s in sorted(found))


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """Jaccard similarity of two sets of spots; 0 if it is under ``least``, which sets of too different
    lengths show without being compared."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(a & b)
    found = common / (len(a) + len(b) - common)
    return found if found >= least else 0.0


@lru_cache(maxsize=16)
def remembered(text: str) -> tuple[frozenset[int], str]:
    """Spots and fingerprint; neighbouring rows often hold the same texts."""
    found = spots(text)
    return found, fingerprint(found)


def compare(documents: DataFrame, text: str, others: dict[str, str], least: float = 0.0) -> DataFrame:
    """``documents`` without its text columns, with the fingerprints of ``text`` and of each column in
    ``others``, and the likeness of ``text`` to each.

    ``others`` maps text columns to short names: column ``edited`` named ``draft`` gives
    ``draft_fingerprint`` and ``near_draft``. Null texts count as empty; equal texts have equal
    fingerprints. Columns of the new names are replaced.
    """
    made = ["fingerprint", *(f"{n}_fingerprint" for n in others.values()), *(f"near_{n}" for n in others.values())]
    plain = [c for c in documents.columns if c not in (text, *others, *made)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                columns: list[list] = [[] for _ in made]
                beside = [rows.column(c).fill_null("") for c in others]
                for i, t in enumerate(texts):
                    own, printed = remembered(t.decode())
                    compared = [remembered(c[i].as_py()) for c in beside]
                    for column, value in zip(columns, [printed, *(p for _, p in compared), *(likeness(own, s, least) for s, _ in compared)]):
                        column.append(value)
                kinds = [pa.string()] * (1 + len(others)) + [pa.float64()] * len(others)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in plain), *map(pa.array, columns, kinds)], [*plain, *made])

    kinds = dict(documents.dtypes)
    fields = [f"`{c}` {kinds[c]}" for c in plain] + [f"`{c}` {'double' if c.startswith('near_') else 'string'}" for c in made]
    return documents.select(*plain, text, *others).mapInArrow(work, ", ".join(fields))
