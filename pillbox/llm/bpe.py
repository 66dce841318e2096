"""Byte-level BPE encoding with a pair occurrence index, and its decoding.

The distinct words of a batch of documents lie one after another in a single
array of symbols. An index maps every adjacent pair that some merge joins to all
its positions. The pair of lowest rank is merged at all its positions at once,
which changes the lists of the neighbouring pairs only, and so on until no
ranked pair is left. The cost follows the number of merges in distinct words,
not the number of words times the size of the merge table.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.batches import byte_characters, ends_of, gathered, text_slices

# How byte-level BPE cuts text into words before any merge.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACED = re.compile(r"\s (?:\s|\Z)")
NONE = np.zeros(0, np.int64)


class ByteBPE:
    """The vocabulary, merges and special tokens of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, characters = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_ids = np.array([vocab[c] for c in characters])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.left, self.right, self.made = (np.array([vocab[x] for x in part]) for part in (*zip(*pairs), [a + b for a, b in pairs]))
        keys = self.left * self.size + self.right
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        back = {c: b for b, c in enumerate(characters)}
        pieces = {i: bytes(back[c] for c in token) for token, i in vocab.items()} | {i: s.encode() for s, i in self.special.items()}
        self._lengths = np.array([len(pieces.get(i, b"")) for i in range(self.size)])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(self.size)), np.uint8)
        self._around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def words(self, text: str) -> list[str]:
        """The words of ``text``; special tokens in it stay whole."""
        if self._around and any(s in text for s in self.special):
            return [w for part in self._around.split(text) for w in ([part] if part in self.special else SPLIT.findall(part))]
        return SPLIT.findall(text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (one entry more than texts).

        A text is first cut at its spaces: what follows a space up to the next one has the same
        words by itself, so each distinct piece is cut into words once. White space on both sides
        of a space joins it across pieces, and special tokens may hold anything: such texts are
        cut into words at once.
        """
        strings = texts.to_pylist()
        whole = np.array([SPACED.search(t) is not None or any(s in t for s in self.special) for t in strings], bool)
        split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        found = split.flatten().dictionary_encode()
        pieces, codes = found.dictionary.to_pylist(), found.indices.to_numpy().astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())]).astype(np.int64)
        # Pieces that begin a text have no space before them, and are numbered after the others.
        firsts, begun = np.unique(codes[ends[:-1]], return_inverse=True)
        codes[ends[:-1]] = len(pieces) + begun
        numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        cut = [[numbers[" " + p]] if p.isalpha() else [numbers[w] for w in SPLIT.findall(" " + p)] for p in pieces]
        cut += [[numbers[w] for w in SPLIT.findall(pieces[i])] for i in firsts]
        parts, at = [], 0
        for i, alone in enumerate(whole):
            if alone:
                parts.append(np.arange(len(cut), len(cut) + 1))
                cut.append([numbers[w] for w in self.words(strings[i])])
            else:
                parts.append(codes[ends[at] : ends[at + 1]])
                at += 1
        ids, starts, lengths = self.merge(list(numbers))
        words = np.fromiter(itertools.chain.from_iterable(cut), np.int64)
        ids = gathered(ids, starts, lengths, words)
        edges = ends_of(lengths[words])[ends_of([len(c) for c in cut])]
        codes = np.concatenate([*parts, NONE])
        return gathered(ids, edges[:-1], np.diff(edges), codes), ends_of(np.diff(edges)[codes])[ends_of([len(p) for p in parts])]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge that joins each pair, -1 where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in a row, where each word's begin, and how many there are."""
        encoded = [w.encode() for w in words]
        ends = np.cumsum([len(w) + 1 for w in encoded], dtype=np.int64)
        symbols = np.full(int(ends[-1]) + 2 if len(ends) else 2, -1)  # -1 stands after each word and at either end; no merge has it
        inside = np.ones(len(symbols), bool)
        inside[0] = inside[-1] = False
        inside[ends] = False
        symbols[inside] = self.bytes_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        first = ends - [len(w) for w in encoded] if words else ends
        for i, w in enumerate(words):
            if w in self.special:
                symbols[first[i] : ends[i]] = -2
                symbols[first[i]] = self.special[w]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> int:
            """Puts the pairs that begin at these positions into the index; their lowest rank."""
            ranks = self.ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return self.size
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for a, b in itertools.pairwise(cuts):
                rank = int(ranks[a])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[a:b])
            return int(ranks[0])

        add(np.arange(len(symbols) - 1))
        again: list[np.ndarray] = []
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.sort(np.concatenate(found))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:  # of a run of the same symbol, every other pair
                run = np.concatenate([[True], after[at[:-1]] != at[1:]])
                since = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
                at = at[since % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            near = np.sort(np.concatenate([before[at], at]))
            if add(near[np.append(near[1:] != near[:-1], True)]) < rank:
                again.append(at)
        keep = symbols >= 0
        total = np.concatenate([[0], np.cumsum(keep)])
        ids, starts = symbols[keep].astype(np.int32), total[first]
        lengths = total[ends] - starts
        if again:  # a merge made a pair that ranks before it: here the order depends on the word
            extra = []
            for i in np.unique(np.searchsorted(ends, np.concatenate(again), side="right")):
                alone = self.merge_word(words[i])
                starts[i], lengths[i] = len(ids) + sum(map(len, extra)), len(alone)
                extra.append(alone)
            ids = np.concatenate([ids, *extra]).astype(np.int32)
        return ids, starts, lengths

    def merge_word(self, word: str) -> list[int]:
        """One word by itself, one merge at a time."""
        symbols = self.bytes_ids[list(word.encode())]
        while len(symbols) > 1:
            ranks = self.ranks(symbols[:-1], symbols[1:])
            if ranks.max() < 0:
                break
            i = int(np.argmin(np.where(ranks < 0, self.size, ranks)))
            symbols = np.concatenate([symbols[:i], [self.made[ranks[i]]], symbols[i + 2 :]])
        return symbols.tolist()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return gathered(self._bytes, self._starts, self._lengths, ids).tobytes()


@cache
def tokenizer(path: str) -> ByteBPE:
    """Loaded once per Python process."""
    return ByteBPE(path)


def encode(documents: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``documents`` with the token ids of column ``text`` in array column ``into`` (null and empty
    texts: no ids). ``path`` names the tokenizer file, which every machine has. A column named
    ``into`` is replaced."""
    kept = documents.drop(into)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            for rows, _ in text_slices(batch, text):
                ids, ends = bpe.encode(rows.column(text).fill_null(""))
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, into])

    return kept.mapInArrow(work, ", ".join(f"`{c}` {t}" for c, t in kept.dtypes) + f", `{into}` array<int>")


def decode(encoded: DataFrame, path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the ids in column ``ids`` (null: empty). A column named ``into`` is replaced."""
    kept = encoded.drop(into)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = pa.array([bpe.decode(x.values.to_numpy() if x.is_valid else NONE).decode("utf-8", "replace") for x in rows.column(ids)], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, into])

    return kept.mapInArrow(work, ", ".join(f"`{c}` {t}" for c, t in kept.dtypes) + f", `{into}` string")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, path).select("doc_id", "ids")
    return decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
