"""Toxicity from the nearest labelled examples.

A bounded, even sample of labelled documents is turned into TF-IDF vectors over
the terms that tell the labels apart, and kept as an inverted index whose
postings come in blocks with their highest weight. Each document is compared
with the examples by exact cosine; blocks that can't reach the k-th best
similarity are skipped. Votes weighted by similarity, with the share of toxic
examples as a prior, give a score that reads as a probability, and the nearest
examples are its evidence.

Terms are words and word beginnings, so that new endings of a known stem count.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.batches import text_slices
from pillbox.llm.language import held_out

# Labelled rows used as examples, at most; fewer rows are all used.
EXAMPLES = 20_000
# A term needs this many standard errors between its shares in toxic and other examples;
# of more terms than TERMS, those that tell most are used.
SIGNIFICANCE = 6.0
TERMS = 300
STEM = 5
NEIGHBOURS = 25
BLOCK = 64
PRIOR_WEIGHT = 0.5

WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str) -> Counter:
    """Words in lower case, and beginnings of longer words (marked with a hyphen)."""
    words = Counter(WORD.findall(text.lower()))
    stems: Counter = Counter()
    for word, n in words.items():
        if len(word) > STEM:
            stems[word[:STEM] + "-"] += n
    return words + stems


class ExampleIndex:
    """Block-max inverted index over the TF-IDF vectors of labelled examples."""

    def __init__(self, keys: list, vectors: list[dict[str, float]], toxic: list[int], idf: dict[str, float], floor: float):
        self.keys, self.toxic, self.idf, self.floor = keys, toxic, idf, floor
        postings: dict[str, list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings.setdefault(term, []).append((i, weight))
        self.blocks = {
            term: [
                (rows[at][0] // BLOCK, max(w for _, w in rows[at:end]), rows[at:end])
                for at, end in _runs([i // BLOCK for i, _ in rows])
            ]
            for term, rows in postings.items()
        }
        self._seen: dict[tuple, tuple[float, list]] = {}

    def vector(self, text: str) -> dict[str, float]:
        words = set(WORD.findall(text.lower()))
        if self.idf.keys().isdisjoint(words) and self.idf.keys().isdisjoint({w[:STEM] + "-" for w in words}):
            return {}
        return unit({t: n for t, n in terms_of(text).items() if t in self.idf}, self.idf)

    def nearest(self, vector: dict[str, float], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The ``k`` examples of highest cosine over zero, ties to the earlier example."""
        by_block: dict[int, list] = {}
        for term, weight in vector.items():
            for block, most, rows in self.blocks.get(term, ()):
                by_block.setdefault(block, []).append((weight, most, rows))
        bounds = sorted(((-sum(w * m for w, m, _ in parts), block) for block, parts in by_block.items()))
        best: list[tuple[float, int]] = []
        for bound, block in bounds:
            if len(best) == k and -bound < best[0][0] - 1e-12:
                break
            sums: dict[int, float] = {}
            for weight, _, rows in by_block[block]:
                for i, w in rows:
                    sums[i] = sums.get(i, 0.0) + weight * w
            for i, s in sums.items():
                entry = (round(s, 12), -i)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(s, -i) for s, i in sorted(best, reverse=True)]

    def score(self, text: str) -> tuple[float, list]:
        """Chance of being toxic, and the nearest three examples as (key, similarity, toxic)."""
        vector = self.vector(text)
        if not vector:
            return self.floor, []
        known = tuple(sorted((t, round(w, 9)) for t, w in vector.items()))
        if known not in self._seen:
            near = self.nearest(vector)
            weight = sum(s for s, _ in near)
            votes = sum(s for s, i in near if self.toxic[i])
            if len(self._seen) > 100_000:
                self._seen.clear()
            self._seen[known] = (
                (votes + PRIOR_WEIGHT * self.floor) / (weight + PRIOR_WEIGHT),
                [{"key": self.keys[i], "similarity": s, "toxic": self.toxic[i]} for s, i in near[:3]],
            )
        return self._seen[known]


def _runs(blocks: list[int]) -> Iterator[tuple[int, int]]:
    at = 0
    for i in range(1, len(blocks) + 1):
        if i == len(blocks) or blocks[i] != blocks[at]:
            yield at, i
            at = i


def unit(counts: dict[str, int], idf: dict[str, float]) -> dict[str, float]:
    weights = {t: (1 + math.log(n)) * idf[t] for t, n in counts.items()}
    length = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / length for t, w in weights.items()}


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", examples: int = EXAMPLES) -> ExampleIndex:
    """Index over at most ``examples`` labelled rows of ``documents``, the same for any order of rows.

    ``labels`` has ``key`` and ``toxic`` (0 or 1); rows with a null in either, and keys whose
    labels disagree, are left out. Without any labelled row every text scores 0.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(key)
        .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most").drop("_most")
        .orderBy(F.xxhash64(key), key).limit(examples)
    )
    # ``examples`` bounds the side that is broadcast, so the texts are not shuffled.
    rows = documents.select(key, "text").join(F.broadcast(chosen), key)

    kind = dict(documents.dtypes)[key]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for part, texts in text_slices(batch):
                for label, text in zip(part.column("toxic").to_pylist(), texts):
                    seen[label].update(terms_of(text.decode()).keys())
        terms = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([seen[i][t] for t in terms], pa.int64()) for i in (1, 0))], ["term", "in_toxic", "in_clean"])

    totals = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not toxic or not clean:
        return ExampleIndex([], [], [], {}, 1.0 if toxic else 0.0)
    n = clean + toxic
    pooled = (F.col("in_toxic") + F.col("in_clean") + 1) / n
    told = (
        rows.mapInArrow(count, "term string, in_toxic long, in_clean long").groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .withColumn("z", (F.col("in_toxic") / toxic - F.col("in_clean") / clean) / F.sqrt(pooled * (1 / toxic + 1 / clean)))
        .where((F.col("z") >= SIGNIFICANCE) & (F.col("in_toxic") >= 5)).orderBy(F.desc("z"), "term").limit(TERMS)
        .select("term", (F.log(F.lit(float(n)) / (F.col("in_toxic") + F.col("in_clean"))) + 1).alias("idf")).collect()
    )
    idf = {r.term: r.idf for r in told}

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                found = [{t: c for t, c in terms_of(x.decode()).items() if t in idf} for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), part.column("toxic"), pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.int32()))], ["key", "toxic", "terms"])

    vectors = rows.mapInArrow(vectorise, f"key {kind}, toxic int, terms map<string,int>").orderBy(F.xxhash64("key"), "key").collect()
    held = [(r.key, r.toxic, unit(r.terms, idf)) for r in vectors if r.terms]
    # Chance of the label where none of the terms occurs.
    bare = [r.toxic for r in vectors if not r.terms]
    floor = (sum(bare) + toxic / n) / (len(bare) + 1)
    return ExampleIndex([k for k, _, _ in held], [v for _, _, v in held], [t for _, t, _ in held], idf, floor)


def score(documents: DataFrame, index: ExampleIndex, key: str = "doc_id", threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold``) and ``evidence``, the
    nearest examples. Null and empty texts, and those without a telling term, get the share of
    toxic examples among such texts. Columns of these names are replaced."""
    kept = documents.drop("score", "predicted", "evidence")
    kind = dict(documents.dtypes)[key]
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = [shared.value.score(t.decode()) for t in texts]
                scores = np.array([s for s, _ in found])
                evidence = pa.array([e for _, e in found], pa.list_(pa.struct([("key", rows.column(key).type), ("similarity", pa.float64()), ("toxic", pa.int32())])))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(scores, pa.float64()), pa.array(scores >= threshold).cast(pa.int32()), evidence],
                    [*rows.schema.names, "score", "predicted", "evidence"])

    fields = ", ".join(f"`{c}` {t}" for c, t in kept.dtypes)
    return kept.mapInArrow(judge, f"{fields}, score double, predicted int, evidence array<struct<key: {kind}, similarity: double, toxic: int>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    index = fit(documents, labels.where(~held_out("doc_id", 4, 2)))
    return score(documents.select("doc_id", "text"), index).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted", "evidence")
