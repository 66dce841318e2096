"""Language identification with error-correcting output codes.

Each language has a codeword of +1/-1 bits. One binary classifier per bit, a
linear one over hashed byte n-grams, predicts on which side of the bit a text
lies; the language whose codeword has the least total loss wins. Bits back each
other up, so a few wrong ones still decode to the right language.

All classifiers derive from one distributed count of n-grams per language: the
weight of an n-gram for a bit is the log ratio of its share among the languages
on either side. Training is therefore a single aggregation over the labelled
rows, of any number, and the model has (n-gram buckets x bits) entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.batches import joined, text_slices

GRAM = 4
BUCKETS = 1 << 16
UNDETERMINED = "und"
# Bit margins are sharpened by this factor before the logistic loss.
SHARPNESS = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: n-gram buckets x bits; ``codes``: languages x bits, +1 or -1."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1/-1 bits. Up to six languages get every way of splitting them in two;
    more get the best-separated of several random codes drawn with a fixed seed."""
    if n <= 6:
        splits = range(1, 1 << max(n - 1, 1))
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(n)], np.float32).reshape(n, -1)
    rng = np.random.default_rng(7)
    bits = int(np.ceil(10 * np.log2(n)))
    best, apart = None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], np.float32), (n, bits))
        code = code[:, np.abs(code.sum(0)) < n]
        gap = ((code.shape[1] - code @ code.T) / 2 + np.eye(n) * bits).min()
        if gap > apart:
            best, apart = code, gap
    return best


def gram_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of all texts in a row, and where each text begins.
    A-Z count as a-z; every text stands between spaces, so the shortest has n-grams too."""
    data, starts = joined([t.lower() for t in texts], b"  ", b"   ")
    x = data.astype(np.uint32)
    h = x[: len(x) - GRAM + 1].copy()
    for i in range(1, GRAM):
        h *= np.uint32(0x01000193)
        h ^= x[i : len(x) - GRAM + 1 + i]
    h *= np.uint32(0x9E3779B1)
    return (h >> np.uint32(16)).astype(np.int64), np.minimum(starts[:-1], max(len(h) - 1, 0))


def fit(labelled: DataFrame) -> LanguageModel:
    """Counts the n-grams of every row of ``labelled`` (text, lang) by language and derives the bits.
    Rows without text or lang are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in text_slices(batch):
                langs = np.array(rows.column("lang").to_pylist(), object)
                for lang in set(langs):
                    ids, _ = gram_ids([texts[i] for i in np.flatnonzero(langs == lang)])
                    totals[lang] = totals.get(lang, 0) + np.bincount(ids, minlength=BUCKETS)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at], pa.int64())], ["lang", "bucket", "n"]
            )

    rows = (
        labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    langs, buckets, n = (rows.column(c).to_numpy() for c in ("lang", "bucket", "n"))
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros((BUCKETS, 0), np.float32))
    counts = np.full((len(languages), BUCKETS), 0.5)
    for i, lang in enumerate(languages):
        counts[i, buckets[langs == lang]] += n[langs == lang]
    shares = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    for b, side in enumerate(codes.T):
        if len(languages) > 1:
            weights[:, b] = np.log(shares[side > 0].mean(0) / shares[side < 0].mean(0))
    return LanguageModel(languages, codes, weights)


def identify(documents: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (score under ``ambiguous_below``).

    Only ``text`` is looked at. Texts that are null or have no letter, and all texts of a model
    without languages, are ``und`` with score 0. Columns of these three names are replaced.
    """
    kept = documents.drop("lang_pred", "score", "ambiguous", "_letters").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    names = [c for c in kept.columns if c != "_letters"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                known = np.array(rows.column("_letters").to_pylist(), bool)
                if model.languages and known.any():
                    ids, starts = gram_ids(texts)
                    sums = np.add.reduceat(model.weights[ids], starts, axis=0)
                    margins = SHARPNESS * sums / np.maximum(np.diff(np.append(starts, len(ids))), 1)[:, None]
                    losses = np.stack([np.logaddexp(0, -margins * code).sum(1) for code in model.codes], axis=1)
                    chances = np.exp(losses.min(1, keepdims=True) - losses)
                    chances /= chances.sum(1, keepdims=True)
                    best = losses.argmin(1)
                    scores = np.where(known, chances[np.arange(len(best)), best], 0.0)
                    langs = [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in names] + [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(scores < ambiguous_below)],
                    [*names, "lang_pred", "score", "ambiguous"],
                )

    schema = kept.drop("_letters").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}).schema
    for field in schema.fields:
        field.nullable = True
    return kept.mapInArrow(decode, schema)


def held_out(key: str, folds: int, fold: int) -> F.Column:
    """True for the rows whose CRC-32 of the key's decimal text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(~held_out("doc_id", 3, 1)))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
