"""Exact top-k search by inner product in three phases with a uniform threshold.

Vectors are cut into fragments, and a score is the sum of the fragments' scores.
Rows and queries meet in blocks of bounded size.

1. Every block of rows gives, for each query, the entries that lead one of its
   fragments, with their whole scores. The k-th best of all of them is a score
   that the answer can't fall below: the cutoff.
2. With the cutoff known everywhere, a row matters only if at least one of its
   ``m`` fragments scores the cutoff divided by ``m``; the blocks collect those.
3. The remaining fragments of the collected rows are scored, exactly, in integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
FRAGMENTS = 2
ROWS, QUERIES = 4096, 1024
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    """Each component times SCALE, rounded down, one row per vector (all of one length)."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks]).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(vectors), -1)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating-point matrix products where these are exact."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(queries.shape[1], 1)
    if largest < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries``: query_id, rank (from 1), vec_id, score.

    Both have columns ``vec_id`` (long) and ``embedding`` (array of float or double). Vectors, and
    ids, that are null take no part, nor do vectors with a null, NaN or infinite component. A query
    meets every row of its length but those of its own id. Of several queries with one id the
    smallest vector counts; repeated rows are candidates one by one.
    """
    sound = lambda df: df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).withColumn("length", F.size("embedding"))
    vectors, queries = sound(vectors), sound(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.min_by("length", "embedding").alias("length"))
    row_blocks, query_blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((vectors, ROWS), (queries, QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Rows are spread by number, not by id, so that repeated ids don't meet in one block.
    rows = vectors.withColumn("row_block", F.pmod(F.monotonically_increasing_id(), F.lit(row_blocks)).cast("int")).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))

    def parts(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        cuts = np.linspace(0, left.shape[1], FRAGMENTS + 1).astype(int)
        return [products(left[:, a:b], right[:, a:b]) for a, b in zip(cuts, cuts[1:])]

    def table(found: list[tuple]) -> pa.Table:
        columns = [np.concatenate([np.asarray(c, np.int64) for c in column]) for column in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def gather(questions: pa.Table, block: pa.Table) -> pa.Table:
        """Phase 1."""
        found = []
        if len(questions) and len(block):
            ids, scores = block["vec_id"].to_numpy(), parts(whole_numbers(questions["embedding"]), whole_numbers(block["embedding"]))
            for i, query in enumerate(questions["vec_id"].to_pylist()):
                others = np.flatnonzero(ids != query)
                leading = others[np.unique(np.concatenate([best(s[i, others], ids[others], k) for s in scores]))]
                found.append((np.full(len(leading), query), ids[leading], sum(s[i, leading] for s in scores)))
        return table(found)

    def resolve(questions: pa.Table, block: pa.Table) -> pa.Table:
        """Phases 2 and 3."""
        found = []
        if len(questions) and len(block):
            ids, left, right = block["vec_id"].to_numpy(), whole_numbers(questions["embedding"]), whole_numbers(block["embedding"])
            scores = parts(left, right)
            for i, (query, cutoff) in enumerate(zip(questions["vec_id"].to_pylist(), questions["cutoff"].to_pylist())):
                enough = ids != query
                if cutoff is not None:
                    enough &= np.logical_or.reduce([s[i] * FRAGMENTS >= cutoff for s in scores])
                at = np.flatnonzero(enough)
                total = sum(s[i, at] for s in scores)
                if cutoff is not None:
                    at, total = at[total >= cutoff], total[total >= cutoff]
                top = best(total, ids[at], k)
                found.append((np.full(len(top), query), ids[at][top], total[top]))
        return table(found)

    def meet(asked: DataFrame, phase) -> DataFrame:
        keys = ["length", "row_block", "query_block"]
        # Both sides may stem from one table; new names for the columns keep them apart.
        spread = asked.select(*(F.col(c).alias(c) for c in asked.columns), every(row_blocks).alias("row_block"))
        return spread.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(phase, FOUND)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lists = meet(asked, gather).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    cutoffs = lists.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    told = asked.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    return meet(told, resolve).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
