"""Preparation of a document corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables,
and works on all of them. ``run`` writes each stage's result to the shared folder and reads it
again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm import language, packing, passages, simhash, toxicity
from pillbox.runtime import run_dir


def apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but those ``used`` under names that no operator gives, and the columns that
    restore the old names."""
    names = {c: c if c in used else f"_column_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())), [F.col(n).alias(c) for c, n in names.items()]


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a determinable language: those without any letter. Repeated rows stay."""
    rows, own = apart(docs, "text")
    return language.identify(rows, language.fit(docs)).where(F.col("lang_pred") != language.UNDETERMINED).select(own)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the labelled examples tell to be toxic. Repeated rows share their fate."""
    index = toxicity.fit(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows, own = apart(docs, "doc_id", "text")
    return toxicity.score(rows, index).where("predicted = 0").select(own)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that of the smallest id, or one without an id
    if none has any. Different texts under one id, or under none, are documents of their own."""
    rows, own = apart(docs, "doc_id", "text")
    named = rows.withColumn("_hash", F.xxhash64("text"))
    # Ids come first in the order of these keys, nulls last.
    keyed = named.select(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("_hash").alias("hash")).alias("own"), "text")
    groups = simhash.near_duplicates(keyed, "own", words=3, bits=3)
    kept = groups.where("own = component_id").select(F.col("own.id").alias("_kept"), F.col("own.hash").alias("_kept_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_hash") == F.col("_kept_hash"))
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_hash"]).select(own)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of documents that one of a smaller id has too; documents left empty go. Documents without an
    id stay whole, and each of several texts under one id is cut by itself."""
    rows, own = apart(docs, "doc_id", "text", "n_chars")
    cut = passages.remove_repeats(rows, as_text=True).where("kept != ''")
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(own)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of one length, neighbouring documents together. Repeated rows are packed apart."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of folder ``sf_dir``; the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
