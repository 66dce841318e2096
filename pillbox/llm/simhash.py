"""Near duplicates by SimHash.

A fingerprint holds, for each of 64 bits, the majority among the hashes of a
text's word shingles. To find fingerprints that differ in a few bits, each half
of the bits is cut into short segments and described by the number of ones per
segment. The Manhattan distance of two such descriptions never exceeds the
number of differing bits, so two fingerprints within ``d`` bits lie within
``d // 2`` in at least one half. Descriptions are cells of a grid; a range join
brings together cells that close, and the bits decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.batches import text_slices
from pillbox.llm.graph import components

SEED = 42


def simhash(text: bytes, words: int) -> int:
    """The fingerprint of UTF-8 ``text``: bit i is 1 if it is set in over half of the XXH64 hashes of
    all shingles of ``words`` words. Words are parted by ASCII white space, A-Z count as a-z; a
    shorter text is one shingle, one without words has fingerprint 0."""
    found = text.lower().split()
    if not found:
        return 0
    parts = [found[i : len(found) - words + 1 + i] for i in range(words)] if len(found) > words else None
    shingles = map(b" ".join, zip(*parts)) if parts else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = 3, into: str = "fingerprint") -> DataFrame:
    """``documents`` with the SimHash of ``text`` (null: as empty) in long column ``into``, which it replaces."""
    kept = documents.drop(into)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                made = pa.array([simhash(t, words) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([*rows.columns, made], [*rows.schema.names, into])

    return kept.mapInArrow(work, ", ".join(f"`{c}` {t}" for c, t in kept.dtypes) + f", `{into}` long")


def segment_counts(half: F.Column) -> F.Column:
    """The number of ones in each 2-bit segment of a 32-bit ``half``, as 2-bit fields."""
    return half - F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(0x55555555))


def links(distinct: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of the values in long column ``fingerprint`` (without repeats) that differ in
    at most ``bits`` bits. ``bits`` is at most 3: one of the halves then differs in at most one."""
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3")
    x = F.col("fingerprint")
    halves = [F.struct(F.lit(i).alias("half"), segment_counts(h).alias("cell")) for i, h in enumerate((x.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(x, 32)))]
    own = distinct.select("fingerprint", F.explode(F.array(*halves)).alias("at")).select("fingerprint", "at.half", "at.cell")
    # Cells at distance 1 differ by one in one field; stepping up from either side finds them once.
    steps = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), 2 * i))
    above = F.filter(steps, lambda s: (F.col("cell").bitwiseAND(2 * s) == 0))
    reach = F.concat(F.array(F.lit(0).cast("long")), above) if bits > 1 else F.array(F.lit(0).cast("long"))
    near = own.select(F.col("fingerprint").alias("other"), "half", F.explode(reach).alias("step"), "cell").select("other", "half", (F.col("cell") + F.col("step")).alias("cell"), "step")
    return (
        near.join(own, ["half", "cell"]).where("step > 0 or other < fingerprint")
        .where(F.bit_count(F.col("other").bitwiseXOR(F.col("fingerprint"))) <= bits)
        .select(F.least("other", "fingerprint").alias("a"), F.greatest("other", "fingerprint").alias("b")).distinct()
    )


def near_duplicates(documents: DataFrame, key: str = "doc_id", words: int = 3, bits: int = 3) -> DataFrame:
    """Every row's ``key``, ``fingerprint`` and ``component_id``: the smallest key reachable over
    fingerprints that differ in at most ``bits`` bits. Rows of one fingerprint form one node, so
    copies cost no links. Rows without a key get a fingerprint and the component of its others."""
    hashed = fingerprints(documents.select(key, "text"), words).select(key, "fingerprint").persist()
    nodes = hashed.groupBy("fingerprint").agg(F.min(key).alias("first")).persist()
    groups = components(links(nodes.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return hashed.join(grouped.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
