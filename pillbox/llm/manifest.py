"""Merkle manifest of a dataset: digests that prove, document by document, that nothing has changed.

The documents of a source, in order, are the leaves of a tree. Every 16 nodes in a
row have a parent, whose digest is that of theirs, up to one node for the
source; the sources' nodes, in order, are the leaves of a further tree of the
same kind. Each built level is stored as rows that name their parent.

A proof climbs that table with a recursive query. From a leaf upwards each step
joins the parent's row, appends the siblings' digests and folds what was found
at the leaf into the parent's digest. If the last one isn't the root, the
document has changed. The leaves of one run of 16 have the same siblings above
it, so they climb in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillbox.llm.order import numbered
from pillbox.runtime import run_dir

RUN = 16
# A node's number is that of its first place in its level, plus its level times this.
LEVEL = 1 << 56
# Levels of the tree over sources begin here.
SOURCES = 64
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def digest(*fields: str | Column) -> Column:
    """SHA-256 of fields in a row: ``-`` for a null, else the length in bytes, a colon and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _linked(nodes: DataFrame, level: int, sources: int) -> DataFrame:
    """``nodes`` (``tree``, ``rank``, ``size``, ``position``) with their number, that of their parent (null: the root)
    and their place below it."""
    alone = F.col("size") == 1
    above = F.when(~alone, (level + 1) * LEVEL + F.col("tree") + F.expr(f"position div {RUN}"))
    place = F.col("position")
    if level < SOURCES and sources > 1:
        above = F.coalesce(above, (SOURCES + 1) * LEVEL + F.expr(f"rank div {RUN}"))
        place = F.when(alone, F.col("rank")).otherwise(place)
    return nodes.withColumns({"node": level * LEVEL + F.col("tree") + F.col("position"), "parent": above, "place": (place % RUN).cast("int")})


def _gathered(nodes: DataFrame, *fields: str) -> DataFrame:
    """Runs of up to ``RUN`` neighbours: ``children`` holds their ``fields`` in order."""
    kept = F.array_sort(F.collect_list(F.struct("position", *fields)))
    runs = nodes.groupBy("tree", "rank", F.ceil(F.col("size") / RUN).alias("size"), F.expr(f"position div {RUN}").alias("position"))
    return runs.agg(kept.alias("children"), F.max("size").alias("_below"))


def build(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Builds the tree over ``leaves`` (``doc_id``, ``source``, ``leaf``, ``found``) below ``folder``: its first level with the
    leaves, and all higher nodes."""
    spark = leaves.sparkSession
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.col("leaf"), F.col("found")]
    placed = numbered(leaves, order, "number")
    trees = numbered(placed.groupBy("source").agg(F.min("number").alias("tree"), F.count("*").alias("size")), [F.col("tree")], "rank")
    trees = trees.withColumnRenamed("source", "_source")
    largest, sources = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    nodes = placed.join(trees, F.col("source").eqNullSafe(F.col("_source"))).withColumn("position", F.col("number") - F.col("tree"))

    # The first level keeps its leaves. One that is alone in its source stands for it as it is.
    text = F.array_join("children.leaf", "")
    runs = _gathered(nodes, "doc_id", "leaf", "found").withColumn("hash", F.when(F.col("_below") == 1, text).otherwise(F.sha2(text, 256)))
    _linked(runs, 1, sources).withColumn("alone", F.col("_below") == 1).drop("_below").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    tops, written = [], [spark.createDataFrame([], "tree long, rank long, size long, position long, children array<string>, hash string, node long, parent long, place int, level int")]

    def climb(below: DataFrame, level: int, size: int) -> None:
        """Writes the levels above ``below``, whose largest tree has ``size`` nodes."""
        while True:
            tops.append(below.where("size = 1").select("rank", "hash"))
            if size <= 1:
                return
            level, size = level + 1, -(-size // RUN)
            made = _gathered(below.where("size > 1"), "hash").withColumn("children", F.col("children.hash"))
            made = made.withColumn("hash", F.sha2(F.array_join("children", ""), 256)).drop("_below")
            _linked(made, level, sources).withColumn("level", F.lit(level)).write.parquet(f"{folder}/level-{level}")
            below = spark.read.parquet(f"{folder}/level-{level}")
            written.append(below)

    climb(runs, 1, -(-largest // RUN))
    if sources > 1:
        ends = tops[0]
        for more in tops[1:]:
            ends = ends.union(more)
        climb(ends.select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("rank"), F.lit(sources).cast("long").alias("size"), F.col("rank").alias("position"), "hash"), SOURCES, sources)
    nodes = written[0]
    for more in written[1:]:
        nodes = nodes.unionByName(more)
    return runs, nodes


CLIMB = f"""
WITH RECURSIVE climb (run, parent, place, subroot, folded, above) AS (
  SELECT node, parent, place, CASE WHEN size = 1 THEN hash END,
    CASE WHEN alone THEN children.found
      ELSE transform(children, (c, i) -> sha2(array_join(transform(children, (d, j) -> CASE WHEN i = j THEN d.found ELSE d.leaf END), ''), 256)) END,
    ''
  FROM {{runs}}
  UNION ALL
  SELECT c.run, n.parent, n.place, coalesce(c.subroot, CASE WHEN n.size = 1 THEN n.hash END),
    transform(c.folded, f -> sha2(concat(array_join(slice(n.children, 1, c.place), ''), f, array_join(slice(n.children, c.place + 2, {RUN}), '')), 256)),
    concat(c.above, array_join(slice(n.children, 1, c.place), ''), array_join(slice(n.children, c.place + 2, {RUN}), ''))
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT run, subroot, folded, above FROM climb WHERE parent IS NULL
"""


def prove(leaves: DataFrame) -> DataFrame:
    """Builds the manifest of ``leaves`` and proves each document against it.

    ``leaves`` has ``doc_id`` (a whole number), ``source``, ``leaf`` (the document's digest when the manifest is made) and ``found`` (its digest
    now). One row per leaf: ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (digest of all siblings on the
    way up, from left to right), ``folded_root`` (what the way up gives for ``found``) and ``verified``.

    Sources and documents are in ascending order, nulls first; rows with equal ids are leaves of their own, ordered by
    digest. The tree lies in the shared folder.
    """
    spark = leaves.sparkSession
    folder = run_dir(spark, "manifest")
    runs, nodes = build(leaves.select(F.col("doc_id").cast("long"), "source", "leaf", "found"), folder)
    top = runs.select("hash", "parent").union(nodes.select("hash", "parent")).where("parent IS NULL").first()
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # a row per run and level
    try:
        spark.sql(CLIMB, runs=runs, nodes=nodes).write.parquet(f"{folder}/climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    climbed = spark.read.parquet(f"{folder}/climbed")
    each = climbed.join(runs.select(F.col("node").alias("run"), "children"), "run").select("subroot", "above", "children", F.posexplode(F.arrays_zip("children", "folded")).alias("at", "own"))
    siblings = F.concat(F.expr("array_join(slice(children.leaf, 1, at), '')"), F.expr(f"array_join(slice(children.leaf, at + 2, {RUN}), '')"), F.col("above"))
    root = F.lit(top.hash if top else None).cast("string")
    return each.select(
        F.col("own.children.doc_id").alias("doc_id"), F.col("own.children.leaf").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), F.col("own.folded").alias("folded_root"), (F.col("own.folded") == root).alias("verified"))
