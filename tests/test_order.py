"""Exact ranks within groups, checked against a brute-force ranking."""

from pyspark.sql import functions as F

from pillbox.operators.order import limit_per_category, pick_per_key, rank_within
from pillbox.plans import store_jobs as J
from tests.oracle import assert_same


def _brute_ranks(rows, group, order):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[group], []).append(r)
    out = {}
    for members in by_group.values():
        for i, r in enumerate(sorted(members, key=lambda r: tuple(r[c] for c in order)), start=1):
            out[r["id"]] = i
    return out


def test_rank_within_splits_a_hot_group(spark):
    # One hot group holds most rows; a NULL group and single-row groups are odd cases.
    rows = [{"id": i, "g": "hot", "o": (i * 7919) % 5003} for i in range(5000)]
    rows += [{"id": 5000 + i, "g": f"cold{i % 5}", "o": i} for i in range(40)]
    rows += [{"id": 6000 + i, "g": None, "o": 10 - i} for i in range(3)]
    df = spark.createDataFrame(rows, "id INT, g STRING, o INT")
    # Small test input would be merged into one partition; keep the ranges
    # apart so the hot group really spans several partitions.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        ranked = rank_within(df, "g", ["o", "id"], "rank")
        got = {r["id"]: r["rank"] for r in ranked.collect()}
        parts = (df.repartitionByRange(F.col("g"), F.col("o"), F.col("id"))
                 .where(F.col("g") == "hot").select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.unset(key)
    assert parts > 1
    assert got == _brute_ranks(rows, "g", ["o", "id"])


def test_uncapped_limit_ranks_every_card(spark, sf001):
    got = J.limit_per_category(spark, sf001, n=0)
    assert_same(got, sf001, J.LIMIT_PER_CATEGORY_SQL.replace("rank <= 20", "TRUE"))


def test_large_cap_takes_the_distributed_rank(spark, sf001):
    got = J.limit_per_category(spark, sf001, n=1500)
    assert_same(got, sf001, J.LIMIT_PER_CATEGORY_SQL.replace("rank <= 20", "rank <= 1500"))


def test_small_cap_matches_uncapped_prefix(spark):
    rows = [{"record_id": i, "category_url": "c" if i % 4 else "d", "url": f"u{i}", "fetched_at": i % 9,
             "page_no": 1, "selector_rank": 0, "pos": i} for i in range(300)]
    df = spark.createDataFrame(rows, "record_id LONG, category_url STRING, url STRING, fetched_at INT, "
                                     "page_no INT, selector_rank INT, pos INT")
    capped = {r["record_id"]: r["rank"] for r in limit_per_category(df, 20).collect()}
    full = {r["record_id"]: r["rank"] for r in limit_per_category(df, 0).collect() if r["rank"] <= 20}
    assert capped == full and len(capped) == 40


def test_picked_rows_keep_columns_null_keys_and_partitioning(spark):
    rows = [("a", 1, "x", 5), ("a", 2, None, 6), (None, 3, "y", 7), (None, 4, "z", None), ("", None, "w", 8)]
    df = spark.createDataFrame(rows, "url STRING, id INT, name STRING, price INT").select("id", "url", "name", "price")
    last, first = pick_per_key(df, "url", ["id"], latest=True), pick_per_key(df, ["url"], ["id"])
    assert last.columns == first.columns == df.columns
    assert {tuple(r) for r in last.collect()} == {(2, "a", None, 6), (4, None, "z", None), (None, "", "w", 8)}
    assert {tuple(r) for r in first.collect()} == {(1, "a", "x", 5), (3, None, "y", 7), (None, "", "w", 8)}
    few = pick_per_key(df, "url", ["id"], latest=True, columns=("price", "url"))
    assert {tuple(r) for r in few.collect()} == {(6, "a"), (None, None), (8, "")}
    plan = few.hint("merge").join(first, "url")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
