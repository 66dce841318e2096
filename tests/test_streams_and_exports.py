"""Streams equal their batch jobs, also across a restart; sinks round-trip."""

import tempfile

from pyspark.sql import functions as F

from pillbox.operators import upsert as U
from pillbox.plans import page_jobs, publish_jobs, stream_jobs
from pillbox.sources import pages as P
from pillbox.sources import tables
from pillbox.streaming import feeds


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def write_parts(df, folder, n, which):
    """Write parts ``which`` of ``df`` split ``n`` ways, one folder per part,
    as a feed that delivers them one after another."""
    parts = df.withColumn("_part", F.abs(F.xxhash64("*")) % n)
    for k in which:
        parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/part{k}")


def test_stream_page_ingest_equals_batch_and_survives_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="pillbox-src-")
    out = tempfile.mkdtemp(prefix="pillbox-out-")
    feed = tables.shop_pages(spark, sf001)
    # the first run sees two parts of the feed; the restart from the same
    # checkpoint sees two more arrive
    write_parts(feed, src, 4, [0, 1])
    feeds.ingest_pages(spark, src + "/*", out, files_per_batch=1)
    write_parts(feed, src, 4, [2, 3])
    feeds.ingest_pages(spark, src + "/*", out, files_per_batch=1)
    got = feeds.ingested_pages(spark, out)
    ok, failed = P.ingest(feed, with_body=False)
    cols = ["fetch_id", "url", "fetched_at", "status", "content_type", "kind"]
    assert rows(got, cols) == rows(ok, cols)
    assert got.count() == got.select("fetch_id").distinct().count()
    back_failed = spark.read.parquet(f"{out}/failed").drop("batch_id")
    assert rows(back_failed, ["fetch_id", "status"]) == rows(failed, ["fetch_id", "status"])


def test_product_stream_equals_batch_upsert(spark, odd):
    streamed = stream_jobs.product_stream_upsert(spark, odd)
    valid, _ = U.card_rows(tables.listing_records(spark, odd))
    batch = U.card_as_product(U.latest_cards(valid))
    cols = list(feeds.PRODUCT_STREAM_COLUMNS)
    assert rows(streamed, cols) == rows(batch, cols)


def test_product_stream_restart_keeps_latest(spark, sf001):
    src = tempfile.mkdtemp(prefix="pillbox-src-")
    out = tempfile.mkdtemp(prefix="pillbox-out-")
    cards = tables.listing_records(spark, sf001)
    write_parts(cards, src, 3, [0, 1])
    feeds.upsert_products(spark, src + "/*", out, files_per_batch=1)
    write_parts(cards, src, 3, [2])
    feeds.upsert_products(spark, src + "/*", out, files_per_batch=1)
    valid, rejects = U.card_rows(cards)
    batch = U.card_as_product(U.latest_cards(valid))
    cols = list(feeds.PRODUCT_STREAM_COLUMNS)
    assert rows(feeds.current_products(spark, out), cols) == rows(batch, cols)
    # Every batch wrote a whole table: no product goes missing from one to the next.
    snapshots = spark.read.parquet(out + "/products").groupBy("url").agg(F.min("batch_id").alias("first"), F.count("*").alias("n"))
    last = spark.read.parquet(out + "/products").agg(F.max("batch_id")).first()[0]
    assert last > 0 and snapshots.where(F.col("n") != last - F.col("first") + 1).count() == 0
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.select("record_id").distinct().count() == rejects.count()


def test_stream_progress_counts(spark, sf001):
    got = {r["stage"]: (r["pages"], r["last_finished_at"]) for r in stream_jobs.stream_progress(spark, sf001).collect()}
    prog = tables.crawl_progress(spark, sf001)
    want = {r["stage"]: (r["p"], r["m"]) for r in prog.groupBy("stage").agg(
        F.count_distinct("fetch_id").alias("p"), F.max("finished_at").alias("m")).collect()}
    assert got == want


def test_page_ingest_matches_rules(spark, odd):
    got = page_jobs.page_ingest(spark, odd)
    assert got.count() == got.select("fetch_id").distinct().count()
    assert got.where("status >= 400").count() == 0
    bad = got.where(F.col("content_type").isNull() | ~F.col("kind").isin("html", "xml"))
    assert bad.count() == 0


def test_csv_round_trip_normalises_text(spark, odd):
    back = publish_jobs.export_csv(spark, odd)
    src = tables.product_rows(spark, odd)
    assert back.count() == src.count()
    names = {int(r["id"]): r["name"] for r in back.collect()}
    for r in src.select("id", "name", "brand").collect():
        want = " ".join((r["name"] or "").split())
        assert names[r["id"]] == want


def test_json_round_trip_trims_and_drops_nulls(spark, odd):
    back = {r["id"]: r for r in publish_jobs.export_json(spark, odd).collect()}
    for r in tables.category_rows(spark, odd).collect():
        b = back[r["id"]]
        assert b["name"] == r["name"].strip()
        assert b["parent_id"] == r["parent_id"]
        assert (b["image_url"] is None) == (r["image_url"] is None)


def test_xml_round_trip(spark, odd):
    back = {r["id"]: r for r in publish_jobs.export_xml(spark, odd).collect()}
    src = tables.product_rows(spark, odd).collect()
    assert len(back) == len(src)
    for r in src:
        assert back[r["id"]]["price_current"] == r["price_current"]
        assert back[r["id"]]["url"] == r["url"]


def test_upsert_snapshot_is_published(spark, odd):
    got = publish_jobs.category_upsert(spark, odd)
    src = tables.category_rows(spark, odd)
    assert got.count() == src.select("url").distinct().count()
    assert got.where(F.col("parent_id").isNotNull()).count() == 0


def test_clean_export_manifest(spark, odd):
    m = {(r["format"], r["table_name"]): r["row_count"] for r in publish_jobs.catalogue_clean_export(spark, odd).collect()}
    n_products = tables.product_rows(spark, odd).select("url").distinct().count()
    n_categories = tables.category_rows(spark, odd).select("url").distinct().count()
    for fmt in ("csv", "json", "xml"):
        assert m[(fmt, "products")] == n_products
        assert m[(fmt, "categories")] == n_categories
