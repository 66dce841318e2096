"""Whole runs over the page feed, and what they publish."""

import os

import pytest
from pyspark.sql import functions as F

from pillbox.operators import listings as L
from pillbox.operators import upsert as U
from pillbox.operators.parse import parse_pages
from pillbox.plans import page_jobs as PG
from pillbox.plans import pipelines, publish_jobs, store_jobs
from pillbox.sources import export, tables


def test_card_selectors_in_order(spark):
    # A made-up page: a link in a card element, a product link after it, and one without a name.
    body = """<div class="product-card"><a href="/brand/x">Brand X</a><a href="/p/one">Item one</a></div>
      <div class="product-item"><a href="/offers">Offers</a><a>No link</a><a href="">Empty</a></div><a href="/p/two"><img src="x"></a><a href="/other">Else</a>"""
    page = parse_pages(spark.createDataFrame([(1, body)], "fetch_id long, html string"))
    got = [(r.href, r.selector_rank) for r in L.cards(page, containers=True).orderBy("pos").collect()]
    assert got == [("/p/one", 0), ("/p/two", 0), ("/offers", 1), ("/brand/x", 2)]
    assert [r.href for r in L.cards(page).orderBy("pos").collect()] == ["/p/one", "/p/two"]


def test_a_renamed_column_fails(spark, sf001, tmp_path):
    pages = spark.read.parquet(os.path.join(sf001, "shop_pages.parquet")).withColumnRenamed("html", "body")
    pages.limit(3).write.parquet(str(tmp_path / "shop_pages.parquet"))
    with pytest.raises(ValueError, match="html"):
        tables.shop_pages(spark, str(tmp_path))


def test_rejects_can_be_read_back(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(store_jobs, "run_dir", lambda spark, name: str(tmp_path / name))
    rows = store_jobs.validate_rows(spark, sf001)
    rejects = spark.read.parquet(str(tmp_path / "validate_rows" / "valid=false"))
    assert rejects.count() == rows.where("NOT valid").count() > 0
    assert rejects.where("reason IS NULL OR record_id IS NULL").count() == 0 and "category_url" in rejects.columns


def test_discovery_needs_no_home_page_for_the_letters(spark, sf001, tmp_path):
    spark.read.parquet(os.path.join(sf001, "shop_pages.parquet")).where("url LIKE '%/p/%'").write.parquet(str(tmp_path / "shop_pages.parquet"))
    found = PG.category_discovery(spark, str(tmp_path)).collect()
    assert len(found) == 26 and {r.source for r in found} == {"a-z-medicine"}


def test_basic_run_merges_products_into_the_stored_table(spark, sf001):
    products = pipelines.catalogue_basic_build(spark, sf001)
    stored = tables.product_rows(spark, sf001)
    assert products.where("from_listing").count() > 0
    assert products.count() == products.select("url").union(stored.select("url")).distinct().count()
    assert products.where("from_listing AND (name IS NULL OR url NOT LIKE '%/p/%')").count() == 0


def test_full_run(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(pipelines, "run_dir", lambda spark, name: str(tmp_path / name))
    built = pipelines.catalogue_build(spark, sf001).first()
    root = str(tmp_path / "catalogue_build")
    version = U.published_version(spark, root + "/catalogue")
    products, categories, images = (spark.read.parquet(f"{version}/{t}") for t in ("products", "categories", "product_images"))
    listings = spark.read.parquet(root + "/listings")
    assert built.products_found == listings.count() > built.products_detailed > 0
    # Subcategories and filtered lists are listed too, and each category once.
    frontier = spark.read.parquet(root + "/frontier")
    assert listings.select("category_url").distinct().join(frontier.where("hop = 1"), F.col("category_url") == F.col("url")).count() > 0
    assert listings.where("category_url LIKE '%?%'").count() > 0
    assert frontier.count() == frontier.select("url").distinct().count()
    # New and stored rows together, one per URL; stored categories keep their ids.
    for table, stored in ((products, tables.product_rows(spark, sf001)), (categories, tables.category_rows(spark, sf001))):
        assert table.count() == table.select("url").distinct().count() >= stored.select("url").distinct().count()
    kept = tables.category_rows(spark, sf001).groupBy("url").agg(F.min("id").alias("old"))
    assert categories.join(kept, "url").where("id != old").count() == 0
    linked = products.join(listings.select("url").distinct(), "url")
    assert linked.where("category_id IS NULL").count() == 0
    assert images.join(products, "url", "left_anti").count() == 0
    assert pipelines.run_summary(spark, sf001).first() == built


def test_a_failed_write_publishes_nothing(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(publish_jobs, "run_dir", lambda spark, name: str(tmp_path / name))

    def fail(*args):
        raise OSError("disk full")

    monkeypatch.setattr(export, "write_xml", fail)
    with pytest.raises(OSError):
        publish_jobs.catalogue_refresh(spark, sf001)
    assert U.published_version(spark, str(tmp_path / "catalogue_refresh")) is None
