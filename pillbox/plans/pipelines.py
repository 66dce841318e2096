"""Whole runs: fetched pages to a published, cleaned and exported catalogue.

A run is a chain of the operators in this package. Each stage writes its
result into the run's folder and the next stage reads that written table,
so the lineage is cut at every stage boundary: a lost executor recomputes
one stage from files, not the whole run, and the page parse runs once per
stage input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators import clean
from pillbox.operators import details as D
from pillbox.operators import upsert as U
from pillbox.operators.analytics import side_by_side
from pillbox.operators.order import limit_per_category, medicine_filter, pick_per_key
from pillbox.plans import page_jobs as PG
from pillbox.plans.publish_jobs import refresh_catalogue
from pillbox.profile import DEFAULT_PROFILE
from pillbox.runtime import run_dir
from pillbox.sources import export as X
from pillbox.sources import pages as P
from pillbox.sources import tables

SUMMARY_SCHEMA = ("categories_discovered BIGINT, products_found BIGINT, products_detailed BIGINT, "
                  "crawl_start TIMESTAMP, crawl_end TIMESTAMP, duration INTERVAL DAY TO SECOND")


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a stage's result and continue from the written table."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def product_pages_for(spark: SparkSession, data_dir: str, urls: DataFrame, tags=None, classed: bool = False) -> DataFrame:
    """Latest successful fetch of each wanted product URL, parsed (a URL with no page yields nothing). ``tags`` and
    ``classed`` are as in ``page_jobs.parsed``."""
    wanted = urls.select("url").distinct()
    fetches = PG.product_fetches(spark, data_dir)
    # The wanted URLs meet the small key columns only; bodies are then kept
    # by the winning fetch ids (see ``page_jobs.latest_per_url``).
    winners = PG.latest_fetch_ids(fetches.select("fetch_id", "url", "fetched_at").join(wanted, "url", "left_semi"))
    return PG.parsed(fetches.select("fetch_id", "url", "fetched_at", "html").join(winners, "fetch_id", "left_semi"),
                     tags=tags, classed=classed)


def detail_pages_for(spark: SparkSession, data_dir: str, urls: DataFrame) -> DataFrame:
    """Nested detail records of the latest pages of the wanted product URLs."""
    return D.detail_records(product_pages_for(spark, data_dir, urls, D.DETAIL_TAGS, classed=True)).withColumnRenamed("fetched_at", "scraped_at")


def _listing_cards(listings: DataFrame) -> DataFrame:
    """Listing rows in the stored-card shape (record id from the crawl order)."""
    return listings.select(
        F.xxhash64("url", "category_url", "fetched_at", "page_no", "pos").alias("record_id"),
        "name", "url", "slug", "image_url", "price_current", "price_original", "discount_percentage",
        "in_stock", "prescription_required", "brand", "rating", "category_name", "category_url", "fetched_at",
        F.lit(0).cast("long").alias("category_ord"), "page_no", "selector_rank", "pos")


def run_summary_of(spark: SparkSession, data_dir: str, categories: DataFrame, listings: DataFrame,
                   details: DataFrame) -> DataFrame:
    crawl = P.successful(tables.shop_pages(spark, data_dir)).agg(
        F.min("fetched_at").alias("crawl_start"), F.max("fetched_at").alias("crawl_end"))
    counts = side_by_side(categories.agg(F.count("*").alias("categories_discovered")),
                          listings.agg(F.count("*").alias("products_found")),
                          details.agg(F.count_distinct("url").alias("products_detailed")), crawl)
    return counts.select(
        "categories_discovered", "products_found", "products_detailed", "crawl_start", "crawl_end",
        (F.col("crawl_end") - F.col("crawl_start")).alias("duration"))


def _crawl(spark: SparkSession, data_dir: str, root: str, with_details: bool) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The extraction stages of a run, each written below ``root``: discovered categories, those and their
    subcategories by URL, all listings, and details of the medicines among them."""
    found = _stage(spark, PG.category_discovery(spark, data_dir), root + "/discovered")
    frontier = pick_per_key(PG.frontier_of(spark, data_dir, found), "url", ["hop", "selector_rank", "pos", "parent_url"])
    frontier = _stage(spark, frontier, root + "/frontier")
    listings = _stage(spark, PG.listing_extraction(spark, data_dir, cap=0, categories=frontier), root + "/listings")
    if with_details:
        details = detail_pages_for(spark, data_dir, medicine_filter(_listing_cards(listings)))
        details = _stage(spark, details.withColumn("detail_id", F.col("fetch_id")), root + "/details")
    else:
        details = spark.createDataFrame([], tables.DETAIL_RECORDS)
    return found, frontier, listings, details


def merged_categories(stored: DataFrame, frontier: DataFrame) -> DataFrame:
    """The category table after a run: a category found again replaces its stored row but keeps its id, so that
    products stay linked; a new one gets an id from its URL; the others stay."""
    old = clean.dedup_categories(stored)
    known = old.select("url", F.col("id").alias("_id"))
    ids = frontier.select("url", "name", "slug", "image_url", "parent_url").join(known, "url", "left").withColumn("id", F.coalesce("_id", F.xxhash64("url")))
    parents = ids.select(F.col("url").alias("parent_url"), F.col("id").alias("parent_id"))
    new = ids.join(parents, "parent_url", "left").withColumn("scraped_at", F.current_timestamp()).select(*old.columns)
    return new.unionByName(old.join(new.select("url"), "url", "left_anti"))


def catalogue_build(spark: SparkSession, data_dir: str, with_details: bool = True) -> DataFrame:
    """Whole run: discover categories and their subcategories, extract all
    paginated listings, optionally detail the medicines, merge everything
    into the stored catalogue, clean, publish and export it, and return the run summary."""
    root = run_dir(spark, "catalogue_build")
    found, frontier, listings, details = _crawl(spark, data_dir, root, with_details)
    categories = _stage(spark, merged_categories(tables.category_rows(spark, data_dir), frontier), root + "/merged_categories")
    refresh_catalogue(spark, root + "/catalogue", tables.product_rows(spark, data_dir), categories, _listing_cards(listings), details)
    if with_details:
        X.write_details(details, root + "/exports/details")
    return _stage(spark, run_summary_of(spark, data_dir, found, listings, details), root + "/run_summary")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a run over the page feed finds, counted from its extraction stages; nothing is merged or exported."""
    found, _, listings, details = _crawl(spark, data_dir, run_dir(spark, "run_summary"), with_details=True)
    return run_summary_of(spark, data_dir, found, listings, details)


def catalogue_basic_build(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Basic run: home-page categories, the first listing page of each
    category capped at ``cap`` products, detail fields merged over the
    listing fields, upserted into the stored products and exported without cleaning."""
    root = run_dir(spark, "catalogue_basic_build")
    cats = PG.categories_basic(spark, data_dir).select(F.col("name").alias("category_name"), F.col("url").alias("category_url"))
    first_pages = PG.category_landing_pages(spark, data_dir).join(cats.select(F.col("category_url").alias("url")), "url", "left_semi")
    cards = PG.L.basic_cards(PG.parsed(first_pages)).withColumnsRenamed({"url": "category_url", "product_url": "url"})
    capped = limit_per_category(cards, cap, order=("pos",)).join(cats, "category_url")
    listings = _stage(spark, capped.select("*", F.lit(1).alias("page_no"), F.lit(0).alias("selector_rank")), root + "/listings")
    details = PG.basic_details(product_pages_for(spark, data_dir, listings))
    details = _stage(spark, details, root + "/details").drop("fetch_id", "images").alias("d")

    def over(c: str) -> Column:
        """The detail page's value, else the card's."""
        return F.coalesce(F.col(f"d.{c}"), F.col(f"c.{c}")).alias(c)

    merged = listings.alias("c").join(details, "url", "left").select(
        "url", over("name"), "c.slug", "c.image_url", over("price_current"), over("price_original"), "d.in_stock",
        "d.prescription_required", "d.brand", "d.description", "category_url", "c.fetched_at", "c.page_no", "c.selector_rank", "c.pos",
        F.lit(0).cast("long").alias("category_ord"), F.xxhash64("category_url", "c.pos").alias("record_id"))
    products = U.product_upsert(tables.product_rows(spark, data_dir), merged)
    products = spark.read.parquet(U.publish_snapshot(spark, products, root + "/products"))
    X.write_csv(products, root + "/exports/csv/products", normalise=False)
    X.write_json_lines(products, root + "/exports/json/products", trim=False)
    return products


def medicine_detail_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail stage: medicine-looking cards, their product pages, one nested
    detail record each, written as JSON Lines and read back."""
    root = run_dir(spark, "medicine_detail_run")
    medicines = medicine_filter(tables.listing_records(spark, data_dir), DEFAULT_PROFILE)
    details = detail_pages_for(spark, data_dir, medicines)
    X.write_details(details, root + "/details")
    return spark.read.schema(details.schema).json(root + "/details")
