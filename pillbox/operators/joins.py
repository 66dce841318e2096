"""Joins of the catalogue: links to pages, cards to categories, details over
cards, categories to products, the category hierarchy and the image table.

Joins are equi-joins left to Catalyst and adaptive execution: a side that
turns out small at run time is broadcast from its measured size, and a
skewed partition of a sort-merge join is split. Where one side can be
reduced to one row per key first (counts, latest record), it is, so the
join never meets a hot key in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.operators.clean import lowest_id_per_url
from pillbox.operators.order import CARD_LATEST, pick_per_key


def follow_links(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair every distinct URL with its successful fetches: number of distinct
    fetches, whether there is one, and the latest fetch time."""
    fetched = (
        pages.where(F.col("status") < 400)
        .select("url", "fetch_id", "fetched_at")
        .groupBy("url")
        .agg(F.count_distinct("fetch_id").alias("fetches"), F.max("fetched_at").alias("latest_fetched_at"))
    )
    wanted = urls.select("url").distinct()
    return wanted.join(fetched, "url", "left").select(
        "url",
        F.coalesce(F.col("fetches"), F.lit(0)).cast("long").alias("fetches"),
        (F.coalesce(F.col("fetches"), F.lit(0)) > 0).alias("has_page"),
        "latest_fetched_at",
    )


def tag_category(cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the stored category (lowest id per URL) to each distinct card by
    its category URL; cards are never dropped or repeated."""
    cats = lowest_id_per_url(categories).select(
        F.col("url").alias("category_url"), F.col("id").alias("category_id"),
        F.col("name").alias("stored_name"))
    return cards.dropDuplicates(["record_id"]).join(cats, "category_url", "left")


def latest_details(details: DataFrame, columns=None) -> DataFrame:
    """The latest detail record per URL (latest scrape, ties to larger id), or only ``columns`` of it."""
    return pick_per_key(details, "url", ["scraped_at", "detail_id"], latest=True, columns=columns)


# What a detail record says better than a card, and what only it says.
OVERLAID = ("name", "price_current", "price_original", "discount_percentage", "in_stock", "prescription_required")
DETAIL_ONLY = ("description", "manufacturer", "ingredients", "dosage", "sku", "rating")


def merge_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Overlay each product's latest detail on its latest listing card.

    Detail values win where present (an empty string counts as present);
    detail-only columns are NULL without a detail; products without a detail
    are kept."""
    c = cards.where(F.col("url").isNotNull() & F.col("name").isNotNull())
    c = pick_per_key(c, "url", CARD_LATEST, latest=True, columns=("url", *OVERLAID)).alias("c")
    d = latest_details(details, ("url", "detail_id", *OVERLAID, *DETAIL_ONLY)).alias("d")
    j = c.join(d, F.col("c.url") == F.col("d.url"), "left")
    return j.select(
        "c.url",
        *(F.coalesce(f"d.{col}", f"c.{col}").alias(col) for col in OVERLAID),
        *(f"d.{col}" for col in DETAIL_ONLY),
        F.col("d.detail_id").isNotNull().alias("has_detail"),
    )


def category_product_join(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with each of its products; an empty category gives one
    row with NULL product columns.

    Planned as an inner join plus the categories with no product (an anti
    join against the distinct product category ids) instead of one left
    outer join: the big, possibly skewed product side can then be split or
    broadcast against, which a left outer join with products on the right
    does not allow.
    """
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    prods = products.where(F.col("category_id").isNotNull()).select(
        "category_id", F.col("id").alias("product_id"), F.col("url").alias("product_url"))
    matched = cats.join(prods, "category_id", "inner")
    used = prods.select("category_id").distinct()
    empty = cats.join(used, "category_id", "left_anti").select(
        "category_id", "category_name",
        F.lit(None).cast("long").alias("product_id"), F.lit(None).cast("string").alias("product_url"))
    return matched.unionByName(empty)


def category_hierarchy(categories: DataFrame) -> DataFrame:
    """Each category (lowest id per URL) with its parent's URL and name; no
    parent when parent_id is NULL, unknown or points to the same URL."""
    kids = lowest_id_per_url(categories).select("url", "id", "parent_id").alias("k")
    parents = categories.select("id", "url", "name").alias("p")
    j = kids.join(parents, F.col("k.parent_id") == F.col("p.id"), "left")
    ok = F.col("p.id").isNotNull() & (F.col("p.url") != F.col("k.url"))
    return j.select(
        F.col("k.url").alias("url"), F.col("k.id").alias("id"),
        F.when(ok, F.col("p.url")).alias("parent_url"),
        F.when(ok, F.col("p.name")).alias("parent_name"),
        F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("depth"),
    )


def product_images(products: DataFrame, details: DataFrame) -> DataFrame:
    """Image table: one row per product (lowest id per URL), image and type,
    'listing' for the stored image, 'detail' for every detail-page image."""
    prods = lowest_id_per_url(products).select("url", F.col("id").alias("product_id"), "image_url")
    listing = prods.where(F.col("image_url").isNotNull() & (F.col("image_url") != "")).select(
        "product_id", "image_url", F.lit("listing").alias("image_type"))
    detail_imgs = details.select("url", F.explode("images").alias("image_url")).distinct()
    detail = detail_imgs.join(prods.select("url", "product_id"), "url", "inner").select(
        "product_id", "image_url", F.lit("detail").alias("image_type"))
    return listing.unionByName(detail).distinct()
