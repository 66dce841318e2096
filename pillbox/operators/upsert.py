"""Upserts into the stored catalogue, written as versioned snapshots.

Plain Parquet has no MERGE and a job must never overwrite its own input, so
an upsert computes the new table as a DataFrame (one row per URL, the last
write winning whole), writes it to a fresh version folder and only then
publishes that version by appending a pointer to the table's ``_published``
log. A failed or half-written version is never published, so readers never
see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.functions.numbers import saved_discount
from pillbox.operators.clean import clean_prices, lowest_id_per_url, repair_discount, split_valid
from pillbox.operators.order import CARD_LATEST, pick_per_key


def category_upsert(writes: DataFrame) -> DataFrame:
    """Replay category writes in id order: per URL the last write (highest id)
    replaces the row entirely. ``parent_id`` is not part of a write."""
    last = pick_per_key(writes, "url", ["id"], latest=True)
    return last.select(
        "url", "name", "slug", "image_url",
        F.lit(None).cast("long").alias("parent_id"), F.col("id").alias("written_id"))


def card_rows(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid cards, distinct rejected cards with a reason). Valid cards keep their copies, which can't
    change which card is a product's latest."""
    valid, rejects = split_valid(cards)
    return valid, rejects.dropDuplicates(["record_id"])


PRODUCT_COLUMNS = ("url", "name", "slug", "image_url", "price_current", "price_original",
                   "discount_percentage", "description", "brand", "in_stock", "prescription_required")


def card_as_product(card: DataFrame, columns=(*PRODUCT_COLUMNS, "category_url", "fetched_at")) -> DataFrame:
    """Product row written by a listing card: whole-row replacement, absent
    flags defaulted, discount recomputed unrounded. Only ``columns`` of it are
    made, from a card that may lack the others."""
    made = {
        "discount_percentage": saved_discount(F.col("price_current"), F.col("price_original")),
        "in_stock": F.coalesce(F.col("in_stock"), F.lit(True)),
        "prescription_required": F.coalesce(F.col("prescription_required"), F.lit(False)),
    }
    if "description" not in card.columns:
        made["description"] = F.lit(None).cast("string")
    return card.select(*(made.get(c, F.col(c)).alias(c) for c in columns))


def latest_cards(valid_cards: DataFrame, columns=None) -> DataFrame:
    """Latest valid card per URL, or only ``columns`` of it: latest fetch, ties to the card seen last."""
    return pick_per_key(valid_cards, "url", CARD_LATEST, latest=True, columns=columns)


def product_upsert(stored: DataFrame, valid_cards: DataFrame) -> DataFrame:
    """Merge the latest card per URL into the stored products (highest id
    per URL): a card replaces the whole row, other stored rows stay."""
    current = pick_per_key(stored, "url", ["id"], latest=True).select(*PRODUCT_COLUMNS)
    incoming = card_as_product(latest_cards(valid_cards)).select(*PRODUCT_COLUMNS)
    kept = current.join(incoming.select("url"), "url", "left_anti").withColumn("from_listing", F.lit(False))
    return incoming.withColumn("from_listing", F.lit(True)).unionByName(kept)


def publish_snapshot(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version under ``table_root`` and publish it once
    the write has committed. Returns the version's path."""
    version = new_version(table_root)
    df.write.mode("errorifexists").parquet(version)
    publish(spark, version, table_root)
    return version


def publish(spark: SparkSession, version: str, table_root: str) -> None:
    """Makes a written version the current one."""
    pointer = spark.range(1).select(
        F.lit(version).alias("path"), F.current_timestamp().alias("published_at"))
    pointer.coalesce(1).write.mode("append").json(f"{table_root}/_published")


def published_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the most recently published version of a table, if any."""
    try:
        log = spark.read.schema("path STRING, published_at TIMESTAMP").json(f"{table_root}/_published")
    except Exception:
        return None
    row = log.orderBy(F.desc("published_at")).select("path").first()
    return row[0] if row else None


# What a detail page knows better than a listing card.
DETAIL_COLUMNS = ("description", "sku", "ingredients", "dosage", "manufacturer", "rating")
REFRESHED_COLUMNS = ("url", "name", "slug", "sku", "price_current", "price_original", "discount_percentage", "description",
                     "ingredients", "dosage", "manufacturer", "brand", "category_id", "image_url", "in_stock",
                     "prescription_required", "rating")


def refreshed_products(stored: DataFrame, valid_cards: DataFrame, categories: DataFrame, details: DataFrame) -> DataFrame:
    """The product table after a crawl: the latest card replaces a stored row and brings its category; the latest
    detail record fills what it knows; impossible prices are cleared and discounts repaired.

    Each side is reduced to one row per URL before the joins."""
    own = [c for c in REFRESHED_COLUMNS if c != "url"]
    current = pick_per_key(stored.select("id", *REFRESHED_COLUMNS), "url", ["id"], latest=True).select("url", *own)
    known = lowest_id_per_url(categories.select("id", "url")).select(F.col("url").alias("category_url"), F.col("id").alias("category_id"))
    cards = card_as_product(latest_cards(valid_cards)).join(known, "category_url", "left")
    types = {f.name: f.dataType for f in current.schema}
    incoming = cards.select("url", *(F.col(c) if c in cards.columns else F.lit(None).cast(types[c]).alias(c) for c in own))
    merged = incoming.unionByName(current.join(incoming.select("url"), "url", "left_anti"))
    latest = pick_per_key(details.select("url", "scraped_at", "detail_id", *DETAIL_COLUMNS), "url", ["scraped_at", "detail_id"], latest=True)
    latest = latest.select("url", *(F.col(c).alias(f"_{c}") for c in DETAIL_COLUMNS))
    filled = merged.join(latest, "url", "left").withColumns({c: F.coalesce(f"_{c}", c) for c in DETAIL_COLUMNS})
    return repair_discount(clean_prices(filled.select(*REFRESHED_COLUMNS)))


def image_table(products: DataFrame, details: DataFrame) -> DataFrame:
    """One row per product URL and distinct image, of type ``listing`` if the product row has it, else ``detail``."""
    listed = products.select("url", "image_url", F.lit(0).alias("_kind"))
    pictured = details.select("url", F.explode("images").alias("image_url"), F.lit(1).alias("_kind")).distinct() \
        .join(products.select("url"), "url", "left_semi")
    images = listed.unionByName(pictured).where("image_url != ''").groupBy("url", "image_url").agg(F.min("_kind").alias("_kind"))
    return images.select("url", "image_url", F.when(F.col("_kind") == 0, "listing").otherwise("detail").alias("image_type"))



def new_version(root: str) -> str:
    """A folder for the next version of the tables below ``root``."""
    return f"{root}/v-{uuid.uuid4().hex}"


def written(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written as a table of its own, read back."""
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.parquet(path)
