"""Cleaning of the stored catalogue: dedup, impossible prices, discounts, row rules.

Cleaning is a chain of ``DataFrame -> DataFrame`` steps. Each step is
idempotent, so running the whole chain on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.functions.numbers import cleaned_discount
from pillbox.operators.order import pick_per_key
from pillbox.profile import DEFAULT_PROFILE, SiteProfile


def lowest_id_per_url(rows: DataFrame) -> DataFrame:
    """One stored row per URL (byte for byte): the row with the lowest id, whole."""
    return pick_per_key(rows, "url", ["id"])


def dedup_products(products: DataFrame) -> DataFrame:
    return lowest_id_per_url(products)


def dedup_categories(categories: DataFrame) -> DataFrame:
    return lowest_id_per_url(categories)


def clean_prices(products: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clear prices that are <= floor or > ceiling; the row and its discount stay."""
    def ok(c):
        col = F.col(c)
        return F.when((col > profile.price_floor) & (col <= profile.price_ceiling), col)

    return products.withColumns({
        "price_current": ok("price_current"),
        "price_original": ok("price_original"),
    })


def repair_discount(products: DataFrame) -> DataFrame:
    """Where both prices are known, recompute the discount (two places, halves
    away from zero) or set it NULL; rows with a missing price keep theirs."""
    cur, orig = F.col("price_current"), F.col("price_original")
    return products.withColumn(
        "discount_percentage",
        F.when(cur.isNotNull() & orig.isNotNull(), cleaned_discount(cur, orig))
        .otherwise(F.col("discount_percentage")),
    )


def clean_products(products: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Product cleaning in order: lowest id per URL, impossible prices cleared,
    discounts repaired."""
    return products.transform(dedup_products).transform(clean_prices, profile).transform(repair_discount)


def clean_catalogue(products: DataFrame, categories: DataFrame,
                    profile: SiteProfile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame]:
    """Clean both stored tables: products as above, categories deduplicated."""
    return clean_products(products, profile), dedup_categories(categories)


def reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: 'missing_url', else 'missing_name', else NULL (valid).
    Empty or blank names are valid; only NULL breaks the rule."""
    return df.withColumn(
        "reason",
        F.when(F.col("url").isNull(), F.lit("missing_url"))
        .when(F.col("name").isNull(), F.lit("missing_name")),
    ).withColumn("valid", F.col("reason").isNull())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their reason)."""
    tagged = reject_reason(df)
    return tagged.where("valid").drop("reason", "valid"), tagged.where(~F.col("valid")).drop("valid")
