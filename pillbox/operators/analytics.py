"""Catalogue reports: counts, price statistics, bands, top categories, quality.

Every report is one aggregate pass (partial aggregation before the shuffle)
and, where categories meet products, the products are aggregated *before*
the join, so the join sees one row per category however skewed the
products are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillbox.functions.numbers import round_half_even
from pillbox.functions.text import brand_name
from pillbox.operators.clean import clean_prices, lowest_id_per_url
from pillbox.operators.joins import category_hierarchy
from pillbox.profile import DEFAULT_PROFILE, SiteProfile


def price_band(price, profile: SiteProfile = DEFAULT_PROFILE):
    """Band label of a positive price; upper bounds are exclusive."""
    expr = None
    for label, upper in profile.price_bands:
        if upper is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        else:
            cond = price < F.lit(upper)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_bands(products: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Products priced above 0 per band: count and lowest price; empty bands
    are absent. Rows are ordered by each band's lowest price."""
    priced = products.where(F.col("price_current") > 0)
    return (
        priced.groupBy(price_band(F.col("price_current"), profile).alias("band"))
        .agg(F.count("*").alias("product_count"), F.min("price_current").alias("band_min"))
        .orderBy("band_min")
    )


def brand_names(products: DataFrame) -> DataFrame:
    """One row per product row that carries a brand name (brand, else manufacturer)."""
    return products.select(brand_name(F.col("brand"), F.col("manufacturer")).alias("name"), "url") \
        .where(F.col("name").isNotNull())


def brand_dimension(products: DataFrame) -> DataFrame:
    """Brand table: one row per distinct brand name with the number of
    distinct product URLs carrying it."""
    return brand_names(products).groupBy("name").agg(F.count_distinct("url").alias("n_products"))


def _totals(products: DataFrame) -> DataFrame:
    """One-row product figures in a single pass over the table."""
    p = F.col("price_current")
    return products.agg(
        F.count("*").alias("total_products"),
        F.count_if(p > 0).alias("products_with_price"),
        F.avg(F.when(p > 0, p)).alias("avg_positive"),
        F.min(F.when(p > 0, p)).alias("min_positive"),
        F.max(F.when(p > 0, p)).alias("max_positive"),
        F.count_if(
            F.col("name").isNotNull() & (F.col("name") != "")
            & (p.isNotNull() | F.col("price_original").isNotNull())
        ).alias("complete_rows"),
    )


def side_by_side(*frames: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates as one row, without a join.

    Each frame is widened with NULL columns for the others' columns, the
    frames are stacked, and each column keeps its one non-NULL value (a NULL
    aggregate, such as the average of nothing, stays NULL)."""
    names = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def _brand_count(products: DataFrame) -> DataFrame:
    return brand_names(products).agg(F.count_distinct("name").alias("total_brands"))


def table_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts of the category and product tables and the number of brands."""
    cats = categories.agg(F.lit("categories").alias("table_name"), F.count("*").alias("row_count"))
    prods = products.agg(F.lit("products").alias("table_name"), F.count("*").alias("row_count"))
    brands = _brand_count(products).select(F.lit("brands").alias("table_name"),
                                          F.col("total_brands").alias("row_count"))
    return cats.unionByName(prods).unionByName(brands)


def price_summary(products: DataFrame) -> DataFrame:
    """Count, average, minimum and maximum of positive current prices."""
    priced = products.where(F.col("price_current") > 0)
    return priced.agg(
        F.count("*").alias("total_products"),
        F.count("price_current").alias("products_with_price"),
        F.avg("price_current").alias("avg_price"),
        F.min("price_current").alias("min_price"),
        F.max("price_current").alias("max_price"),
    )


def catalogue_stats(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Headline figures: table totals, priced products and their average price."""
    t = _totals(products)
    c = categories.agg(F.count("*").alias("total_categories"))
    b = _brand_count(products)
    return side_by_side(c, t, b).select(
        "total_categories", "total_products", "total_brands", "products_with_price",
        F.coalesce(F.col("avg_positive"), F.lit(0.0)).alias("avg_price"),
    )


def data_quality(products: DataFrame) -> DataFrame:
    """Completeness and price coverage in percent; both 0 on an empty table."""
    t = _totals(products)
    return t.select(
        F.coalesce(F.try_divide(F.col("complete_rows") * 100.0, F.col("total_products")), F.lit(0.0))
        .alias("completeness"),
        F.coalesce(F.try_divide(F.col("products_with_price") * 100.0, F.col("total_products")), F.lit(0.0))
        .alias("price_coverage"),
    )


def report_figures(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Figures of the catalogue report: totals, priced products, average price,
    completeness and price coverage, in one row."""
    t = _totals(products)
    c = categories.agg(F.count("*").alias("total_categories"))
    b = _brand_count(products)
    return side_by_side(c, t, b).select(
        "total_categories", "total_products", "total_brands", "products_with_price",
        F.coalesce(F.col("avg_positive"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.try_divide(F.col("complete_rows") * 100.0, F.col("total_products")), F.lit(0.0))
        .alias("completeness"),
        F.coalesce(F.try_divide(F.col("products_with_price") * 100.0, F.col("total_products")), F.lit(0.0))
        .alias("price_coverage"),
    )


def products_per_category(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Stored products per stored category (direct members, duplicate product
    rows counted); 0 for an empty category."""
    counts = products.where(F.col("category_id").isNotNull()) \
        .groupBy(F.col("category_id").alias("cid")).agg(F.count("*").alias("n"))
    return categories.join(counts, categories["id"] == counts["cid"], "left").select(
        F.col("id").alias("category_id"), "name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("product_count"),
    )


def top_categories(categories: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most products, ties to the lower id."""
    top = products_per_category(categories, products) \
        .orderBy(F.desc("product_count"), F.asc("category_id")).limit(n)
    w = Window.orderBy(F.desc("product_count"), F.asc("category_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "category_id", "name",
                      "product_count")


def _money(x):
    """Two-decimal display of a price; 'N/A' when missing or 0."""
    return F.when(x.isNull() | (x == 0), F.lit("N/A")).otherwise(
        F.format_string("%.2f", round_half_even(x, 2)))


def summary_report(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Summary sheet as ordered (position, label, value) rows."""
    t = _totals(products)
    c = categories.agg(F.count("*").alias("total_categories"))
    b = _brand_count(products)
    one = side_by_side(c, t, b)
    def row(pos, label, value):
        return F.struct(F.lit(pos).alias("position"), F.lit(label).alias("label"), value.alias("value"))

    rows = F.array(
        row(1, "Categories", F.col("total_categories").cast("string")),
        row(2, "Products", F.col("total_products").cast("string")),
        row(3, "Brands", F.col("total_brands").cast("string")),
        row(4, "Product Statistics", F.lit("")),
        row(5, "Total Products", F.col("products_with_price").cast("string")),
        row(6, "Products with Price", F.col("products_with_price").cast("string")),
        row(7, "Average Price (Rs.)", _money(F.col("avg_positive"))),
        row(8, "Min Price (Rs.)", _money(F.col("min_positive"))),
        row(9, "Max Price (Rs.)", _money(F.col("max_positive"))),
    )
    return one.select(F.inline(rows)).select(
        F.col("position").cast("int"), "label", "value")


def analytics_report(categories: DataFrame, products: DataFrame,
                     profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Analytics sheet: top ten categories, a blank row, then the price bands,
    as ordered (position, section, metric, value) rows."""
    top = top_categories(categories, products).select(
        F.lit(1).alias("block"), F.col("rank").cast("double").alias("k"), F.lit("top_categories").alias("section"),
        F.col("name").alias("metric"), F.col("product_count").cast("string").alias("value"))
    bands = price_bands(products, profile).select(
        F.lit(4).alias("block"), F.col("band_min").cast("double").alias("k"), F.lit("price_bands").alias("section"),
        F.col("band").alias("metric"), F.col("product_count").cast("string").alias("value"))
    fixed = categories.sparkSession.createDataFrame(
        [(0, 0.0, "top_categories", "Top Categories by Product Count", ""), (2, 0.0, "", "", ""),
         (3, 0.0, "price_bands", "Price Range Distribution", "")],
        "block INT, k DOUBLE, section STRING, metric STRING, value STRING")
    # At most 10 + 5 + 3 rows meet in the numbering window.
    rows = fixed.unionByName(top).unionByName(bands)
    w = Window.orderBy("block", "k")
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "section", "metric", "value").select(
        F.col("position").cast("int"), "section", "metric", "value").orderBy("position")


def brand_share_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each brand's products, share, average price and availability, per category with its subcategories and for the
    whole shop (scope ``ALL``), with the brand's rank by products.

    Products are summed per category and brand before they are handed to the wider scopes."""
    kept = clean_prices(lowest_id_per_url(products.select("id", "url", "brand", "manufacturer", "category_id", "price_current", "price_original", "in_stock")))
    named = kept.withColumn("brand", brand_name(F.col("brand"), F.col("manufacturer"))).where(F.col("brand").isNotNull())
    summed = named.groupBy("category_id", "brand").agg(
        F.count("*").alias("n"), F.count("price_current").alias("priced"), F.sum("price_current").alias("paid"), F.count_if("in_stock").alias("stocked"))
    above = category_hierarchy(categories).select("url", "parent_url")
    scopes = categories.select(F.col("id").alias("category_id"), "url").join(above, "url")
    # A null is no scope; a category is never its own parent.
    wider = F.array_compact(F.array(F.lit("ALL"), F.col("url"), F.col("parent_url")))
    spread = summed.join(scopes, "category_id", "left").withColumn("scope", F.explode(wider))
    brands = spread.groupBy("scope", "brand").agg(*(F.sum(c).alias(c) for c in ("n", "priced", "paid", "stocked")))
    scope = Window.partitionBy("scope")
    return brands.select(
        "scope", "brand", F.col("n").alias("n_products"), (100 * F.col("n") / F.sum("n").over(scope)).alias("share_pct"),
        F.when(F.col("priced") > 0, F.col("paid") / F.col("priced")).alias("avg_price"), (100 * F.col("stocked") / F.col("n")).alias("in_stock_pct"),
        F.rank().over(scope.orderBy(F.desc("n"))).cast("long").alias("rank"))
