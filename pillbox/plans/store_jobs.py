"""Jobs over the stored catalogue tables and extracted records.

Each job takes a SparkSession and the folder holding the tables, reads what
it needs with declared schemas and returns the result DataFrame. The
``*_SQL`` constants beside a job state the same result in plain SQL over
the tables (registered as views under their names); the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.functions import numbers as N
from pillbox.functions import text as T
from pillbox.functions.structured import json_ld
from pillbox.operators import analytics, clean, joins, order
from pillbox.operators.details import dosage_form as fill_form
from pillbox.profile import DEFAULT_PROFILE
from pillbox.runtime import run_dir
from pillbox.sources import tables


# ---------------------------------------------------------------- cleaning

def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored product per URL, keeping the lowest id."""
    p = tables.product_rows(spark, data_dir)
    return clean.dedup_products(p.select("url", "id", "name", "price_current"))


DEDUP_PRODUCTS_SQL = """
SELECT url, id, name, price_current FROM product_rows
QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1
"""


def dedup_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored category per URL, keeping the lowest id."""
    c = tables.category_rows(spark, data_dir)
    return clean.dedup_categories(c).select("url", "id", "name", "parent_id")


DEDUP_CATEGORIES_SQL = """
SELECT url, id, name, parent_id FROM category_rows
QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1
"""


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible prices cleared; every row stays, discounts untouched."""
    p = tables.product_rows(spark, data_dir)
    return clean.clean_prices(p).select("id", "price_current", "price_original", "discount_percentage")


CLEAN_PRICES_SQL = """
SELECT id,
  CASE WHEN price_current > 0 AND price_current <= 1000000 THEN price_current END AS price_current,
  CASE WHEN price_original > 0 AND price_original <= 1000000 THEN price_original END AS price_original,
  discount_percentage
FROM product_rows
"""


def repair_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored discounts recomputed from both prices where both are known."""
    p = tables.product_rows(spark, data_dir)
    return clean.repair_discount(p).select("id", "discount_percentage")


REPAIR_DISCOUNT_SQL = """
SELECT id,
  CASE WHEN price_current IS NOT NULL AND price_original IS NOT NULL THEN
    CASE WHEN price_current > 0 AND price_original > 0 AND price_original > price_current
         THEN round((price_original - price_current) * 100.0 / price_original, 2) END
  ELSE discount_percentage END AS discount_percentage
FROM product_rows
"""


def catalogue_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored product table cleaned: one row per URL, prices, discounts."""
    p = tables.product_rows(spark, data_dir)
    return clean.clean_products(p).select(
        "id", "url", "name", "price_current", "price_original", "discount_percentage", "category_id")


_CLEANED_PRODUCTS_CTE = """
WITH d AS (
  SELECT * FROM product_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1
), p AS (
  SELECT * REPLACE (
    CASE WHEN price_current > 0 AND price_current <= 1000000 THEN price_current END AS price_current,
    CASE WHEN price_original > 0 AND price_original <= 1000000 THEN price_original END AS price_original)
  FROM d
), cleaned AS (
  SELECT * REPLACE (
    CASE WHEN price_current IS NOT NULL AND price_original IS NOT NULL THEN
      CASE WHEN price_current > 0 AND price_original > 0 AND price_original > price_current
           THEN round((price_original - price_current) * 100.0 / price_original, 2) END
    ELSE discount_percentage END AS discount_percentage)
  FROM p
)
"""

CATALOGUE_CLEAN_SQL = _CLEANED_PRODUCTS_CTE + """
SELECT id, url, name, price_current, price_original, discount_percentage, category_id FROM cleaned
"""


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing card classified valid or rejected with a reason. One pass writes whole cards, valid
    ones and rejects in folders of their own; the result is read back from them."""
    cards = tables.listing_records(spark, data_dir).dropDuplicates(["record_id"])
    path = run_dir(spark, "validate_rows")
    clean.reject_reason(cards).write.partitionBy("valid").parquet(path)
    schema = f"{tables.LISTING_RECORDS}, reason STRING, valid BOOLEAN"
    return spark.read.schema(schema).parquet(path).select("record_id", "valid", "reason")


VALIDATE_ROWS_SQL = """
SELECT DISTINCT record_id,
  (url IS NOT NULL AND name IS NOT NULL) AS valid,
  CASE WHEN url IS NULL THEN 'missing_url' WHEN name IS NULL THEN 'missing_name' END AS reason
FROM listing_records
"""


# ---------------------------------------------------------------- reports

def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products priced above 0 spread over the five price bands."""
    return analytics.price_bands(tables.product_rows(spark, data_dir))


_BAND_CASE = """CASE WHEN price_current < 100 THEN 'Under Rs. 100'
    WHEN price_current < 500 THEN 'Rs. 100-500'
    WHEN price_current < 1000 THEN 'Rs. 500-1000'
    WHEN price_current < 5000 THEN 'Rs. 1000-5000'
    ELSE 'Over Rs. 5000' END"""

PRICE_BANDS_SQL = f"""
SELECT {_BAND_CASE} AS band, count(*) AS product_count, min(price_current) AS band_min
FROM product_rows WHERE price_current > 0 GROUP BY 1 ORDER BY band_min
"""


def cleaned_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bands of the catalogue after cleaning (one row per URL)."""
    p = clean.clean_prices(clean.dedup_products(tables.product_rows(spark, data_dir)))
    return analytics.price_bands(p)


CLEANED_PRICE_BANDS_SQL = _CLEANED_PRODUCTS_CTE + f"""
SELECT {_BAND_CASE} AS band, count(*) AS product_count, min(price_current) AS band_min
FROM cleaned WHERE price_current > 0 GROUP BY 1 ORDER BY band_min
"""


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, average, minimum and maximum of positive current prices."""
    return analytics.price_summary(tables.product_rows(spark, data_dir))


PRICE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_products, count(price_current)::BIGINT AS products_with_price,
  avg(price_current) AS avg_price, min(price_current) AS min_price, max(price_current) AS max_price
FROM product_rows WHERE price_current > 0
"""

_BRAND_CTE = """
brand_names AS (
  SELECT url, NULLIF(regexp_replace(coalesce(brand, manufacturer),
    '^[\\s\\x{00a0}]+|[\\s\\x{00a0}]+$', '', 'g'), '') AS name
  FROM product_rows
)"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the category, product and brand tables."""
    return analytics.table_counts(tables.category_rows(spark, data_dir), tables.product_rows(spark, data_dir))


TABLE_COUNTS_SQL = f"""
WITH {_BRAND_CTE}
SELECT 'categories' AS table_name, (SELECT count(*) FROM category_rows)::BIGINT AS row_count
UNION ALL SELECT 'products', (SELECT count(*) FROM product_rows)::BIGINT
UNION ALL SELECT 'brands', (SELECT count(DISTINCT name) FROM brand_names)::BIGINT
"""


def brand_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct brand name with its number of product URLs."""
    return analytics.brand_dimension(tables.product_rows(spark, data_dir))


BRAND_DIMENSION_SQL = f"""
WITH {_BRAND_CTE}
SELECT name, count(DISTINCT url)::BIGINT AS n_products FROM brand_names
WHERE name IS NOT NULL GROUP BY name
"""


def catalogue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline catalogue figures in one row."""
    return analytics.catalogue_stats(tables.category_rows(spark, data_dir), tables.product_rows(spark, data_dir))


CATALOGUE_STATS_SQL = f"""
WITH {_BRAND_CTE}
SELECT (SELECT count(*) FROM category_rows)::BIGINT AS total_categories,
  (SELECT count(*) FROM product_rows)::BIGINT AS total_products,
  (SELECT count(DISTINCT name) FROM brand_names)::BIGINT AS total_brands,
  (SELECT count(*) FROM product_rows WHERE price_current > 0)::BIGINT AS products_with_price,
  coalesce((SELECT avg(price_current) FROM product_rows WHERE price_current > 0), 0.0) AS avg_price
"""


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and price coverage of the stored product table, in percent."""
    return analytics.data_quality(tables.product_rows(spark, data_dir))


DATA_QUALITY_SQL = """
SELECT
  coalesce(100.0 * count(*) FILTER (WHERE name IS NOT NULL AND name <> ''
      AND (price_current IS NOT NULL OR price_original IS NOT NULL)) / nullif(count(*), 0), 0.0)
    AS completeness,
  coalesce(100.0 * count(*) FILTER (WHERE price_current > 0) / nullif(count(*), 0), 0.0) AS price_coverage
FROM product_rows
"""


def html_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report figures after cleaning (one row per URL, prices cleared)."""
    p = clean.clean_prices(clean.dedup_products(tables.product_rows(spark, data_dir)))
    c = clean.dedup_categories(tables.category_rows(spark, data_dir))
    return analytics.report_figures(c, p)


HTML_REPORT_FIGURES_SQL = _CLEANED_PRODUCTS_CTE + """
, cats AS (SELECT * FROM category_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1)
, bn AS (SELECT NULLIF(regexp_replace(coalesce(brand, manufacturer),
    '^[\\s\\x{00a0}]+|[\\s\\x{00a0}]+$', '', 'g'), '') AS name FROM p)
SELECT (SELECT count(*) FROM cats)::BIGINT AS total_categories,
  (SELECT count(*) FROM p)::BIGINT AS total_products,
  (SELECT count(DISTINCT name) FROM bn)::BIGINT AS total_brands,
  (SELECT count(*) FROM p WHERE price_current > 0)::BIGINT AS products_with_price,
  coalesce((SELECT avg(price_current) FROM p WHERE price_current > 0), 0.0) AS avg_price,
  coalesce((SELECT 100.0 * count(*) FILTER (WHERE name IS NOT NULL AND name <> ''
      AND (price_current IS NOT NULL OR price_original IS NOT NULL)) / nullif(count(*), 0) FROM p), 0.0)
    AS completeness,
  coalesce((SELECT 100.0 * count(*) FILTER (WHERE price_current > 0) / nullif(count(*), 0) FROM p), 0.0)
    AS price_coverage
"""


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products in each stored category, zero for empty ones."""
    return analytics.products_per_category(tables.category_rows(spark, data_dir),
                                           tables.product_rows(spark, data_dir))


PRODUCTS_PER_CATEGORY_SQL = """
SELECT c.id AS category_id, c.name, (SELECT count(*) FROM product_rows p WHERE p.category_id = c.id)::BIGINT
  AS product_count
FROM category_rows c
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored categories with the most stored products."""
    return analytics.top_categories(tables.category_rows(spark, data_dir), tables.product_rows(spark, data_dir))


TOP_CATEGORIES_SQL = """
WITH n AS (
  SELECT c.id AS category_id, c.name,
    (SELECT count(*) FROM product_rows p WHERE p.category_id = c.id)::BIGINT AS product_count
  FROM category_rows c
)
SELECT row_number() OVER (ORDER BY product_count DESC, category_id)::INT AS rank, category_id, name, product_count
FROM n ORDER BY product_count DESC, category_id LIMIT 10
"""


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary sheet as ordered label and value rows."""
    return analytics.summary_report(tables.category_rows(spark, data_dir), tables.product_rows(spark, data_dir))


SUMMARY_REPORT_SQL = f"""
WITH {_BRAND_CTE},
s AS (SELECT count(*) AS n, count(price_current) AS np, avg(price_current) AS a,
        min(price_current) AS lo, max(price_current) AS hi
      FROM product_rows WHERE price_current > 0),
money AS (SELECT CASE WHEN a IS NULL OR a = 0 THEN 'N/A' ELSE printf('%.2f', a) END AS a,
            CASE WHEN lo IS NULL OR lo = 0 THEN 'N/A' ELSE printf('%.2f', lo) END AS lo,
            CASE WHEN hi IS NULL OR hi = 0 THEN 'N/A' ELSE printf('%.2f', hi) END AS hi FROM s)
SELECT 1 AS position, 'Categories' AS label, (SELECT count(*) FROM category_rows)::VARCHAR AS value
UNION ALL SELECT 2, 'Products', (SELECT count(*) FROM product_rows)::VARCHAR
UNION ALL SELECT 3, 'Brands', (SELECT count(DISTINCT name) FROM brand_names WHERE name IS NOT NULL)::VARCHAR
UNION ALL SELECT 4, 'Product Statistics', ''
UNION ALL SELECT 5, 'Total Products', n::VARCHAR FROM s
UNION ALL SELECT 6, 'Products with Price', np::VARCHAR FROM s
UNION ALL SELECT 7, 'Average Price (Rs.)', a FROM money
UNION ALL SELECT 8, 'Min Price (Rs.)', lo FROM money
UNION ALL SELECT 9, 'Max Price (Rs.)', hi FROM money
"""


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics sheet: top ten categories then the price band distribution."""
    return analytics.analytics_report(tables.category_rows(spark, data_dir), tables.product_rows(spark, data_dir))


ANALYTICS_REPORT_SQL = f"""
WITH top AS ({TOP_CATEGORIES_SQL}),
bands AS ({PRICE_BANDS_SQL}),
r AS (
  SELECT 0 AS block, 0.0::DOUBLE AS k, 'top_categories' AS section,
    'Top Categories by Product Count' AS metric, '' AS value
  UNION ALL SELECT 1, rank, 'top_categories', name, product_count::VARCHAR FROM top
  UNION ALL SELECT 2, 0, '', '', ''
  UNION ALL SELECT 3, 0, 'price_bands', 'Price Range Distribution', ''
  UNION ALL SELECT 4, band_min, 'price_bands', band, product_count::VARCHAR FROM bands)
SELECT row_number() OVER (ORDER BY block, k)::INT AS position, section, metric, value FROM r
"""


# ---------------------------------------------------------------- joins

def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored product URL with its successful fetches."""
    return joins.follow_links(tables.product_rows(spark, data_dir), tables.shop_pages(spark, data_dir))


FOLLOW_LINKS_SQL = """
WITH u AS (SELECT DISTINCT url FROM product_rows),
f AS (SELECT url, count(DISTINCT fetch_id) AS n, max(fetched_at) AS latest
      FROM shop_pages WHERE status < 400 GROUP BY url)
SELECT u.url, coalesce(f.n, 0)::BIGINT AS fetches, coalesce(f.n, 0) > 0 AS has_page,
  f.latest AS latest_fetched_at
FROM u LEFT JOIN f USING (url)
"""


def tag_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing card with its stored category id and name."""
    out = joins.tag_category(tables.listing_records(spark, data_dir), tables.category_rows(spark, data_dir))
    return out.select("record_id", "category_url", "category_id", "stored_name")


TAG_CATEGORY_SQL = """
WITH c AS (SELECT * FROM category_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1),
r AS (SELECT DISTINCT record_id, category_url FROM listing_records)
SELECT r.record_id, r.category_url, c.id AS category_id, c.name AS stored_name
FROM r LEFT JOIN c ON c.url = r.category_url
"""


def merge_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's latest detail overlaid on its latest listing card."""
    return joins.merge_details(tables.listing_records(spark, data_dir), tables.detail_records(spark, data_dir))


MERGE_DETAILS_SQL = """
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM listing_records WHERE url IS NOT NULL AND name IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, category_ord DESC, page_no DESC,
    selector_rank DESC, pos DESC, record_id DESC) = 1
), d AS (
  SELECT * FROM detail_records
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, detail_id DESC) = 1
)
SELECT c.url, coalesce(d.name, c.name) AS name, coalesce(d.price_current, c.price_current) AS price_current,
  coalesce(d.price_original, c.price_original) AS price_original,
  coalesce(d.discount_percentage, c.discount_percentage) AS discount_percentage,
  coalesce(d.in_stock, c.in_stock) AS in_stock,
  coalesce(d.prescription_required, c.prescription_required) AS prescription_required,
  d.description, d.manufacturer, d.ingredients, d.dosage, d.sku, d.rating,
  d.detail_id IS NOT NULL AS has_detail
FROM c LEFT JOIN d ON c.url = d.url
"""


def category_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored category with each of its products; empty ones survive."""
    return joins.category_product_join(tables.category_rows(spark, data_dir),
                                       tables.product_rows(spark, data_dir))


CATEGORY_PRODUCT_JOIN_SQL = """
SELECT c.id AS category_id, c.name AS category_name, p.id AS product_id, p.url AS product_url
FROM category_rows c LEFT JOIN product_rows p ON p.category_id = c.id
"""


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's parent resolved to the parent's URL and name."""
    return joins.category_hierarchy(tables.category_rows(spark, data_dir))


CATEGORY_HIERARCHY_SQL = """
WITH k AS (SELECT * FROM category_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1)
SELECT k.url, k.id,
  CASE WHEN p.id IS NOT NULL AND p.url <> k.url THEN p.url END AS parent_url,
  CASE WHEN p.id IS NOT NULL AND p.url <> k.url THEN p.name END AS parent_name,
  (CASE WHEN p.id IS NOT NULL AND p.url <> k.url THEN 1 ELSE 0 END)::INT AS depth
FROM k LEFT JOIN category_rows p ON p.id = k.parent_id
"""


def product_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image table: one row per product, image and type."""
    return joins.product_images(tables.product_rows(spark, data_dir), tables.detail_records(spark, data_dir))


PRODUCT_IMAGES_SQL = """
WITH p AS (SELECT * FROM product_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1)
SELECT DISTINCT * FROM (
  SELECT id AS product_id, image_url, 'listing' AS image_type FROM p
  WHERE image_url IS NOT NULL AND image_url <> ''
  UNION ALL
  SELECT p.id, unnest(d.images), 'detail' FROM detail_records d JOIN p ON p.url = d.url
)
"""


# ---------------------------------------------------------------- order

def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first card of each product in crawl order, whole."""
    # A picked row carries every column it is given, so only those needed go in.
    cards = tables.listing_records(spark, data_dir).select(*order.CARD_ORDER, "url", "name", "price_current", "category_url")
    return order.first_seen(cards).select("url", "record_id", "name", "price_current", "category_url")


FIRST_SEEN_SQL = """
SELECT url, record_id, name, price_current, category_url FROM listing_records WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, category_ord, page_no, selector_rank,
  pos, record_id) = 1
"""


def limit_per_category(spark: SparkSession, data_dir: str, n: int = DEFAULT_PROFILE.cards_per_category
                       ) -> DataFrame:
    """First N cards of each category in listing order (N = 20 by default)."""
    cards = order.distinct_cards(tables.listing_records(spark, data_dir))
    return order.limit_per_category(cards, n).select("record_id", "category_url", "rank", "url")


LIMIT_PER_CATEGORY_SQL = """
SELECT record_id, category_url, rank, url FROM (
  SELECT record_id, category_url, url, row_number() OVER (PARTITION BY category_url ORDER BY fetched_at,
    page_no, selector_rank, pos, record_id)::INT AS rank
  FROM (SELECT DISTINCT * FROM listing_records WHERE url IS NOT NULL)
) WHERE rank <= 20
"""


def medicine_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medicine-looking cards, then the first passing card per product URL."""
    cards = tables.listing_records(spark, data_dir).select(*order.CARD_ORDER, "url", "name", "category_url", "category_name")
    return order.medicine_filter(cards).select("url", "record_id", "name", "category_url")


MEDICINE_FILTER_SQL = """
SELECT url, record_id, name, category_url FROM listing_records
WHERE url IS NOT NULL AND (
  regexp_matches(lower(coalesce(name, '')), 'tablet|capsule|syrup|injection|medicine|cream|drops|suspension|powder|gel')
  OR regexp_matches(lower(coalesce(category_name, '')), 'medicine|health|pharmaceutical'))
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, category_ord, page_no, selector_rank,
  pos, record_id) = 1
"""


# ---------------------------------------------------------------- scalar views

def discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's discount on extraction, on save and after cleaning."""
    p = tables.product_rows(spark, data_dir)
    cur, orig = F.col("price_current"), F.col("price_original")
    return p.select(
        "id",
        N.raw_discount(cur, orig).alias("raw"),
        N.saved_discount(cur, orig).alias("on_save"),
        N.extracted_discount(cur, orig).alias("extracted"),
        N.cleaned_discount(cur, orig).alias("cleaned"),
    )


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display forms of prices, discounts and times."""
    p = tables.product_rows(spark, data_dir)

    def fixed(c, nd):
        rounded = N.round_half_even(F.col(c), nd)
        sign = F.when((F.col(c) < 0) & (rounded == 0), F.lit("-")).otherwise(F.lit(""))  # -0.004 reads -0.00
        return F.when(F.col(c).isNull(), F.lit("N/A")).otherwise(F.concat(sign, F.format_string(f"%.{nd}f", F.abs(rounded) * F.when(rounded < 0, -1).otherwise(1))))

    return p.select(
        "id", fixed("price_current", 2).alias("price_text"), fixed("discount_percentage", 1).alias("discount_text"),
        T.utc_text(F.col("scraped_at"), "yyyy-MM-dd HH:mm:ss").alias("scraped_text"),
        T.utc_text(F.col("scraped_at"), "yyyyMMdd_HHmmss").alias("file_stamp"),
    )


FORMAT_VALUES_SQL = """
SELECT id,
  CASE WHEN price_current IS NULL THEN 'N/A' ELSE printf('%.2f', price_current) END AS price_text,
  CASE WHEN discount_percentage IS NULL THEN 'N/A' ELSE printf('%.1f', discount_percentage) END AS discount_text,
  strftime(scraped_at, '%Y-%m-%d %H:%M:%S') AS scraped_text,
  strftime(scraped_at, '%Y%m%d_%H%M%S') AS file_stamp
FROM product_rows
"""


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-ready name, description and brand."""
    p = tables.product_rows(spark, data_dir)
    return p.select("id", *[T.normalise_text(F.col(c)).alias(c) for c in ("name", "description", "brand")])


# White space as Python's str.isspace counts it, as a DuckDB character class.
SQL_WHITE_SPACE = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

NORMALISE_TEXT_SQL = f"""
SELECT id,
  trim(regexp_replace(coalesce(name, ''), '{SQL_WHITE_SPACE}+', ' ', 'g'), ' ') AS name,
  trim(regexp_replace(coalesce(description, ''), '{SQL_WHITE_SPACE}+', ' ', 'g'), ' ') AS description,
  trim(regexp_replace(coalesce(brand, ''), '{SQL_WHITE_SPACE}+', ' ', 'g'), ' ') AS brand
FROM product_rows
"""


def compact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One compact JSON object per category, NULL members absent, strings trimmed."""
    c = tables.category_rows(spark, data_dir)
    trimmed = c.select(
        "id", T.strip_ws(F.col("name")).alias("name"), T.strip_ws(F.col("url")).alias("url"),
        T.strip_ws(F.col("slug")).alias("slug"), T.strip_ws(F.col("image_url")).alias("image_url"),
        "parent_id",
        T.iso_utc(F.col("scraped_at")).alias("scraped_at"),
    )
    return trimmed.select("id", F.to_json(F.struct(*trimmed.columns), {"ignoreNullFields": "true"}).alias("json"))


def page_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing page URLs 1 to 3 of every stored category."""
    c = tables.category_rows(spark, data_dir)
    pages = c.select("id", "url", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("page_no"))
    return pages.select("id", "page_no", T.page_url(F.col("url"), F.col("page_no")).alias("page_url"))


PAGE_URL_SQL = """
SELECT id, page_no::INT AS page_no,
  url || CASE WHEN contains(url, '?') THEN '&page=' ELSE '?page=' END || page_no::VARCHAR AS page_url
FROM category_rows, range(1, 4) t(page_no)
"""


def slug_to_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable title of every stored category slug."""
    c = tables.category_rows(spark, data_dir)
    return c.select("id", "slug", T.slug_to_title(F.col("slug")).alias("title"))


SLUG_TO_TITLE_SQL = r"""
WITH c AS (SELECT id, slug, replace(slug, '-', ' ') AS t FROM category_rows)
SELECT id, slug, list_aggregate(list_transform(range(1, length(t) + 1), lambda i:
  CASE WHEN NOT regexp_matches(t[i], '^\p{L}$') THEN t[i]
       WHEN i = 1 OR NOT regexp_matches(t[i - 1], '^\p{L}$') THEN upper(t[i])
       ELSE lower(t[i]) END), 'string_agg', '') AS title
FROM c
"""


def url_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug of each stored product URL and whether it equals the stored slug."""
    p = tables.product_rows(spark, data_dir)
    s = T.url_slug(F.col("url"), DEFAULT_PROFILE.product_marker)
    return p.select("id", s.alias("url_slug"), (s == F.col("slug")).alias("matches"))


URL_SLUG_SQL = """
SELECT id,
  CASE WHEN contains(url, '/p/') THEN split_part(url, '/p/', -1) ELSE '' END AS url_slug,
  (CASE WHEN contains(url, '/p/') THEN split_part(url, '/p/', -1) ELSE '' END) = slug AS matches
FROM product_rows
"""


# ---------------------------------------------------------------- detail records

def dosage_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail record's dosage form, filled from name and description
    keywords where no form was labelled."""
    d = tables.detail_records(spark, data_dir)
    return d.select("detail_id", "url", fill_form(F.col("form"), F.col("name"), F.col("description")).alias("form"))


DOSAGE_FORM_SQL = """
WITH d AS (SELECT detail_id, url, form,
  lower(coalesce(name, '') || ' ' || coalesce(description, '')) AS hay FROM detail_records)
SELECT detail_id, url,
  CASE WHEN form IS NOT NULL AND form <> '' THEN form
       WHEN contains(hay, 'tablet') OR contains(hay, 'tab') OR contains(hay, 'pills') THEN 'tablet'
       WHEN contains(hay, 'capsule') OR contains(hay, 'cap') THEN 'capsule'
       WHEN contains(hay, 'syrup') OR contains(hay, 'liquid') OR contains(hay, 'suspension') THEN 'syrup'
       WHEN contains(hay, 'injection') OR contains(hay, 'inj') OR contains(hay, 'vial') THEN 'injection'
       WHEN contains(hay, 'cream') OR contains(hay, 'ointment') OR contains(hay, 'gel') THEN 'cream'
       WHEN contains(hay, 'drops') THEN 'drops'
  END AS form
FROM d
"""


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from each detailed product to the products it recommends."""
    d = tables.detail_records(spark, data_dir)
    e = d.select("detail_id", F.col("url").alias("from_url"), F.posexplode("related_products").alias("ord", "r"))
    return e.select("detail_id", F.col("ord").cast("int"), "from_url",
                    F.col("r.url").alias("to_url"), F.col("r.name").alias("to_name"))


RELATED_PRODUCTS_SQL = """
SELECT detail_id, (o - 1)::INT AS ord, url AS from_url, related_products[o].url AS to_url,
  related_products[o].name AS to_name
FROM detail_records, range(1, len(related_products) + 1) t(o)
"""


def structured_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail record's JSON-LD checked and its type, name and offer
    price and currency pulled out; unparsable text gives valid = false."""
    fields = json_ld(F.col("structured_data"))
    return tables.detail_records(spark, data_dir).select("detail_id", *(value.alias(name) for name, value in fields.items()))


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands of each category, with its subcategories, and of the whole shop."""
    return analytics.brand_share_by_category(tables.product_rows(spark, data_dir), tables.category_rows(spark, data_dir))


BRAND_SHARE_BY_CATEGORY_SQL = f"""
WITH p AS (SELECT url, in_stock, category_id, CASE WHEN price_current > 0 AND price_current <= 1000000 THEN price_current END AS price,
    NULLIF(regexp_replace(coalesce(brand, manufacturer), '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g'), '') AS brand
  FROM product_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1),
k AS (SELECT * FROM category_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1),
s AS (
  SELECT 'ALL' AS scope, p.* FROM p
  UNION ALL SELECT c.url, p.* FROM p JOIN category_rows c ON c.id = p.category_id
  UNION ALL SELECT u.url, p.* FROM p JOIN category_rows c ON c.id = p.category_id JOIN k ON k.url = c.url
    JOIN category_rows u ON u.id = k.parent_id AND u.url <> k.url)
SELECT scope, brand, count(*) AS n_products, 100 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share_pct,
  avg(price) AS avg_price, 100 * avg(in_stock::INT) AS in_stock_pct, rank() OVER (PARTITION BY scope ORDER BY count(*) DESC) AS rank
FROM s WHERE brand IS NOT NULL GROUP BY scope, brand
"""
