"""Jobs that write: upserted snapshots, file exports and the cleaned bundle.

Every job writes into a fresh folder of its own under the session's shared
checkpoint folder (see ``pillbox.runtime``), publishes a snapshot only after
its write committed, and returns what it wrote, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators import clean
from pillbox.operators import upsert as U
from pillbox.operators.analytics import brand_dimension
from pillbox.plans.store_jobs import SQL_WHITE_SPACE
from pillbox.runtime import run_dir
from pillbox.sources import export as X
from pillbox.sources import tables

DETAIL_READ_SCHEMA = (
    "detail_id BIGINT, url STRING, images ARRAY<STRING>, "
    "related_products ARRAY<STRUCT<name: STRING, url: STRING>>, structured_data STRING"
)


def category_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored category writes; the last write per URL replaces the
    row. The result is published as a new snapshot and read back from it."""
    table = run_dir(spark, "category_upsert") + "/categories"
    version = U.publish_snapshot(spark, U.category_upsert(tables.category_rows(spark, data_dir)), table)
    return spark.read.parquet(version)


CATEGORY_UPSERT_SQL = """
SELECT url, name, slug, image_url, NULL::BIGINT AS parent_id, id AS written_id
FROM category_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id DESC) = 1
"""


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest listing card per URL into the stored products; cards
    without a name or URL are written apart with their reason."""
    root = run_dir(spark, "product_upsert")
    valid, rejects = U.card_rows(tables.listing_records(spark, data_dir))
    rejects.write.mode("errorifexists").parquet(root + "/rejected_cards")
    merged = U.product_upsert(tables.product_rows(spark, data_dir), valid)
    version = U.publish_snapshot(spark, merged, root + "/products")
    return spark.read.parquet(version)


PRODUCT_UPSERT_SQL = """
WITH stored AS (
  SELECT * FROM product_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id DESC) = 1),
cards AS (
  SELECT * FROM (SELECT DISTINCT * FROM listing_records WHERE url IS NOT NULL AND name IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, category_ord DESC, page_no DESC,
    selector_rank DESC, pos DESC, record_id DESC) = 1)
SELECT url, name, slug, image_url, price_current, price_original,
  CASE WHEN price_current <> 0 AND price_original <> 0 AND price_original > price_current
    THEN (price_original - price_current) / price_original * 100 END AS discount_percentage,
  NULL::VARCHAR AS description, brand, coalesce(in_stock, true) AS in_stock,
  coalesce(prescription_required, false) AS prescription_required, true AS from_listing
FROM cards
UNION ALL
SELECT url, name, slug, image_url, price_current, price_original, discount_percentage, description, brand,
  in_stock, prescription_required, false
FROM stored WHERE url NOT IN (SELECT url FROM cards)
"""


PRODUCT_CSV_COLUMNS = ("id", "name", "url", "slug", "brand", "price_current", "in_stock")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products written as UTF-8 CSV with a header, text normalised,
    and read back as text."""
    products = tables.product_rows(spark, data_dir)
    path = run_dir(spark, "export_csv") + "/products.csv"
    if not X.write_csv(products, path):
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in PRODUCT_CSV_COLUMNS))
    return X.read_csv_text(spark, path, products.columns).select(*PRODUCT_CSV_COLUMNS)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored categories written as JSON Lines (no NULL fields, strings
    trimmed) and read back."""
    cats = tables.category_rows(spark, data_dir)
    path = run_dir(spark, "export_json") + "/categories.json"
    schema = "id BIGINT, name STRING, url STRING, slug STRING, image_url STRING, parent_id BIGINT"
    if not X.write_json_lines(cats, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g') AS {col}"


EXPORT_JSON_SQL = f"""
SELECT id, {_trimmed('name')}, {_trimmed('url')}, {_trimmed('slug')}, {_trimmed('image_url')}, parent_id
FROM category_rows
"""


def export_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products written as XML (root products_data, one product
    element per row, one child per non-NULL column) and read back."""
    products = tables.product_rows(spark, data_dir)
    path = run_dir(spark, "export_xml") + "/products.xml"
    X.write_xml(products, path, "products_data", "product")
    return X.read_xml(spark, path, "product", "id BIGINT, name STRING, url STRING, price_current DOUBLE")


EXPORT_XML_SQL = """
SELECT id, name, url, price_current FROM product_rows
"""


def export_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested detail records written as JSON Lines and read back."""
    path = run_dir(spark, "export_details") + "/details.json"
    X.write_details(tables.detail_records(spark, data_dir), path)
    back = spark.read.schema(DETAIL_READ_SCHEMA).json(path)
    return back.select("detail_id", "url", F.size(F.coalesce("images", F.array())).cast("long").alias("n_images"),
                       F.size(F.coalesce("related_products", F.array())).cast("long").alias("n_related"),
                       "structured_data")


EXPORT_DETAILS_SQL = """
SELECT detail_id, url, len(images)::BIGINT AS n_images, len(related_products)::BIGINT AS n_related,
  structured_data
FROM detail_records
"""


def catalogue_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored catalogue once, write categories and products as CSV,
    JSON Lines and XML, and return the manifest of what was written.

    The cleaned tables are written once as a snapshot and every writer reads
    that snapshot, so cleaning runs once and a lost executor re-reads files
    instead of recomputing the lineage. The manifest is written last; its
    presence marks the bundle complete.
    """
    root = run_dir(spark, "catalogue_clean_export")
    products, categories = clean.clean_catalogue(tables.product_rows(spark, data_dir),
                                                 tables.category_rows(spark, data_dir))
    products.write.mode("errorifexists").parquet(root + "/clean/products")
    categories.write.mode("errorifexists").parquet(root + "/clean/categories")
    snap = {"products": spark.read.parquet(root + "/clean/products"),
            "categories": spark.read.parquet(root + "/clean/categories")}
    entries = []
    for name, df in snap.items():
        n = df.count()
        if n == 0:
            continue
        X.write_csv(df, f"{root}/csv/{name}")
        X.write_json_lines(df, f"{root}/json/{name}")
        X.write_xml(df, f"{root}/xml/{name}", f"{name}_data", name[:-1] if name != "categories" else "category")
        entries += [("csv", name, n), ("json", name, n), ("xml", name, n)]
    manifest = spark.createDataFrame(entries, "format STRING, table_name STRING, row_count BIGINT")
    manifest.coalesce(1).write.mode("errorifexists").json(root + "/_manifest")
    return spark.read.schema("format STRING, table_name STRING, row_count BIGINT").json(root + "/_manifest")


CATALOGUE_CLEAN_EXPORT_SQL = """
WITH t AS (SELECT 'products' AS table_name, count(DISTINCT url)::BIGINT AS n FROM product_rows
           UNION ALL SELECT 'categories', count(DISTINCT url)::BIGINT FROM category_rows)
SELECT 'csv' AS format, table_name, n AS row_count FROM t WHERE n > 0
UNION ALL SELECT 'json', table_name, n FROM t WHERE n > 0
UNION ALL SELECT 'xml', table_name, n FROM t WHERE n > 0
"""


EXPORTS = {"products": "product", "categories": "category", "brands": "brand"}


def export_tables(frames: dict[str, DataFrame], root: str) -> None:
    """Every table as CSV; products, categories and brands as JSON Lines and XML too."""
    for name, frame in frames.items():
        X.write_csv(frame, f"{root}/csv/{name}")
        if name in EXPORTS:
            X.write_json_lines(frame, f"{root}/json/{name}")
            X.write_xml(frame, f"{root}/xml/{name}", f"{name}_data", EXPORTS[name])


def refresh_catalogue(spark: SparkSession, root: str, products: DataFrame, categories: DataFrame, cards: DataFrame,
                      details: DataFrame) -> DataFrame:
    """Merges a crawl into the stored tables and publishes categories, products, brands and product images
    together below ``root``; the product table with its number of images.

    The version is published last: if a table, the rejects or an export can't be written, the one before stays current.
    """
    valid, rejects = U.card_rows(cards)
    rejects.write.mode("errorifexists").parquet(f"{root}/rejected_cards")
    version = U.new_version(root)
    done = {"products": U.written(U.refreshed_products(products, valid, categories, details), f"{version}/products")}
    rest = {"categories": clean.dedup_categories(categories), "brands": brand_dimension(done["products"]),
            "product_images": U.image_table(done["products"], details)}
    done |= {name: U.written(frame, f"{version}/{name}") for name, frame in rest.items()}
    export_tables(done, f"{root}/exports")
    U.publish(spark, version, root)
    images = done["product_images"].groupBy("url").agg(F.count("*").alias("n_images"))
    return done["products"].join(images, "url", "left").withColumn("n_images", F.coalesce("n_images", F.lit(0)))


def catalogue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue after a crawl's listing cards and details have been merged into it."""
    return refresh_catalogue(
        spark, run_dir(spark, "catalogue_refresh"), tables.product_rows(spark, data_dir), tables.category_rows(spark, data_dir),
        tables.listing_records(spark, data_dir), tables.detail_records(spark, data_dir))


CATALOGUE_REFRESH_SQL = """
WITH cats AS (SELECT url, min(id) AS id FROM category_rows GROUP BY url),
stored AS (SELECT * FROM product_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id DESC) = 1),
cards AS (SELECT * FROM listing_records WHERE url IS NOT NULL AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, category_ord DESC, page_no DESC,
    selector_rank DESC, pos DESC, record_id DESC) = 1),
m AS (
  SELECT c.url, c.name, c.slug, NULL AS sku, c.price_current, c.price_original,
    CASE WHEN price_current <> 0 AND price_original <> 0 AND price_original > price_current
      THEN (price_original - price_current) / price_original * 100 END AS discount_percentage,
    NULL AS description, NULL AS ingredients, NULL AS dosage, NULL AS manufacturer, c.brand, cats.id AS category_id, c.image_url,
    coalesce(c.in_stock, true) AS in_stock, coalesce(c.prescription_required, false) AS prescription_required, NULL::DOUBLE AS rating
  FROM cards c LEFT JOIN cats ON cats.url = c.category_url
  UNION ALL
  SELECT url, name, slug, sku, price_current, price_original, discount_percentage, description, ingredients, dosage,
    manufacturer, brand, category_id, image_url, in_stock, prescription_required, rating
  FROM stored WHERE url NOT IN (SELECT url FROM cards)),
d AS (SELECT * FROM detail_records QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, detail_id DESC) = 1),
f AS (
  SELECT m.url, m.name, m.slug, coalesce(d.sku, m.sku) AS sku,
    CASE WHEN m.price_current > 0 AND m.price_current <= 1000000 THEN m.price_current END AS price_current,
    CASE WHEN m.price_original > 0 AND m.price_original <= 1000000 THEN m.price_original END AS price_original,
    m.discount_percentage, coalesce(d.description, m.description) AS description, coalesce(d.ingredients, m.ingredients) AS ingredients,
    coalesce(d.dosage, m.dosage) AS dosage, coalesce(d.manufacturer, m.manufacturer) AS manufacturer, m.brand, m.category_id,
    m.image_url, m.in_stock, m.prescription_required, coalesce(d.rating, m.rating) AS rating
  FROM m LEFT JOIN d ON d.url = m.url),
i AS (SELECT url, count(DISTINCT image) AS n FROM (
    SELECT url, image_url AS image FROM f UNION ALL SELECT url, unnest(images) FROM detail_records)
  WHERE image <> '' GROUP BY url)
SELECT f.* REPLACE (CASE WHEN price_current IS NULL OR price_original IS NULL THEN discount_percentage
    WHEN price_original > price_current THEN round((price_original - price_current) * 100.0 / price_original, 2) END AS discount_percentage),
  coalesce(i.n, 0) AS n_images
FROM f LEFT JOIN i ON i.url = f.url
"""
