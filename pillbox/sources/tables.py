"""Schema-enforced readers for the catalogue's input and stored tables.

Every table is read with its declared schema, so a file whose columns drift
fails at the scan instead of producing silently wrong results, and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHOP_PAGES = (
    "fetch_id BIGINT, url STRING, html STRING, content_type STRING, status INT, "
    "fetched_at TIMESTAMP, ingested_at TIMESTAMP"
)

LISTING_RECORDS = (
    "record_id BIGINT, name STRING, url STRING, slug STRING, image_url STRING, "
    "price_current DOUBLE, price_original DOUBLE, discount_percentage DOUBLE, "
    "in_stock BOOLEAN, prescription_required BOOLEAN, brand STRING, rating DOUBLE, "
    "category_name STRING, category_url STRING, fetched_at TIMESTAMP, category_ord BIGINT, "
    "page_no INT, selector_rank INT, pos INT"
)

DETAIL_RECORDS = (
    "detail_id BIGINT, url STRING, scraped_at TIMESTAMP, name STRING, sku STRING, "
    "description STRING, price_current DOUBLE, price_original DOUBLE, "
    "discount_percentage DOUBLE, currency STRING, manufacturer STRING, ingredients STRING, "
    "dosage STRING, prescription_required BOOLEAN, form STRING, images ARRAY<STRING>, "
    "in_stock BOOLEAN, stock_quantity BIGINT, delivery_info STRING, rating DOUBLE, "
    "review_count BIGINT, reviews ARRAY<STRING>, "
    "related_products ARRAY<STRUCT<name: STRING, url: STRING>>, meta_description STRING, "
    "meta_keywords STRING, meta_title STRING, page_title STRING, structured_data STRING"
)

PRODUCT_ROWS = (
    "id BIGINT, name STRING, url STRING, slug STRING, sku STRING, price_current DOUBLE, "
    "price_original DOUBLE, discount_percentage DOUBLE, description STRING, "
    "ingredients STRING, dosage STRING, manufacturer STRING, brand STRING, "
    "category_id BIGINT, image_url STRING, in_stock BOOLEAN, prescription_required BOOLEAN, "
    "rating DOUBLE, reviews_count BIGINT, scraped_at TIMESTAMP"
)

CATEGORY_ROWS = (
    "id BIGINT, name STRING, url STRING, slug STRING, image_url STRING, parent_id BIGINT, "
    "scraped_at TIMESTAMP"
)

CRAWL_PROGRESS = (
    "progress_id BIGINT, fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, stage STRING, "
    "finished_at TIMESTAMP"
)

SCHEMAS = {
    "shop_pages": SHOP_PAGES,
    "category_pages": SHOP_PAGES,
    "listing_records": LISTING_RECORDS,
    "detail_records": DETAIL_RECORDS,
    "product_rows": PRODUCT_ROWS,
    "category_rows": CATEGORY_ROWS,
    "crawl_progress": CRAWL_PROGRESS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one catalogue table from ``data_dir`` with its declared schema.

    Spark fills a declared column that the files lack with NULLs, so a renamed
    column would read as empty. The files' own columns are compared first."""
    path = table_path(data_dir, name)
    declared = StructType.fromDDL(SCHEMAS[name])
    lacking = set(declared.names) - set(spark.read.parquet(path).columns)
    if lacking:
        raise ValueError(f"{path} has no column {', '.join(sorted(lacking))}")
    return spark.read.schema(declared).parquet(path)


def shop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_pages")


def category_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_pages")


def listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_records")


def detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_records")


def product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_rows")


def category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_rows")


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_progress")
