"""Streaming jobs over the given tables: each reads its table as a stream
to the end (available-now trigger), then returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillbox.runtime import run_dir
from pillbox.streaming import feeds


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page feed ingested as a stream: each fetch once, failed fetches apart."""
    out = run_dir(spark, "stream_page_ingest")
    feeds.ingest_pages(spark, data_dir, out, file_glob="shop_pages.parquet")
    return feeds.ingested_pages(spark, out)


STREAM_PAGE_INGEST_SQL = """
SELECT DISTINCT fetch_id, url, fetched_at, status, coalesce(content_type, 'text/html') AS content_type,
  CASE WHEN contains(lower(url), 'xml')
         OR starts_with(lower(coalesce(content_type, 'text/html')), 'application/xml') THEN 'xml'
       ELSE 'html' END AS kind
FROM shop_pages WHERE status < 400
"""


def product_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing cards upserted as a stream into a product table, one row per URL."""
    out = run_dir(spark, "product_stream_upsert")
    feeds.upsert_products(spark, data_dir, out, file_glob="listing_records.parquet")
    return feeds.current_products(spark, out)


PRODUCT_STREAM_UPSERT_SQL = """
SELECT url, name, slug, image_url, price_current, price_original,
  CASE WHEN price_current <> 0 AND price_original <> 0 AND price_original > price_current
    THEN (price_original - price_current) / price_original * 100 END AS discount_percentage,
  coalesce(in_stock, true) AS in_stock, coalesce(prescription_required, false) AS prescription_required,
  brand, category_url, fetched_at
FROM (SELECT DISTINCT * FROM listing_records WHERE url IS NOT NULL AND name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, category_ord DESC, page_no DESC,
  selector_rank DESC, pos DESC, record_id DESC) = 1
"""


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed pages per crawl stage, kept up to date from the progress stream."""
    out = run_dir(spark, "stream_progress")
    feeds.track_progress(spark, data_dir, out, file_glob="crawl_progress.parquet")
    return feeds.progress_counts(spark, out)


STREAM_PROGRESS_SQL = """
SELECT stage, count(DISTINCT fetch_id)::BIGINT AS pages, max(finished_at) AS last_finished_at
FROM crawl_progress GROUP BY stage
"""
