"""The page feed: successful fetches, their kind, and failed fetches kept apart.

A re-delivered fetch appears twice in the feed with the same ``fetch_id`` and
identical content. Jobs that extract from pages drop those copies on their
small extracted rows (after the parse, keyed by fetch), which avoids
shuffling raw page bodies; the ingest job below drops them on the feed itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CONTENT_TYPE = "text/html"


def content_type(c: Column) -> Column:
    return F.coalesce(c, F.lit(DEFAULT_CONTENT_TYPE))


def page_kind(url: Column, ctype: Column) -> Column:
    """'xml' for sitemaps and other XML bodies, else 'html'."""
    is_xml = F.contains(F.lower(url), F.lit("xml")) | F.lower(content_type(ctype)).startswith("application/xml")
    return F.when(is_xml, F.lit("xml")).otherwise(F.lit("html"))


def successful(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("status") < 400)


def html_pages(pages: DataFrame) -> DataFrame:
    """Successful HTML fetches."""
    return successful(pages).where(page_kind(F.col("url"), F.col("content_type")) == "html")


def xml_pages(pages: DataFrame) -> DataFrame:
    """Successful XML fetches (sitemaps)."""
    return successful(pages).where(page_kind(F.col("url"), F.col("content_type")) == "xml")


def url_has(marker: str) -> Column:
    return F.contains(F.col("url"), F.lit(marker))


def ingest(pages: DataFrame, with_body: bool = True) -> tuple[DataFrame, DataFrame]:
    """(accepted fetches, failed fetches).

    Accepted: one row per distinct fetch with status < 400, content type
    defaulted to text/html and tagged html or xml. Failed: one row per
    distinct failed fetch with its status, kept apart for reporting.
    """
    cols = [F.col("fetch_id"), F.col("url"), F.col("fetched_at"), F.col("status"),
            content_type(F.col("content_type")).alias("content_type"),
            page_kind(F.col("url"), F.col("content_type")).alias("kind")]
    if with_body:
        cols.append(F.col("html"))
    ok = successful(pages).select(*cols).dropDuplicates(["fetch_id"])
    failed = pages.where(F.col("status") >= 400).select(
        "fetch_id", "url", "fetched_at", "status").dropDuplicates(["fetch_id"])
    return ok, failed
