"""Jobs that watch the crawl and the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillbox.operators import monitor
from pillbox.operators.upsert import card_rows
from pillbox.plans.page_jobs import crawl_feed
from pillbox.sources import tables


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures of each crawl stage: fetches, failures, backlog and arrival delay."""
    return monitor.crawl_health(crawl_feed(spark, data_dir), tables.crawl_progress(spark, data_dir))


CRAWL_HEALTH_SQL = """
WITH a AS (SELECT fetch_id, url, status, fetched_at, ingested_at FROM shop_pages
  UNION SELECT fetch_id, url, status, fetched_at, ingested_at FROM category_pages),
f AS (SELECT *, fetched_at::DATE AS day, CASE WHEN contains(url, '/p/') THEN 'detail'
    WHEN contains(url, '/cat/') OR contains(url, '/atozmedicine/') THEN 'listing' ELSE 'discover' END AS stage,
    epoch_us(ingested_at) - epoch_us(fetched_at) AS delay,
    status >= 400 AND EXISTS (SELECT 1 FROM a b WHERE b.url = a.url AND b.status < 400 AND b.fetched_at > a.fetched_at) AS recovered,
    status < 400 AND NOT EXISTS (SELECT 1 FROM crawl_progress p WHERE p.url = a.url AND p.fetched_at = a.fetched_at) AS pending
  FROM a)
SELECT day, stage, count(*) AS fetches, count(DISTINCT url) AS urls, count(*) FILTER (status >= 400) AS failed,
  count(*) FILTER (recovered) AS recovered, count(*) FILTER (pending) AS pending,
  list_sort(list(delay))[((95 * count(*) + 99) // 100)::BIGINT] / 1e6 AS delay_p95
FROM f GROUP BY day, stage
"""


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are new, changed or gone since the catalogue was stored."""
    valid, _ = card_rows(tables.listing_records(spark, data_dir))
    return monitor.catalogue_changes(tables.product_rows(spark, data_dir), valid, tables.shop_pages(spark, data_dir))


CATALOGUE_CHANGES_SQL = """
WITH o AS (SELECT * FROM product_rows QUALIFY row_number() OVER (PARTITION BY url ORDER BY id DESC) = 1),
c AS (SELECT * FROM listing_records WHERE url IS NOT NULL AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, category_ord DESC, page_no DESC, selector_rank DESC,
    pos DESC, record_id DESC) = 1),
g AS (SELECT url, fetched_at, status FROM shop_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
m AS (SELECT coalesce(o.url, c.url) AS url, o.url IS NOT NULL AS stored, c.url IS NOT NULL AS listed,
    CASE WHEN o.price_current > 0 AND o.price_current <= 1000000 THEN o.price_current END AS p0,
    CASE WHEN c.price_current > 0 AND c.price_current <= 1000000 THEN c.price_current END AS p1,
    CASE WHEN o.price_original > 0 AND o.price_original <= 1000000 THEN o.price_original END AS q0,
    CASE WHEN c.price_original > 0 AND c.price_original <= 1000000 THEN c.price_original END AS q1,
    o.in_stock AS s0, coalesce(c.in_stock, true) AS s1, o.prescription_required AS r0, coalesce(c.prescription_required, false) AS r1,
    c.fetched_at AS listed_at
  FROM o FULL JOIN c ON o.url = c.url),
d AS (SELECT m.*, CASE WHEN listed THEN list_filter([
      CASE WHEN p0 IS DISTINCT FROM p1 THEN 'price_current' END, CASE WHEN q0 IS DISTINCT FROM q1 THEN 'price_original' END,
      CASE WHEN s0 <> s1 THEN 'in_stock' END, CASE WHEN r0 <> r1 THEN 'prescription_required' END], lambda x: x IS NOT NULL)
    ELSE [] END AS fields,
    stored AND g.status IN (404, 410) AND NOT coalesce(listed_at > g.fetched_at, false) AS gone
  FROM m LEFT JOIN g ON g.url = m.url),
k AS (SELECT *, CASE WHEN gone THEN 'gone' WHEN NOT stored THEN 'new' WHEN len(fields) > 0 THEN 'changed' END AS change FROM d)
SELECT url, change, CASE WHEN change = 'changed' THEN fields ELSE [] END AS changed_fields, p0 AS old_price,
  CASE WHEN change <> 'gone' THEN p1 END AS new_price, s0 AS old_in_stock, CASE WHEN change <> 'gone' THEN s1 END AS new_in_stock
FROM k WHERE change IS NOT NULL
"""
