"""Jobs about offers: how prices and stock developed, and what an equal medicine costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillbox.operators import offers
from pillbox.plans.store_jobs import SQL_WHITE_SPACE
from pillbox.sources import tables


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and availability periods of every listed product."""
    return offers.offer_history(tables.listing_records(spark, data_dir))


OFFER_HISTORY_SQL = """
WITH o AS (
  SELECT url, fetched_at, price_current, coalesce(in_stock, true) AS in_stock FROM listing_records
  WHERE url IS NOT NULL AND price_current > 0 AND price_current <= 1000000
  QUALIFY row_number() OVER (PARTITION BY url, fetched_at
    ORDER BY category_ord DESC, page_no DESC, selector_rank DESC, pos DESC, record_id DESC) = 1),
c AS (SELECT *, coalesce(lag(price_current) OVER w <> price_current OR lag(in_stock) OVER w <> in_stock, true) AS new
  FROM o WINDOW w AS (PARTITION BY url ORDER BY fetched_at)),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY url ORDER BY fetched_at)::BIGINT AS period_no FROM c),
p AS (SELECT url, period_no, any_value(price_current) AS price_current, any_value(in_stock) AS in_stock,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS observations
  FROM n GROUP BY url, period_no)
SELECT *, 100 * (price_current - lag(price_current) OVER w) / lag(price_current) OVER w AS change_pct
FROM p WINDOW w AS (PARTITION BY url ORDER BY period_no)
"""


def ingredient_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each detailed medicine, the cheapest available one with the same ingredients."""
    return offers.ingredient_price_comparison(tables.detail_records(spark, data_dir))


INGREDIENT_PRICE_COMPARISON_SQL = f"""
WITH l AS (
  SELECT url, price_current, coalesce(in_stock, true) AS available,
    trim(lower(regexp_replace(ingredients, '{SQL_WHITE_SPACE}+', ' ', 'g'))) AS ingredient_key
  FROM detail_records QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, detail_id DESC) = 1),
p AS (SELECT * FROM l WHERE ingredient_key <> '' AND price_current > 0 AND price_current <= 1000000),
b AS (SELECT ingredient_key, url AS cheapest_url, price_current AS cheapest_price FROM p WHERE available
  QUALIFY row_number() OVER (PARTITION BY ingredient_key ORDER BY price_current, url) = 1)
SELECT url, ingredient_key, price_current, count(*) OVER (PARTITION BY ingredient_key) AS options,
  rank() OVER (PARTITION BY ingredient_key ORDER BY price_current) AS price_rank, cheapest_url, cheapest_price,
  100 * (price_current - cheapest_price) / price_current AS saving_pct
FROM p LEFT JOIN b USING (ingredient_key)
"""


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price index per category and for the whole shop."""
    return offers.price_index(tables.listing_records(spark, data_dir))


PRICE_INDEX_SQL = """
WITH c AS (SELECT DISTINCT * FROM listing_records WHERE url IS NOT NULL AND price_current > 0 AND price_current <= 1000000),
s AS (SELECT category_url AS scope, * FROM c UNION ALL SELECT 'ALL', * FROM c),
d AS (SELECT scope, unnest(generate_series(min(fetched_at)::DATE::TIMESTAMP, (SELECT max(fetched_at)::DATE::TIMESTAMP FROM c),
    INTERVAL 1 DAY))::DATE AS day FROM s GROUP BY scope),
p AS (SELECT d.scope, d.day, s.url, s.price_current AS price FROM d JOIN s ON s.scope = d.scope AND s.fetched_at::DATE <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.scope, d.day, s.url ORDER BY s.fetched_at DESC, s.category_ord DESC,
    s.page_no DESC, s.selector_rank DESC, s.pos DESC, s.record_id DESC) = 1),
m AS (SELECT b.scope, b.day, count(*) AS products, count(*) FILTER (a.price <> b.price) AS changed, avg(ln(b.price / a.price)) AS step
  FROM p a JOIN p b ON a.scope = b.scope AND a.url = b.url AND b.day = a.day + 1 GROUP BY b.scope, b.day)
SELECT d.scope, d.day, coalesce(products, 0) AS products, coalesce(changed, 0) AS changed,
  100 * exp(sum(coalesce(step, 0)) OVER (PARTITION BY d.scope ORDER BY d.day)) AS index
FROM d LEFT JOIN m ON m.scope = d.scope AND m.day = d.day
"""


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the prices of a product page, its JSON-LD and the listing agree."""
    return offers.price_audit(tables.detail_records(spark, data_dir), tables.listing_records(spark, data_dir))


PRICE_AUDIT_SQL = """
WITH l AS (
  SELECT d.detail_id, c.price_current FROM detail_records d JOIN listing_records c ON c.url = d.url AND c.fetched_at <= d.scraped_at
  QUALIFY row_number() OVER (PARTITION BY d.detail_id ORDER BY c.fetched_at DESC, c.category_ord DESC, c.page_no DESC,
    c.selector_rank DESC, c.pos DESC, c.record_id DESC) = 1),
r AS (SELECT d.detail_id, d.url, d.price_current AS a, l.price_current AS c,
    CASE WHEN json_valid(structured_data) THEN TRY_CAST(structured_data ->> '$.offers.price' AS DOUBLE) END AS b
  FROM detail_records d LEFT JOIN l ON l.detail_id = d.detail_id),
p AS (SELECT detail_id, url, CASE WHEN a > 0 AND a <= 1000000 THEN a END AS page_price,
    CASE WHEN b > 0 AND b <= 1000000 THEN b END AS data_price, CASE WHEN c > 0 AND c <= 1000000 THEN c END AS listed_price FROM r),
s AS (SELECT *, least(page_price, data_price, listed_price) AS low, greatest(page_price, data_price, listed_price) AS high,
    (page_price IS NOT NULL)::INT + (data_price IS NOT NULL)::INT + (listed_price IS NOT NULL)::INT AS n FROM p)
SELECT detail_id, url, page_price, data_price, listed_price, CASE WHEN n > 1 THEN 100 * (high - low) / low END AS spread_pct,
  CASE WHEN n > 1 THEN high = low END AS agrees
FROM s
"""
