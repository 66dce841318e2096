"""Watching crawls and the catalogue: what failed, what waits, what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.operators.clean import clean_prices
from pillbox.operators.order import pick_per_key
from pillbox.operators.upsert import card_as_product, latest_cards
from pillbox.profile import DEFAULT_PROFILE, SiteProfile


def crawl_stage(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The stage of a crawl that fetches ``url``."""
    listing = url.contains(profile.category_marker) | url.contains(profile.az_marker)
    return F.when(url.contains(profile.product_marker), "detail").when(listing, "listing").otherwise("discover")


def share_reached(rows: DataFrame, keys: list[str], value: str, percent: int) -> DataFrame:
    """Per ``keys``, the smallest ``value`` (a whole number of microseconds) that at least ``percent`` % of
    the rows don't exceed.

    Rows are first counted per second. That finds the second in which the value lies, and only its rows
    are ordered, so no task orders all rows of a large group."""
    timed = rows.select(*keys, F.floor(F.col(value) / 1_000_000).alias("_second"), value)
    group = Window.partitionBy(*keys)
    seconds = timed.groupBy(*keys, "_second").agg(F.count("*").alias("_n")).withColumns({
        "_up_to": F.sum("_n").over(group.orderBy("_second")), "_all": F.sum("_n").over(group)})
    reached = F.col("_up_to") * 100 >= F.col("_all") * percent
    within = seconds.where(reached & ((F.col("_up_to") - F.col("_n")) * 100 < F.col("_all") * percent))
    exact = timed.join(within, [*keys, "_second"]).groupBy(*keys, value, "_up_to", "_n", "_all").agg(F.count("*").alias("_same"))
    exact = exact.withColumn("_reached", F.col("_up_to") - F.col("_n") + F.sum("_same").over(group.orderBy(value)))
    return exact.where(F.col("_reached") * 100 >= F.col("_all") * percent).groupBy(*keys).agg(F.min(value).alias(value))


def crawl_health(pages: DataFrame, progress: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per day (UTC) and crawl stage: fetches, failures and how many were made good later, fetches that wait for
    processing, and the delay in seconds within which 95 % arrived.

    Page bodies are never read. A fetch counts on the day it was made, however late it arrives."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    delay = F.unix_micros("ingested_at") - F.unix_micros("fetched_at")
    fetches = pages.select("fetch_id", "url", "status", "fetched_at", day.alias("day"), crawl_stage(F.col("url"), profile).alias("stage"),
                           delay.alias("delay")).dropDuplicates(["fetch_id"])
    good = F.col("status") < 400
    # Only failures look for a later success, and only successes for their progress.
    last_good = pages.where(good).groupBy("url").agg(F.max("fetched_at").alias("last_good"))
    recovered = fetches.where(F.col("status") >= 400).join(last_good, "url").where("last_good > fetched_at")
    pending = fetches.where(good).join(progress.select("url", "fetched_at"), ["url", "fetched_at"], "left_anti")
    keys = ["day", "stage"]
    counted = fetches.groupBy(*keys).agg(F.count("*").alias("fetches"), F.count_if(F.col("status") >= 400).alias("failed"))
    # Distinct urls are counted over one row each, as the home page alone has many fetches.
    urls = fetches.select(*keys, "url").distinct().groupBy(*keys).agg(F.count("*").alias("urls"))
    out = counted.join(urls, keys)
    for name, rows in (("recovered", recovered), ("pending", pending)):
        out = out.join(rows.groupBy(*keys).agg(F.count("*").alias(name)), keys, "left")
    out = out.join(share_reached(fetches, keys, "delay", 95), keys)
    return out.select(*keys, "fetches", "urls", "failed", F.coalesce("recovered", F.lit(0)).alias("recovered"),
                      F.coalesce("pending", F.lit(0)).alias("pending"), (F.col("delay") / 1e6).alias("delay_p95"))


GONE = (404, 410)
WATCHED = ("price_current", "price_original", "in_stock", "prescription_required")


def catalogue_changes(stored: DataFrame, valid_cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Products that are new, changed or gone since they were stored, for systems that copy the catalogue.

    A product is gone if its page's latest fetch says so and no card was seen after it. Every input is
    reduced to one row per URL, with the watched columns only, before the joins."""
    listed = ("url", "fetched_at", *WATCHED)
    old = clean_prices(pick_per_key(stored, "url", ["id"], latest=True, columns=("url", *WATCHED)))
    new = clean_prices(card_as_product(latest_cards(valid_cards, listed), listed))
    old = old.select("url", F.struct(*WATCHED).alias("old"))
    new = new.select("url", F.struct(*WATCHED).alias("new"), F.col("fetched_at").alias("listed_at"))
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id", "status")).alias("page"))
    missing = latest.where(F.col("page.status").isin(*GONE)).select("url", F.col("page.fetched_at").alias("missed_at"))
    both = old.join(new, "url", "full").join(missing, "url", "left")
    gone = F.col("old").isNotNull() & F.col("missed_at").isNotNull() & ~F.coalesce(F.col("listed_at") > F.col("missed_at"), F.lit(False))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in WATCHED)))
    changed = F.col("new").isNotNull() & (F.size(differing) > 0)
    change = F.when(gone, "gone").when(F.col("old").isNull(), "new").when(changed, "changed")
    fields = F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
    here = F.col("change") != "gone"
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "url", "change", fields.alias("changed_fields"), F.col("old.price_current").alias("old_price"),
        F.when(here, F.col("new.price_current")).alias("new_price"), F.col("old.in_stock").alias("old_in_stock"),
        F.when(here, F.col("new.in_stock")).alias("new_in_stock"))
