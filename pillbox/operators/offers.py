"""Prices over time and across products with the same ingredients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.functions.structured import json_ld
from pillbox.functions.text import normalise_text
from pillbox.operators.joins import latest_details
from pillbox.profile import DEFAULT_PROFILE, SiteProfile


def is_real_price(price: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Within the shop's possible prices; NaN is not."""
    return (price > profile.price_floor) & (price <= profile.price_ceiling)


def observations(cards: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per product and crawl time: price and stock state of the last card of that crawl.

    A product promoted on every page has a tenth of all cards. The last card is
    an aggregate combined before the shuffle, so each task sends one row of it."""
    real = cards.where(F.col("url").isNotNull() & is_real_price(F.col("price_current"), profile))
    last = F.max_by(F.struct("price_current", F.coalesce("in_stock", F.lit(True)).alias("in_stock")),
                    F.struct("category_ord", "page_no", "selector_rank", "pos", "record_id"))
    return real.groupBy("url", "fetched_at").agg(last.alias("o")).select("url", "fetched_at", "o.*")


def offer_history(cards: DataFrame) -> DataFrame:
    """Periods in which a product's price and stock state stayed the same, numbered from 1 per product.

    The windows run over one row per crawl of a product, not over its cards."""
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    state = F.struct("price_current", "in_stock")
    changed = F.coalesce((state != F.lag(state).over(by_time)).cast("long"), F.lit(1))
    numbered = observations(cards).withColumn("_new", changed).withColumn("period_no", F.sum("_new").over(by_time))
    periods = numbered.groupBy("url", "period_no").agg(
        F.first("price_current").alias("price_current"), F.first("in_stock").alias("in_stock"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count("*").alias("observations"))
    before = F.lag("price_current").over(Window.partitionBy("url").orderBy("period_no"))
    return periods.withColumn("change_pct", 100 * (F.col("price_current") - before) / before)


def ingredient_price_comparison(details: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each product beside the cheapest available one with the same ingredients.

    Products are first counted per ingredients and price. Ranks and the cheapest
    offer come from a window over those counts, so ingredients that very many
    products share cost one row per distinct price."""
    latest = latest_details(details.select("url", "scraped_at", "detail_id", "ingredients", "price_current", "in_stock"))
    products = latest.select("url", F.lower(normalise_text(F.col("ingredients"))).alias("ingredient_key"), "price_current",
                             F.coalesce("in_stock", F.lit(True)).alias("_available"))
    products = products.where((F.col("ingredient_key") != "") & is_real_price(F.col("price_current"), profile))
    per_price = products.groupBy("ingredient_key", "price_current").agg(
        F.count("*").alias("_n"), F.min(F.when(F.col("_available"), F.col("url"))).alias("_url"))
    everyone = Window.partitionBy("ingredient_key")
    lower = everyone.orderBy("price_current").rowsBetween(Window.unboundedPreceding, -1)
    offer = F.struct("price_current", "_url")
    ranked = per_price.select(
        F.col("ingredient_key").alias("_key"), F.col("price_current").alias("_price"),
        F.sum("_n").over(everyone).alias("options"), (F.coalesce(F.sum("_n").over(lower), F.lit(0)) + 1).alias("price_rank"),
        F.min(F.when(F.col("_url").isNotNull(), offer)).over(everyone).alias("_best"))
    same = (F.col("ingredient_key") == F.col("_key")) & (F.col("price_current") == F.col("_price"))
    return products.join(ranked, same).select(
        "url", "ingredient_key", "price_current", "options", "price_rank",
        F.col("_best._url").alias("cheapest_url"), F.col("_best.price_current").alias("cheapest_price"),
        (100 * (F.col("price_current") - F.col("_best.price_current")) / F.col("price_current")).alias("saving_pct"))


# Which of several cards of one fetch time is the last.
CARD_PLACE = ("category_ord", "page_no", "selector_rank", "pos", "record_id")


def price_index(cards: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Daily index of prices per category and for the whole shop (scope ``ALL``), 100 on a scope's first day.

    A product is compared only with itself, so new products never move the index. A price holds until the
    next card, so only days on which a product has cards are looked at: its first day adds it to the
    products compared from the next day on, later ones may move the price."""
    real = cards.where(F.col("url").isNotNull() & is_real_price(F.col("price_current"), profile))
    last = F.struct("fetched_at", *CARD_PLACE, "price_current")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    per_category = real.groupBy(F.col("category_url").alias("scope"), "url", day.alias("day")).agg(F.max(last).alias("last"))
    shop = per_category.groupBy(F.lit("ALL").alias("scope"), "url", "day").agg(F.max("last").alias("last"))
    prices = per_category.unionByName(shop).select("scope", "url", "day", F.col("last.price_current").alias("price"))
    before = F.lag("price").over(Window.partitionBy("scope", "url").orderBy("day"))
    moves = prices.withColumn("before", before).groupBy("scope", "day").agg(
        F.count_if(F.col("before").isNull()).alias("started"), F.count_if(F.col("before") != F.col("price")).alias("changed"),
        F.sum(F.ln(F.col("price") / F.col("before"))).alias("moved"))
    end = real.select(F.max(day)).scalar()
    days = moves.groupBy("scope").agg(F.min("day").alias("first")).select("scope", F.explode(F.sequence("first", end)).alias("day"))
    by_day = Window.partitionBy("scope").orderBy("day")
    compared = F.coalesce(F.sum("started").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = days.join(moves, ["scope", "day"], "left").withColumn("products", compared)
    step = F.when(F.col("products") > 0, F.coalesce("moved", F.lit(0.0)) / F.col("products")).otherwise(0.0)
    return filled.select("scope", "day", "products", F.coalesce("changed", F.lit(0)).alias("changed"),
                         (100 * F.exp(F.sum(step).over(by_day))).alias("index"))


def price_audit(details: DataFrame, cards: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The price of each detail record beside that in its JSON-LD and that of the product's latest card by
    then, and whether they agree.

    Cards are reduced to one per product and fetch time before they meet the records in time order, so
    a product that stands on every listing page costs one row per crawl."""
    def possible(price: Column) -> Column:
        return F.when(is_real_price(price, profile), price)

    seen = cards.where(F.col("url").isNotNull()).groupBy("url", F.col("fetched_at").alias("at")).agg(
        F.max(F.struct(*CARD_PLACE, "price_current")).alias("card"))
    records = details.select("url", F.col("scraped_at").alias("at"), "detail_id", F.col("price_current").alias("page_price"),
                             json_ld(F.col("structured_data"))["ld_price"].alias("data_price"))
    # A card of the same time as the record counts: rows without a record come first.
    so_far = Window.partitionBy("url").orderBy("at", F.col("detail_id").asc_nulls_first())
    met = records.unionByName(seen, allowMissingColumns=True).withColumn("card", F.last("card", ignorenulls=True).over(so_far))
    audited = met.where(F.col("detail_id").isNotNull()).select(
        "detail_id", "url", possible(F.col("page_price")).alias("page_price"), possible(F.col("data_price")).alias("data_price"),
        possible(F.col("card.price_current")).alias("listed_price"))
    known = F.array_compact(F.array("page_price", "data_price", "listed_price"))
    low, high = F.array_min(known), F.array_max(known)
    return audited.withColumns({"spread_pct": F.when(F.size(known) > 1, 100 * (high - low) / low),
                                "agrees": F.when(F.size(known) > 1, high == low)})
