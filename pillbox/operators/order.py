"""Order-dependent picks: first, last and first-N per key.

The catalogue's "first" and "last" come from crawl order, carried as explicit
ordinal columns. Picking one row per key is an aggregate (``min_by``/``max_by``
over a struct of the ordinals), not a window: the aggregate is combined
map-side before the shuffle, so a hot key (the promoted product on every
listing page) reaches the exchange as one row per map task instead of
thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.profile import DEFAULT_PROFILE, SiteProfile
from pillbox.functions.text import contains_any
from pillbox.runtime import checkpointed

# Crawl order of listing cards within and across crawls.
CARD_ORDER = ("fetched_at", "category_ord", "page_no", "selector_rank", "pos", "record_id")
# Order used to choose the latest card of a product: latest fetch, then the
# card seen last in that crawl.
CARD_LATEST = CARD_ORDER


def pick_per_key(df: DataFrame, keys, order, latest: bool = False, columns=None) -> DataFrame:
    """One whole row per ``keys``: the row with the smallest (or, with
    ``latest``, the largest) ``order`` tuple. Columns are unchanged, or only
    ``columns`` of them are kept: the optimizer can't drop columns of a picked
    row, so those that no later step reads should be left out here.

    The keys stay grouping columns, so a join on them needs no second shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = df.columns if columns is None else list(columns)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = F.struct(*[F.col(c) for c in columns if c not in keys])
    rank = F.struct(*order_cols)
    pick = F.max_by(payload, rank) if latest else F.min_by(payload, rank)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*[F.col(c if c in keys else f"_row.{c}") for c in columns])


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Listing cards with a URL; a re-delivered card (same record_id) once."""
    return cards.where(F.col("url").isNotNull()).dropDuplicates(["record_id"])


def first_seen(cards: DataFrame) -> DataFrame:
    """Order-preserving distinct by URL: the first card of each product in
    crawl order wins whole. Copies of a card can't change the winner."""
    return pick_per_key(cards.where(F.col("url").isNotNull()), "url", CARD_ORDER)


def latest_card(cards: DataFrame) -> DataFrame:
    """The latest card per URL: latest fetch, ties to the card seen last."""
    return pick_per_key(cards, "url", CARD_LATEST, latest=True)


def is_medicine(name: Column, category_name: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """A card looks like a medicine by its name or its category's name."""
    by_name = F.coalesce(contains_any(name, profile.medicine_name_keywords) & name.isNotNull(), F.lit(False))
    by_category = contains_any(category_name, profile.medicine_category_keywords) & category_name.isNotNull()
    return by_name | by_category


def medicine_filter(cards: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Keep cards that look like medicines, then the first passing card per URL."""
    passing = cards.where(F.col("url").isNotNull() & is_medicine(F.col("name"), F.col("category_name"), profile))
    return pick_per_key(passing, "url", CARD_ORDER)


def limit_per_category(cards: DataFrame, n: int = DEFAULT_PROFILE.cards_per_category,
                       order=("fetched_at", "page_no", "selector_rank", "pos", "record_id"),
                       category: str = "category_url") -> DataFrame:
    """First ``n`` cards of each category in listing order, with their rank;
    duplicates of a product count each time. ``n`` = 0 keeps every card.

    With a small cap, Spark plans a group limit that keeps the top ``n`` rows
    per category inside each map task before the shuffle, so a large category
    costs ``n`` rows per task on the wire. Without a cap (or with one too
    large for that) every card is ranked by ``rank_within``, which never puts
    a whole category into one task.
    """
    if n and 0 < n <= GROUP_LIMIT_MAX:
        w = Window.partitionBy(category).orderBy(*[F.col(c) for c in order])
        ranked = cards.withColumn("rank", F.row_number().over(w).cast("int"))
        return ranked.where(F.col("rank") <= n)
    ranked = rank_within(cards, category, order, "rank")
    return ranked.where(F.col("rank") <= n) if n and n > 0 else ranked


# Largest cap for which Spark inserts its partial group limit before the
# shuffle (spark.sql.optimizer.windowGroupLimitThreshold defaults to 1000).
GROUP_LIMIT_MAX = 1000


def rank_within(df: DataFrame, group: str, order, rank_col: str = "rank") -> DataFrame:
    """``df`` with the exact 1-based position of each row within its
    ``group`` by ``order`` (ties in ``order`` are broken arbitrarily).

    A window partitioned by the group alone would sort a hot group (a third
    of all rows) in one task. Instead the rows are range-partitioned on
    (group, order), which splits a hot group over many partitions, and
    checkpointed, which fixes each row's partition. Each row is then ranked
    within its (partition, group) slice, and the slice's offset (the rows of
    the same group in earlier partitions) is added: the offsets come from a
    count per slice, at most partitions + groups rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    ranged = df.repartitionByRange(F.col(group), *order_cols).withColumn("_part", F.spark_partition_id())
    ranged = checkpointed(spark, ranged)
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part", group).orderBy(*order_cols)))
    slices = ranged.groupBy("_part", group).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("_part").alias("_o_part"), F.col(group).alias("_o_group"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, (F.col("_part") == F.col("_o_part"))
                        & F.col(group).eqNullSafe(F.col("_o_group")), "inner")
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_part", "_local", "_o_part", "_o_group", "_offset")
