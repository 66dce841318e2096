"""Product cards of listing pages, category counts, next links and pagination.

All rules are expressions over a parsed page (see ``parse.py``). Per-card
values are computed inside one ``transform`` over the page's card anchors
and only then exploded, so a page's text is never copied into every card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.functions import numbers as N
from pillbox.functions.text import WS_CLASS, contains_any, resolve_url, strip_ws, url_slug
from pillbox.operators import dom
from pillbox.operators.order import pick_per_key
from pillbox.profile import DEFAULT_PROFILE, SiteProfile

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Brand labels on a card, tried in order: 'by' then white space, 'brand:',
# 'manufacturer:'; the brand is the run of letters and white space after it.
BRAND_PATTERNS = (r"by[\s ]+", r"brand:[\s ]*", r"manufacturer:[\s ]*")
BRAND_RUN = r"([A-Za-z\s ]+)"


def first_per_value(arr: Column, key) -> Column:
    """Keep the first element of ``arr`` for each value of ``key(element)``.
    ``arr`` should be a plain column so it is not recomputed per element."""
    return F.filter(arr, lambda x, i: ~F.exists(F.slice(arr, 1, i), lambda y: key(y) == key(x)))


def card_regions(profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The regions of each card class."""
    return F.array(*(dom.regions(lambda p, name=name: dom.has_class(p, name)) for name in profile.card_classes))


def anchor_rank(a: Column, regions: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The first card selector that matches an anchor: 0 a product link, 1 and 2 any link inside an element of
    the card classes, NULL none. (A fourth selector, product links in product-like classes, adds nothing to the first.)"""
    rank = F.when(dom.attr_contains(a, "href", profile.product_marker), 0)
    for i in range(len(profile.card_classes)):
        rank = rank.when((dom.attr(a, "href") != "") & dom.inside(a, F.get(regions, F.lit(i))), i + 1)
    return rank


def with_product_anchors(parsed: DataFrame, keys, profile: SiteProfile = DEFAULT_PROFILE, containers: bool = False) -> DataFrame:
    """Adds ``_anchors``: the first anchor per raw href, in document order, of those whose href contains the product
    marker. With ``containers`` all links inside card elements follow, selector by selector. ``_regions`` are the
    page's ``card_regions``."""
    links = F.filter(dom.elements(), lambda e: (e["tag"] == "a") & (dom.attr(e, "href") != ""))
    parsed = parsed.select(*keys, "nodes", "elements", links.alias("_links"), card_regions(profile).alias("_regions"))
    anchors = F.filter("_links", lambda e: dom.attr_contains(e, "href", profile.product_marker))
    if containers:
        def of_rank(rank: int) -> Column:
            return F.filter("_links", lambda e: anchor_rank(e, F.col("_regions"), profile) == rank)

        anchors = F.concat(anchors, *(of_rank(i + 1) for i in range(len(profile.card_classes))))
    step = parsed.select(*keys, "nodes", "elements", "_regions", anchors.alias("_all"))
    return step.select(*keys, "nodes", "elements", "_regions",
                       first_per_value(F.col("_all"), lambda e: dom.attr(e, "href")).alias("_anchors"))


def node_prices() -> Column:
    """The first price of each text node of the page, NULL where it has none. Elements hold a range of nodes, so
    the price pattern runs once per node however many cards share an ancestor."""
    return F.transform(dom.nodes(), lambda n: N.first_price(n["text"]))


def prices_in(e: Column, prices: Column) -> Column:
    """The prices of ``node_prices`` that lie inside element ``e``."""
    return F.filter(F.slice(prices, e["first_node"] + 1, F.greatest(e["end_node"] - e["first_node"], F.lit(0))), lambda p: p.isNotNull())


def card_raw(a: Column, prices: Column, regions: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Everything a card reads from its page, gathered in one pass per anchor:
    name candidates, first image's attributes, first prices of the text
    nodes under the third ancestor, and the text of anchor, parent and
    grandparent."""
    descs = dom.descendants(a)
    heading = dom.first_match(descs, lambda d: d["tag"].isin(*HEADINGS))
    named = dom.first_match(descs, lambda d: dom.class_contains(d, "name") | dom.class_contains(d, "title"))
    img = dom.first_match(descs, lambda d: d["tag"] == "img")
    near = dom.let(dom.ancestor_or_self(a, 3), lambda area: prices_in(area, prices))
    p1 = dom.parent(a)
    p2 = dom.parent(p1)
    return F.struct(
        a["idx"].alias("anchor_idx"),
        anchor_rank(a, regions, profile).alias("selector_rank"),
        dom.attr(a, "href").alias("href"),
        dom.stripped_text_of(a).alias("c_text"),
        dom.attr(a, "title").alias("c_title"),
        dom.attr(a, "alt").alias("c_alt"),
        dom.stripped_text_of(heading).alias("c_heading"),
        dom.stripped_text_of(named).alias("c_named"),
        img["attrs"].alias("img_attrs"),
        F.array_distinct(near).alias("prices"),
        F.concat_ws(" ", dom.text_of(a), dom.text_of(p1), dom.text_of(p2)).alias("text"),
    )


def pick_name(*candidates: Column) -> Column:
    """First candidate longer than two characters after trimming, trimmed."""
    return F.coalesce(*[F.when(F.length(strip_ws(c)) > 2, strip_ws(c)) for c in candidates])


def card_brand(text: Column) -> Column:
    """Brand after 'by', else 'brand:', else 'manufacturer:' (case ignored,
    no word boundaries): the run of letters and white space that follows,
    trimmed, when longer than one character."""
    out = F.lit(None).cast("string")
    for pat in reversed(BRAND_PATTERNS):
        run = strip_ws(F.regexp_extract(text, f"(?i){pat}{BRAND_RUN}", 1))
        out = F.when(F.length(run) > 1, run).otherwise(out)
    return out


def card_columns(profile: SiteProfile = DEFAULT_PROFILE) -> list[Column]:
    """Card fields from the gathered raw columns (plain expressions, so they
    run in generated code with common parts computed once)."""
    cur, orig = N.price_pair(F.col("prices"), distinct=False)
    text = F.col("text")
    return [
        pick_name(F.col("c_text"), F.col("c_title"), F.col("c_alt"), F.col("c_heading"), F.col("c_named"))
        .alias("name"),
        resolve_url(dom.image_source(F.col("img_attrs"), profile.image_attributes), profile.base_url)
        .alias("image_url"),
        cur.alias("price_current"), orig.alias("price_original"),
        N.extracted_discount(cur, orig).alias("discount_percentage"),
        (~contains_any(text, profile.stock_out_phrases)).alias("in_stock"),
        contains_any(text, profile.prescription_phrases_card).alias("prescription_required"),
        card_brand(text).alias("brand"),
        F.lit(None).cast("double").alias("rating"),
    ]


def with_card_array(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, containers: bool = False) -> DataFrame:
    """Per page: its key columns and ``_cards``, the gathered raw values of
    each card (see ``with_product_anchors``), not yet exploded."""
    keys = [c for c in parsed.columns if c not in ("nodes", "elements", "parse_error")]
    pages = with_product_anchors(parsed, keys, profile, containers)
    gathered = dom.let(node_prices(), lambda prices: dom.let(F.col("_regions"), lambda regions: F.transform(
        F.col("_anchors"), lambda a: card_raw(a, prices, regions, profile))))
    return pages.select(*keys, "nodes", "elements", gathered.alias("_cards"))


def explode_cards(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per card of pages carrying ``_cards``, with its position."""
    keys = [c for c in pages.columns if c not in ("nodes", "elements", "parse_error", "_cards")]
    rows = pages.select(*keys, F.posexplode_outer("_cards").alias("pos", "c")).where(F.col("pos").isNotNull()) \
        .select(*keys, "pos", "c.*")
    return rows.select(*keys, "pos", "anchor_idx", "selector_rank", "href", *card_columns(profile))


def cards(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, containers: bool = False) -> DataFrame:
    """One row per (page, raw product href): the first anchor with that href
    and everything a card reads from it. Carries the page's key columns and
    ``pos``, the card's position on the page."""
    return explode_cards(with_card_array(parsed, profile, containers).drop("nodes", "elements"), profile)


def basic_cards(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Product links as a simple shop page states them, first per page and resolved URL.

    The name is the link's first heading, even an empty one, else its text; shorter than two characters it is no
    product. Prices are those of the nearest of three ancestors that has any, repeats counted."""
    keys = [c for c in parsed.columns if c not in ("nodes", "elements", "parse_error")]
    links = F.filter(dom.elements(), lambda e: (e["tag"] == "a") & dom.attr_contains(e, "href", profile.product_marker))

    def raw(a: Column, prices: Column) -> Column:
        heading = dom.first_match(dom.descendants(a), lambda d: d["tag"].isin(*HEADINGS))
        around = [dom.parent(a)]
        around += [dom.parent(around[0]), dom.parent(dom.parent(around[0]))]
        found = F.filter(F.array(*(prices_in(e, prices) for e in around)), lambda p: F.size(p) > 0)
        return F.struct(
            dom.attr(a, "href").alias("href"),
            F.when(heading.isNotNull(), dom.stripped_text_of(heading)).otherwise(dom.stripped_text_of(a)).alias("name"),
            dom.attr(dom.first_match(dom.descendants(a), lambda d: d["tag"] == "img"), "src").alias("src"),
            F.get(found, 0).alias("prices"))

    gathered = dom.let(node_prices(), lambda prices: F.transform(links, lambda a: raw(a, prices)))
    rows = parsed.select(*keys, F.posexplode(gathered).alias("pos", "c")).select(*keys, "pos", "c.*").where(F.length("name") >= 2)
    current, original = N.price_pair(F.col("prices"), distinct=False)
    named = rows.select(
        *keys, "pos", "name", resolve_url(F.col("href"), profile.base_url).alias("product_url"), url_slug(F.col("href"), profile.product_marker).alias("slug"),
        resolve_url(F.nullif("src", F.lit("")), profile.base_url).alias("image_url"), current.alias("price_current"), original.alias("price_original"))
    return pick_per_key(named, [*keys, "product_url"], ["pos"])


def stated_count(profile: SiteProfile = DEFAULT_PROFILE) -> tuple[Column, Column]:
    """(product count a listing page states or its number of product links,
    whether the page stated it)."""
    candidates = [
        dom.first_element(lambda e: dom.has_class(e, "product-count")),
        dom.first_element(lambda e: dom.has_class(e, "results-count")),
        dom.first_element(lambda e: dom.class_contains(e, "count")),
        dom.first_element(lambda e: dom.has_class(e, "total-products")),
    ]
    stated = F.lit(None).cast("long")
    for c in reversed(candidates):
        run = F.regexp_extract(dom.text_of(c), r"([0-9]+)", 1)
        stated = F.when(run != "", run.try_cast("long")).otherwise(stated)
    links = F.size(F.filter(dom.elements(), lambda e: (e["tag"] == "a")
                            & dom.attr_contains(e, "href", profile.product_marker))).cast("long")
    return F.coalesce(stated, links), stated.isNotNull()


def next_link(with_pagination: bool = True) -> Column:
    """Whether the page links to a next page: a 'page=' link whose text holds
    'Next' or '>', (optionally) a 'page=' link inside '.pagination', an
    element of class 'next-page', or any class containing 'next'."""
    link_next = F.exists(dom.elements(), lambda e: (e["tag"] == "a") & dom.attr_contains(e, "href", "page=")
                         & (F.contains(dom.text_of(e), F.lit("Next")) | F.contains(dom.text_of(e), F.lit(">"))))
    classed = F.exists(dom.elements(), lambda e: dom.has_class(e, "next-page") | dom.class_contains(e, "next"))
    out = link_next | classed
    if with_pagination:
        in_pagination = dom.let(dom.regions(lambda p: dom.has_class(p, "pagination")), lambda found: F.exists(
            dom.elements(), lambda e: (e["tag"] == "a") & dom.attr_contains(e, "href", "page=") & dom.inside(e, found)))
        out = out | in_pagination
    return out


LISTING_URL = r"^(.*)\?page=([1-9][0-9]*)$"
# Filtered lists have a query of their own before the page number.
ANY_LISTING_URL = r"^(.*)[?&]page=([1-9][0-9]*)$"


def pagination_chain(listing_pages: DataFrame, category_marker: str = DEFAULT_PROFILE.category_marker,
                     listing_url: str = LISTING_URL) -> DataFrame:
    """Pages a crawl follows per category listing.

    ``listing_pages`` has one row per fetch with ``url``, ``fetch_id``,
    ``fetched_at``, ``n_links`` and ``has_next``. Per page URL the latest
    fetch counts. Walking pages 1, 2, ... a page is included when every page
    before it exists, is non-empty and has a next link, and it is itself
    non-empty. The window runs over one small summary row per page.
    """
    pages = listing_pages.select(
        "*",
        F.regexp_extract("url", listing_url, 1).alias("base_url"),
        F.regexp_extract("url", listing_url, 2).alias("page_txt"),
    ).where((F.col("page_txt") != "") & F.contains(F.col("base_url"), F.lit(category_marker)))
    pages = pages.withColumn("page_no", F.col("page_txt").try_cast("int")).where(F.col("page_no").isNotNull())
    latest = pages.groupBy("base_url", "page_no").agg(
        F.max_by(F.struct("fetch_id", "n_links", "has_next"), F.struct("fetched_at", "fetch_id")).alias("p"))
    latest = latest.select("base_url", "page_no", "p.*")
    w = Window.partitionBy("base_url").orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    walked = latest.select(
        "*",
        F.row_number().over(w).alias("rn"),
        F.coalesce(F.bool_and((F.col("n_links") > 0) & F.col("has_next")).over(before), F.lit(True)).alias("reach"),
    )
    return walked.where((F.col("rn") == F.col("page_no")) & F.col("reach") & (F.col("n_links") > 0)).select(
        "base_url", "page_no", "fetch_id", F.col("n_links").cast("long").alias("n_links"))
