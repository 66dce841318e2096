"""Jobs over the fetched page feed: ingest, parse once, extract.

Each job filters the feed to the pages it needs *before* the parse (the
Parquet scan reads only the columns named and pushes the status filter
down). One shuffle by fetch then deals the pages over tasks of equal work and
drops re-delivered copies, so each fetch is parsed once and the far more
numerous extracted rows need neither shuffle nor sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.functions import numbers as N
from pillbox.functions.text import labelled_value, resolve_url, url_slug
from pillbox.functions.text import prescription_required as rx
from pillbox.operators import categories as C
from pillbox.operators import details as D
from pillbox.operators import dom
from pillbox.operators import listings as L
from pillbox.operators.analytics import price_bands
from pillbox.operators.clean import clean_prices
from pillbox.operators.order import limit_per_category, pick_per_key
from pillbox.operators.parse import parse_pages
from pillbox.profile import DEFAULT_PROFILE, SiteProfile
from pillbox.runtime import dealt_by, run_dir, stored
from pillbox.sources import pages as P
from pillbox.sources import tables

PAGE_KEYS = ("fetch_id", "url", "fetched_at")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.shop_pages(spark, data_dir)


def crawl_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop pages and the pages of the home page's categories as one feed; no fetch is in both."""
    return feed(spark, data_dir).unionByName(tables.category_pages(spark, data_dir))


def parsed(pages: DataFrame, keys=PAGE_KEYS, tags=None, classed: bool = False) -> DataFrame:
    """Each fetch of ``pages`` once, its body parsed, keeping ``keys`` (and of its elements only ``tags``, if given,
    and with ``classed`` those with a class)."""
    src = pages.select(*dict.fromkeys(("fetch_id", *keys)), "html")
    once = dealt_by(src.sparkSession, src, "fetch_id").dropDuplicates(["fetch_id"])
    return parse_pages(once.select(*keys, "html"), tags=tags, classed=classed)


def listing_fetches(spark, data_dir, profile: SiteProfile = DEFAULT_PROFILE, pages: DataFrame | None = None) -> DataFrame:
    """Successful fetches of category pages, of the shop's page feed unless ``pages`` are given."""
    return P.successful(feed(spark, data_dir) if pages is None else pages).where(P.url_has(profile.category_marker))


def product_fetches(spark, data_dir, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return P.successful(feed(spark, data_dir)).where(P.url_has(profile.product_marker))


def latest_per_url(pages: DataFrame, few_urls: bool = False) -> DataFrame:
    """The latest fetch of each URL (ties to the larger fetch id), whole rows.

    The winner is chosen on the key columns alone: a small aggregate that is
    combined map-side, so a URL fetched all day costs one row per task, and
    no page body is sorted or shuffled for the choice. The rows of the
    winning fetches are then kept by a semi-join on ``fetch_id``. With
    ``few_urls`` the caller guarantees a fixed, small set of URLs, so the
    winners (one per URL) are broadcast outright; otherwise adaptive
    execution broadcasts them when their measured size allows, and the
    planner's runtime Bloom filter prunes losing fetches before a shuffle.

    A re-delivered copy of a winning fetch passes as well; ``parsed`` drops it.
    """
    win = latest_fetch_ids(pages)
    return pages.join(F.broadcast(win) if few_urls else win, "fetch_id", "left_semi")


def latest_fetch_ids(fetches: DataFrame) -> DataFrame:
    """``fetch_id`` of the latest fetch of each URL, from the key columns
    (``fetch_id``, ``url``, ``fetched_at``) only."""
    return fetches.select("fetch_id", "url", "fetched_at").groupBy("url").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")).select("fetch_id")


def home_page(spark, data_dir, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The latest successful fetch of the shop's home page (one row).

    The root URL is written with or without its trailing slash; both name
    the same page, so they are folded before the latest fetch is chosen."""
    root = profile.base_url.rstrip("/")
    home = P.html_pages(feed(spark, data_dir)).where(F.col("url").isin(root, root + "/")) \
        .select("fetch_id", F.lit(root + "/").alias("url"), "fetched_at", "html", "status", "content_type")
    return latest_per_url(home, few_urls=True)


# ---------------------------------------------------------------- ingest

def page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches once each, tagged html or xml; failed fetches are
    written apart with their status."""
    ok, failed = P.ingest(feed(spark, data_dir))
    failed.write.mode("errorifexists").parquet(run_dir(spark, "page_ingest") + "/failed")
    return ok


PAGE_INGEST_SQL = """
SELECT DISTINCT fetch_id, url, fetched_at, status, coalesce(content_type, 'text/html') AS content_type,
  CASE WHEN contains(lower(url), 'xml')
         OR starts_with(lower(coalesce(content_type, 'text/html')), 'application/xml') THEN 'xml'
       ELSE 'html' END AS kind, html
FROM shop_pages WHERE status < 400
"""


def resume_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches that no earlier run has processed (matched on URL
    and fetch time), once each."""
    fetches = P.successful(feed(spark, data_dir)).select("fetch_id", "url", "fetched_at")
    done = tables.crawl_progress(spark, data_dir).select("url", "fetched_at")
    return fetches.join(done, ["url", "fetched_at"], "left_anti").dropDuplicates(["fetch_id"]) \
        .select("fetch_id", "url", "fetched_at")


RESUME_PENDING_SQL = """
SELECT DISTINCT fetch_id, url, fetched_at FROM shop_pages s
WHERE status < 400 AND NOT EXISTS (
  SELECT 1 FROM crawl_progress c WHERE c.url = s.url AND c.fetched_at = s.fetched_at)
"""


# ---------------------------------------------------------------- raw-body prices

def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rupee price written in each successful fetch's raw body."""
    pages = P.successful(feed(spark, data_dir)).select("fetch_id", "html")
    out = pages.select("fetch_id", F.posexplode_outer(N.all_prices(F.col("html"))).alias("ord", "price")) \
        .where(F.col("ord").isNotNull())
    return out.dropDuplicates(["fetch_id", "ord"]).select("fetch_id", F.col("ord").cast("int"), "price")


PARSE_PRICE_SQL = r"""
WITH f AS (SELECT DISTINCT fetch_id, html FROM shop_pages WHERE status < 400),
m AS (SELECT fetch_id,
  regexp_extract_all(html, 'Rs\.[\s\x{00a0}\x{2007}\x{202f}]*([0-9,]*[0-9][0-9,]*)', 1) AS runs FROM f)
SELECT fetch_id, (o - 1)::INT AS ord, replace(runs[o], ',', '')::DOUBLE AS price
FROM m, range(1, len(runs) + 1) t(o)
"""


def price_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and original price of each fetch from the prices on it."""
    pages = P.successful(feed(spark, data_dir)).select("fetch_id", "html")
    prices = pages.select("fetch_id", N.all_prices(F.col("html")).alias("p")).where(F.size("p") > 0)
    cur, orig = N.price_pair(F.col("p"), distinct=True)
    return prices.select("fetch_id", cur.alias("price_current"), orig.alias("price_original"),
                         F.size("p").cast("long").alias("n_prices")).dropDuplicates(["fetch_id"])


PRICE_PAIR_SQL = r"""
WITH f AS (SELECT DISTINCT fetch_id, html FROM shop_pages WHERE status < 400),
m AS (SELECT fetch_id, list_transform(
  regexp_extract_all(html, 'Rs\.[\s\x{00a0}\x{2007}\x{202f}]*([0-9,]*[0-9][0-9,]*)', 1),
  lambda r: replace(r, ',', '')::DOUBLE) AS p FROM f)
SELECT fetch_id, list_min(p) AS price_current,
  CASE WHEN len(list_distinct(p)) > 1 THEN list_max(p) END AS price_original, len(p)::BIGINT AS n_prices
FROM m WHERE len(p) > 0
"""


# ---------------------------------------------------------------- links and metadata

def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per anchor of each HTML fetch."""
    return D.page_links(parsed(P.html_pages(feed(spark, data_dir)), ("fetch_id",), ("a", *D.LAYOUT_TAGS)))


def resolve_url_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw link and image reference with its resolved URL."""
    refs = D.link_and_image_refs(parsed(P.html_pages(feed(spark, data_dir)), ("fetch_id",), ("a", "img"))).distinct()
    return refs.select("raw", resolve_url(F.col("raw")).alias("resolved"))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_metadata(parsed(P.html_pages(feed(spark, data_dir)), ("fetch_id",), ("meta", "title")))


# ---------------------------------------------------------------- listing pages

def listing_cards_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of every listing fetch (first anchor per raw product href)."""
    return L.cards(parsed(listing_fetches(spark, data_dir)))


def card_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_cards_all(spark, data_dir).select("fetch_id", "href", "name")


def card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_cards_all(spark, data_dir).select(
        "fetch_id", "href", "price_current", "price_original", "discount_percentage")


def card_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_cards_all(spark, data_dir).select("fetch_id", "href", "image_url")


def card_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_cards_all(spark, data_dir).select(
        "fetch_id", "href", "in_stock", "prescription_required", "brand", "rating")


def category_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = parsed(listing_fetches(spark, data_dir), ("fetch_id", "url"))
    count, stated = L.stated_count()
    return pages.select("fetch_id", "url", count.alias("product_count"), stated.alias("stated"))


def has_next_page(spark: SparkSession, data_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    pages = P.successful(feed(spark, data_dir)).where(
        P.url_has(profile.category_marker) | P.url_has(profile.az_marker))
    return parsed(pages, ("fetch_id", "url")).select("fetch_id", "url", L.next_link(True).alias("has_next"))


def listing_page_summaries(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per listing fetch: number of product links and whether it links on."""
    links = F.size(F.filter(dom.elements(), lambda e: (e["tag"] == "a")
                            & dom.attr_contains(e, "href", profile.product_marker))).cast("long")
    return parsed(pages).select("fetch_id", "url", "fetched_at", links.alias("n_links"),
                                L.next_link(False).alias("has_next"))


def pagination_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of each category listing a crawl follows."""
    pages = listing_fetches(spark, data_dir).where(F.col("url").rlike(L.LISTING_URL))
    return L.pagination_chain(listing_page_summaries(pages))


# ---------------------------------------------------------------- product pages

def _product_pages(spark, data_dir) -> DataFrame:
    return parsed(product_fetches(spark, data_dir), ("fetch_id", "url"))


def stock_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _product_pages(spark, data_dir).withColumn("t", dom.page_text())
    return pages.select("fetch_id", "url", D.stock_flag(F.col("t")).alias("in_stock"))


def prescription_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _product_pages(spark, data_dir).withColumn("t", dom.page_text())
    return pages.select("fetch_id", "url", D.prescription_flag(F.col("t")).alias("prescription_required"))


def detail_pricing(spark: SparkSession, data_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    pages = parsed(product_fetches(spark, data_dir), ("fetch_id", "url"), (), classed=True).select(
        "fetch_id", "url", D.page_prices().alias("_p"), dom.text_of(D.marked_price_element()).alias("_m"))
    return pages.select("fetch_id", "url", *D.detail_pricing_columns(F.col("_p"), F.col("_m")),
                        F.lit(profile.currency).alias("currency"))


def detail_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product images of each product fetch; ``ord`` is the place of the first occurrence among all."""
    pages = _product_pages(spark, data_dir).select("fetch_id", D.product_images(distinct=False).alias("imgs"))
    out = pages.select("fetch_id", F.posexplode("imgs").alias("ord", "image_url"))
    return out.groupBy("fetch_id", "image_url").agg(F.min("ord").alias("ord")).select("fetch_id", "ord", "image_url")


def detail_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _product_pages(spark, data_dir).withColumn("t", dom.page_text())
    return pages.select("fetch_id", "url", D.rating_value().alias("rating"),
                        D.review_count(F.col("t")).alias("review_count"))


def detail_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested detail record per product fetch; unparsable pages keep
    their row with ``parse_error`` set."""
    pages = parsed(product_fetches(spark, data_dir), ("fetch_id", "url", "fetched_at"), D.DETAIL_TAGS, classed=True)
    return D.detail_records(pages).withColumnRenamed("fetched_at", "scraped_at")


def detail_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_extraction(spark, data_dir).select("fetch_id", "url", "name", "sku", "description")


def detail_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_extraction(spark, data_dir).select(
        "fetch_id", "url", "manufacturer", "ingredients", "dosage", "form", "prescription_required")


def detail_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_extraction(spark, data_dir).select(
        "fetch_id", "url", "in_stock", "stock_quantity", "delivery_info")


def labelled_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product page's labelled values, one row per page and label set."""
    recs = detail_extraction(spark, data_dir)
    fields = ["manufacturer", "ingredients", "dosage", "form", "sku", "delivery_info"]
    return recs.select("fetch_id", "url", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("x")) \
        .select("fetch_id", "url", "x.field", "x.value")


def detail_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic detail record of every product fetch."""
    return basic_details(_product_pages(spark, data_dir))


def basic_details(product_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Basic detail extractor: name, page-wide prices (the first of each text
    node, counted with duplicates), description, product images, brand label, flags."""
    pages = product_pages.select(
        "fetch_id", "url", "nodes", "elements", dom.page_text().alias("t"), F.filter(L.node_prices(), lambda p: p.isNotNull()).alias("_p"),
        dom.stripped_text_of(D.first_of((("tag", "h1"), ("class", "product-title"), ("class", "product-name"))))
        .alias("name"),
        dom.stripped_text_of(D.first_of((("class", "product-description"), ("class", "product-details"),
                                         ("class", "description")))).alias("description"),
    )
    cur, orig = N.price_pair(F.col("_p"), distinct=False)
    imgs = F.array_sort(F.array_distinct(F.transform(F.filter(
        F.transform(F.filter(dom.elements(), lambda e: e["tag"] == "img"), lambda e: dom.attr(e, "src")),
        lambda s: s.isNotNull() & F.contains(F.lower(s), F.lit("product"))),
        lambda s: resolve_url(s, profile.base_url))))
    brand = labelled_value(F.col("t"), (r"Brand:\s*", r"Manufacturer:\s*", r"Company:\s*"))
    return pages.select(
        "fetch_id", "url", "name", cur.alias("price_current"), orig.alias("price_original"),
        N.extracted_discount(cur, orig).alias("discount_percentage"), "description", imgs.alias("images"),
        brand.alias("brand"), (~F.lower(F.col("t")).rlike("out of stock|not available|unavailable")).alias("in_stock"),
        rx(F.col("t"), "basic", profile).alias("prescription_required"),
    )


# ---------------------------------------------------------------- categories

def sitemap_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = parsed(P.xml_pages(feed(spark, data_dir)), ("fetch_id", "fetched_at"))
    return C.sitemap_categories(pages).select("url", "name", "slug", "source")


def _home_parsed(spark, data_dir) -> DataFrame:
    return parsed(home_page(spark, data_dir), ("fetch_id", "fetched_at"))


def homepage_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.homepage_categories(_home_parsed(spark, data_dir))


def navigation_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.navigation_categories(_home_parsed(spark, data_dir))


def categories_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.categories_basic(_home_parsed(spark, data_dir))


def category_from_link(spark: SparkSession, data_dir: str, profile: SiteProfile = DEFAULT_PROFILE
                       ) -> DataFrame:
    """Every category or A-Z anchor of every HTML fetch turned into a
    category record (anchors that yield no name give none)."""
    pages = parsed(P.html_pages(feed(spark, data_dir)), ("fetch_id",))
    arr = F.transform(F.filter(dom.elements(), lambda e: (e["tag"] == "a") & F.coalesce(
        dom.attr(e, "href").rlike(f"{profile.category_marker}|{profile.az_marker}"), F.lit(False))),
        lambda a: F.struct(a["idx"].alias("anchor_idx"), C.category_from_link(a, profile).alias("r")))
    rows = pages.select("fetch_id", F.explode_outer(arr).alias("x")).where(F.col("x.r").isNotNull())
    return rows.select("fetch_id", "x.anchor_idx", "x.r.*")


def category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories from the home page, sitemaps, the A-Z list and navigation,
    one row per URL, the first source winning."""
    home = _home_parsed(spark, data_dir)
    maps = parsed(P.xml_pages(feed(spark, data_dir)), ("fetch_id", "fetched_at"))
    return C.discover_categories(home, maps).select(
        "name", "url", "slug", "image_url", "source", "source_rank", "selector_rank", "pos")


def category_landing_pages(spark, data_dir, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Latest fetch of each category's first listing page, keyed by the
    category URL (the listing URL without its page parameter)."""
    pages = listing_fetches(spark, data_dir, profile, crawl_feed(spark, data_dir)).where(
        ~F.col("url").rlike(r"[?&]page=") | F.col("url").rlike(r"[?&]page=1$"))
    base = F.regexp_replace(F.col("url"), r"[?&]page=1$", "")
    return latest_per_url(pages.select("fetch_id", base.alias("url"), "fetched_at", "html"))


def subcategory_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = parsed(category_landing_pages(spark, data_dir), ("fetch_id", "url", "fetched_at"))
    return C.subcategory_edges(pages)


def subcategories_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = parsed(category_landing_pages(spark, data_dir), ("fetch_id", "url"))
    return C.subcategories_basic(pages).withColumnRenamed("url", "parent_url")


def category_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered categories followed by their one-hop subcategories, as a bag."""
    return frontier_of(spark, data_dir, category_discovery(spark, data_dir))


def frontier_of(spark: SparkSession, data_dir: str, found: DataFrame) -> DataFrame:
    """``found`` categories and the subcategories, filtered lists included, that their landing pages link to."""
    landing = category_landing_pages(spark, data_dir).join(found.select("url").distinct(), "url", "left_semi")
    subs = C.subcategory_edges(parsed(landing, ("fetch_id", "url", "fetched_at")))
    cols = ["name", "url", "slug", "image_url", "source", "selector_rank", "pos"]
    return (found.select(*cols, F.lit(None).cast("string").alias("parent_url"), F.lit(0).alias("hop"))
            .unionByName(subs.select(*cols, "parent_url", F.lit(1).alias("hop"))))


# ---------------------------------------------------------------- listings over categories

def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product cards of listing pages over all card selectors, first per raw href; nameless cards dropped."""
    return L.cards(parsed(listing_fetches(spark, data_dir)), containers=True).where(F.col("name").isNotNull())


def listing_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic product cards of every listing fetch."""
    return L.basic_cards(parsed(listing_fetches(spark, data_dir), ("fetch_id", "url")))


def listing_extraction(spark: SparkSession, data_dir: str, cap: int = DEFAULT_PROFILE.cards_per_category,
                       categories: DataFrame | None = None) -> DataFrame:
    """All named product cards of every category: pages in the crawl's
    pagination chain, first ``cap`` cards per category in listing order,
    tagged with their category, as a bag. ``categories`` (``name``, distinct
    ``url``) are the discovered ones unless given.

    Listing pages are parsed once: each page's link count, next-link flag
    and gathered cards are stored together; the pagination walk reads the
    small per-page columns alone and the chosen pages' cards are exploded.
    Ranking reads the cards more than once, so they are stored before it.
    """
    profile = DEFAULT_PROFILE
    cats = (category_discovery(spark, data_dir) if categories is None else categories).select(
        F.col("name").alias("category_name"), F.col("url").alias("category_url"))
    pages = listing_fetches(spark, data_dir, profile, crawl_feed(spark, data_dir)).where(F.col("url").rlike(L.ANY_LISTING_URL))
    links = F.size(F.filter(dom.elements(), lambda e: (e["tag"] == "a")
                            & dom.attr_contains(e, "href", profile.product_marker))).cast("long")
    per_page = L.with_card_array(parsed(pages), containers=True).select(
        "fetch_id", "url", "fetched_at", links.alias("n_links"), L.next_link(False).alias("has_next"), "_cards")
    per_page = stored(spark, per_page, "listing_pages")
    chain = L.pagination_chain(per_page.select("fetch_id", "url", "fetched_at", "n_links", "has_next"), listing_url=L.ANY_LISTING_URL)
    chosen = per_page.select("fetch_id", "fetched_at", "_cards").join(
        chain.select("fetch_id", "base_url", "page_no"), "fetch_id")
    tagged = L.explode_cards(chosen).where(F.col("name").isNotNull()).join(cats, F.col("base_url") == F.col("category_url"))
    if not cap:
        tagged = stored(spark, tagged, "listing_cards")
    ranked = limit_per_category(tagged, cap,
                                order=("page_no", "selector_rank", "pos"))
    return ranked.select(
        "name", resolve_url(F.col("href")).alias("url"), url_slug(F.col("href"), profile.product_marker).alias("slug"),
        "image_url", "price_current", "price_original", "discount_percentage", "in_stock",
        "prescription_required", "brand", "rating", "category_name", "category_url", "fetched_at",
        "page_no", "selector_rank", "pos", "rank")


def shop_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages to the shop's price band spread: cards, the latest card
    per product, impossible prices cleared, bands."""
    cards = L.cards(parsed(listing_fetches(spark, data_dir))).select(
        resolve_url(F.col("href")).alias("product_url"), "fetched_at", "fetch_id", "pos", "price_current", "price_original")
    latest = pick_per_key(cards, "product_url", ["fetched_at", "fetch_id", "pos"], latest=True)
    return price_bands(clean_prices(latest))


# Sets that hold the links of one page: the home page links to other offers with every fetch, so its links
# over time may be too many for one row.
LINK_SETS = 4


def next_crawl_urls(spark: SparkSession, data_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Work list of the next crawl: every shop page that a fetched page links to and that was never fetched
    successfully, with how many pages link to it and how earlier attempts ended.

    A page's links travel together, each once however often the page was fetched: layout links stand on every
    page, so a row for each page and link would be most of the work. They are counted per target before the join."""
    pages = crawl_feed(spark, data_dir)
    links = parsed(P.html_pages(pages), ("url",), ("a",)).select(F.col("url").alias("page"), F.explode(F.array_distinct(F.transform(
        F.filter(dom.elements(), lambda e: (e["tag"] == "a") & dom.attr(e, "href").isNotNull()), lambda e: dom.attr(e, "href")))).alias("href"))
    target = F.substring_index(resolve_url(F.col("href"), profile.base_url), "#", 1)
    markers = (profile.product_marker, profile.category_marker, profile.az_marker)
    wanted = F.col("url").startswith(profile.base_url + "/") & F.greatest(*(P.url_has(m).cast("int") for m in markers)).cast("boolean")
    part = F.pmod(F.xxhash64("url"), F.lit(LINK_SETS)).alias("part")
    of_page = links.select("page", target.alias("url")).where(wanted).groupBy("page", part).agg(F.collect_set("url").alias("urls"))
    linked = of_page.select(F.explode("urls").alias("url")).groupBy("url").agg(F.count("*").alias("referrers"))
    fetches = pages.select("url", "fetch_id", "fetched_at", "status")
    done = fetches.where(F.col("status") < 400).select("url").distinct()
    failed = fetches.where(F.col("status") >= 400).groupBy("url").agg(
        F.count_distinct("fetch_id").alias("failed_fetches"), F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"))
    return linked.join(done, "url", "left_anti").join(failed, "url", "left").select(
        "url", "referrers", F.coalesce("failed_fetches", F.lit(0)).alias("failed_fetches"), "last_status")
