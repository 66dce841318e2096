"""Category discovery from fetched pages: home page, sitemaps, the A-Z list,
navigation regions and one-hop subcategories, united with a source priority.

Every extractor returns rows with ordinal columns (``source_rank``,
``selector_rank``, ``pos``, and the page's fetch time) so that "first"
means the same thing however Spark partitions the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.functions.text import resolve_url, slug_to_title, strip_ws, url_slug
from pillbox.operators import dom
from pillbox.operators.order import pick_per_key
from pillbox.profile import DEFAULT_PROFILE, SiteProfile

# Home-page selectors, in priority order.
HOME_SELECTORS = ("a[href*=/cat/]", "a[href*=/atozmedicine/]", ".category-item a", ".category-card a",
                  "[class*=category] a")
# Subcategory selectors on a category page (discovery run), in order.
SUBCATEGORY_SELECTORS = ("a[href*=/cat/]", ".subcategory a", ".filter a", ".category-filter a")
# Subcategory selectors of the basic extractor, in order.
BASIC_SUBCATEGORY_SELECTORS = ("a[href*=/cat/]", "a[href*=/subcat/]", ".category-item a", ".subcategory a")
LAYOUT_TAGS = ("nav", "header", "footer")
AZ_PARENT = "A to Z Medicine"

CATEGORY_LINK_DDL = ("name STRING, url STRING, slug STRING, image_url STRING, source STRING, "
                     "parent_category STRING, parent_url STRING, source_rank INT, selector_rank INT, pos INT")


def selected(selector: str) -> Column:
    """The page's anchors that match a selector of the forms used here."""
    if selector.startswith("a[href*="):
        part = selector[len("a[href*="):-1]
        return F.filter(dom.elements(), lambda e: (e["tag"] == "a") & dom.attr_contains(e, "href", part))
    if selector.startswith("[class*="):
        part = selector[len("[class*="):selector.index("]")]
        around = dom.regions(lambda p: dom.class_contains(p, part))
    else:
        cls = selector[1:selector.index(" ")]
        around = dom.regions(lambda p: dom.has_class(p, cls))
    return dom.let(around, lambda found: F.filter(dom.elements(), lambda e: (e["tag"] == "a") & dom.inside(e, found)))


def category_record(href: Column, text: Column, title: Column, alt: Column, img_src: Column,
                    profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """A category record from an anchor's href, trimmed-node text, title and
    alt attributes and first image source, or NULL when it yields no name.

    Name: the text; if shorter than 2, the title, else alt, else a name made
    from the URL ('/cat/' slug in title case, or 'Medicines - X'); dropped if
    still shorter than 2. Only hrefs starting with '/' are resolved; others
    are kept as written.
    """
    from_attrs = F.coalesce(F.nullif(title, F.lit("")), F.nullif(alt, F.lit("")))
    from_url = (F.when(F.contains(href, F.lit(profile.category_marker)),
                       slug_to_title(F.substring_index(href, profile.category_marker, -1)))
                .when(F.contains(href, F.lit(profile.az_marker)),
                      F.concat(F.lit("Medicines - "), F.substring_index(href, profile.az_marker, -1))))
    name = F.when(F.length(text) >= 2, text).otherwise(F.coalesce(from_attrs, from_url))
    slug = (F.when(F.contains(href, F.lit(profile.category_marker)), F.substring_index(href, profile.category_marker, -1))
            .when(F.contains(href, F.lit(profile.az_marker)),
                  F.concat(F.lit("atozmedicine-"), F.substring_index(href, profile.az_marker, -1)))
            .otherwise(F.lit("")))
    rec = F.struct(
        name.alias("name"),
        F.when(href.startswith("/"), resolve_url(href, profile.base_url)).otherwise(href).alias("url"),
        slug.alias("slug"),
        resolve_url(img_src, profile.base_url).alias("image_url"),
        F.lit("navigation").alias("source"),
    )
    return F.when(href.isNotNull() & (F.length(name) >= 2), rec)


def link_raw(a: Column) -> Column:
    """What a category record reads from its anchor and the page, gathered
    in one pass: href, trimmed-node text, title, alt, first image source."""
    img = dom.first_match(dom.descendants(a), lambda d: d["tag"] == "img")
    img_src = F.coalesce(F.nullif(dom.attr(img, "src"), F.lit("")), F.nullif(dom.attr(img, "data-src"), F.lit("")))
    return F.struct(a["idx"].alias("anchor_idx"), dom.attr(a, "href").alias("href"),
                    dom.stripped_text_of(a).alias("text"), dom.attr(a, "title").alias("title"),
                    dom.attr(a, "alt").alias("alt"), img_src.alias("img_src"))


def category_from_link(a: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The category record of one anchor element (see ``category_record``)."""
    return dom.let(link_raw(a), lambda r: category_record(r["href"], r["text"], r["title"], r["alt"],
                                                          r["img_src"], profile))


def _record_from_raw(profile: SiteProfile) -> Column:
    return category_record(F.col("href"), F.col("text"), F.col("title"), F.col("alt"), F.col("img_src"), profile)


def _page_keys(parsed: DataFrame) -> list[str]:
    return [c for c in parsed.columns if c not in ("nodes", "elements", "parse_error")]


def _tagged(arrays: list[Column], source_rank=None) -> Column:
    """One array of (raw link, selector rank, position) over per-selector arrays."""
    def tag(k):
        def f(r, i):
            fields = [r.alias("raw"), F.lit(k).alias("selector_rank"), i.alias("pos")]
            if source_rank is not None:
                fields.append(F.lit(source_rank).alias("source_rank"))
            return F.struct(*fields)
        return f
    return F.flatten(F.array(*[F.transform(arr, tag(k)) for k, arr in enumerate(arrays)]))


def _records(rows: DataFrame, keys, profile: SiteProfile, extra=()) -> DataFrame:
    """Exploded raw links to category records (computed outside the lambdas,
    in generated code), keeping those that yield a name."""
    flat = rows.select(*keys, "x.raw.*", F.col("x.selector_rank").cast("int").alias("selector_rank"),
                       F.col("x.pos").cast("int").alias("pos"), *extra)
    recs = flat.select(*keys, _record_from_raw(profile).alias("r"), "selector_rank", "pos", *[e for e in
                                                                                            ("source_rank",) if e in flat.columns])
    return recs.where(F.col("r").isNotNull()).select(*keys, "r.*", *[c for c in recs.columns if c not in keys and c != "r"])


def _explode_links(parsed: DataFrame, per_selector: list[Column], profile: SiteProfile = DEFAULT_PROFILE
                   ) -> DataFrame:
    """Category records from per-selector arrays of raw links, with selector
    rank and position (document order within the selector)."""
    keys = _page_keys(parsed)
    rows = parsed.select(*keys, F.explode_outer(_tagged(per_selector)).alias("x")).where(F.col("x").isNotNull())
    return _records(rows, keys, profile)


def _explode_records(parsed: DataFrame, per_selector: list[Column]) -> DataFrame:
    """Rows from per-selector arrays of finished records (NULL = no record),
    with selector rank and position."""
    keys = _page_keys(parsed)
    rows = parsed.select(*keys, F.explode_outer(_tagged(per_selector)).alias("x")).where(F.col("x.raw").isNotNull())
    return rows.select(*keys, "x.raw.*", F.col("x.selector_rank").cast("int").alias("selector_rank"),
                       F.col("x.pos").cast("int").alias("pos"))


def _home_arrays() -> list[Column]:
    return [F.transform(selected(s), link_raw) for s in HOME_SELECTORS]


def homepage_categories(home: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Category records over the five home-page selectors in priority order;
    duplicates kept."""
    return _explode_links(home, _home_arrays(), profile)


def _navigation_array(profile: SiteProfile) -> Column:
    """Raw links of the anchors inside each layout region, in region order."""
    regions = F.filter(dom.elements(), lambda e: e["tag"].isin(*LAYOUT_TAGS))

    def links_of(r):
        inside = F.filter(dom.descendants(r), lambda a: (a["tag"] == "a") & F.coalesce(
            dom.attr(a, "href").rlike(f"{profile.category_marker}|{profile.az_marker}"), F.lit(False)))
        return F.transform(inside, link_raw)

    return F.flatten(F.transform(regions, links_of))


def navigation_categories(home: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Category and A-Z anchors inside each nav, header or footer region, in
    region order; a link inside nested regions appears once per region."""
    return _explode_links(home, [_navigation_array(profile)], profile)


def sitemap_locs(sitemaps: DataFrame) -> DataFrame:
    """The trimmed text of the first <loc> of every <url> of sitemap pages."""
    keys = _page_keys(sitemaps)
    urls = F.filter(dom.elements(), lambda e: e["tag"] == "url")
    locs = F.transform(urls, lambda u: strip_ws(dom.text_of(
        dom.first_match(dom.descendants(u), lambda d: d["tag"] == "loc"))))
    return sitemaps.select(*keys, F.posexplode_outer(locs).alias("pos", "loc")).where(F.col("loc").isNotNull())


def sitemap_categories(sitemaps: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every sitemap loc containing the category marker as a category named
    from its slug; one row per distinct loc (the earliest occurrence kept)."""
    locs = sitemap_locs(sitemaps).where(F.contains(F.col("loc"), F.lit(profile.category_marker)))
    slug = F.substring_index(F.col("loc"), profile.category_marker, -1)
    cats = locs.select(
        F.col("loc").alias("url"), slug_to_title(slug).alias("name"), slug.alias("slug"),
        F.lit(None).cast("string").alias("image_url"), F.lit("sitemap").alias("source"),
        F.lit(0).alias("selector_rank"), F.col("pos").cast("int").alias("pos"),
        *[c for c in ("fetched_at", "fetch_id") if c in sitemaps.columns])
    order = [c for c in ("fetched_at", "fetch_id") if c in cats.columns] + ["pos"]
    return pick_per_key(cats, "url", order)


def az_categories(spark: SparkSession, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The 26 A-Z medicine listings of the shop, one per letter, whatever has been fetched."""
    letters = spark.range(65, 91).select(F.col("id").cast("int").alias("code"))
    letter = F.char(F.col("code"))
    return letters.select(
        F.concat(F.lit("Medicines starting with "), letter).alias("name"),
        F.concat(F.lit(profile.base_url + profile.az_marker), letter).alias("url"),
        F.concat(F.lit("medicine-"), F.lower(letter)).alias("slug"),
        F.lit(None).cast("string").alias("image_url"),
        F.lit("a-z-medicine").alias("source"),
        F.lit(AZ_PARENT).alias("parent_category"),
        F.lit(0).alias("selector_rank"), (F.col("code") - 65).cast("int").alias("pos"),
    )


def discover_categories(home: DataFrame, sitemaps: DataFrame,
                        profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Home page, sitemap, A-Z and navigation categories united in that
    priority; one row per category URL, the first source winning whole.

    ``home`` is the parsed home page; its home-page and navigation links come
    out of one projection over it, so the page is parsed once.
    """
    arr = F.concat(_tagged(_home_arrays(), 0), _tagged([_navigation_array(profile)], 3))
    rows = home.select(F.explode_outer(arr).alias("x")).where(F.col("x").isNotNull())
    from_home = _records(rows, [], profile, extra=[F.col("x.source_rank").cast("int").alias("source_rank")])
    cols = ["name", "url", "slug", "image_url", "source", "source_rank", "selector_rank", "pos"]
    maps = sitemap_categories(sitemaps, profile).withColumn("source_rank", F.lit(1)).select(*cols)
    az = az_categories(home.sparkSession, profile).withColumn("source_rank", F.lit(2)).select(*cols)
    return pick_per_key(from_home.select(*cols).unionByName(maps).unionByName(az), "url",
                        ["source_rank", "selector_rank", "pos"])


def subcategory_edges(category_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parent-to-child edges found on category pages, one hop, as a bag: the
    four subcategory selectors in order, skipping a raw href equal to the
    page's own URL, which becomes ``parent_url``."""
    pages = category_pages.withColumnRenamed("url", "parent_url")
    def others(s):
        return F.filter(selected(s), lambda e: F.coalesce(dom.attr(e, "href") != F.col("parent_url"), F.lit(False)))

    arrays = [F.transform(others(s), link_raw) for s in SUBCATEGORY_SELECTORS]
    return _explode_links(pages, arrays, profile)


def categories_basic(home: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Basic extractor: category anchors with text longer than one character,
    then A-Z anchors with any text; first per resolved URL."""
    keys = _page_keys(home)

    def cat(a):
        href = dom.attr(a, "href")
        text = dom.stripped_text_of(a)
        img = dom.first_match(dom.descendants(a), lambda d: d["tag"] == "img")
        src = F.nullif(dom.attr(img, "src"), F.lit(""))
        return F.when(F.length(text) > 1, F.struct(
            text.alias("name"), resolve_url(href, profile.base_url).alias("url"),
            url_slug(href, profile.category_marker).alias("slug"),
            resolve_url(src, profile.base_url).alias("image_url")))

    def az(a):
        href = dom.attr(a, "href")
        text = dom.stripped_text_of(a)
        return F.when(F.length(text) > 0, F.struct(
            text.alias("name"), resolve_url(href, profile.base_url).alias("url"),
            F.lit("a-to-z-medicine").alias("slug"), F.lit(None).cast("string").alias("image_url")))

    arrays = [
        F.transform(F.filter(dom.elements(), lambda e: (e["tag"] == "a") & F.coalesce(
            dom.attr(e, "href").rlike(profile.category_marker), F.lit(False))), cat),
        F.transform(F.filter(dom.elements(), lambda e: (e["tag"] == "a") & F.coalesce(
            dom.attr(e, "href").rlike(profile.az_marker), F.lit(False))), az),
    ]
    rows = _explode_records(home.select(*keys, "nodes", "elements"), arrays)
    order = [c for c in ("fetched_at", "fetch_id") if c in rows.columns]
    return pick_per_key(rows, "url", order + ["selector_rank", "pos"])


def subcategories_basic(category_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Basic subcategory links of each category page: four selectors, text
    longer than one character, not the page itself, first per URL per page."""
    def sub(a):
        href = dom.attr(a, "href")
        text = dom.stripped_text_of(a)
        full = resolve_url(href, profile.base_url)
        return F.when(href.isNotNull() & (F.length(text) > 1) & (full != F.col("url")),
                      F.struct(text.alias("name"), full.alias("sub_url")))

    arrays = [F.transform(selected(s), sub) for s in BASIC_SUBCATEGORY_SELECTORS]
    rows = _explode_records(category_pages, arrays)
    return pick_per_key(rows, ["fetch_id", "sub_url"], ["selector_rank", "pos"])
