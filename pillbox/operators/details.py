"""Product detail pages and page-level fields: links, metadata, flags, prices,
images, reviews, medical labels, related products and JSON-LD.

Page-level values that several fields read (the page text, the list of
images) are computed once in their own projection and then referenced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillbox.functions import numbers as N
from pillbox.functions.text import contains_any, found, labelled_value, resolve_url, strip_ws
from pillbox.operators import dom
from pillbox.profile import DEFAULT_PROFILE, SiteProfile

LAYOUT_TAGS = ("nav", "header", "footer")
# What a detail record reads of a page, beside the elements that have a class.
DETAIL_TAGS = ("h1", "a", "img", "meta", "title", "script")

# Label patterns of the detail page, tried in list order (case ignored, no
# word boundaries); the value runs to the end of the line.
MANUFACTURER_LABELS = (r"Manufacturer[:\s]*", r"Brand[:\s]*", r"Company[:\s]*", r"Made by[:\s]*")
INGREDIENT_LABELS = (r"Ingredients[:\s]*", r"Composition[:\s]*", r"Active Ingredients[:\s]*", r"Contains[:\s]*")
DOSAGE_LABELS = (r"Dosage[:\s]*", r"Dose[:\s]*", r"How to use[:\s]*", r"Administration[:\s]*")
FORM_LABELS = (r"Form[:\s]*", r"Type[:\s]*", r"Formulation[:\s]*")
SKU_LABELS = (r"SKU[:\s]*", r"Product Code[:\s]*", r"Item Code[:\s]*")
DELIVERY_LABELS = (r"delivery[:\s]*", r"shipping[:\s]*", r"arrives[:\s]*")
# Number patterns, each with a word that all its matches hold.
# Stock quantity: 'N in stock', else 'stock: N', 'available: N', 'quantity: N'.
QUANTITY_PATTERNS = (("in stock", r"(\d+)\s*in stock"), ("stock:", r"stock:\s*(\d+)"),
                     ("available:", r"available:\s*(\d+)"), ("quantity:", r"quantity:\s*(\d+)"))
# Review count: digits before 'review(s)', else before 'rating(s)', else after 'reviewed by'.
REVIEW_PATTERNS = (("review", r"(\d+)[\s ]*reviews?"), ("rating", r"(\d+)[\s ]*ratings?"),
                   ("reviewed by", r"reviewed by[\s ]+(\d+)"))
NAME_SELECTORS = (("tag", "h1"), ("class", "product-title"), ("class", "product-name"),
                  ("class*", "title"), ("class*", "name"))
DESCRIPTION_SELECTORS = (("class", "product-description"), ("class", "description"),
                         ("class", "product-details"), ("class*", "description"), ("class", "product-info"))
CURRENT_PRICE_CLASSES = ("current-price", "sale-price", "discounted-price", "price-current")
RATING_SELECTORS = (("class", "rating"), ("class", "stars"), ("class*", "rating"), ("class*", "star"))
RELATED_MARKERS = ("related", "recommended", "similar")


def _selector(kind: str, value: str):
    if kind == "tag":
        return lambda e: e["tag"] == value
    if kind == "class":
        return lambda e: dom.has_class(e, value)
    return lambda e: dom.class_contains(e, value)


def first_of(selectors, classed: Column | None = None) -> Column:
    """First element of the first selector that matches anything. ``classed`` are the page's ``classed_elements``,
    where a caller has them at hand for several searches."""
    return F.coalesce(*[dom.first_element(_selector(k, v), None if k == "tag" else classed) for k, v in selectors])


def first_pattern(text: Column, patterns, cast: str = "long", lowered: Column | None = None) -> Column:
    """Group 1 of the first pattern (in list order) that matches, cast; each
    group is a non-empty digit run, so an empty extract means no match.
    ``lowered`` is as in ``labelled_value``."""
    return F.coalesce(*(found(text, word, pattern, lowered) for word, pattern in patterns)).try_cast(cast)


# ---------------------------------------------------------------- links and metadata

def page_links(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per anchor with an href, in document order: raw and absolute
    link, trimmed-node text, and whether it sits inside nav, header or footer."""
    keys = [c for c in parsed.columns if c not in ("nodes", "elements", "parse_error")]
    anchors = F.filter(dom.elements(), lambda e: (e["tag"] == "a") & dom.attr(e, "href").isNotNull())
    layout = dom.regions(lambda e: e["tag"].isin(*LAYOUT_TAGS))
    rows = parsed.select(*keys, dom.let(layout, lambda found: F.transform(anchors, lambda a: F.struct(
        dom.attr(a, "href").alias("href"),
        dom.stripped_text_of(a).alias("text"),
        dom.inside(a, found).alias("in_layout"),
    ))).alias("_links"))
    out = rows.select(*keys, F.posexplode_outer("_links").alias("pos", "l")).where(F.col("pos").isNotNull()) \
        .select(*keys, "pos", "l.*")
    return out.select(*keys, F.col("pos").cast("int").alias("pos"), "href",
                      resolve_url(F.col("href"), profile.base_url).alias("abs_url"), "text", "in_layout")


def link_and_image_refs(parsed: DataFrame) -> DataFrame:
    """Every raw href of an anchor and src / data-src of an image."""
    refs = F.flatten(F.transform(dom.elements(), lambda e: F.when(
        e["tag"] == "a", F.array(dom.attr(e, "href"))).when(
        e["tag"] == "img", F.array(dom.attr(e, "src"), dom.attr(e, "data-src"))).otherwise(
        F.array().cast("array<string>"))))
    return parsed.select(F.explode_outer(refs).alias("raw")).where(F.col("raw").isNotNull())


def page_metadata(parsed: DataFrame) -> DataFrame:
    """Meta description, keywords and title (the last tag of each wins) and
    the first <title> element's text, per page."""
    keys = [c for c in parsed.columns if c not in ("nodes", "elements", "parse_error")]
    metas = F.transform(
        F.filter(dom.elements(), lambda e: e["tag"] == "meta"),
        lambda e: F.struct(F.lower(F.coalesce(dom.attr(e, "name"), dom.attr(e, "property"))).alias("k"),
                           dom.attr(e, "content").alias("v")))
    step = parsed.select(*keys, "nodes", "elements",
                         F.filter(metas, lambda m: m["k"].isNotNull() & m["v"].isNotNull() & (m["v"] != ""))
                         .alias("_metas"))

    def field(pred):
        return F.try_element_at(F.transform(F.filter(F.col("_metas"), pred), lambda m: m["v"]), F.lit(-1))

    def is_desc(m):
        return F.contains(m["k"], F.lit("description"))

    def is_kw(m):
        return ~is_desc(m) & F.contains(m["k"], F.lit("keywords"))

    def is_title(m):
        return ~is_desc(m) & ~F.contains(m["k"], F.lit("keywords")) & F.contains(m["k"], F.lit("title"))

    title = dom.first_element(lambda e: e["tag"] == "title")
    return step.select(*keys, field(is_desc).alias("meta_description"), field(is_kw).alias("meta_keywords"),
                       field(is_title).alias("meta_title"), dom.text_of(title).alias("page_title"))


# ---------------------------------------------------------------- product pages

def with_page_text(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("page_text", dom.page_text())


def stock_flag(text: Column, profile: SiteProfile = DEFAULT_PROFILE, lowered: Column | None = None) -> Column:
    return ~contains_any(text, profile.stock_out_phrases + profile.detail_stock_out_phrases, lowered)


def prescription_flag(text: Column, profile: SiteProfile = DEFAULT_PROFILE, lowered: Column | None = None) -> Column:
    return contains_any(text, profile.prescription_phrases_basic + profile.prescription_phrases_detail_extra, lowered)


def page_prices() -> Column:
    """Every price in every text node of the page, scripts, styles and comments included."""
    priced = F.filter(dom.nodes(), lambda n: F.contains(n["text"], F.lit("Rs.")))
    return F.flatten(F.transform(priced, lambda n: N.all_prices(n["text"])))


def detail_pricing_columns(prices: Column, override_text: Column) -> list[Column]:
    """Lowest and highest distinct page price, rounded discount; a marked
    current price then replaces the current price (discount kept)."""
    cur, orig = N.price_pair(prices, distinct=True)
    marked = N.first_price(override_text)
    return [
        F.coalesce(marked, cur).alias("price_current"),
        orig.alias("price_original"),
        N.extracted_discount(cur, orig).alias("discount_percentage"),
    ]


def marked_price_element(classed: Column | None = None) -> Column:
    return first_of(tuple(("class", c) for c in CURRENT_PRICE_CLASSES), classed)


def product_images(profile: SiteProfile = DEFAULT_PROFILE, distinct: bool = True) -> Column:
    """Resolved product images of the page in page order, each once unless ``distinct`` is off."""
    sources = F.transform(F.filter(dom.elements(), lambda e: e["tag"] == "img"),
                          lambda e: dom.image_source(e["attrs"], profile.image_attributes))
    def looks_like_product(s):
        hit = F.lit(False)
        for m in profile.product_image_markers:
            hit = hit | F.contains(F.lower(s), F.lit(m))
        return s.isNotNull() & hit

    kept = F.filter(sources, looks_like_product)
    images = F.transform(kept, lambda s: resolve_url(s, profile.base_url))
    return F.array_distinct(images) if distinct else images


def rating_value(classed: Column | None = None) -> Column:
    text = dom.text_of(first_of(RATING_SELECTORS, classed))
    return dom.let(F.regexp_extract(text, r"([0-9]+(?:\.[0-9]+)?)", 1), lambda run: F.when(run != "", run.try_cast("double")))


def review_count(text: Column, lowered: Column | None = None) -> Column:
    return F.coalesce(first_pattern(text, REVIEW_PATTERNS, "long", lowered), F.lit(0).cast("long"))


def related_products(profile: SiteProfile = DEFAULT_PROFILE, classed: Column | None = None) -> Column:
    """Product links with text longer than two characters inside every div or
    section whose class holds a related-products marker; nested sections
    repeat a link."""
    def is_related(e):
        cls = F.coalesce(dom.attr(e, "class"), F.lit(""))
        hit = F.lit(False)
        for m in RELATED_MARKERS:
            hit = hit | F.contains(cls, F.lit(m))
        return e["tag"].isin("div", "section") & hit

    sections = F.filter(dom.elements() if classed is None else classed, is_related)
    # By index, not by place in the array: the page may come with chosen elements only.
    per_section = F.transform(sections, lambda s: F.transform(
        F.filter(dom.elements(), lambda a: (a["idx"] > s["idx"]) & (a["idx"] < s["end_elem"]) & (a["tag"] == "a")
                 & dom.attr_contains(a, "href", profile.product_marker)),
        lambda a: F.struct(strip_ws(dom.text_of(a)).alias("name"),
                           resolve_url(dom.attr(a, "href"), profile.base_url).alias("url"))))
    return F.filter(F.flatten(per_section), lambda r: F.length(r["name"]) > 2)


def structured_data_text() -> Column:
    """First application/ld+json script whose text parses as JSON."""
    scripts = F.filter(dom.elements(), lambda e: (e["tag"] == "script")
                       & (F.lower(F.coalesce(dom.attr(e, "type"), F.lit(""))) == "application/ld+json"))
    texts = F.transform(scripts, lambda s: F.array_join(F.transform(dom.nodes_in(s, kinds=("script",)),
                                                                  lambda n: n["text"]), ""))
    return F.get(F.filter(texts, lambda t: F.try_parse_json(t).isNotNull()), 0)


def detail_records(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One nested detail record per product page. A page that failed to
    parse keeps its row with ``parse_error`` set and empty fields. Of a page's
    elements it reads those of ``DETAIL_TAGS`` and those with a class."""
    keys = [c for c in parsed.columns if c not in ("nodes", "elements", "parse_error")]
    classed = F.col("_classed")
    step = parsed.withColumn("_classed", dom.classed_elements()).select(
        *keys, "parse_error", "nodes", "elements",
        dom.page_text().alias("page_text"),
        page_prices().alias("_prices"),
        dom.text_of(marked_price_element(classed)).alias("_marked"),
        dom.stripped_text_of(first_of(NAME_SELECTORS, classed)).alias("_name"),
        dom.stripped_text_of(first_of(DESCRIPTION_SELECTORS, classed)).alias("_description"),
        product_images(profile).alias("images"),
        rating_value(classed).alias("rating"),
        related_products(profile, classed).alias("related_products"),
        structured_data_text().alias("structured_data"),
    )
    text = F.col("page_text")
    metas = F.transform(
        F.filter(dom.elements(), lambda e: e["tag"] == "meta"),
        lambda e: F.struct(F.lower(F.coalesce(dom.attr(e, "name"), dom.attr(e, "property"))).alias("k"),
                           dom.attr(e, "content").alias("v")))
    step = step.withColumn("_metas", F.filter(metas, lambda m: m["k"].isNotNull() & m["v"].isNotNull()
                                              & (m["v"] != ""))).withColumn("_lowered", F.lower(text))
    lowered = F.col("_lowered")

    def meta_field(word, exclude=()):
        def pred(m):
            cond = F.contains(m["k"], F.lit(word))
            for x in exclude:
                cond = cond & ~F.contains(m["k"], F.lit(x))
            return cond
        return F.try_element_at(F.transform(F.filter(F.col("_metas"), pred), lambda m: m["v"]), F.lit(-1))

    form = labelled_value(text, FORM_LABELS, lowered=lowered)
    out = step.select(
        *keys, "parse_error",
        F.col("_name").alias("name"),
        labelled_value(text, SKU_LABELS, r"([A-Za-z0-9-]+)").alias("sku"),
        F.col("_description").alias("description"),
        *detail_pricing_columns(F.col("_prices"), F.col("_marked")),
        F.lit(profile.currency).alias("currency"),
        labelled_value(text, MANUFACTURER_LABELS, lowered=lowered).alias("manufacturer"),
        labelled_value(text, INGREDIENT_LABELS, lowered=lowered).alias("ingredients"),
        labelled_value(text, DOSAGE_LABELS, lowered=lowered).alias("dosage"),
        prescription_flag(text, profile, lowered).alias("prescription_required"),
        form.alias("form"),
        "images",
        stock_flag(text, profile, lowered).alias("in_stock"),
        first_pattern(text, QUANTITY_PATTERNS, "long", lowered).alias("stock_quantity"),
        labelled_value(text, DELIVERY_LABELS, lowered=lowered).alias("delivery_info"),
        "rating",
        review_count(text, lowered).alias("review_count"),
        F.array().cast("array<string>").alias("reviews"),
        "related_products",
        meta_field("description").alias("meta_description"),
        meta_field("keywords", ("description",)).alias("meta_keywords"),
        meta_field("title", ("description", "keywords")).alias("meta_title"),
        dom.text_of(dom.first_element(lambda e: e["tag"] == "title")).alias("page_title"),
        "structured_data",
    )
    return out


def dosage_form(form: Column, name: Column, description: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Keep a labelled form; otherwise the first form class whose keyword
    occurs in the lower-cased name and description."""
    hay = F.lower(F.concat_ws(" ", F.coalesce(name, F.lit("")), F.coalesce(description, F.lit(""))))
    guess = F.lit(None).cast("string")
    for cls, words in reversed(profile.dosage_forms):
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(hay, F.lit(w))
        guess = F.when(cond, F.lit(cls)).otherwise(guess)
    return F.when(form.isNotNull() & (form != ""), form).otherwise(guess)
