"""Extraction rules over small pages built here (made-up shop pages)."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from pillbox.operators import details as D
from pillbox.operators import dom
from pillbox.operators import listings as L
from pillbox.operators.categories import category_from_link, sitemap_categories
from pillbox.operators.parse import parse_document, parse_pages, scan_document
from pillbox.plans.page_jobs import next_crawl_urls, parsed
from pillbox.runtime import stored
from pillbox.sources.tables import SHOP_PAGES

NBSP = "\u00a0"


def pages_df(spark, bodies, url="https://shop.example/cat/x?page=1"):
    rows = [(i + 1, url if isinstance(url, str) else url[i], b, datetime(2026, 3, 2, 10, 0, i))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id BIGINT, url STRING, html STRING, fetched_at TIMESTAMP")


def card(href, inner, after=""):
    return f'<li><div><div class="product-card"><a href="{href}">{inner}</a>{after}</div></div></li>'


def test_parser_is_lenient_and_records_kinds():
    rec, err = parse_document("<p>a<br>b &amp; c<!-- x --><script>var s='Rs. 5';</script><p>d")
    assert err is None
    assert rec.kinds == ["text", "text", "comment", "script", "text"]
    assert rec.texts[:2] == ["a", "b & c"]
    assert rec.tags == ["p", "br", "script", "p"]
    # the unclosed second <p> is closed at the end, inside the first
    assert rec.parents[3] == 0


def test_parse_error_keeps_row(spark):
    df = spark.createDataFrame([(1, None)], "fetch_id BIGINT, html STRING")
    out = parse_pages(df).collect()
    assert out[0]["parse_error"] == "no body" and out[0]["elements"] == []


def test_card_rules(spark):
    grid = "".join([
        # image-only anchor first: its href's card has no name
        card("/p/a", '<img src="data:xx" data-src="/product/a.jpg">'),
        card("/p/a", "Named later"),
        card("/p/b", f"<h3>Baby Lotion 200ml</h3>", f"<span>Rs.{NBSP}1,250</span><del>Rs. 1,500</del>"),
        '<li><div><div><a href="/p/c" title="Cream Tube"><b>A</b> <i>B</i></a>'
        "<span>Rs. 33.50</span><span>Rs. <b>99</b></span><small>Out of stock, prescription</small></div></div></li>",
        card("/p/d", "Drops", "<span>Rs. 100</span><span>Rs. 100</span><small>brand: X1 Labs</small>"),
    ])
    html = f"<html><body><ul>{grid}</ul></body></html>"
    rows = {r["href"]: r for r in L.cards(parse_pages(pages_df(spark, [html]))).collect()}
    assert set(rows) == {"/p/a", "/p/b", "/p/c", "/p/d"}
    a, b, c, d = rows["/p/a"], rows["/p/b"], rows["/p/c"], rows["/p/d"]
    assert a["name"] is None
    assert a["image_url"] == "https://shop.example/product/a.jpg"
    assert b["name"] == "Baby Lotion 200ml"
    assert (b["price_current"], b["price_original"], b["discount_percentage"]) == (1250.0, 1500.0, 16.67)
    assert b["brand"] == "Lotion"
    assert c["name"] == "Cream Tube"  # the link text 'AB' is too short
    assert c["price_current"] == 33.0 and c["price_original"] is None
    assert c["in_stock"] is False and c["prescription_required"] is True
    assert d["price_original"] is None and d["brand"] is None  # 'X' is too short
    assert rows["/p/b"]["rating"] is None


def test_card_brand_without_word_boundaries(spark):
    df = spark.createDataFrame([("Baby Lotion 200ml",), ("nothing",), ("made by  Acme Corp 3",)], "t STRING")
    got = [r[0] for r in df.select(L.card_brand(F.col("t"))).collect()]
    assert got == ["Lotion", None, "Acme Corp"]


def test_detail_page_fields(spark):
    html = (
        "<html><head><title>T &amp; T</title>"
        '<meta name="description" content="first"><meta property="og:description" content="second">'
        '<meta name="keywords" content=""><meta name="keywords" content="k1">'
        '<script type="application/ld+json">{bad json</script>'
        '<script type="application/ld+json">{"name": "Good", "offers": {"price": "12"}}</script>'
        '<script type="application/ld+json">{"name": "Later"}</script></head><body>'
        '<h1 class="product-title"> Pain Away </h1>'
        '<div class="rating">no stars</div><div class="stars">4.5</div>'
        '<div class="price-box"><span>Rs. 120</span> <del>Rs. 150</del> <span class="sale-price">Rs. <b>99</b></span></div>'
        "<div class='info'>SKU: AB-12\nFormulation: Syrup\nManufacturer: Acme Labs\n1,234 reviews\n"
        "Sold out\nDoctor's prescription needed</div>"
        '<img src="/product/1.jpg"><img data-src="/x/medicine.png" src=""><img src="/product/1.jpg">'
        '<img src="/logo.png">'
        '<section class="related-items"><a href="/p/x">Xyz Tabs</a><a href="/p/y">Y</a></section>'
        "</body></html>"
    )
    parsed = parse_pages(pages_df(spark, [html], "https://shop.example/p/pain"))
    r = D.detail_records(parsed).collect()[0]
    assert r["name"] == "Pain Away"
    assert r["page_title"] == "T & T"
    assert r["meta_description"] == "second" and r["meta_keywords"] == "k1"
    assert r["structured_data"] == '{"name": "Good", "offers": {"price": "12"}}'
    assert r["rating"] is None  # the first rating element has no number; no fall-through
    assert r["review_count"] == 234
    assert (r["price_current"], r["price_original"], r["discount_percentage"]) == (99.0, 150.0, 20.0)
    assert r["sku"] == "AB-12"
    assert r["form"] == "ulation: Syrup"
    assert r["manufacturer"] == "Acme Labs"
    assert r["in_stock"] is False and r["prescription_required"] is True
    assert r["images"] == ["https://shop.example/product/1.jpg", "https://shop.example/x/medicine.png"]
    assert [(x["name"], x["url"]) for x in r["related_products"]] == [("Xyz Tabs", "https://shop.example/p/x")]
    assert r["currency"] == "PKR"


def test_links_and_layout(spark):
    html = ('<header><nav><a href="/cat/a?x=1&amp;y=2"> A <b>b</b></a></nav></header>'
            '<a href="p/./q/../r">R</a><a name="x">no href</a><footer><a href="//cdn.example/i">I</a></footer>')
    rows = D.page_links(parse_pages(pages_df(spark, [html]).select("fetch_id", "html"))).orderBy("pos").collect()
    assert [r["href"] for r in rows] == ["/cat/a?x=1&y=2", "p/./q/../r", "//cdn.example/i"]
    assert [r["abs_url"] for r in rows] == ["https://shop.example/cat/a?x=1&y=2", "https://shop.example/p/r",
                                            "https://cdn.example/i"]
    assert [r["text"] for r in rows] == ["Ab", "R", "I"]
    assert [r["in_layout"] for r in rows] == [True, False, True]


def test_next_link_and_counts(spark):
    pages = [
        '<div class="count">about</div><div class="product-count">1,234 items</div><a href="/p/1">x</a>',
        '<span class="results-count">none</span><a href="/p/1">a</a><a href="/p/1">b</a>'
        '<div class="pagination"><a href="?page=3">3</a></div>',
        '<a href="/cat/x?page=2">Next &gt;</a>',
        '<a href="/cat/x?page=2">more</a><span class="go-next"></span>',
    ]
    parsed = parse_pages(pages_df(spark, pages))
    count, stated = L.stated_count()
    rows = parsed.select("fetch_id", count.alias("n"), stated.alias("s"), L.next_link(True).alias("nx"),
                         L.next_link(False).alias("nx2")).orderBy("fetch_id").collect()
    assert [(r["n"], r["s"]) for r in rows] == [(1, True), (2, False), (0, False), (0, False)]
    assert [r["nx"] for r in rows] == [False, True, True, True]
    assert [r["nx2"] for r in rows] == [False, False, True, True]


def test_pagination_chain_stops_at_gap_empty_or_last(spark):
    base = "https://shop.example/cat/a"
    rows = [
        (1, base + "?page=1", 3, True), (2, base + "?page=2", 2, True), (3, base + "?page=4", 5, True),
        (4, base + "-b?page=1", 1, False), (5, base + "-b?page=2", 1, True),
        (6, base + "-c?page=1", 1, True), (7, base + "-c?page=2", 0, True), (8, base + "-c?page=3", 1, True),
        # an older fetch of page 1 of 'a' that was empty does not count: the latest fetch wins
        (0, base + "?page=1", 0, True),
    ]
    df = spark.createDataFrame(
        [(f, u, datetime(2026, 3, 2, 10, 0, f), n, h) for f, u, n, h in rows],
        "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, n_links BIGINT, has_next BOOLEAN")
    got = sorted((r["base_url"], r["page_no"]) for r in L.pagination_chain(df).collect())
    assert got == [(base, 1), (base, 2), (base + "-b", 1), (base + "-c", 1)]


def test_category_from_link_fallbacks(spark):
    html = ('<a href="/cat/vitamin-b12x"><img data-src="/i.png"></a>'
            '<a href="/atozmedicine/Q"></a><a href="/cat/x" title="T">y</a><a href="https://o.example/cat/z">Zed</a>'
            '<a href="/cat/q" title="Q"></a>')
    parsed = parse_pages(pages_df(spark, [html]).select("fetch_id", "html"))
    arr = F.transform(F.filter(dom.elements(), lambda e: e["tag"] == "a"), lambda a: category_from_link(a))
    recs = parsed.select(F.explode(arr).alias("r")).select("r").collect()
    got = [None if r["r"] is None else (r["r"]["name"], r["r"]["url"], r["r"]["slug"], r["r"]["image_url"])
           for r in recs]
    assert got == [
        ("Vitamin B12X", "https://shop.example/cat/vitamin-b12x", "vitamin-b12x", "https://shop.example/i.png"),
        ("Medicines - Q", "https://shop.example/atozmedicine/Q", "atozmedicine-Q", None),
        None,
        ("Zed", "https://o.example/cat/z", "z", None),
        None,
    ]


def test_sitemap_categories(spark):
    xml = ('<?xml version="1.0"?><urlset><url><loc> https://shop.example/cat/rash,-skin </loc></url>'
           '<url><loc>https://shop.example/p/x</loc></url><url><loc>https://shop.example/cat/eczema-</loc></url>'
           '<url><loc>https://shop.example/cat/eczema-</loc></url></urlset>')
    parsed = parse_pages(pages_df(spark, [xml], "https://shop.example/sitemap.xml"))
    got = sorted((r["url"], r["name"], r["slug"]) for r in sitemap_categories(parsed).collect())
    assert got == [("https://shop.example/cat/eczema-", "Eczema ", "eczema-"),
                   ("https://shop.example/cat/rash,-skin", "Rash, Skin", "rash,-skin")]


def test_parse_in_small_slices_matches_one_pass(spark, monkeypatch):
    # Made-up pages of differing sizes, parsed once whole and once with a
    # slice limit far below one batch, so every batch is cut many times.
    bodies = [f"<div class='c{i}'><a href='/p/{i}'>item {i}</a>{'<p>x</p>' * (i % 7)}</div>" for i in range(40)]
    bodies[5] = None
    df = pages_df(spark, bodies).repartition(2)
    whole = sorted(D.page_links(parse_pages(df, ["fetch_id"])).collect())
    from pillbox.operators import parse
    monkeypatch.setattr(parse, "SLICE_BYTES", 100)
    sliced = sorted(D.page_links(parse_pages(df, ["fetch_id"])).collect())
    assert sliced == whole and len(whole) == 39


def test_each_fetch_is_parsed_once_in_tasks_of_even_size(spark, tmp_path, monkeypatch):
    # Made-up pages in one file with one row group, each delivered twice.
    from pillbox import runtime
    once = pages_df(spark, [f"<p>{i}</p>" for i in range(50)]).withColumn("fetch_id", F.explode(F.sequence(F.col("fetch_id") * 1000, F.col("fetch_id") * 1000 + 39)))
    once.union(once).coalesce(1).write.parquet(str(tmp_path / "pages"))
    monkeypatch.setattr(runtime, "TASK_BYTES", 500)
    pages = parsed(spark.read.parquet(str(tmp_path / "pages")), ("fetch_id",)).withColumn("task", F.spark_partition_id())
    rows = pages.select("fetch_id", "task").collect()
    assert len(rows) == len({r["fetch_id"] for r in rows}) == 2000
    of_task = [sum(r["task"] == t for r in rows) for t in {r["task"] for r in rows}]
    assert len(of_task) > 2 * spark.sparkContext.defaultParallelism and max(of_task) < 2000 / 8


def test_start_tags_seen_before_read_the_same():
    html = "<DIV class='a &amp; b'><img src=x><br/><a href='/p/1'>one</a></DIV>"
    seen = {}
    first, again = scan_document(html, seen), scan_document(html + html, seen)
    assert len(seen) == 4 and again.tags == first.tags * 2 and again.attrs == first.attrs * 2
    assert first.attrs[0] == {"class": "a & b"} and first.end_elem == [4, 2, 3, 4]


def test_chosen_tags_keep_their_places(spark):
    html = "<nav><p><a href='/x'>one</a></p></nav><div><a href='/p/1'>t<b>wo</b></a></div><title>T</title>"
    df = pages_df(spark, [html, None]).select("fetch_id", "html")
    every = sorted(D.page_links(parse_pages(df)).collect())
    few = parse_pages(df, tags=("a", *D.LAYOUT_TAGS))
    assert sorted(D.page_links(few).collect()) == every and len(every) == 2
    assert [[e["idx"] for e in r["elements"]] for r in few.orderBy("fetch_id").collect()] == [[0, 2, 4], []]


def test_detail_records_need_chosen_elements_only(spark):
    html = ("<title>T</title><meta name=keywords content=k><div><p><h1>Pain Away</h1></p><ul><li class=sku>SKU: A-1</li></ul></div>"
            "<p><img src='/product/1.jpg'></p><div class=similar><ul><li><a href='/p/x'>Xyz Tabs</a></li></ul></div>"
            "<ul><li><a href='/p/y'>Yyy Tabs</a></li></ul><p>12 in stock, 7 ratings</p>")
    df = pages_df(spark, [html, None], "https://shop.example/p/pain")
    few = parse_pages(df, tags=D.DETAIL_TAGS, classed=True)
    assert sorted(map(str, D.detail_records(few).collect())) == sorted(map(str, D.detail_records(parse_pages(df)).collect()))
    r = D.detail_records(few).where("parse_error IS NULL").collect()[0]
    assert [x["name"] for x in r["related_products"]] == ["Xyz Tabs"] and (r["stock_quantity"], r["review_count"]) == (12, 7)
    assert max(len(x["elements"]) for x in few.collect()) == 8


def test_stored_rows_are_read_by_column(spark):
    rows = stored(spark, spark.range(5).select("id", F.array("id").alias("cards")), "cards")
    assert sorted(r["id"] for r in rows.select("id").collect()) == [0, 1, 2, 3, 4] and rows.columns == ["id", "cards"]
    assert "ReadSchema: struct<id:bigint>" in rows.select("id")._jdf.queryExecution().executedPlan().toString()


def test_links_of_a_page_count_once_and_travel_together(spark, tmp_path):
    # Made-up fetches: one page fetched twice with changing links, a delivered copy, a page without a URL, a failed target.
    root, at = "https://shop.example", datetime(2026, 3, 2)
    links = lambda *paths: "".join(f"<a href='{p}'>x</a>" for p in paths)
    copy = (3, f"{root}/p/c", links("/p/new", "/p/new#top", "/p/a"), None, 200, at, at)
    rows = [(1, f"{root}/p/a", links("/p/new", "/p/lost"), None, 200, at, at), (2, f"{root}/p/a", links("/p/new", "/cat/x"), None, 200, at, at),
            copy, copy, (4, None, links("/p/new", "/about"), "text/html", 200, at, at), (5, f"{root}/p/lost", "", None, 404, at, at),
            (6, f"{root}/p/empty", None, None, 200, at, at)]
    spark.createDataFrame(rows, SHOP_PAGES).write.parquet(str(tmp_path / "shop_pages.parquet"))
    spark.createDataFrame([], SHOP_PAGES).write.parquet(str(tmp_path / "category_pages.parquet"))
    found = next_crawl_urls(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [
        (f"{root}/cat/x", 1, 0, None), (f"{root}/p/lost", 1, 1, 404), (f"{root}/p/new", 3, 0, None)]
    assert not re.search(r"hashpartitioning\(page#\d+, url#", found._jdf.queryExecution().executedPlan().toString())
