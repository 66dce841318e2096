"""Scalar rules: prices, rounding, URLs, slugs, titles and text cleaning."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from pillbox.functions import numbers as N
from pillbox.functions import text as T
from pillbox.functions.text import leading_word
from pillbox.operators.analytics import price_bands
from pillbox.operators.clean import clean_prices, repair_discount


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_price_forms(spark):
    texts = ["Rs. 1,250", "Rs. 33.50", "Rs. 120", "rs. 5", "Rs 5", "Rs.,", "Rs. 1,250 Rs. 1,500", None]
    assert one_col(spark, texts, "STRING", N.first_price) == [1250.0, 33.0, 120.0, None, None, None, 1250.0, None]
    assert one_col(spark, texts, "STRING", N.all_prices)[6] == [1250.0, 1500.0]


def test_round_half_even_matches_python(spark):
    rng = random.Random(7)
    values = [rng.randint(1, 800) / rng.randint(1, 800) * 100 for _ in range(3000)]
    values += [2.675, 3.125, 0.125, 1.005, 0.025, 16.665, 12.345, -2.675, 0.0, 99.995]
    got = one_col(spark, values, "DOUBLE", lambda c: N.round_half_even(c, 2))
    assert got == [round(v, 2) for v in values]
    got1 = one_col(spark, values, "DOUBLE", lambda c: N.round_half_even(c, 1))
    assert got1 == [round(v, 1) for v in values]


def test_discount_forms(spark):
    df = spark.createDataFrame([(31.0, 32.0), (100.0, 100.0), (0.0, 10.0), (None, 5.0)], "c DOUBLE, o DOUBLE")
    rows = df.select(N.raw_discount(F.col("c"), F.col("o")), N.saved_discount(F.col("c"), F.col("o")),
                     N.extracted_discount(F.col("c"), F.col("o")), N.cleaned_discount(F.col("c"), F.col("o"))
                     ).collect()
    assert [tuple(r) for r in rows][0] == (3.125, 3.125, 3.12, 3.13)
    assert tuple(rows[1]) == (None, None, None, None)
    assert tuple(rows[2]) == (100.0, None, 100.0, None)
    assert tuple(rows[3]) == (None, None, None, None)


def test_price_pair_rules(spark):
    df = spark.createDataFrame([([100.0, 100.0],), ([5.0, 9.0, 7.0],), ([],)], "p ARRAY<DOUBLE>")
    basic = [tuple(r) for r in df.select(*N.price_pair(F.col("p"), distinct=False)).collect()]
    card = [tuple(r) for r in df.select(*N.price_pair(F.col("p"), distinct=True)).collect()]
    assert basic == [(100.0, 100.0), (5.0, 9.0), (None, None)]
    assert card == [(100.0, None), (5.0, 9.0), (None, None)]


def test_resolve_url_against_root(spark):
    refs = ["p/a", "/p/a", "//cdn.example/i.png", "/a/./b/../c", "https://x.example/Q?a#b", "?q=1",
            "/a/b/..", "/A%20B/", "#top", "mailto:x@y", None]
    got = one_col(spark, refs, "STRING", T.resolve_url)
    base = "https://shop.example"
    assert got[:9] == [urljoin(base, r) for r in refs[:9]]
    assert got[9] == "mailto:x@y" and got[10] is None


def test_url_slug_and_titles(spark):
    assert one_col(spark, ["https://s/p/a/p/b?x=1", "https://s/x/y", None], "STRING",
                   lambda c: T.url_slug(c, "/p/")) == ["b?x=1", "", None]
    slugs = ["vitamin-b12x", "eczema-", "rash,-skin", "o'neil-x", "ABC-def", "x2y-3z"]
    assert one_col(spark, slugs, "STRING", T.slug_to_title) == [s.replace("-", " ").title() for s in slugs]


def test_normalise_text_is_idempotent(spark):
    vals = [" a\tb \n c  ", None, "", "plain"]
    once = one_col(spark, vals, "STRING", T.normalise_text)
    assert once == ["a b c", "", "", "plain"]
    assert one_col(spark, once, "STRING", T.normalise_text) == once


def test_clean_prices_bounds_and_repair(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 10.0, 5.0), (2, -5.0, None, 7.0), (3, 1000000.0, 1000001.0, 1.0), (4, 100.0, 2000000.0, 99.995),
         (5, 31.0, 32.0, None)],
        "id INT, price_current DOUBLE, price_original DOUBLE, discount_percentage DOUBLE")
    out = {r["id"]: r for r in repair_discount(clean_prices(df)).collect()}
    assert out[1]["price_current"] is None and out[1]["discount_percentage"] == 5.0
    assert out[2]["price_current"] is None
    assert out[3]["price_current"] == 1000000.0 and out[3]["price_original"] is None
    assert out[4]["price_original"] is None and out[4]["discount_percentage"] == 99.995
    assert out[5]["discount_percentage"] == 3.13
    again = {r["id"]: r for r in repair_discount(clean_prices(repair_discount(clean_prices(df)))).collect()}
    assert again == out


def test_band_edges(spark):
    df = spark.createDataFrame([(p,) for p in (99.0, 100.0, 500.0, 1000.0, 5000.0, 0.0, -1.0)], "price_current DOUBLE")
    got = {r["band"]: (r["product_count"], r["band_min"]) for r in price_bands(df).collect()}
    assert got == {"Under Rs. 100": (1, 99.0), "Rs. 100-500": (1, 100.0), "Rs. 500-1000": (1, 500.0),
                   "Rs. 1000-5000": (1, 1000.0), "Over Rs. 5000": (1, 5000.0)}


def test_label_searches_in_lowered_text_find_the_same(spark):
    assert [leading_word(p) for p in (r"Made by[:\s]*", r"Brand:\s*", "reviews?", "a|b", r"(\d+)")] == ["Made by", "Brand:", "review", "", ""]
    df = spark.createDataFrame([("x\nBRAND: Acme \nMaker: B",), ("maker:  C\nbrand",), ("none",), (None,)], "t STRING")
    labels = (r"Brand[:\s]*", r"Makers?[:\s]*")
    plain, lowered = T.labelled_value(F.col("t"), labels), T.labelled_value(F.col("t"), labels, lowered=F.lower("t"))
    assert [tuple(r) for r in df.select(plain, lowered).collect()] == [("Acme", "Acme"), ("C", "C"), (None, None), (None, None)]
