"""Store-table jobs against their SQL statements, on sf0.01 and the odd tables."""

from datetime import datetime

import pytest

from pillbox.operators.monitor import catalogue_changes
from pillbox.plans import monitor_jobs as M
from pillbox.plans import offer_jobs as O
from pillbox.plans import page_jobs as PG
from pillbox.plans import publish_jobs as W
from pillbox.plans import stream_jobs as S
from pillbox.plans import store_jobs as J
from pillbox.sources.tables import LISTING_RECORDS
from tests.oracle import assert_same

CASES = [
    ("dedup_products", J.dedup_products, J.DEDUP_PRODUCTS_SQL),
    ("dedup_categories", J.dedup_categories, J.DEDUP_CATEGORIES_SQL),
    ("clean_prices", J.clean_prices, J.CLEAN_PRICES_SQL),
    ("repair_discount", J.repair_discount, J.REPAIR_DISCOUNT_SQL),
    ("catalogue_clean", J.catalogue_clean, J.CATALOGUE_CLEAN_SQL),
    ("validate_rows", J.validate_rows, J.VALIDATE_ROWS_SQL),
    ("price_bands", J.price_bands, J.PRICE_BANDS_SQL),
    ("cleaned_price_bands", J.cleaned_price_bands, J.CLEANED_PRICE_BANDS_SQL),
    ("price_summary", J.price_summary, J.PRICE_SUMMARY_SQL),
    ("table_counts", J.table_counts, J.TABLE_COUNTS_SQL),
    ("brand_dimension", J.brand_dimension, J.BRAND_DIMENSION_SQL),
    ("catalogue_stats", J.catalogue_stats, J.CATALOGUE_STATS_SQL),
    ("data_quality", J.data_quality, J.DATA_QUALITY_SQL),
    ("html_report_figures", J.html_report_figures, J.HTML_REPORT_FIGURES_SQL),
    ("products_per_category", J.products_per_category, J.PRODUCTS_PER_CATEGORY_SQL),
    ("top_categories", J.top_categories, J.TOP_CATEGORIES_SQL),
    ("follow_links", J.follow_links, J.FOLLOW_LINKS_SQL),
    ("tag_category", J.tag_category, J.TAG_CATEGORY_SQL),
    ("merge_details", J.merge_details, J.MERGE_DETAILS_SQL),
    ("category_product_join", J.category_product_join, J.CATEGORY_PRODUCT_JOIN_SQL),
    ("category_hierarchy", J.category_hierarchy, J.CATEGORY_HIERARCHY_SQL),
    ("product_images", J.product_images, J.PRODUCT_IMAGES_SQL),
    ("first_seen", J.first_seen, J.FIRST_SEEN_SQL),
    ("limit_per_category", J.limit_per_category, J.LIMIT_PER_CATEGORY_SQL),
    ("medicine_filter", J.medicine_filter, J.MEDICINE_FILTER_SQL),
    ("page_url", J.page_url, J.PAGE_URL_SQL),
    ("url_slug", J.url_slug, J.URL_SLUG_SQL),
    ("dosage_form", J.dosage_form, J.DOSAGE_FORM_SQL),
    ("related_products", J.related_products, J.RELATED_PRODUCTS_SQL),
    ("resume_pending", PG.resume_pending, PG.RESUME_PENDING_SQL),
    ("parse_price", PG.parse_price, PG.PARSE_PRICE_SQL),
    ("price_pair", PG.price_pair, PG.PRICE_PAIR_SQL),
    ("summary_report", J.summary_report, J.SUMMARY_REPORT_SQL),
    ("format_values", J.format_values, J.FORMAT_VALUES_SQL),
    ("export_json", W.export_json, W.EXPORT_JSON_SQL),
    ("export_xml", W.export_xml, W.EXPORT_XML_SQL),
    ("export_details", W.export_details, W.EXPORT_DETAILS_SQL),
    ("catalogue_clean_export", W.catalogue_clean_export, W.CATALOGUE_CLEAN_EXPORT_SQL),
    ("normalise_text", J.normalise_text, J.NORMALISE_TEXT_SQL),
    ("slug_to_title", J.slug_to_title, J.SLUG_TO_TITLE_SQL),
    ("analytics_report", J.analytics_report, J.ANALYTICS_REPORT_SQL),
    ("category_upsert", W.category_upsert, W.CATEGORY_UPSERT_SQL),
    ("product_upsert", W.product_upsert, W.PRODUCT_UPSERT_SQL),
    ("catalogue_refresh", W.catalogue_refresh, W.CATALOGUE_REFRESH_SQL),
    ("offer_history", O.offer_history, O.OFFER_HISTORY_SQL),
    ("ingredient_price_comparison", O.ingredient_price_comparison, O.INGREDIENT_PRICE_COMPARISON_SQL),
    ("price_index", O.price_index, O.PRICE_INDEX_SQL),
    ("price_audit", O.price_audit, O.PRICE_AUDIT_SQL),
    ("crawl_health", M.crawl_health, M.CRAWL_HEALTH_SQL),
    ("catalogue_changes", M.catalogue_changes, M.CATALOGUE_CHANGES_SQL),
    ("brand_share_by_category", J.brand_share_by_category, J.BRAND_SHARE_BY_CATEGORY_SQL),
    ("page_ingest", PG.page_ingest, PG.PAGE_INGEST_SQL),
    ("stream_page_ingest", S.stream_page_ingest, S.STREAM_PAGE_INGEST_SQL),
    ("product_stream_upsert", S.product_stream_upsert, S.PRODUCT_STREAM_UPSERT_SQL),
    ("stream_progress", S.stream_progress, S.STREAM_PROGRESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_merged_details_shuffle_only_what_they_return(spark, sf001):
    plan = J.merge_details(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "structured_data" not in plan and "image_url" not in plan


def test_catalogue_changes_shuffle_watched_columns_once(spark, sf001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        plan = M.catalogue_changes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, usual)
    # One for each table and one for the rows of the full join, which keeps no partitioning.
    assert plan.count("Exchange hashpartitioning") == 4 and "image_url" not in plan


def test_changes_of_odd_rows(spark):
    # Made-up products: repeated ids and cards, a missing page that isn't stored, a card seen after its page went missing.
    stored = spark.createDataFrame([(1, "a", 5.0, None, True, False), (1, "a", 5.0, None, True, False), (2, "b", 5.0, 9.0, True, False),
                                    (3, "c", -1.0, None, True, False), (4, "d", 5.0, None, True, True)],
                                   "id BIGINT, url STRING, price_current DOUBLE, price_original DOUBLE, in_stock BOOLEAN, prescription_required BOOLEAN")
    card = lambda url, day, price, stock: {"url": url, "name": url, "fetched_at": datetime(2026, 3, day), "price_current": price, "in_stock": stock}
    cards = spark.createDataFrame([card("b", 2, 5.0, None), card("b", 2, 5.0, None), card("c", 5, None, None), card("new", 2, 1.0, False)],
                                  LISTING_RECORDS)
    pages = spark.createDataFrame([(i, url, datetime(2026, 3, 3), 404) for i, url in enumerate(("a", "c", "new", None))],
                                  "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT")
    assert sorted(map(tuple, catalogue_changes(stored, cards, pages).collect())) == [
        ("a", "gone", [], 5.0, None, True, None), ("b", "changed", ["price_original"], 5.0, 5.0, True, True),
        ("new", "new", [], None, 1.0, None, False)]
