"""Edge cases of prices, display forms and streams over tables kept as folders. Inputs are made up."""

import os

from pyspark.sql import functions as F

from pillbox.functions.numbers import first_price
from pillbox.plans import stream_jobs


def test_price_takes_the_first_match_and_any_white_space(spark):
    rows = [("Rs., Rs. 50", None), ("Rs.  1,250.75", 1250.0), ("Rs. 7", 7.0), ("none", None)]
    got = spark.createDataFrame([(t,) for t, _ in rows], "t string").select(first_price(F.col("t"))).collect()
    assert [r[0] for r in got] == [p for _, p in rows]


def test_streams_read_a_table_of_part_files(spark, sf001, tmp_path):
    for table in ("crawl_progress", "shop_pages", "listing_records"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (stream_jobs.stream_progress, stream_jobs.stream_page_ingest, stream_jobs.product_stream_upsert):
        assert job(spark, str(tmp_path)).count() == job(spark, sf001).count() > 0


def test_json_value_must_stand_alone(spark):
    from pillbox.functions.structured import is_one_json_value

    cases = {'{"a":1}': True, ' [1, 2] ': True, '{"a":1} xyz': False, '{"a":1}]': False, '{"a":1}}': False, "1,2": False, '1,"b":2': False, "": False, "{": False,
             '{"a":1,"a":2}': True, "null": True, "NaN": False, "{'a':1}": False, " ": False}
    rows = spark.createDataFrame(list(cases), "string").select("value", is_one_json_value(F.col("value")).alias("ok")).collect()
    assert {r.value: r.ok for r in rows} == cases


def test_last_of_repeated_json_keys_counts(spark):
    from pillbox.functions.structured import json_ld

    texts = ['{"name":"a","name":"b","offers":{"price":"1","price":2.5}}', '{"name":"a","name":{"x":1}}', '{"name":["a"],"offers":{"price":{"x":1}}}', None]
    rows = spark.createDataFrame(texts, "string").select(*(v.alias(n) for n, v in json_ld(F.col("value")).items())).collect()
    assert [(r.valid, r.ld_name, r.ld_price) for r in rows] == [(True, "b", 2.5), (True, None, None), (True, None, None), (False, None, None)]


def test_empty_table_exports_an_empty_root(spark, tmp_path):
    from pillbox.sources.export import read_xml, write_xml

    path = str(tmp_path / "none")
    write_xml(spark.createDataFrame([], "a string"), path, "rows", "row")
    assert [r.value for r in spark.read.text(path).collect()] == ["<rows></rows>"]
    assert read_xml(spark, path, "row", "a string").count() == 0
