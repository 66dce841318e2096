"""Stages of the corpus pipeline on rows with missing and repeated ids. All texts are made up."""

import random

import corpus_pipeline


def test_one_of_each_keeps_rows_with_missing_or_repeated_ids(spark, documents):
    a, b, c, d, e = (" ".join(f"{w}{i}" for i in range(40)) for w in ("ant", "bee", "cow", "dog", "elk"))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (5, d), (7, c), (None, d), (8, e), (9, e), (None, None)]
    got = corpus_pipeline.one_of_each(spark, documents(rows), "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted([(None, a), (None, b), (5, c), (5, d), (8, e), (None, None)], key=str)


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(150)]
    shared = " and this passage of well over fifty bytes stands in two of them"
    rows = [(i, t + (" grumblefoot" * 9 if i % 5 == 0 else ""), "xx", len(t), f"mine {i}") for i, t in enumerate(prose)]
    rows += [(240, prose[1][:200] + "".join(rng.choices("klmnop ", k=400)), "xx", 0, "mine 240"), (241, "12 34", None, 5, "no letters"), (242, None, None, None, "no text"),
             (7, "another text under a known id" + shared, "xx", 1, "again"), (6, "a text before it" + shared, "xx", 1, "before")]
    names = ["id", "hash", "score", "kept", "inherited", "own"]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, id string").selectExpr("*", *(f"id AS {n}" for n in names[1:]))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left, sizes = table, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == table.columns
        sizes.append(left.count())
    assert sizes == [153, 123, 123, 123]
    got = {r.own: r for r in left.collect()}
    assert all(r[n] == r.own for r in got.values() for n in names)
    assert got["again"].text == "another text under a known id" and got["before"].text == rows[-1][1] and got["mine 7"].text == prose[7]
    assert got["mine 240"].text == rows[150][1][200:] and got["mine 240"].n_chars == 400
    packed = corpus_pipeline.packed(spark, left, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == len({r.doc_id for r in got.values()})


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    none.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
