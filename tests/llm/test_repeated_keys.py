"""Passage removal where a key names several texts, or is very large. All texts are made up."""

import pytest

from pillbox.llm import passages


@pytest.mark.parametrize("shift", [0, 1 << 60])
def test_texts_under_one_key_are_cut_apart(spark, shift):
    shared = "this passage of well over fifty bytes stands in two of the texts here"
    rows = [(shift + 1, shared, 1), (shift + 7, "0" + shared + "1", 2), (shift + 7, "a text of its own, as long as the other one, with nothing that an earlier one has in it", 3), (shift + 7, shared, 4), (None, shared, 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    table = table.withColumnRenamed("kept", "hash")
    got = {r.hash: r.kept for r in passages.remove_repeats(table, as_text=True).collect()}
    assert got == {1: shared, 2: "01", 3: rows[2][1], 4: "", 5: shared}
