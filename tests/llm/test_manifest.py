"""Merkle proofs against a tree built in plain Python. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pillbox.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, the siblings on the way up as (left, right) texts."""
    level, owners, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        up, above = [], []
        for at in range(0, len(level), 16):
            run = level[at : at + 16]
            for i in range(len(run)):
                for leaf in owners[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            up.append(h("".join(run)))
            above.append([leaf for own in owners[at : at + 16] for leaf in own])
        level, owners = up, above
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {None: 17, "b": 1, "c": 300}, {f"s{i:02}": i % 3 + 1 for i in range(20)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(s, i * 7 if i else None, h(f"{s}/{i}"), h(f"{s}/{i}" + "!" * (i % 5 == 0))) for s, n in sizes.items() for i in range(n)]
    subroots, paths = {}, {}
    for s in sorted(sizes, key=lambda s: (s is not None, s or "")):
        own = [r for r in rows if r[0] == s]
        subroots[s], up = tree([r[2] for r in own])
        paths |= {r[2]: p for r, p in zip(own, up)}
    root, tops = tree(list(subroots.values()))
    got = {r.leaf: r for r in manifest.prove(spark.createDataFrame(rows, "source string, doc_id int, leaf string, found string")).collect()}
    assert len(got) == len(rows)
    for s, doc, leaf, found in rows:
        path = paths[leaf] + tops[list(subroots).index(s)]
        folded = found
        for left, right in path:
            folded = h(left + folded + right)
        assert tuple(got[leaf]) == (doc, leaf, subroots[s], root, h("".join(a + b for a, b in path)), folded, folded == root)
        assert (folded == root) == (found == leaf)


def test_repeated_rows_and_none(spark):
    kind = "doc_id long, source string, leaf string, found string"
    same = spark.createDataFrame([(1, "a", h("x"), h("x"))] * 40, kind)
    got = manifest.prove(same).collect()
    assert len(got) == 40 and all(r.verified for r in got) and {r.root for r in got} == {tree([h("x")] * 40)[0]}
    assert manifest.prove(same.limit(0)).count() == 0


def test_digest_marks_nulls_and_lengths(spark):
    table = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert table.select(manifest.digest("a", F.col("b"), "c")).first()[0] == h("2:12-2:é")
