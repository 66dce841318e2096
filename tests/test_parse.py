"""The single-pass scanner records exactly the tree the standard tokenizer
records, on every page of the test feeds and on odd markup."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pillbox.operators.parse import _parse_batch, body_slices, parse_document, parse_document_stdlib, scan_document

FIELDS = ("kinds", "texts", "tags", "attrs", "parents", "first", "end_node", "end_elem")


def snapshot(tree):
    return tuple(getattr(tree, f) for f in FIELDS)


ODD = [
    "<p>a < b and c<3</p>",
    "<DIV CLASS='x' data-a=1 hidden>Text &amp; more&nbsp;</DIV>",
    "<a href=\"/p/x?a=1&amp;b=2\" title='It&#39;s'>x</a><br><br/><img src=x/>",
    "<ul><li>one<li>two</ul></p>",
    "<script>if (a < b) { s = '</div>'; }</script><style>p{}</style >after",
    "<!-- note --><!DOCTYPE html><?xml version='1.0'?><p>x</p><!---->",
    "<p>unclosed <b>bold",
    "<script>never closed",
    "<p>end <",
    "<a href=\"x\"title=\"glued\">g</a>",
    "<p class=\"nbsp\">t</p>",
    "<![CDATA[raw]]><p>x</p>",
    "<!-- a --!> b -->",
    "<a =x>y</a>",
    "",
    "plain text only &lt;",
]


@pytest.mark.parametrize("html", ODD)
def test_odd_markup_agrees_or_falls_back(html):
    # Made-up fragments of broken markup.
    fast = scan_document(html)
    slow, _ = parse_document_stdlib(html)
    if fast is not None:
        assert snapshot(fast) == snapshot(slow)
    got, err = parse_document(html)
    assert err is None and snapshot(got) == snapshot(slow)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_test_page_agrees(sf):
    path = os.path.join(os.environ["TEST_DATA_DIR"], sf, "shop_pages.parquet")
    bodies = pq.read_table(path, columns=["html"]).column("html").to_pylist()
    scanned = 0
    for body in bodies:
        fast = scan_document(body)
        if fast is not None:
            scanned += 1
            assert snapshot(fast) == snapshot(parse_document_stdlib(body)[0])
    assert scanned > 0.9 * len(bodies)


def test_unclosed_tags_cost_no_more_the_deeper_they_lie():
    def size(depth: int) -> int:
        # A made-up page of tags that are never closed.
        return _parse_batch(pa.RecordBatch.from_arrays([pa.array(["<b>x" * depth])], names=["html"]), [], "html").nbytes

    assert size(4000) < 2.1 * size(2000)


@pytest.mark.parametrize("limit", [1, 5, 7, 100])
def test_body_slices_keep_every_row_in_order_within_the_byte_limit(limit):
    bodies = ["a" * 4, None, "b" * 3, "c" * 10, "", "d" * 2, "e" * 5]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(bodies))), pa.array(bodies, pa.string())],
                                       names=["id", "html"])
    parts = list(body_slices(batch, "html", limit))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    for part in parts:
        sizes = [len(b or "") for b in part.column("html").to_pylist()]
        assert sum(sizes) <= limit or sum(1 for n in sizes if n) == 1
    assert list(body_slices(batch.slice(0, 0), "html", limit)) == []


def test_repeated_tags_are_known_by_their_text_and_long_ones_are_not_kept():
    # Markup made up for the test: a '>' inside quotes, tags that repeat, and an image whose data stand in its tag.
    long_tag = '<img src="data:' + "x" * 2000 + '">'
    body = ("<p title='a>b' class=\"c d\">1 &lt; 2</p><p title='a' class=\"c d\">3 < 4</P><br><!-- a > b -->" + long_tag) * 3
    seen = {}
    for _ in range(2):
        assert snapshot(scan_document(body, seen)) == snapshot(parse_document_stdlib(body)[0])
    assert "<br>" in seen
    assert long_tag not in seen
