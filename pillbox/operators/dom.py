"""Column helpers over parsed pages: selectors, element text and attributes.

They read the ``nodes`` and ``elements`` columns written by
:func:`pillbox.operators.parse.parse_pages` with Spark's higher-order array
functions, so every rule runs in the JVM on the page's own row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillbox.functions.text import strip_ws



def nodes() -> Column:
    """The page's text nodes column."""
    return F.col("nodes")


def elements() -> Column:
    """The page's elements column."""
    return F.col("elements")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable,
    so an expensive lookup used several times inside ``body`` is not redone."""
    return F.get(F.transform(F.array(value), body), 0)


def attr(e: Column, name: str) -> Column:
    """Attribute value of element ``e``, NULL when absent."""
    return F.try_element_at(e["attrs"], F.lit(name))


def has_class(e: Column, name: str) -> Column:
    """``.name``: the element's class list holds ``name``."""
    return F.array_contains(e["classes"], F.lit(name))


def class_contains(e: Column, part: str) -> Column:
    """``[class*="part"]``: the class attribute contains ``part``."""
    return F.coalesce(F.contains(attr(e, "class"), F.lit(part)), F.lit(False))


def attr_contains(e: Column, name: str, part: str) -> Column:
    return F.coalesce(F.contains(attr(e, name), F.lit(part)), F.lit(False))


def is_tag(e: Column, *tags: str) -> Column:
    return e["tag"].isin(*tags)


def element(i: Column) -> Column:
    """The element at index ``i`` of this page's elements, NULL when out of range."""
    return F.get(elements(), i)


def parent(e: Column) -> Column:
    return element(e["parent"])


def descendants(e: Column) -> Column:
    """Elements inside ``e``, in document order."""
    return F.slice(elements(), e["idx"] + 2, F.greatest(e["end_elem"] - e["idx"] - 1, F.lit(0)))


def first_match(arr: Column, pred) -> Column:
    """First element of ``arr`` satisfying ``pred``, NULL when none."""
    return F.get(F.filter(arr, pred), 0)


def first_element(pred, among: Column | None = None) -> Column:
    """First element of the page (document order), or of those ``among`` it, satisfying ``pred``."""
    return first_match(elements() if among is None else among, pred)


def classed_elements() -> Column:
    """The page's elements with a class attribute: all that a selector by class can match."""
    return F.filter(elements(), lambda e: attr(e, "class").isNotNull())


def nodes_in(e: Column, kinds=("text",)) -> Column:
    """Text nodes inside ``e`` of the given kinds (all kinds with ``None``)."""
    inside = F.slice(nodes(), e["first_node"] + 1, F.greatest(e["end_node"] - e["first_node"], F.lit(0)))
    if kinds is None:
        return inside
    return F.filter(inside, lambda n: n["kind"].isin(*kinds))


def text_of(e: Column) -> Column:
    """The element's text: its text nodes (no scripts, styles or comments)
    joined as they are. NULL for a missing element."""
    return let(e, lambda x: F.array_join(F.transform(nodes_in(x), lambda n: n["text"]), ""))


def stripped_text_of(e: Column) -> Column:
    """The element's text with each text node trimmed and joined with no
    separator, so '<b>A</b> B' reads 'AB'."""
    return let(e, lambda x: F.array_join(
        F.filter(F.transform(nodes_in(x), lambda n: strip_ws(n["text"])), lambda s: s != ""), ""))


def page_text() -> Column:
    """The whole page's text: every text node outside scripts, styles and
    comments, joined as they are."""
    return F.array_join(F.transform(F.filter(nodes(), lambda n: n["kind"] == "text"), lambda n: n["text"]), "")


def regions(test) -> Column:
    """Where the elements that pass ``test`` begin and end. Evaluated once per page (see ``let``), it tells
    of any element whether it lies inside one of them."""
    return F.transform(F.filter(elements(), lambda e: test(e)), lambda r: F.struct(r["idx"].alias("idx"), r["end_elem"].alias("end_elem")))


def inside(e: Column, found: Column) -> Column:
    """True if ``e`` lies inside one of the ``regions`` found."""
    return F.exists(found, lambda r: (r["idx"] < e["idx"]) & (e["idx"] < r["end_elem"]))


def image_source(attrs: Column, attributes=("src", "data-src", "data-lazy-src", "data-original")) -> Column:
    """First non-empty attribute in an image's ``attrs`` map that is not a
    ``data:`` URI; NULL without an image."""
    out = F.lit(None).cast("string")
    for name in reversed(attributes):
        v = F.try_element_at(attrs, F.lit(name))
        out = F.when(v.isNotNull() & (v != "") & ~v.startswith("data:"), v).otherwise(out)
    return F.when(attrs.isNotNull(), out)


def ancestor_or_self(e: Column, levels: int) -> Column:
    """The ``levels``-th ancestor of ``e``, or its highest ancestor when it has
    fewer, or ``e`` itself at the top."""
    chain = [e]
    cur = e
    for _ in range(levels):
        cur = parent(cur)
        chain.append(cur)
    return F.coalesce(*reversed(chain))
