"""One pass that turns raw page bodies into a queryable document structure.

Spark's own ``xpath`` fails on everyday HTML (an unclosed ``<br>`` is enough),
so pages are parsed once inside ``mapInArrow``: no shuffle, one Arrow batch in
and out per task. Ordinary markup is read by a single-pass scanner; a body
with anything unusual goes to the standard library's lenient HTML tokenizer,
and both record the same tree (the scanner uses the tokenizer's own patterns
for attributes, and tests compare the two on every page of the test feeds). The
parse only records structure; every extraction rule (selectors, prices,
flags, names) is a Catalyst expression over that structure.

Output per page, beside the page's own key columns:

* ``nodes``: ARRAY<STRUCT<kind, text>>, every text node in document order,
  entities decoded, with ``kind`` one of ``text``, ``script``, ``style``,
  ``comment``.
* ``elements``: ARRAY<STRUCT<idx, tag, attrs, classes, parent, first_node,
  end_node, end_elem>> in document order. ``idx`` is the element's own
  position (from 0), ``classes`` its class list (the class attribute split on
  white space), ``parent`` its parent's index (-1 at the top),
  ``[first_node, end_node)`` the text nodes inside it and ``(idx, end_elem)``
  its descendants.
* ``parse_error``: NULL, or why the page could not be parsed (the row stays).

Text nodes are stored once per page; an element refers to them by range, so
a grid of cards never copies its text into every card.
"""

from __future__ import annotations

import gc
import re
from html import unescape
from html.parser import HTMLParser, attrfind_tolerant, tagfind_tolerant
from itertools import accumulate, chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_KINDS = {"script": "script", "style": "style"}

NODE_TYPE = pa.struct([("kind", pa.string()), ("text", pa.string())])
ELEMENT_TYPE = pa.struct([
    ("idx", pa.int32()), ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())),
    ("classes", pa.list_(pa.string())),
    ("parent", pa.int32()), ("first_node", pa.int32()), ("end_node", pa.int32()), ("end_elem", pa.int32()),
])

PARSED_DDL = (
    "parse_error STRING, nodes ARRAY<STRUCT<kind: STRING, text: STRING>>, "
    "elements ARRAY<STRUCT<idx: INT, tag: STRING, attrs: MAP<STRING, STRING>, classes: ARRAY<STRING>, parent: INT, "
    "first_node: INT, end_node: INT, end_elem: INT>>"
)


class _TreeRecorder(HTMLParser):
    """Builds the flat node and element lists of one document."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.kinds: list[str] = []
        self.texts: list[str] = []
        self.tags: list[str] = []
        self.attrs: list[dict] = []
        self.parents: list[int] = []
        self.first: list[int] = []
        self.end_node: list[int] = []
        self.end_elem: list[int] = []
        self.stack: list[int] = []
        self.merge_ok = False

    def _open(self, tag, attrs):
        i = len(self.tags)
        self.tags.append(tag)
        d = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        self.attrs.append(d)
        self.parents.append(self.stack[-1] if self.stack else -1)
        self.first.append(len(self.texts))
        self.end_node.append(len(self.texts))
        self.end_elem.append(i + 1)
        self.merge_ok = False
        return i

    def _close(self, i):
        self.end_node[i] = len(self.texts)
        self.end_elem[i] = len(self.tags)

    def handle_starttag(self, tag, attrs):
        i = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(i)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        self.merge_ok = False
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.tags[self.stack[pos]] == tag:
                while len(self.stack) > pos:
                    self._close(self.stack.pop())
                return

    def _text(self, kind, data):
        if not data:
            return
        if self.merge_ok and self.kinds[-1] == kind:
            self.texts[-1] += data
            return
        self.kinds.append(kind)
        self.texts.append(data)
        self.merge_ok = kind != "comment"

    def handle_data(self, data):
        kind = RAW_KINDS.get(self.tags[self.stack[-1]], "text") if self.stack else "text"
        self._text(kind, data)

    def handle_comment(self, data):
        self.merge_ok = False
        self._text("comment", data)
        self.merge_ok = False

    def unknown_decl(self, data):
        if data.upper().startswith("CDATA["):
            self._text("text", data[6:])

    def finish(self):
        self.close()
        while self.stack:
            self._close(self.stack.pop())


def parse_document(html: str | None, seen: dict | None = None):
    """Parse one body; returns (tree, error). Never raises. ``seen`` is as in ``scan_document``.

    Ordinary markup takes the single-pass scanner below; a body it does not
    accept whole goes to the standard library's tokenizer, and both record
    the same tree."""
    if html is not None:
        try:
            tree = scan_document(html, seen)
        except Exception:
            tree = None
        if tree is not None:
            return tree, None
    return parse_document_stdlib(html)


def parse_document_stdlib(html: str | None):
    """Parse one body with the standard library's lenient tokenizer."""
    rec = _TreeRecorder()
    if html is None:
        return rec, "no body"
    try:
        rec.feed(html)
        rec.finish()
        return rec, None
    except Exception as exc:
        return rec, f"{type(exc).__name__}: {exc}"


# One token of ordinary markup at a '<': a start tag with well-formed
# attributes, an end tag, a comment, a doctype or a processing instruction.
# Whatever else starts with '<' and a letter, '/', '!' or '?' sends the whole
# body to the standard tokenizer, so both paths always agree.
_WS = r"[ \t\n\r\f]"
_TOKEN = re.compile(rf"""<(?:
    (?P<start>[a-zA-Z][a-zA-Z0-9:_.-]*)
      (?:{_WS}+[^\s/>"'=<]+(?:{_WS}*={_WS}*(?:"[^"]*"|'[^']*'|[^\s>"'`=<]+))?)*{_WS}*(?P<close>/?)>
  | /(?P<end>[a-zA-Z][-.a-zA-Z0-9:_]*){_WS}*>
  | !--(?P<comment>.*?)--\s*>
  | ![dD][oO][cC][tT][yY][pP][eE][^>]*>
  | \?[^>]*>
)""", re.X | re.S)
_RAW_END = {t: re.compile(r"</\s*%s\s*>" % t, re.I) for t in RAW_KINDS}
# Characters of the longest tag kept in ``seen``, and how many tags it keeps.
LONGEST_SEEN = 500
MOST_SEEN = 20_000
_TOKEN_OPENERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ/!?")


def _tag_attrs(raw: str, start: int, end: int) -> dict:
    """Attributes of the start tag raw[start:end], split and decoded by the
    standard tokenizer's own patterns (names lower-cased, last one wins)."""
    k = tagfind_tolerant.match(raw, start + 1).end()
    out = {}
    while k < end:
        m = attrfind_tolerant.match(raw, k)
        if not m:
            break
        name, rest, value = m.group(1, 2, 3)
        if not rest:
            value = ""
        elif value[:1] == "'" == value[-1:] or value[:1] == '"' == value[-1:]:
            value = value[1:-1]
        if value:
            value = unescape(value)
        out[name.lower()] = value
        k = m.end()
    return out


def scan_document(raw: str, seen: dict | None = None):
    """Record the tree of an ordinary body in one pass; None when the body
    holds markup that only the standard tokenizer handles. ``seen`` keeps what
    start tags read as, by their source text, for the next tags and bodies."""
    seen = {} if seen is None else seen
    kinds, texts = [], []
    tags, attrs, parents = [], [], []
    first, end_node, end_elem = [], [], []
    stack: list[int] = []
    merge_ok = False
    n, i, gt = len(raw), 0, -1
    find, match, get_seen = raw.find, _TOKEN.match, seen.get
    ends = {}
    get_end = ends.get
    # Bound methods looked up once: the loop below runs per token.
    add_kind, add_text, add_tag, add_attrs = kinds.append, texts.append, tags.append, attrs.append
    add_parent, add_first = parents.append, first.append
    add_end_node, add_end_elem, push, pop = end_node.append, end_elem.append, stack.append, stack.pop

    def close_to(tag):
        for pos in range(len(stack) - 1, -1, -1):
            if tags[stack[pos]] == tag:
                while len(stack) > pos:
                    e = pop()
                    end_node[e] = len(texts)
                    end_elem[e] = len(tags)
                return

    while i < n:
        j = find("<", i)
        if j < 0:
            j = n
        if j > i:
            data = raw[i:j]
            if "&" in data:
                data = unescape(data)
            if merge_ok and kinds[-1] == "text":
                texts[-1] += data
            else:
                add_kind("text")
                add_text(data)
                merge_ok = True
        if j >= n:
            break
        # A tag read before is known by its text up to the next '>': quotes in it are closed, so it ends there again.
        if gt < j:
            gt = find(">", j)
            if gt < 0:
                gt = n
        known = None
        if gt - j < LONGEST_SEEN:
            source = raw[j:gt + 1]
            known = get_seen(source) or get_end(source)
        if known is not None:
            i = gt + 1
        else:
            m = match(raw, j)
            if m is None:
                if j + 1 >= n or raw[j + 1] in _TOKEN_OPENERS:
                    return None
                if merge_ok and kinds[-1] == "text":
                    texts[-1] += "<"
                else:
                    add_kind("text")
                    add_text("<")
                    merge_ok = True
                i = j + 1
                continue
            i = m.end()
            # The last group a token closes names its kind: ``close`` ends every
            # start tag, ``end`` an end tag, ``comment`` a comment; doctypes and
            # processing instructions close none.
            group = m.lastgroup
            if group == "close":
                tag, slash = m.group("start", "close")
                tag = tag.lower()
                known = tag, _tag_attrs(raw[j:i], 0, i - j), bool(slash) or tag in VOID_TAGS
            elif group == "end":
                known = m.group("end").lower(), None, False
            else:
                if group == "comment":
                    merge_ok = False
                    c = m.group("comment")
                    if c:
                        add_kind("comment")
                        add_text(c)
                continue
            if i - j <= LONGEST_SEEN:
                (ends if known[1] is None else seen)[raw[j:i]] = known
        tag, own, empty = known
        merge_ok = False
        if own is None:
            if stack and tags[stack[-1]] == tag:
                e = pop()
                end_node[e] = len(texts)
                end_elem[e] = len(tags)
            else:
                close_to(tag)
            continue
        e = len(tags)
        t = len(texts)
        add_tag(tag)
        add_attrs(own)
        add_parent(stack[-1] if stack else -1)
        add_first(t)
        add_end_node(t)
        add_end_elem(e + 1)
        if empty:
            continue
        push(e)
        if tag in _RAW_END:
            close = _RAW_END[tag].search(raw, i)
            if close is None:
                return None
            if close.start() > i:
                add_kind(RAW_KINDS[tag])
                add_text(raw[i:close.start()])
            close_to(tag)
            i = close.end()
    while stack:
        e = pop()
        end_node[e] = len(texts)
        end_elem[e] = len(tags)
    return SimpleNamespace(kinds=kinds, texts=texts, tags=tags, attrs=attrs, parents=parents,
                           first=first, end_node=end_node, end_elem=end_elem)


def _ints(values: list[int]) -> pa.Array:
    """An int32 Arrow array from a list of Python ints (through NumPy, which
    converts them about twice as fast as Arrow's own loop)."""
    return pa.array(np.array(values, dtype=np.int32))


def only_tags(tree, tags: frozenset[str], classed: bool = False) -> SimpleNamespace:
    """``tree`` with the elements of these tags (and with a class, if ``classed``) alone; they keep their indexes and ranges."""
    idx = [i for i, (tag, own) in enumerate(zip(tree.tags, tree.attrs)) if tag in tags or classed and "class" in own]
    lists = {name: [values[i] for i in idx] for name, values in (
        ("tags", tree.tags), ("attrs", tree.attrs), ("parents", tree.parents), ("first", tree.first),
        ("end_node", tree.end_node), ("end_elem", tree.end_elem))}
    return SimpleNamespace(kinds=tree.kinds, texts=tree.texts, idx=idx, **lists)


def _parse_batch(batch: pa.RecordBatch, keep: list[str], html_col: str, tags: frozenset[str] | None = None,
                 seen: dict | None = None, classed: bool = False) -> pa.RecordBatch:
    # The parse allocates millions of small, acyclic lists per batch; the
    # cyclic collector would rescan them over and over, so it pauses for the
    # batch (reference counting still frees everything).
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        return _parse_batch_inner(batch, keep, html_col, tags, {} if seen is None else seen, classed)
    finally:
        if was_enabled:
            gc.enable()


def _parse_batch_inner(batch: pa.RecordBatch, keep: list[str], html_col: str, tags: frozenset[str] | None, seen: dict,
                       classed: bool) -> pa.RecordBatch:
    if len(seen) > MOST_SEEN:
        seen.clear()
    errors, recs = [], []
    for body in batch.column(html_col).to_pylist():
        rec, err = parse_document(body, seen)
        errors.append(err)
        recs.append(rec if tags is None else only_tags(rec, tags, classed))
    # Columns are assembled from whole per-page lists at C speed (chain and
    # accumulate) rather than element by element.
    flat = chain.from_iterable
    n_kind = list(flat(r.kinds for r in recs))
    n_text = list(flat(r.texts for r in recs))
    node_offsets = list(accumulate((len(r.kinds) for r in recs), initial=0))
    elem_offsets = list(accumulate((len(r.tags) for r in recs), initial=0))
    e_idx = list(flat(range(len(r.tags)) if tags is None else r.idx for r in recs))
    e_tag = list(flat(r.tags for r in recs))
    e_parent = list(flat(r.parents for r in recs))
    e_first = list(flat(r.first for r in recs))
    e_end_node = list(flat(r.end_node for r in recs))
    e_end_elem = list(flat(r.end_elem for r in recs))
    # Tags written alike share one dict, so attributes and classes are built once per dict and then taken by number.
    own_attrs = list(flat(r.attrs for r in recs))
    ids = list(map(id, own_attrs))
    by_id = dict(zip(ids, own_attrs))
    number = dict(zip(by_id, range(len(by_id))))
    e_attrs = _ints(list(map(number.__getitem__, ids)))
    all_attrs = list(by_id.values())
    m_offsets = list(accumulate(map(len, all_attrs), initial=0))
    m_keys = list(flat(all_attrs))
    m_vals = list(flat(map(dict.values, all_attrs)))
    class_lists = [d["class"].split() if "class" in d else [] for d in all_attrs]
    c_offsets = list(accumulate(map(len, class_lists), initial=0))
    c_vals = list(flat(class_lists))
    nodes_struct = pa.StructArray.from_arrays(
        [pa.array(n_kind, pa.string()), pa.array(n_text, pa.string())], fields=list(NODE_TYPE))
    attrs = pa.MapArray.from_arrays(_ints(m_offsets), pa.array(m_keys, pa.string()),
                                    pa.array(m_vals, pa.string()))
    classes = pa.ListArray.from_arrays(_ints(c_offsets), pa.array(c_vals, pa.string()))
    elems_struct = pa.StructArray.from_arrays(
        [_ints(e_idx), pa.array(e_tag, pa.string()), attrs.take(e_attrs), classes.take(e_attrs),
         _ints(e_parent), _ints(e_first),
         _ints(e_end_node), _ints(e_end_elem)],
        fields=list(ELEMENT_TYPE))
    nodes = pa.ListArray.from_arrays(_ints(node_offsets), nodes_struct)
    elements = pa.ListArray.from_arrays(_ints(elem_offsets), elems_struct)
    cols = [batch.column(c) for c in keep] + [pa.array(errors, pa.string()), nodes, elements]
    names = keep + ["parse_error", "nodes", "elements"]
    return pa.RecordBatch.from_arrays(cols, names=names)


def parse_pages(pages: DataFrame, keep=None, html_col: str = "html", tags=None, classed: bool = False) -> DataFrame:
    """Parse ``html_col`` of every row into nodes and elements.

    ``keep`` lists the columns carried through (default: all but the body).
    Select only what later steps need before calling: column pruning and
    filter pushdown stop at this Python boundary. ``tags`` names the elements
    that later steps read (default: all), which spares carrying the others over;
    with ``classed`` elements with a class come along. Steps that go from an element to its parent or its descendants need all.
    """
    tags = None if tags is None else frozenset(tags)
    keep = [c for c in (keep or pages.columns) if c != html_col]
    src = pages.select(*keep, html_col)
    kept_fields = [f for f in src.schema.fields if f.name in keep]
    out_schema = StructType(kept_fields)
    for f in StructType.fromDDL(PARSED_DDL).fields:
        out_schema = out_schema.add(f)

    def run(batches):
        seen = {}
        for b in batches:
            for part in body_slices(b, html_col, SLICE_BYTES):
                yield _parse_batch(part, keep, html_col, tags, seen, classed)

    return src.mapInArrow(run, out_schema)


# Most page-body bytes parsed into one output batch. The parsed tree of a
# page takes many times its body in Python objects, so a worker holds the
# trees of at most this much markup at once, however large the incoming
# Arrow batch or the pages are.
SLICE_BYTES = 1 << 20


def body_slices(batch: pa.RecordBatch, html_col: str, limit: int = SLICE_BYTES):
    """Consecutive slices of ``batch`` (zero-copy, in order), each holding at
    most ``limit`` bytes of bodies, or a single larger page."""
    lengths = pc.binary_length(batch.column(html_col)).fill_null(0).to_pylist()
    start, size = 0, 0
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
