"""Page extractions over the whole sf0.01 feed, checked against brute-force
versions that walk a plain Python tree of each page."""

import os
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from pillbox.plans import page_jobs as PG

ROOT = "https://shop.example"
VOID = set("area base br col embed hr img input keygen link meta param source track wbr".split())
PRICE = re.compile(r"Rs\.\s*([0-9,]*)")


class Tree(HTMLParser):
    """A nested element tree: dicts with tag, attrs, children and parent;
    text children are (kind, text) pairs."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": "#root", "attrs": {}, "children": [], "parent": None}
        self.stack = [self.root]

    def _element(self, tag, attrs):
        el = {"tag": tag, "attrs": {}, "children": [], "parent": self.stack[-1]}
        for k, v in attrs:
            el["attrs"][k] = v or ""
        self.stack[-1]["children"].append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kind = self.stack[-1]["tag"] if self.stack[-1]["tag"] in ("script", "style") else "text"
        self.stack[-1]["children"].append((kind, data))

    def handle_comment(self, data):
        self.stack[-1]["children"].append(("comment", data))


def tree(html):
    t = Tree()
    t.feed(html)
    t.close()
    return t.root


def elements(node):
    for c in node["children"]:
        if isinstance(c, dict):
            yield c
            yield from elements(c)


def texts(node, kinds=("text",)):
    for c in node["children"]:
        if isinstance(c, dict):
            yield from texts(c, kinds)
        elif c[0] in kinds:
            yield c[1]


def ancestors(el):
    p = el["parent"]
    while p is not None and p["tag"] != "#root":
        yield p
        p = p["parent"]


def classes(el):
    return el["attrs"].get("class", "").split()


def feed_rows(data_dir):
    t = pq.read_table(os.path.join(data_dir, "shop_pages.parquet"),
                      columns=["fetch_id", "url", "html", "content_type", "status"]).to_pylist()
    seen, out = set(), []
    for r in t:
        if r["status"] < 400 and r["fetch_id"] not in seen:
            seen.add(r["fetch_id"])
            out.append(r)
    return out


def is_html(r):
    ct = (r["content_type"] or "text/html").lower()
    return "xml" not in r["url"].lower() and not ct.startswith("application/xml")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def pages(data_dir):
    return feed_rows(data_dir)


def test_page_links_match_brute_force(spark, data_dir, pages):
    want = set()
    for r in pages:
        if not is_html(r):
            continue
        pos = 0
        for el in elements(tree(r["html"])):
            if el["tag"] == "a" and "href" in el["attrs"]:
                href = el["attrs"]["href"]
                text = "".join(t.strip() for t in texts(el))
                layout = any(a["tag"] in ("nav", "header", "footer") for a in ancestors(el))
                want.add((r["fetch_id"], pos, href, urljoin(ROOT, href), text, layout))
                pos += 1
    got = {tuple(x) for x in PG.page_links(spark, data_dir).select(
        "fetch_id", "pos", "href", "abs_url", "text", "in_layout").collect()}
    assert len(got) == len(want)
    assert got == want


def _has_next(root):
    for el in elements(root):
        cls = el["attrs"].get("class", "")
        if "next-page" in classes(el) or "next" in cls:
            return True
        href = el["attrs"].get("href")
        if el["tag"] == "a" and href is not None and "page=" in href:
            text = "".join(texts(el))
            if "Next" in text or ">" in text:
                return True
            if any("pagination" in classes(a) for a in ancestors(el)):
                return True
    return False


def test_has_next_page_matches_brute_force(spark, data_dir, pages):
    want = {(r["fetch_id"], r["url"], _has_next(tree(r["html"])))
            for r in pages if "/cat/" in r["url"] or "/atozmedicine/" in r["url"]}
    got = {tuple(x) for x in PG.has_next_page(spark, data_dir).select("fetch_id", "url", "has_next").collect()}
    assert got == want


def _card_prices(root):
    firsts = {}
    for el in elements(root):
        href = el["attrs"].get("href")
        if el["tag"] == "a" and href is not None and "/p/" in href and href not in firsts:
            firsts[href] = el
    out = {}
    for href, a in firsts.items():
        chain = list(ancestors(a))
        area = chain[2] if len(chain) >= 3 else (chain[-1] if chain else a)
        values = set()
        for t in texts(area, ("text", "script", "style", "comment")):
            m = PRICE.search(t)
            if m and re.search(r"[0-9]", m.group(1)):
                values.add(float(int(m.group(1).replace(",", ""))))
        if not values:
            out[href] = (None, None, None)
            continue
        cur = min(values)
        orig = max(values) if len(values) > 1 else None
        disc = round((orig - cur) / orig * 100, 2) if orig else None
        out[href] = (cur, orig, disc)
    return out


def test_card_prices_match_brute_force(spark, data_dir, pages):
    want = set()
    for r in pages:
        if "/cat/" in r["url"]:
            for href, prices in _card_prices(tree(r["html"])).items():
                want.add((r["fetch_id"], href) + prices)
    got = {tuple(x) for x in PG.card_prices(spark, data_dir).select(
        "fetch_id", "href", "price_current", "price_original", "discount_percentage").collect()}
    assert len(got) == len(want)
    assert got == want


def _first_cards(root):
    firsts = {}
    for el in elements(root):
        href = el["attrs"].get("href")
        if el["tag"] == "a" and href is not None and "/p/" in href and href not in firsts:
            firsts[href] = el
    return firsts


BRAND_PATTERNS = [re.compile(p, re.I) for p in (r"by\s+", r"brand:\s*", r"manufacturer:\s*")]


def _brand(text):
    for p in BRAND_PATTERNS:
        m = p.search(text)
        if m:
            run = re.match(r"[A-Za-z\s]*", text[m.end():]).group(0).strip()
            if len(run) > 1:
                return run
    return None


def test_card_attributes_match_brute_force(spark, data_dir, pages):
    want = set()
    for r in pages:
        if "/cat/" not in r["url"]:
            continue
        for href, a in _first_cards(tree(r["html"])).items():
            chain = [a] + list(ancestors(a))[:2]
            text = " ".join("".join(texts(e)) for e in chain)
            low = text.lower()
            in_stock = not any(w in low for w in ("out of stock", "not available", "unavailable"))
            rx = any(w in low for w in ("prescription", "rx required", "doctor"))
            want.add((r["fetch_id"], href, in_stock, rx, _brand(text), None))
    got = {tuple(x) for x in PG.card_attributes(spark, data_dir).select(
        "fetch_id", "href", "in_stock", "prescription_required", "brand", "rating").collect()}
    assert got == want


def _joined(el):
    return "".join(t.strip() for t in texts(el))


def _card_name(a):
    cands = [_joined(a), a["attrs"].get("title"), a["attrs"].get("alt")]
    heading = next((e for e in elements(a) if e["tag"] in ("h1", "h2", "h3", "h4", "h5", "h6")), None)
    cands.append(_joined(heading) if heading else None)
    named = next((e for e in elements(a) if "name" in e["attrs"].get("class", "")
                  or "title" in e["attrs"].get("class", "")), None)
    cands.append(_joined(named) if named else None)
    for c in cands:
        if c is not None and len(c.strip()) > 2:
            return c.strip()
    return None


def test_card_name_matches_brute_force(spark, data_dir, pages):
    want = {(r["fetch_id"], href, _card_name(a))
            for r in pages if "/cat/" in r["url"]
            for href, a in _first_cards(tree(r["html"])).items()}
    got = {tuple(x) for x in PG.card_name(spark, data_dir).select("fetch_id", "href", "name").collect()}
    assert got == want


def test_stock_and_prescription_flags_match_brute_force(spark, data_dir, pages):
    stock, rx = set(), set()
    for r in pages:
        if "/p/" not in r["url"]:
            continue
        low = "".join(texts(tree(r["html"]))).lower()
        stock.add((r["fetch_id"], r["url"], not any(w in low for w in (
            "out of stock", "not available", "unavailable", "sold out", "stock finished"))))
        rx.add((r["fetch_id"], r["url"], any(w in low for w in (
            "prescription required", "prescription needed", "rx required", "doctor's prescription",
            "prescribed medicine"))))
    assert {tuple(x) for x in PG.stock_flag(spark, data_dir).select("fetch_id", "url", "in_stock").collect()} == stock
    assert {tuple(x) for x in PG.prescription_flag(spark, data_dir).select(
        "fetch_id", "url", "prescription_required").collect()} == rx


def _chain_next(root):
    for el in elements(root):
        if "next-page" in classes(el) or "next" in el["attrs"].get("class", ""):
            return True
        href = el["attrs"].get("href")
        if el["tag"] == "a" and href is not None and "page=" in href:
            text = "".join(texts(el))
            if "Next" in text or ">" in text:
                return True
    return False


def test_pagination_chain_matches_brute_force(spark, data_dir):
    rows = pq.read_table(os.path.join(data_dir, "shop_pages.parquet"),
                         columns=["fetch_id", "url", "html", "status", "fetched_at"]).to_pylist()
    latest = {}
    for r in rows:
        m = re.fullmatch(r"(.*)\?page=([0-9]+)", r["url"])
        if r["status"] >= 400 or not m or "/cat/" not in m.group(1) or int(m.group(2)) < 1:
            continue
        key = (m.group(1), int(m.group(2)))
        if key not in latest or (r["fetched_at"], r["fetch_id"]) > (latest[key]["fetched_at"], latest[key]["fetch_id"]):
            latest[key] = r
    want = set()
    for base in {b for b, _ in latest}:
        n = 1
        while (base, n) in latest:
            page = latest[(base, n)]
            root = tree(page["html"])
            links = sum(1 for e in elements(root) if e["tag"] == "a" and "/p/" in e["attrs"].get("href", "-"))
            if links == 0:
                break
            want.add((base, n, page["fetch_id"], links))
            if not _chain_next(root):
                break
            n += 1
    got = {tuple(x) for x in PG.pagination_chain(spark, data_dir).select(
        "base_url", "page_no", "fetch_id", "n_links").collect()}
    assert got == want


PAGE_PRICE = re.compile(r"Rs\.\s*([0-9,]*[0-9][0-9,]*)")
IMAGE_ATTRS = ("src", "data-src", "data-lazy-src", "data-original")


def _image_source(img):
    for k in IMAGE_ATTRS:
        v = img["attrs"].get(k)
        if v and not v.startswith("data:"):
            return v
    return None


def _detail_pricing(root):
    values = set()
    for t in texts(root, ("text", "script", "style", "comment")):
        values.update(float(int(v.replace(",", ""))) for v in PAGE_PRICE.findall(t))
    if not values:
        cur = orig = disc = None
    else:
        cur = min(values)
        orig = max(values) if len(values) > 1 else None
        disc = round((orig - cur) / orig * 100, 2) if orig is not None and orig > cur else None
    for cls in ("current-price", "sale-price", "discounted-price", "price-current"):
        marked = next((e for e in elements(root) if cls in classes(e)), None)
        if marked is not None:
            m = PAGE_PRICE.search("".join(texts(marked)))
            if m:
                cur = float(int(m.group(1).replace(",", "")))
            break
    return cur, orig, disc


def test_detail_pricing_matches_brute_force(spark, data_dir, pages):
    want = {(r["fetch_id"], r["url"]) + _detail_pricing(tree(r["html"])) + ("PKR",)
            for r in pages if "/p/" in r["url"]}
    got = {tuple(x) for x in PG.detail_pricing(spark, data_dir).select(
        "fetch_id", "url", "price_current", "price_original", "discount_percentage", "currency").collect()}
    assert got == want


def test_card_image_matches_brute_force(spark, data_dir, pages):
    want = set()
    for r in pages:
        if "/cat/" not in r["url"]:
            continue
        for href, a in _first_cards(tree(r["html"])).items():
            img = next((e for e in elements(a) if e["tag"] == "img"), None)
            src = _image_source(img) if img is not None else None
            want.add((r["fetch_id"], href, urljoin(ROOT, src) if src is not None else None))
    got = {tuple(x) for x in PG.card_image(spark, data_dir).select("fetch_id", "href", "image_url").collect()}
    assert got == want


def test_page_metadata_matches_brute_force(spark, data_dir, pages):
    want = set()
    for r in pages:
        if not is_html(r):
            continue
        root = tree(r["html"])
        fields = {"description": None, "keywords": None, "title": None}
        for e in elements(root):
            if e["tag"] != "meta":
                continue
            key = e["attrs"]["name"] if "name" in e["attrs"] else e["attrs"].get("property")
            content = e["attrs"].get("content")
            if key is None or not content:
                continue
            for f in ("description", "keywords", "title"):
                if f in key.lower():
                    fields[f] = content
                    break
        title = next((e for e in elements(root) if e["tag"] == "title"), None)
        want.add((r["fetch_id"], fields["description"], fields["keywords"], fields["title"],
                  "".join(texts(title)) if title is not None else None))
    got = {tuple(x) for x in PG.page_metadata(spark, data_dir).select(
        "fetch_id", "meta_description", "meta_keywords", "meta_title", "page_title").collect()}
    assert got == want


def test_detail_images_match_brute_force(spark, data_dir, pages):
    want = set()
    for r in pages:
        if "/p/" not in r["url"]:
            continue
        seen = []
        for e in elements(tree(r["html"])):
            src = _image_source(e) if e["tag"] == "img" else None
            if src and ("product" in src.lower() or "medicine" in src.lower()):
                url = urljoin(ROOT, src)
                if url not in seen:
                    seen.append(url)
        want.update((r["fetch_id"], i, u) for i, u in enumerate(seen))
    got = {tuple(x) for x in PG.detail_images(spark, data_dir).select("fetch_id", "ord", "image_url").collect()}
    assert got == want


def _rating(root):
    els = list(elements(root))
    rules = (lambda e: "rating" in classes(e), lambda e: "stars" in classes(e),
             lambda e: "rating" in e["attrs"].get("class", ""), lambda e: "star" in e["attrs"].get("class", ""))
    for rule in rules:
        hit = next((e for e in els if rule(e)), None)
        if hit is not None:
            m = re.search(r"\d+(?:\.\d+)?", "".join(texts(hit)))
            return float(m.group(0)) if m else None
    return None


def _review_count(text):
    for p in (r"(\d+)\s*reviews?", r"(\d+)\s*ratings?", r"reviewed by\s+(\d+)"):
        m = re.search(p, text, re.I)
        if m:
            return int(m.group(1))
    return 0


def test_detail_reviews_match_brute_force(spark, data_dir, pages):
    want = set()
    for r in pages:
        if "/p/" in r["url"]:
            root = tree(r["html"])
            want.add((r["fetch_id"], r["url"], _rating(root), _review_count("".join(texts(root)))))
    got = {tuple(x) for x in PG.detail_reviews(spark, data_dir).select(
        "fetch_id", "url", "rating", "review_count").collect()}
    assert got == want


def _basic_cards(root):
    """(url, name, current, original) of the first named product link per URL."""
    found = {}
    for a in elements(root):
        if a["tag"] != "a" or "/p/" not in a["attrs"].get("href", ""):
            continue
        heading = next((e for e in elements(a) if re.fullmatch("h[1-6]", e["tag"])), None)
        name = _joined(heading or a)
        url = urljoin(ROOT, a["attrs"]["href"])
        if len(name) < 2 or url in found:
            continue
        prices = []
        for _, area in zip(range(3), ancestors(a)):
            hits = [PRICE.search(t) for t in texts(area, ("text", "comment", "script", "style"))]
            prices = sorted(float(m[1].replace(",", "")) for m in hits if m and m[1].replace(",", ""))
            if prices:
                break
        found[url] = (url, name, prices[0] if prices else None, prices[-1] if len(prices) > 1 else None)
    return found.values()


def test_listing_basic_matches_brute_force(spark, data_dir, pages):
    want = {(r["fetch_id"], *card) for r in pages if "/cat/" in r["url"] for card in _basic_cards(tree(r["html"]))}
    got = [tuple(r) for r in PG.listing_basic(spark, data_dir).select("fetch_id", "product_url", "name", "price_current", "price_original").collect()]
    assert len(got) == len(want) and set(got) == want


def test_next_crawl_urls_match_brute_force(spark, data_dir):
    fetches = {}
    for table in ("shop_pages", "category_pages"):
        for r in pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist():
            fetches[r["fetch_id"]] = r
    done = {r["url"] for r in fetches.values() if r["status"] < 400}
    links = set()
    for r in fetches.values():
        if r["status"] < 400 and is_html(r):
            for a in elements(tree(r["html"])):
                if a["tag"] == "a" and "href" in a["attrs"]:
                    url = urljoin(ROOT, a["attrs"]["href"]).split("#")[0]
                    if url.startswith(ROOT + "/") and re.search("/p/|/cat/|/atozmedicine/", url) and url not in done:
                        links.add((url, r["url"]))
    want = set()
    for url in {u for u, _ in links}:
        failed = sorted((r["fetched_at"], r["fetch_id"], r["status"]) for r in fetches.values() if r["url"] == url)
        want.add((url, sum(u == url for u, _ in links), len(failed), failed[-1][2] if failed else None))
    assert {tuple(r) for r in PG.next_crawl_urls(spark, data_dir).collect()} == want
