"""Operators for training text against brute-force versions and exact round trips. All texts are made up."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pillbox.llm import bpe, graph, language, packing, passages, scoring, simhash, spots, topk, toxicity, urls

ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "Ünïcode 漢字 🙂 text <|endoftext|> b"), (6, "same text " * 40), (7, "same text " * 40), (8, "word " * 20_000)]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(1)
    shared = ["".join(rng.choice("abcd ") for _ in range(n)) for n in (49, 50, 51, 120)]
    rows = [(i, "".join(rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choice("abcdefgh") for _ in range(30)) for _ in range(6))) for i in range(40)]
    rows += [(i + 100, t) for i, t in ODD[:7]]
    first = {}
    for key, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            first.setdefault(raw[i : i + 50], key)
    want = {}
    for key, text in rows:
        raw = (text or "").encode()
        gone = set()
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < key:
                gone.update(range(i, i + 50))
        want[key] = bytes(c for i, c in enumerate(raw) if i not in gone)
    got = {r.doc_id: bytes(r.kept) for r in passages.remove_repeats(documents(rows)).collect()}
    assert got == want
    assert any(len(want[k]) < len((t or "").encode()) for k, t in rows)


def test_longest_earlier_matches_equal_brute_force():
    rng = np.random.default_rng(4)
    for letters, n in ((1, 400), (2, 1000), (3, 3000)):
        # Long stretches are copied, so that matches of full length occur with smaller and with larger keys.
        data = rng.integers(97, 97 + letters, n + passages.LENGTH).astype(np.uint8)
        for a, b in rng.integers(0, n - 100, (n // 30, 2)):
            data[a : a + 100] = data[b : b + 100].copy()
        keys = rng.integers(0, 9, n)
        text = data.tobytes()
        first = {}
        for i, k in enumerate(keys.tolist()):
            string = text[i : i + passages.LENGTH]
            first[string] = min(k, first.get(string, k))
        expected = [first[text[i : i + passages.LENGTH]] < k for i, k in enumerate(keys.tolist())]
        assert passages.earlier(data, np.arange(n), keys << passages.TAG).tolist() == expected
        assert any(expected)
    assert not len(passages.earlier(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)))


def test_byte_bpe_equals_the_library(documents):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rows = ODD + [(20, "a   b"), (21, "a \n b "), (22, "it's  we'll\n\n"), (23, "aaaaaaaaaaaaaaaa ababababab")]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(rows), path), path).collect()}
    for key, text in rows:
        assert got[key].ids == library.encode(text or "", add_special_tokens=False).ids
        assert got[key].decoded == (text or "")


def test_packing_places_every_id_once(documents):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in ODD}
    pieces = packing.pack(documents(ODD), path).collect()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.doc_id][p.start : p.start + p.length]
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {k: sum(p.length for p in pieces if p.doc_id == k) for k in ids} == {k: len(v) for k, v in ids.items()}
    for places in sequences.values():
        assert sum(n for _, n in places) in {1 << i for i in range(12)}
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:]))


def test_simhash_links_match_brute_force(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in list(values) for _ in range(4)} | {0, 7, 15, 2**64 - 1}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    got = {(r.a, r.b) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_near_duplicate_groups(documents):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(ODD)).collect()}
    assert groups[7] == 6 and groups[1] == groups[2] == groups[3] == 1 and groups[4] == 4


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(50, 40), (40, 50), (7, 7), (None, 3)] + [(100, i) for i in range(101, 160)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 21), 1), 40: 40, 50: 40, **dict.fromkeys(range(100, 160), 100)}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_url_decisions_reach_aliases(spark):
    pages = [
        (1, "https://a.org/x#q", '<link rel="canonical" href="/y/">'), (2, "http://a.org/y?utm_source=1", '<META http-equiv="refresh" content="0; URL=https://b.net/es/1">'),
        (3, "http://b.net/es/1", None), (4, None, None), (5, "HTTP://WWW.Example.com/en/1?x", ""), (6, "http://example.com/en/", ""),
    ]
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: (None, "block"), 2: (None, "block"), 3: ("net/es/", "block"), 4: (None, "allow"), 5: ("www.example.com/en/", "allow"), 6: ("example.com/en/", "block")}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(200)] + [(300 + i, [1.0] * 8) for i in range(10)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sound = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i < 400}
    want = {(q, n + 1, i, -s) for q in sound if q % 50 == 0 for n, (s, i) in enumerate(sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q)[:5])}
    assert {tuple(r) for r in topk.search(vectors, vectors.where("vec_id % 50 = 0")).collect()} == want


def test_language_and_toxicity_learn(spark):
    rng = random.Random(4)
    words = {"xx": ["alpha", "bravo", "carol", "delta"], "yy": ["žluť", "kůň", "příliš", "ďábel"]}
    rows = [(i, lang := ("xx", "yy")[i % 2], " ".join(rng.choices(words[lang], k=30)) + (" grumblefoot" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, toxic int")
    model = language.fit(table.where("doc_id < 150"))
    found = language.identify(table.union(spark.createDataFrame([(900, None, "123 !", 0), (901, None, None, 0)], table.schema)), model).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found)
    index = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 150").select("doc_id", "toxic"))
    assert all(r.predicted == r.toxic for r in toxicity.score(table, index).collect())
    assert language.identify(table, language.fit(table.limit(0))).where("lang_pred != 'und'").count() == 0


def test_spots_tell_edits_from_other_texts(spark):
    text = " ".join(f"the word{i} thing{i % 7} of matter{i}" for i in range(60))
    rows = [(1, text, text[:-200] + "entirely new ending", "the cat sat on a mat and was happy"), (2, None, "", None)]
    a, b = sorted(spots.compare(spark.createDataFrame(rows, "id long, text string, edited string, other string"), "text", {"edited": "edited", "other": "other"}).collect())
    assert a.near_edited > 0.7 and a.near_other == 0 and b.near_edited == b.near_other == 1 and b.fingerprint == b.edited_fingerprint


def test_likelihoods_count_and_sum(documents):
    rows = ODD + [(i, "the cat sat on the mat " * (i % 5 + 1)) for i in range(10, 60)]
    counts = scoring.count_words(documents(rows[:50])).persist()
    c = {r.word: r.c for r in counts.collect()}
    assert c[""] == 50 and c["the"] == sum((t or "").lower().split().count("the") for _, t in rows[:50])
    got = {r.doc_id: r for r in scoring.score(documents(rows), scoring.fit(documents(rows[:50]), counts), counts).collect()}
    total, distinct = sum(c.values()), len(c)
    for key, text in rows:
        words = [w.decode() for w in (text or "").encode().lower().split()] + [""]
        assert (got[key].n_tokens, got[key].n_known) == (len(words), sum(w in c for w in words))
        assert abs(got[key].base_score - sum(np.log10((c.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)) < 1e-6 * len(words)
        assert got[key].score < 0


def test_words_are_grouped_by_all_documents(documents):
    # Made-up texts on two subjects; each of their many rare words stands in three texts.
    rows = [(i, f"{'the cat sat here' if i % 2 else 'der hund lag dort'} {'ab'[i % 2]}{i // 6}") for i in range(12_000)]
    counts = scoring.count_words(documents(rows)).persist()
    model = scoring.fit(documents(rows), counts)
    group = dict(zip(model.frequent.to_pylist(), (model.classes - 1) // (scoring.BINS + 1)))
    of_a, of_b = ({g for w, g in group.items() if w[:1] == x and w[1:].isdigit()} for x in "ab")
    assert len(group) > 4_000 and of_a and of_b and not of_a & of_b


def test_held_out_rule(documents):
    got = documents([(i, "") for i in range(50)]).withColumn("h", language.held_out("doc_id", 3, 1)).collect()
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)


def test_repeated_passages_keep_odd_rows(spark):
    text = "a passage of more than fifty bytes that two documents have in common"
    rows = [(None, text, 1), (None, None, 2), (3, text, 3), (3, text, 4), (9, "x" + text, 5), (10, None, 6)]
    table = spark.createDataFrame(rows, "doc_id int, text string, packed int")
    got = {r.packed: r for r in passages.remove_repeats(table, as_text=True).collect()}
    assert {k: (r.kept, r.n_removed, r.n_spans) for k, r in got.items()} == {
        1: (text, 0, 0), 2: ("", 0, 0), 3: (text, 0, 0), 4: (text, 0, 0), 5: ("x", len(text), 1), 6: ("", 0, 0)}
    assert got[6].text is None and got[5].text == "x" + text
    assert passages.remove_repeats(table.limit(0)).count() == 0


def test_repeats_are_found_beyond_16_mib(documents):
    rng = np.random.default_rng(6)
    long = rng.integers(97, 123, (1 << 24) + 5000, np.uint8).tobytes().decode()
    tail = long[-3000:-2000]
    rows = [(1, tail[:400]), (2, long), (3, "0" + tail[300:] + "1")]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in passages.remove_repeats(documents(rows)).drop("text", "kept").collect()}
    assert got == {1: (0, 0), 2: (400, 1), 3: (700, 1)}


def test_a_line_in_very_many_texts_does_not_fill_one_task(documents):
    rng = np.random.default_rng(7)
    line = "\nall rights reserved by the publishers\n"
    sides = [rng.integers(97, 123, 120, np.uint8).tobytes().decode() for _ in range(20_000)]
    rows = [(i, s[:60] + line + s[60:]) for i, s in enumerate(sides)]
    rows += [(30_000 + i, "0" + sides[i][20:60] + line + sides[i][60:80] + "1") for i in range(0, 20_000, 1000)]
    table = documents(rows)
    crowded = passages.crowded_anchors(table)
    assert len(crowded)
    data = np.frombuffer("".join(t for _, t in rows).encode(), np.uint8)
    starts = np.cumsum([0, *(len(t) for _, t in rows)])
    found = passages.contexts(data, starts)
    most = [np.unique(hashes, return_counts=True)[1].max() for hashes in (found[0], passages.parted(data, found, crowded)[0])]
    assert most[0] > 1.2 * passages.CROWDED > most[1]
    got = {r.doc_id: r.n_removed for r in passages.remove_repeats(table).where("n_removed > 0").collect()}
    assert got == {30_000 + i: 60 + len(line) for i in range(0, 20_000, 1000)}
