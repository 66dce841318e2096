"""Removal of passages that an earlier document has too.

A byte goes if it lies in a string of ``LENGTH`` bytes that also begins in a
document of smaller key. The array of longest previous factors shows this: in
the order of suffixes, the longest match with a smaller key is that with the
nearest such suffix before or after.

The order is built piece by piece. In every string of ``LENGTH`` bytes the
``GRAM``-byte string of least hash is its anchor, so equal strings have equal
anchors. Strings that follow each other mostly share one, and travel as one
compressed context to the task that sorts the strings of that anchor. A context
that an earlier document of the same batch has too needn't travel. Anchors with very
many different contexts would overfill a task; their strings travel one by one,
each to the task that its own bytes name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.batches import ends_of, gathered, text_slices
from pillbox.llm.order import numbered

LENGTH, GRAM = 50, 16
REACH = LENGTH - GRAM + 1
# Strings whose suffix order is found at once.
SORTED = 200_000
# Bytes of text whose strings are hashed at once. An anchor's place has 24 bits, so this is 1 << 24 at most.
HASHED = 1 << 20
# Bytes of contexts a task holds before it sends them.
HELD = 40 << 20
# An anchor with about so many different contexts is crowded; one context in COUNTED is counted.
CROWDED, COUNTED = 12_800, 64
# Stands for the anchor's place in strings that travel by themselves.
WHOLE = 255
# Bits below a document's key that tell apart different texts under it.
TAG = 20
ENTRY = np.dtype([("key", "<i8"), ("start", "<i4"), ("anchor", "u1"), ("strings", "u1")])


def words_at(data: np.ndarray, at: np.ndarray, count: int, size: int) -> list[np.ndarray]:
    """``size`` bytes from each place as big-endian numbers, so that their order is that of the bytes."""
    out = []
    for w in range(count):
        word = np.zeros(len(at), np.uint64)
        for b in range(8 * w, min(8 * w + 8, size)):
            word |= data[at + b].astype(np.uint64) << np.uint64(56 - 8 * (b - 8 * w))
        out.append(word)
    return out


def mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two numbers each."""
    h = x * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h = (h + y) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h * np.uint64(0x94D049BB133111EB)


def pieces(keys: np.ndarray, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Keys, places in their texts, and bytes of pieces that hold HASHED bytes together at most. Pieces of
    a longer text overlap, so that each of its strings is whole in exactly one."""
    if sum(map(len, texts)) <= HASHED:
        yield keys, np.zeros(len(texts), np.int64), texts
        return
    for i, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, HASHED - LENGTH + 1):
            yield keys[i : i + 1], np.array([at]), [text[at : at + HASHED]]


def contexts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor, over texts ``data[starts[i]:starts[i + 1]]``: the anchor's hash and
    place, the first string's place, and the number of strings. None crosses from text to text."""
    grams = len(data) - GRAM + 1
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    every = np.empty(len(data) - 7, np.uint64)
    for b in range(8):
        every[b::8] = np.frombuffer(data, ">u8", len(every[b::8]), b)
    hashes = mixed(every[:grams], every[GRAM - 8 :])
    least = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(grams, dtype=np.uint64)
    size = 1
    while size * 2 <= REACH:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    least = np.minimum(least[: len(least) - (REACH - size)], least[REACH - size :])
    inside = np.zeros(len(least) + 1, np.int64)
    long = np.diff(starts) >= LENGTH
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - LENGTH + 1, -1)
    place = np.flatnonzero(np.cumsum(inside)[:-1])
    anchor = (least[place] & np.uint64(0xFFFFFF)).astype(np.int64)
    cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)))
    return hashes[anchor[cut]], anchor[cut], place[cut], np.diff(np.append(cut, len(place)))


def content(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece, from prefix sums of a polynomial modulo 2**64."""
    base = np.uint64(0xD6E8FEB86659FD93)
    powers = np.full(len(data) + 1, base)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    span = sums[starts + lengths] - sums[starts]
    # Each sum is brought to the power of the last place, which makes it independent of where the piece lies.
    return mixed(span * powers[len(data) - starts], lengths.astype(np.uint64))


def spelled(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the string of LENGTH bytes at each place."""
    out = np.zeros(len(places), np.uint64)
    for word in words_at(data, places, -(-LENGTH // 8), LENGTH):
        out = mixed(out, word)
    return out


def parted(data: np.ndarray, found: tuple[np.ndarray, ...], crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """``found`` (from ``contexts``) with those of ``crowded`` anchors cut into single strings, which have
    their own hash instead of the anchor's."""
    hashes, anchors, places, strings = found
    single = np.isin(hashes, crowded)
    if not single.any():
        return found
    n = np.where(single, strings, 1)
    row = np.repeat(np.arange(len(n)), n)
    places = places[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    hashes, single = hashes[row], single[row]
    hashes[single] = spelled(data, places[single])
    return hashes, np.where(single, places + WHOLE, anchors[row]), places, np.where(single, 1, strings[row])


def crowded_anchors(documents: DataFrame) -> np.ndarray:
    """Hashes of the anchors in ``text`` that have CROWDED different contexts or more, about. Contexts are
    counted if their own hash says so, which decides alike for equal ones."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, size=HASHED):
                for _, _, part in pieces(np.zeros(len(texts), np.int64), texts):
                    data = np.frombuffer(b"".join(part), np.uint8)
                    hashes, _, places, strings = contexts(data, ends_of([len(t) for t in part]))
                    if len(hashes):
                        own = content(data, places, strings + LENGTH - 1)
                        at = np.flatnonzero(own % np.uint64(COUNTED) == 0)
                        yield pa.RecordBatch.from_arrays([pa.array(x[at].view(np.int64)) for x in (hashes, own)], ["anchor", "context"])

    counted = documents.select("text").mapInArrow(work, "anchor long, context long").distinct().groupBy("anchor").count()
    return counted.where(F.col("count") >= CROWDED // COUNTED).select("anchor").toArrow()["anchor"].to_numpy().astype(np.int64).view(np.uint64)


def repeats_within(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True where the same hash occurs with a smaller key."""
    order = np.lexsort((keys, hashes))
    h, k = hashes[order], keys[order]
    first = np.maximum.accumulate(np.where(np.append(True, h[1:] != h[:-1]), np.arange(len(h)), 0)) if len(h) else order
    out = np.zeros(len(h), bool)
    out[order] = k >> TAG > k[first] >> TAG
    return out


def smaller_before(ranks: np.ndarray, common: np.ndarray, reach: int) -> np.ndarray:
    """For each suffix in order, what it shares with the nearest one before it of smaller rank (0: none).

    ``common`` is what each suffix shares with the one before it. The search goes back in steps of halving
    length over the least rank and the least shared length of each stretch, ``reach`` suffixes at most."""
    least, shared, n = [ranks], [common], len(ranks)
    while 2 ** len(least) <= reach:
        half = 2 ** (len(least) - 1)
        for table in (least, shared):
            wider = table[-1].copy()
            wider[half:] = np.minimum(table[-1][half:], table[-1][: n - half])
            table.append(wider)
    at, found = np.arange(n) - 1, common.copy()
    for level in range(len(least) - 1, -1, -1):
        further = np.flatnonzero((at >= 2**level - 1) & (least[level][at] >= ranks))
        found[further] = np.minimum(found[further], shared[level][at[further]])
        at[further] -= 2**level
    found[(at < 0) | (ranks[at] >= ranks)] = 0
    return found


def earlier(data: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for each string of LENGTH bytes at ``places`` that a smaller key has too.

    The longest earlier match of a suffix is with one of two: the nearest of smaller key before it in suffix
    order, and the nearest after it. Shared lengths are counted in words of eight bytes, LENGTH being the last.
    Suffixes that share less with both neighbours have no earlier match of that length, and are left out."""
    words = words_at(data, places, -(-LENGTH // 8), LENGTH)
    order = np.lexsort(words[::-1])
    equal, common = np.ones(max(len(order) - 1, 0), bool), np.zeros(len(order), np.uint8)
    for word in words:
        equal &= word[order][1:] == word[order][:-1]
        common[1:] += equal
    whole = common == len(words)
    near = np.flatnonzero(whole | np.append(whole[1:], False)[: len(whole)])
    out = np.zeros(len(order), bool)
    if len(near):
        ranks, common = keys[order[near]] >> TAG, common[near]
        reach = int(np.diff(np.flatnonzero(np.append(common < len(words), True))).max())
        after = np.append(common[1:], 0).astype(np.uint8)
        factors = np.maximum(smaller_before(ranks, common, reach), smaller_before(ranks[::-1], after[::-1], reach)[::-1])
        out[order[near]] = factors == len(words)
    return out


def united(keys: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans by key and place; those of one key that overlap or touch are made one."""
    if not len(keys):
        return keys, begin, end
    order = np.lexsort((begin, keys))
    keys, begin, end = keys[order], begin[order].astype(np.int64), end[order].astype(np.int64)
    shift = np.cumsum(np.append(0, keys[1:] != keys[:-1])) << 34  # keeps documents apart
    reach = np.maximum.accumulate(end + shift)
    at = np.flatnonzero(np.append(True, begin[1:] + shift[1:] > reach[:-1]))
    return keys[at], begin[at], reach[np.append(at[1:], len(keys)) - 1] - shift[at]


def buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a document meets its spans."""
    return (mixed(keys.astype(np.uint64), np.zeros(len(keys), np.uint64)) >> np.uint64(33)).astype(np.int64) % buckets


def packed_spans(found: list[tuple], buckets: int) -> Iterator[tuple[int, bytes]]:
    """One compressed piece of united spans per bucket of documents."""
    if not found:
        return
    keys, begin, end = united(*(np.concatenate(c) for c in zip(*found)))
    to = buckets_of(keys, buckets)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(buckets + 1))
    packer = zstandard.ZstdCompressor(level=3)
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        at = order[cuts[bucket] : cuts[bucket + 1]]
        columns = np.diff(keys[at], prepend=0), begin[at].astype(np.int32), (end[at] - begin[at]).astype(np.int32)
        yield bucket, packer.compress(b"".join(c.tobytes() for c in columns))


def opened_spans(packed: list[bytes]) -> dict[int, list[tuple[int, int]]]:
    """Maximal spans of each key, in order, from all pieces of a bucket."""
    found = []
    for blob in packed:
        raw = zstandard.decompress(blob)
        n = len(raw) // 16
        begin = np.frombuffer(raw, np.int32, n, 8 * n).astype(np.int64)
        found.append((np.cumsum(np.frombuffer(raw, np.int64, n)), begin, begin + np.frombuffer(raw, np.int32, n, 12 * n)))
    if not found:
        return {}
    out: dict[int, list[tuple[int, int]]] = {}
    for key, begin, end in zip(*(c.tolist() for c in united(*(np.concatenate(c) for c in zip(*found))))):
        out.setdefault(key, []).append((begin, end))
    return out


def with_row_key(documents: DataFrame, key: str) -> DataFrame:
    """Adds ``_key``: ``key`` above TAG bits of the text's hash, so that each of several texts under one key gets its own
    spans. Keys too large for that are replaced by their rank."""
    whole = F.col(key).cast("long")
    low, high = documents.agg(F.min(whole), F.max(whole)).first()
    if low is not None and (low < -(1 << 62 - TAG) or high >= 1 << 62 - TAG):
        ranks = numbered(documents.select(whole.alias("_old")).where("_old IS NOT NULL").distinct(), [F.col("_old")], "_rank")
        documents, whole = documents.join(ranks, whole == F.col("_old"), "left"), F.col("_rank")
    tag = F.xxhash64("text").bitwiseAND((1 << TAG) - 1)
    return documents.withColumn("_key", F.shiftleft(whole, TAG) + tag).drop("_old", "_rank")


def repeated_spans(documents: DataFrame, parts: int) -> DataFrame:
    """Passages that a smaller key has too: ``bucket`` of documents (of ``parts``) and ``packed``, a piece of
    their spans. A bucket has several pieces, whose spans may overlap. Crowded anchors are counted at once.
    ``documents`` have the ``_key`` of ``with_row_key`` and ``text``."""
    documents = documents.where("_key IS NOT NULL").select("_key", "text")
    crowded = crowded_anchors(documents)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=5)
        for batch in batches:
            meta, bytes_of, local, held = [[] for _ in range(parts)], [[] for _ in range(parts)], [], 0
            cut = (piece for rows, texts in text_slices(batch, size=HASHED) for piece in pieces(rows.column(0).to_numpy(), texts))
            for names_of, offsets, texts in cut:
                data, starts = np.frombuffer(b"".join(texts), np.uint8), ends_of([len(t) for t in texts])
                hashes, anchors, places, strings = parted(data, contexts(data, starts), crowded)
                if not len(hashes):
                    continue
                owner = np.searchsorted(starts, places, side="right") - 1
                keys = names_of[owner]
                known = repeats_within(content(data, places, strings + LENGTH - 1) ^ hashes, keys)
                begin = places - starts[owner] + offsets[owner]
                local.append(united(keys[known], begin[known], begin[known] + strings[known] + LENGTH - 1))
                entries = np.empty(len(keys), ENTRY)
                entries["key"], entries["start"], entries["anchor"], entries["strings"] = keys, begin, anchors - places, strings
                to = (hashes >> np.uint64(32)).astype(np.int64) % parts
                order = np.argsort(to, kind="stable")
                order = order[~known[order]]
                cuts = np.searchsorted(to[order], np.arange(parts + 1))
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    meta[part].append(entries[order[a:b]])
                    bytes_of[part].append(gathered(data, places, strings + LENGTH - 1, order[a:b]))
                    held += len(bytes_of[part][-1])
                if held > HELD:
                    yield pack(packer, meta, bytes_of, local)
                    held = 0
            yield pack(packer, meta, bytes_of, local)

    def pack(packer: zstandard.ZstdCompressor, meta: list[list], bytes_of: list[list], local: list[tuple]) -> pa.RecordBatch:
        """One compressed piece of contexts per part, and one of known spans per bucket; what was held is let go."""
        packed = []
        for part in range(parts):
            if any(map(len, meta[part])):
                own = np.concatenate(meta[part])
                # Columns of differences compress better than rows.
                columns = [np.diff(own["key"], prepend=0), np.diff(own["start"], prepend=np.int32(0)), own["anchor"], own["strings"]]
                packed.append((part, packer.compress(np.int64(len(own)).tobytes() + b"".join(c.tobytes() for c in [*columns, *bytes_of[part]]))))
            meta[part], bytes_of[part] = [], []
        spans = list(packed_spans(local, parts))
        local.clear()
        to, blobs = zip(*packed, *spans) if packed or spans else ((), ())
        done = [False] * len(packed) + [True] * len(spans)
        return pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(done, pa.bool_()), pa.array(blobs, pa.binary())], ["part", "done", "packed"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task may get several parts; it opens one at a time."""
        now, waiting = None, []
        for batch in batches:
            done = batch.filter(batch.column("done"))
            yield pa.RecordBatch.from_arrays([done.column("part"), done.column("packed")], names)
            contexts_only = batch.filter(pc.invert(batch.column("done")))
            for part, packed in zip(contexts_only.column("part").to_pylist(), contexts_only.column("packed")):
                if part != now:
                    yield from search(waiting)
                    now, waiting = part, []
                waiting.append(packed.as_py())
        yield from search(waiting)

    def search(packed: list[bytes]) -> Iterator[pa.RecordBatch]:
        metas, data = [], []
        for blob in packed:
            raw = zstandard.decompress(blob)
            n = int(np.frombuffer(raw, np.int64, 1)[0])
            own, at = np.empty(n, ENTRY), 8
            for name in ENTRY.names:
                column = np.frombuffer(raw, ENTRY[name], n, at)
                own[name] = np.cumsum(column, dtype=column.dtype) if name in ("key", "start") else column
                at += column.nbytes
            metas.append(own)
            data.append(np.frombuffer(raw, np.uint8, offset=at))
        if not metas:
            return
        own, data = np.concatenate(metas), np.concatenate(data)
        metas.clear()
        lengths = own["strings"].astype(np.int64) + LENGTH - 1
        starts = np.cumsum(lengths) - lengths
        single = own["anchor"] == WHOLE
        grams = mixed(*words_at(data, starts + np.where(single, 0, own["anchor"]), 2, GRAM))
        grams[single] = spelled(data, starts[single])
        # Only anchors that several documents have can show a repeat.
        order = np.lexsort((own["key"], grams))
        new = np.flatnonzero(np.append(True, grams[order][1:] != grams[order][:-1]))
        many = own["key"][order[new]] != own["key"][order[np.append(new[1:], len(order)) - 1]]
        order = order[np.repeat(many, np.diff(np.append(new, len(order))))]
        found = []
        at = 0
        while at < len(order):
            # Whole anchors, up to SORTED strings (or one anchor's).
            end = at + int(np.searchsorted(np.cumsum(own["strings"][order[at : at + SORTED]], dtype=np.int64), SORTED)) + 1
            while end < len(order) and grams[order[end]] == grams[order[end - 1]]:
                end += 1
            part, at = order[at:end], end
            keys, size = own["key"][part], lengths[part]
            near, begins = gathered(data, starts, lengths, part), np.cumsum(size) - size
            known = repeats_within(content(near, begins, size) ^ grams[part], keys)
            begin = own["start"][part].astype(np.int64)
            found.append((keys[known], begin[known], begin[known] + size[known]))
            # Of equal contexts those of the smallest key are left; alone with their anchor they match nothing.
            left = np.flatnonzero(~known)
            new = np.flatnonzero(np.append(True, grams[part[left]][1:] != grams[part[left]][:-1]))
            many = keys[left[new]] != keys[left[np.append(new[1:], len(left)) - 1]]
            left = left[np.repeat(many, np.diff(np.append(new, len(left))))]
            strings = size[left] - LENGTH + 1
            row = np.repeat(left, strings)
            step = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            hit = earlier(near, begins[row] + step, keys[row])
            same = row[1:] == row[:-1]
            edge = np.flatnonzero(hit & ~np.append(False, hit[:-1] & same)[: len(hit)])
            last = np.flatnonzero(hit & ~np.append(hit[1:] & same, False)[: len(hit)])
            found.append((keys[row[edge]], begin[row[edge]] + step[edge], begin[row[edge]] + step[last] + LENGTH))
        made = list(packed_spans(found, parts))
        yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in made], pa.int32()), pa.array([p for _, p in made], pa.binary())], names)

    names = ["bucket", "packed"]
    sent = documents.mapInArrow(send, "part int, done boolean, packed binary")
    return sent.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(match, "bucket int, packed binary")


def remove_repeats(documents: DataFrame, key: str = "doc_id", as_text: bool = False) -> DataFrame:
    """``documents`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the number
    of maximal removed runs; columns of these names are replaced.

    ``key`` is a whole number. Texts are judged as they came in, not by what is
    left of others; equal keys never count as earlier, and each of several texts under one key is cut by itself. Null texts are empty, and rows without a key stay
    whole. With ``as_text``, ``kept`` is a string, without characters that a cut broke.
    """
    kept = documents.drop("kept", "n_bytes", "n_removed", "n_spans")
    # A task opens a whole part at once, so there are more parts than other shuffles have.
    parts = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_names = list(kept.columns)
    # On their way columns go by number, so that their names clash with none of ours.
    plain = {c: f"_{i}" for i, c in enumerate(out_names) if c != "text"}
    kinds = dict(kept.dtypes)
    moved = with_row_key(kept.select(*(F.col(f"`{c}`").alias(n) for c, n in plain.items()), F.col("text").isNotNull().alias("_valid"), "text"), plain[key])
    beside = [*plain.values(), "_key", "_valid"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts are compressed on their way to their spans; those without a key go anywhere."""
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for rows, texts in text_slices(batch):
                keys = rows.column("_key")
                at = np.where(keys.is_valid().to_numpy(zero_copy_only=False), keys.fill_null(0).to_numpy(), np.arange(len(keys)))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in beside), pa.array([packer.compress(t) for t in texts], pa.binary()), pa.array(buckets_of(at, parts), pa.int32())],
                    [*beside, "packed", "bucket"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In each bucket all spans come first and then the documents."""
        now, pieces, spans = None, [], None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts, left, counts = [], [], []
                for bucket, valid, name, blob in zip(*(rows.column(c).to_pylist() for c in ("bucket", "_valid", "_key", "packed"))):
                    if bucket != now:
                        now, pieces, spans = bucket, [], None
                    if valid is None:
                        pieces.append(blob)
                        continue
                    if spans is None:
                        spans, pieces = opened_spans(pieces), []
                    text, out, end = zstandard.decompress(blob), [], 0
                    gone = spans.get(name, ())
                    for a, b in gone:
                        out.append(text[end:a])
                        end = b
                    out.append(text[end:])
                    texts.append(text if valid else None)
                    left.append(b"".join(out))
                    counts.append((len(text), len(text) - len(left[-1]), len(gone)))
                rows = rows.filter(rows.column("_valid").is_valid())
                whole = pa.array(texts, pa.binary()).cast(pa.string())
                made = pa.array([t.decode("utf-8", "ignore") for t in left], pa.string()) if as_text else pa.array(left, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(whole if c == "text" else rows.column(plain[c]) for c in out_names), made, *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3))],
                    [*out_names, "kept", "n_bytes", "n_removed", "n_spans"])

    carried = "".join(f"{n} {kinds[c]}, " for c, n in plain.items())
    packed = moved.mapInArrow(pack, carried + "_key long, _valid boolean, packed binary, bucket int")
    met = packed.unionByName(repeated_spans(moved, parts), allowMissingColumns=True).repartition(parts, "bucket").sortWithinPartitions("bucket", F.col("_valid").isNotNull())
    fields = ", ".join(f"`{c}` {kinds[c]}" for c in out_names)
    return met.mapInArrow(cut, f"{fields}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
