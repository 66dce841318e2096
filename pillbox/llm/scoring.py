"""Log-likelihood of documents under a gated recurrent language model.

The probability of a word is that of its class, which the network predicts from
the whole text before it, times that of the word within its class. Frequent
words are grouped by the company they keep, which parts languages and topics,
and then by frequency. All other words are spelled: each group has a model of
byte triples, and a rare word belongs to the group that spells it best. Shares
within a class come from counts over the whole training corpus; new words get
the chance of their spelling, in the measure in which rare words are new. The
model's size is bounded, and the counts of rare words are joined in.

Everything is learned from all documents. The network is trained in rounds: in
each, every task goes on from the shared weights with texts of its own, and the
results are averaged. Rounds grow, so the copies are alike before they part for long.

A unigram score serves for comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.batches import ends_of, text_slices
from pillbox.llm.gated import GatedNetwork
from pillbox.llm.language import held_out

# Words that the model holds itself, at most, and the count each has at least.
FREQUENT, COUNTED = 1 << 17, 3
# The most frequent words, by which texts are told apart.
COMMON = 256
# Texts that are compared with the common words at once.
ROWS = 4096
# Bytes of texts that the network scores at once: enough that a long one seldom runs on alone.
TOGETHER = 16 << 20
# A text's number in its task, modulo 64, decides its round: 1, 1, 2, 4, 8, 16 and 32 of 64 texts.
ROUNDS = 7
GROUPS, BINS = 8, 6
SYMBOLS = 64


def tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of all texts as numbers, the words they stand for, and where each text begins.
    A-Z count as a-z, ASCII white space parts words, and each text (null: empty) ends with the empty word."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "\0", " ")
    split = pc.ascii_split_whitespace(ended)
    flat = split.flatten()
    starts = ends_of(split.value_lengths().to_numpy(zero_copy_only=False))
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # white space in front makes an empty piece
    flat, starts = flat.filter(pa.array(real)), ends_of(real)[starts]
    found = flat.dictionary_encode()
    codes, words = found.indices.to_numpy().astype(np.int64), found.dictionary
    codes[starts[1:] - 1] = len(words)
    return codes, pa.concat_arrays([words.cast(pa.string()), pa.array([""])]), starts


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches in slices of bounded text."""
    return (part for batch in batches for part in text_slices(batch))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``c``, its count over all texts; the empty word stands for the end of a text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches):
            codes, words, _ = tokens(rows.column(0))
            n = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(n, pa.int64())], ["word", "c"])

    return documents.select("text").mapInArrow(work, "word string, c long").where("c > 0").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class LanguageModel:
    """``frequent``: words in order; ``counts``, ``classes``, ``shares``: their corpus count, class and log
    share within it; ``spelling``: log chances of byte triples, a row of groups each."""

    frequent: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    symbols: np.ndarray
    spelling: np.ndarray
    network: GatedNetwork

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place among the frequent words (-1: none), class, and log chance within the class of each word."""
        at = pc.index_in(words, value_set=self.frequent).fill_null(-1).to_numpy(zero_copy_only=False)
        classes, chances = self.classes[at].copy(), self.shares[at].copy()
        rare = np.flatnonzero(at < 0)
        if len(rare):
            spelled = self.spell(words.take(pa.array(rare)))
            group = spelled.argmax(1)
            classes[rare], chances[rare] = 1 + group * (BINS + 1) + BINS, spelled[np.arange(len(rare)), group]
        return at, classes, chances

    def spell(self, words: pa.Array) -> np.ndarray:
        """Log chance of the spelling of each word under each group."""
        found, starts = triples(words, self.symbols)
        return np.add.reduceat(self.spelling[found], starts[:-1], axis=0)


def triples(words: pa.Array, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte triples of all words as numbers, and where each word's begin. A word has two zeros before and one after it."""
    spelled = pc.binary_join_element_wise("\0\0", words, "\0", "")
    starts = np.frombuffer(spelled.buffers()[1], np.int32)[spelled.offset : spelled.offset + len(spelled) + 1].astype(np.int64)
    x = symbols[np.frombuffer(spelled.buffers()[2], np.uint8)[starts[0] : starts[-1]]].astype(np.int64)
    starts = starts - starts[0]
    keep = np.ones(len(x), bool)
    keep[starts[:-1]] = keep[starts[:-1] + 1] = False
    at = np.flatnonzero(keep)
    return (x[at - 2] * SYMBOLS + x[at - 1]) * SYMBOLS + x[at], starts - 2 * np.arange(len(starts))


def total(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of the arrays (of ``size`` numbers) that ``work`` makes of each task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = work(batches)
        at = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(values[at], pa.float64())], ["at", "value"])

    found = rows.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out


def groups_of(documents: DataFrame, words: pa.Array, c: np.ndarray) -> np.ndarray:
    """A group for each of ``words`` (counted ``c`` times, the empty word first) by the texts they occur in: the
    leading directions in which texts differ in their common words, k-means of those words along them, and for
    every word the group whose texts hold it most often for their size."""
    common = min(COMMON, len(words) - 1)
    weight = np.log1p(c[0] / c[1 : common + 1]).astype(np.float32)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word and text number of each token, and the common words of each text, scaled to length one."""
        for rows, _ in sliced(batches):
            for part in (rows.slice(i, ROWS) for i in range(0, len(rows), ROWS)):
                codes, seen, starts = tokens(part.column("text"))
                at = pc.index_in(seen, value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)[codes]
                text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                held = np.zeros((len(starts) - 1, common), np.float32)
                some = (at > 0) & (at <= common)
                held[text[some], at[some] - 1] = 1
                held *= weight
                yield at, text, held / (np.linalg.norm(held, axis=1, keepdims=True) + 1e-6)

    def together(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((held.T @ held for _, _, held in read(batches)), np.zeros((common, common))).ravel()

    texts = documents.select("text")
    shared = total(texts, together, common * common).reshape(common, common)
    directions = np.linalg.eigh(shared)[1][:, -GROUPS:]
    points = shared @ directions
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-12
    centres = points[:1]
    for _ in range(min(GROUPS, common) - 1):  # each next centre lies farthest from those before
        centres = np.vstack([centres, points[(points @ centres.T).max(1).argmin()]])
    for _ in range(20):
        nearest = (points @ centres.T).argmax(1)
        centres = np.stack([points[nearest == g].sum(0) for g in range(len(centres))])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    to_centres = directions @ centres.T

    def table(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        n = np.zeros(len(words) * GROUPS)
        for at, text, held in read(batches):
            place, times = np.unique((at * GROUPS + (held @ to_centres).argmax(1)[text])[at >= 0], return_counts=True)
            n[place] += times
        return n

    n = total(texts, table, len(words) * GROUPS).reshape(-1, GROUPS)
    return (n / (n.sum(0) + 1)).argmax(1)


def train(documents: DataFrame, model: LanguageModel) -> None:
    """Trains the model's network on all texts, in rounds."""
    network = model.network
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for rows, _ in sliced(batches):
            codes, words, starts = tokens(rows.column("text"))
            classes = shared.value.look_up(words)[1].astype(np.uint8)[codes].tobytes()
            texts = [classes[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            rounds = [(i % 64).bit_length() for i in range(row, row + len(texts))]
            row += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(rounds, pa.int32())], ["classes", "round"])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) for b in batches for _, texts in text_slices(b, "classes"))

    texts = documents.select("text").mapInArrow(classed, "classes binary, round int").persist(StorageLevel.DISK_ONLY)
    n = len(network.weights["prior"])
    frequency = 1 + total(texts, lambda batches: sum((np.bincount(x, minlength=n) for x in slices(batches)), np.zeros(n)), n)
    network.weights["prior"] = np.log(frequency / frequency.sum()).astype(np.float32)
    for number in range(ROUNDS):
        def part(batches: Iterator[pa.RecordBatch], network: GatedNetwork = network) -> np.ndarray:
            read = network.fit(slices(batches))
            return np.append(network.flat().astype(float), 1) * read

        summed = total(texts.where(F.col("round") == number), part, len(network.flat()) + 1)
        if summed[-1]:
            network.set_flat(summed[:-1] / summed[-1])
    texts.unpersist()


def fit(documents: DataFrame, counts: DataFrame, frequent: int = FREQUENT) -> LanguageModel:
    """A model of all of ``documents``, whose words ``counts`` (from ``count_words``) hold."""
    top = counts.where((F.col("word") != "") & (F.col("c") >= COUNTED)).orderBy(F.desc("c"), "word").limit(frequent).toArrow()
    words, c = pa.concat_arrays([pa.array([""], pa.string()), *top["word"].chunks]), top["c"].to_numpy()
    texts = counts.where("word = ''").agg(F.sum("c")).first()[0] or 0
    c = np.concatenate([[texts], c]).astype(np.int64)
    group = groups_of(documents, words, c) if len(words) > 1 else np.zeros(len(words), np.int64)
    letters = np.bincount(np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8), minlength=256)
    symbols = np.full(256, SYMBOLS - 1)
    symbols[0] = 0
    symbols[np.argsort(-letters, kind="stable")[: SYMBOLS - 2]] = np.arange(1, SYMBOLS - 1)
    spelling = []
    cut, begins = triples(words.slice(1), symbols) if len(words) > 1 else (np.zeros(0, np.int64), np.zeros(1, np.int64))
    owner = np.repeat(group[1:], np.diff(begins))
    for g in range(GROUPS):
        n = np.bincount(cut[owner == g], minlength=SYMBOLS**3).reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        pairs, single = n.sum(0), n.sum((0, 1)) + 0.1
        backed = (pairs + 2 * single / single.sum()) / (pairs.sum(1, keepdims=True) + 2)
        spelling.append(np.log((n + 2 * backed) / (n.sum(2, keepdims=True) + 2)))
    # The last symbol stands for all other bytes alike.
    spelling = np.stack(spelling)
    spelling[..., SYMBOLS - 1] -= np.log(256 - SYMBOLS + 2)
    # Bins of a group hold equal shares of its tokens.
    classes = np.zeros(len(words), np.int64)
    for g in range(GROUPS):
        own = np.flatnonzero((group == g) & (np.arange(len(words)) > 0))
        part = np.cumsum(c[own]) - c[own]
        classes[own] = 1 + g * (BINS + 1) + np.minimum(part * BINS // max(c[own].sum(), 1), BINS - 1)
    totals = np.bincount(classes, c, minlength=1 + GROUPS * (BINS + 1))
    shares = np.log(np.maximum(c, 1) / np.maximum(totals, 1)[classes])
    model = LanguageModel(words, c, classes, shares, symbols, spelling.reshape(GROUPS, -1).T.astype(np.float32, order="C"), GatedNetwork(len(totals)))
    train(documents, model)
    return model


def score(documents: DataFrame, model: LanguageModel, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """For every row ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text and its end under ``model``; ``base_score`` that of
    independent words by their ``counts``, with half a count added; ``n_known`` tokens have a count.
    Null texts are empty; rows with equal keys and texts are scored alike.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = documents.select(key, "text", F.xxhash64("text").alias("_text"))
    kind = dict(documents.dtypes)[key]

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count and number of single words of the rare words, by class."""
        for batch in batches:
            at, classes, _ = shared.value.look_up(batch.column("word"))
            c = np.where(at < 0, batch.column("c").to_numpy(), 0)
            n = len(shared.value.network.weights["prior"])
            columns = np.arange(n), np.bincount(classes, c, minlength=n).astype(np.int64), np.bincount(classes, c == 1, minlength=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["class", "tokens", "single"])

    grouped = counts.mapInArrow(group, "class long, tokens long, single long").groupBy("class").agg(F.sum("tokens"), F.sum("single")).collect()
    # Tokens of each rare class, and the share of new words among them: that of single ones (at least one more of each).
    tokens_of, new_of = np.ones(len(model.network.weights["prior"])), np.ones(len(model.network.weights["prior"]))
    for number, n, single in grouped:
        tokens_of[number], new_of[number] = max(n, 1), (single + 1) / (n + 2)
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()

    schema = f"`{key}` {kind}, _text long, word string, n int, share float, spelled double, n_tokens long, score double, _known long, _base double"
    columns = [part.split()[0].strip("`") for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words outside the table, once per text, and a row for each text as a whole. The ``word`` of that is white
        space and a number, which no text holds: it finds no count, and such rows are dealt evenly."""
        number = 0
        for batch in batches:
            for together, _ in text_slices(batch, size=TOGETHER):
                every, lengths, sums = [], [], []
                for rows, _ in text_slices(together):
                    codes, words, starts = tokens(rows.column("text"))
                    at, classes, chances = shared.value.look_up(words)
                    c = np.where(at >= 0, shared.value.counts[at], 0)
                    values = np.where(at >= 0, chances, 0.0), c > 0, np.where(at >= 0, np.log10(c + 0.5), 0.0)
                    sums.append([np.add.reduceat(v[codes], starts[:-1], dtype=float) for v in values])
                    every.append(classes.astype(np.uint8)[codes])
                    lengths.append(np.diff(starts))
                    rare = (at < 0)[codes]
                    text = np.repeat(np.arange(len(rows)), lengths[-1])[rare]
                    pairs, n = np.unique(text * len(words) + codes[rare], return_counts=True)
                    text, word = pairs // len(words), pairs % len(words)
                    share, spelled = (1 - new_of[classes]) / tokens_of[classes], new_of[classes] * np.exp(np.where(at < 0, chances, 0.0))
                    found = [rows.column(0).take(pa.array(text)), rows.column("_text").take(pa.array(text)), words.take(pa.array(word)), pa.array(n, pa.int32()),
                             pa.array(share[word], pa.float32()), pa.array(np.maximum(spelled[word], 1e-300), pa.float64())]
                    yield pa.RecordBatch.from_arrays([*found, *(pa.nulls(len(n), t) for t in (pa.int64(), pa.float64(), pa.int64(), pa.float64()))], columns)
                own, known, base = np.concatenate(sums, 1)
                lengths = np.concatenate(lengths)
                found = (shared.value.network.score(np.concatenate(every), ends_of(lengths)) + own) / np.log(10)
                names = pa.array([f" {i}" for i in range(number, number + len(lengths))], pa.string())
                number += len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [together.column(0), together.column("_text"), names, *(pa.nulls(len(lengths), t) for t in (pa.int32(), pa.float32(), pa.float64())),
                     pa.array(lengths, pa.int64()), pa.array(found), pa.array(known.astype(np.int64)), pa.array(base)], columns)

    parts = kept.mapInArrow(read, schema).join(counts, "word", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    # Rows with equal keys and texts come together here: their rare words have been added up, and each gets its row back.
    summed = parts.groupBy(key, "_text").agg(
        F.count("n_tokens").alias("rows"), *(F.max(x).alias(x) for x in ("n_tokens", "score", "_known", "_base")),
        *(F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in (
            ("known", F.when(F.col("c") > 0, F.col("n"))), ("base", F.col("n") * F.log10(F.col("c") + 0.5)),
            ("rare", F.col("n") * F.log10(F.col("c") * F.col("share") + F.col("spelled"))))))
    return summed.withColumn("_row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))).select(
        key, "n_tokens", (F.col("_known") + F.expr("known div rows")).cast("long").alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + F.col("base") / F.col("rows") - F.col("n_tokens") * F.log10(F.lit(all_tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("score") + F.col("rare") / F.col("rows")).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model of four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    learned = documents.where(~held_out("doc_id", 5, 1))
    counts = count_words(learned).persist()
    return score(documents, fit(learned, counts), counts).withColumn("held_out", held_out("doc_id", 5, 1)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
