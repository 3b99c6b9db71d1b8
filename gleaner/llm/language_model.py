"""Scoring texts with a log-bilinear language model, and with word frequencies.

The model predicts a symbol from the one before it: the bilinear form of
their vectors plus a bias, normalised over all symbols.  Symbols are the most
frequent words and, for all other words, classes by their last letters; a
word has its share of its class's count.  So every word, new ones included,
has a probability, and they add up to one.

It is trained in numpy by noise-contrastive estimation: to tell real pairs of
neighbours from pairs with noise drawn by frequency.  The pairs are counted
over the whole corpus, so the expected loss is worked out exactly, by matrix
products over all symbols, instead of from samples.  With one word of context
there is one normaliser for each symbol, which keeps exact scores affordable.

Counts of frequent words, a bounded number, are sent to the tasks.  All other
words of a document are looked up by a join.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import fold_held_out, read, stage, tables_of, words
from gleaner.session import ship_package

#: Words with a symbol of their own, and classes for the others.
FREQUENT = 2000
CLASSES = 250
SYMBOLS = FREQUENT + CLASSES
#: Words whose counts are sent to every task.
SENT = 200_000
DIMENSIONS = 32
STEPS = 80
NOISE = 10.0
#: The token that ends each text; no word is empty.
END = ""


def class_of(word: str) -> int:
    """The symbol of a word that isn't among the frequent ones."""
    return FREQUENT + zlib.crc32(word[-2:].encode("utf-8", "replace")) % CLASSES


def tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts' tokens in a row, and how many each text has, its end included."""
    known, plain, sizes = words(texts)
    codes = np.full(len(plain) + len(sizes), len(known), np.int32)
    inside = np.ones(len(codes), bool)
    inside[np.cumsum(sizes + 1) - 1] = False
    codes[inside] = plain
    # Where a text has no word, its empty string is listed too, but not used.
    return pa.DictionaryArray.from_arrays(codes, pa.concat_arrays([known, pa.array([END])])), sizes + 1


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, ends included."""
    def count(batches):
        for batch in tables_of(batches, 5000):
            coded, _ = tokens(batch.column("text"))
            times = pa.array(np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)))
            yield pa.RecordBatch.from_arrays([coded.dictionary, times], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> dict[str, int]:
    """Counts of up to ``SENT`` words, the most frequent first.

    Words are told apart by steps of a count's logarithm, of which there are a
    few thousand, so that no task has to sort them all.
    """
    step = F.floor(F.log2("n") * 64)
    left, least = SENT, None
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        left -= r["count"]
        if left < 0:
            break
        least = r["step"]
    found = counts.where(step >= least).collect() if least is not None else []
    return {r["word"]: r["n"] for r in sorted(found, key=lambda r: (-r["n"], r["word"]))}


def count_pairs(docs: DataFrame, symbols: dict[str, int]) -> np.ndarray:
    """How often each symbol follows each, over all texts."""
    def count(batches):
        total = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for batch in tables_of(batches, 2000):
            coded, sizes = tokens(batch.column("text"))
            at = np.array([symbols[w] if w in symbols else class_of(w) for w in coded.dictionary.to_pylist()])
            now = at[coded.indices.to_numpy()]
            total += np.bincount(_before(now, sizes, symbols[END]) * SYMBOLS + now, minlength=total.size)
        cells = np.flatnonzero(total)
        for start in range(0, len(cells), 100_000):
            some = cells[start:start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

    cells = (docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
             .toArrow())  # at most SYMBOLS squared
    pairs = np.zeros(SYMBOLS * SYMBOLS, np.float32)
    pairs[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return pairs.reshape(SYMBOLS, SYMBOLS)


def _before(now: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    before = np.empty_like(now)
    before[1:] = now[:-1]
    before[np.cumsum(sizes) - sizes] = end
    return before


def train(pairs: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors, context matrix, biases) from the counts of neighbouring symbols."""
    draw = np.random.default_rng(seed)
    total = pairs.sum()
    often = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * SYMBOLS)
    times = pairs.sum(axis=1, keepdims=True) / total
    real = pairs / total
    model = [draw.normal(0, 0.3, (SYMBOLS, DIMENSIONS)).astype(np.float32),
             np.eye(DIMENSIONS, dtype=np.float32) * 0.3, np.log(often).astype(np.float32)]
    noise = (NOISE * often).astype(np.float32)
    means, squares = ([np.zeros_like(p) for p in model] for _ in range(2))
    for step in range(1, STEPS + 1):
        v, c, b = model
        context = v @ c
        # Probability that a pair is real rather than noise, and the loss's slope by score.
        p = 1 / (1 + np.exp(np.clip(np.log(noise) - context @ v.T - b, -30, 30)))
        slope = real * (1 - p) - times * noise * p
        by_context = slope @ v
        slopes = [by_context @ c.T + slope.T @ context, v.T @ by_context, slope.sum(axis=0)]
        for i, g in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            rate = 0.05 * (1 - step / (STEPS + 1)) + 0.002
            model[i] = model[i] + rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-12)
    return tuple(m.astype(np.float32) for m in model)


def log_probabilities(model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 P(symbol | symbol before), a row for each symbol before."""
    v, c, b = model
    out = np.empty((len(v), len(v)), np.float32)
    for start in range(0, len(v), 256):
        scores = (v[start:start + 256] @ c @ v.T + b).astype(np.float64)
        top = scores.max(axis=1, keepdims=True)
        scores -= top + np.log(np.exp(scores - top).sum(axis=1, keepdims=True))
        out[start:start + 256] = scores / np.log(10)
    return out


_SCORED = ("row long, doc_id long, n_tokens long, known long, counted double, modelled double, "
           "rare array<struct<word:string,times:long>>")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every text of ``docs`` after learning from the texts of ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (word
    frequencies) and score (the model); both are log10 probabilities.  A null
    text is empty: one end token.  If there is nothing to learn from, both
    scores treat all tokens alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = stage(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    often = frequent_words(counts)
    symbols = {word: i for i, word in enumerate([END, *[w for w in often if w != END][:FREQUENT - 1]])}
    model = train(count_pairs(training, symbols)) if total else None
    # Each class's words and their tokens, for a word's share of its class.
    in_class = F.lit(FREQUENT) + F.crc32(F.encode(F.right("word", F.lit(2)), "UTF-8")) % CLASSES
    rest = counts.join(spark.createDataFrame([(w,) for w in symbols], "word string"), "word", "left_anti")
    shares = np.full(SYMBOLS, 0.5)
    for r in rest.groupBy(in_class.alias("k")).agg(F.sum("n").alias("n"), F.count("n").alias("v")).collect():
        shares[r["k"]] = r["n"] + 0.5 * (r["v"] + 1)
    sent = spark.sparkContext.broadcast((often, symbols, model, np.log10(shares)))

    def score(batches):
        often, symbols, model, shares = sent.value
        table = log_probabilities(model) if model else np.zeros((SYMBOLS, SYMBOLS), np.float32)
        for batch in tables_of(batches, 2000):
            coded, sizes = tokens(batch.column("text"))
            known = coded.dictionary.to_pylist()
            codes = coded.indices.to_numpy()
            at = np.array([symbols[w] if w in symbols else class_of(w) for w in known])
            n = np.array([often.get(w, -1) for w in known])
            weight = np.where(n >= 0, np.log10(np.maximum(n, 0) + 0.5), 0.0)
            now = at[codes]
            steps = table[_before(now, sizes, 0), now].astype(np.float64)
            steps += np.where(now >= FREQUENT, weight[codes] - shares[now], 0.0)
            firsts = np.cumsum(sizes) - sizes
            text = np.repeat(np.arange(len(sizes)), sizes)
            is_rare = n[codes] < 0
            pairs, times = np.unique(text[is_rare] * len(known) + codes[is_rare], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(known)).astype(np.int32)
            rare = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(pairs % len(known))), pa.array(times)],
                                              ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes.astype(np.int64)),
                 pa.array(np.add.reduceat((n > 0).astype(np.int64)[codes], firsts)),
                 pa.array(np.add.reduceat(weight[codes], firsts)), pa.array(np.add.reduceat(steps, firsts)),
                 pa.ListArray.from_arrays(offsets, rare)],
                ["row", "doc_id", "n_tokens", "known", "counted", "modelled", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = stage(rows.mapInArrow(score, _SCORED), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    looked_up = (rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")))
    more, per_token = F.coalesce("more", F.lit(0.0)), float(np.log10(total + 0.5 * (distinct + 1)))
    base = F.col("counted") + more - F.col("n_tokens") * F.lit(per_token)
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("modelled") + more if total else base).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability; a fifth of the documents is not learned from."""
    docs = read(spark, root, "documents")
    held_out = fold_held_out("doc_id", 1)
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
