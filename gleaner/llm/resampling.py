"""Drawing the documents that resemble a target, by hashed words and word pairs.

Every word and every pair of neighbouring words falls into one of many buckets
by its CRC-32.  A bucket's gain tells how much more often the target uses it
than the corpus does.  A document's weight is its mean gain; adding noise of a
Gumbel distribution and taking the highest scores draws documents without
replacement, in proportion to how target-like they are.

Words are found by an Aho-Corasick automaton over the distinct words of a batch
of texts, each between two spaces.  It carries a word's CRC and length, so a
scan yields numbers only: the CRC of a pair follows from those of its words.

A corpus is scanned once.  Its features are stored as bucket numbers, which are
counted first and weighed then.
"""

from __future__ import annotations

import re
import zlib
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import plain_texts, read, stage, tables_of, words
from gleaner.session import ship_package

BUCKETS = 10_000
#: Words that a document must have to be drawn, and the share of such documents to draw.
LEAST_WORDS, PERCENT = 20, 25
SEED = 7
#: Longer words are scanned under a short name, as an automaton has a node for each character.
LONG = 1_000

_CRC = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)


def _shift(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """What CRCs contribute to a text's CRC if ``by`` more bytes follow."""
    crc, power, tables = crc.copy(), 0, _ZEROS
    while (by >> power).any():
        if power == len(tables):  # twice as many zero bytes as the last table
            tables.append(_apply(tables[-1], tables[-1]))
        some = (by >> power & 1).astype(bool)
        crc[some] = _apply(tables[power], crc[some])
        power += 1
    return crc


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


def _one_zero() -> np.ndarray:
    """What each byte of a CRC's state becomes when a zero byte follows."""
    state = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    return _CRC[state & 0xFF] ^ (state >> 8)


_ZEROS = [_one_zero()]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts with a space between, from theirs and the second one's length in bytes."""
    space = _apply(_ZEROS[0], first ^ np.uint32(0xFFFFFFFF)) ^ _CRC[0x20] ^ np.uint32(0xFFFFFFFF)
    return _shift(space, length) ^ second


def scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, CRC, length in bytes) of every word of the texts, in order."""
    plain = plain_texts(texts)
    distinct = [w for w in words(plain)[0].to_pylist() if w]
    if not distinct:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    whole = " " + "  ".join(plain.to_pylist()) + " "
    # NUL is no part of a word.  Short names are filled up with spaces, so that places stay.
    named = {word: f"\0{i}\0" for i, word in enumerate(w for w in distinct if len(w) > LONG)}
    if named:
        whole = re.sub(f"[^ ]{{{LONG + 1},}}", lambda m: named[m[0]].ljust(len(m[0]), " "), whole)
    automaton = ahocorasick.Automaton()
    for word in distinct:
        data = word.encode()
        automaton.add_word(f" {named.get(word, word)} ", len(data) << 32 | zlib.crc32(data))
    automaton.make_automaton()
    at, payload = np.fromiter(chain.from_iterable(automaton.iter(whole)), np.int64).reshape(-1, 2).T
    ends = np.cumsum(pc.utf8_length(plain).to_numpy() + 2)
    return np.searchsorted(ends, at - 1, side="right"), (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every word and pair of neighbours, by text, and each text's number of words."""
    text, crc, length = scan(texts)
    near = text[1:] == text[:-1]
    pairs = joined_crc(crc[:-1][near], crc[1:][near], length[1:][near])
    bucket = np.concatenate([crc, pairs]) % np.uint32(buckets)
    text, of_pairs = np.concatenate([text, text[1:][near]]), len(pairs)
    order = np.argsort(text, kind="stable")
    return text[order], bucket[order], np.bincount(text[:len(text) - of_pairs], minlength=len(texts))


def hashed(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, buckets): the buckets of all features of a document, two or four bytes each."""
    kind = _kind(buckets)

    def hash_all(batches):
        for batch in tables_of(batches, 2000):
            text, bucket, n_words = features(batch.column("text"), buckets)
            data, size = bucket.astype(kind).tobytes(), np.dtype(kind).itemsize
            ends = (size * np.searchsorted(text, np.arange(batch.num_rows + 1))).tolist()
            held = pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), held], ["doc_id", "n_words", "buckets"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hash_all, "doc_id long, n_words long, buckets binary")


def _kind(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        seen = np.zeros(buckets, np.int64)
        for batch in tables_of(batches):
            seen += np.bincount(np.frombuffer(b"".join(batch.column("buckets").to_pylist()), _kind(buckets)), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(seen)], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more often the target has each bucket, with one more of each."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def weigh(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the floored mean of the gains of a document's features."""
    kind = _kind(len(gain))

    def weigh_all(batches):
        for batch in tables_of(batches):
            held = batch.column("buckets").to_pylist()
            n = np.array([len(b) for b in held], np.int64) // np.dtype(kind).itemsize
            ends = np.cumsum(np.concatenate([[0], gain[np.frombuffer(b"".join(held), kind)]]))[np.cumsum(np.concatenate([[0], n]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(n),
                                              pa.array(np.diff(ends) // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return found.mapInArrow(weigh_all, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score all documents (doc_id, text) for a target (text) and draw the best.

    Columns: doc_id, n_features, weight, score, and rank: 1, 2, 3, ... for the
    drawn, by falling score and rising doc_id, else null.  Of the documents
    with at least 20 words, ``percent`` in a hundred are drawn.

    Null and empty texts have no features and weight 0.  A null id draws its
    noise as an empty one and comes first among equal scores; rows that repeat
    an id draw the same noise and count each.  Other columns are not looked
    at.  An empty table gives an empty result.
    """
    found = stage(hashed(docs), "hashed-features")
    gain = gains(bucket_counts(found), bucket_counts(hashed(target.select(F.lit(None).alias("doc_id"), "text"))))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296)))
    scored = stage(weigh(found, gain).withColumn("score", F.col("weight") + noise), "target-scores")
    able = F.col("n_words") >= LEAST_WORDS
    # Scores are whole numbers in a narrow range, so there are few different ones at any size.
    by_score = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = stage(by_score.withColumns({"before": F.coalesce(F.sum("n").over(above), F.lit(0))}), "score-places")
    drawn = (places.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"] * percent) // 100
    columns = [F.col(c) for c in ("doc_id", "n_features", "weight", "score")]
    open_scores = places.where(F.col("before") < drawn).select("score", "before")
    ranked = (scored.where(able).join(open_scores, "score", "left")
              .withColumn("rank", F.when(F.col("before").isNotNull(), F.col("before") + F.row_number().over(
                  Window.partitionBy("score").orderBy("doc_id")))))
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
            .unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored for their likeness to the benchmark's texts, a quarter of them drawn."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
