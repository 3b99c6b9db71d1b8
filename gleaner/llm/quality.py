"""Scoring text quality by pairwise ranking.

A Bradley-Terry model gives each document a strength, a weighted sum of its
features, so that a better document beats a worse one with the probability
that the logistic function gives to the difference of their strengths.  It
learns from pairs of a good and a bad labelled document, by logistic loss on
feature differences.  The cut between good and bad is the quantile of the
labelled strengths at the share of bad labels.  Weights are learned from a
bounded sample of each label; the cut comes from all labels, as the sample
doesn't keep their shares.

Features are figures of the whole text: which characters it has, how much it
repeats itself, how long words and lines are.  Where a text comes from is none.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import fold_held_out, read, stage, tables_of
from gleaner.session import ship_package

FEATURES = ("upper", "digits", "marks", "bars", "breaks", "twice", "fresh", "word", "size", "tail")

#: Labelled documents that training sees at most, of each label, and pairs drawn from them.
TRAINING_ROWS = 20_000
TRAINING_PAIRS = 200_000
#: The cut's rank among the labelled strengths is off by one in so many at most; it is exact for fewer.
CUT_ACCURACY = 1_000_000
#: The probability at which a document counts as good.
CUT = 0.3

_PUNCTUATION = b".,;:!?'\"()-"
_UPPER, _DIGIT, _MARK, _SPACE = (np.zeros(256, bool) for _ in range(4))
_UPPER[ord("A"):ord("Z") + 1] = True
_DIGIT[ord("0"):ord("9") + 1] = True
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK[33:127] = True
_MARK[[c for c in range(33, 127) if chr(c).isalnum() or c in _PUNCTUATION]] = False


def features(text: str) -> list[float]:
    """The figures of one text; all zero for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, counts[~_SPACE].sum())
    distinct = set(words)
    return [
        counts[_UPPER].sum() / size,
        counts[_DIGIT].sum() / size,
        counts[_MARK].sum() / size,
        counts[ord("|")] / n,
        counts[ord("\n")] / n,
        sum(map(eq, words, words[1:])) / n,
        len(distinct) / n ** 0.8,
        size / n / 10,
        np.log10(n),
        counts[ord("!")] / n,
    ]


def with_features(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the figures of every text; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def measure(batches):
        for batch in tables_of(batches):
            rows = [features(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, x array<double>")


class Ranking:
    """Strengths learned from labelled feature rows; ``cut`` is the least one of a good document."""

    cut = 0.0

    def __init__(self, good: np.ndarray, bad: np.ndarray, seed: int = 0, ridge: float = 1e-3):
        both = np.concatenate([good, bad])
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-9
        a, b = self._spread(good), self._spread(bad)
        draw = np.random.default_rng(seed)
        pairs = a[draw.integers(len(a), size=TRAINING_PAIRS)] - b[draw.integers(len(b), size=TRAINING_PAIRS)]
        w = np.zeros(pairs.shape[1])
        for _ in range(25):  # Newton's method on the logistic loss of the pairs
            p = 1 / (1 + np.exp(-np.clip(pairs @ w, -30, 30)))
            slope = pairs.T @ (1 - p) / len(pairs) - ridge * w
            bend = (pairs * (p * (1 - p))[:, None]).T @ pairs / len(pairs) + ridge * np.eye(len(w))
            step = np.linalg.solve(bend, slope)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        self.weights = w

    def _spread(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.concatenate([z, z * z], axis=1)

    def strength(self, x: np.ndarray) -> np.ndarray:
        return self._spread(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, ``CUT`` at the cut between bad and good."""
        above = self.strength(x) - self.cut
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 - CUT) / CUT)


def learn(measured: DataFrame, labels: DataFrame) -> Ranking | None:
    """Rank from labelled documents (labels: doc_id, quality); None without both labels.

    Weights are learned from at most ``TRAINING_ROWS`` documents of each label,
    those with the smallest hash.
    """
    known = stage(labels.where("quality IN (0, 1)").select("doc_id", "quality")
             .where(~fold_held_out("doc_id", 0)).distinct().join(measured, "doc_id"), "labelled-figures")
    sides = [np.array([r["x"] for r in known.where(F.col("quality") == q)
                       .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("x").collect()])
             for q in (1, 0)]
    if not all(map(len, sides)):
        return None
    ranking = Ranking(*sides)
    ranking.cut = _cut(known, ranking)
    return ranking


def _figures(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def _cut(known: DataFrame, ranking: Ranking) -> float:
    """The strength that as many labelled documents are below as have a bad label."""
    def strengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ranking.strength(_figures(batch)))], ["strength"])

    n, bad = known.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 0)).first()
    at = min(max(bad, 1), n - 1)
    return sum(known.select("x").mapInArrow(strengths, "strength double").agg(
        F.percentile_approx("strength", [(at - 0.5) / n, (at + 0.5) / n], CUT_ACCURACY)).first()[0]) / 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    Labels of the held-out fifth (crc32 of the id divisible by 5) are not
    learned from.  Without labels of both kinds every score is 0.5.  A text
    without words is scored like any other.
    """
    measured = stage(with_features(docs), "text-figures")
    ranking = learn(measured, labels)

    def rate(batches):
        for batch in batches:
            x = _figures(batch)
            scores = ranking.score(x) if ranking else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return (measured.mapInArrow(rate, "doc_id long, score double")
            .select("doc_id", fold_held_out("doc_id", 0).alias("held_out"), "score",
                    (F.col("score") >= CUT).cast("int").alias("predicted")))


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score is below the cut.

    Rows that share an id stay or go together, by the best of them.
    """
    bad = (score_quality(docs, labels).groupBy("doc_id").agg(F.max("predicted").alias("good"))
           .where("good = 0").select(F.col("doc_id").alias("__bad")))
    return docs.join(stage(bad, "bad-documents"), F.col("doc_id").cast("long").eqNullSafe(F.col("__bad")), "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels"))
