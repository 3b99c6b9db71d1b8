"""Text classification and clustering with Spark ML.

Texts become hashed bags of words plus character n-grams of each word
(``text_features``), so unseen word forms still share evidence with seen
ones.  Classification is multinomial Naive Bayes: training is one
aggregation of feature vectors per label, prediction a per-row map, so both
scale with the data and never gather a group in one task.  Clustering is
k-means (k-means|| initialisation) over L2-normalised TF-IDF vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits of ``text``."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != F.lit(""))


def text_tokens(text: Column, ngram: int = 3) -> Column:
    """Lower-case words of ``text`` plus character n-grams of each padded word."""
    words = text_words(text)
    padded = F.transform(words, lambda w: F.concat(F.lit("<"), w, F.lit(">")))
    grams = F.flatten(F.transform(padded, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - ngram + 1, F.lit(1))),
        lambda i: F.substring(w, i, ngram))))
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), grams)


def split_bucket(key: Column, buckets: int = 10) -> Column:
    """A fixed hash bucket 0..buckets-1 of ``key``, for reproducible splits."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


@dataclass
class Classifier:
    model: PipelineModel

    def predict(self, df: DataFrame, out: str = "category") -> DataFrame:
        return self.model.transform(df).withColumnRenamed("predicted", out)


def train_classifier(train: DataFrame, tokens: str = "tokens", label: str = "label",
                     smoothing: float = 0.5) -> Classifier:
    """Fit tokens -> label; predictions come back as label strings in ``predicted``."""
    indexer = StringIndexer(inputCol=label, outputCol="label_idx", handleInvalid="skip").fit(train)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol=tokens, outputCol="tf", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="tf", labelCol="label_idx", predictionCol="pred_idx",
                   smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="pred_idx", outputCol="predicted", labels=indexer.labels),
    ])
    return Classifier(pipeline.fit(indexer.transform(train)))


def accuracy(predicted: DataFrame, label: str = "label", out: str = "category") -> float:
    row = predicted.agg(F.avg((F.col(label) == F.col(out)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


CLUSTER_FEATURES = 1 << 12


def cluster_texts(df: DataFrame, tokens: str = "tokens", k: int = 32, seed: int = 7
                  ) -> DataFrame:
    """Rows of ``df`` with ``cluster``: k-means over normalised TF-IDF vectors.

    Centres are dense, so the hashed space is kept small enough for the
    centres to be shipped to every task cheaply each iteration.
    """
    pipeline = Pipeline(stages=[
        HashingTF(inputCol=tokens, outputCol="tf", numFeatures=CLUSTER_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed,
               initMode="k-means||", maxIter=12),
    ])
    return pipeline.fit(df).transform(df)
