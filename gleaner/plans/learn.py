"""Learned labels: item categories from titles, keyword categories, title clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import normalize_phrase_udf
from gleaner.operators import learn, searches
from gleaner.session import new_run_dir
from gleaner.sources.tables import read_table

TRAIN_BUCKETS = 8  # of 10: an 80/20 split by key hash


@dataclass
class Labelled:
    predictions: DataFrame
    holdout_accuracy: float


def asin_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per asin with a title: all its distinct titles as one text, and their tokens."""
    hits = read_table(spark, root, "search_hits")
    titles = (hits.where(F.col("item.asin").isNotNull() & F.col("item.title").isNotNull())
              .select(F.col("item.asin").alias("asin"), F.col("item.title").alias("title"))
              .distinct())
    docs = titles.groupBy("asin").agg(
        F.array_join(F.array_sort(F.collect_list("title")), " ").alias("text"))
    return docs.withColumn("tokens", learn.text_tokens(F.col("text")))


def asin_labels(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent keyword category per asin over hits of known keywords (ties: smallest)."""
    hits = (read_table(spark, root, "search_hits").where(F.col("item.asin").isNotNull())
            .select("search_id", F.col("item.asin").alias("asin")))
    facts = searches.hit_facts(read_table(spark, root, "search_runs"), hits,
                               read_table(spark, root, "search_keywords"))
    counts = (facts.where(F.col("category").isNotNull())
              .groupBy("asin", "category").agg(F.count(F.lit(1)).alias("n")))
    # Largest count first, then the smallest category: one partial aggregate.
    return counts.groupBy("asin").agg(
        F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("label"))


def _staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Training, evaluation and prediction each scan their input; reading a
    staged table keeps them from recomputing the joins over all hits.
    """
    path = f"{new_run_dir(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)


def classify_titles(spark: SparkSession, root: str) -> Labelled:
    staged = _staged(spark, asin_documents(spark, root).drop("tokens")
                     .join(asin_labels(spark, root), "asin", "left"), "title_docs")
    docs = staged.withColumn("tokens", learn.text_tokens(F.col("text")))
    labelled = docs.where(F.col("label").isNotNull())
    bucket = learn.split_bucket(F.col("asin"))
    model = learn.train_classifier(labelled.where(bucket < TRAIN_BUCKETS))
    holdout = model.predict(labelled.where(bucket >= TRAIN_BUCKETS))
    predictions = model.predict(docs.drop("label")).select("asin", "category")
    return Labelled(predictions, learn.accuracy(holdout))


def title_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A predicted category for every item with a title, learned from its titles."""
    return classify_titles(spark, root).predictions


def fill_keyword_categories(spark: SparkSession, root: str) -> Labelled:
    kw = read_table(spark, root, "search_keywords").where(F.col("keyword").isNotNull())
    kw = _staged(spark, kw.select("keyword_id", "category",
                                  normalize_phrase_udf(F.col("keyword")).alias("norm")),
                 "keyword_docs")
    kw = kw.withColumn("tokens", learn.text_tokens(F.col("norm")))
    labelled = (kw.where(F.col("category").isNotNull())
                .withColumn("label", searches.category_norm()).drop("category"))
    bucket = learn.split_bucket(F.col("keyword_id"))
    model = learn.train_classifier(labelled.where(bucket < TRAIN_BUCKETS))
    holdout = model.predict(labelled.where(bucket >= TRAIN_BUCKETS))
    predictions = model.predict(kw.where(F.col("category").isNull()).drop("category"))
    return Labelled(predictions.select("keyword_id", "category"), learn.accuracy(holdout))


def keyword_category_fill(spark: SparkSession, root: str) -> DataFrame:
    """A predicted category for keyword rows that have none."""
    return fill_keyword_categories(spark, root).predictions


def title_clusters(spark: SparkSession, root: str, k: int = 64) -> DataFrame:
    """Items grouped into clusters of similar titles, with each cluster's size.

    ``k`` is the number of clusters, whatever the number of items.
    """
    docs = _staged(spark, asin_documents(spark, root).drop("tokens"), "title_cluster_docs")
    docs = docs.withColumn("tokens", learn.text_words(F.col("text")))
    clustered = learn.cluster_texts(docs, k=k)
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (clustered.join(sizes, "cluster")
            .select("asin", F.col("text").alias("titles"), "cluster", "cluster_size"))
