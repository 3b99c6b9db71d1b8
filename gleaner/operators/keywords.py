"""Keyword table hygiene: normal forms, duplicate texts, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import lower_trim, normalize_phrase_udf


def with_norm_keyword(keywords: DataFrame) -> DataFrame:
    """Keyword rows with ``norm_keyword``; null and empty normal forms dropped."""
    return (keywords.where(F.col("keyword").isNotNull())
            .withColumn("norm_keyword", normalize_phrase_udf(F.col("keyword")))
            .where(F.col("norm_keyword") != F.lit("")))


def text_duplicates(keywords: DataFrame) -> DataFrame:
    """Normal forms held by two or more keyword rows, with all their ids."""
    return (with_norm_keyword(keywords).groupBy("norm_keyword")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("keyword_id").alias("min_keyword_id"),
                 F.array_sort(F.collect_list("keyword_id")).alias("keyword_ids"))
            .where(F.col("rows") >= 2))


def dedup(keywords: DataFrame) -> DataFrame:
    """One row per (normal keyword, normal category), keeping the smallest id."""
    return (with_norm_keyword(keywords)
            .withColumn("norm_category", lower_trim(F.col("category")))
            .groupBy("norm_keyword", "norm_category")
            .agg(F.min("keyword_id").alias("keyword_id"),
                 F.min_by("index", "keyword_id").alias("index"),
                 F.count(F.lit(1)).alias("members")))


def keyword_table(requests: DataFrame, n_shards: int = 4) -> DataFrame:
    """A keyword table from (keyword, category, candidate_id) requests.

    Requests with the same exact keyword and category become one keyword
    row; its ``keyword_id`` is the smallest candidate id and its shard
    (``index``) is ``keyword_id % n_shards``.  Requests with a null keyword
    or category are left out.
    """
    grouped = (requests.where(F.col("keyword").isNotNull() & F.col("category").isNotNull())
               .groupBy("keyword", "category")
               .agg(F.min("candidate_id").alias("keyword_id")))
    return grouped.select("keyword_id", (F.col("keyword_id") % n_shards).alias("index"),
                          "keyword", "category")
