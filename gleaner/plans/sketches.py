"""Approximate dashboards over hits and words, from one-pass sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import utc_day
from gleaner.operators import searches, sketches
from gleaner.plans.text import all_tokens
from gleaner.sources.tables import read_table


def approx_distinct_asins_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct asins per keyword category and day."""
    hits = (read_table(spark, root, "search_hits").where(F.col("item.asin").isNotNull())
            .select("search_id", F.col("item.asin").alias("asin")))
    facts = searches.hit_facts(read_table(spark, root, "search_runs"), hits,
                               read_table(spark, root, "search_keywords"))
    return (facts.groupBy("category", utc_day("searched_at").alias("day"))
            .agg(sketches.approx_distinct(F.col("asin")).cast("bigint").alias("est_asins")))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles and 99th percentile per category and currency."""
    rows = searches.price_rows(read_table(spark, root, "search_keywords"),
                               read_table(spark, root, "search_runs"),
                               read_table(spark, root, "search_hits"))
    return sketches.quantiles(rows, ["category", "currency"], "amount",
                              {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99})


def approx_hot_asins(spark: SparkSession, root: str) -> DataFrame:
    """Items holding more than 1/200 of all hit rows, with count estimates."""
    hits = read_table(spark, root, "search_hits").select(F.col("item.asin").alias("asin"))
    return sketches.heavy_hitters(hits, "asin", 1 / 200, "est_rows")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct words per file, and over all files (path null)."""
    return sketches.approx_distinct_with_total(all_tokens(spark, root, keep=("path",)),
                                               "path", "word", "distinct_words") \
        .withColumn("distinct_words", F.col("distinct_words").cast("bigint"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Words holding more than 1/1000 of all words, with count estimates."""
    return sketches.heavy_hitters(all_tokens(spark, root), "word", 1 / 1000, "est_count")
