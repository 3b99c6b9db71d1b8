"""Keyword table hygiene jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import keywords as ops
from gleaner.sources.tables import read_table


def keyword_text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keyword texts under several ids once case, width and spacing are ignored."""
    return ops.text_duplicates(read_table(spark, root, "search_keywords"))


def keyword_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One keyword row per normalised keyword and category, smallest id kept."""
    return ops.dedup(read_table(spark, root, "search_keywords"))
