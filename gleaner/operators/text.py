"""Word statistics: tokens, counts, and the metrics of the word job.

Tokenising is a native ``explode(regexp_extract_all(...))``; counting is a
hash aggregate with a map-side partial step, so a hot word costs one row per
partition in the shuffle, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gleaner.functions.text import is_blank, words


def tokens(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(words(F.col(line))).alias("word"))


def word_count(token_rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per distinct word (and per ``keys``), case-sensitive."""
    return token_rows.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Counts rendered as ``word: count`` text lines."""
    return counts.select(F.format_string("%s: %d", "word", "count").alias("value"))


def parse_count_lines(text: DataFrame) -> DataFrame:
    """The inverse of format_counts: ``word: count`` lines back to columns."""
    parts = F.regexp_extract("value", "^(.*): ([0-9]+)$", 1), F.regexp_extract(
        "value", "^(.*): ([0-9]+)$", 2)
    return text.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def line_metric_columns(line: Column | None = None) -> list[Column]:
    """Per-line aggregates: all lines and empty lines."""
    line = F.col("line") if line is None else line
    return [F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(line)).alias("empty_lines")]


def word_metric_columns(word: Column | None = None) -> list[Column]:
    """Per-word aggregates: words, total length, min/max/mean length."""
    word = F.col("word") if word is None else word
    n = F.length(word).cast("bigint")
    return [F.count(F.lit(1)).alias("words"),
            F.coalesce(F.sum(n), F.lit(0).cast("bigint")).alias("word_lengths"),
            F.min(n).alias("min_len"), F.max(n).alias("max_len"),
            F.avg(n).alias("mean_len")]


def observed_counts(lines: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], dict]]:
    """Word counts of ``lines``, and a function that gives the metrics of the same pass.

    Line metrics are observed on the lines and word metrics on the tokens.
    The function is called once the counts have been written, with what was written.
    """
    line_obs, word_obs = Observation(), Observation()
    observed_lines = lines.observe(line_obs, *line_metric_columns(F.col("line")))
    counts = word_count(tokens(observed_lines).observe(word_obs, *word_metric_columns()))

    def metrics(written: DataFrame) -> dict:
        if written.isEmpty():
            # Spark cuts empty parts off a running plan, and what was observed
            # in them with it.  Text without words is measured by itself.
            return text_metrics(lines).first().asDict()
        found = {**line_obs.get, **word_obs.get}
        return {**found, "reported_mean": None if found["mean_len"] is None else int(found["mean_len"])}

    return counts, metrics


def total_metrics(parts: DataFrame) -> DataFrame:
    """The metrics of several inputs together, from those of each, as ``text_metrics`` gives them."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "empty_lines", "words", "word_lengths")]
    mean = F.when(F.col("words") > 0, F.col("word_lengths") / F.col("words"))
    return parts.agg(*sums, F.min("min_len").alias("min_len"), F.max("max_len").alias("max_len")).select(
        "*", mean.alias("mean_len"), F.floor(mean).cast("bigint").alias("reported_mean"))


def text_metrics(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: lines, empty_lines, words, word_lengths, min/max/mean and truncated mean.

    Computed in a single pass over the lines: per-line word counts and length
    sums are aggregated without exploding into word rows.
    """
    ws = words(F.col(line))
    lens = F.transform(ws, lambda w: F.length(w).cast("bigint"))
    per_line = lines.select(
        is_blank(F.col(line)).alias("blank"),
        F.size(ws).cast("bigint").alias("n"),
        F.aggregate(lens, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("total"),
        F.array_min(lens).alias("lo"), F.array_max(lens).alias("hi"))
    agg = per_line.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("empty_lines"),
        F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("words"),
        F.coalesce(F.sum("total"), F.lit(0).cast("bigint")).alias("word_lengths"),
        F.min("lo").alias("min_len"), F.max("hi").alias("max_len"))
    mean = F.when(F.col("words") > 0, F.col("word_lengths") / F.col("words"))
    return agg.select("lines", "empty_lines", "words", "word_lengths", "min_len", "max_len",
                      mean.alias("mean_len"), F.floor(mean).cast("bigint").alias("reported_mean"))


def word_length_histogram(token_rows: DataFrame) -> DataFrame:
    """Occurrences per word length."""
    return (token_rows.groupBy(F.length("word").cast("bigint").alias("length"))
            .agg(F.count(F.lit(1)).alias("words")))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: count descending, then word in binary order.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition, never a full sort.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")
