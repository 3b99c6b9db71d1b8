"""Word statistics over stored text files and the shared documents table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import text as ops
from gleaner.session import new_run_dir
from gleaner.sources.tables import read_table, spread
from gleaner.sources.text import lines_of_bodies, lines_with_source
from gleaner.sinks.text import write_lines


def file_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines_of_bodies(spread(read_table(spark, root, "text_files")))


def text_line_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every text file with its 1-based number; blank lines kept."""
    return file_lines(spark, root)


def text_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row of line, empty-line and word-length metrics over all text files."""
    return ops.text_metrics(file_lines(spark, root))


def all_tokens(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ops.tokens(file_lines(spark, root), keep=keep)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over all text files."""
    return ops.word_count(all_tokens(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence of every text file, with its file path."""
    return all_tokens(spark, root, keep=("path",))


def format_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over all text files rendered as ``word: count`` lines."""
    return ops.format_counts(word_count(spark, root))


def observed_metrics(spark: SparkSession, root: str, output_dir: str | None = None
                     ) -> DataFrame:
    """The metrics the word job observes while it writes its counts, as one row."""
    output_dir = output_dir or new_run_dir(spark, "word_counts")
    metrics = run_word_count_job(file_lines(spark, root), output_dir).metrics
    return spark.createDataFrame([tuple(metrics.get(c) for c in METRIC_COLUMNS)], METRICS_SCHEMA)


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word within each file."""
    return ops.word_count(all_tokens(spark, root, keep=("path",)), keys=("path",))


def top_words(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words over all text files."""
    return ops.top_words(word_count(spark, root), n)


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per word length."""
    return ops.word_length_histogram(all_tokens(spark, root))


METRICS_SCHEMA = ("lines bigint, empty_lines bigint, words bigint, word_lengths bigint, "
                  "min_len bigint, max_len bigint, mean_len double, reported_mean bigint")
METRIC_COLUMNS = [field.split()[0] for field in METRICS_SCHEMA.split(", ")]


@dataclass
class WordJobResult:
    counts: DataFrame
    output_dir: str
    metrics: dict


def run_word_count_job(lines: DataFrame, output_dir: str) -> WordJobResult:
    """Count words, write ``word: count`` lines, and gather metrics in the same pass.

    The metrics are kept as one row beside the counts, in ``<output_dir>_metrics``.
    """
    counts, observed = ops.observed_counts(lines)
    write_lines(ops.format_counts(counts), output_dir)
    metrics = observed(lines.sparkSession.read.text(output_dir))
    spark = lines.sparkSession
    spark.createDataFrame([tuple(metrics.get(c) for c in METRIC_COLUMNS)], METRICS_SCHEMA).write.parquet(
        f"{output_dir.rstrip('/')}_metrics")
    counts = ops.parse_count_lines(spark.read.option("lineSep", "\n").text(output_dir))
    return WordJobResult(counts, output_dir, metrics)


def word_count_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The word job over all text files; returns the written counts as read back."""
    output_dir = output_dir or new_run_dir(spark, "word_counts")
    return run_word_count_job(file_lines(spark, root), output_dir).counts


def count_words_in_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Count the words of the text files at ``path`` (a file, folder or glob).

    Returns word, count and ``files``, the number of files that use the word,
    and writes a line ``word: count`` for each to ``output_dir``.  Words are
    counted for each file first, so a frequent word costs a row per file.
    """
    per_file = ops.word_count(ops.tokens(lines_with_source(spark, path), keep=("source",)), keys=("source",))
    counts = per_file.groupBy("word").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("files"))
    table = new_run_dir(spark, "words_of_files")
    counts.write.parquet(table)
    counts = spark.read.parquet(table)
    write_lines(ops.format_counts(counts), output_dir)
    return counts


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the shared documents: text split at LF, one trailing CR removed."""
    docs = read_table(spark, root, "documents").where(F.col("text").isNotNull())
    return lines_of_bodies(spread(docs.select("doc_id", "text")), body="text", keep=("doc_id",))


def documents_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the shared documents corpus."""
    return ops.word_count(ops.tokens(document_lines(spark, root)))


# Reference statements, for checking the Spark plans against DuckDB.
TOKENS_SQL = """
WITH f AS (SELECT path, string_split(body, chr(10)) AS parts FROM text_files),
l AS (SELECT path, regexp_replace(unnest(CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts)-1]
      ELSE parts END), chr(13) || '$', '') AS line FROM f)
SELECT path, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM l
"""

FORMAT_COUNTS_SQL = f"""
SELECT word || ': ' || count(*) FROM ({TOKENS_SQL}) GROUP BY word
"""
