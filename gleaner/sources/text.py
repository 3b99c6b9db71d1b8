"""Text sources: files stored as rows, and plain text files on storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import split_lines


def lines_of_bodies(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ("path",)
                    ) -> DataFrame:
    """One row per line of each stored file: the ``keep`` columns, line_no, line.

    Splitting happens inside each row (``posexplode``), so lines never leave
    the partition of their file; no shuffle is needed.
    """
    return (files.select(*keep, F.posexplode(split_lines(F.col(body))).alias("pos", "line"))
            .select(*keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob).

    Lines end at LF only (a lone CR stays in its line); one trailing CR is
    removed; blank lines are kept; there is no header.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace("value", "\r\\z", "").alias("line"))


def lines_with_source(spark: SparkSession, path: str) -> DataFrame:
    """The lines of ``text_scan`` with ``source``, the file that each comes from; subfolders are read too."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return raw.select(F.col("_metadata.file_path").alias("source"), F.regexp_replace("value", "\r\\z", "").alias("line"))
