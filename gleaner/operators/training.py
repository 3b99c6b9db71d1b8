"""Label manifests and image files -> labelled feature records.

Manifest lines are parsed with native string functions.  Files are matched
on their path under ``data/images/``; only paths take part in the
missing/unlisted checks, so the bytes are read once, for the export itself.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.numbers import integer_value
from gleaner.functions.tfrecord import frame_records, image_examples, row_examples

IMAGE_DIR = "data/images/"


def _split(df: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    label_text = F.get(fields, 1)
    return df.withColumns({
        "filename": F.get(fields, 0),
        "label_text": label_text,
        "label": integer_value(label_text),
        "has_comma": F.size(fields) >= 2,
    })


def parse_manifest(manifest: DataFrame) -> DataFrame:
    """Lines that parse: source, line_no, filename, label."""
    return (_split(manifest).where(F.col("label").isNotNull())
            .select("source", "line_no", "filename", "label"))


def manifest_rejects(manifest: DataFrame) -> DataFrame:
    """Lines the export would fail on, with reason no_label or bad_label."""
    reason = F.when(~F.col("has_comma"), F.lit("no_label")).otherwise(F.lit("bad_label"))
    return (_split(manifest).where(F.col("label").isNull())
            .select("source", "line_no", "line", reason.alias("reason")))


def with_blob_path(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("path", F.concat(F.lit(IMAGE_DIR), F.col("filename")))


def missing_files(parsed: DataFrame, blobs: DataFrame) -> DataFrame:
    """Parsed entries whose file does not exist."""
    return (with_blob_path(parsed).join(blobs.select("path"), "path", "left_anti")
            .select("source", "line_no", "filename"))


def unlisted_blobs(parsed: DataFrame, blobs: DataFrame) -> DataFrame:
    """Files that no parsed manifest line names."""
    names = with_blob_path(parsed).select("path")
    return blobs.select("path", "length").join(names, "path", "left_anti")


def attach_blobs(parsed: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each parsed entry with its file's bytes; entries listed twice give two rows."""
    return with_blob_path(parsed).join(blobs.select("path", "content"), "path")


@F.pandas_udf(T.BinaryType())
def framed_example(content: pd.Series, label: pd.Series) -> pd.Series:
    """The framed TFRecord of one image Example per row."""
    payloads = image_examples([bytes(c) for c in content], [int(x) for x in label])
    return pd.Series(frame_records(payloads))


def feature_records(labelled: DataFrame) -> DataFrame:
    """Rows with ``record``, the framed Example of image_raw and label."""
    return labelled.withColumn("record", framed_example(F.col("content"), F.col("label")))


def record_digest(records: DataFrame) -> DataFrame:
    return records.select("source", "line_no",
                          F.octet_length("record").cast("bigint").alias("record_length"),
                          F.md5("record").alias("record_md5"))


def export_rows(labelled: DataFrame) -> DataFrame:
    return labelled.select("filename", "label",
                           F.octet_length("content").cast("bigint").alias("content_length"),
                           F.md5("content").alias("content_md5"))


def entries_with_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Every manifest line with the file it names and, where it is unusable, the ``reason``.

    ``listing`` has a row per file of the image folder: ``path`` in it and ``length``.
    """
    reason = (F.when(~F.col("has_comma"), F.lit("no_label")).when(F.col("label").isNull(), F.lit("bad_label"))
              .when(F.col("length").isNull(), F.lit("missing_file")))
    return (_split(lines).join(listing.select(F.col("path").alias("filename"), "length"), "filename", "left")
            .select("source", "line", "filename", "label", "length", reason.alias("reason")))


def due_exports(lines: DataFrame, files: DataFrame, exported: DataFrame, delivery: str) -> DataFrame:
    """The lines to export after a delivery, each with the version of its file.

    ``lines`` (source, line_no, filename, label) and ``files`` (path, source,
    modified_at) hold all that came up to this delivery, ``exported`` all
    earlier exports (source, line_no, modified_at, at).  A line is due if its
    file is there and the line was never exported, or last with another
    ``modified_at``.  Only lines and files of this delivery can make that so,
    so the rest is left out before anything is compared.
    """
    files = files.where(F.col("source") <= delivery)
    arrived = files.where(F.col("source") == delivery).select("path", F.lit(True).alias("arrived")).distinct()
    touched = (with_blob_path(lines.where(F.col("source") <= delivery)).join(arrived, "path", "left")
               .where(F.col("arrived") | (F.col("source") == delivery)).drop("arrived"))
    current = (files.join(touched.select("path"), "path", "left_semi").groupBy("path")
               .agg(F.max(F.struct(F.col("source").alias("file_source"), "modified_at")).alias("file")))
    last = (exported.join(touched.select("source", "line_no"), ["source", "line_no"], "left_semi")
            .groupBy("source", "line_no").agg(F.max(F.struct("at", F.col("modified_at").alias("before"))).alias("last")))
    return (touched.join(current, "path").join(last, ["source", "line_no"], "left")
            .where(F.col("last").isNull() | ~F.col("file.modified_at").eqNullSafe(F.col("last.before")))
            .select("source", "line_no", "filename", "label", "path", "file.file_source", "file.modified_at"))


def all_due_exports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """What ``due_exports`` gives for each delivery in turn, with the ``delivery``, for all at once.

    A line is exported with the file that is there when it comes, and then
    with each later version whose ``modified_at`` differs from the one before.
    """
    path = Window.partitionBy("path").orderBy("file_source")
    versions = (files.groupBy("path", F.col("source").alias("file_source")).agg(F.max("modified_at").alias("modified_at"))
                .withColumns({"before": F.lag("modified_at").over(path), "next": F.lead("file_source").over(path)}))
    there = (F.col("file_source") <= F.col("source")) & (F.col("next").isNull() | (F.col("next") > F.col("source")))
    # The first version of a file that a line waited for is always due.
    replaced = (F.col("file_source") > F.col("source")) & (F.col("first") | ~F.col("modified_at").eqNullSafe(F.col("before")))
    versions = versions.withColumn("first", F.row_number().over(path) == 1)
    return (with_blob_path(lines).join(versions, "path").where(there | replaced)
            .select("source", "line_no", "filename", "label", "path", "file_source", "modified_at",
                    F.greatest("source", "file_source").alias("delivery")))


@F.arrow_udf(T.BinaryType())
def framed_row(rows: pa.Array) -> pa.Array:
    """The framed Example of each row of a struct column, a feature per field."""
    return pa.array(frame_records(row_examples(rows)), pa.binary())


def null_inside_list(df: DataFrame) -> Column:
    """Whether any list of a row holds a null, for which records have no value."""
    found = F.lit(False)
    for field in df.schema:
        if isinstance(field.dataType, T.ArrayType):
            found = found | F.coalesce(F.exists(F.col(f"`{field.name}`"), lambda x: x.isNull()), F.lit(False))
    return found


_VALUES = (T.StringType, T.BinaryType, T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
           T.FloatType, T.DoubleType)


def row_records(df: DataFrame) -> DataFrame:
    """``df`` with ``record``: the framed Example of each row, with all columns as features.

    Text and binary become a bytes list, whole numbers and booleans an int64
    list, floating-point numbers a 32-bit float list; a null is left out.
    Columns of other types are an error: cast or drop them first.  Rows with a
    null inside a list must have been set aside (see ``null_inside_list``).
    """
    for field in df.schema:
        kind = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        if not isinstance(kind, _VALUES):
            raise TypeError(f"column {field.name}: no feature holds {field.dataType.simpleString()}")
    return df.withColumn("record", framed_row(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
