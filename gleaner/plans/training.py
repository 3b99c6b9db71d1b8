"""Training-set export: manifest + image files -> sharded TFRecord files."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import training as ops
from gleaner.session import make_folder, new_run_dir, unique_name
from gleaner.sinks import tfrecord
from gleaner.sinks.tables import replace_table
from gleaner.sources.blobs import list_files, with_contents
from gleaner.sources.tables import read_table
from gleaner.sources.text import lines_with_source


class ExportError(ValueError):
    """The manifest has unusable lines or names missing files; nothing was written."""


@dataclass
class ExportResult:
    rows: DataFrame
    output_dir: str


def rejected_entries(manifest: DataFrame, blobs: DataFrame) -> DataFrame:
    """Bad manifest lines and entries naming missing files, with the reason."""
    parsed = ops.parse_manifest(manifest)
    missing = (ops.missing_files(parsed, blobs)
               .join(manifest.select("source", "line_no", "line"), ["source", "line_no"])
               .select("source", "line_no", "line", F.lit("missing_file").alias("reason")))
    return ops.manifest_rejects(manifest).unionByName(missing)


def export_training_set(spark: SparkSession, manifest: DataFrame, blobs: DataFrame,
                        output_dir: str, *, strict: bool = True, prefix: str = "cifar-10",
                        reject_table: str | None = None, location_root: str | None = None
                        ) -> ExportResult:
    """Write labelled feature records as ``<prefix>-*.tfrecord`` shards in ``output_dir``.

    Every line and file is validated first.  With ``strict`` any bad line or
    missing file raises ExportError before anything is written; otherwise
    they go to ``reject_table`` and the usable entries are exported.  Shards
    are published only when all of them are complete, and take the place of
    those that an earlier export to ``output_dir`` published.
    """
    rejects = rejected_entries(manifest, blobs)
    if strict:
        bad = rejects.groupBy("reason").count().collect()
        if bad:
            raise ExportError("manifest is not usable: "
                              + ", ".join(f"{r['count']} {r['reason']}" for r in bad))
    else:
        replace_table(spark, rejects, reject_table or unique_name("export_rejects"),
                      location_root or new_run_dir(spark, "tables"))
    labelled = ops.attach_blobs(ops.parse_manifest(manifest), blobs)
    write_records(ops.feature_records(labelled), output_dir, prefix)
    return ExportResult(ops.export_rows(labelled), output_dir)


def write_records(records: DataFrame, output_dir: str, prefix: str, mode: str = "overwrite", **options: str) -> None:
    """Write the ``record`` column as shard files and publish them together."""
    tfrecord.register(records.sparkSession)
    (records.select("record").write.format("tfrecord").option("prefix", prefix).options(**options)
     .mode(mode).save(output_dir))


def export_image_folder(spark: SparkSession, manifests: str, image_dir: str, output_dir: str, *,
                        strict: bool = True, prefix: str = "cifar-10", reject_table: str | None = None,
                        location_root: str | None = None) -> ExportResult:
    """The export from files on storage: manifests at a path or glob, images in a folder.

    The folder's listing tells which files exist; only files that a manifest
    names are read, each in the task that encodes it.  Their records are
    kept as a table beside the shards, so that no file is fetched twice.
    ``strict`` and the reject table are as in ``export_training_set``.
    """
    scratch = new_run_dir(spark, "image_export")
    ops.entries_with_files(lines_with_source(spark, manifests), list_files(spark, image_dir)).write.parquet(f"{scratch}/entries")
    entries = spark.read.parquet(f"{scratch}/entries")
    rejects = entries.where("reason IS NOT NULL").select("source", "line", "reason")
    if strict:
        bad = rejects.groupBy("reason").count().collect()
        if bad:
            raise ExportError("manifest is not usable: " + ", ".join(f"{r['count']} {r['reason']}" for r in bad))
    else:
        replace_table(spark, rejects, reject_table or unique_name("export_rejects"), location_root or f"{scratch}/tables")
    named = entries.where("reason IS NULL").select("filename", "label", F.col("filename").alias("path"))
    records = ops.feature_records(with_contents(named, image_dir))
    (records.select("filename", "label", F.octet_length("content").cast("bigint").alias("content_length"),
                    F.md5("content").alias("content_md5"), "record").write.parquet(f"{scratch}/records"))
    stored = spark.read.parquet(f"{scratch}/records")
    write_records(stored, output_dir, prefix)
    return ExportResult(stored.drop("record"), output_dir)


def export_delivery(spark: SparkSession, manifest: DataFrame, files: DataFrame, delivery: str, output_dir: str,
                    prefix: str = "cifar-10") -> None:
    """Export what a delivery of manifest lines and image files makes due, as new shards.

    ``manifest`` (source, line_no, line) and ``files`` (source, path,
    modified_at, content) hold everything that has arrived; ``source`` names
    the delivery, and deliveries come in its order.  What was exported, the
    delivery's bad lines and its shards become visible in one step, with the
    list of published shards.  So a run that stops leaves no trace that
    counts, and a delivery that was exported is not exported again.
    """
    done = _deliveries(output_dir)
    if any(d["delivery"] == delivery for d in done):
        return
    exported = _exported(spark, done)
    due = ops.due_exports(ops.parse_manifest(manifest), files.select("source", "path", "modified_at"), exported, delivery)
    place = new_run_dir(spark, "delivery")
    due.withColumns({"delivery": F.lit(delivery), "at": F.lit(len(done)).cast("bigint")}).write.parquet(f"{place}/exported")
    ops.manifest_rejects(manifest.where(F.col("source") == delivery)).write.parquet(f"{place}/rejects")
    note = json.dumps({"delivery": delivery, "exported": f"{place}/exported", "rejects": f"{place}/rejects"})
    contents = _with_delivered(spark.read.parquet(f"{place}/exported"), files)
    write_records(ops.feature_records(contents), output_dir, prefix, mode="append", note=note)


def export_deliveries(spark: SparkSession, manifest: DataFrame, files: DataFrame, deliveries: list[str], output_dir: str,
                      prefix: str = "cifar-10") -> None:
    """Export several deliveries that wait, each as ``export_delivery`` does, in the order of their names.

    What each makes due is worked out for all of them at once, so that many
    deliveries don't read all lines and files many times.  They are still
    published one after another; a run that stops goes on with the next.
    """
    done = _deliveries(output_dir)
    names = {d["delivery"] for d in done}
    waiting = sorted(set(deliveries) - names, key=str.encode)
    if names and waiting and waiting[0].encode() < max(name.encode() for name in names):
        # One came late, so what is due depends on what was exported meanwhile.
        for delivery in waiting:
            export_delivery(spark, manifest, files, delivery, output_dir, prefix)
        return
    if not waiting:
        return
    place = new_run_dir(spark, "deliveries")
    order = F.broadcast(spark.createDataFrame([(name, len(done) + i) for i, name in enumerate(waiting)], "delivery string, at long"))
    due = ops.all_due_exports(ops.parse_manifest(manifest), files.select("source", "path", "modified_at")).join(order, "delivery")
    parts = due.select("*", F.col("at").alias("part")).repartition("part", F.pmod(F.xxhash64("path"), F.lit(8)))
    parts.write.partitionBy("part").parquet(f"{place}/exported")
    rejects = ops.manifest_rejects(manifest).join(order.withColumnsRenamed({"delivery": "source", "at": "part"}), "source")
    rejects.write.partitionBy("part").parquet(f"{place}/rejects")
    exported = spark.read.schema(f"{_EXPORTED}, part long").parquet(f"{place}/exported")
    records = ops.feature_records(_with_delivered(exported, files)).select("part", "record")
    records.repartition("part", F.pmod(F.xxhash64("record"), F.lit(8))).write.partitionBy("part").parquet(f"{place}/records")
    # A delivery may have no bad line, or make nothing due; its folder is then empty.
    for at, delivery in enumerate(waiting, len(done)):
        found = {kind: f"{place}/{kind}/part={at}" for kind in ("exported", "rejects", "records")}
        for folder in found.values():
            make_folder(folder)
        note = json.dumps({"delivery": delivery, "exported": found["exported"], "rejects": found["rejects"]})
        write_records(spark.read.schema("record binary").parquet(found["records"]), output_dir, prefix, mode="append", note=note)


def _deliveries(output_dir: str) -> list[dict]:
    return [json.loads(export["note"]) for export in tfrecord.exports(output_dir)]


_EXPORTED = ("source string, line_no bigint, filename string, label bigint, path string, file_source string, "
             "modified_at timestamp, delivery string, at bigint")


def _exported(spark: SparkSession, deliveries: list[dict]) -> DataFrame:
    if not deliveries:
        return spark.createDataFrame([], _EXPORTED)
    return spark.read.schema(_EXPORTED).parquet(*[d["exported"] for d in deliveries])


def _with_delivered(exported: DataFrame, files: DataFrame) -> DataFrame:
    """Exported lines with the bytes of the file version that each was exported with."""
    return exported.join(_versions(files, F.col("content")), ["path", "file_source"])


def _versions(files: DataFrame, *columns: Column) -> DataFrame:
    return files.select("path", F.col("source").alias("file_source"), *columns).dropDuplicates(["path", "file_source"])


def delivered_records(spark: SparkSession, files: DataFrame, output_dir: str) -> DataFrame:
    """One row for each record that deliveries exported to ``output_dir``."""
    contents = _versions(files, F.octet_length("content").cast("bigint").alias("content_length"), F.md5("content").alias("content_md5"))
    return (_exported(spark, _deliveries(output_dir)).join(contents, ["path", "file_source"])
            .select("delivery", "source", "line_no", "filename", "label", "content_length", "content_md5"))


def delivery_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Manifest lines of all exported deliveries that can't be used, with the reason."""
    return spark.read.schema("source string, line_no bigint, line string, reason string").parquet(
        *[d["rejects"] for d in _deliveries(output_dir)])


def training_export_incremental(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Every delivery exported in turn: only lines that are new or whose image was replaced."""
    output_dir = output_dir or new_run_dir(spark, "delivered_exports")
    manifest, files = read_table(spark, root, "image_manifest"), read_table(spark, root, "image_deliveries")
    sources = manifest.select("source").union(files.select("source")).distinct().collect()
    export_deliveries(spark, manifest, files, [r["source"] for r in sources], output_dir)
    return delivered_records(spark, files, output_dir)


def export_rows_of_table(df: DataFrame, output_dir: str, *, prefix: str = "part", reject_table: str | None = None,
                         location_root: str | None = None) -> DataFrame:
    """Write each row of a table as a feature record, and return the rows with their ``record``.

    Rows with a null inside a list can't be encoded and go to ``reject_table``.
    """
    spark = df.sparkSession
    bad = ops.null_inside_list(df)
    replace_table(spark, df.where(bad), reject_table or unique_name("record_rejects"), location_root or new_run_dir(spark, "tables"))
    records = ops.row_records(df.where(~bad))
    write_records(records, output_dir, prefix)
    return records


def table_feature_records(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Embeddings with all their columns as feature records: each record's size and MD5."""
    records = export_rows_of_table(read_table(spark, root, "embeddings"), output_dir or new_run_dir(spark, "table_records"))
    return records.select("vec_id", F.octet_length("record").cast("bigint").alias("record_length"), F.md5("record").alias("record_md5"))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "image_manifest"), read_table(spark, root, "image_blobs")


def training_export(spark: SparkSession, root: str, strict: bool = True,
                    output_dir: str | None = None) -> DataFrame:
    """Export the crawl's manifest and image files as TFRecord shards."""
    manifest, blobs = _inputs(spark, root)
    output_dir = output_dir or new_run_dir(spark, "training_export")
    return export_training_set(spark, manifest, blobs, output_dir, strict=strict).rows


def training_export_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The export with unusable entries set aside in a reject table instead of failing."""
    return training_export(spark, root, strict=False)


def manifest_parse(spark: SparkSession, root: str) -> DataFrame:
    """Manifest lines parsed into filename and integer label."""
    return ops.parse_manifest(read_table(spark, root, "image_manifest"))


def manifest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Manifest lines the export would fail on."""
    return ops.manifest_rejects(read_table(spark, root, "image_manifest"))


def manifest_missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Parsed entries whose image file does not exist."""
    manifest, blobs = _inputs(spark, root)
    return ops.missing_files(ops.parse_manifest(manifest), blobs)


def unlisted_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Image files that no parsed manifest line names."""
    manifest, blobs = _inputs(spark, root)
    return ops.unlisted_blobs(ops.parse_manifest(manifest), blobs)


def attach_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Parsed manifest entries with their files: filename, label, length and MD5 of the bytes."""
    manifest, blobs = _inputs(spark, root)
    return ops.export_rows(ops.attach_blobs(ops.parse_manifest(manifest), blobs))


def feature_record_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Size and MD5 of each framed feature record."""
    manifest, blobs = _inputs(spark, root)
    labelled = ops.attach_blobs(ops.parse_manifest(manifest), blobs)
    return ops.record_digest(ops.feature_records(labelled))


# Reference statements, for checking the Spark plans against DuckDB.
MANIFEST_PARSE_SQL = """
WITH s AS (SELECT source, line_no, line, string_split(line, ',') AS f FROM image_manifest)
SELECT source, line_no, f[1] AS filename,
       CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) AS label
FROM s WHERE len(f) >= 2 AND regexp_full_match(f[2], '\\s*[+-]?[0-9]+\\s*')
  AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) IS NOT NULL
"""

MANIFEST_REJECTS_SQL = f"""
SELECT source, line_no, line, CASE WHEN position(',' IN line) = 0 THEN 'no_label' ELSE 'bad_label' END
FROM image_manifest WHERE (source, line_no) NOT IN (SELECT (source, line_no) FROM ({MANIFEST_PARSE_SQL}))
"""

MANIFEST_MISSING_FILES_SQL = f"""
SELECT source, line_no, filename FROM ({MANIFEST_PARSE_SQL}) p
WHERE 'data/images/' || filename NOT IN (SELECT path FROM image_blobs)
"""

UNLISTED_BLOBS_SQL = f"""
SELECT path, length FROM image_blobs
WHERE path NOT IN (SELECT 'data/images/' || filename FROM ({MANIFEST_PARSE_SQL}))
"""

TRAINING_EXPORT_SQL = f"""
SELECT p.filename, p.label, CAST(octet_length(b.content) AS BIGINT), md5(b.content)
FROM ({MANIFEST_PARSE_SQL}) p JOIN image_blobs b ON b.path = 'data/images/' || p.filename
"""
