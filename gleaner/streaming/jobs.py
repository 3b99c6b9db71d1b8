"""Streaming jobs over arriving files.

Every job reads its source folder as a stream with a checkpoint and runs
with ``availableNow``: it processes whatever has arrived, then stops, and the
next run resumes from the checkpoint.  Lateness allowances bound the state
each aggregation keeps: a key's state is dropped once the watermark passes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.text import utc_day
from gleaner.operators import text as text_ops
from gleaner.operators.products import HostInfo, failed_search_ids, normalize_products
from gleaner.operators.products import drop_failed_searches, hits_of_runs
from gleaner.operators.searches import is_ok
from gleaner.sources.tables import read_table, stream_table
from gleaner.sources.text import lines_of_bodies
from gleaner.streaming.batches import read_batches, write_batch
from gleaner.streaming.changelog import current_values, read_changes, run_to_changelog, total, write_change


@dataclass(frozen=True)
class StreamPaths:
    table: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        return cls(f"{folder}/table", f"{folder}/_checkpoint")


WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("count", T.LongType())])


def stream_word_counts(spark: SparkSession, source_dir: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep word counts over arriving text files current; returns the counts table.

    The state holds one count per distinct word; each batch writes only the
    words whose count changed.
    """
    files = stream_table(spark, source_dir, "text_files", max_files_per_trigger)
    counts = text_ops.word_count(text_ops.tokens(lines_of_bodies(files)))
    run_to_changelog(counts, paths.table, paths.checkpoint, ["word"])
    return current_values(spark, paths.table, WORD_COUNT_SCHEMA, ["word"])


METRICS_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in (
    "lines", "empty_lines", "words", "word_lengths", "min_len", "max_len")])


def stream_text_metrics(spark: SparkSession, source_dir: str, paths: StreamPaths,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts and the word job's metrics for every batch of arriving files; returns the metrics' totals.

    Metrics are observed while a batch's counts are written, so its text is
    read once.  Both are kept by batch id: the counts in ``paths.table`` (see
    ``counted_words``), the metrics in ``batch_metrics``.
    """
    combine = total(["word"], ["count"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts, metrics = text_ops.observed_counts(lines_of_bodies(batch))
        write_change(counts, paths.table, batch_id, combine)
        found = metrics(read_changes(batch.sparkSession, paths.table, WORD_COUNT_SCHEMA, batch_id, batch_id + 1))
        row = [tuple(found[c] for c in METRICS_SCHEMA.fieldNames())]
        write_batch(batch.sparkSession.createDataFrame(row, METRICS_SCHEMA), f"{paths.table}_metrics", batch_id)

    query = (stream_table(spark, source_dir, "text_files", max_files_per_trigger)
             .writeStream.foreachBatch(publish).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return text_ops.total_metrics(batch_metrics(spark, paths))


def batch_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The metrics of each batch of text files, one row per batch."""
    return read_batches(spark, f"{paths.table}_metrics", METRICS_SCHEMA)


def counted_words(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Word counts over all batches of ``stream_text_metrics``."""
    return total(["word"], ["count"])(read_changes(spark, paths.table, WORD_COUNT_SCHEMA)).select("word", "count")


ARRIVALS_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                T.StructField("window_end", T.TimestampType()),
                                T.StructField("messages", T.LongType())])


def stream_queue_arrivals(spark: SparkSession, source_dir: str, paths: StreamPaths,
                          lateness: str = "48 hours", window: str = "1 hour",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct queued messages per hour of enqueue time, redeliveries counted once.

    The aggregation runs in append mode: a window is written exactly once,
    when the watermark (latest enqueue time minus ``lateness``) has passed
    its end, so no later row can change it.  When the input is exhausted,
    the windows still open are read from the query's state store, giving the
    final counts over all input without waiting for more data.
    """
    queue = (stream_table(spark, source_dir, "keyword_queue", max_files_per_trigger)
             .withWatermark("enqueued_at", lateness)
             .dropDuplicates(["msg_id", "enqueued_at"]))
    counts = (queue.groupBy(F.window("enqueued_at", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages"))
    query = (counts.writeStream.outputMode("append")
             .foreachBatch(lambda batch, batch_id: write_batch(batch, paths.table, batch_id))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    final = read_batches(spark, paths.table, ARRIVALS_SCHEMA)
    return final.unionByName(open_windows(spark, paths.checkpoint))


def has_committed(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the query of a checkpoint has completed any batch."""
    commits = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    files = commits.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(commits) and any(f.getPath().getName().isdigit() for f in files.listStatus(commits))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows of the arrivals aggregation not yet emitted, with their counts so far.

    There are none before the first completed batch; after it, state that can't
    be read is an error.
    """
    if not has_committed(spark, checkpoint):
        return spark.createDataFrame([], ARRIVALS_SCHEMA)
    operators = spark.read.format("state-metadata").load(checkpoint).collect()
    aggregation = [r.operatorId for r in operators if r.operatorName == "stateStoreSave"]
    if not aggregation:
        raise RuntimeError(f"{checkpoint} has completed batches but no state of the arrivals aggregation")
    state = (spark.read.format("statestore").option("operatorId", aggregation[0])
             .load(checkpoint))
    key = state.schema["key"].dataType.fields[0].name
    return state.select(F.col(f"key.{key}.start").alias("window_start"),
                        F.col(f"key.{key}.end").alias("window_end"),
                        F.col("value.count").cast("bigint").alias("messages"))


RUNS_PER_DAY_SCHEMA = T.StructType([T.StructField("keyword_id", T.LongType()),
                                    T.StructField("day", T.DateType()),
                                    T.StructField("runs", T.LongType()),
                                    T.StructField("ok_runs", T.LongType())])


def stream_runs_per_keyword(spark: SparkSession, source_dir: str, paths: StreamPaths,
                            lateness: str = "6 days",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Search runs and OK runs per keyword and UTC day of searched_at, as captured."""
    runs = (stream_table(spark, source_dir, "search_runs", max_files_per_trigger)
            .withWatermark("searched_at", lateness))
    counts = (runs.groupBy("keyword_id", F.window("searched_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("runs"), F.count_if(is_ok()).alias("ok_runs"))
              .select("keyword_id", utc_day(F.col("w.start")).alias("day"), "runs", "ok_runs"))
    run_to_changelog(counts, paths.table, paths.checkpoint, ["keyword_id", "day"])
    return current_values(spark, paths.table, RUNS_PER_DAY_SCHEMA, ["keyword_id", "day"])


#: Runs in a micro-batch up to which their ids are looked up one by one.
FEW_RUNS = 2_000


def hits_near_runs(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """``hits`` without most of those that belong to no run of a micro-batch, skipped before they are read.

    The ids of a few runs are listed in the filter: from a table in buckets by
    search_id only their buckets are read.  For more runs the filter is the
    range of ids, which skips row groups by their statistics.
    """
    few = [r["search_id"] for r in runs.select("search_id").limit(FEW_RUNS + 1).collect()]
    if len(few) <= FEW_RUNS:
        return hits.where(F.col("search_id").isin(few))
    bounds = runs.agg(F.min("search_id").alias("lo"), F.max("search_id").alias("hi")).first()
    return hits.where(F.col("search_id").between(bounds["lo"], bounds["hi"]))


def stream_products(spark: SparkSession, source_dir: str, hits_root: str, paths: StreamPaths,
                    host: HostInfo = HostInfo(), max_files_per_trigger: int | None = None,
                    hits_table: str | None = None) -> DataFrame:
    """Append the products of every usable captured run; returns the products table.

    Runs arrive in capture order; each micro-batch of runs is joined to the
    hits table on search_id (the small batch side is broadcast by adaptive
    execution after its size is measured), failed runs are dropped, and the
    products are written to the batch's own folder.  Hits are read from the
    catalog table ``hits_table``, if it is given: store them in buckets (see
    ``store_bucketed``), and a small batch reads few of them.
    """
    runs = stream_table(spark, source_dir, "search_runs", max_files_per_trigger)
    hits = spark.table(hits_table) if hits_table else read_table(spark, hits_root, "search_hits")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch_runs = batch.select("search_id", "searched_at").persist()
        my_hits = hits_of_runs(hits_near_runs(hits, batch_runs), batch_runs)
        good = drop_failed_searches(my_hits, failed_search_ids(my_hits))
        products = normalize_products(good.join(batch_runs, "search_id"), host,
                                      keep=["search_id", "searched_at"])
        write_batch(products, paths.table, batch_id)
        batch_runs.unpersist()

    query = (runs.writeStream.foreachBatch(publish)
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, paths.table, PRODUCT_STREAM_SCHEMA)


def _product_stream_schema() -> T.StructType:
    from gleaner.sources.tables import PRICE
    s = T.StringType()
    fields = [("search_id", T.LongType()), ("searched_at", T.TimestampType()),
              ("asin", s), ("title", s), ("detail_page_link", s),
              ("l_image", T.StructType([T.StructField("url", s)])), ("features", s),
              ("brand", s), ("price", PRICE), ("lowest_price", PRICE), ("highest_price", PRICE),
              ("name", s), ("host_url", s), ("host_code", s), ("host_group", s),
              ("host_name", s), ("product_no", s), ("main_image", s), ("version_id", s),
              ("product_url", s), ("nation", s)]
    return T.StructType([T.StructField(n, t) for n, t in fields])


PRODUCT_STREAM_SCHEMA = _product_stream_schema()
