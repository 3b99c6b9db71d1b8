"""Reading the crawl's Parquet tables.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
root folder.  Reads are lazy, so filters and column selections applied later
reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gleaner.session import prepare

PRICE = T.StructType([
    T.StructField("amount", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("formatted_price", T.StringType()),
])

ITEM = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("detail_page_link", T.StringType()),
    T.StructField("l_image", T.StructType([T.StructField("url", T.StringType())])),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("brand", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("lowest_price", PRICE),
    T.StructField("highest_price", PRICE),
])

# Declared schemas of the crawl tables; reading with them keeps every job's
# input types fixed even when a file was written by another tool.
SCHEMAS = {
    "search_keywords": T.StructType([
        T.StructField("keyword_id", T.LongType()),
        T.StructField("index", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("search_index", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "keyword_queue": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "search_runs": T.StructType([
        T.StructField("search_id", T.LongType()),
        T.StructField("keyword_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("total_results", T.LongType()),
    ]),
    "search_hits": T.StructType([
        T.StructField("search_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("item", ITEM),
    ]),
    "product_snapshot": T.StructType(
        [T.StructField(n, T.StringType()) for n in (
            "product_no", "host_code", "host_group", "host_name", "host_url",
            "nation", "version_id", "name", "product_url", "main_image",
            "features", "asin", "brand")]
        + [T.StructField("price", PRICE)]),
    "image_manifest": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "image_blobs": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "image_deliveries": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "text_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "record_ids": T.StructType([
        T.StructField("record_id", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``, with its declared schema if known.

    Also readies the session (see ``session.prepare``), as several jobs run
    Python stages and depend on its settings.
    """
    prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def table_query(spark: SparkSession, query: str, **parameters) -> DataFrame:
    """The rows of a caller's query over catalog tables.

    ``:name`` in the query stands for the parameter of that name.  It is bound
    as a value, never pasted into the text, and reaches the scan as a filter.
    """
    prepare(spark)
    return spark.sql(query, args=parameters)


def store_bucketed(df: DataFrame, name: str, column: str, folder: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as the catalog table ``name``, in buckets by ``column``, and return it.

    Joins and groupings on that column then read each bucket where it is and
    shuffle only the other side.  Worth it for a large table that several jobs
    join on one key.  By default there are as many buckets as shuffle partitions.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, column).write.format("parquet").bucketBy(buckets, column).sortBy(column)
     .option("path", folder).saveAsTable(name))
    return df.sparkSession.table(name)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of newly arriving files.

    ``<name>.parquet`` and ``<name>-*.parquet`` under ``root`` can each be a file
    or a folder of files.  Files are picked up in arrival order; a checkpoint on
    the writing side remembers which ones were processed.
    """
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    For CPU-heavy per-row work (regular expressions over long texts, Python
    UDFs) on inputs stored in a few large files; inputs that already have
    enough partitions are left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
