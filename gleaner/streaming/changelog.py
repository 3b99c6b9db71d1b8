"""Keyed tables kept current by streaming jobs, batch by batch.

Each micro-batch writes what it changed to its own batch-id folder (see
``batches``), so the cost of a batch follows its input, not the size of the
table.  Replaying a batch after a failure rewrites the same folder with the same
rows, so restarts neither lose nor double-count.  The table is what its batches
give together: the latest value of every key, or the sum of its counts.

So that reading doesn't go through every batch ever written, each eight batches
are merged into one folder, each eight of those into a larger one, and so on.  A
row is rewritten once for each level.  A merged folder gets its name only when it
is complete; until then, and after a crash, the folders below it are read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.streaming.batches import write_batch

#: Folders of one level that are merged into one of the next.
FAN_IN = 8

#: From rows with ``batch_id`` to one row per key, with the greatest batch_id of it.
Combine = Callable[[DataFrame], DataFrame]


def latest(keys: list[str], values: list[str]) -> Combine:
    """Each key's values from the last batch that has it."""
    def combine(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("v"))
        return last.select(*keys, "v.*")
    return combine


def total(keys: list[str], counts: list[str]) -> Combine:
    """Each key's counts added up over all batches."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts], F.max("batch_id").alias("batch_id"))


def _names(spark: SparkSession, table_dir: str) -> set[str]:
    place = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in files.listStatus(place)} if files.exists(place) else set()


def folders(names: set[str], start: int, end: int) -> list[str]:
    """The fewest folders that hold the batches from ``start`` to ``end``, the last not included."""
    found, at = [], start
    while at < end:
        size = 1
        while (at % (size * FAN_IN) == 0 and at + size * FAN_IN <= end
               and f"merged-{at}-{at + size * FAN_IN - 1}" in names):
            size *= FAN_IN
        found.append(f"batch_id={at}" if size == 1 else f"merged-{at}-{at + size - 1}")
        at += size
    return [name for name in found if name in names]


def read_changes(spark: SparkSession, table_dir: str, schema: T.StructType, start: int = 0, end: int | None = None) -> DataFrame:
    """What a range of batches (by default: all) changed, with ``batch_id``; merged ones as they were merged."""
    names = _names(spark, table_dir)
    end = end if end is not None else 1 + max((int(n[9:]) for n in names if re.fullmatch(r"batch_id=\d+", n)), default=-1)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    chosen = folders(names, start, end)
    rows = spark.createDataFrame([], full)
    for prefix in ("batch_id=", "merged-"):
        paths = [f"{table_dir}/{name}" for name in chosen if name.startswith(prefix)]
        if paths:
            reader = spark.read.schema(full)
            rows = rows.unionByName((reader.option("basePath", table_dir) if prefix == "batch_id=" else reader).parquet(*paths))
    return rows


def write_change(rows: DataFrame, table_dir: str, batch_id: int, combine: Combine) -> None:
    """Write a batch's rows, and merge the folders that it completes."""
    write_batch(rows, table_dir, batch_id)
    spark, size = rows.sparkSession, FAN_IN
    while (batch_id + 1) % size == 0:
        start = batch_id + 1 - size
        name = f"merged-{start}-{batch_id}"
        if name not in _names(spark, table_dir):
            hidden = f"{table_dir}/.{name}-{uuid.uuid4().hex}"
            merged = combine(read_changes(spark, table_dir, rows.schema, start, batch_id + 1))
            merged.write.parquet(hidden)
            path = spark._jvm.org.apache.hadoop.fs.Path
            path(hidden).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(hidden), path(f"{table_dir}/{name}"))
        size *= FAN_IN


def run_to_changelog(updates: DataFrame, table_dir: str, checkpoint: str, keys: list[str]) -> None:
    """Run the streaming aggregation ``updates`` over all available input.

    In ``update`` mode it emits, per micro-batch, the new value of every key that changed.
    """
    combine = latest(keys, [c for c in updates.columns if c not in keys])
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: write_change(batch, table_dir, batch_id, combine))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_values(spark: SparkSession, table_dir: str, schema: T.StructType,
                   keys: list[str]) -> DataFrame:
    """The latest value of every key across all batches."""
    values = [f.name for f in schema.fields if f.name not in keys]
    return latest(keys, values)(read_changes(spark, table_dir, schema)).select(*schema.fieldNames())
