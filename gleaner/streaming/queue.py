"""Draining the keyword queue into an append-only keyword table.

The queue arrives as Parquet files of ``msg_id, enqueued_at, payload``.  A
streaming query decodes each message, drops redelivered copies (same
``msg_id``), and appends valid keyword rows to one table and invalid payloads
to a quarantine table.  Every id is remembered, so no message is dropped for
being late and none is taken twice; sessions from ``build_session`` keep that
state on disk.
The checkpoint makes stopping and restarting lose or repeat nothing, and
``availableNow`` stops the query when the queue is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gleaner.operators.queue import decode_messages, invalid_messages, payload_errors, valid_keywords
from gleaner.sources.tables import stream_table
from gleaner.streaming.batches import read_batches, write_batch

DRAINED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("keyword_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("index", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ERRORS_SCHEMA = T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField("field", T.StringType())])


@dataclass(frozen=True)
class DrainPaths:
    """Where a drain keeps its output tables and its checkpoint.

    ``errors`` is optional: a table of every faulty payload, also of those
    that are drained, with the first field at fault.
    """

    table: str
    quarantine: str
    checkpoint: str
    errors: str | None = None

    @classmethod
    def under(cls, folder: str, errors: bool = False) -> "DrainPaths":
        return cls(f"{folder}/keywords", f"{folder}/quarantine", f"{folder}/_checkpoint", f"{folder}/errors" if errors else None)


def drain_queue(spark: SparkSession, source_dir: str, paths: DrainPaths,
                max_files_per_trigger: int | None = None,
                source_name: str = "keyword_queue") -> None:
    """Drain every queue file available now; returns when the queue is empty."""
    messages = (stream_table(spark, source_dir, source_name, max_files_per_trigger)
                .dropDuplicates(["msg_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        try:
            write_batch(valid_keywords(decoded), paths.table, batch_id)
            write_batch(invalid_messages(decoded), paths.quarantine, batch_id)
            if paths.errors:
                write_batch(payload_errors(decoded), paths.errors, batch_id)
        finally:
            decoded.unpersist()

    query = (messages.writeStream.foreachBatch(publish)
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def drained_table(spark: SparkSession, paths: DrainPaths) -> DataFrame:
    return read_batches(spark, paths.table, DRAINED_SCHEMA)


def quarantine_table(spark: SparkSession, paths: DrainPaths) -> DataFrame:
    return read_batches(spark, paths.quarantine, QUARANTINE_SCHEMA)


def errors_table(spark: SparkSession, paths: DrainPaths) -> DataFrame:
    return read_batches(spark, paths.errors, ERRORS_SCHEMA)
