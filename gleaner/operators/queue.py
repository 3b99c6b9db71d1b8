"""The keyword queue: decoding, de-duplication and delivery reports.

Delivery is at least once, and copies of a message are identical rows, so a
message is identified by ``msg_id`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import utc_day
from gleaner.functions.queue import decode_payload, payload_fault
from gleaner.operators.searches import is_ok, lag_seconds

DRAINED_COLUMNS = ["msg_id", "enqueued_at", "keyword_id", "keyword", "category", "index"]


def decode_messages(queue: DataFrame) -> DataFrame:
    """Queue rows with the decoded payload in column ``d``."""
    return queue.withColumn("d", decode_payload(F.col("payload")))


def valid_keywords(decoded: DataFrame) -> DataFrame:
    """Typed keyword rows of valid payloads (copies not removed)."""
    return (decoded.where("d.valid")
            .select("msg_id", "enqueued_at", "d.keyword_id", "d.keyword", "d.category", "d.index"))


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """Invalid payloads with the reason, for the quarantine table."""
    return (decoded.where(~F.col("d.valid"))
            .select("msg_id", "enqueued_at", "payload", F.col("d.reason").alias("reason")))


def payload_errors(queue: DataFrame) -> DataFrame:
    """Messages with anything wrong in their payload, with the first field at fault.

    A message whose ``keyword_id`` is good is drained all the same.
    """
    return (queue.select("msg_id", "enqueued_at", "payload", payload_fault(F.col("payload")).alias("fault"))
            .where("fault IS NOT NULL").select("msg_id", "enqueued_at", "payload", "fault.reason", "fault.field"))


def drained_keywords(queue: DataFrame) -> DataFrame:
    """Each valid message once: the batch form of the queue drain."""
    return valid_keywords(decode_messages(queue)).dropDuplicates(["msg_id"])


def payload_quarantine(queue: DataFrame) -> DataFrame:
    """Each invalid message once, with why it cannot be used."""
    return invalid_messages(decode_messages(queue)).dropDuplicates(["msg_id"])


def redeliveries(queue: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their number of deliveries."""
    return (queue.groupBy("msg_id").agg(F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") >= 2))


def first_enqueued(drained: DataFrame) -> DataFrame:
    """Per drained keyword: earliest enqueued_at and number of messages."""
    return drained.groupBy("keyword_id").agg(
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.count_distinct("msg_id").alias("messages"))


def backlog(drained: DataFrame, runs: DataFrame) -> DataFrame:
    """Drained keywords with no OK search at or after their first enqueue time.

    Runs are reduced to the latest OK searched_at per keyword before the
    join, so a hot keyword contributes one row.
    """
    last_ok = (runs.where(is_ok()).groupBy("keyword_id")
               .agg(F.max("searched_at").alias("last_ok")))
    first = first_enqueued(drained)
    return (first.join(last_ok, "keyword_id", "left")
            .where(F.col("last_ok").isNull() | (F.col("last_ok") < F.col("first_enqueued_at")))
            .select("keyword_id", "first_enqueued_at", "messages"))


def search_latency(drained: DataFrame, runs: DataFrame) -> DataFrame:
    """Per UTC day of first enqueue: keywords served, mean and max wait in seconds."""
    first = first_enqueued(drained).select("keyword_id", "first_enqueued_at")
    ok_runs = runs.where(is_ok()).select("keyword_id", "searched_at")
    served = (first.join(ok_runs, "keyword_id")
              .where(F.col("searched_at") >= F.col("first_enqueued_at"))
              .groupBy("keyword_id", "first_enqueued_at")
              .agg(F.min("searched_at").alias("first_ok")))
    wait = lag_seconds(F.col("first_ok"), F.col("first_enqueued_at"))
    return (served.select(utc_day("first_enqueued_at").alias("day"), wait.alias("wait"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("keywords"),
                                F.avg("wait").alias("mean_wait_s"),
                                F.max("wait").alias("max_wait_s")))
