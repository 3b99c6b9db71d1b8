"""Keyword queue jobs and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import queue as ops
from gleaner.plans.ingest import run_ingest
from gleaner.session import new_run_dir
from gleaner.sources.tables import read_table
from gleaner.streaming.queue import DrainPaths, drain_queue, drained_table, errors_table


def keyword_queue_drain(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Drain the queue as a stream into an append-only keyword table; returns the table."""
    paths = DrainPaths.under(folder or new_run_dir(spark, "queue_drain"))
    drain_queue(spark, root, paths)
    return drained_table(spark, paths)


def keyword_queue_drain_dlq(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Drain the queue and return its error table: faulty payloads and their first failing field."""
    paths = DrainPaths.under(folder or new_run_dir(spark, "queue_drain"), errors=True)
    drain_queue(spark, root, paths)
    return errors_table(spark, paths)


def product_ingest_from_queue(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Drain the queue first, then ingest the captured results of exactly those keywords."""
    paths = DrainPaths.under(new_run_dir(spark, "queue_drain"))
    drain_queue(spark, root, paths)
    keywords = drained_table(spark, paths).select("keyword_id").distinct()
    return run_ingest(spark, root, shard=None, keywords=keywords, **kwargs)


def queue_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Queued messages whose payload is not a usable keyword request."""
    return ops.payload_quarantine(read_table(spark, root, "keyword_queue"))


def queue_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Messages that arrived more than once."""
    return ops.redeliveries(read_table(spark, root, "keyword_queue"))


def queue_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Queued keywords that no successful search followed."""
    drained = ops.drained_keywords(read_table(spark, root, "keyword_queue"))
    return ops.backlog(drained, read_table(spark, root, "search_runs"))


def queue_to_search_latency(spark: SparkSession, root: str) -> DataFrame:
    """Wait from first queueing to first successful search, per day."""
    drained = ops.drained_keywords(read_table(spark, root, "keyword_queue"))
    return ops.search_latency(drained, read_table(spark, root, "search_runs"))


# Reference statements, for checking the Spark plans against DuckDB.
_TYPED = """
SELECT *,
       CASE WHEN t = 'OBJECT' AND json_type(payload, '$.keyword_id') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(payload, '$.keyword_id') AS BIGINT) IS NOT NULL
            THEN 'BIGINT' END AS kid_t,
       CASE WHEN t = 'OBJECT' THEN json_type(payload, '$.keyword') END AS kw_t,
       CASE WHEN t = 'OBJECT' THEN json_type(payload, '$.category') END AS cat_t,
       CASE WHEN t = 'OBJECT' AND json_type(payload, '$.index') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(payload, '$.index') AS BIGINT) IS NOT NULL
            THEN 'BIGINT' END AS idx_t
FROM (SELECT *, CASE WHEN payload <> '' AND json_valid(payload) THEN json_type(payload) END AS t
      FROM keyword_queue)
"""

DRAINED_SQL = f"""
SELECT DISTINCT msg_id, enqueued_at, CAST(json_extract(payload, '$.keyword_id') AS BIGINT) AS keyword_id,
  CASE WHEN kw_t = 'VARCHAR' THEN json_extract_string(payload, '$.keyword') END,
  CASE WHEN cat_t = 'VARCHAR' THEN json_extract_string(payload, '$.category') END,
  CASE WHEN idx_t = 'BIGINT' THEN CAST(json_extract(payload, '$.index') AS BIGINT) END
FROM ({_TYPED}) WHERE kid_t = 'BIGINT'
"""

QUEUE_PAYLOAD_QUARANTINE_SQL = f"""
SELECT DISTINCT msg_id, enqueued_at, payload,
  CASE WHEN t IS NULL THEN 'not_json' WHEN t <> 'OBJECT' THEN 'not_object' ELSE 'no_keyword_id' END
FROM ({_TYPED}) WHERE kid_t IS DISTINCT FROM 'BIGINT'
"""

QUEUE_ERRORS_SQL = f"""
WITH e AS (SELECT *, CASE WHEN t IS NULL THEN 'not_json' WHEN t <> 'OBJECT' THEN 'not_object' END AS why,
    CASE WHEN t <> 'OBJECT' OR t IS NULL THEN NULL
         WHEN kid_t IS DISTINCT FROM 'BIGINT' THEN 'keyword_id'
         WHEN coalesce(kw_t, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'keyword'
         WHEN coalesce(cat_t, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'category'
         WHEN coalesce(json_type(payload, '$.index'), 'NULL') <> 'NULL' AND idx_t IS DISTINCT FROM 'BIGINT' THEN 'index'
    END AS field FROM ({_TYPED}))
SELECT DISTINCT msg_id, enqueued_at, payload, coalesce(why, 'bad_field'), field
FROM e WHERE why IS NOT NULL OR field IS NOT NULL
"""

QUEUE_REDELIVERIES_SQL = """
SELECT msg_id, count(*) FROM keyword_queue GROUP BY msg_id HAVING count(*) >= 2
"""

QUEUE_BACKLOG_SQL = f"""
WITH d AS ({DRAINED_SQL}),
f AS (SELECT keyword_id, min(enqueued_at) AS first_enqueued_at, count(DISTINCT msg_id) AS messages
      FROM d GROUP BY keyword_id)
SELECT * FROM f WHERE NOT EXISTS (
  SELECT 1 FROM search_runs r WHERE r.keyword_id = f.keyword_id
  AND upper(trim(r.status)) = 'OK' AND r.searched_at >= f.first_enqueued_at)
"""

QUEUE_TO_SEARCH_LATENCY_SQL = f"""
WITH d AS ({DRAINED_SQL}),
f AS (SELECT keyword_id, min(enqueued_at) AS t0 FROM d GROUP BY keyword_id),
w AS (SELECT f.keyword_id, f.t0, min(r.searched_at) AS t1 FROM f JOIN search_runs r
      ON r.keyword_id = f.keyword_id AND upper(trim(r.status)) = 'OK' AND r.searched_at >= f.t0
      GROUP BY 1, 2)
SELECT CAST(t0 AS DATE), count(*), avg((epoch_us(t1) - epoch_us(t0)) / 1e6),
       max((epoch_us(t1) - epoch_us(t0)) / 1e6) FROM w GROUP BY 1
"""
