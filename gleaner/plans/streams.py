"""Streaming jobs over the crawl tables' folder, as runnable queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.session import new_run_dir
from gleaner.streaming import jobs


def word_count_streaming(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running word counts over text files as they arrive."""
    paths = jobs.StreamPaths.under(folder or new_run_dir(spark, "word_count_stream"))
    return jobs.stream_word_counts(spark, root, paths)


def text_metrics_streaming(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The word job's metrics over text files as they arrive: the totals so far."""
    paths = jobs.StreamPaths.under(folder or new_run_dir(spark, "text_metrics_stream"))
    return jobs.stream_text_metrics(spark, root, paths)


def queue_arrivals_per_hour(spark: SparkSession, root: str, folder: str | None = None
                            ) -> DataFrame:
    """Queued requests per hour of enqueue time, each message once."""
    paths = jobs.StreamPaths.under(folder or new_run_dir(spark, "queue_arrivals"))
    return jobs.stream_queue_arrivals(spark, root, paths)


def runs_per_keyword_stream(spark: SparkSession, root: str, folder: str | None = None
                            ) -> DataFrame:
    """Search runs per keyword and day as captured rows arrive."""
    paths = jobs.StreamPaths.under(folder or new_run_dir(spark, "runs_per_keyword"))
    return jobs.stream_runs_per_keyword(spark, root, paths)


def product_ingest_stream(spark: SparkSession, root: str, folder: str | None = None
                          ) -> DataFrame:
    """Products appended per usable captured run."""
    paths = jobs.StreamPaths.under(folder or new_run_dir(spark, "product_stream"))
    return jobs.stream_products(spark, root, root, paths)


# Reference statements, for checking the streaming results against DuckDB.
QUEUE_ARRIVALS_PER_HOUR_SQL = """
WITH m AS (SELECT DISTINCT msg_id, enqueued_at FROM keyword_queue)
SELECT date_trunc('hour', enqueued_at) AS s, date_trunc('hour', enqueued_at) + INTERVAL 1 HOUR,
       count(*) FROM m GROUP BY 1
"""

RUNS_PER_KEYWORD_STREAM_SQL = """
SELECT keyword_id, CAST(searched_at AS DATE), count(*),
       count(*) FILTER (WHERE upper(trim(status)) = 'OK') FROM search_runs GROUP BY 1, 2
"""

WORD_COUNT_SQL = """
WITH f AS (SELECT path, string_split(body, chr(10)) AS parts FROM text_files),
l AS (SELECT regexp_replace(unnest(CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts)-1]
                                        ELSE parts END), chr(13) || '$', '') AS line FROM f),
w AS (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM l)
SELECT word, count(*) FROM w GROUP BY word
"""

PRODUCT_INGEST_STREAM_SQL = """
WITH failed AS (SELECT DISTINCT search_id FROM search_hits WHERE item IS NULL OR item.l_image IS NULL)
SELECT r.search_id, r.searched_at, item.asin, item.title, item.detail_page_link, item.l_image,
       CAST(to_json(item.features) AS VARCHAR), item.brand, item.price, item.lowest_price,
       item.highest_price, item.title, 'https://www.amazon.com', 'aaa', 'bbb', 'amazon',
       item.asin, item.l_image.url, 'version_xxx', item.detail_page_link, 'us'
FROM search_runs r JOIN search_hits h USING (search_id)
WHERE r.search_id NOT IN (SELECT search_id FROM failed)
"""

TEXT_METRICS_SQL = f"""
WITH f AS (SELECT string_split(body, chr(10)) AS parts FROM text_files),
l AS (SELECT regexp_replace(unnest(CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts)-1]
                                        ELSE parts END), chr(13) || '$', '') AS line FROM f),
w AS (SELECT length(unnest(regexp_extract_all(line, '[A-Za-z'']+'))) AS n FROM l)
SELECT (SELECT count(*) FROM l),
       (SELECT count(*) FROM l WHERE regexp_full_match(line,
          '[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]*')),
       count(*), CAST(coalesce(sum(n), 0) AS BIGINT), min(n), max(n), avg(n), CAST(floor(avg(n)) AS BIGINT) FROM w
"""
