"""Rows that must not get lost, and text that must not be taken for what it isn't."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gleaner.functions.products import features_json_from_text
from gleaner.functions.queue import decode_payload
from gleaner.functions.text import normalize_phrase, utc_day
from gleaner.operators.sketches import heavy_hitters
from gleaner.plans import ingest, text
from gleaner.sinks.tables import ValidationError, replace_tables
from gleaner.sources.tables import SCHEMAS, stream_table
from gleaner.streaming.queue import DrainPaths, drain_queue, drained_table

T0 = dt.datetime(2026, 5, 1, 12)


def _queue_file(spark, folder, ids, moment):
    # Made-up queue messages.
    rows = [(i, moment, f'{{"keyword_id": {i}, "keyword": "k{i}"}}') for i in ids]
    spark.createDataFrame(rows, SCHEMAS["keyword_queue"]).coalesce(1).write.mode("append").parquet(
        f"{folder}/keyword_queue.parquet")


def test_a_folder_table_streams_and_late_messages_stay(spark, scratch):
    paths = DrainPaths.under(f"{scratch}/out")
    _queue_file(spark, scratch, [1, 2, 2], T0)
    drain_queue(spark, scratch, paths)
    _queue_file(spark, scratch, [2, 3], T0 - dt.timedelta(days=9))
    drain_queue(spark, scratch, paths)
    assert sorted(r["msg_id"] for r in drained_table(spark, paths).collect()) == [1, 2, 3]


def test_stream_reads_single_files_too(spark, sf001):
    assert stream_table(spark, sf001, "search_runs").isStreaming


def test_one_bad_table_leaves_both_as_they_were(spark, scratch):
    required = spark.createDataFrame([(1,)], "a long").schema
    required.fields[0].nullable = False
    good, bad = spark.createDataFrame([(1,)], "a long"), spark.createDataFrame([(None,)], "a long")
    replace_tables(spark, scratch, [("safe_a", good, required), ("safe_b", good, required)])
    with pytest.raises(ValidationError):
        replace_tables(spark, scratch, [("safe_a", good.limit(0), required), ("safe_b", bad, required)])
    assert spark.table("safe_a").count() == spark.table("safe_b").count() == 1


def test_failed_search_scan_reads_the_image_alone(spark, sf001):
    from gleaner.operators.products import failed_search_ids
    from gleaner.sources.tables import read_table
    plan = failed_search_ids(read_table(spark, sf001, "search_hits"))._jdf.queryExecution().toString()
    read = plan[plan.rindex("ReadSchema"):]
    assert "l_image" in read and "title" not in read.split("\n")[0]


def test_payloads_are_one_json_object(spark):
    cases = {'{"keyword_id":1}': None, ' {"keyword_id":1} ': None, '{"keyword_id":1} x': "not_json", "[1]": "not_object",
             '{"keyword_id":1},{"keyword_id":2}': "not_json", '{"keyword_id":1,"x":1,"x":2}': None, "": "not_json", '{"keyword_id":"1"}': "no_keyword_id"}
    df = spark.createDataFrame([(c,) for c in cases], "p string").select("p", decode_payload(F.col("p")).alias("d"))
    assert {r["p"]: r["d"]["reason"] for r in df.collect()} == cases


def test_list_text_is_taken_literally(spark):
    cases = {"[u'a', None]": '["a",null]', "['a']": None, "[u'a',]": None, '["a"] x': None, '["a"]': '["a"]',
             "[u'a\nb']": '["a\\nb"]', "[]": "[]"}
    df = spark.createDataFrame([(c,) for c in cases], "t string").select("t", features_json_from_text(F.col("t")).alias("j"))
    assert {r["t"]: r["j"] for r in df.collect()} == cases


def test_days_are_utc_in_any_time_zone(spark):
    df = spark.createDataFrame([(0,), (1_777_593_599_999_999,), (1_777_593_600_000_000,), (-1,)], "m long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        days = [str(r[0]) for r in df.select(utc_day(F.timestamp_micros("m"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == ["1970-01-01", "2026-04-30", "2026-05-01", "1969-12-31"]


def test_separators_are_not_white_space():
    assert normalize_phrase("a\x1cb   c ") == "a\x1cb c"


def test_heavy_hitters_are_not_cut(spark):
    df = spark.range(6000).select((F.col("id") % 5000).alias("v"))
    assert heavy_hitters(df, "v", 1 / 6100, "n").count() == 5000
    with pytest.raises(ValueError):
        heavy_hitters(df, "v", 1e-7, "n")


def test_word_job_keeps_its_metrics(spark, scratch):
    lines = spark.createDataFrame([("to be",), ("",)], "line string")
    text.run_word_count_job(lines, f"{scratch}/counts")
    kept = spark.read.parquet(f"{scratch}/counts_metrics").first()
    assert (kept["lines"], kept["empty_lines"], kept["words"], kept["word_lengths"]) == (2, 1, 2, 4)


def test_shard_scan_without_a_shard_reads_all(spark, sf001):
    everything = spark.read.parquet(f"{sf001}/search_keywords.parquet").count()
    assert ingest.keyword_shard_scan(spark, sf001).count() == everything
