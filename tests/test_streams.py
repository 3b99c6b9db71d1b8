import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gleaner.plans import queue, streams
from gleaner.sources.tables import read_table, store_bucketed
from gleaner.streaming import changelog, jobs
from gleaner.streaming.queue import DrainPaths, drain_queue, drained_table
from oracle import assert_same_rows, rows_of_df

STREAMS = [
    ("word_count_streaming", "WORD_COUNT_SQL"),
    ("queue_arrivals_per_hour", "QUEUE_ARRIVALS_PER_HOUR_SQL"),
    ("runs_per_keyword_stream", "RUNS_PER_KEYWORD_STREAM_SQL"),
    ("product_ingest_stream", "PRODUCT_INGEST_STREAM_SQL"),
    ("text_metrics_streaming", "TEXT_METRICS_SQL"),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", STREAMS)
def test_stream_final_table_matches_sql(spark, data_dir, tables, name, sql):
    root = f"{data_dir}/{tables}"
    assert_same_rows(getattr(streams, name)(spark, root), root, getattr(streams, sql))


def _split(root, table, dest, parts):
    """Copy a table into ``parts`` files, in row order, to play arriving deliveries."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths, source):
    for path in paths:
        os.rename(path, os.path.join(source, os.path.basename(path)))


@pytest.mark.parametrize("table,run", [
    ("text_files", lambda spark, src, root, folder: jobs.stream_word_counts(
        spark, src, jobs.StreamPaths.under(folder), max_files_per_trigger=1)),
    ("text_files", lambda spark, src, root, folder: jobs.stream_text_metrics(
        spark, src, jobs.StreamPaths.under(folder), max_files_per_trigger=1)),
    ("keyword_queue", lambda spark, src, root, folder: jobs.stream_queue_arrivals(
        spark, src, jobs.StreamPaths.under(folder), max_files_per_trigger=1)),
    ("search_runs", lambda spark, src, root, folder: jobs.stream_runs_per_keyword(
        spark, src, jobs.StreamPaths.under(folder), max_files_per_trigger=1)),
    ("search_runs", lambda spark, src, root, folder: jobs.stream_products(
        spark, src, root, jobs.StreamPaths.under(folder), max_files_per_trigger=1)),
])
def test_restart_resumes_without_loss_or_repeats(spark, data_dir, scratch, table, run):
    root = f"{data_dir}/sf0.01"
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split(root, table, staging, 4)
    folder = os.path.join(scratch, "out")
    _arrive(files[:1], source)
    run(spark, source, root, folder)
    _arrive(files[1:3], source)
    run(spark, source, root, folder)
    _arrive(files[3:], source)
    final = run(spark, source, root, folder)
    full = run(spark, root, root, os.path.join(scratch, "full"))
    assert Counter(rows_of_df(final)) == Counter(rows_of_df(full))


def test_open_windows_are_empty_only_before_the_first_batch(spark, data_dir, scratch):
    source, folder = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    os.makedirs(source)
    paths = jobs.StreamPaths.under(folder)
    assert jobs.open_windows(spark, paths.checkpoint).count() == 0
    _split(f"{data_dir}/sf0.01", "keyword_queue", source, 1)
    jobs.stream_queue_arrivals(spark, source, paths)
    assert jobs.open_windows(spark, paths.checkpoint).count() > 0
    for folder, _, names in os.walk(os.path.join(paths.checkpoint, "state")):
        for name in names:
            if "_metadata" in folder:
                with open(os.path.join(folder, name), "w") as out:
                    out.write("unreadable")  # corrupted on purpose for the test
    with pytest.raises(Exception):
        jobs.open_windows(spark, paths.checkpoint).count()


def test_queue_drain_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split(root, "keyword_queue", staging, 3)
    paths = DrainPaths.under(os.path.join(scratch, "drain"))
    for f in files:
        _arrive([f], source)
        drain_queue(spark, source, paths, max_files_per_trigger=1)
    assert_same_rows(drained_table(spark, paths), root, queue.DRAINED_SQL)


def test_fewest_folders_cover_all_batches():
    names = {f"batch_id={i}" for i in range(75)} | {f"merged-{i}-{i + 7}" for i in range(0, 72, 8)} | {"merged-0-63"}
    assert changelog.folders(names, 0, 75) == ["merged-0-63", "merged-64-71", "batch_id=72", "batch_id=73", "batch_id=74"]
    # A merge that never ended leaves its batches to be read.
    assert len(changelog.folders(names - {"merged-0-63", "merged-8-15"}, 0, 75)) == 8 + 8 + 3
    assert changelog.folders(set(), 0, 3) == []


def test_merged_batches_give_the_same_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(changelog, "FAN_IN", 2)
    schema = spark.createDataFrame([], "word string, count long").schema
    sums, last = changelog.total(["word"], ["count"]), changelog.latest(["word"], ["count"])
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:  # the fourth batch is replayed
        rows = spark.createDataFrame([("all", batch_id), (f"w{batch_id % 3}", 1)], schema)
        changelog.write_change(rows, f"{scratch}/sums", batch_id, sums)
        changelog.write_change(rows, f"{scratch}/last", batch_id, last)
    assert {n for n in os.listdir(f"{scratch}/last") if n.startswith("merged")} == {"merged-0-1", "merged-2-3", "merged-4-5", "merged-0-3"}
    read = lambda name: changelog.read_changes(spark, f"{scratch}/{name}", schema)
    assert {(r["word"], r["count"]) for r in sums(read("sums")).collect()} == {("all", 21), ("w0", 3), ("w1", 2), ("w2", 2)}
    assert {(r["word"], r["count"]) for r in last(read("last")).collect()} == {("all", 6), ("w0", 1), ("w1", 1), ("w2", 1)}
    assert read("last").count() < 14


def test_each_batch_of_files_has_its_metrics(spark, scratch):
    paths = jobs.StreamPaths.under(f"{scratch}/out")
    for i, body in enumerate(["a bb\n\n", "", "123"]):
        pq.write_table(pa.table({"path": [f"{i}"], "body": [body]}), f"{scratch}/text_files-{i}.parquet")
        totals = jobs.stream_text_metrics(spark, scratch, paths)
    assert sorted(tuple(r)[:4] for r in jobs.batch_metrics(spark, paths).collect()) == [(0, 0, 0, 0), (1, 0, 0, 0), (2, 1, 2, 3)]
    assert tuple(totals.first()) == (3, 1, 2, 3, 1, 2, 1.5, 1)
    assert {tuple(r) for r in jobs.counted_words(spark, paths).collect()} == {("a", 1), ("bb", 1)}


def test_small_batch_of_runs_reads_few_buckets(spark, sf001, scratch, monkeypatch):
    store_bucketed(read_table(spark, sf001, "search_hits"), "stream_hits", "search_id", f"{scratch}/hits", 32)
    runs = read_table(spark, sf001, "search_runs")
    # Plans tell the number of buckets only where Spark doesn't choose how to read them.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    few = jobs.hits_near_runs(spark.table("stream_hits"), runs.limit(3))
    read = re.search(r"SelectedBucketsCount: (\d+) out of 32", few._jdf.queryExecution().executedPlan().toString())
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert int(read[1]) <= 3
    os.makedirs(f"{scratch}/source")
    pq.write_table(pq.read_table(f"{sf001}/search_runs.parquet"), f"{scratch}/source/search_runs.parquet")
    for limit in (10, 1_000_000):
        monkeypatch.setattr(jobs, "FEW_RUNS", limit)
        products = jobs.stream_products(spark, f"{scratch}/source", sf001, jobs.StreamPaths.under(f"{scratch}/out-{limit}"), hits_table="stream_hits")
        assert_same_rows(products, sf001, streams.PRODUCT_INGEST_STREAM_SQL)
