"""Operator-level queries against reference SQL and the jobs they belong to."""

import pytest

from gleaner.plans import ingest, streams, text, training
from oracle import assert_same_rows, rows_of_df

CASES = [
    (text.tokenize, text.TOKENS_SQL),
    (text.word_count, streams.WORD_COUNT_SQL),
    (text.word_count_job, streams.WORD_COUNT_SQL),
    (text.format_counts, text.FORMAT_COUNTS_SQL),
    (ingest.search_catalog, ingest.SEARCH_CATALOG_SQL),
    (training.attach_blobs, training.TRAINING_EXPORT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, tables, fn, sql):
    root = f"{data_dir}/{tables}"
    assert_same_rows(fn(spark, root), root, sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_observed_metrics_equal_metrics_query(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert rows_of_df(text.observed_metrics(spark, root)) == rows_of_df(text.text_metrics(spark, root))
