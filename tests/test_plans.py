"""Physical plan properties: pushdown, shuffles, and no Python in native jobs."""

from gleaner.operators.products import ingest_products, shard_filter
from gleaner.plans import text
from gleaner.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_filter_reaches_the_scan(spark, sf001):
    plan = _plan(shard_filter(read_table(spark, sf001, "search_keywords"), 0))
    assert "PushedFilters: [IsNotNull(index), EqualTo(index,0)]" in plan


def test_word_count_has_one_exchange_and_partial_aggregation(spark, sf001):
    plan = _plan(text.word_count(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_ingest_is_native_and_prunes_columns(spark, sf001):
    kw = shard_filter(read_table(spark, sf001, "search_keywords"), 0)
    result = ingest_products(kw.select("keyword_id"), read_table(spark, sf001, "search_runs"),
                             read_table(spark, sf001, "search_hits"))
    plan = _plan(result.products)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<keyword_id:bigint,index:bigint>" in plan
    assert "ReadSchema: struct<search_id:bigint,keyword_id:bigint>" in plan
