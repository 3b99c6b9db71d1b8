from dataclasses import replace

import pytest

from gleaner.operators.products import HostInfo
from gleaner.plans import ingest
from gleaner.sinks.tables import ValidationError, replace_partitions, replace_tables
from gleaner.sources.tables import read_table, store_bucketed
from oracle import assert_same_rows


def test_all_shards_matches_sql(spark, sf001):
    df = ingest.product_ingest_all_shards(spark, sf001)
    assert_same_rows(df, sf001, ingest.PRODUCTS_ALL_SHARDS_SQL)


def test_shard_matches_sql(spark, sf001):
    df = ingest.product_ingest(spark, sf001, shard=0)
    assert_same_rows(df, sf001, ingest.PRODUCTS_SHARD0_SQL)


def test_priced_matches_sql(spark, sf001):
    df = ingest.product_ingest_priced(spark, sf001)
    assert_same_rows(df, sf001, ingest.PRODUCTS_PRICED_SQL)


def test_invalid_products_leave_table_untouched(spark, sf001, scratch):
    ingest.product_ingest(spark, sf001, shard=1, table="ingest_guarded", location_root=scratch)
    before = spark.table("ingest_guarded").count()
    with pytest.raises(ValidationError):
        ingest.product_ingest(spark, sf001, shard=0, table="ingest_guarded",
                              location_root=scratch, host=HostInfo(host_code=None))
    assert spark.table("ingest_guarded").count() == before


def test_second_run_leaves_only_its_rows(spark, sf001, scratch):
    first = ingest.product_ingest(spark, sf001, shard=1, table="ingest_twice", location_root=scratch)
    n1 = first.count()
    second = ingest.product_ingest(spark, sf001, shard=2, table="ingest_twice", location_root=scratch)
    assert second.count() == spark.table("ingest_twice").count()
    assert_same_rows(spark.table("ingest_twice"), sf001,
                     ingest.PRODUCTS_SHARD0_SQL.replace("index = 0", "index = 2"))
    assert n1 > 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_shards_ingested_one_by_one_match_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_same_rows(ingest.product_ingest_by_shard(spark, root), root, ingest.PRODUCTS_BY_SHARD_SQL)


def _named_tables(spark, root, name, folder):
    read_table(spark, root, "search_keywords").createOrReplaceTempView(f"{name}_keywords")
    read_table(spark, root, "search_runs").createOrReplaceTempView(f"{name}_runs")
    store_bucketed(read_table(spark, root, "search_hits"), f"{name}_hits", "search_id", f"{folder}/hits", 8)
    return ingest.CatalogSources(f"SELECT keyword_id FROM {name}_keywords WHERE index = :shard", f"{name}_runs", f"{name}_hits")


def test_failed_shard_run_leaves_every_partition(spark, sf001, scratch):
    sources = _named_tables(spark, sf001, "guarded", scratch)
    for shard in (0, 1):
        ingest.ingest_shard(spark, shard, "guarded_products", scratch, sources)
    before = sorted(map(tuple, spark.table("guarded_products").groupBy("shard").count().collect()))
    with pytest.raises(ValidationError):
        ingest.ingest_shard(spark, 1, "guarded_products", scratch, sources, host=HostInfo(nation=None))
    assert sorted(map(tuple, spark.table("guarded_products").groupBy("shard").count().collect())) == before
    # A shard whose keywords are gone loses its rows, and no other shard does.
    none = replace(sources, keywords=sources.keywords + " AND false")
    ingest.ingest_shard(spark, 0, "guarded_products", scratch, none)
    assert [tuple(r) for r in spark.table("guarded_products").groupBy("shard").count().collect()] == [before[1]]


def test_partition_of_an_unpartitioned_table_is_refused(spark, scratch):
    rows = spark.range(3)
    replace_tables(spark, scratch, [("whole_table", rows, None)])
    with pytest.raises(ValidationError):
        replace_partitions(spark, scratch, "day", "it's", [("whole_table", rows, None)])
    replace_partitions(spark, scratch, "day", "it's", [("by_day", rows, None)])
    replace_partitions(spark, scratch, "day", "b", [("by_day", rows, None)])
    replace_partitions(spark, scratch, "day", "it's", [("by_day", rows.limit(1), None)])
    assert {(r["day"], r["count"]) for r in spark.table("by_day").groupBy("day").count().collect()} == {("it's", 1), ("b", 3)}


def test_stored_hits_are_joined_without_a_shuffle(spark, sf001, scratch):
    sources = _named_tables(spark, sf001, "bucketed", scratch)
    joined = spark.table(sources.hits).join(spark.table(sources.runs).hint("merge"), "search_id", "left_semi")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(search_id") == 1 and "Bucketed: true" in plan
