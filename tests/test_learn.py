import pytest
from pyspark.sql import functions as F

from gleaner.plans import learn
from oracle import duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_title_classifier_accuracy_and_coverage(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    result = learn.classify_titles(spark, root)
    assert result.holdout_accuracy >= 0.75
    n = duck(root).sql("SELECT count(DISTINCT item.asin) FROM search_hits "
                       "WHERE item.asin IS NOT NULL AND item.title IS NOT NULL").fetchall()[0][0]
    rows = result.predictions.collect()
    assert len(rows) == n == len({r.asin for r in rows})
    labels = {r.label for r in learn.asin_labels(spark, root).collect()}
    assert {r.category for r in rows} <= labels


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_keyword_fill_accuracy_and_invariance(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    result = learn.fill_keyword_categories(spark, root)
    assert result.holdout_accuracy >= 0.85
    n = duck(root).sql("SELECT count(*) FROM search_keywords WHERE category IS NULL "
                       "AND keyword IS NOT NULL").fetchall()[0][0]
    assert result.predictions.count() == n


def test_keyword_fill_ignores_case_and_spacing(spark, data_dir):
    from gleaner.functions.text import normalize_phrase_udf
    from gleaner.operators import learn as ops
    df = spark.createDataFrame([("Women  Blouse",), ("women blouse",), (" WOMEN\tblouse ",)], "k string")
    toks = {tuple(r.t) for r in df.select(ops.text_tokens(normalize_phrase_udf(F.col("k"))).alias("t")).collect()}
    assert len(toks) == 1


def test_title_clusters_cover_items(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = learn.title_clusters(spark, root).collect()
    assert len(rows) == len({r.asin for r in rows})
    assert sum(1 for _ in {r.cluster for r in rows}) > 1
    sizes = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(r.cluster_size == sizes[r.cluster] for r in rows)


def test_title_clusters_group_same_kind_of_product(spark, data_dir):
    """Clusters should be far purer in keyword category than chance."""
    from collections import Counter, defaultdict
    root = f"{data_dir}/sf0.01"
    labels = {r.asin: r.label for r in learn.asin_labels(spark, root).collect()}
    members = defaultdict(list)
    for r in learn.title_clusters(spark, root).collect():
        if r.asin in labels:
            members[r.cluster].append(labels[r.asin])
    total = sum(len(m) for m in members.values())
    purity = sum(Counter(m).most_common(1)[0][1] for m in members.values()) / total
    chance = Counter(labels.values()).most_common(1)[0][1] / len(labels)
    assert purity > 2 * chance
