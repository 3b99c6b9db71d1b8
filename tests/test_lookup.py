"""The live-lookup path gives the same products as captured results."""

from collections import Counter

from gleaner.operators.products import ingest_products
from gleaner.plans.lookup import ingest_from_service
from oracle import rows_of_df
from test_fixtures import HIT_SCHEMA, _item


def test_lookup_equals_captured_results(spark, scratch):
    # made-up service answers, one list of items per keyword
    answers = {
        1: [_item("A", features=["a"]), _item("B")],
        2: [_item("C"), None],
        3: [_item("D"), _item("E", image=False)],
        4: [_item("F", url=None)],
        5: [],
        6: [_item("A")],
    }

    class ReplayClient:
        def search(self, keyword):
            return answers[keyword["keyword_id"]]

    keywords = spark.createDataFrame([(i, f"kw{i}") for i in range(1, 7)],
                                     "keyword_id bigint, keyword string")
    live = ingest_from_service(spark, keywords, ReplayClient, partitions=3,
                               folder=f"{scratch}/lookup")
    rows = [(kid, pos, item) for kid, items in answers.items()
            for pos, item in enumerate(items, start=1)]
    hits = spark.createDataFrame(rows, HIT_SCHEMA)
    runs = keywords.select("keyword_id", keywords.keyword_id.alias("search_id"))
    captured = ingest_products(keywords.select("keyword_id"), runs, hits).products
    assert Counter(rows_of_df(live.drop("keyword_id"))) == Counter(rows_of_df(captured))
    assert sorted(r.product_no for r in live.collect()) == ["A", "A", "B", "F"]
