import datetime as dt

import pytest

from gleaner.operators.searches import rank_changes


def test_rank_changes_over_days_empty_and_broken_listings(spark):
    day = lambda n: dt.datetime(2026, 3, n, 23, 59)
    runs = spark.createDataFrame([(1, 7, 1, day(1), "OK"), (2, 7, 1, day(1), " ok "), (3, 7, 1, day(5), "OK"), (4, 7, 1, day(6), "OK"),
                                  (5, 7, 1, day(6), "ERROR"), (6, 7, 1, day(9), "OK"), (7, 7, 2, day(9), "OK")],
                                 "search_id long, keyword_id long, page int, searched_at timestamp, status string")
    image = ("url",)
    item = lambda asin: (asin, image)
    hits = spark.createDataFrame([(1, 1, item("a")), (1, 2, item("b")), (1, 3, item("a")), (2, 1, item("b")), (2, 2, item(None)),
                                  (2, 3, item("a")), (3, 1, item("c")), (3, 2, None), (6, 4, item("A")), (6, 4, item("A")), (7, 1, item("z"))],
                                 "search_id long, position int, item struct<asin string, l_image struct<url string>>")
    found = {(r["search_id"], r["asin"], r["old_rank"], r["new_rank"]) for r in rank_changes(runs, hits).collect()}
    # Search 3 has a null item, 4 found nothing, and 5 failed.
    assert found == {(2, "a", 1, 3), (2, "b", 2, 1), (4, "a", 3, None), (4, "b", 1, None), (6, "A", None, 4)}
