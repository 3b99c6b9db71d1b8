"""From captured search results to normalised product rows.

A *search* is one ``search_runs`` row; its hits are the ``search_hits`` rows
with its ``search_id``.  One unusable item (a null item, or an item without
an image struct) discards its whole search.  Every other hit becomes one
product row: the item's fields, plus renamed and constant columns.

Joins are on ``search_id`` (at most a page of hits per key, so never skewed)
and ``keyword_id`` (skewed by hot keywords; it only touches the small runs
table and adaptive execution splits skewed partitions).  Small sides are
broadcast by adaptive execution only after their size is measured.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.products import (PRICE_FIELDS, amount_as_integer,
                                        amount_is_bad, features_text)

# The retailer the crawl targets; the defaults of the constant product columns.
DEFAULT_HOST_URL = "https://www.amazon.com"
DEFAULT_HOST_NAME = "amazon"


@dataclass(frozen=True)
class HostInfo:
    """Constant columns stamped on every product row."""

    host_url: str = DEFAULT_HOST_URL
    host_code: str = "aaa"
    host_group: str = "bbb"
    host_name: str = DEFAULT_HOST_NAME
    version_id: str = "version_xxx"
    nation: str = "us"


# Columns every product row must carry: the stamped host and version values.
REQUIRED_PRODUCT_FIELDS = ("host_url", "host_code", "host_group", "host_name", "version_id",
                           "nation")

ITEM_COLUMNS = ["asin", "title", "detail_page_link", "l_image", "features", "brand",
                "price", "lowest_price", "highest_price"]
PRODUCT_COLUMNS = ITEM_COLUMNS + ["name", "host_url", "host_code", "host_group", "host_name",
                                  "product_no", "main_image", "version_id", "product_url",
                                  "nation"]


def shard_filter(keywords: DataFrame, shard: int | None) -> DataFrame:
    """Keyword rows of one shard (``index = shard``); all rows when ``shard`` is None.

    The shard is a bound literal, so the comparison reaches the Parquet scan
    as a pushed filter; a null index never matches.
    """
    if shard is None:
        return keywords
    return keywords.where(F.col("index") == F.lit(shard).cast("bigint"))


def runs_of_keywords(runs: DataFrame, keyword_ids: DataFrame) -> DataFrame:
    """Search runs whose keyword_id is in ``keyword_ids`` (a semi join)."""
    return runs.join(keyword_ids.select("keyword_id"), "keyword_id", "left_semi")


def hits_of_runs(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Hit rows of the given runs, repeats kept."""
    return hits.join(runs.select("search_id"), "search_id", "left_semi")


def bad_item(item: Column | None = None) -> Column:
    """An item that fails its search: null, or null image struct."""
    item = F.col("item") if item is None else item
    # The image of a null item is null too; asking for it alone reads one field.
    return item.getField("l_image").isNull()


def bad_priced_item(item: Column | None = None) -> Column:
    """The failure rule with the price rules on.

    Null item; or a present price struct whose amount is not an integer
    text; or a priced item (price or lowest_price present) without image.
    """
    item = F.col("item") if item is None else item
    bad_amount = F.lit(False)
    for field in PRICE_FIELDS:
        bad_amount = bad_amount | amount_is_bad(item.getField(field))
    return item.isNull() | bad_amount | (is_priced(item) & item.getField("l_image").isNull())


def is_priced(item: Column | None = None) -> Column:
    item = F.col("item") if item is None else item
    return item.getField("price").isNotNull() | item.getField("lowest_price").isNotNull()


def failed_search_ids(hits: DataFrame, bad: Column | None = None) -> DataFrame:
    """Distinct search_ids with at least one bad hit.

    Only the (rare) bad rows are shuffled, so this side stays small.
    """
    bad = bad_item() if bad is None else bad
    return hits.where(bad).select("search_id").distinct()


def drop_failed_searches(hits: DataFrame, failed: DataFrame) -> DataFrame:
    """Hit rows whose search is not in ``failed`` (all or nothing per search)."""
    return hits.join(failed, "search_id", "left_anti")


def normalize_products(hits: DataFrame, host: HostInfo = HostInfo(),
                       keep: list[str] | None = None) -> DataFrame:
    """Item -> product row: item fields, features as JSON text, renames, constants.

    ``keep`` lists extra hit columns (such as ``search_id``) to carry in
    front of the product columns.
    """
    keep = keep or []
    item = F.col("item")
    cols = [F.col(k) for k in keep] + [item.getField(c).alias(c) for c in ITEM_COLUMNS]
    return (hits.select(*cols)
            .withColumns({
                "features": features_text(F.col("features")),
                "name": F.col("title"),
                "host_url": F.lit(host.host_url),
                "host_code": F.lit(host.host_code),
                "host_group": F.lit(host.host_group),
                "host_name": F.lit(host.host_name),
                "product_no": F.col("asin"),
                "main_image": F.col("l_image").getField("url"),
                "version_id": F.lit(host.version_id),
                "product_url": F.col("detail_page_link"),
                "nation": F.lit(host.nation),
            })
            .select(*keep, *PRODUCT_COLUMNS))


def apply_price_rules(hits: DataFrame) -> DataFrame:
    """Keep priced items only, with integer amounts in every present price struct."""
    item = F.col("item")
    converted = item
    for field in PRICE_FIELDS:
        converted = converted.withField(field, amount_as_integer(item.getField(field)))
    return hits.where(is_priced(item)).withColumn("item", converted)


@dataclass
class IngestResult:
    products: DataFrame
    failed: DataFrame


def ingest_products(keywords: DataFrame, runs: DataFrame, hits: DataFrame,
                    host: HostInfo = HostInfo(), priced: bool = False) -> IngestResult:
    """The product ingest as a lazy plan: products and the failed search_ids."""
    my_runs = runs_of_keywords(runs.select("search_id", "keyword_id"), keywords)
    my_hits = hits_of_runs(hits, my_runs)
    bad = bad_priced_item() if priced else bad_item()
    failed = failed_search_ids(my_hits, bad)
    good = drop_failed_searches(my_hits, failed)
    if priced:
        good = apply_price_rules(good)
    return IngestResult(normalize_products(good, host), failed)


def usable_products(hits: DataFrame, host: HostInfo = HostInfo(),
                    keep: tuple[str, ...] = ("search_id",)) -> DataFrame:
    """Product rows of every search in ``hits`` that has no bad item."""
    good = drop_failed_searches(hits, failed_search_ids(hits))
    return normalize_products(good, host, keep=list(keep))
