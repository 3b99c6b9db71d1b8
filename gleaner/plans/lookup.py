"""Product ingest from a live search service instead of captured results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.lookup import SearchClient, lookup_items, write_lookups
from gleaner.operators.products import HostInfo, usable_products
from gleaner.session import new_run_dir
from gleaner.sources.tables import read_table


def ingest_from_service(spark: SparkSession, keywords: DataFrame,
                        factory: Callable[[], SearchClient], host: HostInfo = HostInfo(),
                        partitions: int | None = None, folder: str | None = None
                        ) -> DataFrame:
    """Search every keyword row with the service and normalise the items found.

    A keyword row whose results hold an unusable item gives no products, as
    with captured searches.  Output: keyword_id, then the product columns.
    """
    folder = folder or new_run_dir(spark, "live_lookup")
    found = write_lookups(spark, lookup_items(keywords, factory, partitions), f"{folder}/hits")
    products = usable_products(found.withColumnRenamed("keyword_id", "search_id"), host)
    return products.withColumnRenamed("search_id", "keyword_id")


def ingest_keywords_from_service(spark: SparkSession, root: str,
                                 factory: Callable[[], SearchClient], **kwargs) -> DataFrame:
    keywords = read_table(spark, root, "search_keywords").select(
        "keyword_id", "index", "keyword", "category", "search_index")
    return ingest_from_service(spark, keywords.where(F.col("keyword").isNotNull()), factory,
                               **kwargs)
