"""Product ingest jobs: captured search results -> products table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.operators.products import (REQUIRED_PRODUCT_FIELDS, HostInfo, ingest_products,
                                        runs_of_keywords, shard_filter)
from gleaner.session import new_run_dir, unique_name
from gleaner.sinks.tables import replace_partitions, replace_tables
from gleaner.sources.tables import read_table, store_bucketed, table_query


def run_ingest(spark: SparkSession, root: str, *, shard: int | None, priced: bool = False,
               host: HostInfo = HostInfo(), table: str | None = None,
               location_root: str | None = None, keywords: DataFrame | None = None
               ) -> DataFrame:
    """Ingest products for the keywords of one shard (or all) and replace ``table``.

    The failed searches' ids go to the side table ``<table>_failed_searches``.
    Both are staged and checked before the catalog entries are switched, so a
    failure leaves the previous tables as they were.
    """
    table = table or unique_name("products")
    location_root = location_root or new_run_dir(spark, "tables")
    if keywords is None:
        keywords = shard_filter(read_table(spark, root, "search_keywords"), shard)
    result = ingest_products(keywords.select("keyword_id"),
                             read_table(spark, root, "search_runs"),
                             read_table(spark, root, "search_hits"), host, priced)
    replace_tables(spark, location_root, [
        (f"{table}_failed_searches", result.failed, FAILED_REQUIRED),
        (table, result.products, required_product_fields())])
    return spark.table(table)


FAILED_REQUIRED = T.StructType([T.StructField("search_id", T.LongType(), False)])


@dataclass(frozen=True)
class CatalogSources:
    """Where an ingest reads: catalog tables by name, and the query for a shard's keywords.

    The query returns ``keyword_id``; ``:shard`` in it is the shard that runs.
    """

    keywords: str = "SELECT keyword_id FROM search_keywords WHERE index = :shard"
    runs: str = "search_runs"
    hits: str = "search_hits"


def ingest_shard(spark: SparkSession, shard: int, table: str, location_root: str,
                 sources: CatalogSources = CatalogSources(), host: HostInfo = HostInfo()) -> DataFrame:
    """Ingest one keyword shard and replace only that shard's rows of ``table``.

    The table is partitioned by ``shard``, and so is ``<table>_failed_searches``.
    Both partitions are written and checked before either is switched: a run
    that fails leaves the products as they were.  Repeating a run changes nothing.
    """
    result = ingest_products(table_query(spark, sources.keywords, shard=shard),
                             table_query(spark, "SELECT * FROM IDENTIFIER(:name)", name=sources.runs),
                             table_query(spark, "SELECT * FROM IDENTIFIER(:name)", name=sources.hits), host)
    replace_partitions(spark, location_root, "shard", shard, [
        (f"{table}_failed_searches", result.failed, FAILED_REQUIRED),
        (table, result.products, required_product_fields())])
    return spark.table(table)


def required_product_fields() -> T.StructType:
    """The product columns that must be non-null before the table is replaced."""
    return T.StructType([T.StructField(name, T.StringType(), False)
                         for name in REQUIRED_PRODUCT_FIELDS])


def product_ingest(spark: SparkSession, root: str, shard: int = 0, **kwargs) -> DataFrame:
    """Products of one keyword shard; replaces the whole products table."""
    return run_ingest(spark, root, shard=shard, **kwargs)


def product_ingest_all_shards(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Products of every keyword row in one job, so no shard erases another."""
    return run_ingest(spark, root, shard=None, **kwargs)


def product_ingest_priced(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """All-shard ingest with the price rules: integer amounts, priced items only."""
    return run_ingest(spark, root, shard=None, priced=True, **kwargs)


def product_ingest_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Products of every keyword shard, ingested one after another into one table.

    The smallest shard runs a second time at the end, as a scheduler's retry would.
    """
    folder = new_run_dir(spark, "tables")
    keywords, runs, hits, table = (unique_name(n) for n in ("keywords", "runs", "hits", "products"))
    read_table(spark, root, "search_keywords").createTempView(keywords)
    read_table(spark, root, "search_runs").createTempView(runs)
    # Every shard's run joins the hits by search_id: stored in buckets, they are shuffled only here.
    store_bucketed(read_table(spark, root, "search_hits"), hits, "search_id", f"{folder}/hits")
    sources = CatalogSources(f"SELECT keyword_id FROM {keywords} WHERE index = :shard", runs, hits)
    shards = sorted(r[0] for r in spark.table(keywords).where("index IS NOT NULL").select("index").distinct().collect())
    for shard in shards + shards[:1]:
        ingest_shard(spark, shard, table, folder, sources)
    if shards:
        products = spark.table(table)
    else:
        none = ingest_products(spark.table(keywords).limit(0), spark.table(runs), spark.table(hits)).products
        products = none.withColumn("shard", F.lit(None).cast("bigint"))
    return products.select("shard", *[c for c in products.columns if c != "shard"])


def search_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every captured hit of every known keyword row: keyword_id, search_id, position, item."""
    runs = runs_of_keywords(read_table(spark, root, "search_runs").select("search_id", "keyword_id"),
                            read_table(spark, root, "search_keywords").select("keyword_id"))
    return read_table(spark, root, "search_hits").join(runs, "search_id").select(
        "keyword_id", "search_id", "position", "item")


def keyword_shard_scan(spark: SparkSession, root: str, shard: int | None = None) -> DataFrame:
    """The keyword rows of one shard, as the ingest reads them; without ``shard``, of all."""
    return shard_filter(read_table(spark, root, "search_keywords"), shard)


# Reference statement of the all-shard ingest, for checking the Spark plan
# against an independent SQL engine.  Columns as in PRODUCT_COLUMNS.
PRODUCTS_ALL_SHARDS_SQL = """
WITH my_runs AS (
  SELECT search_id FROM search_runs
  WHERE keyword_id IN (SELECT keyword_id FROM search_keywords)),
my_hits AS (
  SELECT * FROM search_hits WHERE search_id IN (SELECT search_id FROM my_runs)),
failed AS (
  SELECT DISTINCT search_id FROM my_hits WHERE item IS NULL OR item.l_image IS NULL)
SELECT item.asin, item.title, item.detail_page_link, item.l_image,
       CAST(to_json(item.features) AS VARCHAR) AS features, item.brand,
       item.price, item.lowest_price, item.highest_price,
       item.title AS name, 'https://www.amazon.com' AS host_url, 'aaa' AS host_code,
       'bbb' AS host_group, 'amazon' AS host_name, item.asin AS product_no,
       item.l_image.url AS main_image, 'version_xxx' AS version_id,
       item.detail_page_link AS product_url, 'us' AS nation
FROM my_hits WHERE search_id NOT IN (SELECT search_id FROM failed)
"""

# The ingest of every shard, with the shard of each row.
PRODUCTS_BY_SHARD_SQL = PRODUCTS_ALL_SHARDS_SQL.replace(
    "SELECT search_id FROM search_runs\n  WHERE keyword_id IN (SELECT keyword_id FROM search_keywords)",
    "SELECT search_id, index AS shard FROM search_runs JOIN search_keywords USING (keyword_id)\n"
    "  WHERE index IS NOT NULL").replace("SELECT * FROM search_hits WHERE search_id IN (SELECT search_id FROM my_runs)",
                                        "SELECT * FROM search_hits JOIN my_runs USING (search_id)").replace(
    "SELECT item.asin,", "SELECT shard, item.asin,")

# The one-shard ingest for shard 0.
PRODUCTS_SHARD0_SQL = PRODUCTS_ALL_SHARDS_SQL.replace(
    "SELECT keyword_id FROM search_keywords)",
    "SELECT keyword_id FROM search_keywords WHERE index = 0)")

# The ingest with price rules on: integer amounts, priced items only.
PRODUCTS_PRICED_SQL = """
WITH my_runs AS (
  SELECT search_id FROM search_runs
  WHERE keyword_id IN (SELECT keyword_id FROM search_keywords)),
my_hits AS (
  SELECT * FROM search_hits WHERE search_id IN (SELECT search_id FROM my_runs)),
flagged AS (
  SELECT *,
    item IS NOT NULL AND (item.price IS NOT NULL OR item.lowest_price IS NOT NULL) AS priced,
    item IS NULL
    OR (item.price IS NOT NULL AND NOT coalesce(regexp_full_match(item.price.amount, '\\s*[+-]?[0-9]+\\s*'), false))
    OR (item.lowest_price IS NOT NULL AND NOT coalesce(regexp_full_match(item.lowest_price.amount, '\\s*[+-]?[0-9]+\\s*'), false))
    OR (item.highest_price IS NOT NULL AND NOT coalesce(regexp_full_match(item.highest_price.amount, '\\s*[+-]?[0-9]+\\s*'), false))
    OR ((item.price IS NOT NULL OR item.lowest_price IS NOT NULL) AND item.l_image IS NULL) AS bad
  FROM my_hits),
failed AS (SELECT DISTINCT search_id FROM flagged WHERE bad)
SELECT item.asin, item.title, item.detail_page_link, item.l_image,
       CAST(to_json(item.features) AS VARCHAR) AS features, item.brand,
       CASE WHEN item.price IS NOT NULL THEN struct_pack(amount := CAST(trim(item.price.amount, ' \t\r\n') AS BIGINT),
            currency_code := item.price.currency_code, formatted_price := item.price.formatted_price) END AS price,
       CASE WHEN item.lowest_price IS NOT NULL THEN struct_pack(amount := CAST(trim(item.lowest_price.amount, ' \t\r\n') AS BIGINT),
            currency_code := item.lowest_price.currency_code, formatted_price := item.lowest_price.formatted_price) END AS lowest_price,
       CASE WHEN item.highest_price IS NOT NULL THEN struct_pack(amount := CAST(trim(item.highest_price.amount, ' \t\r\n') AS BIGINT),
            currency_code := item.highest_price.currency_code, formatted_price := item.highest_price.formatted_price) END AS highest_price,
       item.title AS name, 'https://www.amazon.com' AS host_url, 'aaa' AS host_code,
       'bbb' AS host_group, 'amazon' AS host_name, item.asin AS product_no,
       item.l_image.url AS main_image, 'version_xxx' AS version_id,
       item.detail_page_link AS product_url, 'us' AS nation
FROM flagged WHERE priced AND search_id NOT IN (SELECT search_id FROM failed)
"""

SEARCH_CATALOG_SQL = """
SELECT r.keyword_id, h.search_id, h.position, h.item FROM search_hits h JOIN search_runs r USING (search_id)
WHERE r.keyword_id IN (SELECT keyword_id FROM search_keywords)
"""
