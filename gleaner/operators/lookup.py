"""Searching a live service from the workers instead of reading captured results.

``lookup_items`` calls a caller-supplied client once per keyword row, inside
Arrow-batched tasks, with one client per partition (never one per row).
The output has the shape of captured hits -- ``keyword_id``, ``position``,
``item`` -- so the normal ingest operators apply unchanged.  Spark may run a
task more than once, so lookups must be idempotent; callers should persist
the result (``write_lookups``) before using it more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gleaner.sources.tables import ITEM

LOOKUP_SCHEMA = T.StructType([
    T.StructField("keyword_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("item", ITEM),
])


class SearchClient(Protocol):
    def search(self, keyword: dict) -> list[dict | None]:
        """Items found for one keyword row (a dict of its columns); None marks an unusable item."""


def _arrow_type():
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(LOOKUP_SCHEMA)


def _lookup(factory: Callable[[], SearchClient]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = factory()
        schema = _arrow_type()
        for batch in batches:
            ids, positions, items = [], [], []
            for row in batch.to_pylist():
                for pos, item in enumerate(client.search(row), start=1):
                    ids.append(row["keyword_id"])
                    positions.append(pos)
                    items.append(item)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(positions, pa.int32()),
                 pa.array(items, schema.field("item").type)], schema=schema)
    return run


def lookup_items(keywords: DataFrame, factory: Callable[[], SearchClient],
                 partitions: int | None = None) -> DataFrame:
    """One row per item returned for each keyword row; ``partitions`` bounds concurrency."""
    if partitions:
        keywords = keywords.repartition(partitions)
    return keywords.mapInArrow(_lookup(factory), LOOKUP_SCHEMA)


def write_lookups(spark: SparkSession, found: DataFrame, path: str) -> DataFrame:
    """Persist lookup results once, so later steps never call the service again."""
    found.write.mode("errorifexists").parquet(path)
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path)
