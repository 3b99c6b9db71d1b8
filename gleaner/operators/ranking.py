"""Ranks and neighbours in groups, without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.text import utc_day
from gleaner.session import cut_lineage


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    A plain window ranks a whole group in one task, which breaks when one
    group holds a large share of the rows.  Here rows are first ranked within
    (group, salt) buckets, where the salt is a hash of ``salt_key``; only the
    top ``k`` of each bucket survive, so the final per-group ranking sees at
    most ``k * salt_buckets`` rows per group.  ``order`` must be a total
    order (end with a unique tie-breaker) for the result to be deterministic.
    """
    salt_key = salt_key if salt_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_key, F.lit(salt_buckets)))
    local = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pruned = (salted.withColumn("_r", F.row_number().over(local))
              .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return (pruned.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))


def with_neighbour(df: DataFrame, series: list[str], order: list[str], value: Column, name: str,
                   following: bool = False) -> DataFrame:
    """``df`` with the ``value`` of the row before (or following) in its series, in column ``name``.

    ``order`` is unique in a series and starts with a timestamp.  A long series
    is ordered day by day; the neighbour of a day's first row is the last row of
    the day before that has any.  ``value`` must not be null; a row without a
    neighbour gets null.
    """
    near = F.lead if following else F.lag
    edge = F.min_by if following else F.max_by
    days = df.withColumns({"_day": utc_day(F.col(order[0])), "_value": value})
    edges = days.groupBy(*series, "_day").agg(edge("_value", F.struct(*order)).alias("_edge"))
    beyond = edges.select(*series, "_day", near("_edge").over(Window.partitionBy(*series).orderBy("_day")).alias("_beyond"))
    within = near("_value").over(Window.partitionBy(*series, "_day").orderBy(*order))
    return (days.withColumn("_near", within).join(beyond, [*series, "_day"])
            .select(*df.columns, F.coalesce("_near", "_beyond").alias(name)))


def with_running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with running sums over all its rows, each row's own value included.

    ``sums`` maps new columns to the values they add up.  ``order`` must be a
    total order.  Rows are sorted into ranges; only the ranges' totals, one row
    each, are added up in one task.
    """
    placed = cut_lineage(df.withColumns({f"_{name}": value for name, value in sums.items()})
                         .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = placed.groupBy("_range").agg(*[F.sum(f"_{name}").alias(name) for name in sums])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums])
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(before, "_range").select(
        *df.columns, *[(F.col(f"_before_{name}") + F.sum(f"_{name}").over(so_far)).alias(name) for name in sums])
