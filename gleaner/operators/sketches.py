"""Approximate aggregates from mergeable sketches, in one pass over the data.

* distinct counts: DataSketches HLL (``hll_sketch_agg``), exact for small
  counts (list/set modes) and about 0.8% standard error at ``lg_k = 14``;
* quantiles: ``percentile_approx`` with rank error ``1 / accuracy``;
* heavy hitters: the frequent-items sketch behind ``approx_top_k``, whose
  counts are upper bounds exceeding the truth by at most ``3.5 N / M`` for
  ``M`` tracked items.

Every sketch is built per partition and merged, so memory per task is
bounded by the sketch size whatever the data volume or skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000
TRACKED_ITEMS = 16384


def approx_distinct(col: Column, lg_k: int = HLL_LG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_with_total(df: DataFrame, group: str, value: str, out: str,
                               lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct ``value`` per ``group`` plus a total row with a null group, in one pass.

    ``rollup`` builds one sketch per group and merges them for the total.
    """
    return (df.rollup(group).agg(approx_distinct(F.col(value), lg_k).alias(out))
            .select(group, out))


def heavy_hitters(df: DataFrame, value: str, share: float, out: str,
                  tracked: int | None = None) -> DataFrame:
    """Values whose estimated count exceeds ``share * N`` (N = non-null values).

    Estimates are upper bounds, so every value truly above the threshold is
    returned; a value is returned only if its true count is within the
    sketch error ``3.5 N / tracked`` of the threshold.  Both the list and the
    tracked items follow from ``share``, so the list is never cut short; a
    share too small for the sketch raises ValueError.
    """
    # At most 1 / share values pass it, and 2 / share with the sketch's error.
    k = math.ceil(2 / share) + 1
    tracked = tracked or max(TRACKED_ITEMS, 8 * k)
    if k > 100_000 or tracked > 1_000_000:
        raise ValueError(f"share {share} is too small for a sketch")
    top = df.where(F.col(value).isNotNull()).agg(F.expr(f"approx_top_k({value}, {k}, {tracked})").alias("top"),
                 F.count(value).alias("n"))
    return (top.select(F.explode("top").alias("t"), "n")
            .where(F.col("t.count") > F.col("n") * F.lit(share))
            .select(F.col("t.item").alias(value), F.col("t.count").cast("bigint").alias(out)))


def quantiles(df: DataFrame, groups: list[str], value: str,
              probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value`` per group, named by ``probs``' keys."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy)
    return (df.groupBy(*groups).agg(q.alias("q"))
            .select(*groups, *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]))
