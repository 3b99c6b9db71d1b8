import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from gleaner.operators.ranking import with_running_sums


def _one_by_one(edges):
    """The greedy cover, one pick at a time: (pick, u, gain, covered)."""
    covers = defaultdict(set)
    for u, v in edges:
        covers[u].add(v)
    picks, covered = [], set()
    while covers:
        u = min(covers, key=lambda x: (-len(covers[x]), x))
        new = covers.pop(u)
        covered |= new
        picks.append((len(picks) + 1, u, len(new), len(covered)))
        covers = {x: left for x, vs in covers.items() if (left := vs - new)}
    return picks


def test_running_sums_over_ranges(spark):
    rows = with_running_sums(spark.range(0, 5000, 1, 16), [F.col("id").desc()], {"n": F.lit(1), "total": F.col("id")}).collect()
    assert len(rows) == 5000
    assert all(r["n"] == 5000 - r["id"] and r["total"] == sum(range(r["id"], 5000)) for r in rows)
