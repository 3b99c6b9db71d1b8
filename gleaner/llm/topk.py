"""Exact top-k search by inner product, over every candidate.

Vectors are sparse rows of whole numbers: a component that is zero has no
posting.  Queries and candidates are dealt into blocks of bounded size, and
each pair of blocks is one task's work: the candidates' postings are listed by
term, and term after term the query rows scatter their weighted postings into
dense arrays of scores.  A partial selection keeps k candidates a block, and
the blocks' selections are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import read
from gleaner.session import ship_package

#: Rows in a block of candidates and of queries.
CANDIDATE_ROWS = 8192
QUERY_ROWS = 1024
#: Query rows whose scores are held at once.
TILE = 64

K = 5


def _dense(vectors: pa.ChunkedArray) -> np.ndarray:
    """List rows as a table, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(lists.offsets.to_numpy())
    table = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return table


def postings_of(candidates: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, which candidates have it, and with what weight.

    A term that most candidates have is listed for all of them, zeros included.
    """
    lists = []
    for column in np.ascontiguousarray(candidates.T):
        at = np.flatnonzero(column)
        lists.append((slice(None), column) if 2 * len(at) > len(column) else (at, column[at]))
    return lists


def accumulate(queries: np.ndarray, postings: list[tuple[np.ndarray | slice, np.ndarray]], n: int) -> np.ndarray:
    """Scores of ``n`` candidates for each query row, term after term."""
    scores = np.zeros((len(queries), n), np.int64)
    for weights, (at, listed) in zip(queries.T, postings, strict=False):
        scores[:, at] += weights[:, None] * listed
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids; ``ids`` ascend."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        at = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    ids = candidates["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], _dense(candidates["vector"])[order]
    firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
    postings = postings_of(vectors)
    query_ids, wanted = queries["id"].to_numpy(), _dense(queries["vector"])
    found: list[tuple] = []
    for start in range(0, len(query_ids) if len(ids) else 0, TILE):
        scores = accumulate(wanted[start:start + TILE], postings, len(ids))
        if len(firsts) < len(ids):  # an id with several vectors counts with its best
            scores = np.maximum.reduceat(scores, firsts, axis=1)
        own = ids[firsts]
        for query, line in zip(query_ids[start:start + TILE], scores, strict=True):
            others = np.flatnonzero(own != query)
            at = others[best(line[others], own[others], k)]
            found.append((np.full(len(at), query), own[at], line[at]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))


def search(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` candidates of the highest inner product with each query.

    Both inputs have ``id`` (long) and ``vector`` (array of long; missing
    components are zero).  Returns query_id, rank (from 1), id, score; ties go
    to smaller ids, fewer rows come back where there are fewer candidates.  A
    candidate with the query's own id is left out.  Repeated rows count once;
    an id that comes with several vectors counts with its best score.  Rows
    without id or vector take no part.
    """
    ship_package(queries.sparkSession)
    whole = "id IS NOT NULL AND vector IS NOT NULL"
    queries = queries.where(whole).select("id", "vector").distinct()
    candidates = candidates.where(whole).select("id", "vector").distinct()
    blocks = [max(1, -(-df.count() // rows)) for df, rows in ((queries, QUERY_ROWS), (candidates, CANDIDATE_ROWS))]
    # Each side's rows go to a block of their own side, once for each block of the other.
    dealt = [df.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(n)))
             .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))
             for df, own, n, other, m in ((queries, "q", blocks[0], "c", blocks[1]),
                                          (candidates, "c", blocks[1], "q", blocks[0]))]
    pairs = dealt[0].groupBy("q", "c").cogroup(dealt[1].groupBy("q", "c")).applyInArrow(
        lambda left, right: _search_block(left, right, k), "query_id long, id long, score long")
    # The same query can be in several blocks, by several vectors.
    pairs = pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, vector) with each component x as floor(256 * x); vectors that are
    null or hold null or non-finite components are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & ~odd)
            .select(F.col("vec_id").cast("long").alias("id"),
                    F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double"))).alias("vector")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, among all embeddings, of each whose id is divisible by 50."""
    vectors = whole_vectors(read(spark, root, "embeddings"))
    found = search(vectors.where(F.col("id") % 50 == 0), vectors)
    return found.withColumnRenamed("id", "vec_id")
