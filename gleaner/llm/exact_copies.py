"""Exact de-duplication against a perfect hash of known text digests.

The digests already known (the *history*) are split by their leading bits
into shards of bounded size.  For each shard a minimal perfect hash is built:
a function that gives every known digest its own slot, without storing keys.
A slot holds the full digest and the winner's locator, so a lookup compares
all 32 bytes before it calls a text a repeat.  Texts that are not in the
history are grouped among themselves.

The hash is a cascade of bit arrays.  Each key is hashed into the first
array; keys that share a position fall through to the next, smaller one.
A key's slot is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import ADDRESS, digest, read, stage, with_addresses, without_rows
from gleaner.session import ship_package

#: Digests in one shard, and rows looked up against it at once, on average at most.
SHARD_DIGESTS = 50_000
LOOKUP_ROWS = 250_000

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (rows of 32 bytes) falls in the bit array of a level."""
    words = digests.view("<u8").reshape(len(digests), 4)
    with np.errstate(over="ignore"):
        x = words[:, 0] + np.uint64(level + 1) * np.uint64(_MULTIPLIERS[0])
        x = (x ^ (x >> np.uint64(31))) * np.uint64(_MULTIPLIERS[1]) + words[:, 1]
        x = (x ^ (x >> np.uint64(29))) * np.uint64(_MULTIPLIERS[0])
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """The bit arrays (as booleans) of a minimal perfect hash over distinct digests."""
    levels = []
    left = digests
    while len(left):
        size = 2 * len(left) + 1
        at = _positions(left, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots_of(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest; -1 where no level has a bit for it."""
    slots = np.full(len(digests), -1, dtype=np.int64)
    left, before = np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        at = _positions(digests[left], level, len(bits))
        hit = bits[at]
        rank = np.cumsum(bits) - 1
        slots[left[hit]] = before + rank[at[hit]]
        before += int(bits.sum())
        left = left[~hit]
    return slots


def _matrix(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, 32)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(rows["digest"])
    levels = build_levels(digests)
    slots = slots_of(digests, levels)
    order = np.empty(len(slots), dtype=np.int64)
    order[slots] = np.arange(len(slots))
    # Ids are nullable, so they travel with a mask.
    keep = rows["keep_id"].to_numpy(dtype=object)[order]
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]],
        "parts": [int(np.ceil(rows["rows"].sum() / LOOKUP_ROWS))],
        "levels": [[np.packbits(bits).tobytes() for bits in levels]],
        "bits": [[len(bits) for bits in levels]],
        "digests": [digests[order].tobytes()],
        "keep_ids": [np.array([0 if pd.isna(x) else int(x) for x in keep], "<i8").tobytes()],
        "no_id": [np.array([pd.isna(x) for x in keep], "?").tobytes()],
        "keep_rows": [rows["keep_row"].to_numpy("<i8")[order].tobytes()],
        "sizes": [rows["rows"].to_numpy("<i8")[order].tobytes()],
    })


_SHARD_SCHEMA = ("shard long, parts long, levels array<binary>, bits array<long>, digests binary, "
                 "keep_ids binary, no_id binary, keep_rows binary, sizes binary")


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    found = rows[["row", "doc_id", "digest"]].copy()
    keep = np.full(len(rows), None, dtype=object)
    keep_row = np.full(len(rows), None, dtype=object)
    size = np.full(len(rows), None, dtype=object)
    if len(rows) and len(index):
        shard = index.iloc[0]
        levels = [np.unpackbits(np.frombuffer(b, np.uint8))[:n].astype(bool)
                  for b, n in zip(shard["levels"], shard["bits"], strict=True)]
        asked = _matrix(rows["digest"])
        slots = slots_of(asked, levels)
        known = np.flatnonzero(slots >= 0)
        same = (_matrix([shard["digests"]])[slots[known]] == asked[known]).all(axis=1)
        known = known[same]
        at = slots[known]
        ids = np.frombuffer(shard["keep_ids"], "<i8")[at].astype(object)
        ids[np.frombuffer(shard["no_id"], "?")[at]] = None
        keep[known] = ids
        keep_row[known] = np.frombuffer(shard["keep_rows"], "<i8")[at]
        size[known] = np.frombuffer(shard["sizes"], "<i8")[at]
    return found.assign(keep_id=pd.array(keep, "Int64"), keep_row=pd.array(keep_row, "Int64"),
                        group_size=pd.array(size, "Int64"))


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the row with the largest id (the last of repeated ones) and the group's size."""
    return (rows.groupBy("digest")
            .agg(F.max(F.struct("doc_id", "row")).alias("w"), F.count(F.lit(1)).alias("rows"))
            .select("digest", F.col("w.doc_id").alias("keep_id"), F.col("w.row").alias("keep_row"), "rows"))


def _shard(shards: int) -> Column:
    lead = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    return F.shiftright(lead * F.lit(shards), 32)


def digest_rows(docs: DataFrame) -> DataFrame:
    """One slim row per document: row number, doc_id and SHA-256 of its text (null: empty); its address, if it has one."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       digest().alias("digest"), *[c for c in ADDRESS if c in docs.columns])


def find_copies(rows: DataFrame, history: DataFrame) -> DataFrame:
    """For each row of ``rows``, which document of its text stays.

    Both inputs are tables from ``digest_rows``.  Returns row, doc_id, digest,
    keep_id, keep_row and group_size.  A text in the history points to the
    history's winner and counts the history's rows; other texts are grouped
    among ``rows``.  The winner of a group is the row with the largest doc_id,
    of repeated rows the last; null ids lose to all others.  An empty table
    gives an empty result.
    """
    ship_package(rows.sparkSession)
    rows = rows.select("row", "doc_id", "digest")
    known = stage(_winners(history), "digests")
    shards = max(1, -(-known.count() // SHARD_DIGESTS))
    index = stage(known.withColumn("shard", _shard(shards)).groupBy("shard")
                  .applyInPandas(_build_shard, _SHARD_SCHEMA), "digest-index")
    # A shard that many rows ask for is given to several tasks.
    asked = (rows.withColumn("shard", _shard(shards))
             .join(index.select("shard", "parts"), "shard", "left")
             .withColumn("part", F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))).drop("parts"))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    looked_up = stage(
        asked.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(
            _look_up, "row long, doc_id long, digest binary, keep_id long, keep_row long, group_size long"),
        "lookups")
    new = looked_up.where(F.col("keep_row").isNull()).select("row", "doc_id", "digest")
    grouped = (new.join(_winners(new), "digest")
               .select("row", "doc_id", "digest", "keep_id", "keep_row", F.col("rows").alias("group_size")))
    return looked_up.where(F.col("keep_row").isNotNull()).unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: that of the largest doc_id.

    All columns are returned as they are.  Texts equal only after a change
    are different.  Of rows that repeat id and text, one stays.
    """
    docs = with_addresses(docs)
    rows = stage(digest_rows(docs), "text-digests")
    return without_rows(docs, rows.join(find_copies(rows, rows).where("row <> keep_row").select("row"), "row"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document of the same text that stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = stage(digest_rows(read(spark, root, "documents")), "text-digests")
    return find_copies(rows, rows).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
