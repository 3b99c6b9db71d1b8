"""Near-duplicate documents by bottom-k sketches, confirmed on whole texts.

A document is the set of its five-word shingles, each hashed once.  Its sketch
holds the k smallest hashes, the *retained* values.  Two documents are linked
if their sets' Jaccard similarity is at least 0.75, and a component is what
links connect.  Nothing is ever compared pair by pair within a group:

1. Documents of equal sets become one node.
2. Inverted lists of the retained values tell which nodes share values.  In
   each list one node is the centre: the one that shares most of its own
   sketch, and its least shared value with most nodes, such as the text that
   others were copied from.  Every node is
   compared with its lists' centres only, so pairs grow with the documents.
   The sketch of two documents' union estimates their similarity; what may
   reach the threshold is compared on full sets.
3. A node's pivot is the most linked of the centres it was compared with.  Nodes
   of one pivot are compared by how they differ from it, unless both are
   linked with it.  Nodes of different pivots are compared by their shingles.
   Either way two sets that similar share one of their rarest entries, so
   only those are listed, and no link is lost.

Step 2 drops a node if too few of its retained values are in any other
sketch.  A link's documents fail that test with a probability below 1e-6.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import ADDRESS, read, scratch_tables, stage, tables_of, tagged, with_addresses, without_rows, words
from gleaner.operators.graph import connected_components
from gleaner.session import ship_package

#: Stores a table under a label and reads it back.
Stage = Callable[[DataFrame, str], DataFrame]

SHINGLE_WORDS = 5
#: Retained values of a sketch.
RETAINED = 48
#: Similarity of a link, as a ratio of whole numbers.
SIMILAR = (3, 4)
#: Chance that a link's documents share fewer retained values than asked for.
MISSED = 1e-6

_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words is one shingle; one without words has none.
    """
    known, codes, sizes = words(texts)
    hashed = pd.util.hash_array(known.to_numpy(zero_copy_only=False), categorize=False)[codes]
    ends = np.cumsum(sizes)

    def finish(h: np.ndarray) -> np.ndarray:
        h = (h ^ (h >> np.uint64(32))) * _MIX
        return (h ^ (h >> np.uint64(29))).view(np.int64)

    rolled = np.zeros(max(0, len(hashed) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * _FACTOR + hashed[i:i + len(rolled)]
    rolled = finish(rolled)
    sets = []
    for end, n in zip(ends.tolist(), sizes.tolist(), strict=True):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[end - n:end - SHINGLE_WORDS + 1]))
        else:
            short = np.array([n], np.uint64)
            for h in hashed[end - n:end]:
                short = short * _FACTOR + h
            sets.append(finish(short)[:n])
    return sets


def least_common(k: int) -> int:
    """How many of k retained values a link's documents have in common, but for a chance of MISSED."""
    good, of = SIMILAR
    chance, common = 0.0, 0
    while True:
        chance += comb(k, common) * good ** common * (of - good) ** (k - common) / of ** k
        if chance > MISSED:
            return common
        common += 1


def _least(size: Column) -> Column:
    """``least_common`` of a sketch of a set of that size."""
    return F.element_at(F.array(*[F.lit(least_common(k)) for k in range(1, RETAINED + 1)]),
                        F.least(size, F.lit(RETAINED)).cast("int"))


_SKETCH = "row long, doc_id long, __file string, __at long, n long, print_a long, print_b long, sketch array<long>"


def sketches(docs: DataFrame) -> DataFrame:
    """One row per addressed document: the size of its set, a fingerprint of it, and its sketch."""
    def sketch(batches):
        for batch in tables_of(batches):
            sets = shingle_sets(batch.column("text"))
            prints = np.frombuffer(b"".join(_fingerprint(s) for s in sets), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("row", "doc_id", *ADDRESS)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array([s[:RETAINED] for s in sets], pa.list_(pa.int64()))],
                [c.split()[0] for c in _SKETCH.split(", ")])

    ship_package(docs.sparkSession)
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       *ADDRESS, "text").mapInArrow(sketch, _SKETCH)


def _fingerprint(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of some nodes."""
    return (tagged(docs, nodes.select(*ADDRESS, F.col("node").alias("tag"))).where("tag IS NOT NULL")
            .select(F.col("tag").alias("node"), "text"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    def compare(batches):
        centre, of_centre = None, None
        for batch in tables_of(batches, 200):
            keep = []
            sets = shingle_sets(batch.column("text_v"))
            for i, u in enumerate(batch.column("u").to_pylist()):
                if u != centre:
                    centre, of_centre = u, shingle_sets(batch.column("text_u").slice(i, 1))[0]
                common = len(np.intersect1d(of_centre, sets[i], assume_unique=True))
                keep.append(SIMILAR[1] * common >= SIMILAR[0] * (len(of_centre) + len(sets[i]) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("node").alias("v"), F.col("text").alias("text_v")), "v")
            .join(texts.select(F.col("node").alias("u"), F.col("text").alias("text_u")), "u")
            .select("u", "v", "text_u", "text_v").mapInArrow(compare, "u long, v long"))


def _may_be_similar(a: Column, b: Column) -> Column:
    """Whether the sketch of two documents' union leaves room for a link."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, RETAINED)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return both >= _least(F.size(union))


def _centre_pairs(nodes: DataFrame, hits: DataFrame) -> DataFrame:
    """Nodes with the centres of their lists (u: centre, v), where sizes and sketches leave room for a link."""
    centres = hits.groupBy("value").agg(F.max(F.struct("share", "spread", (-F.col("node")).alias("m"))).alias("c")).select(
        "value", (-F.col("c.m")).alias("u"))
    pairs = hits.join(centres, "value").where("u <> node").select("u", F.col("node").alias("v")).distinct()
    side = lambda n: nodes.select(F.col("node").alias(n), F.col("n").alias(f"n_{n}"), F.col("sketch").alias(f"s_{n}"))
    return (pairs.join(side("v"), "v").join(side("u"), "u")
            .where(_sizes_allow("n_u", "n_v") & _may_be_similar(F.col("s_u"), F.col("s_v"))).select("u", "v"))


def _pivots(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """(node, pivot, linked): of the centres that a node was compared with, the
    one linked with most nodes, and whether the two are linked."""
    own = pairs.select("u", F.col("u").alias("v")).distinct()
    followers = links.groupBy("u").agg(F.count(F.lit(1)).alias("followers"))
    first = F.max(F.struct("followers", (-F.col("u")).alias("m"))).alias("first")
    pivots = (pairs.unionByName(own).join(followers, "u", "left").groupBy(F.col("v").alias("node")).agg(first)
              .select("node", (-F.col("first.m")).alias("pivot")))
    known = links.select(F.col("v").alias("node"), F.col("u").alias("pivot"), F.lit(True).alias("known"))
    return (pivots.join(known, ["node", "pivot"], "left")
            .select("node", "pivot", (F.col("known").isNotNull() | (F.col("node") == F.col("pivot"))).alias("linked")))


def _sizes_allow(a: str, b: str) -> Column:
    return F.least(a, b) * SIMILAR[1] >= F.greatest(a, b) * SIMILAR[0]


def _by_rarity(lists: DataFrame, size: str, *key: str) -> DataFrame:
    """Entries (node, ``size``, ``key``) that nodes share, with their place ``at``
    in the node's own order: those of no other node first, then by count."""
    often = lists.groupBy(*key).agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    order, whole = Window.partitionBy("node").orderBy("df", "value"), Window.partitionBy("node")
    return lists.join(often, list(key)).withColumn(
        "at", F.col(size) - F.count(F.lit(1)).over(whole) + F.row_number().over(order) - 1)


def _links_around_pivots(pivots: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Links between nodes of one pivot that aren't both linked with it.

    Two sets differ where their differences from the pivot's set differ.  These
    are short and mostly a node's own, unlike the shingles that all copies of
    a text have.  If a node isn't linked with the pivot, the differences of any
    partner must overlap with its own, so one of their rarest entries is shared.
    """
    good, of = SIMILAR
    both, apart = of + good, of - good  # a link's sets differ in at most apart / both of their summed sizes
    loose = pivots.where("not linked").select("pivot").distinct()

    def differences(batches):
        pivot, of_pivot = None, None
        for batch in tables_of(batches, 200):
            found, sizes = [], []
            for i, own in enumerate(shingle_sets(batch.column("text"))):
                if (p := batch.column("pivot")[i].as_py()) != pivot:
                    pivot, of_pivot = p, shingle_sets(batch.column("text_pivot").slice(i, 1))[0]
                found.append(np.setxor1d(own, of_pivot, assume_unique=True))
                sizes.append((len(own), len(of_pivot), len(found[-1])))
            n, n_pivot, d = np.array(sizes, np.int64).reshape(-1, 3).T
            columns = [np.repeat(c, d) for c in (batch.column("node").to_numpy(), batch.column("pivot").to_numpy(), n, n_pivot, d)]
            linked = np.repeat(batch.column("linked").to_numpy(zero_copy_only=False).astype(bool), d)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, linked, np.concatenate(found))],
                                             ["node", "pivot", "n", "n_pivot", "d", "linked", "value"])

    lists = stage(pivots.join(loose, "pivot", "left_semi").join(texts, "node")
                  .join(texts.select(F.col("node").alias("pivot"), F.col("text").alias("text_pivot")), "pivot")
                  .select("node", "pivot", "linked", "text", "text_pivot")
                  .mapInArrow(differences, "node long, pivot long, n long, n_pivot long, d long, linked boolean, value long"),
                  "pivot-differences")
    left = F.col("d") - F.col("at")
    with_loose = 2 * both * left > both * F.col("d") + apart * (F.col("n_pivot") - F.col("n"))
    with_linked = ~F.col("linked") & (good * left >= good * F.col("d") - apart * F.col("n"))
    rare = stage(_by_rarity(lists, "d", "pivot", "value").where(with_loose | with_linked)
                 .select("pivot", "value", "node", "linked", "n", "d", "at"), "rare-differences")
    x = rare.where("not linked").select("pivot", "value", *[F.col(c).alias(f"{c}_x") for c in ("node", "n", "d", "at")])
    room = F.least(F.col("d_x") - F.col("at_x"), left)
    pairs = (x.join(rare, ["pivot", "value"]).where(
        (F.col("linked") | (F.col("node_x") < F.col("node"))) & _sizes_allow("n_x", "n")
        & (2 * both * room >= both * (F.col("d_x") + F.col("d")) - apart * (F.col("n_x") + F.col("n"))))
        .select(F.least("node_x", "node").alias("u"), F.greatest("node_x", "node").alias("v")).distinct())
    return _confirmed(pairs, texts)


def _links_across_pivots(hits: DataFrame, pivots: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Links between nodes of different pivots; a node without one is its own."""
    hits = hits.join(pivots.select("node", "pivot"), "node", "left").withColumn("g", F.coalesce("pivot", "node"))
    mixed = hits.groupBy("value").agg(F.min("g").alias("a"), F.max("g").alias("b")).where("a <> b").select("value")
    open_nodes = (hits.join(mixed, "value").groupBy("node", "g", "least").agg(F.count(F.lit(1)).alias("c"))
                  .where("c >= least").select("node", "g"))

    def listed(batches):
        for batch in tables_of(batches):
            for node, g, s in zip(batch.column("node").to_pylist(), batch.column("g").to_pylist(),
                                  shingle_sets(batch.column("text")), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(s), x)) for x in (node, g, len(s))] + [pa.array(s)],
                                                 ["node", "g", "n", "value"])

    shingles = stage(open_nodes.join(texts, "node").select("node", "g", "text")
                     .mapInArrow(listed, "node long, g long, n long, value long"), "open-shingles")
    good, of = SIMILAR
    rare = _by_rarity(shingles, "n", "value").where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * good / of))
    rare = stage(rare.select("value", "node", "g", "n", "at"), "rare-shingles")
    # In a list that one group dominates, only the others' nodes look for partners.
    main = (rare.groupBy("value", "g").agg(F.count(F.lit(1)).alias("c")).groupBy("value")
            .agg(F.max(F.struct("c", "g")).alias("m"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
            .select("value", F.col("m.g").alias("main")))
    x = rare.join(main.select("value", "main"), "value").where("g <> main").select(
        "value", *[F.col(c).alias(f"{c}_x") for c in ("node", "g", "n", "at")])
    room = F.least(F.col("n_x") - F.col("at_x"), F.col("n") - F.col("at"))
    pairs = (x.join(rare, "value").where(
        (F.col("g_x") != F.col("g")) & _sizes_allow("n_x", "n")
        & (room * (good + of) >= (F.col("n_x") + F.col("n")) * good))
        .select(F.least("node_x", "node").alias("u"), F.greatest("node_x", "node").alias("v")).distinct())
    return _confirmed(pairs, texts)


def _components(docs: DataFrame) -> DataFrame:
    """Each addressed row's number, doc_id, address, set size ``n`` and the number of its component."""
    with scratch_tables(docs.sparkSession) as scratch:
        return stage(_find_components(docs, scratch), "document-components")


def _find_components(docs: DataFrame, stage: Stage) -> DataFrame:
    rows = stage(sketches(docs), "sketches")
    sets = rows.where("n > 0").groupBy("print_a", "print_b").agg(F.min("row").alias("node"))
    sets = stage(sets, "distinct-sets")
    nodes = stage(rows.join(sets.select("node"), F.col("row") == F.col("node"), "left_semi")
                  .withColumnRenamed("row", "node"), "nodes")
    values = nodes.select("node", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    hits = stage(values.join(shared, "value"), "shared-values")
    share = (hits.groupBy("node", "n").agg(F.count(F.lit(1)).alias("c"), F.min("df").alias("spread"))
             .withColumn("least", _least(F.col("n")))
             .where("c >= least")
             .select("node", "least", "spread", (F.col("c") / F.least("n", F.lit(RETAINED))).alias("share")))
    share = stage(share, "candidates")
    hits = stage(hits.select("node", "value").join(share, "node"), "candidate-values")
    texts = stage(_texts(docs, nodes.join(share.select("node"), "node", "left_semi")), "candidate-texts")
    pairs = stage(_centre_pairs(nodes, hits), "centre-pairs")
    links = stage(_confirmed(pairs, texts), "centre-links")
    pivots = stage(_pivots(pairs, links), "pivots")
    links = (links.unionByName(stage(_links_around_pivots(pivots, texts, stage), "links-around-pivots"))
             .unionByName(stage(_links_across_pivots(hits, pivots, texts, stage), "links-across-pivots")))
    linked = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    components = stage(connected_components(linked, links), "components")
    # Back from sets to documents.
    return (rows.select("row", "doc_id", *ADDRESS, "n", "print_a", "print_b").join(sets, ["print_a", "print_b"], "left")
            .join(components, "node", "left").withColumn("component", F.coalesce("component", "node", "row"))
            .select("row", "doc_id", *ADDRESS, "n", "component"))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document with its component.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, its own included), kept (whether that is its own).  Texts without
    words, null ones too, are linked with nothing.  Rows of equal text are
    linked, whatever their ids.  An empty table gives an empty result.
    """
    whole = _components(with_addresses(docs))
    names = stage(whole.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component-names")
    return whole.join(names, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each component: that of the smallest doc_id.

    All columns are returned as they are.  Null ids lose to all others, and
    of rows that repeat id and text one stays.
    """
    docs = with_addresses(docs)
    whole = _components(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first")
    firsts = stage(whole.groupBy("component").agg(first), "component-firsts")
    return without_rows(docs, whole.join(firsts, "component").where("row <> first.row"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_copies(read(spark, root, "documents"))
