"""Ranked search of documents by the words of short items.

A document's score for an item adds up, over the item's terms, the term's
weight times a saturating share of its occurrences; longer documents need more
of them.  All sums are of whole numbers, so equal scores are truly equal.

Many documents look alike to the items, copies above all:

1. Documents are restricted to the words that items use.  What is left is a
   *bag*: which of these words occur, and how often.
2. Documents of one bag and one length norm are a class.  A hash brings them
   together, and whole bags are compared.  All have the same scores.
3. Each class is scored once, against all items at a time, through lists of the
   items that use a word.  A class stands for its members in the order of
   their ids; only the first k can be among an item's best k.

Items are searched in blocks, so that what every task holds stays bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import plain_texts, read, stage, tables_of, words
from gleaner.operators.ranking import top_k_per_group
from gleaner.session import ship_package

#: Items, and characters of their texts, in one block.
BLOCK_ITEMS, BLOCK_CHARS = 5_000, 20_000_000


def item_terms(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(vocabulary, starts, items, repeats): the items that use a word are those
    from its start to the next one's."""
    known, codes, sizes = words(plain_texts(pa.array(texts, pa.string())))
    item = np.repeat(np.arange(len(texts)), sizes)
    pairs, repeats = np.unique(codes.astype(np.int64) * max(len(texts), 1) + item, return_counts=True)
    term, item = np.divmod(pairs, max(len(texts), 1))
    return known, np.searchsorted(term, np.arange(len(known) + 1)), item, repeats


def bags(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n, bag) of every document that has terms.

    ``n`` counts all its terms.  The bag lists numbers of vocabulary words and
    their occurrences, by rising number.
    """
    def restrict(batches):
        for batch in tables_of(batches):
            known, codes, sizes = words(plain_texts(batch.column("text")))
            term = pc.fill_null(pc.index_in(known, value_set=vocabulary.cast(known.type)), -1).to_numpy(zero_copy_only=False)[codes].astype(np.int64)
            at = np.repeat(np.arange(len(sizes)), sizes)
            pairs, tf = np.unique((at * len(vocabulary) + term)[term >= 0], return_counts=True)
            at, term = np.divmod(pairs, max(len(vocabulary), 1))
            data = np.stack([term, tf], axis=1).astype("<i4").tobytes()
            ends = (8 * np.searchsorted(at, np.arange(len(sizes) + 1))).tolist()
            found = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                ["doc_id", "n", "bag"])
            yield found.filter(pa.array(sizes > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(restrict, "doc_id long, n long, bag binary")


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, occurrences) of all bags of a batch."""
    held = column.to_pylist()
    term, tf = np.frombuffer(b"".join(held), "<i4").reshape(-1, 2).T.astype(np.int64)
    return np.repeat(np.arange(len(held)), [len(b) // 8 for b in held]), term, tf


def document_counts(found: DataFrame, size: int) -> np.ndarray:
    """In how many documents each vocabulary word occurs."""
    def count(batches):
        seen = np.zeros(size, np.int64)
        for batch in batches:
            seen += np.bincount(_pairs(batch.column("bag"))[1], minlength=size)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["term", "df"])

    totals = np.zeros(size, np.int64)
    for row in found.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        totals[row["term"]] = row["df"]
    return totals


def classes(found: DataFrame, documents: int, terms: int, k: int) -> DataFrame:
    """(m, bag, members): documents that all items score alike, with their first ``k`` ids."""
    key = ["hash", "m", "bag"]
    normed = (found.where("doc_id IS NOT NULL AND octet_length(bag) > 0")
              .withColumn("m", F.expr(f"100 - 75 + (75 * n * {documents}L) div {max(terms, 1)}L"))
              .withColumn("hash", F.xxhash64("m", "bag")))
    # Every task passes on k members of a class at most, so a large class is no large group.
    first = normed.withColumn("r", F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))).where(F.col("r") <= k)
    return first.groupBy(*key).agg(F.array_sort(F.collect_list("doc_id")).alias("members")).select("m", "bag", "members")


def _best(held: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of the rows (item, score, doc_id) of each item."""
    held = held[:, np.lexsort((held[2], -held[1], held[0]))]
    starts = np.flatnonzero(np.diff(held[0], prepend=-1))
    return held[:, np.arange(held.shape[1]) - np.repeat(starts, np.diff(starts, append=held.shape[1])) < k]


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    vocabulary, starts, users, repeats = item_terms([r["text"] for r in items])
    found = stage(bags(docs, vocabulary), "bags")
    total = found.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * document_counts(found, len(vocabulary)) + 1))).astype(np.int64)
    n = len(items)

    def score(batches):
        held = np.zeros((3, 0), np.int64)
        for batch in tables_of(batches, max(1, min(2000, 4_000_000 // n))):
            row, term, tf = _pairs(batch.column("bag"))
            worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * batch.column("m").to_numpy()[row]))
            # Every term's worth goes to each item that uses it.
            uses = np.diff(starts)[term]
            ends = np.cumsum(uses)
            at = np.repeat(starts[term] - ends + uses, uses) + np.arange(uses.sum())
            scores = np.zeros(batch.num_rows * n, np.int64)
            np.add.at(scores, np.repeat(row, uses) * n + users[at], np.repeat(worth, uses) * repeats[at])
            scores = scores.reshape(-1, n)
            least = np.partition(scores, -k, axis=0)[-k] if len(scores) > k else 0
            which, item = np.nonzero((scores >= least) & (scores > 0))
            members = batch.column("members")
            of = np.diff(members.offsets.to_numpy())
            first = (members.offsets.to_numpy() - members.offsets[0].as_py())[which]
            times = of[which]
            place = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            new = np.stack([np.repeat(item, times), np.repeat(scores[which, item], times), members.flatten().to_numpy()[place]])
            held = _best(np.concatenate([held, new], axis=1), k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], ["item", "score", "doc_id"])

    scored = classes(found, total["docs"], total["terms"], k).mapInArrow(score, "item long, score long, doc_id long")
    best = top_k_per_group(scored, ["item"], [F.col("score").desc(), F.col("doc_id").asc()], k)
    names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "item long, item_id long")
    return stage(best.join(names, "item").select("item_id", "rank", "doc_id", "score"), "search-results")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text).

    Columns: item_id, rank (from 1), doc_id, score.  Only scores above 0
    count, and ties go to smaller ids.  Items repeated as they are count once;
    different texts of one item_id are one item.  Null texts have no terms.
    Documents without an id count in the statistics but can't be found; rows
    that repeat a document are found as often as they come.  Other columns are
    not looked at.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    items = stage(items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")), "items")
    size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    blocks = max(-(-size["n"] // BLOCK_ITEMS), -(-size["chars"] // BLOCK_CHARS))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if some:
            found = found.unionByName(_search_block(docs, some, k))
    return found


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))


_TERMS = """regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')"""

BENCHMARK_SEARCH_SQL = f"""
WITH words AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
wanted AS (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM wanted) GROUP BY doc_id, term),
weight AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
           FROM tf, total GROUP BY term),
scores AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms)))) AS BIGINT) AS score
           FROM wanted JOIN weight USING (term) JOIN tf USING (term) JOIN lengths USING (doc_id), total GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
