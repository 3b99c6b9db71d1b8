"""Packing documents into sequences that each mix their sources in target proportions.

Every source is a queue: its documents' tokens, one after another.  A sequence
is a window of equal slots, and slots are dealt by deficit round-robin.  With
each window a source earns its share of the slots; it fills the whole slots that
it has earned and carries the rest, its deficit, on to the next window.  So a
small source fills a slot now and then instead of a few tokens every time.
When a source runs dry, the others go on.

What a source has filled after any number of windows follows from its share
alone.  Each task can therefore place its documents by itself, as soon as the
tokens that lie before them in their queue are known: deficits carry over from
partition to partition without anything being passed along.  What remains of
the queues, less than a slot each, comes last, in sequences of a power of two.
No token is padding.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import read, stage, tables_of
from gleaner.llm.packing import token_ids, word_tokenizer
from gleaner.session import ship_package

MAX_TOKENS = 4096
#: Slots of a sequence.
SLOTS = 8
#: Token id put after each document.
END = 2
#: Queues at most; the sources with the fewest tokens share the last one.
QUEUES = 256
#: A share is kept in this many parts of a slot.
_PARTS = 1 << 20


def queued_tokens(docs: DataFrame, tokenizer_json: str, end: int = END) -> DataFrame:
    """Token ids of every document, and how many tokens its source has before it in the same ``part``."""
    def encode(batches):
        ids_of, part, before = token_ids(tokenizer_json), TaskContext.get().partitionId(), {}
        kind = "<u2" if max(len(ids_of.ends), end + 1) <= 1 << 16 else "<u4"
        last = np.array([end], kind).tobytes()
        for batch in tables_of(batches, 2500):
            starts, lengths, held = [], [], []
            for source, ids in zip(batch.column("source").to_pylist(), ids_of(batch.column("text")), strict=True):
                starts.append(before.get(source, 0))
                lengths.append(len(ids) + 1)
                before[source] = starts[-1] + len(ids) + 1
                held.append(ids.astype(kind).tobytes() + last)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * batch.num_rows, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.binary())],
                ["doc_id", "source", "part", "before", "length", "ids"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
                       ).mapInArrow(encode, "doc_id long, source string, part int, before long, length long, ids binary")


class Deal:
    """Where each queue's tokens go: the whole schedule, from the queues' sizes and weights."""

    def __init__(self, tokens: list[int], weights: list[float], max_tokens: int = MAX_TOKENS, slots: int = SLOTS):
        self.slot, self.max_tokens = max_tokens // slots, max_tokens
        tokens = np.array(tokens, np.int64)
        self.full = tokens // self.slot
        share = np.array(weights, float) / (sum(weights) or 1)
        #: Parts of a slot that a queue earns with each window.
        self.earned = np.maximum(1, np.floor(share * slots * _PARTS)).astype(np.int64)
        left = tokens - self.full * self.slot
        self.left_at = int(self.full.sum()) * self.slot + np.cumsum(left) - left
        # Where sequences start from the first that holds such tokens: whole ones, then
        # each as long as the greatest power of two that still fills up.
        total, rest = int(tokens.sum()), int(self.full.sum()) * self.slot
        self.first = rest // max_tokens
        starts = [i * max_tokens for i in range(self.first, total // max_tokens + 1)]
        while starts[-1] < total:
            starts.append(starts[-1] + (1 << (total - starts[-1]).bit_length() - 1))
        self.starts = np.array(starts)

    def filled(self, window: np.ndarray) -> np.ndarray:
        """Slots that each queue (column) has filled after so many windows (row)."""
        # Beyond the window in which a queue runs dry the product could overflow.
        last = (self.full * _PARTS + self.earned - 1) // self.earned
        return np.minimum(self.full, np.minimum(window[:, None], last) * self.earned // _PARTS)

    def slot_places(self, queue: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Where among all slots each queue's slot comes."""
        window = -(-(slot + 1) * _PARTS // self.earned[queue])
        before, after = self.filled(window - 1), self.filled(window)
        row = np.arange(len(queue))
        # In a window, queues take turns in their order, each with all its slots.
        turn = np.cumsum(after - before, axis=1)[row, queue] - (after - before)[row, queue]
        return before.sum(axis=1) + turn + slot - before[row, queue]

    def pieces(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """(row, start in the document, length, sequence, offset) of the pieces of documents.

        Documents lie at ``start`` in their queue.  They are cut only where they leave a slot,
        and slots of one sequence that follow each other count as one.
        """
        first, last = start // self.slot, (start + length - 1) // self.slot
        n = last - first + 1
        row = np.repeat(np.arange(len(n)), n)
        slot = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[row]
        a = np.maximum(slot * self.slot, start[row])
        size = np.minimum((slot + 1) * self.slot, (start + length)[row]) - a
        whole = slot < self.full[queue[row]]
        at = self.left_at[queue[row]] + a - slot * self.slot
        at[whole] = self.slot_places(queue[row][whole], slot[whole]) * self.slot + (a - slot * self.slot)[whole]
        # What is left of the queues can reach over the start of other sequences.
        inner = np.searchsorted(self.starts, at, side="right")
        times = np.searchsorted(self.starts, at + size, side="left") - inner + 1
        k = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, a, size, at, inner, times = (np.repeat(x, times) for x in (row, a, size, at, inner, times))
        start_at = lambda i: self.starts[np.clip(i, 0, len(self.starts) - 1)]
        low = np.where(k > 0, start_at(inner + k - 1), at)
        high = np.where(k < times - 1, start_at(inner + k), at + size)
        a, at, size = a + low - at, low, high - low
        place = np.searchsorted(self.starts, at, side="right") - 1
        sequence = np.where(place < 0, at // self.max_tokens, self.first + place)
        offset = at - np.where(place < 0, sequence * self.max_tokens, start_at(place))
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (sequence[1:] != sequence[:-1]) | (at[1:] != (at + size)[:-1])
        heads = np.flatnonzero(new)
        return row[heads], (a - start[row])[heads], np.add.reduceat(size, heads) if len(heads) else size, sequence[heads], offset[heads]


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, `offset` long"


def pack_mixed(docs: DataFrame, tokenizer_json: str, targets: dict[str, float] | None = None,
               max_tokens: int = MAX_TOKENS, slots: int = SLOTS, end: int = END) -> DataFrame:
    """One row per piece of every document (doc_id, text, source), with its place in a sequence.

    ``targets`` gives the weight of each source; sources that it doesn't name
    have none and come last.  By default a source weighs what it has, so every
    sequence mixes the sources as the corpus does.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    A null or empty text is one piece that holds the end id alone, a null
    source counts as an empty one, and repeated rows are packed as often as they
    come.  An empty table gives no pieces.  Other columns are not looked at.
    """
    queued = stage(queued_tokens(docs, tokenizer_json, end), "queued-tokens")
    sizes = stage(queued.groupBy("source", "part").agg(F.sum("length").alias("tokens")), "queue-parts")
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    largest = totals.orderBy(F.col("tokens").desc(), "source").limit(QUEUES - 1).collect()
    named = docs.sparkSession.createDataFrame([(r["source"], i) for i, r in enumerate(largest)], "source string, queue int")
    rest = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n")).first()["n"] - sum(r["tokens"] for r in largest)
    tokens = [r["tokens"] for r in largest] + [rest]
    weights = tokens if targets is None else [targets.get(r["source"], 0) for r in largest] + [0]
    deal = Deal(tokens, weights, max_tokens, slots)

    # Tokens before each source's part: those of earlier parts, then of the queue's other sources in this part.
    parts = sizes.join(named, "source", "left").withColumn("queue", F.coalesce("queue", F.lit(len(largest))))
    earlier = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_part = (parts.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens"))
               .select("queue", "part", earlier(Window.partitionBy("queue").orderBy("part")).alias("base")))
    bases = stage(parts.withColumn("inside", earlier(Window.partitionBy("queue", "part").orderBy("source")))
                  .join(by_part, ["queue", "part"]).select("source", "part", "queue", (F.col("base") + F.col("inside")).alias("base")), "queue-starts")

    def place(batches):
        for batch in tables_of(batches, 200):
            length = batch.column("length").to_numpy()
            row, start, size, sequence, offset = deal.pieces(batch.column("queue").to_numpy(), batch.column("at").to_numpy(), length)
            crcs, held = [], (-1, b"")
            for i, a, n in zip(row.tolist(), start.tolist(), size.tolist(), strict=True):
                if i != held[0]:
                    data = batch.column("ids")[i].as_py()
                    held = i, np.frombuffer(data, "<u2" if len(data) == 2 * length[i] else "<u4").astype("<u4").tobytes()
                crcs.append(zlib.crc32(held[1][4 * a:4 * (a + n)]))
            columns = [batch.column("doc_id").take(pa.array(row)), start, size, pa.array(crcs, pa.int64()), length[row], sequence, offset]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return (queued.join(bases, ["source", "part"]).select("doc_id", "queue", (F.col("base") + F.col("before")).alias("at"), "length", "ids")
            .mapInArrow(place, _PIECES))


def mixed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each with the corpus's mix of sources."""
    return pack_mixed(read(spark, root, "documents"), word_tokenizer())
