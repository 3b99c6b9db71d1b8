"""Packing documents into training sequences of a fixed length.

Best-fit decreasing over the whole corpus: the longest pieces first, each
into the open sequence with the least room that still takes it, which a
segment tree over the remaining capacities finds in logarithmic time.

Pieces of one length are interchangeable, so the packing is worked out on how
many pieces there are of each length.  That summary has at most ``max_tokens``
numbers, however large the corpus is.  Its result is a list of *moves*: "the
pieces of length L ranked a to b go into sequences s, s+1, ... at offset o".
Ranks are then given to the pieces by distributed counting, and every piece
finds its move by its length and rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.common import partitions, read, stage, tables_of, words
from gleaner.session import ship_package

MAX_TOKENS = 2048
#: Token id put after each document.
END = 0
#: Distinct words whose ids a worker remembers.
REMEMBERED = 300_000


class TokenIds:
    """Token ids of whole texts.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its chunks.  It also ignores case and keeps
    letters apart from marks, so most chunks are a word and marks that were
    seen before.  New words of letters are encoded together, which costs half
    of single calls, and told apart by the tokens that end a word.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        # Special tokens are written "<|name|>", in lower case only.
        special = pc.match_substring(texts, "<|")
        chunks, codes, sizes = words(pc.if_else(special, "", texts))
        coded = self._chunks(chunks.to_pylist())
        # Put the ids of the distinct chunks in a row, and pick each text's from it.
        lengths = np.array([len(c) // 4 for c in coded], np.int64)
        starts = np.cumsum(lengths) - lengths
        each = lengths[codes]
        ends = np.cumsum(each)
        at = np.repeat(starts[codes] - ends + each, each) + np.arange(each.sum())
        ids = np.frombuffer(b"".join(coded), "<u4")[at]
        found = np.split(ids, np.concatenate([[0], ends])[np.cumsum(sizes)[:-1]])
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            found[i], = self._encode([texts[int(i)].as_py()])
        return found

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        cut = []
        for chunk in chunks:
            word = chunk.rstrip(_MARKS)
            cut.append((word, chunk[len(word):]) if word[-1:] in _LETTERS else (chunk, ""))
        self._learn(set(chain.from_iterable(cut)))
        return [self.known[word] + self.known[marks] if marks else self.known[word] for word, marks in cut]

    def _learn(self, parts: set[str]) -> None:
        new = parts - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": b""}
            new = parts - self.known.keys()
        plain = [w for w in new if _LETTERS.issuperset(w)]
        for start in range(0, len(plain), 20_000):
            some = plain[start:start + 20_000]
            ids, = self._encode([" ".join(some)])
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(some, [0, *ends[:-1]], ends, strict=True))
        other = list(new.difference(plain))
        self.known.update((w, ids.tobytes()) for w, ids in zip(other, self._encode(other), strict=True))


#: Marks that may follow a word; the apostrophe can belong to it.
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Latin letters, whose runs are one unit each, and no text at all.  The dotted
#: capital I is left out: its lower case is a letter and a mark.
_LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.isalpha() and c != "\u0130") | {""}


@lru_cache(maxsize=1)
def token_ids(tokenizer_json: str) -> TokenIds:
    """The encoder of a worker process, which remembers words from task to task."""
    return TokenIds(tokenizer_json)


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(ids: bytes, max_tokens: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of a document's ids, cut only where it is too long."""
    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
        part = ids[at:at + 4 * max_tokens]
        yield piece, at // 4, len(part) // 4, zlib.crc32(part)


def token_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """The pieces of every document: its ids and the end id, cut at ``max_tokens``."""
    ship_package(docs.sparkSession)
    end = np.array([END], "<u4").tobytes()

    def encode(batches):
        ids_of = token_ids(tokenizer_json)
        for batch in tables_of(batches, 1000):
            rows = [(doc, *p) for doc, ids in zip(batch.column("doc_id").to_pylist(), ids_of(batch.column("text")), strict=True)
                    for p in cut(ids.tobytes() + end, max_tokens)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, _PIECES)


_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


class Capacities:
    """A segment tree over remaining capacities 0..top: which hold an open sequence."""

    def __init__(self, top: int):
        self.base = 1 << top.bit_length()
        self.any = [False] * (2 * self.base)

    def set(self, capacity: int, is_open: bool) -> None:
        i = capacity + self.base
        self.any[i] = is_open
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] or self.any[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The least capacity of an open sequence that takes ``length``."""
        i = length + self.base
        if self.any[i]:
            return length
        while i > 1:  # up to the first subtree on the right that holds one
            if i % 2 == 0 and self.any[i + 1]:
                i += 1
                break
            i //= 2
        else:
            return None
        while i < self.base:
            i = 2 * i if self.any[2 * i] else 2 * i + 1
        return i - self.base


def best_fit(counts: dict[int, int], max_tokens: int) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing on how many pieces there are of each length.

    Returns moves (length, first rank, first sequence, offset): the pieces of
    that length from that rank to the next move's go to consecutive sequences.
    The same sequences come out as if the pieces were placed one by one.
    """
    tree = Capacities(max_tokens)
    open_at: dict[int, list[tuple[int, int]]] = {}  # capacity -> runs (first sequence, how many)
    moves, sequences = [], 0

    def put(capacity: int, run: tuple[int, int]) -> None:
        if capacity and run[1]:
            open_at.setdefault(capacity, []).append(run)
            tree.set(capacity, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity, first = max_tokens, sequences
                each = capacity // length
                n = -(-left // each)
                sequences += n
            else:
                first, n = open_at[capacity].pop()
                if not open_at[capacity]:
                    tree.set(capacity, False)
                each = capacity // length
            # A sequence that has taken one piece is the tightest for the next,
            # so each is filled before its neighbour; the last may stay short.
            full = min(n, left // each)
            for layer in range(each if full else 0):
                moves.append((length, rank, first, max_tokens - capacity + layer * length))
                rank += full
            put(capacity - each * length, (first, full))
            left -= full * each
            if full < n and left:
                for layer in range(left):
                    moves.append((length, rank, first + full, max_tokens - capacity + layer * length))
                    rank += 1
                put(capacity - left * length, (first + full, 1))
                full, left = full + 1, 0
            put(capacity, (first + full, n - full))
    return moves


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with their sequence_id and offset.

    Pieces must be 1 to ``max_tokens`` long and in a stored table, as it is
    read twice.  Repeated rows are packed as often as they come.
    """
    spark = pieces.sparkSession
    salts = partitions(spark)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    sizes = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stage(sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = best_fit(counts, max_tokens)
    lengths, ranks, firsts, offsets = (np.array(x, np.int64) for x in zip(*moves, strict=True)) if moves else [np.zeros(0, np.int64)] * 4
    # Moves come by falling length and rising rank: one sorted key for both.
    span = int(max(counts.values(), default=0)) + 1
    keys = (max_tokens - lengths) * span + ranks

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (max_tokens - length) * span + rank, side="right") - 1
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(firsts[at] + rank - ranks[at]), pa.array(offsets[at])],
                [*names, "sequence_id", "offset"])

    names = pieces.columns
    inside = Window.partitionBy("length", "salt").orderBy(*names)
    ranked = (salted.join(sizes.select("length", "salt", "before"), ["length", "salt"])
              .withColumn("rank", F.col("before") + F.row_number().over(inside) - 1)
              .select(*names, F.col("rank").cast("long").alias("rank")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, `offset` long")


def pack_documents(docs: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece of every document, with its place in a sequence.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    A null or empty text is one piece that holds the end id alone; an empty
    table gives no pieces.  Other columns of ``docs`` are not looked at.
    """
    return pack(stage(token_pieces(docs, tokenizer_json, max_tokens), "pieces"), max_tokens)


def word_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer's definition, read from ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read(spark, root, "documents"), word_tokenizer())
