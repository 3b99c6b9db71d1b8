"""Ranked search, importance resampling and mixture-controlled packing, against plain Python.

Small texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gleaner.llm import lexical_search, mixture_packing, packing, resampling
from oracle import assert_same_rows

ODD = [None, "", " \t\n", "one", "One  ONE", "x" * 30_000 + " one", "é ß \U0001F600", "a_b-c d\0e", "one two", "one two"]


def frame(spark, texts, **more):
    """Documents with repeated and missing ids, and columns whose names operators use themselves."""
    rows = [(i if i != 3 else None, t, f"s{i % 3}" if i % 5 else None, 1, "own", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, rank int, bag string, length int")


def plain_words(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def prose(seed, n, words=60):
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.paretovariate(0.7)) % words}" for _ in range(n))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_benchmark_search_matches_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert_same_rows(lexical_search.benchmark_search(spark, root), root, lexical_search.BENCHMARK_SEARCH_SQL)


def ranked(docs, items, k):
    bags = [(i, Counter(plain_words(t))) for i, t in docs]
    n, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    found = set()
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 8 * m))
                        for w in plain_words(text) if bag[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_in_blocks_with_large_classes(spark, monkeypatch):
    texts = ODD + [prose(i % 7, 12) for i in range(80)] + [prose(i, 40) for i in range(40)]
    docs = frame(spark, texts)
    items = [(i, prose(100 + i, 6)) for i in range(12)] + [(50, "ONE one é"), (51, None), (52, "-"), (53, "nowhere")]
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    want = ranked([(r["doc_id"], r["text"]) for r in docs.collect()], items, 4)
    assert {tuple(r) for r in lexical_search.search(docs, queries, 4).collect()} == want
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 5)
    assert {tuple(r) for r in lexical_search.search(docs, queries, 4).collect()} == want
    assert lexical_search.search(docs.limit(0), queries).count() == lexical_search.search(docs, queries.limit(0)).count() == 0


def test_features_are_hashed_words_and_pairs():
    texts = [*ODD, "y" * 2000 + " b " + "y" * 2000 + " b " + "z" * 2000, "q1 \U0001F600z あ"]
    text, bucket, n = resampling.features(pa.array(texts), 10_000)
    for i, t in enumerate(texts):
        w = plain_words(t)
        assert n[i] == len(w)
        assert sorted(bucket[text == i]) == sorted(zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])])


def resampled(docs, target):
    def hashed(text):
        w = plain_words(text)
        return len(w), [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    rows = [(i, *hashed(t)) for i, t in docs]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for x in target for b in hashed(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    found = []
    for i, n, buckets in rows:
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets) // max(len(buckets), 1)
        found.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n])
    able = sorted((r for r in found if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in found)


def test_resampling_matches_brute_force(spark):
    docs = frame(spark, ODD + [prose(i, 15 + i % 30) for i in range(120)])
    target = ["w1 w2 w3 one", None, "w1 w2"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = Counter(map(tuple, resampling.resample(docs, wanted).collect()))
    assert found == resampled([(r["doc_id"], r["text"]) for r in docs.collect()], target)
    assert resampling.resample(docs.limit(0), wanted).count() == 0
    assert resampling.resample(docs, wanted.limit(0)).count() == docs.count()


def check_sequences(pieces, top):
    """No gap, no overlap, and no padding; returns each sequence's length."""
    held = defaultdict(list)
    for sequence, offset, length in pieces:
        held[sequence].append((offset, length))
    for parts in held.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] == top or (ends[-1] < top and ends[-1] & (ends[-1] - 1) == 0)
    return {s: sum(n for _, n in parts) for s, parts in held.items()}


def test_every_token_has_its_place_in_any_deal():
    for seed in range(150):
        draw = random.Random(seed)
        queues, top, slots = draw.choice([1, 2, 3, 7]), draw.choice([16, 64]), draw.choice([1, 4, 8])
        tokens, rows = [0] * queues, []
        for queue in range(queues):
            for _ in range(draw.randint(0, 25)):
                n = draw.choice([1, 2, 30, draw.randint(1, 300)])
                rows.append((queue, tokens[queue], n))
                tokens[queue] += n
        deal = mixture_packing.Deal(tokens, tokens if seed % 2 else [draw.random() for _ in tokens], top, slots)
        row, start, size, sequence, offset = deal.pieces(*np.array(rows, np.int64).reshape(-1, 3).T)
        check_sequences(zip(sequence.tolist(), offset.tolist(), size.tolist()), top)
        for i, (_, _, n) in enumerate(rows):
            ends = np.cumsum(np.concatenate([[0], size[row == i]]))
            assert ends[-1] == n and start[row == i].tolist() == ends[:-1].tolist()


def test_sequences_keep_to_their_targets():
    tokens, weights = [400_000, 100_000, 4_000], [0.6, 0.3, 0.1]
    deal = mixture_packing.Deal(tokens, weights)
    queue = np.repeat(np.arange(3), [t // 100 for t in tokens])
    start = np.concatenate([np.arange(0, t, 100) for t in tokens])
    row, _, size, sequence, _ = deal.pieces(queue, start, np.full(len(queue), 100))
    share = np.zeros((sequence.max() + 1, 3))
    np.add.at(share, (sequence, queue[row]), size)
    # The smallest queue lasts for some nine sequences; until then each is within a slot of its target.
    ahead = np.cumsum(share[:8], axis=0) - 4096 * np.outer(np.arange(1, 9), weights)
    assert np.abs(ahead).max() <= 2 * 512


def test_packed_pieces_give_back_all_tokens(spark):
    texts = ODD + [prose(i, 1 + 37 * i) for i in range(50)]
    docs, tokenizer = frame(spark, texts), packing.word_tokenizer()
    ids_of = packing.TokenIds(tokenizer)
    for targets in (None, {"s1": 1.0, "s0": 2.0}):
        pieces = mixture_packing.pack_mixed(docs, tokenizer, targets, 1024).collect()
        lengths = check_sequences(((r["sequence_id"], r["offset"], r["length"]) for r in pieces), 1024)
        found = Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in pieces)
        tokens = {r["doc_id"]: [*ids_of(pa.array([r["text"]], pa.string()))[0].tolist(), 2] for r in docs.collect()}
        assert sum(lengths.values()) == sum(map(len, tokens.values())) + len(tokens[len(texts) - 1])  # the last row comes twice
        for doc, start, n, crc, total in found:
            part = tokens[doc][start:start + n]
            assert len(part) == n and total == len(tokens[doc]) and crc == zlib.crc32(np.array(part, "<u4").tobytes())
    assert mixture_packing.pack_mixed(docs.limit(0), tokenizer).count() == 0


def test_sources_beyond_the_largest_share_a_queue(spark, monkeypatch):
    monkeypatch.setattr(mixture_packing, "QUEUES", 2)
    docs = frame(spark, [prose(i, 50 + i) for i in range(60)])
    pieces = mixture_packing.pack_mixed(docs, packing.word_tokenizer(), max_tokens=256).collect()
    check_sequences(((r["sequence_id"], r["offset"], r["length"]) for r in pieces), 256)
