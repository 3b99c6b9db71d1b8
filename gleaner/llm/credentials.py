"""Finding secrets in texts: three fixed patterns and a test for random strings.

The patterns find assignments (``password = ...``), access keys and long
hexadecimal runs.  Beyond them, a token is taken for a secret when a character
Markov model of random strings explains it much better than one of ordinary
identifiers.  Short tokens and those without digits, as most words are, need
more evidence than long ones of letters and digits.

Both models are first-order, over case-folded characters.  The random one is
trained on labelled examples, seeded random strings of common alphabets.  The
ordinary one is trained on every text outside the patterns' matches and on
labelled words that identifiers are made of, each with a fixed share.  So the
models follow what a corpus is like, and not how large it is.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.common import read, tables_of
from gleaner.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20
#: Lower-case words one of which every assignment holds.
_NAMES = ("password", "passwd", "secret", "token", "api")

KINDS = ("assign", "access", "hex", "random")

#: What may be a random string; in fewer characters even those seldom have enough evidence.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
#: Candidates that LEAST_BITS alone decides: long, with both letters and digits.
LONG_MIXED = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")

#: A candidate is random if its log-likelihood ratio in bits is at least this a character.
LEAST_BITS = 0.75
#: Other candidates need so many bits in total besides, not counting what marks between
#: words (as in paths) add.  Of 18,229 distinct tokens in Python's standard library, 71 reach it.
LEAST_TOTAL_BITS = 45
#: Transitions that the ordinary model counts as, and the labelled words' share of them.
ORDINARY_WEIGHT, LABELLED_SHARE = 10_000_000, 0.1

_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789+/="
_K = len(_SYMBOLS) + 1  # the last stands for all other characters and for a token's ends
_CODES = np.full(256, _K - 1, np.uint8)
for _i, _c in enumerate(_SYMBOLS):
    _CODES[[ord(_c), ord(_c.upper())]] = _i


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the patterns' matches, by start, then kind."""
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def transitions(text: str) -> np.ndarray:
    """Counts of neighbouring characters, as a square table by symbol."""
    codes = _CODES[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)].astype(np.int64)
    return np.bincount(codes[:-1] * _K + codes[1:], minlength=_K * _K).reshape(_K, _K)


def random_samples(seed: int = 0, each: int = 500) -> str:
    """Labelled examples of random strings: hexadecimal, base 32, base 62 and base 64."""
    draw = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = ("0123456789abcdef", letters.upper() + "234567", letters + letters.upper() + "0123456789",
                 letters + letters.upper() + "0123456789+/")
    return " ".join("".join(draw.choices(a, k=40)) for a in alphabets for _ in range(each))


#: Labelled examples of ordinary identifiers: words that names in code and in addresses are made of.
IDENTIFIER_WORDS = """account action address array author backup batch buffer build cache category change channel
check client code column comment config connection content context control count create current customer data
date default delete description device directory document domain download element email enable entry error event
example export factory field file filter first folder format function get group handler header height history host
http id image index info input insert interface internal item json key language last length level library limit
link list load local location login manager map max member message method min mode model module monitor name
network next node note number object offset option order output package page parameter parent parse path pattern
payment position post previous price print process product profile project property query queue read record
region register release remove report request resource response result return root row run schema screen script
search section select send server service session set setting size source sort start state status step stop store
stream string style system table tag target task template test text time title total tree type update upload url
user utility valid value variable version video view web width window word write year""".split()


def log_ratio(random_counts: np.ndarray, ordinary_counts: np.ndarray) -> np.ndarray:
    """Bits by which each transition speaks for a random string."""
    p = [(c + 1.0) / (c + 1.0).sum(axis=1, keepdims=True) for c in (random_counts, ordinary_counts)]
    return np.log2(p[0] / p[1])


def learn(docs: DataFrame) -> np.ndarray:
    """Train both Markov models, the ordinary one on every text; returns the table of log ratios."""
    ship_package(docs.sparkSession)

    def count(batches):
        total = np.zeros((_K, _K), np.int64)
        for batch in tables_of(batches):
            for text in batch.column("text").to_pylist():
                if text:
                    at, outside = 0, []
                    for start, _, end in base_spans(text):
                        outside.append(text[at:max(at, start)])
                        at = max(at, end)
                    total += transitions(" ".join([*outside, text[at:]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    cells = (docs.select("text").mapInArrow(count, "cell long, n long").where("n > 0")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())  # at most 42 * 42 rows
    found = np.zeros(_K * _K)
    for row in cells:
        found[row["cell"]] = row["n"]
    return log_ratio(transitions(random_samples()), ordinary_counts(found.reshape(_K, _K)))


def ordinary_counts(found: np.ndarray) -> np.ndarray:
    """The ordinary model's transitions, from those of a corpus and the labelled words."""
    labelled = transitions(" ".join(IDENTIFIER_WORDS))
    return ORDINARY_WEIGHT * ((1 - LABELLED_SHARE) * (found / max(found.sum(), 1)) + LABELLED_SHARE * (labelled / labelled.sum()))


def random_spans(text: str, ratio: np.ndarray, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of random strings that touch none of the ``taken`` ones."""
    codes = _CODES[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)]
    marks = _SYMBOLS.index("+")  # from here on, symbols are no letters or digits
    plain = ratio.copy()
    plain[marks:] = np.minimum(plain[marks:], 0)
    plain[:, marks:] = np.minimum(plain[:, marks:], 0)
    spans = np.array([m.span() for m in CANDIDATE.finditer(text)], np.int64).reshape(-1, 2)
    starts, ends = spans.T

    def bits(table: np.ndarray) -> np.ndarray:
        """Of each candidate with the character on either side."""
        total = np.concatenate([[0.0], np.cumsum(table[codes[:-1], codes[1:]])])
        return total[ends + 1] - total[starts]

    likely = bits(ratio) >= LEAST_BITS * (ends - starts)
    if not likely.any():
        return []
    found = []
    for (start, end), total in zip(spans[likely].tolist(), bits(plain)[likely], strict=True):
        if total < LEAST_TOTAL_BITS and not LONG_MIXED.fullmatch(text, start, end):
            continue
        if not any(a < end and start < b for a, _, b in taken):
            found.append((start, 3, end))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_RESULT = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
_TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets.

    Columns: doc_id; how many assignments, access keys and hexadecimal runs;
    the SHA-256 of the patterns' spans; all spans as ``kind:start:end`` in
    code points, end exclusive; how many random strings.  Null and empty texts
    have none.  The texts are read twice: to train, then to search.
    """
    ratio = learn(docs)

    def search(batches):
        for batch in tables_of(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                base = base_spans(text or "")
                more = random_spans(text or "", ratio, base)
                kinds = [k for _, k, _ in base]
                rows.append((doc, kinds.count(0), kinds.count(1), kinds.count(2),
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + more)), len(more)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(_TYPES)],
                [c.split()[0] for c in _RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, _RESULT)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read(spark, root, "documents"))
