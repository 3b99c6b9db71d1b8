"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.session import new_run_dir, ship_package

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: computed once,
    free of lineage, and safe against lost executors."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def digest() -> Column:
    """SHA-256 of a row's text; a null text counts as empty."""
    return F.unhex(F.sha2(text_or_empty(), 256))


#: Where a row is stored: its file, and its place in it.
ADDRESS = ("__file", "__at")


def with_addresses(docs: DataFrame) -> DataFrame:
    """``docs`` with the address of each row; rows that aren't stored yet are stored first."""
    where = [F.col("_metadata.file_path").alias(ADDRESS[0]), F.col("_metadata.row_index").alias(ADDRESS[1])]
    try:
        return docs.select("*", *where)
    except AnalysisException:  # not read from files, or changed since
        return stage(docs, "addressed-rows").select("*", *where)


def tagged(docs: DataFrame, tags: DataFrame) -> DataFrame:
    """Addressed ``docs`` with ``tag``: the number that ``tags`` (address, tag) has for a row, else null.

    Texts stay where they are.  The tags are stored by file, and a task that
    reads a file looks up that file's tags alone, whatever the size of both.
    """
    folder = new_run_dir(docs.sparkSession, "tags")
    (tags.select(F.sha1(ADDRESS[0]).alias("file"), F.col(ADDRESS[1]).alias("at"), "tag").repartition("file")
     .write.partitionBy("file").parquet(folder))

    def look_up(file: pa.Array, at: pa.Array) -> pa.Array:
        coded, places = file.dictionary_encode(), at.to_numpy()
        found, known = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
        for i, name in enumerate(coded.dictionary.to_pylist()):
            mine = np.flatnonzero(coded.indices.to_numpy() == i)
            ats, values = _tags_of(folder, name)
            if len(ats):
                near = np.minimum(np.searchsorted(ats, places[mine]), len(ats) - 1)
                found[mine], known[mine] = values[near], ats[near] == places[mine]
        return pa.array(found, mask=~known)

    ship_package(docs.sparkSession)
    # Called once for each row, not again for a filter on the tag.
    return docs.withColumn("tag", F.arrow_udf(look_up, "long").asNondeterministic()(*ADDRESS))


@lru_cache(maxsize=2)
def _tags_of(folder: str, file: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and tags of the rows of one file, by rising place."""
    from pyarrow import dataset, fs
    filesystem, base = fs.FileSystem.from_uri(folder)
    path = f"{base}/file={hashlib.sha1(file.encode()).hexdigest()}"
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    table = dataset.dataset(path, filesystem=filesystem, format="parquet").to_table(["at", "tag"])
    at, tag = (table.column(c).to_numpy() for c in ("at", "tag"))
    order = np.argsort(at)
    return at[order], tag[order]


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Addressed ``docs`` without the rows at the addresses in ``dropped``, and without addresses."""
    return tagged(docs, dropped.select(*ADDRESS, F.lit(1).cast("long").alias("tag"))).where("tag IS NULL").drop("tag", *ADDRESS)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``stage`` for tables that are needed only inside this block; they are removed at its end."""
    made = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        made.append(new_run_dir(spark, label))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    yield keep
    for path in made:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def fold_held_out(doc_id: str, remainder: int) -> Column:
    """True for the fifth of the documents whose crc32(id as text) leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == remainder, F.lit(False))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tables_of(batches: Iterator, rows: int = 500) -> Iterator:
    """The Arrow batches of a task, cut to at most ``rows`` rows each, as texts can be long."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    # Workers are used again: what this task needed is free for the next one's kind.
    pa.default_memory_pool().release_unused()


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, code of every word, words of each text): A-Z in lower
    case, split at ASCII white space; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    # A text without words is split into one empty string.
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    ends = np.concatenate([[0], np.cumsum(real)])
    return coded.dictionary, codes[real], np.diff(ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


#: Bytes as they count in plain words: A-Z in lower case; a space for what is
#: neither an ASCII letter or digit nor part of a character beyond ASCII.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def plain_texts(texts: pa.Array) -> pa.Array:
    """Texts with ``_PLAIN`` applied: what is left between spaces are their words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]].tobytes().translate(_PLAIN)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(data))
