"""A Spark data source for folders of TFRecord shard files.

``df.write.format("tfrecord").option("prefix", "cifar-10").save(folder)``
writes one shard per partition from the ``record`` binary column (already
framed records, see ``gleaner.functions.tfrecord``), and
``spark.read.format("tfrecord").load(folder)`` reads the published records.

Each task writes a uniquely named hidden file.  When all have succeeded, the
shards get names of their own, ``<prefix>-<export>-<i>-of-<n>.tfrecord``, and
one small file in ``_exports/`` publishes them together.  Only shards listed
there count: an export that stopped half-way adds nothing.  Mode ``append``
adds to the shards published before, ``overwrite`` takes their place.  Earlier
shard files are never touched; ``published_shards`` tells which ones count.

Storage access goes through ``pyarrow.fs``, so any URI Arrow understands works.
"""

from __future__ import annotations

import json
import struct
import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

#: The folder, beside the shards, with one file for each export.
EXPORTS = "_exports"
#: Bytes of records that a reader hands over at once.
BATCH_BYTES = 16 << 20


def _fs(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def exports(folder: str) -> list[dict]:
    """The exports that count, oldest first: their ``shards``, and the ``note`` given with each."""
    from pyarrow import fs
    filesystem, base = _fs(folder)
    found = []
    listed = filesystem.get_file_info(fs.FileSelector(f"{base}/{EXPORTS}", allow_not_found=True))
    for info in sorted(listed, key=lambda i: i.base_name):
        if info.base_name.endswith(".json"):
            with filesystem.open_input_file(info.path) as handle:
                export = json.loads(handle.read())
            found = [export] if export["replaces"] else [*found, export]
    return found


def published_shards(folder: str) -> list[str]:
    """Names of the shard files in ``folder`` that count."""
    return [name for export in exports(folder) for name in export["shards"]]


@dataclass
class ShardWritten(WriterCommitMessage):
    staged: str
    records: int


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, prefix: str, suffix: str, note: str | None, replaces: bool):
        self.folder, self.prefix, self.suffix, self.note, self.replaces = folder, prefix, suffix, note, replaces
        self.job = uuid.uuid4().hex

    def write(self, batches):
        filesystem, base = _fs(self.folder)
        staged = f"{base}/.{self.job}-{uuid.uuid4().hex}{self.suffix}"
        count = 0
        with filesystem.open_output_stream(staged) as out:
            for batch in batches:
                for record in batch.column("record"):
                    out.write(record.as_buffer())
                    count += 1
        return ShardWritten(staged, count)

    def commit(self, messages):
        from pyarrow import fs
        filesystem, base = _fs(self.folder)
        written = [m for m in messages if m is not None]
        names = [f"{self.prefix}-{self.job[:12]}-{i:05d}-of-{len(written):05d}{self.suffix}" for i in range(len(written))]
        for name, message in zip(names, written, strict=True):
            filesystem.move(message.staged, f"{base}/{name}")
        # Attempts of a task that were retried or lost left staged files of
        # this job behind; none of them was committed.
        for info in filesystem.get_file_info(fs.FileSelector(base)):
            if info.base_name.startswith(f".{self.job}-"):
                filesystem.delete_file(info.path)
        # The one step that publishes: a complete file appears under its final name.
        filesystem.create_dir(f"{base}/{EXPORTS}", recursive=True)
        earlier = [int(i.base_name.split("-")[0]) for i in filesystem.get_file_info(fs.FileSelector(f"{base}/{EXPORTS}"))
                   if i.base_name.endswith(".json")]
        export = {"shards": names, "records": sum(m.records for m in written), "replaces": self.replaces, "note": self.note}
        hidden = f"{base}/{EXPORTS}/.{self.job}"
        with filesystem.open_output_stream(hidden) as out:
            out.write(json.dumps(export).encode())
        filesystem.move(hidden, f"{base}/{EXPORTS}/{max(earlier, default=0) + 1:08d}-{self.job}.json")

    def abort(self, messages):
        filesystem, _ = _fs(self.folder)
        for message in messages:
            if message is not None:
                try:
                    filesystem.delete_file(message.staged)
                except FileNotFoundError:
                    pass


class TFRecordReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self):
        return [InputPartition(name) for name in published_shards(self.folder)] or [InputPartition(None)]

    def read(self, partition):
        import pyarrow as pa
        if partition.value is None:
            return
        filesystem, base = _fs(self.folder)
        with filesystem.open_input_stream(f"{base}/{partition.value}") as shard:
            records, held = [], 0
            while header := shard.read(12):
                rest = struct.unpack("<Q", header[:8])[0] + 4
                record = header + shard.read(rest)
                if len(record) < 12 + rest:
                    raise ValueError(f"{partition.value} ends inside a record")
                records.append(record)
                held += len(record)
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                    records, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


class TFRecordDataSource(DataSource):
    @classmethod
    def name(cls):
        return "tfrecord"

    def schema(self):
        return "record binary"

    def reader(self, schema):
        return TFRecordReader(self.options["path"])

    def writer(self, schema, overwrite):
        folder = self.options["path"]
        filesystem, base = _fs(folder)
        filesystem.create_dir(base, recursive=True)
        return TFRecordWriter(folder, self.options.get("prefix", "part"), self.options.get("suffix", ".tfrecord"),
                              self.options.get("note"), overwrite)


def register(spark) -> None:
    spark.dataSource.register(TFRecordDataSource)
