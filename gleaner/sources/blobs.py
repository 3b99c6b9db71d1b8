"""Files on storage as rows: what a folder holds, and the files' contents.

``list_files`` lists a folder of any depth, several subfolders at a time.
Unlike Spark's own file sources it leaves out no file: empty ones and names
that start with ``_`` or ``.`` are listed too.  Listings are slim, so they are
joined and filtered first; ``with_contents`` then reads the files still needed,
in the task that uses them.  Storage access goes through ``pyarrow.fs``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gleaner.session import ship_package

#: Bytes of file contents that a task holds before it passes them on.
BATCH_BYTES = 64 << 20
#: Subfolders to find before the listing is shared out, and listed files in one task.
FOLDERS, FILES = 64, 20_000


class FolderReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def _selected(self, path: str, recursive: bool) -> list:
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(self.folder)
        selector = fs.FileSelector(f"{base}/{path}".rstrip("/"), recursive=recursive)
        return [(info.path[len(base.rstrip("/")) + 1:], info) for info in filesystem.get_file_info(selector)]

    def partitions(self):
        """Folders near the top are listed here, until there are enough for the tasks to list the rest."""
        from pyarrow import fs
        folders, files = [""], []
        while folders and len(folders) < FOLDERS:
            found = [entry for folder in folders for entry in self._selected(folder, recursive=False)]
            folders = [path for path, info in found if info.type == fs.FileType.Directory]
            files += [(path, info.size, info.mtime) for path, info in found if info.type == fs.FileType.File]
        return ([InputPartition(("folder", path)) for path in folders]
                + [InputPartition(("files", files[i:i + FILES])) for i in range(0, max(len(files), 1), FILES)])

    def read(self, partition):
        from pyarrow import fs
        kind, what = partition.value
        if kind == "folder":
            what = [(path, info.size, info.mtime) for path, info in self._selected(what, recursive=True)
                    if info.type == fs.FileType.File]
        yield from what


class FolderDataSource(DataSource):
    @classmethod
    def name(cls):
        return "folder_listing"

    def schema(self):
        return "path string, length bigint, modified_at timestamp"

    def reader(self, schema):
        return FolderReader(self.options["path"])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """path (relative to ``folder``), length and modified_at of every file in it, at any depth."""
    ship_package(spark)
    spark.dataSource.register(FolderDataSource)
    return spark.read.format("folder_listing").load(folder)


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """``files`` with the ``content`` of the file that each row's ``path`` names.

    A file that is gone since it was listed is an error.  A path on two rows is
    read twice.
    """
    names = files.columns

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            start, contents, held = 0, [], 0
            for i, path in enumerate(batch.column("path").to_pylist(), 1):
                with filesystem.open_input_file(f"{base}/{path}") as handle:
                    contents.append(handle.read())
                held += len(contents[-1])
                if held >= BATCH_BYTES or i == batch.num_rows:
                    part = batch.slice(start, i - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], [*names, "content"])
                    start, contents, held = i, [], 0

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return files.mapInArrow(fetch, f"{fields}, content binary")
