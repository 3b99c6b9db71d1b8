"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, Arrow for the few Python stages, and streaming state on disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Settings that results depend on, set in every session that reads tables.
# JSON objects may repeat a name; without this they count as broken text.
NEEDED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def build_session(master: str | None = None, app_name: str = "gleaner",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **NEEDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and lineage cuts go here, so that
    they survive the loss of any executor.  The setting is read, never
    invented: a job run without it fails with a clear message.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running gleaner jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/gleaner/{label}-{uuid.uuid4().hex[:12]}"


def make_folder(path: str) -> None:
    """Make a folder on shared storage, unless it is there."""
    from pyarrow import fs
    filesystem, base = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else "file://" + path)
    filesystem.create_dir(base, recursive=True)


def unique_name(prefix: str) -> str:
    """A table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint ``df`` to the shared folder, computing it only once.

    A plain ``checkpoint()`` runs the plan twice (once for the action, once
    to write the checkpoint); caching first lets the write read the cached
    blocks.  The returned DataFrame no longer depends on the cache.
    """
    cached = df.persist()
    cut = cached.checkpoint()
    cached.unpersist()
    return cut


def prepare(spark: SparkSession) -> None:
    """Ready any session for the jobs, also one that ``build_session`` didn't make."""
    for key, value in NEEDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Some stages run Python (Arrow UDFs, the TFRecord writer, file fetches);
    their workers import ``gleaner``.  Unless the package is installed on the
    cluster, it is zipped once per application into the shared folder and
    added with ``addPyFile``.  Without a shared folder nothing is shipped and
    the package must be installed on the executors.
    """
    import io
    import os
    import zipfile

    from pyarrow import fs

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{path.rstrip('/')}/gleaner/pyfiles/{sc.applicationId}-{uuid.uuid4().hex[:8]}/gleaner.zip"
    filesystem, base = fs.FileSystem.from_uri(target if "://" in target else "file://" + os.path.abspath(target))
    filesystem.create_dir(os.path.dirname(base), recursive=True)
    with filesystem.open_output_stream(base) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
