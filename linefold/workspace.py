"""Shared storage locations, Hadoop file-system helpers and session settings.

Intermediate outputs (job destinations, checkpoints, stream state) must live
on storage every executor can reach. The cluster names that place in the
``spark.checkpoint.dir`` setting; :func:`scratch_path` derives fresh,
collision-free locations below it.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as stores
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    value = spark.conf.get(SHARED_DIR_SETTING, None)
    if not value:
        value = spark.sparkContext.getConf().get(SHARED_DIR_SETTING, None)
    if not value:
        raise RuntimeError(
            f"{SHARED_DIR_SETTING} is not set: name a folder on shared storage "
            "(HDFS, object store or a mount every executor sees)"
        )
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/linefold/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return the stored table.

    The result no longer depends on its inputs, so a lost executor costs no
    recomputation, and several readers share one computation. The shuffle
    files that led to it are then of no more use, and Spark removes them.
    Compression favours size, as these tables fill shared storage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of one-Parquet-dataset-per-table."""
    return spark.read.parquet(table_path(base_dir, name))


# --- Hadoop file system access -------------------------------------------


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme, authority, no trailing slash)."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def open_store(uri: str) -> tuple[stores.FileSystem, str]:
    """The store that holds ``uri`` and the path inside it, also within a task.

    Fails for a scheme that only Hadoop's client knows.
    """
    if re.match("file:|/", uri):
        return stores.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return stores.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


ENTRY_SCHEMA = "path string, length bigint, is_folder boolean"


def _list_entries(root: str):
    """Rows of ENTRY_SCHEMA for everything directly inside each folder."""
    scheme = "" if root.startswith("file:") else root[: -len(open_store(root)[1])]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(stores.FileSelector(folder.removeprefix(scheme)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([scheme + f.path for f in found], pa.string()),
                        pa.array([f.size for f in found], pa.int64()),
                        pa.array([f.type == stores.FileType.Directory for f in found], pa.bool_()),
                    ],
                    ["path", "length", "is_folder"],
                )

    return entries


def list_root(spark: SparkSession, path: str) -> str:
    """``path`` as it begins the paths that :func:`list_files` reports."""
    root = qualify(spark, path)
    return open_store(root)[1] if root.startswith("file:") else root


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``length`` of every file below a folder, whatever its name.

    Tasks list the folders, one level of them after the other, and write
    what they find to the shared folder, so the driver handles no file and a
    level of a million folders is listed in parallel. Local files are reported as
    plain absolute paths, others as full URIs. In a store that only Hadoop's
    client can reach, the driver lists them.
    """
    root = qualify(spark, path)
    try:
        open_store(root)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return _list_by_hadoop(spark, path)
    found = scratch_path(spark, "listing")
    folders = spark.createDataFrame([(list_root(spark, path),)], "path string")
    while folders.take(1):
        level = f"{found}/{uuid.uuid4().hex}"
        folders.mapInArrow(_list_entries(root), ENTRY_SCHEMA).write.parquet(level)
        folders = spark.read.schema(ENTRY_SCHEMA).parquet(level).where("is_folder").select("path").repartition("path")
    return spark.read.schema(ENTRY_SCHEMA).parquet(f"{found}/*").where("not is_folder").select("path", "length")


def _list_by_hadoop(spark: SparkSession, path: str) -> DataFrame:
    fs, jpath = _fs(spark, path)
    out, found = [], fs.listFiles(jpath, True)
    while found.hasNext():
        status = found.next()
        out.append((str(status.getPath().toString()), int(status.getLen())))
    return spark.createDataFrame(out, "path string, length bigint")


COMMIT_MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Leave an empty commit marker in ``folder`` after a write has finished.

    The marker is the library's own, so it does not depend on whether the
    cluster's output committer writes ``_SUCCESS`` files. Readers skip names
    starting with ``_``.
    """
    fs, jpath = _fs(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(jpath, True).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    fs, jpath = _fs(spark, f"{folder}/{COMMIT_MARKER}")
    return bool(fs.exists(jpath))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below ``path`` (one summary call on HDFS)."""
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def overlaps(spark: SparkSession, dest: str, sources: list[str]) -> str | None:
    """The first source that ``dest`` equals, contains or lies inside, if any."""
    d = qualify(spark, dest)
    for src in sources:
        s = qualify(spark, src)
        if d == s or s.startswith(d + "/") or d.startswith(s + "/"):
            return src
    return None


def guard_destination(spark: SparkSession, dest: str, sources: list[str]) -> None:
    """Refuse to write ``dest`` when it would overwrite or nest inside an input.

    Overwriting a folder a lazy plan still reads from deletes the input
    before it is read, so the check runs before any write starts.
    """
    clash = overlaps(spark, dest, sources)
    if clash is not None:
        raise ValueError(f"destination {dest!r} overlaps input {clash!r}")


def input_roots(df: DataFrame) -> list[str]:
    """Root folders of the tables a DataFrame reads, for destination checks.

    Taken from the plan as written, so cached inputs count, and one path per
    table, however many files it has.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for k in range(leaves.size()):
        leaf = leaves.apply(k)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and hasattr(leaf.relation(), "location"):
            paths = leaf.relation().location().rootPaths()
            roots += [str(paths.apply(i).toString()) for i in range(paths.size())]
    return roots


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block, then restore them.

    Split-size settings are read when an action plans its scan, so the
    action (the write) must run inside the block.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
