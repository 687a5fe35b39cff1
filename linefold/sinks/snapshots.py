"""Versioned snapshot tables for jobs that merge new data into a target.

A target folder holds numbered snapshots ``v=000001``, ``v=000002``, ...
Each merge writes a complete new snapshot next to the old ones and the
reader takes the highest-numbered snapshot whose write finished (each part
gets a commit marker once its write has completed). A failed or interrupted merge therefore
never leaves a half-written table behind, and nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from linefold.workspace import is_committed, mark_committed

_VERSION = re.compile(r"^v=(\d+)$")


def _children(spark: SparkSession, root: str) -> list[str]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory()]


def _complete(spark: SparkSession, path: str) -> bool:
    return is_committed(spark, path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(m.group(1)) for m in (_VERSION.match(n) for n in _children(spark, root)) if m)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest snapshot whose ``data`` part finished, if any."""
    for v in reversed(_versions(spark, root)):
        if _complete(spark, snapshot_path(root, v, "data")):
            return v
    return None


def versions_after(spark: SparkSession, root: str, version: int = 0) -> list[int]:
    """Numbers of the finished snapshots after ``version``, in order."""
    return [v for v in _versions(spark, root) if v > version and _complete(spark, snapshot_path(root, v, "data"))]


def snapshot_path(root: str, version: int, part: str = "data") -> str:
    return f"{root.rstrip('/')}/v={version:06d}/{part}"


def read_latest(spark: SparkSession, root: str, part: str = "data") -> DataFrame | None:
    """``part`` of the newest complete snapshot, or None for a new table.

    All parts are read from the same snapshot, the newest one whose
    ``data`` part finished, so they always agree with each other.
    """
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(snapshot_path(root, v, part))


def write_next(root: str, parts: dict[str, DataFrame], spark: SparkSession) -> int:
    """Write ``parts`` as a new snapshot; the ``data`` part is written last.

    The new number follows every existing snapshot folder, complete or
    not, so a snapshot left half-written by a failure is never reused.
    """
    existing = _versions(spark, root)
    version = (existing[-1] if existing else 0) + 1
    ordered = [p for p in parts if p != "data"] + (["data"] if "data" in parts else [])
    for part in ordered:
        path = snapshot_path(root, version, part)
        parts[part].write.mode("errorifexists").parquet(path)
        mark_committed(spark, path)
    return version
