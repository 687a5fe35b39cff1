"""Keeping and releasing shared results, and cutting lineage.

- :func:`cached` / :func:`persisted` hold a result for several consumers
  and release it when the block ends, unless its owner held it before.
- :func:`checkpoint_table` writes a result to reliable storage and returns
  the stored copy, whose plan no longer depends on the inputs. Executors lost
  later re-read the stored files instead of recomputing.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame

LEVELS = {
    "memory_and_disk": StorageLevel.MEMORY_AND_DISK,
    "memory_only": StorageLevel.MEMORY_ONLY,
    "disk_only": StorageLevel.DISK_ONLY,
    "disk_only_2": StorageLevel.DISK_ONLY_2,
    "memory_and_disk_2": StorageLevel.MEMORY_AND_DISK_2,
}


def storage_level(level: str | StorageLevel) -> StorageLevel:
    if isinstance(level, StorageLevel):
        return level
    try:
        return LEVELS[level.lower()]
    except KeyError:
        raise ValueError(f"storage level must be one of {sorted(LEVELS)}, not {level!r}")


def is_held(df: DataFrame) -> bool:
    """Whether somebody already holds ``df`` in memory or on disk."""
    return df.storageLevel.useMemory or df.storageLevel.useDisk


@contextlib.contextmanager
def persisted(df: DataFrame, level: str | StorageLevel = "memory_and_disk") -> Iterator[DataFrame]:
    """Hold ``df`` at ``level`` inside the block; release it afterwards.

    A DataFrame that its owner holds already stays as it is, at its own level,
    during the block and after it.
    """
    wanted = storage_level(level)
    if is_held(df):
        yield df
        return
    df.persist(wanted)
    try:
        yield df
    finally:
        df.unpersist()


@contextlib.contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Hold ``df`` in memory, spilling to disk, inside the block."""
    with persisted(df, "memory_and_disk") as held:
        yield held


def checkpoint_table(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``df`` to reliable storage and return the stored copy.

    With ``directory`` the copy is a Parquet table in a new folder below it; the
    session's own checkpoint folder is neither used nor changed. Without, it goes to
    that folder as a Spark checkpoint; the input is then held while it is written, so it
    is computed once, and released afterwards unless its owner held it before.
    """
    spark = df.sparkSession
    if directory is not None:
        if not directory.strip():
            raise ValueError("checkpoint directory must not be empty")
        path = f"{directory.rstrip('/')}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("no checkpoint folder: pass a directory or set spark.checkpoint.dir")
    with persisted(df) as held:
        return held.checkpoint(eager=True)
