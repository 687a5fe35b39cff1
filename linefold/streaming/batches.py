"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

A micro-batch replayed after a failure has the same input (the offsets are
in the checkpoint), so its output is the same. Each batch is written to
``<target>/batch=<id>/attempt=<uuid>`` and marked committed once the write
has finished; a batch that already has a complete attempt is skipped, and readers take exactly one complete attempt
per batch. Nothing is ever overwritten or deleted.

Jobs whose batches carry updated values per key can fold everything up to
a batch into ``<target>/base=<id>/attempt=<uuid>`` (:func:`compact_updates`);
readers then take the newest complete base plus the batches after it, so
reading does not grow with the stream's history.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.workspace import is_committed, mark_committed

_BATCH = re.compile(r"^batch=(\d+)$")
_BASE = re.compile(r"^base=(\d+)$")
_ATTEMPT = re.compile(r"^attempt=[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def _complete(spark: SparkSession, path: str) -> bool:
    return is_committed(spark, path)


def _numbered(names: list[str], pattern: re.Pattern) -> dict[int, str]:
    return {int(m.group(1)): name for name in names if (m := pattern.match(name))}


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the folder's first complete attempt."""
    attempts = (f"{folder}/{a}" for a in _dirs(spark, folder) if _ATTEMPT.match(a))
    return next((a for a in attempts if _complete(spark, a)), None)


def complete_batches(spark: SparkSession, target: str) -> dict[int, str]:
    """Batch id -> path of its first complete attempt."""
    found = {b: _complete_attempt(spark, f"{target}/{name}") for b, name in _numbered(_dirs(spark, target), _BATCH).items()}
    return {b: path for b, path in found.items() if path}


def write_batch(df: DataFrame, target: str, batch_id: int) -> bool:
    """Write one micro-batch's output unless a complete attempt exists.

    Only this batch's folder is inspected, so the check does not grow with
    the stream's history. The rows carry ``batch_id`` so readers can order
    updates. Returns whether anything was written.
    """
    spark = df.sparkSession
    batch_dir = f"{target}/batch={batch_id:09d}"
    if _complete_attempt(spark, batch_dir):
        return False
    path = f"{batch_dir}/attempt={uuid.uuid4().hex}"
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
    mark_committed(spark, path)
    return True


def read_batches(
    spark: SparkSession, target: str, schema: str, before: int | None = None
) -> DataFrame:
    """Batch outputs (one complete attempt per batch), optionally only those
    before ``before``. When a base covers some of them, the newest such base
    stands in for every batch up to it. ``schema`` lists the output columns.
    """
    names = _dirs(spark, target)
    paths, base_id = [], -1
    for b, name in sorted(_numbered(names, _BASE).items(), reverse=True):
        if (before is None or b < before) and (path := _complete_attempt(spark, f"{target}/{name}")):
            paths, base_id = [path], b
            break
    # Folders that the base covers are left alone.
    later = [name for b, name in sorted(_numbered(names, _BATCH).items()) if b > base_id and (before is None or b < before)]
    paths += [path for name in later if (path := _complete_attempt(spark, f"{target}/{name}"))]
    full_schema = f"{schema}, batch_id bigint"
    if not paths:
        return spark.createDataFrame([], full_schema)
    return spark.read.schema(full_schema).parquet(*paths)


def latest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of its latest update (greatest ``batch_id``)."""
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in (*values, "batch_id")])


def compact_updates(spark: SparkSession, target: str, schema: str, keys: list[str], batch_id: int) -> bool:
    """Fold all updates up to ``batch_id`` into a base of latest values.

    Skipped when a complete base for this batch exists (a replay). Returns
    whether a base was written.
    """
    folder = f"{target}/base={batch_id:09d}"
    if _complete_attempt(spark, folder):
        return False
    latest = latest_values(read_batches(spark, target, schema, before=batch_id + 1), keys)
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    latest.write.mode("errorifexists").parquet(path)
    mark_committed(spark, path)
    return True


def update_sink(target: str, schema: str, keys: list[str], compact_every: int):
    """A ``foreachBatch`` function: write the batch's updates, and every
    ``compact_every`` batches fold them into a base."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, target, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_updates(df.sparkSession, target, schema, keys, batch_id)

    return sink
