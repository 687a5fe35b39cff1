"""Resizing, compacting and profiling datasets.

- :func:`partition_profile` measures rows and bytes per partition (skew).
- :func:`resplit_text` copies text into differently sized files without a
  shuffle, steering Spark's split planning.
- :func:`compact_files` rewrites many small files as a few large ones.
- :func:`file_inventory` lists every file below a folder with its size.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.workspace import guard_destination, list_files, list_root, session_settings, total_bytes

DEFAULT_SPLIT_CAP = 32 * 1024 * 1024
DEFAULT_SPLIT_FLOOR = 1
DEFAULT_COMPACT_TARGET = 128 * 1024 * 1024


def partition_profile(df: DataFrame, col: str) -> DataFrame:
    """Per non-empty partition: ``partition_id``, ``rows`` and UTF-8 ``bytes`` of ``col``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(col)), F.lit(0)).cast("bigint").alias("bytes"),
    )


def repartition_table(df: DataFrame, n: int, *cols: str) -> DataFrame:
    """Shuffle rows into exactly ``n`` partitions (round robin, or hashed by ``cols``)."""
    return df.repartition(n, *cols) if cols else df.repartition(n)


def coalesce_table(df: DataFrame, n: int = 1) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle.

    Stacked on another coalesce, the outermost count holds.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.coalesce(n)


def split_settings(hint: int = 0, cap: int = 0, floor: int = 0) -> dict[str, str]:
    """File-scan settings realizing the split rule ``max(floor, min(total/hint, cap))``.

    Spark sizes a split as ``min(maxPartitionBytes, max(openCostInBytes,
    total/minPartitionNum))``; with the cap raised to at least the floor and
    the floor as open cost, both rules agree. 0 means the default (hint 1,
    cap 32 MiB, floor 1 byte).
    """
    hint = hint or 1
    floor = floor or DEFAULT_SPLIT_FLOOR
    cap = cap or DEFAULT_SPLIT_CAP
    return {
        "spark.sql.files.minPartitionNum": str(hint),
        "spark.sql.files.maxPartitionBytes": str(max(cap, floor)),
        "spark.sql.files.openCostInBytes": str(floor),
    }


def resplit_text(
    spark: SparkSession, src: str, dst: str, hint: int = 0, cap: int = 0, floor: int = 0,
    mode: str = "errorifexists",
) -> None:
    """Copy the lines of the text files at ``src`` into ``dst``, re-split.

    One output file per input split: a higher hint gives smaller files, the
    cap bounds them and the floor wins over both. The settings apply while
    the copy runs and are restored afterwards. Files in subfolders, also in
    ``name=value`` ones, are copied too; the copy itself is flat.
    """
    guard_destination(spark, dst, [src])
    with session_settings(spark, split_settings(hint, cap, floor)):
        spark.read.option("recursiveFileLookup", "true").text(src).write.mode(mode).text(dst)


def read_folders(spark: SparkSession, src: str, fmt: str = "parquet") -> tuple[DataFrame, list[str]]:
    """The dataset at ``src`` with its ``name=value`` folders as text columns, and their names.

    Spark itself discovers the folder columns. Where folders lie at several
    depths, which it refuses to read together, each depth is read on its own
    and misses the others' columns (NULL).
    """
    root = list_root(spark, src)
    below = F.substring("path", F.lit(len(root) + 2), F.length("path"))
    files = list_files(spark, src).select("path", below.alias("below")).where(~F.col("below").rlike(r"(^|/)(\.|_[^/=]*(/|$))"))
    folder = files.select("path", F.expr("regexp_replace(path, '/[^/]*$', '')").alias("folder"), "below")
    names = F.array_join(F.regexp_extract_all("below", F.lit("([^/=]+)=[^/]*/"), 1), "/")
    folder = folder.withColumn("names", names)
    if folder.where(F.col("below").rlike("=[^/]*/([^/=]+/)+[^/=]+=[^/]*/")).take(1):
        raise ValueError(f"{src!r} has plain folders between its name=value folders")
    reader = spark.read.format(fmt).option("basePath", src).option("mergeSchema", "true")
    depths = sorted(r.names for r in folder.select("names").distinct().collect())
    if len(depths) < 2:
        df = reader.load(src)
    else:
        # A folder with files of its own beside deeper ones can't be read as a whole.
        leaves = folder.select("names", "folder").distinct()
        above = leaves.select(F.explode(_parents("folder")).alias("folder")).distinct().withColumn("holds_more", F.lit(True))
        places = folder.join(above, "folder", "left").select("names", F.when(F.col("holds_more"), F.col("path")).otherwise(F.col("folder")).alias("place"))
        paths: dict[str, list[str]] = {}
        for r in places.distinct().collect():
            paths.setdefault(r.names, []).append(r.place)
        parts = [reader.load(paths[d]) for d in depths]
        df = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    own = spark.read.format(fmt).option("recursiveFileLookup", "true").option("mergeSchema", "true").load(src).columns
    return df, [c for c in df.columns if c not in own]


def _parents(folder: str) -> Column:
    """All folders above a folder."""
    parts = F.split(folder, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def compact_files(
    spark: SparkSession, src: str, dst: str, fmt: str = "parquet",
    target_bytes: int = DEFAULT_COMPACT_TARGET, mode: str = "errorifexists", by: list[str] | None = None,
) -> int:
    """Rewrite the dataset at ``src``, subfolders included, as files near ``target_bytes``.

    The scan packs small files into splits of that size and each split
    becomes one file, so no row is shuffled. In a dataset partitioned by
    ``name=value`` folders these columns are kept as folders with exactly their
    values; there the rows are first gathered by folder, and
    ``target_bytes`` is measured on the gathered rows. ``by`` names the folder
    columns to keep when the others only tell runs apart. Files may lack
    columns that others have. Returns the number of files aimed at.
    """
    guard_destination(spark, dst, [src])
    # Values stay text: 007 and 7 are different folders.
    as_text = {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    gathered = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)}
    with session_settings(spark, split_settings(1, target_bytes) | gathered | as_text):
        df, folders = read_folders(spark, src, fmt)
        if by is not None:
            df, folders = df.drop(*(c for c in folders if c not in by)), by
        if folders:
            df = df.hint("rebalance", *folders)
        writer = df.write.partitionBy(*folders) if folders else df.write
        writer.mode(mode).format(fmt).save(dst)
    return max(1, math.ceil(total_bytes(spark, src) / target_bytes))


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path``, at any depth, with its ``length`` in bytes.

    Empty files and names starting with ``_`` or ``.`` are included, so the
    lengths sum to the folder's total size. Tasks list the folders; no file is opened.
    """
    return list_files(spark, path)
