"""Jobs over file listings (``file_catalog``) and over folders of files.

``file_catalog`` is a recursive warehouse listing: ``path`` (absolute,
``/``-separated), ``size_bytes`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.workspace import load_table

FILE_CATALOG = "file_catalog"
SMALL_FILE_BYTES = 16 * 1024 * 1024


def with_ancestors(files: DataFrame, path: str = "path", name: str = "dir") -> DataFrame:
    """One row per (file, ancestor folder) of an absolute path; the root is ``/``.

    The i-th ancestor is the text before the i-th ``/``; exploding the
    positions keeps the step inside generated code.
    """
    depth = F.size(F.split(F.col(path), "/", -1)) - 1
    exploded = files.withColumn("_i", F.explode(F.sequence(F.lit(1), depth)))
    folder = F.when(F.col("_i") == 1, F.lit("/")).otherwise(F.expr(f"substring_index({path}, '/', _i)"))
    return exploded.withColumn(name, folder).drop("_i")


def directory_size_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per folder: ``files`` below it at any depth and their total ``bytes``.

    Each file contributes one row per ancestor; the per-folder sums combine
    map-side, so the root (an ancestor of everything) costs one row per task.
    """
    files = load_table(spark, tables, FILE_CATALOG).select("path", "size_bytes")
    return with_ancestors(files).groupBy("dir").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


def is_data_file(path: str = "path") -> F.Column:
    """Not a marker, checksum or hidden file, and not in a ``_temporary`` folder."""
    name = F.regexp_extract(F.col(path), r"([^/]*)\z", 1)
    return ~name.startswith("_") & ~name.startswith(".") & ~F.col(path).contains("/_temporary/")


def parent_dir(path: str = "path") -> F.Column:
    parent = F.regexp_extract(F.col(path), r"^(.*)/[^/]*\z", 1)
    return F.when(parent == "", F.lit("/")).otherwise(parent)


def small_file_candidates(
    spark: SparkSession, tables: str, small_bytes: int = SMALL_FILE_BYTES, min_files: int = 2
) -> DataFrame:
    """Folders with at least ``min_files`` small data files, worth compacting.

    Returns ``dir``, ``files`` (its data files), ``small_files`` and
    ``small_bytes`` (their total size).
    """
    files = load_table(spark, tables, FILE_CATALOG).select("path", "size_bytes").where(is_data_file("path"))
    small = F.col("size_bytes") < F.lit(small_bytes)
    per_dir = files.groupBy(parent_dir("path").alias("dir")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(small, 1)).alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("small_bytes"),
    )
    return per_dir.where(F.col("small_files") >= min_files)


def warehouse_run_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per run folder ``/warehouse/<dataset>/dt=<day>/<run>``: whether it finished and what it holds.

    ``complete`` tells whether the folder itself holds ``_SUCCESS``. Files
    below a ``_temporary`` folder are leftovers; markers and hidden files
    count as neither data nor leftovers.
    """
    parts = F.split("path", "/", 6)
    files = load_table(spark, tables, FILE_CATALOG).select(parts.alias("p"), "size_bytes").where(
        "size(p) = 6 and p[0] = '' and p[1] = 'warehouse' and p[2] != '' and startswith(p[3], 'dt=') and p[4] != '' and p[5] != ''"
    )
    rest = F.concat(F.lit("/"), F.col("p")[5])
    leftover = F.col("rest").contains("/_temporary/")
    data = is_data_file("rest")

    def total(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("size_bytes"))), F.lit(0)).cast("bigint")

    return (
        files.withColumn("rest", rest)
        .groupBy(F.col("p")[2].alias("dataset"), F.substring(F.col("p")[3], 4, 2**31 - 1).alias("dt"), F.col("p")[4].alias("run"))
        .agg(
            F.bool_or(F.col("rest") == "/_SUCCESS").alias("complete"),
            F.count_if(data).alias("data_files"),
            total(data).alias("data_bytes"),
            F.count_if(leftover).alias("leftover_files"),
            total(leftover).alias("leftover_bytes"),
        )
    )


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------

DIRECTORY_SIZE_ROLLUP_SQL = """
SELECT CASE WHEN i = 1 THEN '/' ELSE array_to_string(parts[1:i], '/') END AS dir,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM (SELECT string_split(path, '/') AS parts, size_bytes FROM file_catalog) f,
     range(1, len(parts)) r(i)
GROUP BY 1
"""

SMALL_FILE_CANDIDATES_SQL = """
WITH data_files AS (
  SELECT CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/'
              ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS dir, size_bytes
  FROM file_catalog
  WHERE NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND NOT contains(path, '/_temporary/')
)
SELECT dir, count(*) AS files, count(*) FILTER (WHERE size_bytes < 16777216) AS small_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 16777216), 0) AS BIGINT) AS small_bytes
FROM data_files GROUP BY dir
HAVING count(*) FILTER (WHERE size_bytes < 16777216) >= 2
"""

WAREHOUSE_RUN_AUDIT_SQL = """
WITH files AS (
  SELECT regexp_extract(path, '^/warehouse/([^/]+)/dt=([^/]*)/([^/]+)/(.+)$', ['dataset', 'dt', 'run', 'rest']) AS p, size_bytes
  FROM file_catalog),
kinds AS (
  SELECT p, size_bytes, contains('/' || p.rest, '/_temporary/') AS leftover,
         regexp_matches(p.rest, '(^|/)[^/_.][^/]*$') AS named
  FROM files WHERE p.dataset != '')
SELECT p.dataset AS dataset, p.dt AS dt, p.run AS run, bool_or(p.rest = '_SUCCESS') AS complete,
       count(*) FILTER (WHERE named AND NOT leftover) AS data_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE named AND NOT leftover), 0) AS BIGINT) AS data_bytes,
       count(*) FILTER (WHERE leftover) AS leftover_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE leftover), 0) AS BIGINT) AS leftover_bytes
FROM kinds GROUP BY ALL
"""
