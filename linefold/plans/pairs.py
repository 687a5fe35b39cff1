"""Jobs over ``pair_lines``: parsing, keyed aggregation, sorted and sharded output.

``pair_lines`` holds raw lines meant to carry two signed 64-bit integers
(``line_id``, ``file_path``, ``line_no``, ``line``, ``arrived_at``). The
validity rule is in :mod:`linefold.functions.pairs`. Aggregating jobs
leave invalid lines out; the sorting jobs take ``on_error``:

- ``fail`` (default): any invalid line fails the job before output is written;
- ``quarantine``: invalid lines go to a side output and the job covers
  valid lines only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.pairs import pair_fields
from linefold.operators import aggregate, approx, layout, ordering, reuse
from linefold.operators.pairs import mark_pairs, parse_pairs
from linefold.sinks.text import (
    read_key_values,
    write_sharded,
    write_sorted_key_values,
)
from linefold.workspace import load_table, scratch_path, written

PAIR_LINES = "pair_lines"
log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, PAIR_LINES)


def valid_pairs(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines only: ``keep`` columns, ``k``, ``v``."""
    return parse_pairs(_raw(spark, tables).select(*keep, "line"), "line", keep=keep, on_error="drop")


def checked_pairs(
    raw: DataFrame, on_error: str = "fail", quarantine: str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Pairs parsed from the ``line`` column, failing or quarantining invalid lines.

    In quarantine mode the invalid rows are written as Parquet to
    ``quarantine`` (a fresh shared location when not given). The text is read
    and parsed once: what follows, such as the two passes of a sort, reads the
    stored numbers.
    """
    spark = raw.sparkSession
    if on_error == "fail":
        return parse_pairs(raw.select(*keep, "line"), "line", keep=keep, on_error="fail")
    if on_error == "quarantine":
        invalid = F.when(~F.col("_p.valid"), F.struct(*raw.columns))
        parsed = raw.withColumn("_p", pair_fields("line")).select(*keep, "_p.k", "_p.v", invalid.alias("_invalid"))
        stored = written(parsed, "parsed-pairs")
        bad = stored.where(F.col("_invalid").isNotNull()).select("_invalid.*")
        bad.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "pair-quarantine"))
        return stored.where(F.col("_invalid").isNull()).select(*keep, "k", "v")
    raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")


def _checked_pairs(
    spark: SparkSession, tables: str, on_error: str, quarantine: str | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    return checked_pairs(_raw(spark, tables), on_error, quarantine, keep)


# --- parsing ---------------------------------------------------------------------


def parse_pairs_strict(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id``, ``k``, ``v`` for every line of the checked files; any invalid line fails the query."""
    return parse_pairs(load_table(spark, tables, "valid_pair_lines").select("line_id", "line"), "line", keep=["line_id"], on_error="fail")


def parse_pairs_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id``, ``valid``, ``k``, ``v`` for every line; k, v NULL when invalid."""
    return mark_pairs(_raw(spark, tables).select("line_id", "line"), "line", keep=["line_id"])


def pair_bad_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per source file: ``lines`` and ``invalid`` lines."""
    marked = mark_pairs(_raw(spark, tables).select("file_path", "line"), "line", keep=["file_path"])
    return marked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
    )


# --- keyed aggregation ---------------------------------------------------------------


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: exact ``total`` of values (decimal(38,0)) and ``rows``."""
    return aggregate.sum_by_key(valid_pairs(spark, tables), "k", "v")


def min_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: the minimum value ``v``."""
    return aggregate.min_by_key(valid_pairs(spark, tables), "k", "v")


def group_values(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: ``vs``, all its values in ascending order, duplicates kept."""
    return aggregate.group_values(valid_pairs(spark, tables), "k", "v", "vs")


def aggregation_stats(spark: SparkSession, tables: str) -> DataFrame:
    """One row: ``records`` (valid lines) and ``groups`` (distinct keys)."""
    return aggregate.aggregation_stats(valid_pairs(spark, tables), "k")


def count_by_bucket(spark: SparkSession, tables: str, modulus: int = 3) -> DataFrame:
    """Valid lines per remainder bucket of ``v``: ``bucket``, ``cnt``."""
    return aggregate.count_by_bucket(valid_pairs(spark, tables), "v", modulus)


def flag_values_above(spark: SparkSession, tables: str, threshold: int = 4) -> DataFrame:
    """Every valid line: ``line_id``, ``k`` and ``flag`` = v > threshold."""
    pairs = valid_pairs(spark, tables, keep=("line_id",))
    return aggregate.flag_above(pairs, "v", threshold, name="flag").select("line_id", "k", "flag")


def pair_key_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: rows, distinct values, min, max and exact sum."""
    return aggregate.key_stats(valid_pairs(spark, tables), "k", "v").select(
        "k", "rows", "distinct_v", "min_v", "max_v", "total"
    )


def pair_repeat_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per distinct parsed pair: ``cnt``, its valid lines."""
    return aggregate.repeat_counts(valid_pairs(spark, tables), ("k", "v"), "cnt")


def pair_key_skew_report(spark: SparkSession, tables: str, k_top: int = 20) -> DataFrame:
    """The ``k_top`` keys with most valid lines, with their share of all."""
    per_key = valid_pairs(spark, tables).groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    total = per_key.agg(F.sum("rows")).scalar()
    best = ordering.top_k(per_key, [F.col("rows").desc(), F.col("k").asc()], k_top)
    return best.select("rank", "k", "rows", (F.col("rows") / total).cast("double").alias("share"))


def approx_value_quantiles_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: approximate median ``p50`` and 90th percentile ``p90`` of values."""
    return approx.quantiles_by_key(valid_pairs(spark, tables), "k", "v", (0.5, 0.9), ("p50", "p90"))


# --- holding and checkpointing ------------------------------------------------------


def persist_then_release(spark: SparkSession, tables: str, level: str = "disk_only") -> DataFrame:
    """Count valid lines while the parsed table is held at ``level``.

    The held table (``line_id``, ``k``, ``v``) is released once used.
    Returns one row: ``rows``.
    """
    held = valid_pairs(spark, tables, keep=("line_id",))
    with reuse.persisted(held, level) as table:
        rows = table.count()
    return spark.createDataFrame([(int(rows),)], "rows bigint")


def checkpoint_result(spark: SparkSession, tables: str, directory: str | None = None) -> DataFrame:
    """Valid lines per key, checkpointed to reliable storage: ``k``, ``rows``.

    Returns the checkpointed table, which no longer depends on the input.
    """
    per_key = valid_pairs(spark, tables).groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    return reuse.checkpoint_table(per_key, directory if directory is not None else scratch_path(spark, "checkpoint"))


def bucket_flag_cache_checkpoint_job(
    spark: SparkSession, tables: str, modulus: int = 3, threshold: int = 4, directory: str | None = None
) -> DataFrame:
    """Bucket counts kept for two consumers, each flagging counts above a threshold.

    The bucket counts are computed once and held. The first consumer is
    persisted on disk, counted and released; the second is checkpointed
    into ``directory``. Both report the number of buckets. Returns the
    checkpointed ``bucket``, ``over_threshold`` rows.
    """
    buckets = aggregate.count_by_bucket(valid_pairs(spark, tables), "v", modulus)
    with reuse.cached(buckets) as kept:
        flagged = aggregate.flag_above(kept, "cnt", threshold, name="over_threshold")
        with reuse.persisted(flagged, "disk_only") as on_disk:
            first_rows = on_disk.count()
        second = reuse.checkpoint_table(
            flagged, directory if directory is not None else scratch_path(spark, "bucket-flags")
        )
        second_rows = second.count()
    if first_rows != second_rows:
        raise RuntimeError(f"consumers disagree: {first_rows} vs {second_rows} buckets")
    log.info("bucket flags: disk-persisted consumer %d rows, checkpointed consumer %d rows", first_rows, second_rows)
    return second.select("bucket", "over_threshold")


# --- sorted and sharded output -------------------------------------------------------


def _pairs_back(spark: SparkSession, dest: str) -> DataFrame:
    return read_key_values(spark, dest, "bigint", "bigint", key="k", value="v")


def _sorted_back(spark: SparkSession, dest: str) -> DataFrame:
    """The written pairs as rows ordered by k, then v.

    Reading files back promises no order. The position breaks ties, so a
    pair that repeats very often spans several tasks.
    """
    back = _pairs_back(spark, dest).withColumn("_tie", F.monotonically_increasing_id())
    return ordering.sort_by_composite_key(back, ["k", "v", "_tie"]).drop("_tie")


def pair_sort_by_key_job(
    spark: SparkSession, tables: str, on_error: str = "fail", dest: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Write every pair as ``k<TAB>v`` lines in ascending key order.

    Repeated pairs stay. Replaces an existing destination. Returns the rows
    read back from the files.
    """
    return sort_pairs_by_key(_raw(spark, tables), dest or scratch_path(spark, "pairs-by-key"), on_error, quarantine)


def sort_pairs_by_key(
    lines: DataFrame, dest: str, on_error: str = "fail", quarantine: str | None = None
) -> DataFrame:
    """Parse the ``line`` column and write ``k<TAB>v`` lines in ascending key order.

    Order within a key is open: a hash of each row's position breaks ties
    (``line_id`` when present), so the range partitioner can split a hot key
    over several tasks instead of one. Replaces an existing destination.
    Returns the rows read back from the files.
    """
    if "line_id" in lines.columns:
        pairs = checked_pairs(lines.select("line_id", "line"), on_error, quarantine, keep=("line_id",))
        tie = F.xxhash64("line_id")
    else:
        pairs = checked_pairs(lines.select("line"), on_error, quarantine)
        tie = F.xxhash64(F.monotonically_increasing_id())
    tied = pairs.withColumn("_tie", tie)
    write_sorted_key_values(tied, "k", "v", dest, order=["k", "_tie"], mode="overwrite")
    return _sorted_back(lines.sparkSession, dest)


def _sorted_pairs_job(spark, tables, on_error, dest, quarantine, label, reduce) -> DataFrame:
    dest = dest or scratch_path(spark, label)
    pairs = _checked_pairs(spark, tables, on_error, quarantine)
    write_sorted_key_values(reduce(pairs), "k", "v", dest, order=["k", "v"], mode="overwrite")
    return _sorted_back(spark, dest)


def pair_distinct_sorted_job(
    spark: SparkSession, tables: str, on_error: str = "fail", dest: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Write each distinct pair once as ``k<TAB>v``, ordered by k then v."""
    return _sorted_pairs_job(spark, tables, on_error, dest, quarantine, "pairs-distinct", lambda p: p.distinct())


def pair_composite_min_job(
    spark: SparkSession, tables: str, on_error: str = "fail", dest: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Minimum value per whole (k, v) key, sorted by k then v.

    Because the value is part of the grouping key, the minimum is the value
    itself and the result equals the sorted distinct pairs: one aggregation
    on (k, v), then one range-partitioned sort.
    """
    return _sorted_pairs_job(
        spark, tables, on_error, dest, quarantine, "pairs-composite-min", aggregate.min_by_composite_key
    )


def pair_first_per_key_job(
    spark: SparkSession, tables: str, on_error: str = "fail", dest: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Per key, the first row by (v, line_id): ``k``, ``v``, ``line_id``.

    Written as ``k<TAB>v`` lines ordered by key. The per-key pick is a
    partial aggregate (minimum of a struct), so a hot key never gathers its
    rows in one task.
    """
    dest = dest or scratch_path(spark, "pairs-first")
    pairs = _checked_pairs(spark, tables, on_error, quarantine, keep=("line_id",))
    first = aggregate.first_by_order(pairs, "k", ["v", "line_id"])
    with reuse.cached(first) as kept:
        write_sorted_key_values(kept, "k", "v", dest, order=["k"], mode="overwrite")
        result = reuse.checkpoint_table(kept.select("k", "v", "line_id"))
    return result


def pair_sort_by_key_quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """:func:`pair_sort_by_key_job` for dirty input: invalid lines are quarantined."""
    return pair_sort_by_key_job(spark, tables, on_error="quarantine")


def pair_distinct_sorted_quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """:func:`pair_distinct_sorted_job` for dirty input: invalid lines are quarantined."""
    return pair_distinct_sorted_job(spark, tables, on_error="quarantine")


def pair_composite_min_quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """:func:`pair_composite_min_job` for dirty input: invalid lines are quarantined."""
    return pair_composite_min_job(spark, tables, on_error="quarantine")


def pair_first_per_key_quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """:func:`pair_first_per_key_job` for dirty input: invalid lines are quarantined."""
    return pair_first_per_key_job(spark, tables, on_error="quarantine")


def secondary_sort_write(
    spark: SparkSession, tables: str, n: int = 8, dest: str | None = None
) -> DataFrame:
    """Write valid pairs into at most ``n`` files, each key in one file, by k then v.

    Returns the rows read back from the files.
    """
    dest = dest or scratch_path(spark, "pairs-secondary")
    pairs = valid_pairs(spark, tables)
    write_sharded(pairs, "k", "v", n, dest, order=["k", "v"], mode="errorifexists")
    return _pairs_back(spark, dest)


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------
# Validity pattern and field extraction for a key/value line (RE2 syntax).
_PAIR_RE = r"^([+-]?[0-9]+)[ \t\n\x0B\f\r]+([+-]?[0-9]+)([ \t\n\x0B\f\r]|$)"
# Every pair_lines row with valid, k, v (k, v NULL when invalid).
MARKED_PAIRS_SQL = f"""
SELECT line_id, file_path, valid, CASE WHEN valid THEN k END AS k, CASE WHEN valid THEN v END AS v
FROM (
  SELECT line_id, file_path, k, v,
         coalesce(regexp_matches(line, '{_PAIR_RE}') AND k IS NOT NULL AND v IS NOT NULL, false) AS valid
  FROM (SELECT *, TRY_CAST(regexp_extract(line, '{_PAIR_RE}', 1) AS BIGINT) AS k,
                  TRY_CAST(regexp_extract(line, '{_PAIR_RE}', 2) AS BIGINT) AS v
        FROM pair_lines)
)
"""
VALID_PAIRS_SQL = f"SELECT line_id, k, v FROM ({MARKED_PAIRS_SQL}) WHERE valid"
# The checked files hold valid lines only.
PARSE_PAIRS_STRICT_SQL = VALID_PAIRS_SQL.replace("FROM pair_lines", "FROM valid_pair_lines")

PARSE_PAIRS_LENIENT_SQL = f"SELECT line_id, valid, k, v FROM ({MARKED_PAIRS_SQL})"

PAIR_BAD_LINE_REPORT_SQL = f"""
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS invalid
FROM ({MARKED_PAIRS_SQL}) GROUP BY file_path
"""

SUM_BY_KEY_SQL = f"""
SELECT k, CAST(sum(CAST(v AS HUGEINT)) AS DECIMAL(38,0)) AS total, count(*) AS rows
FROM ({VALID_PAIRS_SQL}) GROUP BY k
"""

MIN_BY_KEY_SQL = f"SELECT k, min(v) AS v FROM ({VALID_PAIRS_SQL}) GROUP BY k"

GROUP_VALUES_SQL = f"SELECT k, list(v ORDER BY v) AS vs FROM ({VALID_PAIRS_SQL}) GROUP BY k"

AGGREGATION_STATS_SQL = f"SELECT count(*) AS records, count(DISTINCT k) AS groups FROM ({VALID_PAIRS_SQL})"

COUNT_BY_BUCKET_SQL = f"SELECT v % 3 AS bucket, count(*) AS cnt FROM ({VALID_PAIRS_SQL}) GROUP BY 1"

FLAG_VALUES_ABOVE_SQL = f"SELECT line_id, k, v > 4 AS flag FROM ({VALID_PAIRS_SQL})"

PAIR_KEY_STATS_SQL = f"""
SELECT k, count(*) AS rows, count(DISTINCT v) AS distinct_v, min(v) AS min_v, max(v) AS max_v,
       CAST(sum(CAST(v AS HUGEINT)) AS DECIMAL(38,0)) AS total
FROM ({VALID_PAIRS_SQL}) GROUP BY k
"""

PAIR_REPEAT_COUNTS_SQL = f"SELECT k, v, count(*) AS cnt FROM ({VALID_PAIRS_SQL}) GROUP BY k, v"

PAIR_KEY_SKEW_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, k) AS INTEGER) AS rank, k, rows,
       rows / sum(rows) OVER () AS share
FROM (SELECT k, count(*) AS rows FROM ({VALID_PAIRS_SQL}) GROUP BY k)
QUALIFY rank <= 20
"""

ROWS_PER_KEY_SQL = f"SELECT k, count(*) AS rows FROM ({VALID_PAIRS_SQL}) GROUP BY k"

VALID_LINE_COUNT_SQL = f"SELECT count(*) AS rows FROM ({VALID_PAIRS_SQL})"

BUCKET_FLAGS_SQL = f"SELECT bucket, cnt > 4 AS over_threshold FROM ({COUNT_BY_BUCKET_SQL})"

VALID_KV_SQL = f"SELECT k, v FROM ({VALID_PAIRS_SQL})"

DISTINCT_KV_SQL = f"SELECT DISTINCT k, v FROM ({VALID_PAIRS_SQL})"

FIRST_PER_KEY_SQL = f"""
SELECT k, v, line_id FROM ({VALID_PAIRS_SQL})
QUALIFY row_number() OVER (PARTITION BY k ORDER BY v, line_id) = 1
"""
