"""Layout and maintenance jobs over ``text_lines``: partitions, dedup, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.operators import layout, text
from linefold.operators.aggregate import first_by_order
from linefold.sinks import snapshots
from linefold.workspace import load_table, scratch_path

TEXT_LINES = "text_lines"
LINE_COLUMNS = ["line_id", "file_path", "line_no", "line", "written_at", "arrived_at"]


def partition_profile(
    spark: SparkSession, tables: str, by: str | None = None, n: int | None = None
) -> DataFrame:
    """Rows and line bytes per non-empty partition of ``text_lines``.

    With ``by`` (and ``n``), the table is first hash-partitioned on that
    column, which shows how a key's skew lands on partitions.
    """
    df = load_table(spark, tables, TEXT_LINES)
    if by:
        df = df.repartition(n, by) if n else df.repartition(by)
    return layout.partition_profile(df, "line")


def repartition_table(spark: SparkSession, tables: str, n: int = 64) -> DataFrame:
    """``text_lines`` spread evenly over exactly ``n`` partitions."""
    return layout.repartition_table(load_table(spark, tables, TEXT_LINES), n)


def coalesce_table(spark: SparkSession, tables: str, n: int = 1) -> DataFrame:
    """``text_lines`` in at most ``n`` partitions, merged without a shuffle."""
    return layout.coalesce_table(load_table(spark, tables, TEXT_LINES), n)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): the earliest arrival, ties to the smaller line_id."""
    carry = [c for c in LINE_COLUMNS if c not in ("file_path", "line_no", "arrived_at", "line_id")]
    first = first_by_order(lines, ["file_path", "line_no"], ["arrived_at", "line_id"], carry=carry)
    return first.select(*LINE_COLUMNS)


def redelivered_line_dedup(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write ``text_lines`` without re-deliveries as a Parquet table; return it."""
    dest = dest or scratch_path(spark, "text-lines-dedup")
    first_deliveries(load_table(spark, tables, TEXT_LINES)).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


# --- incremental word counts ------------------------------------------------------


WORD_COUNTS = "word string, cnt bigint"


def merge_arrivals(spark: SparkSession, lines: DataFrame, target: str) -> bool:
    """Add the word counts of those ``lines`` that arrived after the last merge.

    Each merge stores the counts of its own lines and how far arrivals have
    been applied, by ``arrived_at`` and ``line_id``. So it costs what its lines
    cost, however large the table has grown; lines that arrive after a
    merge are counted by the next one, and none is counted twice. Returns
    whether there was anything new. :func:`merged_word_counts` reads the table.
    """
    merges = f"{target}/merges"
    applied = snapshots.read_latest(spark, merges, "arrivals")
    last = None if applied is None else applied.first()
    if last is not None:
        at = _instant(last.arrived_at)
        lines = lines.where((F.col("arrived_at") > at) | ((F.col("arrived_at") == at) & (F.col("line_id") > last.line_id)))
    newest = lines.agg(F.max(F.struct("arrived_at", "line_id")).alias("m")).select("m.*")
    mark = newest.first()
    if mark.arrived_at is None:
        return False
    counted = lines.where(F.struct("arrived_at", "line_id") <= F.struct(_instant(mark.arrived_at), F.lit(mark.line_id)))
    arrivals = spark.createDataFrame([(mark.arrived_at, mark.line_id)], "arrived_at timestamp_ntz, line_id bigint")
    snapshots.write_next(merges, {"arrivals": arrivals, "data": text.word_count(counted, "line", "whitespace")}, spark)
    return True


def merged_word_counts(spark: SparkSession, target: str) -> DataFrame:
    """The word counts of all merges into ``target``: one row per word.

    Merges since the last call are added to the stored totals in one pass,
    however many there were; without any, the totals are only read.
    """
    merges, totals = f"{target}/merges", f"{target}/totals"
    covered = snapshots.read_latest(spark, totals, "covers")
    done = 0 if covered is None else covered.first().merge
    new = snapshots.versions_after(spark, merges, done)
    if new:
        paths = [snapshots.snapshot_path(merges, v) for v in new]
        if done:
            paths.append(snapshots.snapshot_path(totals, snapshots.latest_version(spark, totals)))
        counts = spark.read.schema(WORD_COUNTS).parquet(*paths).groupBy("word").agg(F.sum("cnt").alias("cnt"))
        snapshots.write_next(totals, {"covers": spark.createDataFrame([(new[-1],)], "merge int"), "data": counts}, spark)
    result = snapshots.read_latest(spark, totals)
    return spark.createDataFrame([], WORD_COUNTS) if result is None else result


def month_starts(spark: SparkSession, lines: DataFrame, col: str = "arrived_at") -> list:
    """The first instant of every month from the earliest to the latest ``col``."""
    bounds = lines.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if bounds.lo is None:
        return []
    cuts, year, month = [], bounds.lo.year, bounds.lo.month
    while (year, month) <= (bounds.hi.year, bounds.hi.month):
        month += 1
        if month == 13:
            year, month = year + 1, 1
        cuts.append(bounds.lo.replace(year=year, month=month, day=1, hour=0, minute=0, second=0, microsecond=0))
    return cuts


def _instant(value) -> F.Column:
    """A zone-less timestamp literal (compared as wall-clock time)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def incremental_word_count_merge(
    spark: SparkSession, tables: str, cuts: list | None = None, target: str | None = None
) -> DataFrame:
    """Apply ``text_lines`` in arrival batches to a running word-count table.

    Batches are cut by ``arrived_at`` at ``cuts`` (default the 1st of each
    month). A later call with the same ``target`` adds only lines that have
    arrived since. Returns the target table after all batches: ``word``, ``cnt``.
    """
    target = target or scratch_path(spark, "word-count-merge")
    lines = load_table(spark, tables, TEXT_LINES).select("line_id", "line", "arrived_at")
    cuts = sorted(cuts) if cuts is not None else month_starts(spark, lines)
    for until in [*cuts, None]:
        merge_arrivals(spark, lines if until is None else lines.where(F.col("arrived_at") < _instant(until)), target)
    return merged_word_counts(spark, target)


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------

TEXT_LINES_SQL = "SELECT * FROM text_lines"

FIRST_DELIVERIES_SQL = """
SELECT * FROM text_lines
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY arrived_at, line_id) = 1
"""
