"""Text sinks: one line per row, in part files below a destination folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.operators.ordering import sort_by_composite_key
from linefold.workspace import guard_destination, input_roots

MODES = ("errorifexists", "overwrite")


def _check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


def _guard(df: DataFrame, path: str) -> None:
    guard_destination(df.sparkSession, path, input_roots(df))


def write_lines(df: DataFrame, col: str | Column, path: str, mode: str = "errorifexists") -> None:
    """Write one line per row of a string column.

    NULL values and values holding LF (which would become two lines) are
    refused.
    """
    c = F.col(col) if isinstance(col, str) else col
    _guard(df, path)
    checked = (
        F.when(c.isNull(), F.raise_error(F.lit("cannot write a NULL text line")))
        .when(c.contains("\n"), F.raise_error(F.lit("cannot write a line break inside a line")))
        .otherwise(c)
    )
    df.select(checked.alias("value")).write.mode(_check_mode(mode)).text(path)


def key_value_line(key: str | Column, value: str | Column) -> Column:
    """``key<TAB>value`` with both sides as decimal/plain strings, unquoted.

    A NULL key or value cannot be written as text, and a key or value
    holding LF would read back as two lines; either fails the write.
    """
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    v = (F.col(value) if isinstance(value, str) else value).cast("string")
    line = F.concat(k, F.lit("\t"), v)
    return (
        F.when(k.isNull() | v.isNull(), F.raise_error(F.lit("cannot write a NULL key or value")))
        .when(line.contains("\n"), F.raise_error(F.concat(F.lit("cannot write a line break in a key: "), k)))
        .otherwise(line)
    )


def write_key_values(
    df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write ``key<TAB>value`` lines in the DataFrame's current row order."""
    _guard(df, path)
    df.select(key_value_line(key, value).alias("value")).write.mode(_check_mode(mode)).text(path)


def write_sorted_key_values(
    df: DataFrame,
    key: str,
    value: str,
    path: str,
    order: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>value`` lines sorted by ``order`` (default the key).

    A range exchange sorts the rows across tasks, so the part files read in
    name order give one ascending sequence, and no task holds all rows.
    """
    _guard(df, path)
    cols = list(order) if order else [key]
    lines = sort_by_composite_key(df, cols).select(key_value_line(key, value).alias("value"))
    lines.write.mode(_check_mode(mode)).text(path)


def write_sharded(
    df: DataFrame,
    key: str,
    value: str,
    shards: int,
    path: str,
    order: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write at most ``shards`` files; each key in exactly one, each file sorted.

    Rows are hash-partitioned by key into ``shards`` tasks and sorted within
    each task, so a shard is one file and no global sort is needed.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    _guard(df, path)
    cols = list(order) if order else [key]
    lines = (
        df.repartition(shards, key)
        .sortWithinPartitions(*cols)
        .select(key_value_line(key, value).alias("value"))
    )
    lines.write.mode(_check_mode(mode)).text(path)


def read_key_values(
    spark: SparkSession, path: str, key_type: str = "string", value_type: str = "bigint",
    key: str = "key", value: str = "value",
) -> DataFrame:
    """Read ``key<TAB>value`` lines back, splitting at the last tab.

    Lines are split at LF only, so keys holding CR or tabs survive.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    last = F.substring_index("value", "\t", -1)
    first = F.expr("left(value, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    return raw.select(first.cast(key_type).alias(key), last.cast(value_type).alias(value))
