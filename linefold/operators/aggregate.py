"""Keyed aggregations over parsed pairs and other keyed tables.

All of them are single ``groupBy`` aggregations whose functions have
partial forms (sum, count, min, max, struct min), so Spark combines rows
map-side before the shuffle and a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_SUM_TYPE = "decimal(38,0)"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: str | Sequence[str] = "k", value: str = "v") -> DataFrame:
    """Per key: ``total``, the exact sum as ``decimal(38,0)``, and ``rows``.

    64-bit values are widened before summing, so no sum wraps.
    """
    return df.groupBy(*_keys(keys)).agg(
        F.sum(F.col(value).cast(EXACT_SUM_TYPE)).alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )


def min_by_key(df: DataFrame, keys: str | Sequence[str] = "k", value: str = "v") -> DataFrame:
    """Per key: the minimum ``value``."""
    return df.groupBy(*_keys(keys)).agg(F.min(value).alias(value))


def min_by_composite_key(df: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """Minimum ``value`` per whole (key, value) pair.

    The value is part of the grouping key, so the minimum is the value
    itself: the result is the distinct pairs.
    """
    return df.groupBy(key, value).agg(F.min(value).alias("_min")).select(key, F.col("_min").alias(value))


def key_stats(df: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """Per key: rows, distinct values, min, max and exact sum of ``value``.

    Distinct values are counted after a (key, value) pre-aggregation, so a
    hot key's repeated values collapse map-side before they are shuffled.
    """
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_v"),
        F.min(value).alias("min_v"),
        F.max(value).alias("max_v"),
        F.sum(F.col(value).cast(EXACT_SUM_TYPE) * F.col("_n")).cast(EXACT_SUM_TYPE).alias("total"),
    )


def repeat_counts(df: DataFrame, cols: Sequence[str] = ("k", "v"), name: str = "cnt") -> DataFrame:
    """How often each distinct combination of ``cols`` occurs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def group_values(df: DataFrame, key: str = "k", value: str = "v", name: str = "vs") -> DataFrame:
    """Per key: every value, duplicates included, in one ascending array.

    Values are first counted per (key, value), so a hot key's repeats are
    combined map-side and only distinct values travel to the key's task;
    the array is then rebuilt with each value repeated by its count.
    """
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    gathered = per_value.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vn")
    )
    expanded = F.flatten(F.transform("_vn", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return gathered.select(key, expanded.alias(name))


def aggregation_stats(df: DataFrame, keys: str | Sequence[str] = "k") -> DataFrame:
    """One row: ``records`` entering a per-key aggregation, ``groups`` leaving it."""
    per_key = df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("groups"),
    )


def bucket_of(value: Column | str, modulus: int) -> Column:
    """Remainder of ``value`` by ``modulus`` taking the sign of ``value``.

    ``value - modulus * trunc(value / modulus)``: -1 gives -1 and 2 gives 2
    with modulus 3 (not ``pmod``).
    """
    if modulus == 0:
        raise ValueError("modulus must not be 0")
    v = F.col(value) if isinstance(value, str) else value
    return v % F.lit(modulus).cast("bigint")


def count_by_bucket(df: DataFrame, value: str = "v", modulus: int = 3) -> DataFrame:
    """Rows per remainder bucket of ``value``: ``bucket``, ``cnt``."""
    return df.groupBy(bucket_of(value, modulus).alias("bucket")).agg(F.count(F.lit(1)).alias("cnt"))


def flag_above(df: DataFrame, col: str, threshold, name: str | None = None) -> DataFrame:
    """Replace ``col`` by ``col > threshold`` (strict); every row is kept."""
    return df.withColumn(name or col, F.col(col) > F.lit(threshold)).drop(
        *([col] if name and name != col else [])
    )


def first_by_order(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Per key, the row that sorts first by ``order`` (ascending, NULLs first).

    Implemented as ``min`` of a struct whose leading fields are the order
    columns: a partial aggregate, so each task keeps one candidate per key
    and a hot key never gathers its rows in one place.
    """
    fields = [*order, *[c for c in carry if c not in order]]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*_keys(keys)).agg(best).select(
        *_keys(keys), *[F.col(f"_best.{c}").alias(c) for c in fields]
    )


def last_by_order(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Per key, the row that sorts last by ``order`` (a NULL sorts lowest)."""
    fields = [*order, *[c for c in carry if c not in order]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*_keys(keys)).agg(best).select(
        *_keys(keys), *[F.col(f"_best.{c}").alias(c) for c in fields]
    )
