"""Sorting, ranking and previews.

Global orders use Spark's range exchange (sampled boundaries, one sorted
run per task), never a single-partition exchange. Top-k results use
``row_number`` filters, which Spark turns into a ``WindowGroupLimit`` on
both sides of the shuffle, or ``TakeOrderedAndProject`` for a global k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sorted(df: DataFrame, cols: list, n: int | None) -> DataFrame:
    if n is None:
        return df.orderBy(*cols)
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def sort_by_key(df: DataFrame, key: str | Sequence[str] = "k", n: int | None = None) -> DataFrame:
    """Ascending by ``key``; duplicates kept, order within a key open.

    With ``n``, exactly ``n`` range partitions (so ``n`` sorted output
    files when written), each sorted; partitions follow one another in
    key order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _sorted(df, keys, n)


def sort_by_composite_key(df: DataFrame, cols: Sequence[str] = ("k", "v"), n: int | None = None) -> DataFrame:
    """Ascending by each column in turn (true signed 64-bit order); ``n`` as in :func:`sort_by_key`."""
    return _sorted(df, list(cols), n)


def distinct_sorted(df: DataFrame, cols: Sequence[str] = ("k", "v")) -> DataFrame:
    """Each distinct combination of ``cols`` once, ascending."""
    return df.select(*cols).distinct().orderBy(*cols)


def secondary_sort(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """``n`` hash partitions by ``keys``, each sorted by ``keys`` then ``order``.

    Every key's rows sit together in exactly one partition (and so one
    output file), ordered by value, without a global sort.
    """
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows, in no promised order."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a gap-free ``rank`` from 1.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows, and only k rows per task reach the final merge.
    The rank is then numbered over those at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    The ``row_number() <= k`` filter becomes a partial ``WindowGroupLimit``
    before the exchange, so even a group holding a third of all rows sends
    at most k rows per task to its final task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
