"""Approximate distinct counts, frequent items and quantiles.

All three are partial aggregates: each task builds a small summary
(HyperLogLog++ registers, per-word partial counts, KLL quantile sketches) and
only summaries cross the shuffle, so hot keys and huge inputs cost little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values, as ``double``.

    ``rsd`` is the target relative standard deviation; 0.01 keeps the
    error well inside 5% (five standard deviations).
    """
    return F.approx_count_distinct(col, rsd).cast("double")


def frequent_items(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Values making up at least ``share`` of all rows: ``col``, ``cnt``.

    Counts are exact (so any error bound holds); the per-value counting is
    combined map-side, and the total is a scalar subquery over the same
    counts, so the input is scanned once.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.agg(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= total * F.lit(share))


def quantiles_by_key(
    df: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    k: int = 1000,
) -> DataFrame:
    """Per key, approximate quantiles of a ``bigint`` column that are actual values.

    Each task builds a KLL sketch per key (which retains real input items,
    unlike a summary kept in doubles) and sketches merge across tasks. With
    ``k`` = 1000 the normalized rank error is about 0.35% at 99% confidence;
    keys with fewer than about ``k`` values are answered exactly. The
    quantile for ``p`` is the smallest value whose rank reaches ``p * n``.
    """
    sketch = F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), F.lit(k)).alias("_s")
    return df.groupBy(key).agg(sketch).select(
        key, *[F.kll_sketch_get_quantile_bigint("_s", F.lit(float(p))).alias(name) for p, name in zip(probs, names)]
    )
