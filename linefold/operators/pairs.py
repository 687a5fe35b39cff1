"""Parsing key/value text lines into ``k bigint, v bigint`` rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.pairs import pair_fields

ON_ERROR = ("fail", "null", "drop", "quarantine")


class SplitPairs(NamedTuple):
    """Valid rows (``keep`` columns, k, v) and the invalid input rows."""

    valid: DataFrame
    invalid: DataFrame


def mark_pairs(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Every input row: ``keep`` columns, valid, k, v (NULL when invalid)."""
    return df.select(*keep, pair_fields(col).alias("_p")).select(
        *keep, "_p.valid", "_p.k", "_p.v"
    )


def parse_pairs(
    df: DataFrame, col: str = "line", keep: Sequence[str] = (), on_error: str = "fail"
) -> DataFrame:
    """Parse ``col`` into ``k`` and ``v`` according to ``on_error``.

    - ``fail``: any invalid line fails the query (the check is a filter, so
      the optimizer cannot prune it away when k or v go unused).
    - ``null``: keep every row with ``valid`` and NULL k, v when invalid.
    - ``drop``: leave invalid lines out.

    For a side output of invalid lines use :func:`split_pairs`.
    """
    if on_error not in ON_ERROR or on_error == "quarantine":
        raise ValueError(f"on_error must be 'fail', 'null' or 'drop', not {on_error!r}")
    marked = mark_pairs(df, col, keep=(*keep, col) if on_error == "fail" else keep)
    if on_error == "null":
        return marked
    if on_error == "drop":
        return marked.where("valid").select(*keep, "k", "v")
    checked = marked.where(
        F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid key/value line: "), F.col(col).cast("string")))
        )
    )
    return checked.select(*keep, "k", "v")


def split_pairs(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> SplitPairs:
    """Valid pairs and, as a side output, the invalid rows unchanged."""
    marked = df.select("*", pair_fields(col).alias("_p"))
    valid = marked.where("_p.valid").select(*keep, "_p.k", "_p.v")
    invalid = marked.where(~F.col("_p.valid")).drop("_p")
    return SplitPairs(valid, invalid)


def key_by(df: DataFrame, key_expr, value_expr=None, key: str = "k", value: str = "v") -> DataFrame:
    """Project each row to a key and a weight (1 unless ``value_expr`` is given)."""
    k = F.col(key_expr) if isinstance(key_expr, str) else key_expr
    v = F.lit(1).cast("bigint") if value_expr is None else (
        F.col(value_expr) if isinstance(value_expr, str) else value_expr
    )
    return df.select(k.alias(key), v.alias(value))
