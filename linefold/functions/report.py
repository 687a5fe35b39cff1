"""Rendering of result rows as report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report line styles: ``word: n`` and ``(word,n)``.
STYLES = ("colon", "tuple")


def format_pair(key: Column | str, value: Column | str, style: str = "colon") -> Column:
    """``key: value`` (style ``colon``) or ``(key,value)`` (style ``tuple``).

    Nothing is quoted or escaped.
    """
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    v = (F.col(value) if isinstance(value, str) else value).cast("string")
    if style == "colon":
        return F.concat(k, F.lit(": "), v)
    if style == "tuple":
        return F.concat(F.lit("("), k, F.lit(","), v, F.lit(")"))
    raise ValueError(f"style must be one of {STYLES}, not {style!r}")
