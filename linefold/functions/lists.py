"""Array element access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_element(items: Column | str, strict: bool = False) -> Column:
    """Last element of an array; NULL for a NULL array.

    An empty array gives NULL, or fails the query when ``strict``.
    """
    c = F.col(items) if isinstance(items, str) else items
    last = F.try_element_at(c, F.lit(-1))
    if not strict:
        return last
    return F.when(
        F.size(c) == 0, F.raise_error(F.lit("last element of an empty list"))
    ).otherwise(last)
