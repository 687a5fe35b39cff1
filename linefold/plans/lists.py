"""Jobs over ``int_lists``: integer arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linefold.functions.lists import last_element
from linefold.workspace import load_table

INT_LISTS = "int_lists"


def list_last_element_job(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """``list_id`` and ``last``, the final element of ``items``.

    NULL for a NULL array; an empty array gives NULL, or fails the job when
    ``strict``.
    """
    lists = load_table(spark, tables, INT_LISTS).select("list_id", "items")
    return lists.select("list_id", last_element("items", strict).alias("last"))


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------

LAST_ELEMENT_SQL = "SELECT list_id, CASE WHEN len(items) = 0 THEN NULL ELSE items[-1] END AS last FROM int_lists"
