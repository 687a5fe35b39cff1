"""Splits of documents by id, and how widely tables are spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(key: Column, folds: int) -> Column:
    """Remainder of crc32 of the id written as text; null for a null id."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
