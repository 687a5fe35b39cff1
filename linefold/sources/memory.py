"""Tables from literal values and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, values: Iterable, schema: str, slices: int | None = None) -> DataFrame:
    """A table of literal rows spread over ``slices`` partitions."""
    df = spark.createDataFrame(list(values), schema)
    return df.repartition(slices) if slices else df


def from_range(spark: SparkSession, first: int, last: int, slices: int | None = None) -> DataFrame:
    """Integers ``first`` to ``last``, both included, as column ``value``."""
    return spark.range(first, last + 1, 1, slices).withColumnRenamed("id", "value")
