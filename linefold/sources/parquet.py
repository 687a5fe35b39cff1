"""Parquet by path or glob, and SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A self-describing Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(path)


def query_files(spark: SparkSession, glob: str, columns: str = "*") -> DataFrame:
    """SQL directly over Parquet files matched by ``glob``, with no table definition."""
    if "`" in glob:
        raise ValueError("path must not contain a backquote")
    return spark.sql(f"SELECT {columns} FROM parquet.`{glob}`")


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` (replacing it) and run ``sql``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
