"""Plain text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line (``line string``) of a file, folder or glob.

    Lines end at LF, CRLF or a lone CR; blank lines stay. Splits are planned
    by Spark's file-source settings, so large files are read in parallel.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path).withColumnRenamed("value", "line")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file below ``path``: ``file``, ``line``.

    A byte-order mark opening a file is not part of its first line.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    )
    return raw
