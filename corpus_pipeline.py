"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, sf_dir) and returns the documents that it
keeps, in the same columns; the last returns the sequences. Results are
written between stages, so each one reads a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import language, minhash, packing, repeats, toxicity
from linefold.workspace import load_table, written


def packed(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of all documents left, measured in model tokens."""
    return packing.pack_sequences(documents, "doc_id", packing.model_tokens(F.col("text")))


STAGES = [
    ("identify language", language.keep_identified),
    ("drop toxic documents", toxicity.drop_toxic),
    ("keep one of each near-duplicate", minhash.keep_one_of_each),
    ("remove repeated passages", repeats.without_repeats),
    ("pack sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    documents = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
