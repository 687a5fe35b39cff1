"""Word counts over ``documents``: multi-line texts (``doc_id``, ``text``, ``lang``, ...).

Whitespace tokens already treat line breaks as separators, so whole texts
are tokenized directly. Single-space tokens work on lines, so texts are
first split into lines the way a line reader does: at LF, CRLF or a lone
CR, with no extra empty line after a final line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.tokens import LINE_BREAK_PATTERN, tokens_space
from linefold.operators import text
from linefold.workspace import load_table

DOCUMENTS = "documents"


def _texts(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    return load_table(spark, tables, DOCUMENTS).select("doc_id", *cols)


def text_lines_of(text_col: str = "text") -> F.Column:
    """Lines of a text as a line reader yields them."""
    body = F.regexp_replace(F.col(text_col), r"(\r\n|\r|\n)\z", "")
    return F.when(F.col(text_col) == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK_PATTERN, -1)
    )


def document_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace word counts over all document texts: ``word``, ``cnt``."""
    return text.word_count(_texts(spark, tables, "text"), "text", "whitespace")


def document_word_count_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace word counts per document language: ``lang``, ``word``, ``cnt``."""
    return text.word_count(_texts(spark, tables, "lang", "text"), "text", "whitespace", by=["lang"])


def document_word_count_space(spark: SparkSession, tables: str) -> DataFrame:
    """Single-space word counts over the lines of all documents: ``word``, ``cnt``."""
    lines = _texts(spark, tables, "text").select(F.explode(text_lines_of("text")).alias("line"))
    words = lines.select(F.explode(tokens_space("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

DOCUMENT_WORD_COUNT_BY_LANGUAGE_SQL = r"""
SELECT lang, word, count(*) AS cnt
FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY lang, word
"""

DOCUMENT_WORD_COUNT_SPACE_SQL = r"""
WITH lines AS (
  SELECT unnest(CASE WHEN text = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS line
  FROM documents
)
SELECT word, count(*) AS cnt
FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM lines)
GROUP BY word
"""
