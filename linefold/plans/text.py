"""Jobs over ``text_lines``: tokens, word counts, rankings and line profiles.

``text_lines`` holds one row per delivered line: ``line_id``, ``file_path``,
``line_no``, ``line``, ``written_at``, ``arrived_at``. Unless a job says
otherwise every row counts, re-deliveries included. Words are whitespace
tokens (see :mod:`linefold.functions.tokens`) compared by exact code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.functions.report import format_pair
from linefold.functions.tokens import (
    WHITESPACE_TOKEN_PATTERN,
    token_length,
    tokens_nonempty,
    tokens_space,
    tokens_whitespace,
)
from linefold.operators import aggregate, approx, ordering, reuse, text
from linefold.sinks.text import read_key_values, write_sharded, write_sorted_key_values
from linefold.workspace import load_table, scratch_path

TEXT_LINES = "text_lines"


def _lines(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    """``text_lines``, or only its ``cols``."""
    df = load_table(spark, tables, TEXT_LINES)
    return df.select(*cols) if cols else df


# --- tokens -------------------------------------------------------------


def tokens_whitespace_table(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: ``line_id`` and its whitespace tokens in order."""
    return _lines(spark, tables, "line_id", "line").select(
        "line_id", tokens_whitespace("line").alias("tokens")
    )


def tokens_space_table(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: ``line_id`` and its single-space tokens (trailing empties removed)."""
    return _lines(spark, tables, "line_id", "line").select(
        "line_id", tokens_space("line").alias("tokens")
    )


def tokens_nonempty_table(spark: SparkSession, tables: str) -> DataFrame:
    """Per line: ``line_id`` and its non-empty space-separated tokens."""
    return _lines(spark, tables, "line_id", "line").select(
        "line_id", tokens_nonempty("line").alias("tokens")
    )


def token_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per whitespace token: ``line_id``, 0-based ``pos``, ``token``."""
    df = _lines(spark, tables, "line_id", "line")
    out = text.explode_tokens(df, "line", "whitespace", keep=["line_id"], with_pos=True)
    return out.select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def row_count(spark: SparkSession, tables: str) -> DataFrame:
    """One row: the number of text lines, every delivery counted."""
    return aggregate.row_count(load_table(spark, tables, TEXT_LINES).select("line_id"), "rows")


# --- word counts ----------------------------------------------------------


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace word counts over every line: ``word``, ``cnt``."""
    return text.word_count(_lines(spark, tables, "line"), "line", "whitespace")


def word_count_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace word counts per source file: ``file_path``, ``word``, ``cnt``.

    Grouping on (file, word) spreads even the hot shared file over all
    reducers, one row per word.
    """
    df = _lines(spark, tables, "file_path", "line")
    return text.word_count(df, "line", "whitespace", by=["file_path"])


def word_count_lowercase(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace word counts with letter case ignored."""
    return text.word_count_lowercase(_lines(spark, tables, "line"), "line")


def word_bigram_count(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of adjacent token pairs within each line: ``first``, ``second``, ``cnt``."""
    return text.bigram_count(_lines(spark, tables, "line"), "line")


def word_file_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Per word: ``files`` holding it and total occurrences ``cnt``.

    Counted per (word, file) first, then per word, so both steps combine
    map-side and no distinct-count state is kept per word.
    """
    per_file = word_count_by_file(spark, tables)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def token_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Token occurrences per length in code points: ``length``, ``cnt``."""
    toks = text.explode_tokens(_lines(spark, tables, "line"), "line", "whitespace")
    return toks.groupBy(token_length("token").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank``, ``word``, ``cnt``.

    Ties in count go to the smaller word by code point.
    """
    counts = word_count(spark, tables)
    best = ordering.top_k(counts, [F.col("cnt").desc(), F.col("word").asc()], k)
    return best.select("rank", "word", "cnt")


def top_words_per_file(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each file: ``file_path``, ``rank``, ``word``, ``cnt``."""
    counts = word_count_by_file(spark, tables)
    best = ordering.top_k_per_group(
        counts, ["file_path"], [F.col("cnt").desc(), F.col("word").asc()], k
    )
    return best.select("file_path", "rank", "word", "cnt")


def file_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: ``file_path``, ``rank``, ``word``, ``tf``, ``df``, ``score``.

    ``score`` is the word's count in the file times ln(files / files with
    the word), so a word found in every file scores 0. The counts per file
    and word are small next to the text; they feed the number of files, the
    files per word and the ranking from one shuffle.
    """
    counts = word_count_by_file(spark, tables).withColumnRenamed("cnt", "tf")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    files = counts.select("file_path").distinct().agg(F.count(F.lit(1))).scalar()
    score = F.round(F.col("tf") * F.ln(files / F.col("df")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    best = ordering.top_k_per_group(scored, ["file_path"], [F.col("score").desc(), F.col("word").asc()], k)
    return best.select("file_path", "rank", "word", "tf", "df", "score")


# --- line and file profiles --------------------------------------------------


def file_text_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct words and UTF-8 bytes.

    One pass over the text: each line emits one statistics row (token NULL,
    carrying the line's token and byte counts) and one row per distinct
    token. A (file, token) aggregation then collapses repeats map-side, and
    a per-file aggregation adds up the statistics and counts the distinct
    tokens. No join, one scan, and every step stays in generated code.
    """
    df = _lines(spark, tables, "file_path", "line")
    per_line = df.select(
        "file_path", tokens_whitespace("line").alias("toks"), F.octet_length("line").alias("n_bytes")
    )
    rows = per_line.select(
        "file_path",
        F.size("toks").alias("n_tokens"),
        "n_bytes",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("toks"))).alias("token"),
    )
    stats = F.col("token").isNull()
    per_token = rows.groupBy("file_path", "token").agg(
        F.count(F.when(stats, 1)).alias("lines"),
        F.count(F.when(stats & (F.col("n_tokens") == 0), 1)).alias("blank_lines"),
        F.sum(F.when(stats, F.col("n_tokens"))).alias("tokens"),
        F.sum(F.when(stats, F.col("n_bytes"))).alias("bytes"),
    )
    return per_token.groupBy("file_path").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("blank_lines").cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("token").alias("distinct_words"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def repeated_line_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Line texts found in at least two files: ``line``, ``files``, ``rows``.

    Lines without any whitespace token are ignored.
    """
    df = _lines(spark, tables, "file_path", "line").where(
        F.col("line").rlike(WHITESPACE_TOKEN_PATTERN)
    )
    per_file = df.groupBy("line", "file_path").agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_file.groupBy("line").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_n").cast("bigint").alias("rows")
    )
    return per_line.where(F.col("files") >= 2)


def late_arrival_profile(spark: SparkSession, tables: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per file: rows, rows that arrived later than ``late_after_seconds``
    after being written, and the worst delay in whole seconds (rounded down).
    """
    df = _lines(spark, tables, "file_path", "written_at", "arrived_at")
    micros = F.timestamp_diff("MICROSECOND", F.col("written_at"), F.col("arrived_at"))
    per_row = df.select("file_path", micros.alias("d"))
    agg = per_row.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("d") > F.lit(late_after_seconds * 1_000_000), 1)).alias("late_rows"),
        F.max("d").alias("max_d"),
    )
    floor_seconds = (F.col("max_d") - F.pmod("max_d", F.lit(1_000_000))) / F.lit(1_000_000)
    return agg.select("file_path", "rows", "late_rows", floor_seconds.cast("bigint").alias("max_delay_seconds"))


# --- approximate counts -------------------------------------------------------


def approx_distinct_words(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of the number of distinct words (HyperLogLog++)."""
    toks = text.explode_tokens(_lines(spark, tables, "line"), "line", "whitespace")
    return toks.agg(approx.distinct_estimate("token", rsd).alias("distinct_words"))


def approx_distinct_words_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per file with tokens: the number of its distinct words (as ``double``).

    Counted exactly, which meets any error bound: distinct (file, word)
    pairs first (spread over reducers by word, so even the hot file is
    split), then pairs per file. Spark's HyperLogLog++ keeps a fixed dense
    sketch of about 13 KB per group and task at 1% error, far more than most
    files hold, so per-file sketches would cost more than the data.
    """
    toks = text.explode_tokens(_lines(spark, tables, "file_path", "line"), "line", "whitespace", keep=["file_path"])
    pairs = toks.distinct()
    return pairs.groupBy("file_path").agg(F.count(F.lit(1)).cast("double").alias("distinct_words"))


def approx_frequent_words(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with count estimates."""
    toks = text.explode_tokens(_lines(spark, tables, "line"), "line", "whitespace", token_col="word")
    return approx.frequent_items(toks, "word", share).withColumnRenamed("cnt", "cnt_estimate")


# --- word-count jobs that write files ------------------------------------------


def wordcount_whitespace_job(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write whitespace word counts as ``word<TAB>cnt`` lines sorted by word.

    Replaces an existing destination and refuses one that overlaps the
    input. Returns the rows read back from the written files.
    """
    dest = dest or scratch_path(spark, "wordcount")
    counts = word_count(spark, tables)
    write_sorted_key_values(counts, "word", "cnt", dest, order=["word"], mode="overwrite")
    return read_key_values(spark, dest, "string", "bigint", key="word", value="cnt")


def wordcount_space_sharded_job(
    spark: SparkSession, tables: str, dest: str | None = None, shards: int = 2
) -> DataFrame:
    """Single-space word counts in ``shards`` key-sharded, word-sorted files.

    Fails without writing when the destination exists. Returns the rows
    read back from the shards.
    """
    dest = dest or scratch_path(spark, "wordcount-space")
    counts = text.word_count(_lines(spark, tables, "line"), "line", "space")
    write_sharded(counts, "word", "cnt", shards, dest, order=["word"], mode="errorifexists")
    return read_key_values(spark, dest, "string", "bigint", key="word", value="cnt")


def wordcount_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Single-space word counts with a ``word: n`` report line each."""
    counts = text.word_count(_lines(spark, tables, "line"), "line", "space")
    return counts.select("word", "cnt", format_pair("word", "cnt", "colon").alias("report_line"))


def wordcount_tuple_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Single-space word counts with a ``(word,n)`` report line each."""
    counts = text.word_count(_lines(spark, tables, "line"), "line", "space")
    return counts.select("word", "cnt", format_pair("word", "cnt", "tuple").alias("report_line"))


def cache_shared_result(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts computed once and kept, serving two consumers.

    The consumers (total tokens, distinct words) both read the kept result;
    it is released afterwards. Returns one row: ``tokens``, ``words``.
    """
    counts = word_count(spark, tables)
    with reuse.cached(counts) as kept:
        tokens = kept.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint")).first()[0]
        words = kept.count()
    return spark.createDataFrame([(int(tokens), int(words))], "tokens bigint, words bigint")


def rising_words_per_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per day of ``written_at``, the ``k`` words that rise most above the week before.

    ``rise`` is the day's count less a seventh of ``week_before``, the count
    over the seven calendar days before it; days without the word count 0.
    Lines are reduced to one row per day and word before any comparison.
    """
    lines = load_table(spark, tables, TEXT_LINES).select("line", F.to_date("written_at").alias("day"))
    words = text.explode_tokens(lines, "line", "whitespace", keep=["day"], token_col="word")
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    compared = counts.withColumn("week_before", F.coalesce(F.sum("cnt").over(week), F.lit(0)).cast("bigint"))
    sevenfold = 7 * F.col("cnt") - F.col("week_before")
    best = ordering.top_k_per_group(compared.where(sevenfold > 0), ["day"], [sevenfold.desc(), F.col("word")], k)
    return best.select("day", "rank", "word", "cnt", "week_before", (F.col("cnt") - F.col("week_before") / 7).alias("rise"))


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------
# Whitespace tokens of ``line``: runs of characters other than space, tab, LF, CR, FF.
_WS_TOKENS_SQL = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
# Single-space tokens of ``line``: trailing spaces removed, then split at each space.
_SPACE_TOKENS_SQL = (
    "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM text_lines"

TOKENS_WHITESPACE_SQL = f"SELECT line_id, {_WS_TOKENS_SQL} AS tokens FROM text_lines"

TOKENS_SPACE_SQL = f"SELECT line_id, {_SPACE_TOKENS_SQL} AS tokens FROM text_lines"

TOKENS_NONEMPTY_SQL = "SELECT line_id, regexp_extract_all(line, '[^ ]+') AS tokens FROM text_lines"

TOKEN_ROWS_SQL = f"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, tokens[pos] AS token
FROM (SELECT line_id, {_WS_TOKENS_SQL} AS tokens FROM text_lines) t,
     range(1, len(tokens) + 1) r(pos)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_WS_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_path, word, count(*) AS cnt
FROM (SELECT file_path, unnest({_WS_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY file_path, word
"""

SPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_SPACE_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

WORDCOUNT_REPORT_SQL = f"SELECT word, cnt, word || ': ' || cnt AS report_line FROM ({SPACE_WORD_COUNT_SQL})"

WORDCOUNT_TUPLE_REPORT_SQL = f"SELECT word, cnt, '(' || word || ',' || cnt || ')' AS report_line FROM ({SPACE_WORD_COUNT_SQL})"

WORD_BIGRAM_COUNT_SQL = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS cnt
FROM (SELECT {_WS_TOKENS_SQL} AS t FROM text_lines) x, range(1, len(t)) r(i)
GROUP BY first, second
"""

WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_path) AS files, count(*) AS cnt
FROM (SELECT file_path, unnest({_WS_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

TOKEN_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS cnt
FROM (SELECT unnest({_WS_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY 1
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNT_SQL})
QUALIFY rank <= 100
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNT_BY_FILE_SQL})
QUALIFY rank <= 10
"""

FILE_TEXT_PROFILE_SQL = f"""
WITH per_line AS (
  SELECT file_path, {_WS_TOKENS_SQL} AS toks, octet_length(encode(line)) AS n_bytes FROM text_lines
), words AS (
  SELECT file_path, count(DISTINCT w) AS distinct_words
  FROM (SELECT file_path, unnest(toks) AS w FROM per_line) GROUP BY file_path
)
SELECT p.file_path, count(*) AS lines, count(*) FILTER (WHERE len(toks) = 0) AS blank_lines,
       CAST(sum(len(toks)) AS BIGINT) AS tokens, CAST(coalesce(any_value(w.distinct_words), 0) AS BIGINT) AS distinct_words,
       CAST(sum(n_bytes) AS BIGINT) AS bytes
FROM per_line p LEFT JOIN words w ON p.file_path = w.file_path
GROUP BY p.file_path
"""

REPEATED_LINE_GROUPS_SQL = r"""
SELECT line, count(DISTINCT file_path) AS files, count(*) AS rows
FROM text_lines
WHERE regexp_matches(line, '[^ \t\n\r\f]')
GROUP BY line
HAVING count(DISTINCT file_path) >= 2
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT file_path, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(written_at) > 3600000000) AS late_rows,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(written_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM text_lines
GROUP BY file_path
"""

CACHE_SHARED_RESULT_SQL = f"SELECT CAST(sum(cnt) AS BIGINT) AS tokens, count(*) AS words FROM ({WORD_COUNT_SQL})"

FILE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT file_path, word, cnt AS tf FROM ({WORD_COUNT_BY_FILE_SQL})),
     scored AS (
       SELECT file_path, word, tf, count(*) OVER (PARTITION BY word) AS df,
              round(tf * ln((SELECT count(DISTINCT file_path) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
       FROM counts)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, tf, df, score
FROM scored QUALIFY rank <= 10
"""

RISING_WORDS_SQL = f"""
WITH words AS (
  SELECT written_at::DATE AS day, unnest({_WS_TOKENS_SQL}) AS word FROM text_lines
), counts AS (
  SELECT day, word, count(*) AS cnt FROM words GROUP BY day, word
), compared AS (
  SELECT c.day, c.word, c.cnt, coalesce((SELECT sum(b.cnt) FROM counts b WHERE b.word = c.word AND b.day BETWEEN c.day - 7 AND c.day - 1), 0)::BIGINT AS week_before
  FROM counts c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * cnt - week_before DESC, word) AS rank FROM compared WHERE 7 * cnt > week_before
)
SELECT day, rank::INT AS rank, word, cnt, week_before, cnt - week_before / 7 AS rise FROM ranked WHERE rank <= 10
"""
