"""Quality rules for documents, judged together with the host that they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.workspace import load_table, written

MIN_WORDS = 50
#: A host fails when more than this share of its documents is expected to break a rule.
HOST_LIMIT = 0.5

#: Counts of a text ``t``. A word is a run of characters other than ASCII white space.
WORDS = r"array_remove(split(t, '[\\x20\\x09-\\x0D]+'), '')"
LINES = r"filter(split(t, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"
SYMBOLS = "regexp_count(t, '[#*$%&|<>]')"
#: Every window of three words (fields words, 1, 2) with its position (3), sorted so that equal windows are neighbours.
WINDOWS = """
    sort_array(arrays_zip(words, slice(words, 2, size(words) + 1), slice(words, 3, size(words) + 1), sequence(0, size(words))))"""
#: Positions of the windows that equal a neighbour.
REPEATED = """
    sort_array(array_distinct(flatten(transform(
        filter(arrays_zip(windows, slice(windows, 2, size(windows) + 1)),
               p -> p.windows.`2` is not null and p.windows.`2` = p.`1`.`2`
                    and p.windows.`1` = p.`1`.`1` and p.windows.words = p.`1`.words),
        p -> array(p.windows.`3`, p.`1`.`3`)))))"""
#: Words under these windows: three each, less what the next one covers too.
REPEATED_WORDS = """
    aggregate(arrays_zip(repeated, slice(repeated, 2, size(repeated) + 1)), 0L,
              (n, p) -> n + least(3, coalesce(p.`1` - p.repeated, 3)))"""


def text_counts(documents: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts of every text: ``id``, ``host``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an
    earlier one), ``n_repeat_words``. A null text counts as empty.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("t")
    )
    return (
        texts.select("id", "host", F.expr(WORDS).alias("words"), F.expr(LINES).alias("lines"), F.expr(SYMBOLS).alias("symbols"))
        .withColumn("windows", F.expr(WINDOWS))
        .withColumn("repeated", F.expr(REPEATED))
        .select(
            "id",
            "host",
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.col("symbols").cast("bigint").alias("n_symbols"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.expr(REPEATED_WORDS).alias("n_repeat_words"),
        )
    )


def judge_hosts(counts: DataFrame) -> DataFrame:
    """Expected share of rule breakers of every host: ``host``, ``documents``, ``broken``, ``rate``, ``host_failed``.

    ``counts`` has ``host`` and ``breaks`` (boolean). The observed rate is
    shrunk towards that of all documents by a beta prior whose weight comes
    from how much the rates of the hosts differ beyond chance (moments), so a
    host with a few documents isn't judged by them alone.
    """
    hosts = counts.groupBy("host").agg(F.count("*").alias("documents"), F.count_if("breaks").alias("broken"))
    n, k = F.col("documents").cast("double"), F.col("broken")
    sums = hosts.agg(F.count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)).first()
    count, total, broken, squares, spread = (float(x or 0) for x in sums)
    mean = broken / max(total, 1)
    noise = mean * (1 - mean)
    # What the hosts' rates vary beyond the variance that equal hosts would show.
    beyond = (spread - mean * mean * total - (count - 1) * noise) / max(total - squares / max(total, 1), 1)
    weight = max(noise / max(beyond, noise * 1e-4) - 1, 1.0) if noise else 1.0
    rate = (F.col("broken") + weight * mean) / (F.col("documents") + weight)
    return hosts.withColumn("rate", rate).withColumn("host_failed", F.col("rate") > HOST_LIMIT)


def rate_documents(documents: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts, rule results and verdict of every document, one row per input row.

    ``base_failed``: under 50 words, or more than half of the words lie in
    repeated windows. A document also breaks the rules (``breaks``) when it
    has more than one symbol for every ten words, when over 30 % of its lines
    repeat earlier ones, or when its words are under 2 or over 12 characters
    long on average. ``kept``: not ``base_failed``, and its host passed (see
    :func:`judge_hosts`). Documents without a host are judged as one host.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    counts = text_counts(documents, id_col, text_col, host_col).withColumn("base_failed", base)
    counts = written(
        counts.withColumn(
            "breaks",
            F.col("base_failed")
            | (F.col("n_symbols") * 10 > F.col("n_words"))
            | (F.col("n_dup_lines") * 10 > F.col("n_lines") * 3)
            | ~mean_length.between(2, 12),
        ),
        "quality-counts",
    )
    hosts = judge_hosts(counts).select(F.col("host").alias("judged"), "rate", "host_failed")
    return (
        counts.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left")
        .drop("judged")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rules over every whole text of ``documents``, with the sources as hosts."""
    rated = rate_documents(load_table(spark, sf_dir, "documents"), "doc_id", "text", "source")
    return rated.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.col("host").alias("source"), "breaks", F.col("rate").alias("source_rate"),
    )
