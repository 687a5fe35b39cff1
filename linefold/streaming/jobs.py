"""Streaming jobs: word counts, ingest, first-delivery dedup, key sums, windows.

Each ``run_*`` function starts a streaming query on a streaming DataFrame,
with its progress in ``checkpoint``, and by default processes everything
available and stops (``availableNow``); running it again later with the
same checkpoint resumes where it stopped. Each ``read_*`` function returns
the job's current result table from ``target``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linefold.functions.pairs import pair_fields
from linefold.operators.aggregate import EXACT_SUM_TYPE
from linefold.operators.text import explode_tokens
from linefold.streaming.batches import latest_values, read_batches, update_sink, write_batch


def _launch(writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _wait(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, checkpoint: str, processing_time: str | None, wait: bool) -> StreamingQuery:
    query = _launch(writer, checkpoint, processing_time)
    if wait:
        _wait(query)
    return query


# --- running word counts --------------------------------------------------------------


WORD_COUNT_SCHEMA = "word string, cnt bigint"
PAIR_SUMS_SCHEMA = f"k bigint, total {EXACT_SUM_TYPE}, rows bigint"
COMPACT_EVERY = 50


def run_word_count(
    lines: DataFrame, target: str, checkpoint: str, processing_time: str | None = None, wait: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain whitespace word counts over a stream of ``line`` rows.

    The running counts live in the query's state store; every micro-batch
    appends the words whose count changed (update mode) to ``target``, and
    every ``compact_every`` batches the updates are folded into a base.
    """
    counts = explode_tokens(lines, "line", "whitespace", token_col="word").groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        update_sink(target, WORD_COUNT_SCHEMA, ["word"], compact_every)
    )
    return _start(writer, checkpoint, processing_time, wait)


def read_word_count(spark: SparkSession, target: str) -> DataFrame:
    """Current counts: for each word, its value from the latest update."""
    updates = read_batches(spark, target, WORD_COUNT_SCHEMA)
    return latest_values(updates, ["word"]).select("word", "cnt")


# --- exactly-once ingest ---------------------------------------------------------------


def run_ingest(
    rows: DataFrame, target: str, checkpoint: str, processing_time: str | None = None, wait: bool = True
) -> StreamingQuery:
    """Append every arriving row to the Parquet table at ``target`` exactly once.

    The file sink commits each micro-batch's files in its own log, so a
    replayed batch after a stop neither duplicates nor drops rows.
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", target)
    return _start(writer, checkpoint, processing_time, wait)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table (only files committed by the stream)."""
    return spark.read.parquet(target)


# --- first deliveries -------------------------------------------------------------------


def run_first_deliveries(
    rows: DataFrame,
    target: str,
    checkpoint: str,
    keys: Sequence[str] = ("file_path", "line_no"),
    order: Sequence[str] = ("arrived_at", "line_id"),
    processing_time: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Pass on only the first delivery of each key to ``target``.

    A streaming aggregation keeps, per key in the state store, the earliest
    row by ``order`` and the first and last micro-batch time the key was
    seen (``current_timestamp()`` is fixed per micro-batch and logged, so a
    replayed batch sees the same value). Only keys first seen in the current
    batch are written, so every key is written once, with its earliest
    delivery even when repeats share a batch, and no watermark limits how
    late a repeat may come. Each batch costs work in proportion to its own
    rows, not to the history.
    """
    columns = rows.columns
    carry = [c for c in columns if c not in keys and c not in order]
    stamped = rows.withColumn("_seen", F.current_timestamp())
    state = stamped.groupBy(*keys).agg(
        F.min(F.struct(*order, *carry)).alias("_first"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )
    new_keys = state.where(F.col("_first_seen") == F.col("_last_seen")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *carry)]
    ).select(*columns)
    writer = new_keys.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, target, batch_id)
    )
    return _start(writer, checkpoint, processing_time, wait)


def read_first_deliveries(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The first-delivery table written so far."""
    return read_batches(spark, target, schema).drop("batch_id")


# --- per-key sums with quarantine ----------------------------------------------------------


def run_pair_sums(
    lines: DataFrame, target: str, quarantine: str, checkpoint: str,
    processing_time: str | None = None, wait: bool = True, compact_every: int = COMPACT_EVERY,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running exact sums per key over arriving key/value lines.

    Two queries share the source: one keeps per-key ``total`` and ``rows``
    in its state store and appends changed keys to ``target``; the other
    appends invalid lines to the ``quarantine`` table (exactly once).
    """
    marked = lines.select("*", pair_fields("line").alias("_p"))
    sums = (
        marked.where("_p.valid")
        .groupBy(F.col("_p.k").alias("k"))
        .agg(
            F.sum(F.col("_p.v").cast(EXACT_SUM_TYPE)).cast(EXACT_SUM_TYPE).alias("total"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    bad = marked.where(~F.col("_p.valid")).drop("_p")
    q_sums = _launch(
        sums.writeStream.outputMode("update").foreachBatch(update_sink(target, PAIR_SUMS_SCHEMA, ["k"], compact_every)),
        f"{checkpoint}/sums", processing_time,
    )
    q_bad = _launch(
        bad.writeStream.format("parquet").outputMode("append").option("path", quarantine),
        f"{checkpoint}/quarantine", processing_time,
    )
    if wait:
        _wait(q_sums)
        _wait(q_bad)
    return q_sums, q_bad


def read_pair_sums(spark: SparkSession, target: str) -> DataFrame:
    """Current per-key ``total`` and ``rows``: the latest update of each key."""
    return latest_values(read_batches(spark, target, PAIR_SUMS_SCHEMA), ["k"]).select("k", "total", "rows")


# --- event-time windows ------------------------------------------------------------------

_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(col: str) -> F.Column:
    """A zone-less timestamp as the instant it names in UTC (session zone ignored)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), F.col(col))
    return F.timestamp_micros(micros)


def instant_wall_clock(col: F.Column) -> F.Column:
    """Inverse of :func:`wall_clock_instant`: the UTC wall-clock time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def run_windowed_word_count(
    lines: DataFrame, target: str, checkpoint: str, event_time: str = "written_at",
    window: str = "1 hour", watermark: str = "6 hours",
    processing_time: str | None = None, wait: bool = True, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Word counts per event-time window, dropping lines behind the watermark.

    The watermark trails the latest event time seen by ``watermark``; lines
    older than the watermark of the previous micro-batch are dropped and the
    state of closed windows is evicted, so state stays bounded. Changed (window, word) counts are appended to
    ``target`` every micro-batch.
    """
    timed = lines.withColumn("_t", wall_clock_instant(event_time)) if dict(lines.dtypes)[event_time] == "timestamp_ntz" \
        else lines.withColumn("_t", F.col(event_time))
    words = explode_tokens(timed.withWatermark("_t", watermark), "line", "whitespace", keep=["_t"], token_col="word")
    counts = words.groupBy(F.window("_t", window).alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    time_type = dict(lines.dtypes)[event_time]
    back = instant_wall_clock if time_type == "timestamp_ntz" else (lambda c: c)
    flat = counts.select(
        back(F.col("w.start")).alias("window_start"),
        back(F.col("w.end")).alias("window_end"),
        "word",
        "cnt",
    )
    schema = f"window_start {time_type}, window_end {time_type}, word string, cnt bigint"
    writer = flat.writeStream.outputMode("update").foreachBatch(
        update_sink(target, schema, ["window_start", "window_end", "word"], compact_every)
    )
    return _start(writer, checkpoint, processing_time, wait)


def read_windowed_word_count(spark: SparkSession, target: str, time_type: str = "timestamp_ntz") -> DataFrame:
    """Current count per (window, word): the value from its latest update."""
    updates = read_batches(
        spark, target, f"window_start {time_type}, window_end {time_type}, word string, cnt bigint"
    )
    keys = ["window_start", "window_end", "word"]
    return latest_values(updates, keys).select(*keys, "cnt")
