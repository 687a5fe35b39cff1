"""Jobs over ``events``: totals by type and sessions of each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.operators.pairs import key_by
from linefold.workspace import load_table


def event_value_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Per ``event_type``: ``events`` (rows) and ``total_value``; events without a type form one group."""
    keyed = key_by(load_table(spark, tables, "events"), "event_type", F.col("value"), key="event_type", value="value")
    return keyed.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("value").cast("double")).alias("total_value")
    )


def event_sessions(spark: SparkSession, tables: str, gap: str = "30 minutes") -> DataFrame:
    """Per user, stretches of events without a pause of more than ``gap``.

    ``session_no`` counts a user's sessions in time order; ``events`` and
    ``total_value`` cover every row of the session. Events without a user or
    time are left out. Each user's days are cut into sessions on their own, and
    only these are put together again, so a very busy user is worked on by many tasks.
    """
    pause = F.expr(f"INTERVAL {gap}")

    def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Number the rows of each key so that a pause starts a new number."""
        ordered = Window.partitionBy(*keys).orderBy("started_at")
        starts = F.col("started_at") > F.lag("ended_at").over(ordered) + pause
        rows = rows.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
        return rows.withColumn("session_no", F.sum("starts").over(ordered.rangeBetween(Window.unboundedPreceding, 0)))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        return numbered(rows, keys).groupBy(*keys, "session_no").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"), F.sum("total_value").alias("total_value"),
        )

    rows = load_table(spark, tables, "events").where("user_id is not null and ts is not null").select(
        "user_id", F.to_date("ts").alias("day"), F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
        F.lit(1).alias("events"), F.col("value").alias("total_value"),
    )
    sessions = joined(joined(rows, ["user_id", "day"]), ["user_id"])
    return sessions.withColumn("session_no", F.col("session_no").cast("int"))


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------

EVENT_VALUE_BY_TYPE_SQL = """
SELECT event_type, count(*) AS events, sum(value)::DOUBLE AS total_value FROM events GROUP BY event_type
"""

EVENT_SESSIONS_SQL = """
WITH flagged AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING)::INT AS session_no FROM flagged
)
SELECT user_id, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events, sum(value) AS total_value
FROM numbered GROUP BY user_id, session_no
"""
