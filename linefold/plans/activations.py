"""Jobs over ``activations``: app activation events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.operators.aggregate import first_by_order
from linefold.operators.reuse import checkpoint_table
from linefold.sources.json import read_json
from linefold.workspace import guard_destination, load_table, scratch_path

ACTIVATIONS = "activations"


def first_row_per_group(spark: SparkSession, tables: str) -> DataFrame:
    """First activation of each device by (activated_at, activation_id).

    Returns ``device_id``, ``activation_id``, ``user_id``, ``activated_at``.
    Busy devices are reduced map-side (minimum of a struct), never gathered.
    """
    events = load_table(spark, tables, ACTIVATIONS).select("device_id", "activated_at", "activation_id", "user_id")
    first = first_by_order(events, "device_id", ["activated_at", "activation_id"], carry=["user_id"])
    return first.select("device_id", "activation_id", "user_id", "activated_at")


def device_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many devices first active on a day come back on each later day.

    One row per ``cohort_day`` and ``day_offset`` with a returning device:
    ``devices``, ``cohort_devices`` (all of that day's first-timers) and
    ``retention``, their share.
    """
    days = load_table(spark, tables, ACTIVATIONS).select("device_id", F.to_date("activated_at").alias("day")).distinct()
    first = days.groupBy("device_id").agg(F.min("day").alias("cohort_day"))
    active = days.join(first, "device_id").groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    cohorts = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_devices"))
    return active.join(cohorts, "cohort_day").select(
        "cohort_day", "day_offset", "devices", "cohort_devices", (F.col("devices") / F.col("cohort_devices")).alias("retention")
    )


def parquet_checkpoint_reshape_job(spark: SparkSession, tables: str, directory: str | None = None) -> DataFrame:
    """Checkpoint the activations table and return it as one partition.

    The checkpoint cuts lineage to the source files; ``coalesce(1)`` then
    merges the checkpointed partitions without a shuffle.
    """
    events = load_table(spark, tables, ACTIVATIONS)
    target = directory if directory is not None else scratch_path(spark, "activations-checkpoint")
    saved = checkpoint_table(events, target)
    return saved.coalesce(1)


ACTIVATION_SCHEMA = (
    "activation_id bigint, device_id string, user_id bigint, app_version string, os string, channel string,"
    " activated_at timestamp_ntz, received_at timestamp_ntz, props struct<carrier: string, screen: string, locale: string>"
)
#: How exported activations write times.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def import_activation_files(spark: SparkSession, folder: str, dest: str) -> DataFrame:
    """Load the JSON activation events of all files below ``folder`` into a Parquet table.

    Missing fields are NULL, and every column exists even if no line has it. A
    line that isn't such an event fails the import instead of becoming a row of NULLs.
    """
    guard_destination(spark, dest, [folder])
    events = read_json(
        spark, folder, ACTIVATION_SCHEMA, mode="FAILFAST", timestampNTZFormat=TIME_FORMAT, recursiveFileLookup="true"
    )
    events.write.mode("errorifexists").parquet(dest)
    return spark.read.schema(ACTIVATION_SCHEMA).parquet(dest)


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------

FIRST_ACTIVATION_SQL = """
SELECT device_id, activation_id, user_id, activated_at FROM activations
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY activated_at, activation_id) = 1
"""

ACTIVATIONS_SQL = "SELECT * FROM activations"

DEVICE_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT device_id, activated_at::DATE AS day FROM activations),
     firsts AS (SELECT device_id, min(day) AS cohort_day FROM days GROUP BY device_id),
     sizes AS (SELECT cohort_day, count(*) AS cohort_devices FROM firsts GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INT AS day_offset, count(*) AS devices, cohort_devices,
       count(*) / cohort_devices AS retention
FROM days JOIN firsts USING (device_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_devices
"""
