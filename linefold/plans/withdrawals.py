"""Jobs over ``withdraw_records``, withdrawal versions exported in overlapping snapshots.

A withdrawal (``withdraw_id``) has one to three versions; the current one
has the greatest ``updated_at`` (a NULL ``updated_at`` is older than any
value). Identical repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.operators.aggregate import last_by_order
from linefold.operators.components import connected_components
from linefold.operators.ordering import preview
from linefold.sinks import snapshots
from linefold.sources.parquet import query_files, query_view
from linefold.workspace import load_table, scratch_path, table_path

WITHDRAW_RECORDS = "withdraw_records"
VIEW_NAME = "withdraw_record"
COLUMNS = [
    "withdraw_id", "account_id", "amount", "currency", "channel", "status",
    "requested_at", "updated_at", "remark",
]

# Rows and distinct withdrawals per stored status, over the registered view.
STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS rows, count(DISTINCT withdraw_id) AS withdrawals
FROM {VIEW_NAME}
GROUP BY status
"""


def normalize_status(col: str = "status") -> F.Column:
    """Status trimmed of surrounding spaces and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def latest_state(records: DataFrame) -> DataFrame:
    """One current row per ``withdraw_id`` with a normalized ``status``.

    The pick is the maximum of a struct led by ``updated_at``: a partial
    aggregate, so busy accounts and repeated versions combine map-side.
    """
    carry = [c for c in COLUMNS if c not in ("withdraw_id", "updated_at")]
    latest = last_by_order(records, "withdraw_id", ["updated_at"], carry=carry)
    return latest.select(*[normalize_status().alias("status") if c == "status" else c for c in COLUMNS])


def upsert_latest(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Merge ``updates`` into the snapshot table at ``target`` by ``withdraw_id``.

    The newest version of each withdrawal wins, whether it was already in
    the target or arrives now, so merging the same input twice leaves the
    contents unchanged. Returns the new snapshot.
    """
    current = snapshots.read_latest(spark, target)
    incoming = updates.select(*COLUMNS)
    merged = latest_state(incoming if current is None else current.select(*COLUMNS).unionByName(incoming))
    version = snapshots.write_next(target, {"data": merged}, spark)
    return spark.read.parquet(snapshots.snapshot_path(target, version))


def withdraw_latest_state(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Upsert all records into a target table; return its current rows."""
    records = load_table(spark, tables, WITHDRAW_RECORDS)
    return upsert_latest(spark, records, target or scratch_path(spark, "withdraw-latest"))


def withdraw_totals_by_account(spark: SparkSession, tables: str) -> DataFrame:
    """Per account: successful current withdrawals and their exact total amount."""
    current = latest_state(load_table(spark, tables, WITHDRAW_RECORDS))
    ok = current.where(F.col("status") == "SUCCESS")
    return ok.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("withdrawals"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def withdraw_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each withdrawal once, with the period in which it was valid.

    Versions count from 1 in order of ``updated_at`` (NULL first); each one is
    valid until the next, and the last is current. Repeated exports of a
    version collapse before the shuffle.
    """
    records = load_table(spark, tables, WITHDRAW_RECORDS)
    versions = last_by_order(records, ["withdraw_id", "updated_at"], ["status", "amount"])
    in_order = Window.partitionBy("withdraw_id").orderBy("updated_at")
    following = F.lead(F.struct("updated_at")).over(in_order)
    return versions.select(
        "withdraw_id",
        F.row_number().over(in_order).cast("int").alias("version"),
        normalize_status().alias("status"),
        "amount",
        F.col("updated_at").alias("valid_from"),
        following["updated_at"].alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def with_last_before(left: DataFrame, right: DataFrame, key: str, at: str, carry: list[str]) -> DataFrame:
    """Each row of ``left`` with ``carry`` of the last ``right`` row of its ``key`` up to ``at``.

    Both sides have the columns ``key`` and ``at``; at equal times the right
    row with the greatest ``carry`` wins. Rows of both are compared within one
    key and day. What earlier days leave behind is one row per key and day,
    so a busy key is spread over its days and no pairs are formed.
    """
    day = F.col(at).cast("date").alias("_day")
    found = F.struct(F.col(at).alias("_at"), *carry)
    events = left.select(key, day, at, F.struct(*left.columns).alias("_left"), F.lit(None).alias("_right")).unionByName(
        right.where(F.col(key).isNotNull()).select(key, day, at, F.lit(None).alias("_left"), found.alias("_right"))
    )
    same_day = F.max("_right").over(Window.partitionBy(key, "_day").orderBy(at))
    matched = events.withColumn("_same_day", same_day).where(F.col("_left").isNotNull())
    days = events.groupBy(key, "_day").agg(F.max("_right").alias("_last"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), F.max("_last").over(before).alias("_earlier"))
    best = F.coalesce("_same_day", "_earlier")
    joined = matched.join(earlier, F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on")), "left")
    return joined.select("_left.*", *[best[c].alias(c) for c in carry])


def withdraw_last_activation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each withdrawal's current row with the last activation its account made before requesting it.

    Activations without a user belong to no withdrawal; a withdrawal without
    an activation keeps NULLs.
    """
    current = last_by_order(
        load_table(spark, tables, WITHDRAW_RECORDS), "withdraw_id", ["updated_at"], ["account_id", "amount", "requested_at"]
    ).drop("updated_at")
    activations = load_table(spark, tables, "activations").select(
        F.col("user_id").alias("account_id"), F.col("activated_at").alias("requested_at"), "activation_id", "device_id", "channel"
    )
    return with_last_before(current, activations, "account_id", "requested_at", ["activation_id", "device_id", "channel"])


def withdraw_view_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """SQL over the view ``withdraw_record``: rows and withdrawals per stored status."""
    records = load_table(spark, tables, WITHDRAW_RECORDS)
    return query_view(records, VIEW_NAME, STATUS_COUNTS_SQL)


def parquet_glob_view_preview_job(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """Query the Parquet files by glob, register the view, preview ``n`` rows."""
    glob = table_path(tables, "withdraw_record*")
    by_path = query_files(spark, glob)
    rows = query_view(by_path, VIEW_NAME, f"SELECT * FROM {VIEW_NAME}")
    return preview(rows, n)


def linked_accounts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts grouped by shared devices, and what each group was paid.

    Accounts are linked when activations name the same device; a group is
    all that links connect, directly or not. ``group_id`` is its smallest account.
    ``group_paid`` adds up the current successful withdrawals of all its
    accounts. Each device links its accounts to the smallest of them, so a
    device shared by very many costs one link for each.
    """
    activations = load_table(spark, tables, "activations")
    used = activations.select(F.col("user_id").alias("account_id"), "device_id").dropna()
    lowest = used.groupBy("device_id").agg(F.min("account_id").alias("b"))
    links = used.join(lowest, "device_id").select(F.col("account_id").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("account_id"), F.col("component").alias("group_id"))
    records = load_table(spark, tables, WITHDRAW_RECORDS)
    current = latest_state(records).where(F.col("status") == "SUCCESS")
    paid = current.groupBy("account_id").agg(F.sum("amount").alias("paid"))
    accounts = (
        activations.select("user_id").union(records.select("account_id")).toDF("account_id")
        .dropna().distinct().join(groups, "account_id", "left").join(paid, "account_id", "left")
        .select("account_id", F.coalesce("group_id", "account_id").alias("group_id"), "paid")
    )
    totals = accounts.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_accounts"), F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("group_paid")
    )
    return accounts.select("account_id", "group_id").join(totals, "group_id").select("account_id", "group_id", "group_accounts", "group_paid")


# --- reference SQL (DuckDB dialect, tables registered as views) --------------------

LATEST_STATE_SQL = """
SELECT withdraw_id, account_id, amount, currency, channel, upper(trim(status)) AS status,
       requested_at, updated_at, remark
FROM (SELECT DISTINCT * FROM withdraw_records)
QUALIFY row_number() OVER (
  PARTITION BY withdraw_id
  ORDER BY updated_at DESC NULLS LAST, account_id, amount, currency, channel, status, requested_at, remark) = 1
"""

TOTALS_BY_ACCOUNT_SQL = f"""
SELECT account_id, count(*) AS withdrawals, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ({LATEST_STATE_SQL}) WHERE status = 'SUCCESS' GROUP BY account_id
"""

STATUS_COUNTS_ORACLE_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT withdraw_id) AS withdrawals
FROM withdraw_records GROUP BY status
"""

WITHDRAW_HISTORY_SQL = """
SELECT withdraw_id, CAST(row_number() OVER w AS INTEGER) AS version, upper(trim(status)) AS status, amount,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT withdraw_id, updated_at, status, amount FROM withdraw_records)
WINDOW w AS (PARTITION BY withdraw_id ORDER BY updated_at NULLS FIRST)
"""

LAST_ACTIVATION_SQL = f"""
SELECT w.withdraw_id, w.account_id, w.amount, w.requested_at, a.activation_id, a.device_id, a.channel
FROM ({LATEST_STATE_SQL}) w
LEFT JOIN activations a ON a.user_id = w.account_id AND a.activated_at <= w.requested_at
QUALIFY row_number() OVER (
  PARTITION BY w.withdraw_id ORDER BY a.activated_at DESC NULLS LAST, a.activation_id DESC) = 1
"""
