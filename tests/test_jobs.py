"""Merge jobs: repeated input leaves targets unchanged."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from linefold.operators.text import word_count
from linefold.plans import layout, withdrawals
from linefold.sinks import snapshots
from linefold.workspace import load_table
from tests.conftest import rows_of, scale_dir


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="linefold-job-"), "target")


def test_upsert_twice_leaves_target_unchanged(spark):
    records = load_table(spark, scale_dir("odd"), "withdraw_records")
    target = fresh()
    first = rows_of(withdrawals.upsert_latest(spark, records, target))
    second = rows_of(withdrawals.upsert_latest(spark, records, target))
    assert first == second
    assert snapshots.latest_version(spark, target) == 2


def test_upsert_in_parts_equals_upsert_at_once(spark):
    records = load_table(spark, scale_dir("odd"), "withdraw_records")
    target = fresh()
    withdrawals.upsert_latest(spark, records.where(F.col("updated_at").isNull()), target)
    withdrawals.upsert_latest(spark, records.where(F.col("updated_at").isNotNull()), target)
    merged = rows_of(snapshots.read_latest(spark, target))
    assert merged == rows_of(withdrawals.latest_state(records))


def line_halves(spark):
    lines = load_table(spark, scale_dir("sf0.001"), "text_lines").select("line_id", "line", "arrived_at")
    middle = F.lit("2026-11-15").cast("timestamp_ntz")
    return lines, lines.where(F.col("arrived_at") < middle), lines.where(F.col("arrived_at") >= middle)


def test_word_count_merge_ignores_a_repeated_batch(spark):
    lines, early, late = line_halves(spark)
    target = fresh()
    assert layout.merge_arrivals(spark, early, target)
    assert layout.merge_arrivals(spark, late, target)
    before = rows_of(layout.merged_word_counts(spark, target))
    assert not layout.merge_arrivals(spark, late, target)
    assert not layout.merge_arrivals(spark, early, target)
    assert rows_of(layout.merged_word_counts(spark, target)) == before == rows_of(word_count(lines, "line"))
    # Two merges were added up in one pass, and reading again writes nothing.
    assert snapshots.latest_version(spark, f"{target}/totals") == 1


def test_word_counts_read_between_merges(spark):
    lines, early, late = line_halves(spark)
    target = fresh()
    assert layout.merged_word_counts(spark, target).count() == 0
    for part, so_far in ((early, early), (late, lines)):
        layout.merge_arrivals(spark, part, target)
        assert rows_of(layout.merged_word_counts(spark, target)) == rows_of(word_count(so_far, "line"))


def test_half_written_merges_and_totals_are_skipped(spark):
    lines, early, late = line_halves(spark)
    target = fresh()
    assert layout.merge_arrivals(spark, early, target)
    good = rows_of(layout.merged_word_counts(spark, target))
    # A merge and totals that stopped after their first part.
    spark.read.parquet(snapshots.snapshot_path(f"{target}/merges", 1, "arrivals")).selectExpr(
        "arrived_at + interval 9 years as arrived_at", "line_id"
    ).write.parquet(snapshots.snapshot_path(f"{target}/merges", 2, "arrivals"))
    spark.createDataFrame([(2,)], "merge int").write.parquet(snapshots.snapshot_path(f"{target}/totals", 2, "covers"))
    assert rows_of(layout.merged_word_counts(spark, target)) == good
    assert layout.merge_arrivals(spark, late, target)
    assert snapshots.latest_version(spark, f"{target}/merges") == 3
    assert rows_of(layout.merged_word_counts(spark, target)) == rows_of(word_count(lines, "line"))


def test_merges_do_not_rely_on_success_files(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        records = load_table(spark, scale_dir("odd"), "withdraw_records")
        target = fresh()
        first = rows_of(withdrawals.upsert_latest(spark, records, target))
        assert rows_of(snapshots.read_latest(spark, target)) == first
        assert not os.path.exists(os.path.join(snapshots.snapshot_path(target, 1), "_SUCCESS"))
    finally:
        conf.set(key, "true")
