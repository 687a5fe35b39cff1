"""Streaming jobs over a small landing folder, stopped and restarted."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from linefold.operators.text import word_count
from linefold.streaming import jobs
from linefold.streaming.sources import file_stream
from tests.conftest import rows_of

SCHEMA = "line_id bigint, file_path string, line_no int, line string, written_at timestamp_ntz, arrived_at timestamp_ntz"
T0 = datetime(2026, 10, 1)


def land(spark, landing: str, rows: list[tuple], index: int) -> None:
    """Write one arrival file into the landing folder (oldest first)."""
    part = os.path.join(tempfile.mkdtemp(prefix="linefold-part-"), "p")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(part)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    dst = os.path.join(landing, f"arrival-{index:04d}.parquet")
    os.replace(os.path.join(part, name), dst)
    os.utime(dst, (1_800_000_000 + index * 10, 1_800_000_000 + index * 10))


def row(i, path, no, line, written_min, arrived_min):
    return (i, path, no, line, T0 + timedelta(minutes=written_min), T0 + timedelta(minutes=arrived_min))


# Arrival batches made up for the test.
BATCHES = [
    [row(1, "f1", 1, "a b", 0, 1), row(2, "f1", 2, "b  c\t", 0, 2), row(3, "f2", 1, "", 0, 3)],
    # a re-delivery of f1:1 inside the batch and an early duplicate with a later line_id
    [row(4, "f2", 2, "x a", 5, 10), row(6, "f2", 2, "x a", 5, 10), row(5, "f1", 1, "a b", 0, 11)],
    [row(7, "f1", 3, "c", 30, 31), row(8, "f2", 1, "", 0, 600), row(9, "f3", 1, "3 4", 30, 32)],
]


def run_all(spark, start):
    landing = tempfile.mkdtemp(prefix="linefold-landing-")
    for i, batch in enumerate(BATCHES[:2]):
        land(spark, landing, batch, i)
    start(file_stream(spark, landing, SCHEMA, max_files_per_trigger=1))
    land(spark, landing, BATCHES[2], 2)
    start(file_stream(spark, landing, SCHEMA, max_files_per_trigger=1))


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_word_count_survives_restart(spark, compact_every):
    target, ckpt = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    run_all(spark, lambda s: jobs.run_word_count(s.select("line"), target, ckpt, compact_every=compact_every))
    assert rows_of(jobs.read_word_count(spark, target)) == rows_of(word_count(all_rows(spark), "line"))
    bases = [n for n in os.listdir(target) if n.startswith("base=")]
    assert len(bases) == (0 if not compact_every else len(BATCHES) // compact_every)


def test_ingest_exactly_once(spark):
    target, ckpt = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    run_all(spark, lambda s: jobs.run_ingest(s, target, ckpt))
    assert rows_of(jobs.read_ingested(spark, target)) == rows_of(all_rows(spark))


def test_first_deliveries(spark):
    target, ckpt = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    run_all(spark, lambda s: jobs.run_first_deliveries(s, target, ckpt))
    got = {(r.file_path, r.line_no): r.line_id for r in jobs.read_first_deliveries(spark, target, SCHEMA).collect()}
    assert got == {("f1", 1): 1, ("f1", 2): 2, ("f2", 1): 3, ("f2", 2): 4, ("f1", 3): 7, ("f3", 1): 9}


def test_pair_sums_with_quarantine(spark):
    target, ckpt, bad = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c", tempfile.mkdtemp() + "/q"
    run_all(spark, lambda s: jobs.run_pair_sums(s.select("line_id", "line"), target, bad, ckpt, compact_every=2))
    assert rows_of(jobs.read_pair_sums(spark, target)) == rows_of(
        spark.createDataFrame([(3, Decimal(4), 1)], "k bigint, total decimal(38,0), rows bigint")
    )
    assert spark.read.parquet(bad).count() == 8


def test_windowed_counts_drop_lines_behind_the_watermark(spark):
    target, ckpt = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    landing = tempfile.mkdtemp(prefix="linefold-landing-")
    land(spark, landing, [row(1, "f", 1, "a", 0, 0), row(2, "f", 2, "a b", 10, 10)], 0)
    land(spark, landing, [row(3, "f", 3, "late", 15, 20), row(4, "f", 4, "a", 60 * 24, 60 * 24)], 1)
    land(spark, landing, [row(5, "f", 5, "a", 60 * 24 + 30, 60 * 25)], 2)
    # Spark drops rows behind the watermark of the previous micro-batch.
    land(spark, landing, [row(6, "f", 6, "too late", 30, 60 * 26)], 3)
    jobs.run_windowed_word_count(
        file_stream(spark, landing, SCHEMA, max_files_per_trigger=1).select("line", "written_at"), target, ckpt
    )
    got = {(r.window_start.hour if r.window_start.day == 1 else 24, r.word): r.cnt
           for r in jobs.read_windowed_word_count(spark, target).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (0, "late"): 1, (24, "a"): 2}


def test_continuous_trigger(spark):
    landing = tempfile.mkdtemp(prefix="linefold-landing-")
    for i, batch in enumerate(BATCHES):
        land(spark, landing, batch, i)
    target, ckpt = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/c"
    bad, ckpt2 = tempfile.mkdtemp() + "/q", tempfile.mkdtemp() + "/c2"
    stream = file_stream(spark, landing, SCHEMA, max_files_per_trigger=1)
    wc = jobs.run_word_count(stream.select("line"), target, ckpt, processing_time="200 milliseconds", wait=False)
    sums = jobs.run_pair_sums(stream.select("line_id", "line"), tempfile.mkdtemp() + "/s", bad, ckpt2,
                              processing_time="200 milliseconds", wait=False)
    try:
        for q in (wc, *sums):
            q.processAllAvailable()
    finally:
        for q in (wc, *sums):
            q.stop()
    assert rows_of(jobs.read_word_count(spark, target)) == rows_of(word_count(all_rows(spark), "line"))
    assert spark.read.parquet(bad).count() == 8
