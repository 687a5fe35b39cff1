"""Copies, merges and sorted outputs keep every row, in order."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from linefold.operators import layout as layout_ops
from linefold.plans import layout, pairs, persons
from linefold.plans.text import word_count
from linefold.workspace import guard_destination, input_roots
from tests.conftest import rows_of


def test_later_lines_of_a_month_are_merged(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    half = tmp_path / "half"
    lines.where("arrived_at < timestamp_ntz'2026-11-15 00:00:00'").write.parquet(f"{half}/text_lines.parquet")
    target = str(tmp_path / "counts")
    first = layout.incremental_word_count_merge(spark, str(half), target=target)
    assert rows_of(first) == rows_of(word_count(spark, str(half)))
    for _ in range(2):
        assert rows_of(layout.incremental_word_count_merge(spark, sf0001, target=target)) == rows_of(word_count(spark, sf0001))


def test_copies_keep_rows_of_subfolders(spark, tmp_path):
    for place in ("", "/deeper", "/dt=2026-10-01/run-1"):
        spark.createDataFrame([(f"line {place}",)], "value string").write.mode("append").text(f"{tmp_path}/text{place}")
    layout_ops.resplit_text(spark, f"{tmp_path}/text", f"{tmp_path}/copy")
    assert {r.value for r in spark.read.text(f"{tmp_path}/copy").collect()} == {"line ", "line /deeper", "line /dt=2026-10-01/run-1"}

    for day in (1, 2):
        for run in range(3):
            spark.range(run, run + 2).write.parquet(f"{tmp_path}/days/dt=2026-10-0{day}/run-{run}")
    layout_ops.compact_files(spark, f"{tmp_path}/days", f"{tmp_path}/compact")
    got = spark.read.parquet(f"{tmp_path}/compact")
    assert rows_of(got.select("id", F.day("dt"))) == {(i, d): n for d in (1, 2) for i, n in ((0, 1), (1, 2), (2, 2), (3, 1))}


def test_compaction_shuffles_nothing(spark, tmp_path):
    spark.range(1000).repartition(20).write.parquet(f"{tmp_path}/small")
    layout_ops.compact_files(spark, f"{tmp_path}/small", f"{tmp_path}/one")
    assert len(list((tmp_path / "one").glob("part-*"))) == 1
    assert rows_of(spark.read.parquet(f"{tmp_path}/one")) == rows_of(spark.range(1000))


def test_destination_check_knows_cached_and_spaced_inputs(spark, tmp_path):
    source = f"{tmp_path}/my table"
    spark.range(3).write.parquet(source)
    df = spark.read.parquet(source).where("id > 0").cache()
    df.count()
    for dest in (source, str(tmp_path), f"{source}/inside"):
        with pytest.raises(ValueError):
            guard_destination(spark, dest, input_roots(df))
    guard_destination(spark, f"{tmp_path}/my table 2", input_roots(df))
    df.unpersist()


@pytest.mark.parametrize("job", [pairs.pair_sort_by_key_quarantined, pairs.pair_distinct_sorted_quarantined, pairs.pair_composite_min_quarantined])
def test_sorting_jobs_return_rows_in_order(spark, sf001, job):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(r.k, r.v) for r in job(spark, sf001).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows == sorted(rows)


def test_text_after_a_json_object_is_quarantined(spark):
    # Records made up for this test.
    person = json.dumps({"name": "Ada", "age": 36})
    bad = [person + rest for rest in (" x", '{"name":"B"}', ",", "]", "}", ",1", ']["', '},{"a":1')] + ["[1]", "null", ""]
    good = [person, f"  {person}\t", "{}"]
    records = spark.createDataFrame(list(enumerate(good + bad)), "record_id bigint, json string")
    split = persons.parse_people(records)
    assert {r.record_id for r in split.people.collect()} == set(range(len(good)))
    assert split.quarantined.count() == len(bad)
