"""Registered queries that have no reference SQL entry of their own."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linefold.plans import layout, pairs, withdrawals
from tests.conftest import assert_same_rows, duck_for, rows_of, scale_dir


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="linefold-q-"), "out")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (pairs.pair_sort_by_key_job, pairs.VALID_KV_SQL),
        (pairs.pair_distinct_sorted_job, pairs.DISTINCT_KV_SQL),
        (pairs.pair_composite_min_job, pairs.DISTINCT_KV_SQL),
    ],
    ids=["sort_by_key", "distinct_sorted", "composite_min"],
)
def test_pair_jobs_with_quarantine(spark, scale, job, sql):
    folder = scale_dir(scale)
    dest = fresh()
    out = job(spark, folder, on_error="quarantine", dest=dest, quarantine=fresh())
    assert_same_rows(out, duck_for(folder), sql)
    lines = [line for name in sorted(os.listdir(dest)) if name.startswith("part-")
             for line in open(os.path.join(dest, name)).read().splitlines()]
    keys = [tuple(int(x) for x in line.split("\t")) for line in lines]
    order = [k[0] for k in keys] if job is pairs.pair_sort_by_key_job else keys
    assert order == sorted(order)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_per_key_job_with_quarantine(spark, scale):
    folder = scale_dir(scale)
    out = pairs.pair_first_per_key_job(spark, folder, on_error="quarantine", dest=fresh(), quarantine=fresh())
    assert_same_rows(out, duck_for(folder), pairs.FIRST_PER_KEY_SQL)


def test_strict_parse_on_valid_lines(spark):
    valid_only = fresh()
    lenient = pairs.parse_pairs_lenient(spark, scale_dir("sf0.01"))
    raw = spark.read.parquet(f"{scale_dir('sf0.01')}/pair_lines.parquet")
    raw.join(lenient.where("valid").select("line_id"), "line_id").write.parquet(f"{valid_only}/valid_pair_lines.parquet")
    strict = pairs.parse_pairs_strict(spark, valid_only)
    assert rows_of(strict) == rows_of(lenient.where("valid").select("line_id", "k", "v"))
    with_invalid = fresh()
    raw.write.parquet(f"{with_invalid}/valid_pair_lines.parquet")
    with pytest.raises(Exception, match="invalid key/value line"):
        pairs.parse_pairs_strict(spark, with_invalid).collect()


def test_partition_profile_laws(spark):
    folder = scale_dir("sf0.01")
    lines = spark.read.parquet(f"{folder}/text_lines.parquet")
    total_rows = lines.count()
    total_bytes = lines.agg(F.sum(F.octet_length("line"))).first()[0]
    for by, n in [(None, None), ("file_path", 16), ("line_id", 5)]:
        prof = layout.partition_profile(spark, folder, by=by, n=n).collect()
        assert sum(r.rows for r in prof) == total_rows
        assert sum(r.bytes for r in prof) == total_bytes
    hot = lines.groupBy("file_path").count().orderBy(F.desc("count")).first()["count"]
    prof = layout.partition_profile(spark, folder, by="file_path", n=16).collect()
    assert max(r.rows for r in prof) >= hot


def test_glob_view_preview(spark):
    folder = scale_dir("sf0.01")
    out = withdrawals.parquet_glob_view_preview_job(spark, folder)
    rows = out.collect()
    assert len(rows) == 20
    table = rows_of(spark.read.parquet(f"{folder}/withdraw_records.parquet"))
    assert all(table[k] > 0 for k in rows_of(out))
    assert spark.table("withdraw_record").count() == sum(table.values())


def test_whitespace_word_count_files_sorted_by_code_point(spark):
    from linefold.plans import text

    dest = fresh()
    out = text.wordcount_whitespace_job(spark, scale_dir("odd"), dest=dest)
    words = []
    for name in sorted(n for n in os.listdir(dest) if n.startswith("part-")):
        with open(os.path.join(dest, name), encoding="utf-8", newline="") as fh:
            words += [line.rsplit("\t", 1)[0] for line in fh.read().split("\n")[:-1]]
    assert words == sorted(words, key=lambda w: [ord(c) for c in w])
    assert len(words) == out.count() == len(set(words))
    again = text.wordcount_whitespace_job(spark, scale_dir("sf0.001"), dest=dest)
    assert again.count() == text.word_count(spark, scale_dir("sf0.001")).count()
