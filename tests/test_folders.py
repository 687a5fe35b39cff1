"""Folder columns, listings and ownership of caches."""

from __future__ import annotations

import os

import pytest

from linefold.operators import layout, reuse
from tests.conftest import rows_of

#: Values that folder names escape, or that look like numbers or dates.
VALUES = ["10:30", "a+b", "50%", "two words", " outer ", "x=y", "a/b", "007", "7", "1e3", "2026-10-01", "%3A", "é漢", "a*b{c}[d]", "null", None]


def test_compaction_changes_no_folder_value(spark, tmp_path):
    src, dst = str(tmp_path / "src data"), str(tmp_path / "dst")
    rows = [(k, v, w) for k, v in enumerate(VALUES) for w in ("A", "a b")] * 2
    df = spark.createDataFrame(rows, "id int, label string, kind string")
    df.repartition(7).write.partitionBy("label", "kind").parquet(src)
    layout.compact_files(spark, src, dst)
    as_text = "spark.sql.sources.partitionColumnTypeInference.enabled"
    spark.conf.set(as_text, "false")
    try:
        assert rows_of(spark.read.parquet(dst)) == rows_of(df)
        again = str(tmp_path / "again")
        layout.compact_files(spark, dst, again)
        assert rows_of(spark.read.parquet(again)) == rows_of(df)
    finally:
        spark.conf.unset(as_text)
    folders = {d for d, _, files in os.walk(dst) if any(f.endswith(".parquet") for f in files)}
    assert len(folders) == 2 * len(VALUES)
    assert all(sum(f.endswith(".parquet") for f in os.listdir(d)) == 1 for d in folders)


def test_compaction_of_folders_at_several_depths(spark, tmp_path):
    src = tmp_path / "src"
    spark.range(0, 2).write.parquet(f"{src}/day=1")
    spark.range(2, 4).write.parquet(f"{src}/day=1/part=a%3Ab")
    spark.range(4, 6).selectExpr("id", "'later column' AS note").write.parquet(f"{src}/day=2/run-1/deep")
    spark.range(6, 7).write.mode("append").parquet(str(src))
    expected = {(0, "1", None): 1, (1, "1", None): 1, (2, "1", "a:b"): 1, (3, "1", "a:b"): 1, (4, "2", None): 1, (5, "2", None): 1, (6, None, None): 1}
    layout.compact_files(spark, str(src), f"{tmp_path}/all")
    got = spark.read.parquet(f"{tmp_path}/all")
    assert rows_of(got.selectExpr("id", "cast(day AS string)", "part")) == expected
    assert got.where("note = 'later column'").count() == 2
    layout.compact_files(spark, str(src), f"{tmp_path}/days", by=["day"])
    assert spark.read.parquet(f"{tmp_path}/days").columns == ["id", "note", "day"]
    spark.range(3).write.parquet(f"{tmp_path}/odd/day=1/plain/part=2")
    with pytest.raises(ValueError, match="plain folders"):
        layout.compact_files(spark, f"{tmp_path}/odd", f"{tmp_path}/never")


def test_listing_finds_every_file(spark, tmp_path):
    names = ["a.txt", "_marker", ".hidden", "é + %41.txt", "d=1/b", "d=1/_temporary/0/c", ".trash/e", "x/y/z/w/f"]
    for k, name in enumerate(names):
        path = tmp_path / "data" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * k)
    (tmp_path / "data/empty folder").mkdir()
    got = layout.file_inventory(spark, f"file://{tmp_path}/data/").collect()
    assert {r.path: r.length for r in got} == {f"{tmp_path}/data/{name}": k for k, name in enumerate(names)}
    assert layout.file_inventory(spark, f"{tmp_path}/data/empty folder").count() == 0


def test_a_cache_stays_with_its_owner(spark):
    df = spark.range(5).selectExpr("id * 2 AS id").cache()
    assert df.count() == 5
    with reuse.persisted(df, "disk_only") as held:
        assert held.count() == 5
    reuse.checkpoint_table(df)
    assert df.storageLevel.useMemory and df.storageLevel.useDisk
    df.unpersist()


def test_checkpoints_elsewhere_leave_the_session_alone(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    saved = reuse.checkpoint_table(spark.range(6).groupBy().count(), str(tmp_path))
    assert saved.first()[0] == 6 and os.listdir(tmp_path)
    assert spark.sparkContext.getCheckpointDir() == before
