"""Written files (order, sharding, refusals) and readers, checked on disk."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from linefold.operators import layout
from linefold.plans import pairs, text
from linefold.sinks.text import read_key_values, write_key_values, write_sharded, write_sorted_key_values
from linefold.sources.parquet import query_files, query_view
from linefold.sources.text import read_lines, read_text_files
from linefold.workspace import guard_destination


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="linefold-test-"), "out")


def part_lines(folder: str) -> list[list[str]]:
    """Lines of each part file, files in name order, split at LF only."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as fh:
            content = fh.read()
        out.append(content.split("\n")[:-1] if content else [])
    return [lines for lines in out if lines]


def test_sorted_key_values_across_files(spark):
    rows = [(w, i) for i, w in enumerate(["b", "a", "é", "A", "", "a\tb", "zz", "Z", "日", "b"] * 30)]
    df = spark.createDataFrame(rows, "word string, cnt bigint").repartition(4)
    dest = fresh()
    write_sorted_key_values(df, "word", "cnt", dest, order=["word"])
    files = part_lines(dest)
    flat = [line.rsplit("\t", 1)[0] for f in files for line in f]
    assert flat == sorted(flat, key=lambda s: s.encode("utf-8"))
    back = read_key_values(spark, dest, "string", "bigint", key="word", value="cnt")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(Exception):
        write_sorted_key_values(df, "word", "cnt", dest, order=["word"])
    write_sorted_key_values(df.limit(3), "word", "cnt", dest, order=["word"], mode="overwrite")
    assert sum(len(f) for f in part_lines(dest)) == 3


def test_sharded_files_hold_each_key_once_and_sorted(spark):
    rows = [(k % 37 - 18, v) for k, v in zip(range(500), range(500, 0, -1))]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    dest = fresh()
    write_sharded(df, "k", "v", 3, dest, order=["k", "v"])
    files = part_lines(dest)
    assert 1 <= len(files) <= 3
    seen = {}
    for i, lines in enumerate(files):
        pairs_ = [tuple(int(x) for x in line.split("\t")) for line in lines]
        assert pairs_ == sorted(pairs_)
        for k, _ in pairs_:
            assert seen.setdefault(k, i) == i
    assert sum(len(f) for f in files) == 500


def test_null_keys_and_empty_keys(spark):
    dest = fresh()
    ok = spark.createDataFrame([("", 1), ('a"b', 2)], "k string, v bigint")
    write_key_values(ok, "k", "v", dest)
    assert sorted(line for f in part_lines(dest) for line in f) == ["\t1", 'a"b\t2']
    bad = spark.createDataFrame([(None, 1)], "k string, v bigint")
    with pytest.raises(Exception, match="NULL"):
        write_key_values(bad, "k", "v", fresh())


def test_destination_overlapping_input_is_refused(spark):
    src = fresh()
    spark.range(10).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError, match="overlaps"):
        write_key_values(df, "id", "id", src, mode="overwrite")
    with pytest.raises(ValueError, match="overlaps"):
        guard_destination(spark, os.path.dirname(src), [src])
    assert spark.read.parquet(src).count() == 10
    with pytest.raises(ValueError, match="overlaps"):
        layout.compact_files(spark, src, src)
    with pytest.raises(ValueError, match="overlaps"):
        layout.resplit_text(spark, src, os.path.join(src, "inner"))


def test_text_files_line_endings_and_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="linefold-text-")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfa\r\nb\rc\n\nd\n")
    with open(os.path.join(folder, "sub", "b.txt"), "wb") as fh:
        fh.write("x﻿ y\n".encode("utf-8"))
    rows = read_text_files(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file), []).append(r.line)
    assert by_file == {"a.txt": ["a", "b", "c", "", "d"], "b.txt": ["x﻿ y"]}
    assert read_lines(spark, os.path.join(folder, "a.txt")).count() == 5


def test_query_files_and_views(spark):
    src = fresh()
    spark.range(30).write.parquet(src)
    df = query_files(spark, src + "/*.parquet")
    assert df.count() == 30
    assert query_view(df, "numbers_view", "SELECT count(*) AS n FROM numbers_view").first().n == 30


def test_resplit_follows_hint_cap_and_floor(spark):
    src = fresh()
    lines = [("line %06d " % i) * 5 for i in range(40_000)]
    spark.createDataFrame([(s,) for s in lines], "line string").coalesce(1).write.text(src)
    before = {k: spark.conf.get(k, None) for k in layout.split_settings(3, 0, 0)}
    counts = {}
    for name, (hint, cap, floor) in {"default": (0, 0, 0), "hint8": (8, 0, 0), "cap": (0, 500_000, 0), "floor": (8, 0, 64 << 20)}.items():
        dst = fresh()
        layout.resplit_text(spark, src, dst, hint=hint, cap=cap, floor=floor)
        counts[name] = len(part_lines(dst))
        assert sorted(r.line for r in read_lines(spark, dst).collect()) == sorted(lines)
    assert {k: spark.conf.get(k, None) for k in before} == before
    assert counts["hint8"] > counts["default"]
    assert counts["cap"] > counts["default"]
    assert counts["floor"] == 1


def test_compaction_keeps_rows_and_aims_at_target(spark):
    src = fresh()
    spark.range(0, 20_000, 1, 40).selectExpr("id", "repeat('x', 50) AS s").write.parquet(src)
    dst = fresh()
    n = layout.compact_files(spark, src, dst, "parquet", target_bytes=10 << 20)
    assert n == 1
    assert len(glob.glob(os.path.join(dst, "part-*.parquet"))) == 1
    assert spark.read.parquet(dst).count() == 20_000


def test_file_inventory_lists_hidden_and_empty_files(spark):
    folder = tempfile.mkdtemp(prefix="linefold-inv-")
    spark.createDataFrame([("a",), ("b",)], "line string").coalesce(1).write.text(os.path.join(folder, "data"))
    open(os.path.join(folder, "empty.txt"), "w").close()
    open(os.path.join(folder, ".hidden"), "w").write("xyz")
    inv = layout.file_inventory(spark, folder).collect()
    names = {os.path.basename(r.path) for r in inv}
    assert {"empty.txt", ".hidden", "_SUCCESS"} <= names
    assert any(n.endswith(".crc") for n in names)
    on_disk = sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs)
    assert sum(r.length for r in inv) == on_disk


def test_pair_jobs_fail_before_writing_and_quarantine(spark, sf0001):
    with pytest.raises(Exception, match="invalid key/value line"):
        pairs.pair_sort_by_key_job(spark, sf0001)
    dest, quarantine = fresh(), fresh()
    back = pairs.pair_sort_by_key_job(spark, sf0001, on_error="quarantine", dest=dest, quarantine=quarantine)
    ks = [int(line.split("\t")[0]) for f in part_lines(dest) for line in f]
    assert ks == sorted(ks)
    valid = pairs.valid_pairs(spark, sf0001).count()
    assert back.count() == valid == len(ks)
    assert spark.read.parquet(quarantine).count() + valid == spark.read.parquet(f"{sf0001}/pair_lines.parquet").count()


def test_space_sharded_job_refuses_existing_destination(spark, sf0001):
    dest = fresh()
    out = text.wordcount_space_sharded_job(spark, sf0001, dest=dest)
    assert 1 <= len(part_lines(dest)) <= 2
    assert out.count() > 0
    with pytest.raises(Exception):
        text.wordcount_space_sharded_job(spark, sf0001, dest=dest)


def test_line_breaks_in_keys_are_refused(spark):
    bad = spark.createDataFrame([("a\nb", 1)], "k string, v bigint")
    with pytest.raises(Exception, match="line break"):
        write_key_values(bad, "k", "v", fresh())
    ok = spark.createDataFrame([("a\rb", 1), ("c\td", 2)], "k string, v bigint")
    dest = fresh()
    write_key_values(ok, "k", "v", dest)
    assert sorted(map(tuple, read_key_values(spark, dest, "string", "bigint").collect())) == [("a\rb", 1), ("c\td", 2)]
