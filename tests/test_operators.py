"""Operators on small hand-built tables, including duplicates and wide keys."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linefold.operators import aggregate, layout, ordering, reuse, text
from linefold.operators.pairs import parse_pairs, split_pairs

# The six pairs of the classic grouping example, in their original order.
GROUP_NUMBER = [(3, 1), (3, 3), (3, 2), (2, 2), (2, 1), (1, 1)]


@pytest.fixture
def pairs_df(spark):
    return spark.createDataFrame(GROUP_NUMBER, "k bigint, v bigint")


def test_word_count_whitespace_and_space(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("A a,",)], "line string")
    ws = {r.word: r.cnt for r in text.word_count(df, "line", "whitespace").collect()}
    assert ws == {"a": 1, "b": 1, "A": 1, "a,": 1}
    sp = {r.word: r.cnt for r in text.word_count(df, "line", "space").collect()}
    assert sp == {"a": 1, "b": 1, "A": 1, "a,": 1, "": 3}


def test_bigrams_never_span_lines(spark):
    df = spark.createDataFrame([("a b c",), ("c d",), ("x",), ("",)], "line string")
    got = {(r.first, r.second): r.cnt for r in text.bigram_count(df, "line").collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1}


def test_sum_min_group_and_stats(pairs_df, spark):
    assert sorted(map(tuple, aggregate.sum_by_key(pairs_df).collect())) == [
        (1, Decimal(1), 1), (2, Decimal(3), 2), (3, Decimal(6), 3)
    ]
    assert sorted(map(tuple, aggregate.min_by_key(pairs_df).collect())) == [(1, 1), (2, 1), (3, 1)]
    assert sorted(map(tuple, aggregate.group_values(pairs_df).collect())) == [(1, [1]), (2, [1, 2]), (3, [1, 2, 3])]
    assert tuple(aggregate.aggregation_stats(pairs_df).first()) == (6, 3)


def test_sum_does_not_wrap(spark):
    df = spark.createDataFrame([(1, 9223372036854775807), (1, 9223372036854775807), (1, 1)], "k bigint, v bigint")
    row = aggregate.sum_by_key(df).first()
    assert row.total == Decimal(2 * 9223372036854775807 + 1)
    stats = aggregate.key_stats(df).first()
    assert (stats.rows, stats.distinct_v, stats.total) == (3, 2, Decimal(2 * 9223372036854775807 + 1))


def test_group_values_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 2), (2, -1)], "k bigint, v bigint")
    assert sorted(map(tuple, aggregate.group_values(df).collect())) == [(1, [2, 5, 5]), (2, [-1])]


def test_buckets_keep_sign(spark):
    df = spark.createDataFrame([(-1,), (2,), (-4,), (3,), (None,)], "v bigint")
    got = {r.bucket: r.cnt for r in aggregate.count_by_bucket(df, "v", 3).collect()}
    assert got == {-1: 2, 2: 1, 0: 1, None: 1}
    ten = spark.range(1, 11).withColumnRenamed("id", "v")
    assert {r.bucket: r.cnt for r in aggregate.count_by_bucket(ten, "v", 3).collect()} == {0: 3, 1: 4, 2: 3}


def test_flag_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 3), (1, 4), (2, 5)], "k bigint, v bigint")
    got = [tuple(r) for r in aggregate.flag_above(df, "v", 4, name="flag").orderBy("v").collect()]
    assert got == [(1, False), (1, False), (2, True)]


def test_first_by_order_breaks_ties(spark):
    df = spark.createDataFrame(
        [("d", 2, 10, None), ("d", 1, 12, 7), ("d", 1, 11, 8), ("e", 5, 1, None)], "g string, t int, id int, u int"
    )
    got = {r.g: (r.t, r.id, r.u) for r in aggregate.first_by_order(df, "g", ["t", "id"], carry=["u"]).collect()}
    assert got == {"d": (1, 11, 8), "e": (5, 1, None)}


def test_sorts_use_true_64_bit_order(spark):
    keys = [4294967296, 10, 2, 0, -1]
    df = spark.createDataFrame([(k, 1) for k in keys], "k bigint, v bigint")
    assert [r.k for r in ordering.sort_by_key(df).collect()] == [-1, 0, 2, 10, 4294967296]
    dup = spark.createDataFrame([(1, 5), (1, 5), (1, 2)], "k bigint, v bigint")
    assert [tuple(r) for r in ordering.sort_by_composite_key(dup).collect()] == [(1, 2), (1, 5), (1, 5)]
    assert [tuple(r) for r in ordering.distinct_sorted(dup).collect()] == [(1, 2), (1, 5)]


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame(
        [("f", "b", 3), ("f", "a", 3), ("f", "c", 1), ("g", "z", 9)], "f string, word string, cnt bigint"
    )
    order = [F.col("cnt").desc(), F.col("word").asc()]
    assert [(r["rank"], r.word) for r in ordering.top_k(df, order, 2).collect()] == [(1, "z"), (2, "a")]
    per = {(r.f, r["rank"]): r.word for r in ordering.top_k_per_group(df, ["f"], order, 2).collect()}
    assert per == {("f", 1): "a", ("f", 2): "b", ("g", 1): "z"}


def test_parse_pairs_modes(spark):
    # made-up lines; the second is malformed on purpose
    df = spark.createDataFrame([(1, "3 1"), (2, " 3 1"), (3, "5\t-2")], "id bigint, line string")
    with pytest.raises(Exception, match="invalid key/value line"):
        parse_pairs(df, "line", keep=["id"], on_error="fail").collect()
    assert sorted(map(tuple, parse_pairs(df, "line", keep=["id"], on_error="drop").collect())) == [(1, 3, 1), (3, 5, -2)]
    split = split_pairs(df, "line", keep=["id"])
    assert [r.id for r in split.invalid.collect()] == [2]
    assert split.valid.count() == 2


def test_partition_profile_and_resizing(spark):
    df = spark.createDataFrame([(i, "é" * (i % 3)) for i in range(100)], "id int, s string")
    prof = layout.partition_profile(layout.repartition_table(df, 5), "s").collect()
    assert sum(r.rows for r in prof) == 100
    assert sum(r.bytes for r in prof) == sum(2 * (i % 3) for i in range(100))
    assert len(prof) <= 5
    assert layout.coalesce_table(layout.repartition_table(df, 5), 2).rdd.getNumPartitions() == 2


def test_persisted_releases_and_checkpoint_writes_to_directory(spark):
    df = spark.range(10)
    with reuse.persisted(df, "disk_only") as held:
        assert held.storageLevel.useDisk and not held.storageLevel.useMemory
        assert held.count() == 10
    assert not df.storageLevel.useDisk
    folder = tempfile.mkdtemp(prefix="ckpt-")
    saved = reuse.checkpoint_table(spark.range(5).groupBy((F.col("id") % 2).alias("b")).count(), folder)
    assert sorted(map(tuple, saved.collect())) == [(0, 3), (1, 2)]
    written = [os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs]
    assert written
    assert "Exchange" not in saved._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_refuses_an_empty_directory(spark):
    with pytest.raises(ValueError, match="empty"):
        reuse.checkpoint_table(spark.range(3), "")


def test_composite_minimum_equals_distinct_pairs(spark):
    dup = spark.createDataFrame([(1, 5), (1, 5), (1, 2), (4294967296, 0), (0, 0)], "k bigint, v bigint")
    assert sorted(map(tuple, aggregate.min_by_composite_key(dup).collect())) == sorted(
        map(tuple, ordering.distinct_sorted(dup).collect())
    ) == [(0, 0), (1, 2), (1, 5), (4294967296, 0)]


def test_sort_into_a_fixed_number_of_parts(spark):
    df = spark.createDataFrame([(k % 50, k) for k in range(1000)], "k bigint, v bigint")
    parts = ordering.sort_by_composite_key(df, ("k", "v"), n=4).rdd.glom().collect()
    assert len(parts) == 4
    flat = [tuple(r) for p in parts for r in p]
    assert flat == sorted(flat)
