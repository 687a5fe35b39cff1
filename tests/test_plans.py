"""Physical plan shapes: shuffles, pruning, partial aggregation, no Python."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from linefold.operators import layout, text as text_ops
from linefold.plans import pairs, text
from linefold.workspace import session_settings
from tests.conftest import scale_dir


def optimized_physical(df) -> str:
    """The physical plan with exchanges, before any stage runs."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wide_lines(spark):
    """A text table stored as many files, so its scan is already parallel."""
    folder = os.path.join(tempfile.mkdtemp(prefix="linefold-wide-"), "lines")
    spark.read.parquet(f"{scale_dir('sf0.01')}/text_lines.parquet").repartition(16).write.parquet(folder)
    return spark.read.parquet(folder)


def test_word_count_has_one_shuffle_and_partial_aggregate(wide_lines):
    plan = optimized_physical(text_ops.word_count(wide_lines.select("line")))
    assert plan.count("Exchange") == 1
    assert "hashpartitioning(word" in plan
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = optimized_physical(text.word_count(spark, scale_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan
    plan = optimized_physical(pairs.sum_by_key(spark, scale_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan


def test_per_file_top_words_limit_before_the_shuffle(spark):
    plan = optimized_physical(text.top_words_per_file(spark, scale_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") == 2


def test_global_top_words_take_ordered(spark):
    plan = optimized_physical(text.top_words(spark, scale_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_sorted_output_uses_range_partitioning(spark):
    counts = text.word_count(spark, scale_dir("sf0.01"))
    plan = optimized_physical(counts.orderBy("word"))
    assert "rangepartitioning(word" in plan
    assert "SinglePartition" not in plan


def test_resplit_copy_does_not_shuffle(spark):
    src = os.path.join(tempfile.mkdtemp(prefix="linefold-rs-"), "src")
    spark.range(100).selectExpr("cast(id as string) AS value").write.text(src)
    with session_settings(spark, layout.split_settings(4, 0, 0)):
        plan = optimized_physical(spark.read.text(src))
    assert "Exchange" not in plan


def test_no_python_evaluation_in_table_jobs(spark):
    folder = scale_dir("sf0.01")
    for module in (text, pairs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "tables"] or name.endswith("_job") or name in {
                "parse_pairs_strict", "cache_shared_result", "persist_then_release", "checkpoint_result",
                "secondary_sort_write", "valid_pairs",
            }:
                continue
            plan = optimized_physical(fn(spark, folder))
            assert "EvalPython" not in plan and "PythonUDF" not in plan, name


CODEGEN_JOBS = [
    text.word_count, text.word_count_by_file, text.file_text_profile, text.word_bigram_count,
    text.top_words_per_file, text.repeated_line_groups, text.late_arrival_profile,
    pairs.sum_by_key, pairs.pair_key_stats, pairs.count_by_bucket, pairs.pair_bad_line_report,
]


@pytest.mark.parametrize("job", CODEGEN_JOBS, ids=[j.__name__ for j in CODEGEN_JOBS])
def test_row_steps_stay_in_generated_code(spark, job):
    import re

    df = job(spark, scale_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    outside = [
        m.group(2)
        for line in final.splitlines()
        if (m := re.match(r"^[\s:+-]*(\*\(\d+\) )?(Project|Filter|Generate|HashAggregate)\b", line)) and not m.group(1)
    ]
    assert not outside, outside
