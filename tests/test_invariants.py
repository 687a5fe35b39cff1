"""Laws that hold whatever the partitioning."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from linefold.operators import aggregate, layout, reuse, text
from linefold.plans import pairs, text as text_jobs
from tests.conftest import rows_of, scale_dir


def lines(spark, scale="odd"):
    return spark.read.parquet(f"{scale_dir(scale)}/text_lines.parquet")


def test_counts_do_not_depend_on_partitioning(spark):
    df = lines(spark)
    results = [
        rows_of(text.word_count(df.repartition(n, "line_id"), "line", tok))
        for tok in ("whitespace", "space")
        for n in (1, 3, 11)
    ]
    assert results[0] == results[1] == results[2]
    assert results[3] == results[4] == results[5]


def test_counts_sum_to_token_total(spark):
    df = lines(spark)
    total = df.select(F.sum(F.size(text.tokenizer("whitespace")("line")))).first()[0]
    assert text.word_count(df, "line").agg(F.sum("cnt")).first()[0] == total
    by_file = text_jobs.word_count_by_file(spark, scale_dir("odd"))
    assert by_file.agg(F.sum("cnt")).first()[0] == total
    bigrams = text_jobs.word_bigram_count(spark, scale_dir("odd")).agg(F.sum("cnt")).first()[0]
    assert bigrams == df.select(F.sum(F.greatest(F.size(text.tokenizer("whitespace")("line")) - 1, F.lit(0)))).first()[0]


def test_first_row_per_key_agrees_with_minimum(spark):
    folder = scale_dir("odd")
    tmp = tempfile.mkdtemp(prefix="linefold-inv-")
    first = pairs.pair_first_per_key_job(
        spark, folder, on_error="quarantine", dest=os.path.join(tmp, "d"), quarantine=os.path.join(tmp, "q")
    )
    assert rows_of(first.select("k", "v")) == rows_of(pairs.min_by_key(spark, folder))


def test_bucket_and_sum_laws(spark):
    folder = scale_dir("odd")
    valid = pairs.valid_pairs(spark, folder).count()
    assert pairs.count_by_bucket(spark, folder).agg(F.sum("cnt")).first()[0] == valid
    assert pairs.pair_repeat_counts(spark, folder).agg(F.sum("cnt")).first()[0] == valid
    assert pairs.sum_by_key(spark, folder).agg(F.sum("rows")).first()[0] == valid
    assert pairs.group_values(spark, folder).agg(F.sum(F.size("vs"))).first()[0] == valid


def test_resizing_and_holding_keep_every_row(spark):
    df = lines(spark)
    expected = rows_of(df)
    assert rows_of(layout.repartition_table(df, 7)) == expected
    assert rows_of(layout.coalesce_table(df.repartition(6), 2)) == expected
    with reuse.cached(df) as kept:
        assert rows_of(kept) == expected
    with reuse.persisted(df, "disk_only") as held:
        assert rows_of(held) == expected
    assert rows_of(reuse.checkpoint_table(df)) == expected
    assert aggregate.row_count(df).first().rows == sum(expected.values())
