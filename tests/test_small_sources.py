"""Sources and small operators on a few rows, each there to catch something."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linefold.functions.tokens import tokens_nonempty
from linefold.operators import aggregate, reuse, text
from linefold.operators.pairs import key_by, parse_pairs
from linefold.sinks.text import write_lines
from linefold.sources.json import read_json
from linefold.sources.memory import from_range, from_values
from linefold.sources.text import read_lines

# A tab, a double space, a blank line and no final line feed: the tokenizers differ on the first two.
SAMPLE_TEXT = "to be  or\tnot\n\nto be"
# A nested object, an explicit null, an id past 32 bits and a field that only one line has.
SAMPLE_JSON = '{"id": 9007199254740993, "at": {"city": "Oslo"}}\n{"id": 2, "at": null, "note": ""}\n{"at": {}, "id": 3}\n'


def write_file(content: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="linefold-src-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(content)
    return path


def test_word_count_of_sample_text(spark):
    lines = read_lines(spark, write_file(SAMPLE_TEXT, "words.txt"))
    assert lines.count() == 3
    expected = {"whitespace": {"to": 2, "be": 2, "or": 1, "not": 1}, "space": {"to": 2, "be": 2, "": 2, "or\tnot": 1}}
    for tokenizer, counts in expected.items():
        assert {r.word: r.cnt for r in text.word_count(lines, "line", tokenizer).collect()} == counts


def test_pairs_from_text_file(spark):
    """Signs, leading zeros, a repeated pair, a third field and both ends of the 64-bit range."""
    path = write_file(f"-5 +7\n-5\t007\n{-2**63}    {2**63 - 1}\n12 0 extra\n", "pairs.txt")
    pairs = parse_pairs(read_lines(spark, path), "line")
    assert sorted(map(tuple, pairs.collect())) == [(-(2**63), 2**63 - 1), (-5, 7), (-5, 7), (12, 0)]


def test_json_lines_with_and_without_a_schema(spark):
    path = write_file(SAMPLE_JSON, "places.json")
    df = read_json(spark, path)
    assert df.columns == ["at", "id", "note"]
    assert sorted((r.id, r.at and r.at.city, r.note) for r in df.collect()) == [(2, None, ""), (3, None, None), (9007199254740993, "Oslo", None)]
    typed = read_json(spark, path, "id bigint, missing string")
    assert sorted(map(tuple, typed.collect())) == [(2, None), (3, None), (9007199254740993, None)]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json(spark, write_file('{"id": "x"}', "bad.json"), "id bigint", mode="FAILFAST").collect()


def test_values_and_ranges(spark):
    df = from_values(spark, [(i,) for i in range(1, 6)], "value int", slices=2)
    assert df.rdd.getNumPartitions() == 2 and df.count() == 5
    ten = from_range(spark, 1, 10)
    assert [r.value for r in ten.collect()] == list(range(1, 11))
    buckets = aggregate.count_by_bucket(ten, "value", 3)
    assert {r.bucket: r.cnt for r in buckets.collect()} == {0: 3, 1: 4, 2: 3}
    flagged = aggregate.flag_above(ten.where("value <= 5"), "value", 4)
    assert sorted(r.value for r in flagged.collect()) == [False, False, False, False, True]


def test_sentence_slices(spark):
    # A 30-token sentence with one repeated word.
    sentence = " ".join(f"w{i}" for i in range(29)) + " w0"
    df = from_values(spark, [(sentence,)], "line string")
    toks = df.select(F.explode(tokens_nonempty("line")).alias("word"))
    assert toks.count() == 30 and toks.distinct().count() == 29
    for n in (1, 7, 30):
        assert from_values(spark, [(w,) for w in sentence.split(" ")], "word string", slices=n).rdd.getNumPartitions() == n


def test_key_by_and_row_count(spark):
    ten = from_range(spark, 1, 10)
    keyed = key_by(ten, F.col("value") % 3)
    assert keyed.columns == ["k", "v"]
    assert {r.k: r.total for r in aggregate.sum_by_key(keyed).collect()} == {0: 3, 1: 4, 2: 3}
    with reuse.cached(ten) as kept:
        assert aggregate.row_count(kept).first().rows == 10


def test_write_lines_round_trip(spark):
    dest = os.path.join(tempfile.mkdtemp(prefix="linefold-out-"), "lines")
    df = spark.createDataFrame([("a",), ("",), ("b c",)], "line string")
    write_lines(df, "line", dest)
    assert sorted(r.line for r in read_lines(spark, dest).collect()) == ["", "a", "b c"]
