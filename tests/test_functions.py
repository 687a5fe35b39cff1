"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linefold.functions import format_pair, last_element, pair_fields, tokens_nonempty, tokens_space, tokens_whitespace

VT, NBSP, BOM = "\x0b", " ", "﻿"

# Lines made up for the test: odd whitespace, a byte-order mark, CR endings, emoji.
TOKEN_CASES = [
    # line, whitespace tokens, space tokens, non-empty tokens
    (" a  b ", ["a", "b"], ["", "a", "", "b"], ["a", "b"]),
    ("", [], [""], []),
    ("   ", [], [], []),
    ("a\tb", ["a", "b"], ["a\tb"], ["a\tb"]),
    (f"a{VT}b", [f"a{VT}b"], [f"a{VT}b"], [f"a{VT}b"]),
    (f"a{NBSP}b", [f"a{NBSP}b"], [f"a{NBSP}b"], [f"a{NBSP}b"]),
    (f"{BOM}x y", [f"{BOM}x", "y"], [f"{BOM}x", "y"], [f"{BOM}x", "y"]),
    ("end \r", ["end"], ["end", "\r"], ["end", "\r"]),
    ("a \f b\r\n", ["a", "b"], ["a", "\f", "b\r\n"], ["a", "\f", "b\r\n"]),
    ("naïve 👍🏽 日本語", ["naïve", "👍🏽", "日本語"], ["naïve", "👍🏽", "日本語"], ["naïve", "👍🏽", "日本語"]),
]


def test_tokenizers_match_their_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in TOKEN_CASES], "line string")
    got = df.select(
        "line", tokens_whitespace("line").alias("w"), tokens_space("line").alias("s"), tokens_nonempty("line").alias("n")
    ).collect()
    by_line = {r.line: (r.w, r.s, r.n) for r in got}
    for line, w, s, n in TOKEN_CASES:
        assert by_line[line] == (w, s, n), repr(line)


def test_null_line_gives_null_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    row = df.select(tokens_whitespace("line").alias("w")).first()
    assert row.w is None


# Key/value lines made up for the test, many deliberately malformed.
PAIR_CASES = [
    ("3    1", (3, 1)),
    ("3\t1", (3, 1)),
    ("3 1 x", (3, 1)),
    ("3 1 ", (3, 1)),
    ("3 1\r", (3, 1)),
    ("+3 -1", (3, -1)),
    ("007 1", (7, 1)),
    ("4294967296 1", (4294967296, 1)),
    ("-9223372036854775808 9223372036854775807", (-9223372036854775808, 9223372036854775807)),
    ("3\x0b\x0c 1", (3, 1)),
    (" 3 1", None),
    ("3", None),
    ("", None),
    ("   ", None),
    ("3 1.5", None),
    ("3 1e2", None),
    ("3 9223372036854775808", None),
    ("3,1", None),
    ("٣ 1", None),
    ("a b", None),
    ("3 1x", None),
]


def test_pair_validity_and_values(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PAIR_CASES)], "i int, line string")
    rows = {r.i: r for r in df.select("i", pair_fields("line").alias("p")).select("i", "p.*").collect()}
    for i, (line, expected) in enumerate(PAIR_CASES):
        r = rows[i]
        if expected is None:
            assert (r.valid, r.k, r.v) == (False, None, None), repr(line)
        else:
            assert (r.valid, r.k, r.v) == (True, *expected), repr(line)


def test_last_element(spark):
    df = spark.createDataFrame(
        [(1, [0, 1, 2, 3]), (2, []), (3, None), (4, [5, None]), (5, [-2147483648])], "id int, items array<int>"
    )
    got = {r.id: r.last for r in df.select("id", last_element("items").alias("last")).collect()}
    assert got == {1: 3, 2: None, 3: None, 4: None, 5: -2147483648}
    with pytest.raises(Exception, match="empty list"):
        df.select(last_element("items", strict=True)).collect()
    ok = df.where(F.size("items") > 0)
    assert len(ok.select(last_element("items", strict=True)).collect()) == 3


def test_report_lines(spark):
    df = spark.createDataFrame([("", 3), ("a,b)", 1), ("x", 12)], "word string, cnt bigint")
    rows = df.select(format_pair("word", "cnt", "colon").alias("c"), format_pair("word", "cnt", "tuple").alias("t")).collect()
    assert [(r.c, r.t) for r in rows] == [(": 3", "(,3)"), ("a,b): 1", "(a,b),1)"), ("x: 12", "(x,12)")]
    with pytest.raises(ValueError):
        format_pair("word", "cnt", "json")
