"""Tokenizers and pair parsing against plain-Python definitions on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linefold.functions import pair_fields, tokens_nonempty, tokens_space, tokens_whitespace

# Made-up characters for random test lines: separators, look-alikes and digits.
ALPHABET = [" ", " ", "\t", "\n", "\r", "\f", "\x0b", " ", "﻿", "a", "B", "é", "日", "👍", ",", ".",
            "+", "-", "0", "1", "7", "9", "٣"]
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
PAIR = re.compile(r"\A([+-]?[0-9]+)[ \t\n\x0b\f\r]+([+-]?[0-9]+)(?:[ \t\n\x0b\f\r]|\Z)")


def space_tokens(line: str) -> list[str]:
    """A plain split at single spaces with trailing empty tokens removed."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and line != "" else parts


def pair_of(line: str):
    m = PAIR.match(line)
    if not m:
        return (False, None, None)
    k, v = int(m.group(1)), int(m.group(2))
    if not (LONG_MIN <= k <= LONG_MAX and LONG_MIN <= v <= LONG_MAX):
        return (False, None, None)
    return (True, k, v)


lines = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=200)
pair_lines = st.lists(
    st.one_of(
        st.text(alphabet=ALPHABET, max_size=10),
        st.builds(lambda a, s, b, t: a + s + b + t,
                  st.from_regex(r"[+-]?[0-9]{1,20}", fullmatch=True),
                  st.sampled_from([" ", "\t", "  ", " \t", "\x0b", "\r", ",", "", " . "]),
                  st.from_regex(r"[+-]?[0-9]{1,20}", fullmatch=True),
                  st.sampled_from(["", " ", "\r", " x", "x", ".5", "\t9"])),
    ),
    min_size=1, max_size=200,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_tokenizers_match_definitions(spark, sample):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sample)], "i int, line string")
    got = df.select("i", tokens_whitespace("line").alias("w"), tokens_space("line").alias("s"),
                    tokens_nonempty("line").alias("n")).collect()
    for r in got:
        line = sample[r.i]
        assert r.w == re.findall(r"[^ \t\n\r\f]+", line), repr(line)
        assert r.s == space_tokens(line), repr(line)
        assert r.n == [t for t in line.split(" ") if t], repr(line)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(pair_lines)
def test_pairs_match_definition(spark, sample):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sample)], "i int, line string")
    got = df.select("i", pair_fields("line").alias("p")).select("i", "p.*").collect()
    for r in got:
        assert (r.valid, r.k, r.v) == pair_of(sample[r.i]), repr(sample[r.i])
