"""Fill-in-the-middle examples against a plain version, on small rows built here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from linefold.llm import infill

RNG = random.Random(2)
TEXTS = [
    None, "", "one", "one two, three", "é漢字 kana かな\r\n" * 30, "123456" * 20_000, "x" * 150_000, "ab " * 60_000,
    "has <P> a mark", "< S> and <S", "tabs\t\tand\x00zero", "one two, three", "<M", ">",
] + ["".join(RNG.choices("ab C,.é<>SPM\n", k=RNG.randint(1, 80))) for _ in range(200)]


def expected(doc_id: int | None, text: str) -> tuple:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        form, output = "plain", text
    elif h[3] % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
    return (len(tokens), form, *sizes, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_every_text_is_cut_rearranged_and_restored(spark, tmp_path):
    """The table has columns named like those that the operator makes."""
    rows = [(k * 7, text, "form", b"cut") for k, text in enumerate(TEXTS)] + [(None, "no id here", None, None), (7, "id again", None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, form string, digest binary").write.parquet(str(tmp_path / "documents.parquet"))
    got = infill.document_infills(spark, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *expected(i, text or ""))) for i, text, *_ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"), "doc_id", "text").collect() == []


@pytest.mark.parametrize(
    "kind, offsets",
    [
        (infill.ArrayContainer, np.array([3, 900, 901, 65535])),
        (infill.BitmapContainer, np.flatnonzero(np.random.default_rng(1).random(infill.SPAN) < 0.4)),
        (infill.RunContainer, np.concatenate([np.arange(5, 30_000), np.arange(40_000, 65_000)])),
    ],
)
def test_containers_select_and_rank(kind, offsets):
    found = infill.container(offsets)
    assert isinstance(found, kind)
    ranks = np.arange(len(offsets))
    assert np.array_equal(found.select(ranks), offsets)
    assert np.array_equal(found.rank(offsets), ranks)


def test_one_set_spans_texts_and_containers():
    texts = [b"word " * 20_000, b"", b"7" * 140_000, "é".encode() * 50_000, b"a" * 70_000, b"b", b""]
    data, edges = b"".join(texts), np.cumsum([0, *map(len, texts)])
    ends = [edges[k] + m.start() for k, t in enumerate(texts) for m in re.finditer("[A-Za-z]+|[^A-Za-z]", t.decode("latin-1"))]
    starts = [s for s in ends if data[s] & 0xC0 != 0x80] + [len(data)]
    found = infill.BoundarySet(data, edges[:-1])
    assert found.select(np.arange(len(starts))).tolist() == starts
    assert found.rank(np.array(starts)).tolist() == list(range(len(starts)))
    assert len({type(c) for c in found.containers}) == 3
