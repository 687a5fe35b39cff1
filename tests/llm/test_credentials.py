"""Secrets in texts. All keys and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from linefold.llm import credentials

RNG = random.Random(4)
HEX40 = "".join(RNG.choices("0123456789abcdef", k=40))
MIXED = "".join(RNG.choices(string.ascii_letters + string.digits, k=36))
TEXTS = [
    None, "", "nothing to see", f'é漢 token = "{HEX40}"\nAKIA{"7Q" * 8} end', "Password: hunter22 and PASSWD=short", "api_key='abc.def-ghi' apikey:12345678",
    "token: secret: abcdefghij", "token==========", "AKIA1234 AKIA", "0" * 32, "f" * 31, f"see {MIXED} here", f"é {MIXED[:24]}/x",
    "secret\n= abcdefghij", "token  :  x" + "y" * 9, "paſſword=abcdefghij", HEX40 * 3,
]


def known_forms(text: str) -> list[tuple[int, int, int]]:
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_known_forms_equal_plain_patterns(spark, tmp_path):
    table = spark.createDataFrame([(k, t, "s") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, spans string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in credentials.document_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        found = known_forms(text or "")
        listed = [f"{credentials.KNOWN_KINDS[kind]}:{a}:{b}" for a, kind, b in found]
        assert [got[k].n_assign, got[k].n_access, got[k].n_hex] == [sum(f[1] == kind for f in found) for kind in range(3)]
        assert got[k].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in got[k].spans.split(",") if s and not s.startswith("entropy")] == listed
    assert got[11].spans == f"entropy:4:{4 + len(MIXED)}"
    assert sum(r.n_assign for r in got.values()) >= 6


def test_window_entropy_equals_counting_each_window():
    codes = np.frombuffer(bytes(RNG.choices(b"aabcdefgh0123", k=400)), np.uint8)
    for width in (2, 20, 33):
        entropy = credentials.window_entropy(codes, width)
        for last in range(width - 1, len(codes)):
            share = np.unique(codes[last - width + 1 : last + 1], return_counts=True)[1] / width
            assert abs(entropy[last] + (share * np.log2(share)).sum()) < 1e-9


def test_random_strings_are_told_from_words():
    alphabets = {"0123456789abcdef": 20, string.ascii_letters + string.digits: 24, string.ascii_letters + string.digits + "+/": 40}
    harmless = re.compile(b"|".join(b"(?:%s)" % a for a in credentials.ALLOWED), re.DOTALL)
    for alphabet, size in alphabets.items():
        made = ["".join(RNG.choices(alphabet, k=size)).encode() for _ in range(500)]
        assert credentials.random_strings(made, harmless).mean() > 0.9
    words = [
        b"Donaudampfschifffahrtsgesellschaft", b"getElementsByClassNameAndTagName", b"/usr/share/doc/python3/examples/README", b"a" * 60, b"-" * 40,
        b"2026-10-01_2026-12-31_0042", b"123e4567-e89b-12d3-a456-426614174000", b"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        b"0123456789abcdefghijklmnopqrstuvwxyz", b"sha256-" + base64.b64encode(hashlib.sha256(b"page").digest()),
    ]
    assert not credentials.random_strings(words, harmless).any()


def test_long_strings_and_own_list_of_harmless_ones(spark, monkeypatch):
    monkeypatch.setattr(credentials, "PIECE", 50)
    harmless = re.compile(b"(?!)")
    assert credentials.random_strings([b"a" * 300 + MIXED.encode() + b"a" * 300, b"a" * 500], harmless).tolist() == [True, False]
    df = spark.createDataFrame([(f"{MIXED} {MIXED}",)], "text string")
    spans = df.select(credentials.secret_spans(F.col("text"), allowed=(MIXED.encode(),))).first()[0]
    assert spans == []
