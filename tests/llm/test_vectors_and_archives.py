"""Near-duplicate vectors and WARC archives on small rows built here."""

from __future__ import annotations

import base64
import hashlib
import io

import numpy as np

from linefold.llm import embeddings, warc


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = [(base[k % 12] + rng.normal(size=16) * 0.12) * 10.0 ** (k % 5 - 2) for k in range(240)]
    table = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(rows)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 1), (904, table[0][1], None), (905, [], 1), (906, table[0][1][:8], 0)]
    df = spark.createDataFrame(table + odd + [table[5]], "vec_id bigint, embedding array<double>, label int")
    unit = np.array([v / np.linalg.norm(v) for v in rows])
    near = (unit @ unit.T >= 0.98) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2) & ~np.eye(240, dtype=bool)
    root = np.arange(240)
    for _ in range(240):
        root = np.minimum(root, np.where(near, root, 999).min(axis=1))
    got = embeddings.near_duplicate_vectors(df, "vec_id", "embedding", "label", tile_rows=20).collect()
    assert len(got) == 240 + len(odd) + 1
    for r in got:
        expected = (near[r.id].sum(), root[r.id]) if r.id < 240 else (0, r.id)
        assert (r.n_links, r.component_id, r.kept) == (*expected, expected[1] == r.id)
    assert near.sum() > 100
    assert embeddings.near_duplicate_vectors(df.limit(0), "vec_id", "embedding", "label").count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\n" * 300_000, "line", "<p>é</p>"]
    pages = spark.createDataFrame([(9 - k, f"http://h/{k} x\n" if k else None, h) for k, h in enumerate(html)], "page_id bigint, url string, html string")
    files = warc.write_archives(pages.repartition(3), "page_id", "url", "html", str(tmp_path / "archives"))
    chunks = warc.read_archives(files, chunk=1_000_000).collect()
    payload = {9 - k: (h or "").encode() for k, h in enumerate(html)}
    assert {c.record_id for c in chunks} == set(payload)
    for page, data in payload.items():
        own = sorted((c for c in chunks if c.record_id == page), key=lambda c: c.chunk_no)
        first = min(p for p, other in payload.items() if other == data)
        assert own[-1].is_last and own[-1].payload_bytes == len(data)
        assert own[-1].declared_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (own[-1].record_type, own[-1].refers_to) == (("response", None) if first == page else ("revisit", first))
        if first == page:
            assert b"".join(bytes(c.chunk) for c in own) == data and own[-1].digest_so_far == own[-1].declared_digest
            assert all(len(c.chunk) <= 1_000_000 for c in own)


def test_reader_notices_a_cut_record():
    row = {"record_type": "response", "record_id": 1, "date": "d", "digest": "X", "url": None, "refers_to": None, "size": 9}
    whole = warc.record_header(row, len(warc.HTTP_HEADER) + 9) + warc.HTTP_HEADER + b"123456789\r\n\r\n"
    assert [r["chunk"] for r in warc.read_records(warc._Lines(io.BytesIO(whole)), 4)] == [b"1234", b"5678", b"9"]
    try:
        list(warc.read_records(warc._Lines(io.BytesIO(whole[:-8])), 4))
    except ValueError:
        return
    raise AssertionError("a cut record was read")


def test_vectors_are_compared_in_blocks(spark, monkeypatch):
    """Blocks smaller than a tile and tiles larger than a group give the same links."""
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(size=(20, 8)), np.repeat(rng.normal(size=(1, 8)), 30, axis=0)])
    pairs = set()
    parts = embeddings.blocks(values)
    for a, left in parts:
        for b, right in parts:
            if a <= b:
                i, j = embeddings.linked_pairs(left, right, 0.98, a == b)
                pairs |= set(zip((i + a).tolist(), (j + b).tolist(), strict=True))
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    assert pairs == {(i, j) for i in range(50) for j in range(i + 1, 50) if unit[i] @ unit[j] >= 0.98}
    assert len(pairs) >= 30 * 29 // 2
