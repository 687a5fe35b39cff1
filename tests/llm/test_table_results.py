"""What the operators return for whole tables: held-out rows, digests, thresholds. Texts are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest

from linefold.llm import embeddings, language, quality, repeats, scoring, tokens, toxicity, warc

RNG = random.Random(11)
SYLLABLES = {"xa": ["ka", "to", "mi", "ren", "sol"], "yo": ["bru", "gle", "pif", "dwo", "zun"]}


def prose(words: int, lang: str) -> str:
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = []
    for k in range(60):
        lang = "yo" if k % 2 else "xa"
        rows.append((k, prose(30, lang) + (" grumbolf snarfwit " * 3 if k % 4 == 0 else " ") + prose(30, lang), lang, f"s{k % 3}"))
    rows += [(60, None, "xa", None), (61, "", None, "s0"), (62, rows[0][1], "xa", "s1"), (63, "12 é", None, "s2")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 4 == 0)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(5, "u", "same"), (2, "v", "same"), (9, "w", None), (7, "x", "é")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(4, [1.0, 0.0], 1), (3, [1.0, 0.2], 1), (2, [1.0, 0.21], 1), (1, [1.0, 0.0], 2), (8, [1.0, 0.0], None)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder, {r[0]: r for r in rows}


def fold(doc: int, folds: int) -> int:
    return zlib.crc32(str(doc).encode()) % folds


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_tokens(spark, tables):
    folder, docs = tables
    encode = tokens.encoding(tokens.read_ranks(), tokens.SPLIT_PATTERN).encode_ordinary
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in tokens.document_tokens(spark, folder).collect()}
    ids = {doc: encode(r[1] or "") for doc, r in docs.items()}
    assert found == {d: (len(i), sha(",".join(map(str, i)).encode()), sha((docs[d][1] or "").encode())) for d, i in ids.items()}


def test_languages(spark, tables):
    folder, docs = tables
    for r in language.document_languages(spark, folder).collect():
        assert r.held_out == (fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1
        if r.doc_id < 60 or r.doc_id == 62:
            assert r.lang_pred == docs[r.doc_id][2]
        elif r.doc_id < 62:
            assert r.lang_pred == "und"


def test_toxicity(spark, tables):
    folder, docs = tables
    found = toxicity.document_toxicity(spark, folder).collect()
    assert {r.doc_id for r in found} == set(docs)
    for r in found:
        assert r.held_out == (fold(r.doc_id, 3) == 1) and r.predicted == int(r.score >= 0.7)
        assert r.predicted == int("grumbolf" in (docs[r.doc_id][1] or ""))


def test_likelihood(spark, tables):
    folder, docs = tables
    split = {d: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) + 1 for d, r in docs.items()}
    total = sum(n for d, n in split.items() if fold(d, 5) != 1)
    for r in scoring.document_likelihood(spark, folder).collect():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id, 5) == 1, split[r.doc_id], total)
        assert r.score < 0 and r.base_score < 0


def test_repeats(spark, tables):
    folder, docs = tables
    found = {r.doc_id: r for r in repeats.document_repeats(spark, folder).collect()}
    seen: set[bytes] = set()
    for doc in sorted(docs):
        data = (docs[doc][1] or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        covered = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + 50)}
        seen.update(strings)
        r = found.pop(doc)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), len(covered), sum(p - 1 not in covered for p in covered))
        assert r.kept_sha256 == sha(bytes(x for p, x in enumerate(data) if p not in covered))
    assert not found


def test_quality(spark, tables):
    folder, docs = tables
    for r in quality.document_quality(spark, folder).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id][1] or "")
        assert (r.n_words, r.word_chars) == (len(own), sum(map(len, own)))
        assert r.base_failed == (len(own) < 50) and not (r.base_failed and r.kept)


def test_archives(spark, tables):
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, tables[0]).collect()}

    def digest(data: str) -> str:
        return base64.b32encode(hashlib.sha1(data.encode()).digest()).decode()

    assert found == {
        2: (4, digest("same"), "response", None), 5: (4, digest("same"), "revisit", 2),
        9: (0, digest(""), "response", None), 7: (2, digest("é"), "response", None),
    }


def test_vectors(spark, tables):
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.embedding_near_duplicates(spark, tables[0]).collect()}
    assert found == {4: (1, 2, False), 3: (2, 2, False), 2: (1, 2, True), 1: (0, 1, True), 8: (0, 8, True)}
