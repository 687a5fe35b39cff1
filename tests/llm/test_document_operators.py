"""Operators on documents against brute force, on small rows built here."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linefold.llm import language, minhash, packing, quality, repeats, scoring, tokens, toxicity

RNG = random.Random(5)
SYLLABLES = {"xa": ["ka", "to", "mi", "ren", "sol"], "yo": ["bru", "gle", "pif", "dwo", "zun"]}


def prose(words: int, lang: str = "xa") -> str:
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(1, 4))) for _ in range(words))


PASSAGE = prose(60)
BASE = prose(300)
TEXTS = [
    None, "", " \n\t ", "word", "word", "a b c", BASE, BASE, BASE.replace("ka", "KA", 3), f"{prose(40)} {PASSAGE} {prose(30)}",
    f"{PASSAGE}\n{prose(30)}", prose(30) + "\n" + PASSAGE[:200], "aaaa " * 500, "x" * 3000, "ß漢字   kana かな\r\n" * 20,
    "Привет мир, это другой язык", prose(50) + "\n" + "same line here\n" * 9, "#$%& " * 70, prose(20_000), PASSAGE + "é" + PASSAGE,
]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns beyond the ones used have names that the operators use themselves."""
    rows = [(i * 3 + 1, text, "src" if i % 4 else None, "id", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id string, kept int").repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {i * 3 + 1: text or "" for i, text in enumerate(TEXTS)}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_tokens_equal_the_library_and_round_trip(documents, texts):
    import tiktoken

    ranks = tokens.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    ids = tokens.token_ids(F.col("text"), ranks)
    for row in documents.select("doc_id", ids.alias("ids")).withColumn("back", tokens.token_bytes(F.col("ids"), ranks)).collect():
        assert row.ids == whole.encode_ordinary(texts[row.doc_id])
        assert bytes(row.back) == texts[row.doc_id].encode()


@pytest.mark.parametrize("text", [prose(50), "a  \n\n b\n \nc   d", "  x" * 40, " " * 90 + "end", "don't  stop  now \x1c here"])
def test_long_texts_are_cut_where_no_match_spans(text):
    encode = tokens.encoding(tokens.read_ranks(), tokens.SPLIT_PATTERN).encode_ordinary
    for size in range(1, 30):
        chunks = tokens.safe_chunks(text, size)
        assert "".join(chunks) == text
        assert [i for chunk in chunks for i in encode(chunk)] == encode(text)


def test_very_long_white_space_is_one_piece(spark):
    """The split pattern takes all but the last character of a run, so shorter runs show what long ones give."""
    ranks = tokens.read_ranks()
    encode = tokens.encoding(ranks, tokens.SPLIT_PATTERN).encode_ordinary
    runs = [(gap, end) for gap in (" ", "\t", "\n ") for end in ("", "word", "1")]
    texts = ["a" + gap * (3_000_000 // len(gap)) + end for gap, end in runs]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").repartition(3)
    got = df.select("k", "t", tokens.token_ids(F.col("t"), ranks).alias("ids")).withColumn("back", tokens.token_bytes(F.col("ids"), ranks))
    tails = {r.k: (r.n, r.tail, r.same) for r in got.selectExpr("k", "size(ids) n", "slice(ids, -2, 2) tail", "back = cast(t AS binary) same").collect()}
    for k, (gap, end) in enumerate(runs):
        assert tails[k][2]
        if end:
            assert tails[k][1][-1] == encode(gap[-1] + end)[-1]
    text = "x" + " " * 150_000 + "y" + "\t" * 120_000
    parts = [i for part, own in tokens.without_long_gaps(text) for i in tokens.encoding(ranks, own or tokens.SPLIT_PATTERN).encode_ordinary(part)]
    assert parts == encode(text)


def test_packing_places_every_token_once(documents, texts):
    packed = packing.pack_sequences(documents, "doc_id", packing.word_tokens(F.col("text")), (100, 400, 1000)).collect()
    pieces = sorted((i, s, n) for r in packed for i, s, n in zip(r.doc_ids, r.starts, r.lengths, strict=True))
    assert {i for i, _, _ in pieces} == set(texts)
    for doc, text in texts.items():
        own = [(s, n) for i, s, n in pieces if i == doc]
        assert sum(n for _, n in own) == len(words(text))
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False))
    for r in packed:
        assert sum(r.lengths) == r.used <= r.capacity == min(c for c in (100, 400, 1000) if c >= r.used)


def test_sequences_are_measured_in_model_tokens(spark, documents, texts, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    encode = tokens.encoding(tokens.read_ranks(), tokens.SPLIT_PATTERN).encode_ordinary
    expected = {doc: len(encode(text)) for doc, text in texts.items()}
    assert max(expected.values()) > max(packing.CAPACITIES)
    for packed in (packing.packed_documents(spark, str(tmp_path)), corpus_pipeline.packed(spark, documents, str(tmp_path))):
        found = Counter()
        for r in packed.collect():
            assert sum(r.lengths) == r.used <= r.capacity
            found.update(dict.fromkeys(r.doc_ids, 0))
            for doc, n in zip(r.doc_ids, r.lengths, strict=True):
                found[doc] += n
        assert found == expected


def test_languages_and_spans(spark, documents):
    rows = [(prose(40, lang), lang) for lang in SYLLABLES for _ in range(30)] + [("слово дело", "ru"), (None, "xa"), ("text", None)]
    model = language.train_languages(spark.createDataFrame(rows, "t string, l string"), "t", "l")
    first, second = prose(30, "xa"), prose(30, "yo")
    asked = [first, second, f"{first}\n{second}", "новое слово", "123 !?", "", None]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(asked)], "k int, t string").select("k", language.language_of(F.col("t"), model).alias("f"))
    got = {r.k: r.f for r in found.collect()}
    assert [got[k].lang for k in (0, 1, 3, 4, 5, 6)] == ["xa", "yo", "ru", "und", "und", "und"]
    assert [(s.lang, asked[2][s.start : s.start + s.length].strip()) for s in got[2].spans] == [("xa", first), ("yo", second)]
    nothing = language.train_languages(spark.createDataFrame([], "t string, l string"), "t", "l")
    assert {r[0] for r in documents.select(language.language_of(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def test_two_stretches_can_share_one_switch():
    import numpy as np

    assert language.best_path(np.array([[0, 10, -20], [0, -20, 10]]), 12).tolist() == [1, 2]


def bag(text: str) -> Counter:
    own = text.encode().split()
    return Counter(tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))) if own else Counter()


def test_near_duplicates_equal_brute_force(spark):
    base = prose(200).split()
    texts = list(TEXTS) + [" ".join(w if RNG.random() > 0.015 else "new" + w for w in base) for _ in range(40)]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    root = list(range(len(texts)))
    bags = [bag(t or "") for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            shared = (bags[i] & bags[j]).total()
            if shared and shared >= 0.8 * (bags[i] | bags[j]).total():
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    got = {r.id: r.class_id for r in minhash.near_duplicate_documents(df, "doc_id", "text").collect()}
    assert got == dict(enumerate(root))


def test_leftover_classes_are_linked_tile_by_tile(spark, monkeypatch):
    """Without rounds of leaders, buckets are compared as a whole, here in tiles of a few texts."""
    monkeypatch.setattr(minhash, "LEADER_ROUNDS", 0)
    monkeypatch.setattr(minhash, "TILE_TEXTS", 7)
    test_near_duplicates_equal_brute_force(spark)


def test_thresholds_that_would_miss_pairs_are_refused(documents):
    with pytest.raises(ValueError, match="at least 0.8"):
        minhash.near_duplicate_documents(documents, "doc_id", "text", 0.5)


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    one, two, three = prose(80), prose(80), prose(80)
    rows = [(1, one), (2, two), (2, two), (3, one), (3, three), (4, ""), (5, ""), (None, one)]
    kept = minhash.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (2, two), (3, three), (4, ""), (5, ""), (None, one)])


def test_signatures_estimate_weighted_similarity():
    import numpy as np

    elements = np.arange(1, 41, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = np.array([1, 2, 3, 8] * 10), np.array([1, 4, 3, 5] * 10)
    x, y = minhash.bag_signatures([(elements, a), (elements, b)], 4096)
    assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_quality_counts_equal_brute_force(documents, texts):
    for r in quality.rate_documents(documents, "doc_id", "text", "source").collect():
        own = words(texts[r.id])
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        covered = {p for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [line for line in texts[r.id].split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[r.id])), len(lines) - len(set(lines)))
        assert r.base_failed == (len(own) < 50 or len(covered) * 2 > len(own))


def test_host_rates_shrink_towards_the_mean(spark):
    rows = [("bad", k < 90) for k in range(100)] + [("good", k < 3) for k in range(100)] + [("new", True)] + [(f"h{k}", False) for k in range(9)]
    hosts = {r.host: r for r in quality.judge_hosts(spark.createDataFrame(rows, "host string, breaks boolean")).collect()}
    assert hosts["bad"].host_failed and not hosts["good"].host_failed
    assert hosts["new"].rate < 1


def without_repeated_strings(texts: dict[int, str]) -> dict[int, tuple[bytes, int]]:
    """What remains of each text and the number of stretches removed, string by string."""
    seen: set[bytes] = set()
    expected = {}
    for doc in sorted(texts):
        data = texts[doc].encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        covered = bytearray(len(data))
        for k, s in enumerate(own):
            if s in seen:
                covered[k : k + 50] = b"\1" * 50
        seen.update(own)
        expected[doc] = (bytes(b for b, c in zip(data, covered, strict=True) if not c), len(re.findall(b"\1+", bytes(covered))))
    return expected


def test_repeated_passages_equal_brute_force(documents, texts):
    got = {r.id: (bytes(r.kept), len(r.spans)) for r in repeats.remove_repeats(documents, "doc_id", "text").collect()}
    assert got == without_repeated_strings(texts)


def test_repeated_passages_of_periodic_texts_equal_brute_force(spark):
    # Made up for this test: pieces of a few periodic and random strings, cut anywhere.
    rng = random.Random(5)
    sources = ["a" * 300, "ab" * 150, "0123456789abcdefg" * 20, "-" * 70 + "x" + "-" * 90, *("".join(rng.choices("abcdef ", k=300)) for _ in range(6))]
    texts = {}
    for doc in range(300):
        cuts = ((rng.choice(sources), rng.randrange(250), rng.randrange(20, 120)) for _ in range(rng.randrange(1, 5)))
        texts[doc] = "".join(source[start : start + size] for source, start, size in cuts)
    found = repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "id bigint, text string"), "id", "text")
    assert {r.id: (bytes(r.kept), len(r.spans)) for r in found.collect()} == without_repeated_strings(texts)


def test_only_texts_with_long_strings_in_common_are_looked_at_closer():
    def told(shared: str) -> int:
        # Made up for this test: random texts around one string that all have.
        rng = random.Random(3)
        texts = ["".join(rng.choices("abcdefghijklmnop", k=200)) + shared + "".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(20)]
        batch = pa.RecordBatch.from_pydict({"id": list(range(20)), "text": [t.encode() for t in texts]})
        packed = pa.Table.from_batches(repeats._all_runs(1)([batch]))
        return sum(len(repeats._compare(packed.slice(k, 1))) for k in range(len(packed)))

    assert told("one common phrase of words") == 0
    assert told("a sentence that is long enough to be removed from all texts but one") >= 20


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_values_of_byte_strings(count):
    rng = np.random.default_rng(count)
    # Neighbouring codes and codes far apart.
    codes = np.unique(np.concatenate([np.arange(count // 2), rng.integers(0, 2**48, count - count // 2)]))
    values = rng.random(len(codes))
    asked = rng.integers(0, max(len(codes), 1), 3 * len(codes))
    found = scoring.StringValues(codes, values)
    assert (found.of(codes[asked]) == values[asked]).all() and len(found.tables) < 12


def test_values_of_byte_strings_take_little_memory():
    codes = np.arange(200_000) * 1_000_003
    tracemalloc.start()
    scoring.StringValues(codes, np.zeros(len(codes), np.float32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 75 * len(codes)


def test_scoring_many_texts_takes_memory_for_a_few():
    texts = pa.chunked_array([pa.array([b"ab " * 20_000] * 50, pa.binary())])
    codes = np.unique(np.concatenate([codes for codes, _ in scoring.byte_strings([b"ab " * 20_000])]))
    facts = pa.table({"code": codes, "chance": np.full(len(codes), -1, np.float32)})
    tracemalloc.start()
    scores = scoring.string_scores(texts, facts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.tolist() == [-60_001] * 50
    assert peak < 20_000_000


def byte_chances(train: list[bytes], order: int = scoring.ORDER):
    """Probability of a byte after ``order`` others: escapes through shorter contexts, leaving out bytes seen in longer ones."""
    seen: dict[bytes, Counter] = {}
    for text in train:
        data = b"\xff" * order + text + b"\xff"
        for k in range(order, len(data)):
            for size in range(order + 1):
                seen.setdefault(data[k - size : k], Counter())[data[k]] += 1

    def chance(string: bytes) -> float:
        p, excluded = 1.0, set()
        for size in range(order, -1, -1):
            left = {b: n for b, n in seen.get(string[order - size : order], {}).items() if b not in excluded}
            if string[-1] in left:
                return p * (2 * left[string[-1]] - 1) / (2 * sum(left.values()))
            if left:
                p *= len(left) / (2 * sum(left.values()))
                excluded |= left.keys()
        return p / (256 - len(excluded))

    return chance


def test_word_and_byte_scores_equal_brute_force(documents, texts):
    rows = documents.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 2 == 0).alias("trains"))
    split = {doc: [w.encode() for w in words(re.sub("[A-Z]", lambda m: m[0].lower(), text))] + [None] for doc, text in texts.items()}
    counts = Counter(w for doc, own in split.items() if doc % 2 == 0 for w in own)
    total = counts.total() + 0.5 * (len(counts) + 1)
    chance = byte_chances([text.encode() for doc, text in texts.items() if doc % 2 == 0])
    for r in scoring.score_texts(rows).collect():
        own = split[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / total) for w in own), rel_tol=1e-9)
        data = b"\xff" * scoring.ORDER + texts[r.id].encode() + b"\xff"
        strings = Counter(data[k : k + scoring.ORDER + 1] for k in range(len(data) - scoring.ORDER))
        assert math.isclose(r.score, sum(n * math.log10(chance(x)) for x, n in strings.items()), rel_tol=1e-5)


def test_byte_probabilities_are_a_distribution(spark, texts):
    seen = Counter(c for t in texts.values() for codes, _ in scoring.byte_strings([t.encode()]) for c in codes.tolist())
    contexts = [int.from_bytes(c) for c in (b"\xff" * 5, b"aaa a", b"kakak", b"\1\2 ka", b"\1\2\3\4\5")]
    asked = {c << 8 | k: 0 for c in contexts for k in range(256)}
    found = scoring.byte_probabilities(spark.createDataFrame(list((asked | seen).items()), "code bigint, n bigint"))
    sums = {r.context: r.p for r in found.groupBy(F.shiftright("code", 8).alias("context")).agg(F.sum(F.pow(F.lit(10.0), "chance")).alias("p")).collect()}
    assert all(abs(sums[c] - 1) < 1e-5 for c in contexts)


def test_long_texts_give_the_same_strings_in_parts(monkeypatch):
    text = prose(400).encode()
    whole = [c for codes, _ in scoring.byte_strings([text]) for c in codes.tolist()]
    monkeypatch.setattr(scoring, "STRING_BYTES", 70)
    assert [c for codes, _ in scoring.byte_strings([text]) for c in codes.tolist()] == whole
    codes, owners = next(scoring.byte_strings([b"", text]))
    assert codes[1:].tolist() == whole and owners.tolist() == [0] + [1] * len(whole)


def test_toxicity_learns_from_labels(spark):
    # Insults made up for this test.
    rows = [(k, f"{prose(30)} {RNG.choice(['grumbolf', 'snarfwit']) + RNG.choice(['s', 'en', '']) if k % 3 == 0 else 'fine'} {prose(30)}") for k in range(300)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)] + [(7, 1), (8, None)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(texts, labels, "doc_id", "text", "toxic")
    scores = {r.doc_id: r.s for r in texts.select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()}
    assert all((scores[k] >= 0.7) == (k % 3 == 0) for k in range(200, 300))
    odd = spark.createDataFrame([(None,), ("",)], "t string").select(toxicity.toxicity_of(F.col("t"), model)).collect()
    assert all(0 <= r[0] < 0.7 for r in odd)
    none = toxicity.train_toxicity(texts, labels.limit(0), "doc_id", "text", "toxic")
    assert texts.where(toxicity.toxicity_of(F.col("text"), none) >= 0.7).count() == 0


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert minhash.near_duplicate_documents(empty, "doc_id", "text").count() == 0
    assert repeats.remove_repeats(empty, "doc_id", "text").count() == 0
    assert quality.rate_documents(empty, "doc_id", "text", "source").count() == 0
    assert packing.pack_sequences(empty, "doc_id", F.lit(1)).count() == 0
    assert scoring.score_texts(empty.select(F.col("doc_id").alias("id"), "text", F.lit(True).alias("trains"))).count() == 0


def test_tokenizer_folder_is_named_by_the_environment():
    assert hashlib.sha256(tokens.read_ranks(os.environ["TOKENIZER_DIR"])).digest() == hashlib.sha256(tokens.read_ranks()).digest()


def test_pipeline_stages_leave_the_rest_of_a_row_alone(spark, tmp_path):
    """Columns named like those that stages use, characters that look like damage, and texts that a cut splits."""
    unique = [prose(80, lang) + " \ufffd é" for lang in ("xa", "yo") for _ in range(12)]
    shared = "é漢" * 40 + PASSAGE
    texts = [*unique, f"{unique[0][:-3]}", f"{prose(60)} {shared} \ufffd", f"{prose(60)} ü{shared}", None, "", "1 2 3"]
    rows = [(k, t, "yo" if 12 <= k < 24 else "xa", "s", len(t or ""), f"f{k}", k, k % 7) for k, t in enumerate(texts)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, _found string, _key bigint, row int"
    documents = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(k, 0, 0) for k in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    by_id = {r[0]: r for r in rows}
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns, name
        for r in kept.collect():
            assert tuple(r)[5:] == by_id[r.doc_id][5:]
            if r.doc_id < 24:
                assert tuple(r) == by_id[r.doc_id], name
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == {*range(24), 25, 26}
    assert left[25] == texts[25] and left[26].startswith(texts[26][:60]) and PASSAGE not in left[26]


def test_whole_pipeline(spark, tmp_path):
    texts = [prose(300, "xa" if k % 2 else "yo") for k in range(40)]
    rows = [(k, t, "xa" if k % 2 else "yo", "s", len(t)) for k, t in enumerate([*texts, texts[0]])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(i for r in packed for i in set(r.doc_ids)) == list(range(40))
    assert all(sum(r.lengths) == r.used <= r.capacity for r in packed)


def test_long_texts_are_labelled_and_scored_in_parts(spark, monkeypatch):
    """Made-up words of two languages; parts of a few words give what the whole text gives."""
    from linefold.llm import characters

    rows = [(prose(40, lang), lang) for lang in SYLLABLES for _ in range(30)]
    model = language.train_languages(spark.createDataFrame(rows, "t string, l string"), "t", "l")
    texts = [f"{prose(30)} -- {prose(40, 'yo')}\n\n12 {prose(9)}", "  " + prose(50, "yo") + " .", "ka" * 200, "1 2 3 " * 60, PASSAGE]
    whole = [next(language._label([t], model)) for t in texts]
    grams = [set(toxicity.character_ngrams([t])[0].tolist()) for t in texts]
    for size in (20, 33, 70):
        monkeypatch.setattr(characters, "PART_CHARACTERS", size)
        for text, label, own in zip(texts, whole, grams, strict=True):
            assert "".join(characters.word_parts(text)) == text
            assert next(language._label([text], model)) == label
            assert set(toxicity.distinct_ngrams(text).tolist()) == own
        assert len(list(characters.word_parts(texts[0]))) > 3


def test_path_equals_the_best_of_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(8)
    for _ in range(60):
        scores = rng.integers(-9, 9, (6, 3)).astype(float)

        def worth(path, scores=scores):
            return sum(scores[t, k] for t, k in enumerate(path)) - 5 * sum(a != b for a, b in zip(path, path[1:], strict=False))

        search = language.PathSearch(3, 5)
        search.extend(scores[:2])
        search.extend(scores[2:])
        best = max(worth(p) for p in itertools.product(range(3), repeat=6))
        assert worth(language.best_path(scores, 5)) == worth(search.path().tolist()) == best


def test_bins_are_best_fits_of_the_cheapest_size():
    """Replays the packing: a piece joins the open bin with the least room that holds it, or else opens one."""
    for _ in range(30):
        lengths = [RNG.choice([0, 1, RNG.randint(1, 400), RNG.randint(300, 1000)]) for _ in range(RNG.randint(1, 60))]
        bins = packing.best_fit(lengths, (250, 500, 1000))
        assert sorted(p for b in bins for p in b.pieces) == list(range(len(lengths)))
        for b in bins:
            assert b.used == sum(lengths[p] for p in b.pieces) and b.capacity == min(c for c in (250, 500, 1000) if c >= b.used)

    def per_token(pieces: list[int], capacities: tuple[int, ...]) -> float:
        return sum(packing.sequence_cost(b.capacity) for b in packing.best_fit(pieces, capacities)) / sum(pieces)

    pieces = [RNG.randint(600, 3000) for _ in range(3000)]
    assert per_token(pieces, packing.CAPACITIES) <= min(per_token(pieces, (c,)) for c in (4096, 8192))
    assert [b.capacity for b in packing.best_fit([1000], packing.CAPACITIES)] == [1024]
    assert [len(b.pieces) for b in packing.best_fit([700, 700, 640], packing.CAPACITIES)] == [3]


def test_shards_follow_the_pieces_of_long_documents(spark):
    df = spark.createDataFrame([(1, 100_000), (2, 5), (3, None)], "doc_id bigint, n bigint")
    packed = packing.pack_sequences(df, "doc_id", F.col("n"), (100,), shard_pieces=100).collect()
    assert len({r.sequence_id.split("-")[0] for r in packed}) == 11
    assert sum(r.used for r in packed) == 100_005
