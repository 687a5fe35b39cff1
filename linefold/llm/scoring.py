"""Likelihood of texts: prediction by partial matching of bytes, and word frequencies."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.tables import id_fold
from linefold.workspace import load_table, written

#: Stands before and after every text; never occurs in UTF-8.
EDGE = b"\xff"
#: Bytes of the longest context.
ORDER = 5
#: Orders below this one are counted for the whole corpus in one small table.
SHARED_ORDERS = 2
GROUP_BYTES = 4_000_000
BLOCK_BYTES = 24_000_000
#: Bytes of text whose strings are held at a time.
STRING_BYTES = 1_000_000
#: Bytes of text scored at a time. Their strings take many times as much memory.
SCORED_BYTES = 250_000
#: Strings of single parts kept before their counts are added up.
HELD_STRINGS = 500_000
#: Groups of contexts that are predicted together.
GROUPS = 256


def string_codes(data: bytes) -> np.ndarray:
    """Every string of ORDER + 1 bytes in ``data`` as one number."""
    codes = np.frombuffer(data, np.uint8)
    found = np.zeros(max(len(codes) - ORDER, 0), np.int64)
    for k in range(ORDER + 1):
        found <<= 8
        found |= codes[k : k + len(found)]
    return found


def byte_strings(texts: list[bytes], limit: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte and end of the texts with the bytes before it, as one number, and the text of each.

    A text alone comes in parts of at most ``limit`` bytes (default STRING_BYTES).
    """
    limit = limit or STRING_BYTES
    if len(texts) == 1:
        whole = EDGE * ORDER + texts[0] + EDGE
        for start in range(0, len(texts[0]) + 1, limit):
            codes = string_codes(whole[start : start + limit + ORDER])
            yield codes, np.zeros(len(codes), np.int64)
        return
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    yield string_codes(b"".join(EDGE * ORDER + t + EDGE for t in texts))[np.arange(len(owner)) + owner * ORDER], owner


def byte_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The column's values in order, in lists of at most ``limit`` bytes or one value; null is empty."""
    group, size = [], 0
    for value in column:
        data = value.as_buffer().to_pybytes() if value.is_valid else b""
        if group and size + len(data) > limit:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order with their counts added up."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class ContextTrie:
    """Counts of byte strings at every length, as a trie that is entered by the last byte.

    ``codes`` are distinct strings of ORDER + 1 bytes with the ``counts`` seen
    in training, 0 for those only asked for. They hold all strings that share their
    last SHARED_ORDERS context bytes with any of them; ``pairs`` counts all strings of
    two bytes in the corpus.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray):
        pairs = pairs.reshape(256, 256)
        self.counts, self.totals, self.kinds, self.below, self.contexts = [], [], [], [], []
        names = codes
        for order in range(ORDER, SHARED_ORDERS - 1, -1):
            if order < ORDER:
                names, below = np.unique(names & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
                counts = np.bincount(below, counts, len(names)).astype(np.int64)
                self.below.append(below)
            first = np.flatnonzero(np.diff(names >> 8, prepend=-1))
            self.contexts.append(np.repeat(np.arange(len(first)), np.diff(np.append(first, len(names)))))
            self.counts.append(counts)
            self.totals.append(np.add.reduceat(counts, first))
            self.kinds.append(np.add.reduceat((counts > 0).astype(np.int64), first))
        self.below.append(names & 0xFFFF)
        self.counts += [pairs.reshape(-1), pairs.sum(axis=0)]
        self.totals += [pairs.sum(axis=1), pairs.sum(keepdims=True).reshape(-1)]
        self.kinds += [(pairs > 0).sum(axis=1), (pairs.sum(axis=0, keepdims=True) > 0).sum(axis=1)]
        self.contexts += [np.arange(65536) >> 8, np.zeros(256, np.int64)]
        self.below.append(np.arange(65536) & 0xFF)

    def log_probabilities(self) -> np.ndarray:
        """Natural logarithm of the probability of each string's last byte after the others.

        A byte not seen after the longest context escapes to the next
        shorter one, where bytes that the longer one has seen are excluded. Of
        ``total`` remaining occurrences of ``kinds`` bytes, each byte gets its own
        less a half, and the escape the halves. After the last escape all
        bytes never seen are equally likely.
        """
        at = np.arange(len(self.counts[0]))
        result, open_ = np.zeros(len(at)), np.ones(len(at), bool)
        gone = gone_kinds = np.zeros(len(at), np.int64)
        for level, counts in enumerate(self.counts):
            context, count = self.contexts[level][at], counts[at]
            total, kinds = self.totals[level][context] - gone, self.kinds[level][context] - gone_kinds
            some = open_ & (total > 0)
            hit = some & (count > 0)
            result[hit] += np.log((2 * count[hit] - 1) / (2 * total[hit]))
            miss = some & ~hit
            result[miss] += np.log(kinds[miss] / (2 * total[miss]))
            open_ &= ~hit
            gone_kinds = self.kinds[level][context]
            if level + 1 < len(self.counts):
                shorter = np.where(counts > 0, self.counts[level + 1][self.below[level]], 0)
                gone = np.bincount(self.contexts[level], shorter, len(self.totals[level])).astype(np.int64)[context]
                at = self.below[level][at]
        result[open_] -= np.log(256 - gone_kinds[open_])
        return result


def _predicted(pairs: np.ndarray):
    def predict(table: pa.Table) -> pa.Table:
        codes, counts = _summed(table["code"].to_numpy(), table["n"].to_numpy())
        chance = ContextTrie(codes, counts, pairs).log_probabilities() / math.log(10)
        return pa.table({"code": codes, "chance": chance.astype(np.float32)})

    return predict


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than ASCII white space, with A-Z in lower case."""
    return text.lower().split()


class StringValues:
    """The value of each string code, found by hashing.

    Strings that meet in a slot of the first table share the next, smaller
    one, until each has its own. Only codes that were given may be asked for.
    """

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self.kind, self.tables = values.dtype, []
        left = np.arange(len(codes))
        while len(left):
            bits = len(left).bit_length()
            # Another odd factor for each table.
            factor = np.uint64(0x9E3779B97F4A7C15 * (2 * len(self.tables) + 1) % 2**64)
            slots = self._slots(codes[left], factor, bits)
            held, found = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, values.dtype)
            held[slots], found[slots] = codes[left], values[left]
            self.tables.append((factor, bits, held, found))
            left = left[held[slots] != codes[left]]

    @staticmethod
    def _slots(codes: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
        return ((codes.view(np.uint64) * factor) >> np.uint64(64 - bits)).view(np.int64)

    def of(self, codes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(codes), self.kind)
        open_ = np.arange(len(codes))
        for factor, bits, held, values in self.tables:
            asked = codes[open_]
            slots = self._slots(asked, factor, bits)
            found[open_] = values[slots]
            open_ = open_[held[slots] != asked]
            if not len(open_):
                break
        return found


def string_scores(texts: pa.ChunkedArray, facts: pa.Table) -> np.ndarray:
    """Log10 probability of each text: those of its byte strings, which ``facts`` holds as ``code`` and ``chance``, added up."""
    # Column by column: a copy of all facts would take as much memory again.
    chances = StringValues(facts["code"].drop_null().to_numpy(), facts["chance"].drop_null().to_numpy())
    found = [np.zeros(0)]
    for group in byte_groups(texts, SCORED_BYTES):
        scores = np.zeros(len(group))
        for codes, owners in byte_strings(group, SCORED_BYTES):
            scores += np.bincount(owners, chances.of(codes), len(group))
        found.append(scores)
    return np.concatenate(found)


def word_scores(texts: pa.ChunkedArray, facts: pa.Table, smooth: float) -> tuple[list[int], list[int], list[float]]:
    """For each text its words, those seen in training, and the sum of their smoothed log10 frequencies.

    ``facts`` holds each ``word`` with its ``total`` in training.
    """
    totals = facts["total"].drop_null().to_numpy()
    places = dict(zip(facts["word"].drop_null().to_pylist(), range(len(totals)), strict=True))
    logs = np.log10(totals + 0.5) - smooth
    n_words, n_known, scores = [], [], []
    for group in byte_groups(texts, SCORED_BYTES):
        for text in group:
            at = np.fromiter(map(places.__getitem__, words(text)), np.int64)
            n_words.append(len(at))
            n_known.append(int((totals[at] > 0).sum()))
            scores.append(float(logs[at].sum()))
    return n_words, n_known, scores


FACTS = "block bigint, word binary, code bigint, n bigint"


def _word_counts(texts: pa.ChunkedArray, trains: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Distinct words of the texts, and how often those that train have each."""
    found: Counter[bytes] = Counter()
    row = 0
    for group in byte_groups(texts, SCORED_BYTES):
        for text in group:
            own = words(text)
            found.update(own if trains[row] else dict.fromkeys(own, 0))
            row += 1
    return pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())


def _string_counts(texts: pa.ChunkedArray, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte strings of the texts, and how often those that train have each."""
    codes, counts, held, row = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, 0
    for group in byte_groups(texts, STRING_BYTES):
        for strings, owners in byte_strings(group):
            # The lowest bit says whether the text trains, so one sort serves both kinds.
            strings = strings << 1 | trains[row + owners]
            strings.sort()
            first = np.flatnonzero(np.diff(strings >> 1, prepend=-1))
            codes.append(strings[first] >> 1)
            counts.append(np.add.reduceat(strings & 1, first))
            held += len(first)
            if held > HELD_STRINGS:
                code, n = _summed(np.concatenate(codes), np.concatenate(counts))
                codes, counts, held = [code], [n], 0
        row += len(group)
    return _summed(np.concatenate(codes), np.concatenate(counts))


def _block_facts(table: pa.Table) -> pa.Table:
    """Distinct words and byte strings of one block with their counts in its training texts."""
    # One after the other, so that the objects of all words are gone before strings are counted.
    trains = table["trains"].to_numpy()
    word, n_word = _word_counts(table["text"], trains)
    code, n_code = _string_counts(table["text"], trains)
    return pa.table({
        "block": pa.array(np.full(len(word) + len(code), table["block"][0].as_py(), np.int64)),
        "word": pa.chunked_array([word, pa.nulls(len(code), pa.binary())]),
        "code": pa.chunked_array([pa.nulls(len(word), pa.int64()), pa.array(code)]),
        "n": pa.chunked_array([n_word, pa.array(n_code)]),
    })


def byte_probabilities(counts: DataFrame) -> DataFrame:
    """Log10 probability ``chance`` of the last byte of each string ``code``, given those before it.

    ``counts`` has every string seen in training with its count ``n``, and those asked
    for besides with 0. Strings that share the last context bytes are worked on
    together, so a group holds what can follow a pair of bytes, not a share of the texts.
    """
    pairs = np.zeros(65536, np.int64)
    for r in counts.groupBy(F.col("code").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).collect():
        pairs[r.pair] = r.n
    tail = F.shiftright("code", 8).bitwiseAND((1 << 8 * SHARED_ORDERS) - 1)
    return counts.groupBy(F.pmod(F.xxhash64(tail), F.lit(GROUPS)).alias("group")).applyInArrow(_predicted(pairs), "code bigint, chance float")


def score_texts(texts: DataFrame) -> DataFrame:
    """Score each row of ``texts`` (``id``, ``text``, ``trains``): one row per input row.

    ``score`` is the log10 probability of the whole text, its end included, by
    prediction by partial matching with contexts of up to ORDER bytes, learned from
    the rows that train. ``base_score`` adds up the smoothed log10 frequencies of the words
    and of the end; ``n_tokens`` counts them, ``n_known`` those found in
    training and ``train_tokens`` all tokens trained on. Null texts are empty.
    Without training rows every word counts 0 and every byte is equally likely.

    Counts of words and byte strings are exact, and never gathered in one place:
    texts are dealt into blocks of bounded size, each block's distinct words and
    strings are counted and joined with their totals or probabilities, and
    these go back to the block.
    """
    rows = texts.select("id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.coalesce("trains", F.lit(False)).alias("trains"))
    size = rows.agg(F.sum(F.octet_length("text") + 200), F.count_if("trains")).first()
    blocks, ends = 1 + (size[0] or 0) // BLOCK_BYTES, size[1] or 0
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)))
    local = written(dealt.groupBy("block").applyInArrow(_block_facts, FACTS), "block-facts")
    local_words, local_strings = local.where("word is not null"), local.where("code is not null")
    totals = written(local_words.groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    counts = written(local_strings.groupBy("code").agg(F.sum("n").alias("n")), "string-counts")
    chances = written(byte_probabilities(counts), "string-probabilities")
    known = totals.where("total > 0").agg(F.count("*"), F.sum("total")).first()
    tokens = (known[1] or 0) + ends
    smooth = math.log10(tokens + 0.5 * (known[0] + (ends > 0) + 1))
    end_score = math.log10(ends + 0.5) - smooth

    def score(table: pa.Table, facts: pa.Table) -> pa.Table:
        # One after the other, so that the look-up tables of words and strings are never held together.
        n_words, n_known, base_scores = word_scores(table["text"], facts, smooth)
        scores = string_scores(table["text"], facts)
        return pa.table({
            "id": table["id"],
            "n_tokens": pa.array(n_words, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "base_score": pa.array(base_scores, pa.float64()),
            "score": pa.array(scores),
        })

    # Stored, so that the joins' shuffle files are gone before the texts are dealt out again.
    facts = written(local_words.join(totals, "word").select("block", "word", "total").unionByName(
        local_strings.join(chances, "code").select("block", "code", "chance"), allowMissingColumns=True
    ), "block-probabilities")
    scored = dealt.groupBy("block").cogroup(facts.groupBy("block")).applyInArrow(
        score, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    # Each text has one end besides its words.
    return scored.select(
        "id",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        (F.col("base_score") + end_score).alias("base_score"),
        "score",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every whole text of ``documents``; a fifth is held out of training."""
    documents = load_table(spark, sf_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 5) == 1
    scored = score_texts(documents.select(F.col("doc_id").alias("id"), "text", (~held_out).alias("trains")))
    return scored.select(
        F.col("id").alias("doc_id"),
        F.coalesce(id_fold(F.col("id"), 5) == 1, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
