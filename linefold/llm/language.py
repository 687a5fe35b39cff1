"""Language of texts, word by word, with spans for texts that mix languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.characters import code_points, is_long, lower_table, script_table, text_groups, word_parts
from linefold.llm.tables import id_fold
from linefold.workspace import load_table

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Cost of changing the language between two words, in natural log units.
SWITCH = 12.0
#: Share of a language's letters from which it is a candidate for a script.
SCRIPT_SHARE = 0.001
#: What a word loses in a language that doesn't use its script.
WRONG_SCRIPT = 50.0
PREDICTION = "struct<lang string, score double, spans array<struct<start int, length int, lang string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each hashed letter triple, and the scripts, by language."""

    languages: list[str]
    triples: np.ndarray  # float32 [BUCKETS, languages]
    scripts: np.ndarray  # bool [256, languages]


def letter_triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of letters, the hash of each with its neighbours, and first letters of words.

    A word is a run of letters of one script; beyond its ends stands a zero.
    """
    scripts = script_table()[codes]
    at = np.flatnonzero(scripts)
    if not len(at):
        return at, at, at
    low, script = lower_table()[codes[at]], scripts[at]
    new = np.concatenate([[True], (np.diff(at) > 1) | (script[1:] != script[:-1])])
    before, after = np.concatenate([[0], low[:-1]]).astype(np.uint32), np.concatenate([low[1:], [0]]).astype(np.uint32)
    before[new] = 0
    after[np.concatenate([new[1:], [True]])] = 0
    mixed = before * np.uint32(0x9E3779B1) ^ low * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)
    return at, ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16), np.flatnonzero(new)


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        row = 0
        for texts in text_groups(batch.column("text")):
            own = langs[row : row + len(texts)]
            row += len(texts)
            if is_long(texts):
                pieces = ((own[0], [part]) for part in word_parts(texts[0]))
            else:
                pieces = ((lang, [t for t, x in zip(texts, own, strict=True) if x == lang]) for lang in set(own))
            for lang, piece in pieces:
                codes, _ = code_points(piece)
                at, triples, _ = letter_triples(codes)
                into = counts.setdefault(lang, np.zeros(BUCKETS + 256, np.int64))
                into[:BUCKETS] += np.bincount(triples, minlength=BUCKETS)
                into[BUCKETS:] += np.bincount(script_table()[codes[at]], minlength=256)
    for lang, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(found[seen])], ["lang", "feature", "n"]
        )


def train_languages(examples: DataFrame, text_col: str, lang_col: str) -> LanguageModel:
    """Learn from every row with a text and a language.

    What reaches the driver is one count per language and feature, at most
    65,792 for each language, however many texts there are.
    """
    rows = examples.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    found = rows.mapInArrow(_count_letters, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(found["lang"].to_pylist(), dtype=object)
    languages = sorted(set(langs))
    counts = np.zeros((BUCKETS + 256, len(languages)))
    place = {lang: k for k, lang in enumerate(languages)}
    counts[found["feature"].to_numpy(), [place[x] for x in langs]] = found["n"].to_numpy()
    triples, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    return LanguageModel(
        languages,
        np.log(triples / triples.sum(axis=0)).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1),
    )


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word that maximises the scores less the cost of switches."""
    total = scores.sum(axis=0)
    best = int(total.argmax())
    # With n switches at most n + 1 stretches are in other languages, two for the first
    # switch. Where no stretch gains half a switch, staying with the best language is optimal.
    gain = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    lowest = np.minimum(np.minimum.accumulate(np.vstack([np.zeros(gain.shape[1]), gain[:-1]]), axis=0), 0)
    if (gain - lowest).max() <= switch / 2:
        return np.full(len(scores), best)
    search = PathSearch(scores.shape[1], switch)
    search.extend(scores)
    return search.path()


class PathSearch:
    """Viterbi search over words that arrive in parts; keeps a bit per word and language."""

    def __init__(self, languages: int, switch: float):
        self.value = np.zeros(languages)
        self.switch = switch
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []

    def extend(self, scores: np.ndarray) -> None:
        """Add the scores of the next words."""
        tops, moved = np.empty(len(scores), np.int16), np.empty(scores.shape, bool)
        value = self.value
        for t in range(len(scores)):
            tops[t] = top = int(value.argmax())
            moved[t] = value[top] - self.switch > value
            value = np.where(moved[t], value[top] - self.switch, value) + scores[t]
        self.value = value
        self.steps.append((tops, np.packbits(moved, axis=1)))

    def path(self) -> np.ndarray:
        """The best language of every word so far."""
        parts, lang = [], int(self.value.argmax())
        for tops, packed in reversed(self.steps):
            moved = np.unpackbits(packed, axis=1, count=len(self.value))
            part = np.empty(len(tops), np.int16)
            for t in range(len(tops) - 1, -1, -1):
                part[t] = lang
                if moved[t, lang]:
                    lang = int(tops[t])
            parts.append(part)
        return np.concatenate(parts[::-1])


def word_scores(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score of each word in each language, its first character and number of letters, and where texts begin."""
    codes, begins = code_points(texts)
    at, triples, words = letter_triples(codes)
    if not len(at):
        return np.zeros((0, len(model.languages)), np.float32), at, at, begins
    scores = np.add.reduceat(model.triples[triples], words, axis=0)
    candidates = model.scripts[script_table()[codes[at[words]]]]
    scores -= np.where(candidates | ~candidates.any(axis=1, keepdims=True), 0, WRONG_SCRIPT).astype(np.float32)
    return scores, at[words], np.diff(np.append(words, len(at))), begins


def describe(path: np.ndarray, starts: np.ndarray, letters: np.ndarray, end: int, languages: list[str]) -> dict:
    """Main language, its share and the spans of a text that is ``end`` characters long."""
    share = np.bincount(path, letters, len(languages))
    lang = int(share.argmax())
    turns = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1])
    edges = np.append(starts[turns], end)
    spans = [
        {"start": int(a), "length": int(b - a), "lang": languages[path[t]]}
        for t, a, b in zip(turns, edges, edges[1:], strict=False)
    ]
    return {"lang": languages[lang], "score": float(share[lang] / share.sum()), "spans": spans}


def _label(texts: list[str | None], model: LanguageModel) -> Iterator[dict]:
    nothing = {"lang": UNKNOWN, "score": 0.0, "spans": []}
    if not model.languages:
        yield from (nothing for _ in texts)
        return
    if is_long(texts):
        yield _label_in_parts(texts[0], model) or nothing
        return
    scores, starts, letters, begins = word_scores(texts, model)
    firsts = np.searchsorted(starts, begins)
    for k in range(len(texts)):
        own = slice(firsts[k], firsts[k + 1])
        if own.start == own.stop:
            yield nothing
            continue
        path = best_path(scores[own], SWITCH)
        yield describe(path, starts[own] - begins[k], letters[own], begins[k + 1] - 1 - begins[k], model.languages)


def _label_in_parts(text: str, model: LanguageModel) -> dict | None:
    """The same for one long text, holding the scores of one part at a time."""
    search, starts, letters, offset = PathSearch(len(model.languages), SWITCH), [], [], 0
    for part in word_parts(text):
        scores, own_starts, own_letters, _ = word_scores([part], model)
        search.extend(scores)
        starts.append(own_starts + offset)
        letters.append(own_letters.astype(np.int32))
        offset += len(part)
    starts = np.concatenate(starts)
    return describe(search.path(), starts, np.concatenate(letters), len(text), model.languages) if len(starts) else None


def language_of(text: Column, model: LanguageModel) -> Column:
    """The main language of a text, its share of the letters, and the spans of each language.

    A word's script leaves only the languages that use it as candidates; the
    spans are the cheapest labelling of the words when each change of language
    has a price. Offsets and lengths are in code points. A text that is null or has no
    letter, and any text when nothing was learned, is ``und`` with score 0. On a
    tie the language first in alphabetical order wins.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def label(texts: pa.Array) -> pa.Array:
        rows = [row for group in text_groups(texts) for row in _label(group, shared.value)]
        return pa.array(rows, LABEL_TYPE)

    return label(text)


LABEL_TYPE = pa.struct([
    ("lang", pa.string()),
    ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())]))),
])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every text of ``documents``; a fifth is held out of training."""
    documents = load_table(spark, sf_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = train_languages(documents.where(~held_out), "text", "lang")
    return documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def keep_identified(spark: SparkSession, documents: DataFrame, sf_dir: str, least_share: float = 0.5) -> DataFrame:
    """Documents whose text is at least half in one known language.

    Rejects texts without letters, null and empty ones among them, and texts of
    which no language holds ``least_share`` of the letters.
    """
    model = train_languages(documents, "text", "lang")
    found = documents.select(F.struct(*documents.columns).alias("row"), language_of(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_share)).select("row.*")
