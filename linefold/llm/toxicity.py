"""Toxicity of texts: a linear classifier over character n-grams scaled by their class ratios."""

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

BUCKETS = 1 << 20
ORDERS = (5, 7)
#: Labelled texts of each class that training looks at, at most.
MOST_EXAMPLES = 2500


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # float32 [BUCKETS]: coefficient times class ratio
    intercept: float


def letter_line(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in lower case, with one zero for each gap, and the text that each belongs to."""
    codes, begins = code_points(texts)
    letter = script_table()[codes] > 0
    ends = begins[1:] - 1
    keep = letter.copy()
    keep[:-1] |= letter[1:]
    keep[ends] = True
    line = np.where(letter, lower_table()[codes], 0)[keep].astype(np.uint32)
    return line, np.repeat(np.arange(len(texts)), np.add.reduceat(keep, begins[:-1]) if len(texts) else 0)


def character_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of all texts, and the text that each belongs to.

    Letters count in lower case; whatever lies between two words is one gap.
    """
    line, owner = letter_line(texts)
    line = np.concatenate([np.zeros(1, np.uint32), line])
    # An n-gram belongs to the text of its last character and starts at the gap before the text at the earliest.
    first = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
    rank = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
    buckets, owners = [], []
    for order, found in ngram_buckets(line):
        inside = rank[order - 2 :] >= order - 2
        buckets.append(found[inside])
        owners.append(owner[order - 2 :][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def ngram_buckets(line: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each order with the bucket of every n-gram of that order in a letter line."""
    mixed = line.copy()
    for order in range(2, max(ORDERS) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ line[order - 1 :] * np.uint32(0x9E3779B1)
        if order in ORDERS:
            yield order, ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(12)


def distinct_ngrams(text: str) -> np.ndarray:
    """Distinct buckets of one text, read in parts, so that memory doesn't follow its length."""
    seen = np.zeros(BUCKETS, bool)
    line = np.zeros(1, np.uint32)
    for part in word_parts(text):
        # The last letters of a part begin the n-grams that reach into the next one.
        line = np.concatenate([line[-(max(ORDERS) - 1) :], letter_line([part])[0]])
        for _, found in ngram_buckets(line):
            seen[found] = True
    return np.flatnonzero(seen).astype(np.uint32)


def fit_toxicity(rows: list[np.ndarray], toxic: np.ndarray, share: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> ToxicityModel:
    """Logistic regression on presence times the naive Bayes log-count ratio.

    ``rows`` holds each text's distinct buckets, ``share`` how many labelled
    texts each one stands for; the rarer class then counts more, by the square
    root of the classes' ratio. A ratio within twice its sampling error is
    taken as zero, so a long text doesn't add up chance.
    """
    counts = np.zeros((2, BUCKETS))
    for row, label in zip(rows, toxic, strict=True):
        counts[int(label), row] += 1
    sizes = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    if not sizes.all():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -20.0 if sizes[0] or not sizes[1] else 20.0)
    smooth = counts + 0.5
    ratio = np.log(smooth[1] / (sizes[1] + 1)) - np.log(smooth[0] / (sizes[0] + 1))
    ratio[np.abs(ratio) < 2 * np.sqrt((1 / smooth).sum(axis=0))] = 0
    used = np.flatnonzero(ratio)
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))
    picked = [column[row][column[row] >= 0] for row in rows]
    cols = np.concatenate(picked) if len(used) else np.zeros(0, int)
    at = np.repeat(np.arange(len(rows)), [len(p) for p in picked])
    values = ratio[used][cols]
    totals = np.bincount(toxic, share, 2)
    share = share / np.sqrt(totals[toxic])
    share = share / share.sum()
    beta, bias = np.zeros(len(used)), 0.0
    m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(at, values * beta[cols], len(rows)) + bias
        wrong = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        slope = np.append(np.bincount(cols, values * wrong[at], len(used)) + penalty * beta, wrong.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        beta, bias = beta - move[:-1], bias - move[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = beta * ratio[used]
    return ToxicityModel(weights, float(bias))


def score_texts(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    if is_long(texts):
        buckets = distinct_ngrams(texts[0])
        owners = np.zeros(len(buckets), int)
    else:
        buckets, owners = character_ngrams(texts)
    hit = np.flatnonzero(model.weights[buckets])
    once = np.unique(owners[hit].astype(np.int64) * BUCKETS + buckets[hit])
    margin = np.bincount(once // BUCKETS, model.weights[once % BUCKETS], len(texts)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _distinct_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for texts in text_groups(batch.column("text")):
            if is_long(texts):
                rows.append(distinct_ngrams(texts[0]).tobytes())
                continue
            buckets, owners = character_ngrams(texts)
            order = np.argsort(owners, kind="stable")
            edges = np.searchsorted(owners[order], np.arange(len(texts) + 1))
            rows += [np.unique(buckets[order[a:b]]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "buckets"])


def train_toxicity(texts: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int = MOST_EXAMPLES) -> ToxicityModel:
    """Train on at most ``most`` labelled texts of each class, picked by a hash of their id.

    Labels other than 0 and 1 and ids with contradicting labels are ignored.
    What reaches the driver is bounded by the number of buckets, not by the
    tables. With no examples of one class every text gets the other.
    """
    marked = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .where("id is not null and toxic in (0, 1)")
        .groupBy("id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("top"))
        .where("toxic = top")
        .drop("top")
    )
    totals = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    picked = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(most) for k in (0, 1)]
    examples = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(picked[0].unionByName(picked[1])), "id"
    )
    stands_for = [totals.get(k, 0) / max(min(totals.get(k, 0), most), 1) for k in (0, 1)]

    def fit(table: pa.Table) -> pa.Table:
        toxic = table["toxic"].to_numpy().astype(np.int64)
        rows = [np.frombuffer(b.as_buffer(), np.uint32) for b in table["buckets"]]
        model = fit_toxicity(rows, toxic, np.array(stands_for)[toxic])
        used = np.flatnonzero(model.weights)
        return pa.table({"bucket": pa.array([-1, *used], pa.int32()), "weight": pa.array([model.intercept, *model.weights[used]], pa.float64())})

    # The examples are bounded, so one task can hold them; the driver only gets the weights.
    found = examples.select("toxic", "text").mapInArrow(_distinct_buckets, "toxic int, buckets binary")
    learned = found.groupBy().applyInArrow(fit, "bucket int, weight double").toArrow()
    bucket, weight = learned["bucket"].to_numpy(), learned["weight"].to_numpy()
    if not len(bucket):
        return fit_toxicity([], np.zeros(0, np.int64), np.zeros(0))
    weights = np.zeros(BUCKETS, np.float32)
    weights[bucket[bucket >= 0]] = weight[bucket >= 0]
    return ToxicityModel(weights, float(weight[bucket < 0][0]))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that a text is toxic; null and empty texts get the base rate."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [score_texts(group, shared.value) for group in text_groups(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text of ``documents``; a third is held out of training."""
    documents = load_table(spark, sf_dir, "documents")
    labels = load_table(spark, sf_dir, "labels")
    model = train_toxicity(documents, labels.where(id_fold(F.col("doc_id"), 3) != 1), "doc_id", "text", "toxic")
    return documents.select(
        "doc_id",
        F.coalesce(id_fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        toxicity_of(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def drop_toxic(spark: SparkSession, documents: DataFrame, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents scored below ``threshold``, by a model of all ``labels`` over the given documents.

    Null and empty texts get the base rate and stay, unless most labelled texts are toxic.
    """
    model = train_toxicity(documents, load_table(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    return documents.where(toxicity_of(F.col("text"), model) < threshold)
