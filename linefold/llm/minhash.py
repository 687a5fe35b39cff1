"""Near-duplicate documents by BagMinHash signatures and verified multiset overlap."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.scoring import byte_groups
from linefold.llm.shingles import mix, overlap, shingles
from linefold.llm.tables import shuffle_partitions
from linefold.operators.components import connected_components
from linefold.workspace import load_table, session_settings, written

SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
SLOTS = 128
#: Of two texts with the least similarity asked for, more slots differ in their last
#: two bits about once in ten thousand pairs.
MOST_DIFFERENT = 34
#: The same for longer signatures, made only of texts that have candidates.
LONG_SLOTS, LONG_DIFFERENT = 512, 107
#: Rounds in which a document is compared with the likeliest leader of its buckets only.
LEADER_ROUNDS = 3
#: Texts and bytes of shingles in one tile of a bucket.
TILE_TEXTS, TILE_BYTES = 1024, 8_000_000


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signatures [bags, slots] of multisets (elements, counts); infinite for empty ones.

    Two signatures agree in a slot with a probability equal to the weighted
    Jaccard similarity. The counts an element can have are cut into ranges
    (0, 1], (1, 2], (2, 4], (4, 8] ... Each range holds a Poisson process,
    seeded by element and range alone, whose points have a time, a slot and a
    count; an element with count w owns the points up to w. A slot keeps its
    first point's time. Points come in order of time, so an element stops as
    soon as its next point is later than every slot of its bag.
    """
    sizes = [len(elements) for elements, _ in bags]
    signature = np.full((len(bags), slots), np.inf)
    if not sum(sizes):
        return signature
    bag = np.repeat(np.arange(len(bags)), sizes)
    element, count = np.concatenate([e for e, _ in bags]), np.concatenate([c for _, c in bags])
    ranges = np.ceil(np.log2(count)).astype(int) + 1
    row = np.repeat(np.arange(len(count)), ranges)
    level = np.arange(len(row)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    width = np.where(level > 0, 1 << np.maximum(level - 1, 0), 1)
    lower = np.where(level > 0, width, 0)
    bag, count = bag[row], count[row]
    seed = mix(element[row] + mix(level.astype(np.uint64) + np.uint64(1)))
    time = np.zeros(len(row))
    turn = look = 1
    while len(time):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / width
        where = mix(seed)
        slot = (where % np.uint64(slots)).astype(np.int64)
        owned = lower + 1 + ((where >> np.uint64(20)) % width.astype(np.uint64)).astype(np.int64) <= count
        np.minimum.at(signature.reshape(-1), bag[owned] * slots + slot[owned], time[owned])
        if turn >= look:  # later points can't change anything, so looking less often only costs a few of them
            going = time < signature.max(axis=1)[bag]
            seed, time, width, lower, bag, count = (x[going] for x in (seed, time, width, lower, bag, count))
            look = turn + 1 + turn // 4
        turn += 1
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = signature.view(np.uint64)[:, : BANDS * BAND_ROWS].reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(3) + bits[:, :, k])
    return keys.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """Two bits of each slot, 32 slots in a 64-bit number."""
    bits = (mix(signature.view(np.uint64)) >> np.uint64(62)).reshape(len(signature), -1, 32)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 2, dtype=np.uint64), axis=2).view(np.int64)


def different_slots(a: str, b: str, slots: int = SLOTS) -> Column:
    """How many slots differ between two sketch columns (array<bigint>)."""
    total = F.lit(0)
    for k in range(slots // 32):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        total += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(0x5555555555555555))
    return total


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for group in byte_groups(batch.column("text")):
            signature = bag_signatures([shingles(text) for text in group])
            keys = band_keys(signature)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(group) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1)))
            empty = np.isinf(signature[:, 0])
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(row, len(group)),
                pa.array([hashlib.sha256(text).digest()[:16] for text in group], pa.binary(), mask=empty),
                bands,
                pa.array(list(sketches(signature)), pa.list_(pa.int64())),
            ], ["id", "digest", "bands", "sketch"])
            row += len(group)


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for group in byte_groups(batch.column("text")):
            found = [shingles(text) for text in group]
            bags = [np.repeat(elements, counts).astype(np.uint32).tobytes() for elements, counts in found]
            sketch = sketches(bag_signatures(found, LONG_SLOTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(row, len(group)), pa.array(bags, pa.binary()), pa.array(list(sketch), pa.list_(pa.int64()))],
                ["id", "bag", "sketch"],
            )
            row += len(group)


def _verify(threshold: float):
    def bag(value: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.frombuffer(value.as_buffer(), np.uint32), return_counts=True)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [overlap(bag(x), bag(y)) >= threshold for x, y in zip(batch.column("bag1"), batch.column("bag2"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return verify


class Tile:
    """Some texts of a bucket: their ids, classes, signatures and shingles."""

    def __init__(self, rows: pa.ListScalar):
        self.ids, self.classes = (rows.values.field(c).to_numpy() for c in ("id", "class"))
        self.sketches, self.bands = (
            np.stack([x.values.to_numpy() for x in rows.values.field(c)]) for c in ("sketch", "bands")
        )
        self.bags = [np.unique(np.frombuffer(b.as_buffer(), np.uint32), return_counts=True) for b in rows.values.field("bag")]

    def near(self, other: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Pairs in different classes that the signatures don't rule out, the likeliest first."""
        odd_bits = np.int64(0x5555555555555555)
        differ = np.zeros((len(self.ids), len(other.ids)), np.int32)
        for k in range(self.sketches.shape[1]):
            x = self.sketches[:, k, None] ^ other.sketches[:, k]
            differ += np.bitwise_count((x | (x >> 1)) & odd_bits)
        i, j = np.nonzero((differ <= LONG_DIFFERENT) & (self.classes[:, None] != other.classes))
        order = np.argsort(differ[i, j], kind="stable")
        return i[order], j[order]


def _tile_links(threshold: float):
    """A spanning set of the links between two tiles of a bucket, each verified on the whole multisets."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = Tile(batch.column("rows1")[row])
                same = batch.column("t1")[row] == batch.column("t2")[row]
                y = x if same else Tile(batch.column("rows2")[row])
                i, j = x.near(y)
                # A pair with several buckets in common is taken in the first of them.
                shared = (x.bands[i] == y.bands[j]).argmax(axis=1)
                own = x.bands[i, shared] == batch.column("bucket")[row].as_py()
                if same:
                    own &= i < j
                parent: dict[int, int] = {}
                a, b = [], []
                for p, q in zip(i[own].tolist(), j[own].tolist(), strict=True):
                    first, second = _root(parent, int(x.classes[p])), _root(parent, int(y.classes[q]))
                    if first != second and overlap(x.bags[p], y.bags[q]) >= threshold:
                        parent[first] = second
                        a.append(x.ids[p])
                        b.append(y.ids[q])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def _root(parent: dict[int, int], node: int) -> int:
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node


def links_between_classes(members: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join texts of different classes within a bucket.

    ``members`` has ``bucket``, ``id``, ``class``, ``sketch``, ``bands`` and
    ``bag``. All texts of a bucket are compared, tile by tile: a large bucket
    is dealt into tiles of bounded size whose pairs spread over many tasks, and
    each returns at most one link for every text in it, never all pairs.
    """
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum(F.octet_length("bag")) / TILE_BYTES)).alias("tiles")
    )
    tiles = (
        members.join(sizes, "bucket")
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
        .groupBy("bucket", "tile")
        .agg(F.collect_list(F.struct("id", "class", "sketch", "bands", "bag")).alias("rows"))
    )
    tiles = written(tiles, "bucket-tiles")
    first, second = (tiles.withColumnsRenamed({"tile": f"t{k}", "rows": f"rows{k}"}) for k in (1, 2))
    pairs = first.join(second, "bucket").where("t1 <= t2").repartition(shuffle_partitions(tiles), "bucket", "t1", "t2")
    with session_settings(members.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        return written(pairs.mapInArrow(_tile_links(threshold), "a bigint, b bigint"), "verified")


def near_duplicate_documents(documents: DataFrame, id_col: str, text_col: str, threshold: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicates: ``id``, ``class_id`` (smallest id of the class), ``kept`` (id = class_id).

    Two texts are linked if the multisets of their five-word shingles have a
    weighted Jaccard similarity of at least ``threshold``; a class is
    everything connected by links. Equal texts count as one. Texts that agree
    in a band of their signatures are candidates unless the signatures as a whole
    rule it out, and each link is verified on the whole multisets (of 32-bit
    shingle numbers). Rather than all pairs of a bucket, documents are first
    compared with the likeliest of their buckets' leaders, for a few rounds; only
    buckets that then still hold several classes are compared as a whole, in tiles.

    Null texts, texts without words and rows without an id are alone. Texts of
    one to four words match only texts with the same words. Rows that repeat
    an id share a class. Bands and limits of the signatures are made for a similarity
    of 0.8 and would miss pairs below it, so lower thresholds are refused.
    """
    if threshold < SIMILARITY:
        raise ValueError(f"threshold must be at least {SIMILARITY}, not {threshold}")
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = written(
        rows.where("id is not null").mapInArrow(_sign, "id bigint, digest binary, bands array<bigint>, sketch array<bigint>"), "signatures"
    )
    texts = signed.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    texts = written(texts, "distinct-texts")
    member = texts.select(F.col("first").alias("id"), "sketch", F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    member = written(member.join(shared, "bucket"), "buckets")
    bags = written(rows.join(member.select("id").distinct(), "id").mapInArrow(_shingle, "id bigint, bag binary, sketch array<bigint>"), "shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        first = bags.select(F.col("id").alias("a"), F.col("bag").alias("bag1"))
        second = bags.select(F.col("id").alias("b"), F.col("bag").alias("bag2"))
        both = pairs.join(first, "a").join(second, "b").select("a", "b", "bag1", "bag2")
        return written(both.mapInArrow(_verify(threshold), "a bigint, b bigint"), "verified")

    links = None
    classed = member.withColumn("class", F.col("id"))
    for turn in range(LEADER_ROUNDS + 1):
        one = F.struct("id", "class", "sketch")
        mixed = classed.groupBy("bucket").agg(
            F.min("class").alias("low"), F.max("class").alias("high"), F.min_by(one, F.xxhash64("id", "bucket", F.lit(turn))).alias("leader")
        ).where("low < high")
        if turn < LEADER_ROUNDS:
            led = mixed.select("bucket", F.col("leader.id").alias("b"), F.col("leader.class").alias("other"), F.col("leader.sketch").alias("theirs"))
            near = classed.join(led, "bucket").where("class <> other").withColumn("differ", different_slots("sketch", "theirs"))
            pairs = near.where(F.col("differ") <= MOST_DIFFERENT).groupBy(F.col("id").alias("a")).agg(F.min_by("b", F.struct("differ", "b")).alias("b"))
            found = verified(written(pairs, "candidates"))
        else:
            left = classed.join(mixed.select("bucket"), "bucket").select("id", "bucket", "class")
            found = links_between_classes(left.join(bags, "id").join(texts.select(F.col("first").alias("id"), "bands"), "id"), threshold)
        links = found if links is None else links.unionByName(found)
        classes = written(connected_components(links), "classes")
        classed = member.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
            "id", "bucket", "sketch", F.coalesce("component", "id").alias("class")
        )
    of_text = texts.select("digest", "first").join(classes, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("class_id")
    )
    found = signed.select("id", "digest").join(of_text, "digest", "left").groupBy("id").agg(F.min(F.coalesce("class_id", "id")).alias("class_id"))
    return rows.select("id").join(found, "id", "left").withColumn("kept", F.col("class_id").eqNullSafe(F.col("id")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes over every whole text of ``documents``."""
    return near_duplicate_documents(load_table(spark, sf_dir, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate class, one with the smallest id.

    Rows are judged by their own text, also where several share an id: copies
    go, different texts stay. Rows without an id all stay, and null and empty
    texts are nobody's copies. Columns may have any names. A row is known by a 64-bit
    hash, of which ten billion rows are expected to share about three.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    keyed = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text", key.alias("key"))
    found = near_duplicate_documents(keyed, "key", "text").select(F.col("id").alias("key"), "class_id")
    keys = keyed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    classes = keys.join(found.distinct(), "key").groupBy("class_id")
    first = classes.agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key", F.lit(True).alias("leads"))
    judged = written(keys.join(first, "key", "left").select("key", "n", F.coalesce("leads", F.lit(False)).alias("leads")), "judged-rows")
    rows = keyed.select("row", "key")
    single = rows.join(judged.where("not leads or n > 1"), "key", "left_anti")
    repeated = rows.join(judged.where("leads and n > 1"), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select("row.*")
