"""Passages that documents repeat from earlier ones, found by prefix doubling."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linefold.llm.scoring import byte_groups
from linefold.llm.shingles import mix
from linefold.workspace import load_table, written

LENGTH = 50
#: Length of the inner strings by which repeated passages find each other; a power of two below LENGTH.
INNER = 16
BUCKET_BYTES = 8_000_000
#: Texts worked on at a time, small enough for the processor's cache, and names sent on at a time.
GROUP_BYTES = 250_000
PACK_NAMES = 500_000


def doubled_names(data: np.ndarray, length: int, names: np.ndarray | None = None, known: int = 1) -> np.ndarray:
    """A 64-bit name (rank) for the string of ``length`` bytes that starts at each position.

    The name of a string is made from those of its first and last part, which
    are each up to half as long again: 1, 2, 4, 8 ... bytes. ``names`` may hold
    those for ``known`` bytes. Equal strings have equal names.
    """
    if names is None:
        names = mix(np.arange(1, 257, dtype=np.uint64))[data]
    while known < length:
        step = min(known, length - known)
        if len(names) <= step:
            return names[:0]
        # Another factor at each length; the parts stay in order.
        factor = np.uint64(0x9E3779B97F4A7C17 + (known + step << 32))
        first = names[:-step] * factor
        first += names[step:]
        names = first
        known += step
    return names


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position on."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    return values


class Runs:
    """The windows of LENGTH bytes in some texts, in runs that share their lowest inner string.

    Which inner string that is depends on the window's bytes alone, so equal
    windows always lie in runs with the same one. All windows of a run hold the
    same occurrence of it. ``span`` names all the bytes under a run, by the names
    of its first and last window and its length.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        starts = ends - [len(t) for t in texts]
        self.strings = doubled_names(data, INNER)
        self.doubles = doubled_names(data, 2 * INNER, self.strings, INNER)
        self.windows = doubled_names(data, LENGTH, self.doubles, 2 * INNER)
        self.starts, self.ends = starts, ends
        self.text = self.first = self.last = np.zeros(0, np.int64)
        self.inner = self.span = np.zeros(0, np.uint64)
        if not len(self.windows):
            return
        lowest = lowest_within(self.strings, LENGTH - INNER + 1)
        # A run ends where the lowest string changes or is left behind, and before the first window that leaves its text.
        changes = np.flatnonzero((lowest[1:] != lowest[:-1]) | (self.strings[: len(lowest) - 1] == lowest[:-1])) + 1
        begins = np.unique(np.concatenate([[0], changes, starts, np.maximum(ends - LENGTH + 1, starts)]))
        begins = begins[begins < len(lowest)]
        last = np.append(begins[1:], len(lowest)) - 1
        text = np.searchsorted(ends, begins, "right")
        inside = begins + LENGTH <= ends[text]
        self.first, self.last, self.text = begins[inside], last[inside], text[inside]
        self.inner = lowest[self.first]
        size = (self.last - self.first).astype(np.uint64)
        self.span = mix(self.windows[self.first] * np.uint64(3) + mix(self.windows[self.last] + size))

    def sides(self) -> np.ndarray:
        """For each run, 32 bits of the names of the double strings that end and begin with its inner one.

        Every window holds one of the two whole, so runs with a window in common
        agree in one. A double string that no window of the run holds counts for
        nothing: the span stands in its place.
        """
        at, open_ = self.last.copy(), np.arange(len(self.last))
        while len(open_):
            open_ = open_[self.strings[at[open_]] != self.inner[open_]]
            at[open_] += 1
        before = np.where(self.first <= at - INNER, self.doubles[np.maximum(at - INNER, 0)], self.span)
        after = np.where(self.last + LENGTH >= at + 2 * INNER, self.doubles[np.minimum(at, len(self.doubles) - 1)], self.span)
        return (np.column_stack([before, after]) >> np.uint64(32)).astype(np.uint32)


PACKED = "bucket int, sides binary, names binary, ids binary"
FOUND = "id bigint, name bigint, settled boolean"


def _side_by_side(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """An order that brings equal keys together, and equal ids within them.

    It sorts by 32 bits of each, 16 at a time, which numpy does without
    comparing. Different values that agree in those bits may lie mixed, so an
    equal pair can rarely come up twice.
    """
    order = np.arange(len(ids))
    for half in (ids, ids >> 16, keys, keys >> 16):
        order = order[np.argsort(half[order].astype(np.uint16), kind="stable")]
    return order


def _pack(parts: list[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of names for the exchange, one for each bucket, from arrays of groups, names, ids and sides.

    Of equal names only the smallest id competes with other tasks' (a name
    that very many documents share stays small); the others are already
    known to repeat it and pass through negative buckets.
    """
    if not parts:
        return
    groups, names, ids, sides = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = _side_by_side(ids, names)
    groups, names, ids, sides = groups[order], names[order], ids[order], sides[order]
    first = np.concatenate([[True], names[1:] != names[:-1]])
    later = ids > np.minimum.reduceat(ids, np.flatnonzero(first))[np.cumsum(first) - 1]
    kept = np.flatnonzero(first | np.concatenate([[True], ids[1:] != ids[:-1]]))
    groups, names, ids, sides, later = groups[kept], names[kept], ids[kept], sides[kept], later[kept]
    target = (groups % np.uint64(buckets)).astype(np.int64)
    target[later] = -1 - target[later]
    order = _side_by_side(ids, target)
    target, names, ids, sides = target[order], names[order], ids[order], sides[order]
    edges = np.append(np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])), len(target))
    rows = [
        (int(target[a]), b"" if target[a] < 0 else sides[a:b].tobytes(), names[a:b].tobytes(), ids[a:b].tobytes())
        for a, b in zip(edges[:-1], edges[1:], strict=True)
    ]
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    yield pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], ["bucket", "sides", "names", "ids"]
    )


def _packed(parts: Iterator[tuple[np.ndarray, ...]], buckets: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > PACK_NAMES:
            yield from _pack(held, buckets)
            held, size = [], 0
    yield from _pack(held, buckets)


def _contested(side: np.ndarray, names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether others that agree in ``side`` have another name and another id."""
    order = np.argsort(side, kind="stable")
    first = np.concatenate([[True], np.diff(side[order]) != 0])
    begins, mixed = np.flatnonzero(first), True
    for values in (names[order], ids[order]):
        mixed &= np.minimum.reduceat(values, begins) < np.maximum.reduceat(values, begins)
    found = np.zeros(len(order), bool)
    found[order] = mixed[np.cumsum(first) - 1]
    return found


def _compare(table: pa.Table) -> pa.Table:
    """Names of one bucket: which ids repeat a name of a smaller id, and which must look closer.

    ``settled`` is true where a smaller id has the same name. It is false for
    the first holder of a name if other names from other ids agree with it in
    one of its sides: parts of what is under the name may still be found there.
    """
    sides, names, ids = (
        np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("sides", np.uint32), ("names", np.int64), ("ids", np.int64))
    )
    if table["bucket"][0].as_py() < 0:
        return pa.table({"id": ids, "name": names, "settled": np.ones(len(ids), bool)})
    order = np.lexsort((ids, names))
    sides, names, ids = sides.reshape(len(ids), -1)[order], names[order], ids[order]
    first = np.concatenate([[True], names[1:] != names[:-1]])
    settled = ids > ids[np.flatnonzero(first)[np.cumsum(first) - 1]]
    told = settled.copy()
    for side in sides.T:
        told |= _contested(side, names, ids)
    return pa.table({"id": ids[told], "name": names[told], "settled": settled[told]})


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Runs]]:
    """Row number of the first text, ids and runs of a few texts at a time."""
    ids, row = batch.column("id").to_numpy(), 0
    for texts in byte_groups(batch.column("text"), GROUP_BYTES):
        yield row, ids[row : row + len(texts)], Runs(texts)
        row += len(texts)


def _all_runs(buckets: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((r.inner, r.span.view(np.int64), ids[r.text], r.sides()) for batch in batches for _, ids, r in _groups(batch) if len(r.first))
        return _packed(parts, buckets)

    return runs


def _open_windows(buckets: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for row, ids, found in _groups(batch):
                pick = _among(found, [batch.column("open")[row + k].values.to_numpy() for k in range(len(ids))])
                size = found.last[pick] - found.first[pick] + 1
                at = np.repeat(found.first[pick] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                if len(at):
                    names = found.windows[at]
                    yield names, names.view(np.int64), np.repeat(ids[found.text[pick]], size), np.zeros((len(names), 0), np.uint32)

    return lambda batches: _packed(parts(batches), buckets)


def _held(names: list[np.ndarray], values: np.ndarray, text_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Positions of the ``values`` that are among the names given for their text.

    A table of the names' lowest bits rules out most values before the search.
    """
    given = np.concatenate([np.zeros(0, np.int64), *names]).view(np.uint64)
    if not len(given):
        return np.zeros(0, np.int64)
    bits = np.uint64((1 << 18) - 1)
    seen = np.zeros(1 << 18, bool)
    seen[given & bits] = True
    maybe = np.flatnonzero(seen[values & bits])
    salts = mix(np.arange(1, len(names) + 1, dtype=np.uint64))
    own = np.sort(given ^ np.repeat(salts, [len(n) for n in names]))
    wanted = values[maybe] ^ salts[text_of(maybe)]
    return maybe[own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted]


def _among(runs: Runs, names: list[np.ndarray]) -> np.ndarray:
    """Runs whose span is among the names given for their text."""
    return _held(names, runs.span, lambda at: runs.text[at])


def covered_spans(texts: list[bytes], names: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, start and end of each maximal stretch under the runs or windows named for it."""
    found = Runs(texts)
    runs = _among(found, names)
    single = _held(names, found.windows, lambda at: np.searchsorted(found.ends, at, "right"))
    single = single[single + LENGTH <= found.ends[np.searchsorted(found.ends, single, "right")]]
    size = int(found.ends[-1]) + 1
    opened = np.bincount(np.concatenate([found.first[runs], single]), minlength=size)
    closed = np.bincount(np.concatenate([found.last[runs], single]) + LENGTH, minlength=size)
    covered = np.cumsum(opened - closed)[:-1] > 0
    # A stretch ends with its text, also where the next text begins with another.
    filled = found.ends > found.starts
    begins, ends = covered.copy(), covered.copy()
    begins[1:] &= ~covered[:-1]
    ends[:-1] &= ~covered[1:]
    begins[found.starts[filled]] = covered[found.starts[filled]]
    ends[found.ends[filled] - 1] = covered[found.ends[filled] - 1]
    spans = np.column_stack([np.flatnonzero(begins), np.flatnonzero(ends) + 1])
    edges = np.append(np.searchsorted(spans[:, 0], found.starts), len(spans))
    return [spans[a:b] - start for a, b, start in zip(edges[:-1], edges[1:], found.starts, strict=True)]


def _whole_characters(part: bytes) -> bytes:
    return part.decode("utf-8", "ignore").encode()


def _remove(batches: Iterator[pa.RecordBatch], whole_characters: bool = False) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    for batch in batches:
        texts, repeated = batch.column("text"), batch.column("repeated")
        kept: list = texts.to_pylist()
        spans: list = [[] for _ in kept]
        rows = np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False))
        done = 0
        for group in byte_groups(texts.take(pa.array(rows)), GROUP_BYTES):
            own = rows[done : done + len(group)].tolist()
            done += len(group)
            for row, data, cuts in zip(own, group, covered_spans(group, [repeated[r].values.to_numpy() for r in own]), strict=True):
                edges = [0, *cuts.ravel().tolist(), len(data)]
                left = (data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                kept[row] = b"".join(map(_whole_characters, left) if whole_characters and len(cuts) else left)
                spans[row] = [{"start": a, "length": b - a} for a, b in cuts.tolist()]
        yield batch.drop_columns(["repeated"]).append_column("kept", pa.array(kept, pa.binary())).append_column("spans", pa.array(spans, span))


def remove_repeats(
    documents: DataFrame, id_col: str, text_col: str, carry: tuple[str, ...] = (), whole_characters: bool = False
) -> DataFrame:
    """Remove every byte under a 50-byte string that also starts in a document with a smaller id.

    Returns one row per input row: ``id``, ``text`` (UTF-8 bytes), ``kept``
    (what remains), ``spans`` (start and length of each stretch removed) and
    ``row``, a struct of the input columns named in ``carry``.
    With ``whole_characters`` what remains of a character that was cut goes too.
    Strings are judged on the input and never cross documents. Null texts are
    empty. Rows without an id stay whole and count for no other; rows that
    repeat an id are one document.

    Each position gets a name (its rank among strings of one length) for 1, 2,
    4 ... 50 bytes, made from two names at a growing offset. Rather than one row for
    every position and length, Spark compares runs of neighbouring windows that share
    their lowest 16-byte name. A run that a smaller document holds as a whole is
    settled. A run that agrees with no other document in 32 bytes around that name has no
    window in common with any and drops out. Only the rest compares its windows one by one.
    """
    rows = documents.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
        *([F.struct(*carry).alias("row")] if carry else []),
    )
    usable = rows.select("id", "text").where("id is not null")
    buckets = 1 + (usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    packed = usable.mapInArrow(_all_runs(buckets), PACKED)
    runs = written(packed.groupBy("bucket").applyInArrow(_compare, FOUND), "repeated-runs")
    undecided = runs.where("not settled").groupBy("id").agg(F.collect_set("name").alias("open"))
    windows = written(
        usable.join(undecided, "id").mapInArrow(_open_windows(buckets), PACKED).groupBy("bucket").applyInArrow(_compare, FOUND),
        "repeated-windows",
    )
    repeated = runs.where("settled").unionByName(windows.where("settled")).groupBy("id").agg(F.collect_set("name").alias("repeated"))
    removed = StructType.fromDDL("kept binary, spans array<struct<start: bigint, length: bigint>>")
    remove = functools.partial(_remove, whole_characters=whole_characters)
    return rows.join(repeated, "id", "left").mapInArrow(remove, StructType([*rows.schema, *removed]))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages removed from every whole text of ``documents``: sizes and a digest of the rest."""
    found = remove_repeats(load_table(spark, sf_dir, "documents"), "doc_id", "text")
    size = F.octet_length("text").cast("bigint")
    return found.select(
        F.col("id").alias("doc_id"),
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeats(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, less the passages that a document with a smaller id has too.

    Characters that a cut leaves incomplete go as well; ``n_chars`` follows the
    text. Null texts become empty.
    """
    others = tuple(c for c in documents.columns if c != "text")
    found = remove_repeats(documents, "doc_id", "text", others, whole_characters=True)
    rest = found.select("row.*", F.col("kept").cast("string").alias("text"))
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(documents.columns)
