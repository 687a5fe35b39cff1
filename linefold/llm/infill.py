"""Fill-in-the-middle examples: texts cut at token boundaries and put in another order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.scoring import byte_groups
from linefold.workspace import load_table

#: What stands before the parts of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Offsets in one container.
SPAN = 1 << 16
_LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


class ArrayContainer:
    """Few offsets: the offsets themselves, in two bytes each."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.offsets[ranks].astype(np.int64)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, offsets)


class BitmapContainer:
    """Many scattered offsets: one bit for each, and how many lie before each word of 64."""

    def __init__(self, offsets: np.ndarray):
        present = np.zeros(SPAN, np.uint8)
        present[offsets] = 1
        self.words = np.packbits(present, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        inside = np.cumsum(bits, axis=1, dtype=np.uint8) > (ranks - self.before[word])[:, None]
        return word * 64 + inside.argmax(axis=1)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        lower = (np.uint64(1) << (offsets % 64).astype(np.uint64)) - np.uint64(1)
        return self.before[offsets // 64] + np.bitwise_count(self.words[offsets // 64] & lower)


class RunContainer:
    """Offsets in long rows: where each row starts, and how many offsets lie before it."""

    def __init__(self, offsets: np.ndarray):
        first = np.flatnonzero(np.diff(offsets, prepend=-2) > 1)
        self.starts, self.before = offsets[first].astype(np.uint16), first.astype(np.int32)
        self.count = len(offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run].astype(np.int64) + ranks - self.before[run]

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, offsets, "right") - 1
        end = np.append(self.before, self.count)[run + 1]
        return np.where(run < 0, 0, np.minimum(self.before[run] + offsets - self.starts[run], end))


def container(offsets: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for some ascending offsets below SPAN."""
    runs = 1 + int(np.count_nonzero(np.diff(offsets) > 1))
    sizes = {ArrayContainer: 2 * len(offsets), BitmapContainer: SPAN // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.get)(offsets)


class BoundarySet:
    """Where tokens start in texts that lie end to end, and where the last one ends.

    A token is a run of ASCII letters or any other single code point. Offsets
    count bytes. They are kept in containers of 65,536 offsets each, beside the
    number of boundaries before each container.
    """

    def __init__(self, data: bytes, starts: np.ndarray):
        self.keys, self.containers, counts = [], [], [0]
        codes = np.frombuffer(data, np.uint8)
        for key in range(len(codes) // SPAN + 1):
            own = codes[max(key * SPAN - 1, 0) : (key + 1) * SPAN]
            letter = _LETTERS[own]
            inner = _CONTINUES[own]
            inner[1:] |= letter[1:] & letter[:-1]
            boundary = ~inner[min(key, 1) :]
            low, high = np.searchsorted(starts, [key * SPAN, (key + 1) * SPAN])
            if len(codes) < (key + 1) * SPAN:
                boundary = np.append(boundary, True)
            boundary[starts[low:high] - key * SPAN] = True
            offsets = np.flatnonzero(boundary)
            if len(offsets):
                self.keys.append(key)
                self.containers.append(container(offsets))
                counts.append(counts[-1] + len(offsets))
        self.keys, self.before = np.array(self.keys), np.array(counts)

    def _each(self, at: np.ndarray, values: np.ndarray, use) -> np.ndarray:
        found = np.empty(len(values), np.int64)
        for k in np.unique(at):
            found[at == k] = use(k, values[at == k])
        return found

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Offset of the boundary with so many before it."""
        at = np.searchsorted(self.before, ranks, "right") - 1
        return self._each(at, ranks, lambda k, r: self.keys[k] * SPAN + self.containers[k].select(r - self.before[k]))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Number of boundaries before each offset, which is a boundary itself."""
        at = np.searchsorted(self.keys, offsets // SPAN)
        return self._each(at, offsets, lambda k, o: self.before[k] + self.containers[k].rank(o % SPAN))


def token_cuts(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, and the bytes before its earlier and its later cut.

    The cuts come after ``first`` and ``second`` tokens, modulo one more than there are.
    """
    edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    found = BoundarySet(b"".join(texts), edges[:-1])
    before = found.rank(edges)
    tokens = np.diff(before)
    units = np.sort([first % (tokens + 1), second % (tokens + 1)], axis=0)
    earlier, later = (found.select(before[:-1] + u) - edges[:-1] for u in units)
    return tokens, earlier, later


def _find_cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    draws = first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)
    row, parts = 0, [[np.zeros(0, np.int64)] * 3]
    for texts in byte_groups(text):
        parts.append(token_cuts(texts, *(d[row : row + len(texts)] for d in draws)))
        row += len(texts)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["tokens", "earlier", "later"])


def fill_in_middle(
    documents: DataFrame, id_col: str, text_col: str, seed: int = 1, rearranged: int = 90, suffix_first: int = 20
) -> DataFrame:
    """Each text as one training example for filling in its middle.

    Returns one row per input row: ``id``, ``text``, ``tokens``, ``form``,
    ``prefix``, ``middle``, ``suffix`` and ``output``. A text is cut before
    two of its tokens or at its end, drawn by the SHA-256 of ``seed`` and id, so
    a second run gives the same examples. Of 100 texts about ``rearranged``
    change their order; of those, ``suffix_first`` in 100 start with the
    suffix (``spm``), the others with the prefix (``psm``). The rest stay
    ``plain``, and so do empty texts and those that contain one of the marks.

    Null texts are empty. A null id draws like an empty one, and rows that
    repeat an id are cut at the same draws.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), digest.alias("digest"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (draw[2] % 100 >= rearranged), "plain")
        .when(draw[3] % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    cuts = F.arrow_udf(_find_cuts, "struct<tokens bigint, earlier bigint, later bigint>")
    rows = rows.select("id", "text", form.alias("form"), cuts("text", draw[0], draw[1]).alias("cut"))
    data = F.col("text").cast("binary")
    parts = [
        F.substring(data, F.lit(1), F.col("cut.earlier")),
        F.substring(data, F.col("cut.earlier") + 1, F.col("cut.later") - F.col("cut.earlier")),
        F.substring(data, F.col("cut.later") + 1, F.octet_length("text")),
    ]
    rows = rows.select(
        "id", "text", "cut.tokens", "form",
        *(F.when(F.col("form") != "plain", p.cast("string")).alias(c) for p, c in zip(parts, ("prefix", "middle", "suffix"), strict=True)),
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(F.col("text"))
    )
    return rows.withColumn("output", output)


def original_text(output: str, form: str) -> Column:
    """The text that an example was made from, from its ``output`` and ``form`` columns alone."""
    second = F.when(F.col(form) == "psm", SUFFIX).otherwise(PREFIX)
    body = F.substring(F.col(output), F.lit(len(PREFIX) + 1), F.length(output))
    one = F.substring_index(body, SUFFIX, 1)
    one = F.when(F.col(form) == "psm", one).otherwise(F.substring_index(body, PREFIX, 1))
    rest = F.substring(body, F.length(one) + F.length(second) + 1, F.length(output))
    two = F.substring_index(rest, MIDDLE, 1)
    middle = F.substring(rest, F.length(two) + len(MIDDLE) + 1, F.length(output))
    return (
        F.when(F.col(form) == "psm", F.concat(one, middle, two))
        .when(F.col(form) == "spm", F.concat(two, middle, one))
        .otherwise(F.col(output))
    )


def document_infills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of every whole text of ``documents``: sizes and digests."""
    found = fill_in_middle(load_table(spark, sf_dir, "documents"), "doc_id", "text")
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("tokens").alias("n"),
        "form",
        F.length("prefix").cast("bigint").alias("prefix_chars"),
        F.length("middle").cast("bigint").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
