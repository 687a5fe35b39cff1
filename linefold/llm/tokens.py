"""Byte-level BPE: texts to token ids and ids back to bytes, by a local rank file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.workspace import load_table

#: The pattern that splits a text before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK = 100_000
#: No match spans a change from a non-space character to a space or line feed,
#: nor, inside a run of white space, the place before its last character.
_SAFE_CUT = re.compile(r"\S(?=[ \n])|[ \n](?=[ \n]\S)")


#: White space, as the split pattern sees it, in a run too long for the pattern's engine.
_LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Takes any text as one piece.
WHOLE_PATTERN = "(?s:.+)"


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str):
    """The tiktoken encoding for the content of a rank file, built once per process."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def safe_chunks(text: str, size: int = CHUNK) -> list[str]:
    """Cut a long text where the split pattern never matches across.

    A piece without such a place stays whole, however long it is.
    """
    chunks, start = [], 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        chunks.append(text[start : cut.end()])
        start = cut.end()
    return [*chunks, text[start:]]


def without_long_gaps(text: str) -> Iterator[tuple[str, str]]:
    """The text in parts, each with the pattern that splits it.

    Of a very long run of white space the split pattern makes one piece: all of it
    at the end of a text, else all but the last character.
    """
    start = 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        yield text[start : gap.start()], ""
        yield text[gap.start() : end], WHOLE_PATTERN
        start = end
    yield text[start:], ""


def token_ids(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array<int>) of a text column, without special tokens; null is empty."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        offsets, parts = [0], []
        for value in texts:
            count = offsets[-1]
            for part, own_pattern in without_long_gaps(value.as_py() or ""):
                encode_one = encoding(shared.value, own_pattern or pattern).encode_to_numpy
                for chunk in [part] if own_pattern else safe_chunks(part):
                    ids = encode_one(chunk, disallowed_special=()).astype("int32")
                    count += len(ids)
                    parts.append(pa.array(ids))
            offsets.append(count)
        values = pa.concat_arrays(parts) if parts else pa.array([], pa.int32())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return encode(text)


def token_bytes(ids: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The raw bytes that token ids stand for, whether or not they are valid text."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        decode_one = encoding(shared.value, pattern).decode_bytes
        return pa.array([decode_one(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.binary())

    return decode(ids)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every whole text of ``documents``; counts and digests of both."""
    ranks = read_ranks()
    documents = load_table(spark, sf_dir, "documents").select("doc_id", token_ids(F.col("text"), ranks).alias("ids"))
    return documents.select("doc_id", "ids", token_bytes(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
