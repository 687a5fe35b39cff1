"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import bisect
from collections.abc import Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.tokens import read_ranks, token_ids
from linefold.workspace import load_table, written

CAPACITIES = (1024, 2048, 4096, 8192)


def sequence_cost(length: int) -> float:
    """Relative training cost of one sequence: a fixed part, its tokens, and attention."""
    return 256 + length + length * length / 32768


@dataclass
class Bin:
    capacity: int
    used: int = 0
    pieces: list[int] = field(default_factory=list)


def expected_fill(shorter: Sequence[int], start: int, used: int, size: int) -> int:
    """Tokens in a bin of ``size`` that holds ``used`` and then takes the longest piece that fits, again and again.

    ``shorter`` holds negated lengths in ascending order; those before ``start`` are taken.
    """
    while used < size:
        start = bisect.bisect_left(shorter, used - size, start)
        if start == len(shorter) or not shorter[start]:
            break
        used -= shorter[start]
        start += 1
    return used


def best_fit(lengths: Sequence[int], capacities: Sequence[int], cost=sequence_cost) -> list[Bin]:
    """Put each piece where it leaves the least room, longest pieces first.

    A piece that fits no open bin opens one of the permitted size that costs
    least per token, once filled with the pieces still to come. At the end each
    bin shrinks to the smallest permitted size that holds its contents.
    ``pieces`` are positions in ``lengths``; none may exceed the largest capacity.
    """
    sizes = sorted(capacities)
    bins: list[Bin] = []
    free: dict[int, list[Bin]] = {}  # open bins by the room they have left
    rooms: list[int] = []  # the keys of ``free`` in order
    order = sorted(range(len(lengths)), key=lambda k: (-lengths[k], k))
    negated = [-lengths[piece] for piece in order]

    def cost_per_token(size: int, turn: int) -> float:
        fill = expected_fill(negated, turn + 1, -negated[turn], size)
        return cost(next(c for c in sizes if c >= fill)) / max(fill, 1)

    for turn, piece in enumerate(order):
        length = lengths[piece]
        at = bisect.bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
        else:
            room = min((c for c in sizes if c >= length), key=lambda c: (cost_per_token(c, turn), c))
            chosen = Bin(room)
            bins.append(chosen)
        chosen.used += length
        chosen.pieces.append(piece)
        room -= length
        if room not in free:
            bisect.insort(rooms, room)
            free[room] = []
        free[room].append(chosen)
    for b in bins:
        b.capacity = next(c for c in sizes if c >= b.used)
    return bins


def pack_sequences(
    documents: DataFrame, id_col: str, length: Column, capacities: Sequence[int] = CAPACITIES, shard_pieces: int = 20_000
) -> DataFrame:
    """Pack documents of ``length`` tokens into sequences of permitted lengths.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``used``,
    ``doc_ids`` with, in the same order, the first token (``starts``) and the
    number of tokens (``lengths``) that it takes of each. Every token of
    every document lies in exactly one sequence: a document longer than the
    largest capacity is cut into pieces of that size and a rest. Null or
    negative lengths count as zero; documents without tokens still get a
    place. Pieces are dealt at random into shards of about ``shard_pieces``,
    packed independently, so any number of documents packs in parallel at the
    price of a few unfilled sequences a shard. Rows that repeat an id are
    packed each on their own.
    """
    largest = max(capacities)
    totals = written(
        documents.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.greatest(F.coalesce(length.cast("bigint"), F.lit(0)), F.lit(0)).alias("total"),
        ),
        "text-lengths",
    )
    pieces = totals.select(
        "doc_id",
        "total",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest("total", F.lit(1)) - 1, F.lit(largest).cast("bigint"))).alias("start"),
    ).withColumn("length", F.least(F.col("total") - F.col("start"), F.lit(largest)))
    count = totals.agg(F.sum(F.ceil(F.greatest("total", F.lit(1)) / largest))).first()[0] or 0
    shards = max(1, -(-count // shard_pieces))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        ids, starts, lengths = (group[c].tolist() for c in ("doc_id", "start", "length"))
        shard = int(group["shard"].iloc[0])
        return pd.DataFrame(
            [
                (f"{shard}-{n}", b.capacity, b.used, [ids[p] for p in b.pieces], [starts[p] for p in b.pieces], [lengths[p] for p in b.pieces])
                for n, b in enumerate(best_fit(lengths, capacities))
            ],
            columns=["sequence_id", "capacity", "used", "doc_ids", "starts", "lengths"],
        )

    return dealt.groupBy("shard").applyInPandas(
        pack,
        "sequence_id string, capacity bigint, used bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>",
    )


def word_tokens(text: Column) -> Column:
    """Number of whitespace-separated words."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def model_tokens(text: Column) -> Column:
    """Number of tokens that a model reads for a text, by the rank file in TOKENIZER_DIR."""
    return F.size(token_ids(text, read_ranks()))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences over every whole text of ``documents``, measured in model tokens."""
    return pack_sequences(load_table(spark, sf_dir, "documents"), "doc_id", model_tokens(F.col("text")))
