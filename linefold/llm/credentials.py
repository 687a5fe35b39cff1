"""Secrets in texts: known forms, and strings too random to be words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.scoring import byte_groups
from linefold.workspace import load_table

#: Assigned secrets are sought in lower-cased text.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 8, 16
KNOWN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "entropy"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, and the entropy in bits from which ``width`` characters of it look random."""

    alphabet: bytes
    width: int
    least: float


DIGITS, LOWER = b"0123456789", b"abcdefghijklmnopqrstuvwxyz"
#: Of random strings with the width given, about 1 in 100 stays below the entropy asked for.
CLASSES = (
    CharacterClass(DIGITS + LOWER[:6], 20, 3.0),
    CharacterClass(DIGITS + LOWER[:6].upper(), 20, 3.0),
    CharacterClass(DIGITS + LOWER + LOWER.upper() + b"+/_=-", 20, 3.7),
)
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
#: Whole strings that are known to be harmless, whatever their entropy.
ALLOWED = (
    rb"[0-9+/_=-]+",  # numbers and dates
    # Words, names and paths: letters that read as words, and numbers between them or after one.
    rb"[+/_=-]*+(?:(?:(?:[A-Z][a-z]++|[a-z]{2,}+|[A-Z]{2,}+)++[0-9]{0,4}+|[0-9]{1,8}+)(?:[+/_=-]++|\Z))*+",
    rb"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    rb"sha(?:256|384|512)-[A-Za-z0-9+/]+=*",  # integrity digests of web pages
    rb".*(?:EXAMPLE|0123456789|(?i:abcdefghijkl)).*",  # samples from manuals
)
PIECE = 1_000_000
SPANS = "array<struct<kind string, start bigint, stop bigint>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


def window_entropy(codes: np.ndarray, width: int) -> np.ndarray:
    """Shannon entropy, in bits, of the ``width`` bytes up to each position; the first width - 1 mean nothing.

    From one window to the next one count falls and one rises, so only these
    two terms of the sum change. They are whole multiples of 2**-40: nothing drifts.
    """
    n = np.arange(width + 1)
    term = np.rint(n * np.log2(np.maximum(n, 1)) * 2.0**40).astype(np.int64)
    at = np.arange(len(codes))
    key = codes.astype(np.int64) * (len(codes) + 2 * width) + at
    order = np.argsort(codes, kind="stable")
    sorted_keys, place = key[order], np.empty(len(codes), np.int64)
    place[order] = at
    arriving = place - np.searchsorted(sorted_keys, key - width, "right") + 1  # the byte's count in the window that it ends
    leaving = np.searchsorted(sorted_keys, key + width) - place  # the byte's count in the window that it starts
    change = term[arriving] - term[arriving - 1]
    change[width:] -= (term[leaving] - term[leaving - 1])[:-width]
    return np.log2(width) - np.cumsum(change) / (width * 2.0**40)


def looks_random(strings: list[bytes], classes: tuple[CharacterClass, ...] = CLASSES) -> np.ndarray:
    """Whether any window of each string, within one character class, is random enough."""
    found = np.zeros(len(strings), bool)
    codes = np.frombuffer(b"".join(strings), np.uint8)
    ends = np.cumsum([len(s) for s in strings])
    for c in classes:
        if len(codes) < c.width:
            continue
        outside = np.cumsum(~np.isin(np.arange(256), list(c.alphabet))[codes])
        last = np.arange(c.width - 1, len(codes))
        inside = outside[last] == np.concatenate([[0], outside])[last - c.width + 1]
        owner = np.searchsorted(ends, last, "right")
        inside &= owner == np.searchsorted(ends, last - c.width + 1, "right")
        hits = inside & (window_entropy(codes, c.width)[last] >= c.least)
        found[owner[hits]] = True
    return found


def _pieces(strings: list[bytes], overlap: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """The strings with their numbers, a bounded number of bytes at a time; longer ones in overlapping parts."""
    numbers, parts, size = [], [], 0
    for number, string in enumerate(strings):
        for start in range(0, max(len(string) - overlap, 1), PIECE):
            part = string[start : start + PIECE + overlap]
            numbers.append(number)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


def random_strings(strings: list[bytes], allowed: re.Pattern[bytes]) -> np.ndarray:
    """Which strings look random and aren't on the list of harmless ones."""
    found = np.zeros(len(strings), bool)
    for numbers, parts in _pieces(strings, max(c.width for c in CLASSES) - 1):
        found[np.array(numbers)[looks_random(parts)]] = True
    for k in np.flatnonzero(found):
        found[k] = not allowed.fullmatch(strings[k])
    return found


def known_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """Kind, first byte and end of each secret of a known form."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text.lower()) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS_KEY]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _in_code_points(text: bytes, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    if text.isascii():
        return spans
    codes, place, done, count = np.frombuffer(text, np.uint8), {}, 0, 0
    for at in sorted({x for _, *edges in spans for x in edges}):
        count += int(np.count_nonzero((codes[done:at] & 0xC0) != 0x80))
        place[at], done = count, at
    return [(kind, place[a], place[b]) for kind, a, b in spans]


def secret_spans(text: Column, allowed: tuple[bytes, ...] = ALLOWED) -> Column:
    """Kind, start and end (in code points, exclusive) of every secret in a text.

    ``assign`` is a word such as ``password`` with what is assigned to it,
    ``access`` an access key id and ``hex`` a long hexadecimal string.
    ``entropy`` is any other string of 20 characters or more, without spaces, in
    which some window of one character class has a Shannon entropy that words don't
    reach, unless it matches a pattern in ``allowed`` as a whole or lies inside one of the
    others. The list holds these by start, then in the order above. Null and
    empty texts have none.
    """
    order = {kind: k for k, kind in enumerate((*KNOWN_KINDS, RANDOM_KIND))}

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        harmless = re.compile(b"|".join(b"(?:%s)" % a for a in allowed) or b"(?!)", re.DOTALL)
        rows = []
        for group in byte_groups(texts):
            known = [known_secrets(t) for t in group]
            candidates = [
                (k, *m.span()) for k, text in enumerate(group) for m in CANDIDATE.finditer(text)
                if not any(a <= m.start() and m.end() <= b for _, a, b in known[k])
            ]
            hits = random_strings([group[k][a:b] for k, a, b in candidates], harmless)
            for hit in np.flatnonzero(hits):
                k, a, b = candidates[hit]
                known[k].append((RANDOM_KIND, a, b))
            for text, spans in zip(group, known, strict=True):
                spans = sorted(_in_code_points(text, spans), key=lambda s: (s[1], order[s[0]]))
                rows.append([{"kind": kind, "start": a, "stop": b} for kind, a, b in spans])
        return pa.array(rows, SPANS_TYPE)

    return find(F.coalesce(text, F.lit("")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``: counts, a digest of the known forms, and all spans."""
    found = load_table(spark, sf_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in KNOWN_KINDS),
        F.sha2(joined(of(*KNOWN_KINDS)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
