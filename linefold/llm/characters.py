"""Texts of an Arrow batch as arrays of code points, worked on many at a time."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: First and last code point of the blocks in which each script's letters lie.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x0250, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
#: Characters of one text that are worked on at a time.
PART_CHARACTERS = 1_000_000


@functools.cache
def script_table() -> np.ndarray:
    """Script number of every letter by code point; 0 for everything else."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table = np.full(0x110000, OTHER_SCRIPT, np.uint8)
    for number, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = number
    table[~letters] = 0
    return table


@functools.cache
def lower_table() -> np.ndarray:
    """Lower-case form by code point, where it is a single character."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x20000):
        low = chr(c).lower()
        if len(low) == 1:
            table[c] = ord(low)
    return table


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, each followed by a line feed, and where each begins.

    The second array has one more entry than there are texts. Null is empty.
    """
    whole = "\n".join([t or "" for t in texts] + [""])
    sizes = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    codes = np.frombuffer(whole.encode("utf-32-le", "replace"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum(sizes)])


def text_groups(column: pa.Array, limit: int = 1_000_000) -> Iterator[list[str | None]]:
    """The column's texts in order, in lists of about ``limit`` bytes or one text."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for row, length in enumerate(lengths):
        if row > start and size + length > limit:
            yield column.slice(start, row - start).to_pylist()
            start, size = row, 0
        size += int(length)
    if start < len(column):
        yield column.slice(start).to_pylist()


def is_long(texts: list[str | None]) -> bool:
    """Whether a list from :func:`text_groups` is a single text to be read in parts."""
    return len(texts) == 1 and len(texts[0] or "") > PART_CHARACTERS


_WORD_START = re.compile(r"\W(?=\w)")


def word_parts(text: str, size: int | None = None) -> Iterator[str]:
    """A long text in parts of about ``size`` characters, each but the first starting with a word after a gap.

    A stretch without such a place stays whole, however long it is.
    """
    size, start = size or PART_CHARACTERS, 0
    while len(text) - start > size:
        cut = next((m.end() for m in _WORD_START.finditer(text, start + size - 1) if text[m.end()].isalpha()), None)
        if cut is None:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]
