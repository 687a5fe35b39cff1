"""The three tokenizers of the word-count jobs, as native array expressions.

They differ on purpose and must not be swapped:

- whitespace tokens: maximal runs of characters other than space, tab, LF,
  CR and form feed (the classic ``StringTokenizer`` set). Vertical tab,
  no-break space and U+FEFF are token characters. No empty tokens.
- space tokens: trailing spaces are removed, then the line is split at
  every single space. Leading and inner empty tokens stay, an empty line is
  one empty token and a line of only spaces gives none (a plain ``split("
  ")`` with trailing empties removed).
- non-empty tokens: split at spaces only and drop every empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
WHITESPACE_SEPARATORS = " \t\n\r\f"
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Line terminators: CRLF, a lone CR or LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_whitespace(line: Column | str) -> Column:
    """``array<string>`` of whitespace tokens in order of appearance."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def tokens_space(line: Column | str) -> Column:
    """``array<string>`` of single-space tokens, trailing empties removed."""
    c = _col(line)
    trimmed = F.rtrim(c)  # removes trailing U+0020 only
    only_spaces = (c != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def tokens_nonempty(line: Column | str) -> Column:
    """``array<string>`` of maximal runs of non-space characters."""
    return F.regexp_extract_all(_col(line), F.lit("[^ ]+"), 0)


def split_lines(text: Column | str) -> Column:
    """Split multi-line text at LF, CRLF or a lone CR."""
    return F.split(_col(text), LINE_BREAK_PATTERN, -1)


def token_length(token: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts 1)."""
    return F.char_length(_col(token))
