"""Tokenizing and word counting over a column of text lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefold.functions.tokens import tokens_nonempty, tokens_space, tokens_whitespace

TOKENIZERS: dict[str, Callable[[Column | str], Column]] = {
    "whitespace": tokens_whitespace,
    "space": tokens_space,
    "nonempty": tokens_nonempty,
}


def tokenizer(name: str) -> Callable[[Column | str], Column]:
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"tokenizer must be one of {sorted(TOKENIZERS)}, not {name!r}")


def explode_tokens(
    df: DataFrame,
    col: str = "line",
    tokenizer_name: str = "whitespace",
    keep: Sequence[str] = (),
    with_pos: bool = False,
    token_col: str = "token",
) -> DataFrame:
    """One row per token of ``col``: the ``keep`` columns, [``pos``,] token.

    ``pos`` is the 0-based position of the token within its line. Lines
    without tokens give no rows. The generator runs inside the scan stage,
    so no shuffle happens here.
    """
    tokens = tokenizer(tokenizer_name)(col)
    if with_pos:
        return df.select(*keep, F.posexplode(tokens).alias("pos", token_col))
    return df.select(*keep, F.explode(tokens).alias(token_col))


def word_count(
    df: DataFrame,
    col: str = "line",
    tokenizer_name: str = "whitespace",
    by: Sequence[str] = (),
    word_col: str = "word",
    count_col: str = "cnt",
) -> DataFrame:
    """Occurrences of each distinct token (per ``by`` group when given).

    Planned as scan -> generate -> partial aggregate -> exchange -> final
    aggregate: each task pre-sums its own tokens, so a hot word costs one
    row per task in the shuffle, not one row per occurrence.
    """
    tokens = explode_tokens(df, col, tokenizer_name, keep=by, token_col=word_col)
    return tokens.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias(count_col))


def word_count_lowercase(df: DataFrame, col: str = "line") -> DataFrame:
    """Whitespace word counts with each token mapped to lower case.

    Lower-casing uses Spark's full, locale-independent Unicode mapping and
    happens after tokenizing, so it never changes token boundaries.
    """
    tokens = explode_tokens(df, col, "whitespace", token_col="token")
    return tokens.groupBy(F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def bigram_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Counts of adjacent whitespace-token pairs within each line.

    Pairs are formed with ``arrays_zip`` of the token array and its tail,
    so no self-join is needed and pairs never span lines.
    """
    toks = df.select(tokens_whitespace(col).alias("t"))
    pairs = toks.where(F.size("t") > 1).select(
        F.explode(
            F.arrays_zip(
                F.slice("t", 1, F.size("t") - 1).alias("first"),
                F.slice("t", 2, F.size("t") - 1).alias("second"),
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
