"""Column expressions: tokenizers, pair parsing, list and JSON field access.

Every function takes and returns :class:`pyspark.sql.Column` objects built
from native Spark expressions, so they stay inside whole-stage code
generation and can be combined freely in ``select``/``withColumn``.
"""

from linefold.functions.tokens import (
    split_lines,
    token_length,
    tokens_nonempty,
    tokens_space,
    tokens_whitespace,
)
from linefold.functions.pairs import pair_fields
from linefold.functions.lists import last_element
from linefold.functions.report import format_pair

__all__ = [
    "split_lines",
    "token_length",
    "tokens_nonempty",
    "tokens_space",
    "tokens_whitespace",
    "pair_fields",
    "last_element",
    "format_pair",
]
