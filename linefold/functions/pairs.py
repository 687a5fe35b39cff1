"""Validation and parsing of key/value lines holding two signed 64-bit integers.

A line is a valid pair when it starts with an optional sign and ASCII
digits, then one or more whitespace characters (space, tab, LF, VT, FF,
CR), then an optional sign and ASCII digits, followed by the end of the
line or by a whitespace character and anything at all. Both numbers must
fit a signed 64-bit integer. Extra fields, ``+`` signs, leading zeros and
trailing whitespace are accepted; leading whitespace, a decimal point, an
exponent, a comma or non-ASCII digits are not.

Two tests are needed: the pattern alone misses overflow, and the integer
cast alone would forgive surrounding whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace between and after the fields: space, tab, LF, VT, FF, CR.
PAIR_SEPARATOR = r"[ \t\n\x0B\f\r]"
PAIR_PATTERN = (
    r"^([+-]?[0-9]+)" + PAIR_SEPARATOR + r"+([+-]?[0-9]+)(?:" + PAIR_SEPARATOR + r"|\z)"
)


def pair_fields(line: Column | str) -> Column:
    """``struct<valid boolean, k bigint, v bigint>`` for one line.

    ``k`` and ``v`` are NULL unless ``valid``; a NULL line is invalid.
    """
    c = F.col(line) if isinstance(line, str) else line
    # On a line that matches the pattern, the first two pieces of a split at
    # whitespace runs are exactly the two numbers.
    pieces = F.split(c, PAIR_SEPARATOR + "+", 3)
    k = F.get(pieces, 0).try_cast("bigint")
    v = F.get(pieces, 1).try_cast("bigint")
    valid = F.coalesce(c.rlike(PAIR_PATTERN) & k.isNotNull() & v.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, k).alias("k"),
        F.when(valid, v).alias("v"),
    )
