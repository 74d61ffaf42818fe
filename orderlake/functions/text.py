"""Text normalisation: zero padding and Unicode case mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(col: Column | str, width: int = 5) -> Column:
    """Left-pad text with zeros to ``width`` characters, never truncating.

    Text of ``width`` or more characters is returned unchanged.  A leading
    ``+`` or ``-`` stays first and the zeros go after it, so ``-42`` becomes
    ``-0042``.  NULL stays NULL.  Numbers are cast to text first.
    """
    s = _col(col).cast("string")
    sign = F.substring(s, 1, 1)
    rest = F.substring(s, 2, 2**31 - 1)
    return (
        F.when(F.length(s) >= width, s)
        .when(sign.isin("+", "-"), F.concat(sign, F.lpad(rest, width - 1, "0")))
        .otherwise(F.lpad(s, width, "0"))
    )


def upper_text(col: Column | str) -> Column:
    """Full Unicode upper case (``ß`` becomes ``SS``); accents and spaces kept."""
    return F.upper(_col(col))


def lower_text(col: Column | str) -> Column:
    """Full Unicode lower case; accents and spaces kept."""
    return F.lower(_col(col))
