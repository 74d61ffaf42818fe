"""Missing-value tokens.

Raw exports write a missing field either as an empty value or as one of the
tokens that pandas' CSV reader treats as missing by default.  A field is
missing only when it equals a token exactly: the comparison is case-sensitive
and nothing is trimmed, so ``' NA'`` is a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a missing value: pandas' default NA strings, in its order.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(col: Column | str) -> Column:
    """Return the value, or NULL when it is NULL or a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_TOKENS), c)
