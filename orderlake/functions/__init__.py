"""Column-level helpers; each takes and returns a ``pyspark.sql.Column``."""

from orderlake.functions.missing import MISSING_TOKENS, null_if_missing
from orderlake.functions.text import lower_text, upper_text, zero_pad
from orderlake.functions.timestamps import (
    parse_iso_timestamp,
    parse_strict_timestamp,
    ntz_from_epoch_micros,
)

__all__ = [
    "MISSING_TOKENS",
    "null_if_missing",
    "zero_pad",
    "upper_text",
    "lower_text",
    "parse_iso_timestamp",
    "parse_strict_timestamp",
    "ntz_from_epoch_micros",
]
