"""Missing places of customers, taken from others with the same postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZIP = "customer_zip_code_prefix"
PLACES = {"customer_city": "city_filled", "customer_state": "state_filled"}


def complete_places(customers: DataFrame) -> DataFrame:
    """Fill a missing city or state with the most frequent one of the postal code.

    ``customers`` are cleaned; every row is kept.  Spaces around cities and states go, and
    what is empty then is missing.  Each column is filled on its own, from the values
    present before any filling; of equally frequent ones the least (by code point) is taken.
    Only prefixes of exactly five digits give and take values.  ``city_filled`` and
    ``state_filled`` tell which values are new.

    Values are counted per postal code before they are shuffled.  What is joined back has
    at most 100,000 rows, one per code, so it is broadcast and no customer is shuffled.
    """
    trimmed = customers.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in PLACES})
    code = F.when(F.col(ZIP).rlike(r"\A[0-9]{5}\z"), F.col(ZIP))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("place"), F.col(c).alias("value")) for c in PLACES]))
    counts = trimmed.select(code.alias("__zip"), values).dropna().groupBy("__zip", "place", "value").count()
    best = counts.groupBy("__zip").agg(*[
        F.min(F.when(F.col("place") == c, F.struct(-F.col("count"), "value")))["value"].alias(f"__{c}") for c in PLACES])
    filled = {flag: F.col(c).isNull() & F.col(f"__{c}").isNotNull() for c, flag in PLACES.items()}
    return trimmed.join(F.broadcast(best), F.col(ZIP) == F.col("__zip"), "left").select(
        *[F.coalesce(c, f"__{c}").alias(c) if c in PLACES else F.col(c) for c in customers.columns],
        *[c.alias(flag) for flag, c in filled.items()])
