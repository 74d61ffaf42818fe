"""Cleaning of raw customer and order records.

Cleaning keeps every row, repeats included, and every column in place;
columns the code does not know pass through with only the missing-value
rule applied.  All rules are per-row Column expressions, so cleaning fuses
into the scan stage without a shuffle.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.missing import null_if_missing
from orderlake.functions.text import lower_text, upper_text, zero_pad
from orderlake.functions.timestamps import (
    parse_iso_timestamp,
    parse_strict_timestamp,
    parse_timestamp_as,
)
from orderlake.operators.columns import (
    fill_from_column,
    null_missing_text,
    replace_columns,
    transform_if_present,
)

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + ORDER_TIMESTAMP_COLUMNS

ZIP_WIDTH = 5

TimestampFormat = Literal["iso", "strict"] | str


def timestamp_parser(fmt: TimestampFormat = "iso"):
    """The Column parser for ``iso``, ``strict`` or an explicit form such as ``dd/MM/yyyy HH:mm``."""
    if fmt == "iso":
        return parse_iso_timestamp
    if fmt == "strict":
        return parse_strict_timestamp
    return lambda c: parse_timestamp_as(c, fmt)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Standardise customer records.

    Missing-value tokens become NULL in every text column; the postal code
    prefix is zero-padded to five characters (never truncated); city and state
    are upper-cased.  Nothing is trimmed and no row is dropped.
    """
    df = null_missing_text(raw)
    df = transform_if_present(df, ["customer_zip_code_prefix"], lambda c: zero_pad(c, ZIP_WIDTH))
    return transform_if_present(df, ["customer_city", "customer_state"], upper_text)


def clean_orders(raw: DataFrame, timestamp_format: TimestampFormat = "iso") -> DataFrame:
    """Standardise order records.

    Missing-value tokens become NULL; the five timestamp columns are parsed
    to ``TIMESTAMP_NTZ`` (unparsable text becomes NULL); a NULL approval time
    is then filled from the purchase time; the status is lower-cased.
    """
    parse = timestamp_parser(timestamp_format)
    df = null_missing_text(raw)
    df = transform_if_present(df, ORDER_TIMESTAMP_COLUMNS, parse)
    if "order_approved_at" in df.columns:
        if "order_purchase_timestamp" not in df.columns:
            raise ValueError(
                "order_approved_at is filled from order_purchase_timestamp, "
                "which the table lacks"
            )
        df = replace_columns(
            df,
            {
                "order_approved_at": fill_from_column(
                    "order_approved_at", "order_purchase_timestamp"
                )
            },
        )
    return transform_if_present(df, ["order_status"], lower_text)


def _unpivot_timestamps(raw: DataFrame, id_columns: list[str]) -> DataFrame:
    """One row per (row, timestamp column): ``column_name``, ``raw_value``."""
    present = [c for c in ORDER_TIMESTAMP_COLUMNS if c in raw.columns]
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in present]
    )
    return raw.select(*id_columns, F.inline(pairs))


def bad_timestamps(raw: DataFrame, timestamp_format: TimestampFormat = "iso") -> DataFrame:
    """Timestamp texts that are present but do not parse.

    One row per distinct (order_id, column_name, raw_value); ``raw_value`` is
    the exact text.  Missing values and parsable values never appear.
    """
    parse = timestamp_parser(timestamp_format)
    cells = _unpivot_timestamps(raw, ["order_id"])
    present = null_if_missing(F.col("raw_value")).isNotNull()
    return (
        cells.where(present & parse(F.col("raw_value")).isNull())
        .select("order_id", "column_name", "raw_value")
        .distinct()
    )


def timestamp_audit(raw: DataFrame, timestamp_format: TimestampFormat = "iso") -> DataFrame:
    """Per timestamp column: present, parsed, unparsable and filled counts.

    One global aggregation with map-side partial sums, then a five-row
    unpivot.  ``filled`` counts rows where the approval value gives NULL while
    the purchase time parses, so the fill supplies a value; it is 0 for the
    other columns.
    """
    parse = timestamp_parser(timestamp_format)
    present = [c for c in ORDER_TIMESTAMP_COLUMNS if c in raw.columns]
    aggs: list[Column] = []
    for c in present:
        value = null_if_missing(F.col(c))
        aggs.append(F.count(value).alias(f"{c}__present"))
        aggs.append(F.count(parse(value)).alias(f"{c}__parsed"))
    if "order_approved_at" in present and "order_purchase_timestamp" in present:
        approval = parse(null_if_missing(F.col("order_approved_at")))
        purchase = parse(null_if_missing(F.col("order_purchase_timestamp")))
        aggs.append(
            F.count(F.when(approval.isNull() & purchase.isNotNull(), F.lit(1))).alias(
                "order_approved_at__filled"
            )
        )
    totals = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__present").alias("present"),
            F.col(f"{c}__parsed").alias("parsed"),
            (F.col(f"{c}__present") - F.col(f"{c}__parsed")).alias("unparsable"),
            (
                F.col(f"{c}__filled")
                if f"{c}__filled" in totals.columns
                else F.lit(0).cast("bigint")
            ).alias("filled"),
        )
        for c in present
    ]
    return totals.select(F.inline(F.array(*rows)))
