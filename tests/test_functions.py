import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions import (
    MISSING_TOKENS,
    ntz_from_epoch_micros,
    null_if_missing,
    parse_iso_timestamp,
    parse_strict_timestamp,
    upper_text,
    zero_pad,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_zero_pad_never_truncates_and_keeps_sign(spark):
    cases = {
        "1151": "01151",
        "01151": "01151",
        "7": "00007",
        "-42": "-0042",
        "+7": "+0007",
        " 1151": " 1151",
        "123456": "123456",
        "1151.0": "1151.0",
        "12345678": "12345678",
        "": "00000",
        None: None,
    }
    got = one_column(spark, list(cases), lambda c: zero_pad(c, 5))
    assert got == list(cases.values())


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    values = list(MISSING_TOKENS) + [" NA", "na", "Null", "none", "x", None]
    got = one_column(spark, values, null_if_missing)
    assert got == [None] * len(MISSING_TOKENS) + [" NA", "na", "Null", "none", "x", None]


D = dt.datetime

ISO_CASES = {
    "2017-10-02 10:56:33": D(2017, 10, 2, 10, 56, 33),
    "2017-10-02T10:56:33": D(2017, 10, 2, 10, 56, 33),
    "2017-10-02 10:56:33-03:00": D(2017, 10, 2, 10, 56, 33),
    "2017-10-02 10:56:33-0300": D(2017, 10, 2, 10, 56, 33),
    "2017-10-02 10:56:33+05": D(2017, 10, 2, 10, 56, 33),
    "2017-10-02 10:56:33Z": D(2017, 10, 2, 10, 56, 33),
    "2017-10-02T10:56:33+00:00": D(2017, 10, 2, 10, 56, 33),
    "2017-10-02 10:56:33.123456789": D(2017, 10, 2, 10, 56, 33, 123456),
    "2017-10-02 10:56:33.1": D(2017, 10, 2, 10, 56, 33, 100000),
    "2017-10-02": D(2017, 10, 2),
    "2017-10-02 10:56": D(2017, 10, 2, 10, 56),
    "  2017-10-02 10:56:33 \t": D(2017, 10, 2, 10, 56, 33),
    "2017-10-15 00:30:00": D(2017, 10, 15, 0, 30),
    "2022-02-30 10:00:00": None,
    "2022-01-01 24:00:00": None,
    "2022-01-01 10:60:00": None,
    "31/12/2022 10:00": None,
    "yesterday": None,
    "2022": None,
    "10:56:33": None,
    "2017-1-2 10:56:33": None,
    "2017-10-02 10:56:33 BRT": None,
    "2017-10-02 10:56:33.1234567890": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_iso_parse_ignores_offsets_and_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one_column(spark, list(ISO_CASES), parse_iso_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert dict(zip(ISO_CASES, got)) == ISO_CASES


def test_parsed_type_is_zoneless(spark):
    df = spark.createDataFrame([("2017-10-02 10:56:33",)], "v string")
    assert df.select(parse_iso_timestamp("v")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_strict_parse_accepts_only_the_plain_form(spark):
    cases = {
        "2017-10-02 10:56:33": D(2017, 10, 2, 10, 56, 33),
        "2017-10-02T10:56:33": None,
        " 2017-10-02 10:56:33": None,
        "2017-10-02 10:56:33\n": None,
        "2017-10-02": None,
        "2017-10-02 10:56:33.5": None,
        "2017-10-02 10:56:33Z": None,
        "2022-02-30 10:00:00": None,
        None: None,
    }
    got = one_column(spark, list(cases), parse_strict_timestamp)
    assert dict(zip(cases, got)) == cases


def test_upper_is_full_unicode(spark):
    assert one_column(spark, ["straße", "são paulo", " x "], upper_text) == [
        "STRASSE",
        "SÃO PAULO",
        " X ",
    ]


def test_epoch_micros_to_ntz_before_and_after_1970(spark):
    values = [0, 1, -1, 1_506_941_793_123_456, -86_400_000_001]
    df = spark.createDataFrame([(v,) for v in values], "us long")
    got = [r[0] for r in df.select(ntz_from_epoch_micros("us")).collect()]
    epoch = D(1970, 1, 1)
    assert got == [epoch + dt.timedelta(microseconds=v) for v in values]


def test_explicit_timestamp_form(spark):
    import datetime as dt

    from orderlake.functions.timestamps import parse_timestamp_as

    texts = ["03/04/2022 09:05", "31/12/2022 10:00", "31/02/2022 10:00", " 03/04/2022 09:05", "03/04/2022 09:05:00",
             "2022-04-03 09:05", "03/04/2022 24:00", "03/04/2022 09:05\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp_as("t", "dd/MM/yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2022, 4, 3, 9, 5), dt.datetime(2022, 12, 31, 10), *[None] * 7]
    with pytest.raises(ValueError):
        parse_timestamp_as("t", "HH:mm")
