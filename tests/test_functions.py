"""Scalar behaviour of the column functions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mrrlake.functions import (
    classify_movement,
    clean_country,
    is_datetime_text,
    is_plain_decimal,
    money_or_fail,
    movement_key,
    parse_money,
    timestamp_or_fail,
)


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("19.995", Decimal("20.00")), ("-19.995", Decimal("-20.00")), ("0.125", Decimal("0.13")),
    (" 5 ", Decimal("5.00")), ("99999999.99", Decimal("99999999.99")), ("149.495", Decimal("149.50")),
    ("99", Decimal("99.00")), (None, None),
])
def test_money_rounds_half_away_from_zero(spark, text, expected):
    assert one(spark, money_or_fail(F.col("v")), text) == expected


@pytest.mark.parametrize("text", ["", "abc", "1,000.00", "99999999.995", "USD 99.00", "N/A"])
def test_money_refuses_bad_text(spark, text):
    assert one(spark, parse_money(F.col("v")), text) is None
    with pytest.raises(Exception, match="does not convert"):
        one(spark, money_or_fail(F.col("v")), text)


@pytest.mark.parametrize("text,ok", [("29.00", True), (" 29.00 ", True), ("99", True), ("1e2", False),
                                     ("1,299.00", False), ("", False), ("USD 99.00", False)])
def test_plain_decimal(spark, text, ok):
    assert one(spark, is_plain_decimal(F.col("v")), text) is ok


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", datetime(2024, 1, 5)), ("2024-01-05T10:00:00", datetime(2024, 1, 5, 10)),
    ("2024-01-05 10:00:00", datetime(2024, 1, 5, 10)),
])
def test_timestamps(spark, text, expected):
    assert one(spark, timestamp_or_fail(F.col("v")), text) == expected
    assert one(spark, is_datetime_text(F.col("v")), text) is True


@pytest.mark.parametrize("text", ["01/05/2024", "1704448800", "2024-02-30", "2024-01", "2024-01-05 10:00:00+02:00"])
def test_bad_timestamps_fail(spark, text):
    assert one(spark, is_datetime_text(F.col("v")), text) is False
    with pytest.raises(Exception, match="does not convert"):
        one(spark, timestamp_or_fail(F.col("v")), text)


def test_country_trims_spaces_only_and_upper_cases(spark):
    assert one(spark, clean_country(F.col("v")), "  gb ") == "GB"
    assert one(spark, clean_country(F.col("v")), "us\t") == "US\t"
    assert one(spark, clean_country(F.col("v")), " de") == " DE"
    assert one(spark, clean_country(F.col("v")), "österreich") == "ÖSTERREICH"
    assert one(spark, clean_country(F.col("v")), "straße") == "STRASSE"


def test_movement_key_example(spark):
    df = spark.createDataFrame([("s1", datetime(2024, 1, 1))], "id string, ts timestamp_ntz")
    assert df.select(movement_key("id", "ts")).first()[0] == "9be83d81393133b317494a0d848ba1e9"


def test_movement_key_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("s1", datetime(2024, 3, 10, 2, 30, 0, 123000))], "id string, ts timestamp_ntz")
    expected = df.select(F.md5(F.lit("s1-2024-03-10 02:30:00.123"))).first()[0]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(movement_key("id", "ts")).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_movement_key_null_inputs(spark):
    df = spark.createDataFrame([(None, datetime(2024, 1, 1)), ("s1", None)], "id string, ts timestamp_ntz")
    assert [r[0] for r in df.select(movement_key("id", "ts")).collect()] == [None, None]


@pytest.mark.parametrize("current,previous,status,label", [
    (10, None, "cancelled", "New"), (10, 20, "cancelled", "Churn"), (30, 20, "active", "Expansion"),
    (10, 20, "active", "Contraction"), (20, 20, "active", "Unchanged"), (None, 20, "active", "Unchanged"),
    (10, 20, "Cancelled", "Contraction"), (10, 20, None, "Contraction"),
])
def test_classify(spark, current, previous, status, label):
    df = spark.createDataFrame([(current, previous, status)], "c int, p int, s string")
    assert df.select(classify_movement("c", "p", "s")).first()[0] == label
