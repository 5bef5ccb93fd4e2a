"""Value vectors of the column conversions, including odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    base62_amount,
    clean_text,
    control_key_type,
    date_or_default,
    default_certificate,
    default_worker,
    digits_or_zero,
    employer_key_parts,
    implied_decimal,
    masked_credit,
    office_code,
    open_ended_date,
    strict_date,
    strip_thousands_decimal,
    strip_thousands_long,
)


def one(spark, fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one(spark, clean_text, [" PEREZ$LOPEZ_ANA ", 'A|B,C"D}E@F\\G', "A     ????B", "A     ??,??B", "yyyy?mmdd", "   ", None, "PEÑA"])
    assert got == ["PEREZ LOPEZ ANA", "ABCDEFG", "AB", "AB", "", "", None, "PEÑA"]


def test_digits_or_zero(spark):
    assert one(spark, digits_or_zero, ["0012", " 12", "-12", "1.5", "", None, "１２"]) == [12, 0, 0, 0, 0, None, 0]


def test_implied_decimals(spark):
    df = spark.createDataFrame([("0012345", "0054355", "50", "99999999999999", "12 45")], "a string, b string, c string, d string, e string")
    r = df.select(
        implied_decimal(F.col("a"), 7, 2), implied_decimal(F.col("b"), 7, 5), implied_decimal(F.col("c"), 2, 1),
        implied_decimal(F.col("d"), 14, 2), implied_decimal(F.col("e"), 5, 2),
    ).first()
    assert list(r) == [Decimal("123.45"), Decimal("0.54355"), Decimal("5.0"), Decimal("999999999999.99"), Decimal("0.00")]


def test_base62(spark):
    got = one(spark, base62_amount, ["000", "00z", "1Az", "zzz", "1 z", "1z", None])
    assert got == [Decimal("0.00"), Decimal("0.61"), Decimal("45.25"), Decimal("2383.27"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]


def test_dates(spark):
    assert one(spark, date_or_default, ["20230524", "20230230", "00000000", "        "]) == [
        dt.date(2023, 5, 24), dt.date(1900, 1, 1), dt.date(1900, 1, 1), dt.date(1900, 1, 1)]
    assert one(spark, open_ended_date, ["20230524", "00000000", "", None, "20230230", "yyyymmdd"]) == [
        dt.date(2023, 5, 24), dt.date(9999, 12, 31), dt.date(9999, 12, 31), dt.date(9999, 12, 31), None, dt.date(9999, 12, 31)]
    assert one(spark, strict_date, ["20230524", "2023052", "2023-05-24"]) == [dt.date(2023, 5, 24), None, None]


def test_sentinels(spark):
    assert one(spark, default_certificate, ["AB123456", "", "None", None, "  $  "]) == ["AB123456", "0", "0", "0", "0"]
    nines = "9" * 15
    assert one(spark, default_worker, ["12345678901", "", None, "Null", " " * 11, " " * 8, " " * 4, "NULL"]) == [
        "12345678901", "", nines, nines, nines, nines, nines, "NULL"]


def test_codes(spark):
    assert one(spark, office_code, ["00", "0", "07", "  ", "A0"]) == ["99", "99", "07", "  ", "A0"]
    assert one(spark, masked_credit, ["??????????", "0000012345", "?????12345"]) == ["0000000000", "0000012345", "?????12345"]
    assert one(spark, control_key_type, ["035309", "  035309 ", "0353", ""]) == ["09", "09", "", ""]
    df = spark.createDataFrame([("A1234567105",)], "k string")
    assert list(df.select(*employer_key_parts(F.col("k"))).first()) == ["A1234567", "10", "5"]


def test_strip_thousands(spark):
    assert one(spark, strip_thousands_long, ["1,204", " 12 ", "1.5", None, "x"]) == [1204, 12, None, None, None]
    assert one(spark, strip_thousands_decimal, ["1,234,567.80", "100.5", "-0.01", "abc", None]) == [
        Decimal("1234567.80"), Decimal("100.50"), Decimal("-0.01"), None, None]


@pytest.mark.parametrize("text", ["A_B", "$$", "a?b", "x yyyymmdd y"])
def test_clean_twice_is_clean_once_after_mapping(spark, text):
    once = one(spark, clean_text, [text])[0]
    twice = one(spark, lambda c: clean_text(clean_text(c)), [text])[0]
    assert twice == once.strip()
    assert once == once.strip()
