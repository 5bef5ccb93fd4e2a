"""Strict numeric fields: digit strings, implied decimals and base-62 packed amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.charset import ASCII_ALPHANUMERIC, is_ascii_digits, only_chars


# Base-62 digit alphabet of packed amounts, in digit-value order 0..61.
BASE62_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def digits_or_zero(c: Column) -> Column:
    """A field of ASCII digits only as a long; empty, padded, signed or pointed text gives 0.

    Null stays null. ``try_cast`` alone is not enough: it accepts ' 12', '-12' and '1.5'.
    """
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        is_ascii_digits(c), c.try_cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))


def implied_decimal(c: Column, precision: int, scale: int) -> Column:
    """Digit string with ``scale`` implied decimals as an exact ``decimal(precision, scale)``.

    '0012345' at scale 2 is 123.45. Anything that is not ASCII digits only gives 0.
    Read as a number with an exponent, the value stays exact; the final cast fixes the declared type.
    """
    value = F.concat(c, F.lit(f"E-{scale}")).try_cast(DecimalType(38, scale))
    return F.when(is_ascii_digits(c), value).otherwise(F.lit(Decimal(0))).cast(DecimalType(precision, scale))


def base62_amount(c: Column) -> Column:
    """Three base-62 characters in cents, (3844a + 62b + c) / 100, as ``decimal(6,2)``.

    Case matters. Any character outside the alphabet, or a short field, gives 0.00.
    The largest value is 2383.27.
    """
    alphabet = F.lit(BASE62_ALPHABET)

    def digit(i: int) -> Column:
        return F.instr(alphabet, F.substring(c, i, 1)) - 1

    cents = digit(1) * 3844 + digit(2) * 62 + digit(3)
    return (
        F.when(only_chars(c, ASCII_ALPHANUMERIC, 3), cents.cast(DecimalType(8, 0)) / 100)
        .otherwise(F.lit(Decimal(0)))
        .cast(DecimalType(6, 2))
    )


def digit_text(c: Column, length: int, scale: int) -> Column:
    """An amount as ``length`` digits with ``scale`` implied decimals, as :func:`implied_decimal` reads it."""
    return F.lpad((c * F.lit(10**scale)).cast(DecimalType(38, 0)).cast("string"), length, "0")


def base62_text(c: Column) -> Column:
    """An amount of at most 2383.27 as three base-62 characters, as :func:`base62_amount` reads it."""
    cents = (c * 100).cast("int")
    places = [F.floor(cents / 3844), F.floor(cents / 62) % 62, cents % 62]
    return F.concat(*[F.substring(F.lit(BASE62_ALPHABET), (place + 1).cast("int"), F.lit(1)) for place in places])
