"""Character-class tests as anchored regular expressions.

A match stops at the first character that is not allowed and makes no copy of the text, unlike deleting the allowed
characters with ``translate`` to see whether any are left.
"""

from __future__ import annotations

from pyspark.sql import Column

ASCII_DIGITS = "0-9"
ASCII_ALPHANUMERIC = "0-9A-Za-z"


def only_chars(c: Column, allowed: str, length: int | None = None) -> Column:
    """True when ``c`` is non-empty, made only of characters of the class ``allowed``, and ``length`` long if given.

    Null when ``c`` is null.
    """
    size = "+" if length is None else f"{{{length}}}"
    return c.rlike(rf"\A[{allowed}]{size}\z")


def is_ascii_digits(c: Column, length: int | None = None) -> Column:
    return only_chars(c, ASCII_DIGITS, length)
