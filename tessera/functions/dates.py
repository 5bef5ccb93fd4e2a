"""Strict yyyyMMdd dates and the defaults used for missing ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.charset import is_ascii_digits
from tessera.functions.text import clean_text

# Default for a credit start date that is missing or invalid.
EARLIEST_DATE = _dt.date(1900, 1, 1)
# Date used for an incident that has no end.
OPEN_END_DATE = _dt.date(9999, 12, 31)
# Texts that mean "no date" in incident date fields.
_NO_DATE_TEXTS = ["", "Null", "None", "00000000"]


def strict_date(c: Column) -> Column:
    """Exactly eight ASCII digits forming a real calendar date, else null."""
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(is_ascii_digits(c, 8), iso.try_cast("date"))


def date_or_default(c: Column, default: _dt.date = EARLIEST_DATE) -> Column:
    """A strict date, or ``default`` when the field is missing or not a valid date."""
    return F.coalesce(strict_date(c), F.lit(default))


def open_ended_date(c: Column) -> Column:
    """Incident date: after cleaning, a missing value is 9999-12-31 and an invalid one null."""
    cleaned = clean_text(c)
    return F.when(cleaned.isNull() | cleaned.isin(_NO_DATE_TEXTS), F.lit(OPEN_END_DATE)).otherwise(
        strict_date(cleaned)
    )
