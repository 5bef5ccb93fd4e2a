"""Text cleaning and number-with-separators parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters mapped to a space, then characters deleted, by the text cleaner.
_TO_SPACE = "$_"
_DELETED = '\\|,"}@'
# A run of five spaces followed by four '?' marks damaged characters upstream.
_DAMAGED_RUN = "     ????"
# Placeholder left in empty date fields by the sender's software.
_DATE_PLACEHOLDER = "yyyymmdd"
# Most fields hold nothing to clean; finding that out costs less than cleaning them.
_UNCLEAN = r'[$_\\|,"}@?]|' + _DATE_PLACEHOLDER


def clean_text(c: Column) -> Column:
    """Clean a free-text field, in this order.

    '$' and '_' become spaces; backslash, '|', ',', '"', '}' and '@' are deleted;
    five spaces followed by '????' are deleted; every remaining '?' is deleted;
    the literal 'yyyymmdd' is deleted; leading and trailing spaces are trimmed.
    Null stays null and an all-blank field gives ''.
    """
    step = F.translate(c, _TO_SPACE + _DELETED, "  ")
    step = F.replace(step, F.lit(_DAMAGED_RUN), F.lit(""))
    step = F.replace(step, F.lit("?"), F.lit(""))
    step = F.replace(step, F.lit(_DATE_PLACEHOLDER), F.lit(""))
    return F.trim(F.when(c.rlike(_UNCLEAN), step).otherwise(c))


def blank_to_null(c: Column) -> Column:
    """Null when the value is empty after trimming spaces, else the value unchanged."""
    return F.when(F.trim(c) != "", c)


def text_field(c: Column) -> Column:
    """Output form of a string field: spaces trimmed, blank as null."""
    return F.nullif(F.trim(c), F.lit(""))


def _strip(c: Column) -> Column:
    return F.trim(F.replace(c, F.lit(","), F.lit("")))


_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_thousands_long(c: Column) -> Column:
    """Count with thousands separators ('1,204') as a long; anything else is null."""
    s = _strip(c)
    return F.when(s.rlike(_PLAIN_INTEGER), s.try_cast("bigint"))


def strip_thousands_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Amount with thousands separators ('98,765.4') as an exact decimal; anything else is null."""
    s = _strip(c)
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast(DecimalType(precision, scale)))
