"""Column-level conversions for fixed-width feed fields.

Every function here takes and returns a ``pyspark.sql.Column`` and is built only
from Spark's built-in expressions, so it stays inside whole-stage code
generation and never calls back into Python.
"""

from tessera.functions.text import (
    blank_to_null,
    clean_text,
    strip_thousands_decimal,
    strip_thousands_long,
    text_field,
)
from tessera.functions.numbers import base62_amount, digits_or_zero, implied_decimal
from tessera.functions.dates import date_or_default, open_ended_date, strict_date
from tessera.functions.codes import (
    FIFTEEN_NINES,
    control_key_type,
    control_stem,
    default_certificate,
    default_worker,
    employer_key_parts,
    file_stem,
    masked_credit,
    office_code,
)

__all__ = [
    "FIFTEEN_NINES",
    "base62_amount",
    "blank_to_null",
    "clean_text",
    "control_key_type",
    "control_stem",
    "date_or_default",
    "default_certificate",
    "default_worker",
    "digits_or_zero",
    "employer_key_parts",
    "file_stem",
    "implied_decimal",
    "masked_credit",
    "office_code",
    "open_ended_date",
    "strict_date",
    "strip_thousands_decimal",
    "strip_thousands_long",
    "text_field",
]
