"""Codes, keys, sentinels and file labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import clean_text

# Worker number used when an incident names no worker.
FIFTEEN_NINES = "9" * 15
# Texts that mean "missing" in worker and certificate fields.
_MISSING_TEXTS = ["Null", "None"]
# A housing-credit number masked by the sender, and its replacement.
CREDIT_MASK = "?" * 10
CREDIT_ZEROS = "0" * 10
# Prefix of control-file names and of their record keys.
CONTROL_FILE_PREFIX = "FECH"


def default_certificate(c: Column) -> Column:
    """Incident certificate after cleaning; '0' when null, '', 'Null' or 'None'."""
    cleaned = clean_text(c)
    return F.when(cleaned.isNull() | cleaned.isin(["", *_MISSING_TEXTS]), F.lit("0")).otherwise(cleaned)


def default_worker(c: Column) -> Column:
    """Worker number: fifteen 9s when null, 'Null', 'None' or exactly 4, 8 or 11 spaces, else cleaned.

    An empty string is not missing here; case matters ('NULL' is kept).
    """
    missing = c.isNull() | c.isin([*_MISSING_TEXTS, " " * 4, " " * 8, " " * 11])
    return F.when(missing, F.lit(FIFTEEN_NINES)).otherwise(clean_text(c))


def office_code(c: Column) -> Column:
    """Delegation code: one or two ASCII digits of value 0 become '99'; anything else is kept."""
    return F.when(c.isin("0", "00"), F.lit("99")).otherwise(c)


def masked_credit(c: Column) -> Column:
    """A fully masked credit number (ten '?') becomes ten zeros; partial masks are kept."""
    return F.when(c == CREDIT_MASK, F.lit(CREDIT_ZEROS)).otherwise(c)


def employer_key_parts(key: Column) -> tuple[Column, Column, Column]:
    """Employer number (1,8), modality (9,2) and check digit (11,1) of an 11-character key."""
    return F.substring(key, 1, 8), F.substring(key, 9, 2), F.substring(key, 11, 1)


def control_key_type(c: Column) -> Column:
    """Record type from a control key ('0353' + type): characters 5-6 after trimming spaces."""
    return F.substring(F.trim(c), 5, 2)


def file_stem(name: Column) -> Column:
    """File name up to its first '.', the whole name when there is none."""
    return F.substring_index(name, ".", 1)


def control_file_stem(name: Column) -> Column:
    """Name of a control file without its extension '.txt', in any letter case; null for files of other kinds."""
    is_control = (F.length(name) > 4) & (F.lower(F.right(name, F.lit(4))) == ".txt")
    return F.when(is_control, F.substring(name, F.lit(1), F.length(name) - 4))


def control_stem(feed_name: Column) -> Column:
    """Stem of the control file that belongs to a feed file."""
    return F.concat(F.lit(CONTROL_FILE_PREFIX), file_stem(feed_name))
