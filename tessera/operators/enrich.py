"""Payment enrichment: attach each employer group's payment date to its detail records.

The payment side is one narrow row per payment line (types 07 and 08). Detail
records join it on file, employer key, folio number and the group's context.
The join is an inner equi-join on purpose: a group without payment loses its
rows and a group with two payments doubles them, which the count check against
the control file then exposes. Strategy is left to Catalyst and adaptive
execution: the payment side is small per group but grows with the data, so it
is never forced into a broadcast, and skewed groups are split by AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.charset import is_ascii_digits
from tessera.functions.dates import strict_date
from tessera.functions.text import clean_text

PAYMENT_TYPES = ["07", "08"]
# Columns two lines must share to belong to the same payment group.
GROUP_KEYS = ["source_file", "employer_key", "folio_no", "transfer_date", "bank", "batch_seq", "group_no"]


def folio_number(c: Column) -> Column:
    """Folio as an integer: ASCII digits give their value, other text 0, null stays null."""
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        is_ascii_digits(c), c.try_cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))


def payment_lookup(records: DataFrame) -> DataFrame:
    """One row per payment line: cleaned employer key (11,11), folio (23,6), payment date (35,8) and context."""
    p = F.col("payload")
    return records.filter(F.col("record_type").isin(PAYMENT_TYPES)).select(
        "source_file",
        clean_text(F.substring(p, 11, 11)).alias("employer_key"),
        folio_number(F.substring(p, 23, 6)).alias("folio_no"),
        strict_date(F.substring(p, 35, 8)).alias("fec_pago"),
        "transfer_date",
        "bank",
        "batch_seq",
        "group_no",
    )


def group_key(records: DataFrame, key: str, folio: str) -> DataFrame:
    """Add ``employer_key`` and ``folio_no`` to detail records.

    ``key`` is ``clean`` (cleaned (1,11)) or ``raw`` ((1,11) as is); ``folio`` is
    ``own`` ((31,6) of the line) or ``context`` (the folio of the group's header).
    """
    p = F.col("payload")
    raw_key = F.substring(p, 1, 11)
    key_col = clean_text(raw_key) if key == "clean" else raw_key
    folio_col = F.substring(p, 31, 6) if folio == "own" else F.col("folio")
    return records.withColumn("employer_key", key_col).withColumn("folio_no", folio_number(folio_col))


def enrich_with_payment(records: DataFrame, payments: DataFrame, key: str, folio: str) -> DataFrame:
    """Inner-join detail records to their group's payment lines, adding ``fec_pago``.

    Nulls never match. No match drops the record; two matches give two rows.
    """
    keyed = group_key(records, key, folio)
    return keyed.join(payments, GROUP_KEYS, "inner")
