"""Stand-ins for personal identifiers, which join like the originals but can't be traced back without a secret.

A token is the identifier's keyed hash (HMAC-SHA256). A plain hash would not do: all worker numbers can be tried in minutes.
The hash is taken in Python, because the text of a built-in expression, secret included, shows in query plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.text import clean_text

# A shorter secret could be found by trying.
SHORTEST_SECRET = 16


def tokeniser(secret: bytes) -> Callable[[Column], Column]:
    """A function from an identifier's column to that of its tokens, 64 hexadecimal digits each; null stays null."""
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret must have at least {SHORTEST_SECRET} bytes")

    def token(identifier: str) -> str:
        return hmac.new(secret, identifier.encode(), hashlib.sha256).hexdigest()

    def keyed_token(identifiers: pd.Series) -> pd.Series:
        codes, values = pd.factorize(identifiers)
        tokens = [token(v) for v in values]
        return pd.Series([tokens[c] if c >= 0 else None for c in codes], dtype=object)

    return F.pandas_udf(keyed_token, "string")


def release(details: DataFrame, incidents: DataFrame, secret: bytes | None = None) -> DataFrame:
    """One row per worker detail and per incident, with tokens for worker and employer, the date and the daily salary.

    Identifiers are cleaned first, so that spellings of one number get one token; blank ones get none. Without a
    ``secret`` a random one is used, and the tokens join within this result only.
    """
    token = tokeniser(secrets.token_bytes(32) if secret is None else secret)

    def rows(table: DataFrame, name: str, date: str, salary: str) -> DataFrame:
        return table.select(
            F.lit(name).alias("table_name"),
            *[F.nullif(clean_text(F.col(c)), F.lit("")).alias(c) for c in ("cve_nss", "cve_reg_patronal")],
            F.col(date).alias("event_date"),
            F.col(salary).cast(DecimalType(7, 2)).alias("daily_salary"),
        )

    both = rows(details, "worker_detail", "fec_pago", "imp_ult_sal_dia_int_periodo").unionByName(
        rows(incidents, "worker_incident", "fec_movimiento_incidencia", "imp_sal_dia_int")
    )
    return both.select(
        "table_name",
        token(F.col("cve_nss")).alias("worker_token"),
        token(F.col("cve_reg_patronal")).alias("employer_token"),
        "event_date",
        "daily_salary",
    )
