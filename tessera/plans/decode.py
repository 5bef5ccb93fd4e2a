"""Decode a feed into its eleven record tables.

:func:`prepare` takes landing lines ``(source_file, line_no, line)`` and returns
one lazy DataFrame per table. All tables share one plan prefix: the split,
the context pass and the file acceptance check. When several tables are
written in one run, persist or checkpoint :attr:`Decoded.records` once (see
:func:`tessera.plans.daily_load.run_daily_load`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.codes import default_certificate, default_worker
from tessera.functions.dates import open_ended_date
from tessera.functions.numbers import implied_decimal
from tessera.functions.text import clean_text, text_field
from tessera.operators.context import DEFAULT_CHUNK, FeedContext, build_context
from tessera.operators.enrich import enrich_with_payment, payment_lookup
from tessera.operators.layout import project
from tessera.operators.repeating import numbered_incidents
from tessera.plans.feed_layout import LINEAGE, PAYMENT_JOIN, TABLES, WORKER_INCIDENT_COLUMNS
from tessera.sources.feed import split_feed_lines

TABLE_NAMES = list(TABLES)


@dataclass
class Decoded:
    """Context records of accepted files and the lazily built tables."""

    context: FeedContext
    records: DataFrame
    fecha_proceso: _dt.datetime
    dedupe_incidents: bool = True
    _payments: DataFrame | None = field(default=None, repr=False)

    @property
    def payments(self) -> DataFrame:
        if self._payments is None:
            self._payments = payment_lookup(self.records)
        return self._payments

    def table(self, name: str) -> DataFrame:
        return decode_table(self, name)

    def tables(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in (names or TABLE_NAMES)}


def prepare(
    landing: DataFrame,
    fecha_proceso: _dt.datetime,
    chunk_size: int = DEFAULT_CHUNK,
    dedupe_incidents: bool = True,
) -> Decoded:
    """Split, carry context and keep the records of accepted files."""
    ctx = build_context(split_feed_lines(landing), chunk_size)
    return Decoded(ctx, ctx.accepted_records(), fecha_proceso, dedupe_incidents)


def _lineage(fecha_proceso: _dt.datetime) -> list[Column]:
    return [
        F.col("source_file"),
        F.col("fecha_carga"),
        F.lit(fecha_proceso).cast("timestamp").alias("fecha_proceso"),
    ]


def decode_table(decoded: Decoded, name: str) -> DataFrame:
    """One record table of accepted files, with ``source_file, fecha_carga, fecha_proceso`` last."""
    types, layout = TABLES[name]
    rows = decoded.records.filter(F.col("record_type").isin(types))
    if name == "worker_incident":
        return _worker_incident(decoded)
    if name in PAYMENT_JOIN:
        key, folio = PAYMENT_JOIN[name]
        rows = enrich_with_payment(rows, decoded.payments, key, folio)
    return project(rows, layout, keep=_lineage(decoded.fecha_proceso))


def _worker_incident(decoded: Decoded) -> DataFrame:
    slots = numbered_incidents(decoded.records, dedupe=decoded.dedupe_incidents)
    key, folio = PAYMENT_JOIN["worker_incident"]
    joined = enrich_with_payment(slots, decoded.payments, key, folio)
    p = F.col("payload")
    columns = {
        "cve_nss": text_field(default_worker(F.col("worker"))),
        "cve_reg_patronal": text_field(clean_text(F.substring(p, 1, 11))),
        "cve_tipo_movimiento_incidencia": text_field(clean_text(F.col("incident_type"))),
        "fec_movimiento_incidencia": open_ended_date(F.col("incident_date")),
        "fec_transferencia": F.col("transfer_date"),
        "cve_entidad_origen": text_field(F.col("bank")),
        "num_folio_sua": text_field(F.col("folio")),
        "num_consecutivo": F.col("num_consecutivo"),
        "num_consecutivo_dia": text_field(F.col("batch_seq")),
        "cve_tipo_registro": text_field(F.col("record_type")),
        "cve_folio_incapacidad": text_field(default_certificate(F.col("certificate"))),
        "num_dias_incidencia": text_field(clean_text(F.col("days"))),
        "imp_sal_dia_int": implied_decimal(F.col("salary"), 7, 2),
        "cve_resultado_operacion": text_field(F.substring(p, 338, 2)),
        "cve_diagnostico_1": text_field(F.substring(p, 340, 3)),
        "cve_diagnostico_2": text_field(F.substring(p, 343, 3)),
        "cve_diagnostico_3": text_field(F.substring(p, 346, 3)),
        "fec_pago": F.col("fec_pago"),
        "cve_patron": text_field(F.substring(p, 1, 8)),
        "cve_modalidad": text_field(F.substring(p, 9, 2)),
        "dig_verificador": text_field(F.substring(p, 11, 1)),
        "tipo_orig": F.lit(1).cast("int"),
    }
    assert list(columns) == WORKER_INCIDENT_COLUMNS
    return joined.select(*[c.alias(n) for n, c in columns.items()], *_lineage(decoded.fecha_proceso))


def output_columns(name: str) -> list[str]:
    """Column names of a record table, lineage included."""
    _, layout = TABLES[name]
    names = WORKER_INCIDENT_COLUMNS if layout is None else [f.name for f in layout]
    return [*names, *LINEAGE]


def decode_without_payment(decoded: Decoded, name: str, keep: Sequence[str] = ("id",)) -> DataFrame:
    """A joined record table decoded before the payment join: every line once, ``fec_pago`` null.

    ``keep`` names columns of the records to add after the table's own.
    """
    types, layout = TABLES[name]
    rows = decoded.records.filter(F.col("record_type").isin(types)).withColumn(
        "fec_pago", F.lit(None).cast("date")
    )
    return project(rows, layout, keep=[*_lineage(decoded.fecha_proceso), *keep])
