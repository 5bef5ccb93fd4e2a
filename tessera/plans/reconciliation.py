"""Reconcile decoded feed files against their control files, as one lazy plan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import reconcile as rc
from tessera.operators.layout import Field, cut_fields, field_column
from tessera.plans.decode import Decoded
from tessera.session import materialize


@dataclass
class Reconciliation:
    """Every intermediate of the control check, each a lazy DataFrame."""

    files: DataFrame
    totals: DataFrame
    counts: DataFrame
    control_totals: DataFrame
    trailers: DataFrame
    loaded: DataFrame
    pairing: DataFrame
    with_control: DataFrame
    declared: DataFrame
    count_mismatches: DataFrame
    amount_mismatches: DataFrame
    report: DataFrame
    verdict: DataFrame


def accepted_files(decoded: Decoded) -> DataFrame:
    return decoded.context.files.filter("accepted").select(
        "source_file", F.col("transfer_date").alias("fecha_carga")
    )


def reconcile(decoded: Decoded, control_lines: DataFrame, tables: dict[str, DataFrame] | None = None) -> Reconciliation:
    """Build the count and amount checks of every accepted file.

    ``tables`` may be given when the decoded tables were already materialised
    (for example read back from the target layer); by default they are decoded.
    The totals have a row per file and record type. They are stored first, as every
    check and report reads them and would otherwise pass over all records again.
    """
    files = accepted_files(decoded)
    totals = materialize(rc.type_totals(tables) if tables else type_totals_from_records(decoded), "type-totals")
    counts = rc.record_counts(totals)
    ctl = rc.control_totals(totals, files)
    trailers = rc.trailer_totals(ctl)
    loaded = rc.loaded_total(counts, files)
    pairing = rc.pair_control(files, control_lines)
    with_control = pairing.filter(F.col("control_file").isNotNull())
    declared = rc.declared_for_files(files, control_lines)
    bad_counts = rc.count_check(counts, declared, with_control)
    bad_amounts = rc.amount_check(trailers, declared, with_control)
    report = rc.reconciliation_report(ctl, declared)
    verdict = rc.verdict(files, pairing, bad_counts, bad_amounts)
    return Reconciliation(
        files, totals, counts, ctl, trailers, loaded, pairing, with_control, declared,
        bad_counts, bad_amounts, report, verdict,
    )


def type_totals_from_records(decoded: Decoded) -> DataFrame:
    """Per file and record type, the decoded row count and control measures, in one pass over the records.

    Equal to counting the decoded tables, without building them: a record of a
    joined type counts once per matching payment line, so the payment side is
    first reduced to one row per group key with its number of lines, and each
    record carries that number as a weight. Measures are compiled from the same
    layout fields the tables use.
    """
    from tessera.operators.enrich import GROUP_KEYS, group_key
    from tessera.operators.repeating import numbered_incidents
    from tessera.plans.feed_layout import PAYMENT_JOIN, TABLES

    matches = decoded.payments.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("_matches"))
    parts = []
    for name, (types, _) in TABLES.items():
        if name == "worker_incident":
            rows = numbered_incidents(decoded.records, dedupe=decoded.dedupe_incidents, numbered=False)
        else:
            rows = decoded.records.filter(F.col("record_type").isin(types))
        weight = F.lit(1)
        if name in PAYMENT_JOIN:
            key, folio = PAYMENT_JOIN[name]
            rows = group_key(rows, key, folio).join(matches, GROUP_KEYS)
            weight = F.col("_matches")
        rows = cut_fields(rows, measured_fields(name))
        parts.append(rc.weighted_measures(rows, line_measures(name), F.col("record_type"), weight))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return rc.totals_from_measured(out)


def measured_fields(name: str) -> list[Field]:
    """The fields of a table's lines that :func:`line_measures` adds up."""
    from tessera.plans.feed_layout import TABLES

    names = {n for fields in _measure_fields().get(name, {}).values() for n in fields}
    return [f for f in TABLES[name][1] or [] if f.name in names]


def line_measures(name: str) -> dict[str, Column]:
    """The control measures of a table's lines, computed from their cut :func:`measured_fields`; missing ones are 0."""
    by_name = {f.name: f for f in measured_fields(name)}
    measures = {}
    for measure, names in _measure_fields().get(name, {}).items():
        amounts = [field_column(by_name[n]).cast(rc.MONEY) for n in names]
        measures[measure] = sum(amounts[1:], amounts[0])
    return measures


# Types whose records are kept only as often as their group has payment lines, with their tables.
JOINED_TYPES = {"02": "employer_header", "03": "worker_detail", "05": "employer_summary", "06": "payment_validation"}


def reconciliation_breakdown(decoded: Decoded, control_lines: DataFrame) -> DataFrame:
    """Why a file's joined records differ from its control file, for each type that the control file declares.

    Of every measure, ``difference`` is what is declared beyond the table's total. ``lost`` is what lines of unpaid groups
    lack, ``extra`` what repeated payments doubled, and ``unexplained`` what is declared beyond all lines once each, so
    that difference = lost - extra + unexplained.
    """
    from tessera.operators.enrich import GROUP_KEYS, group_key
    from tessera.plans.feed_layout import PAYMENT_JOIN

    matches = decoded.payments.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("_matches"))
    lines = None
    for record_type, name in JOINED_TYPES.items():
        rows = group_key(decoded.records.filter(F.col("record_type") == record_type), *PAYMENT_JOIN[name])
        measures, nothing = line_measures(name), F.lit(0).cast(rc.MONEY)
        part = cut_fields(rows.join(matches, GROUP_KEYS, "left"), measured_fields(name)).select(
            "source_file",
            "record_type",
            F.coalesce("_matches", F.lit(0)).alias("m"),
            F.lit(1).cast(rc.MONEY).alias("count"),
            *[measures.get(c, nothing).cast(rc.MONEY).alias(c) for c in ("core", "retirement")],
        )
        lines = part if lines is None else lines.unionByName(part)
    kinds = {"count": "bigint", "core": "decimal(18,2)", "retirement": "decimal(18,2)"}
    weights = {"all": F.lit(1), "lost": F.when(F.col("m") == 0, 1).otherwise(0), "extra": F.greatest(F.col("m") - 1, F.lit(0))}
    sums = [F.sum(F.col(c) * w).alias(f"{part}_{c}") for c in kinds for part, w in weights.items()]
    found = lines.groupBy("source_file", "record_type").agg(*sums)
    declared = rc.declared_for_files(accepted_files(decoded), control_lines).filter(F.col("record_type").isin(list(JOINED_TYPES)))
    stated = declared.groupBy("source_file", "record_type").agg(*[F.sum(f"declared_{c}").alias(f"declared_{c}") for c in kinds])
    out = []
    for c, kind in kinds.items():
        every, lost, extra = (F.coalesce(f"{part}_{c}", F.lit(0)) for part in ("all", "lost", "extra"))
        unexplained = F.col(f"declared_{c}") - every
        values = {"difference": unexplained + lost - extra, "lost": lost, "extra": extra, "unexplained": unexplained}
        out += [value.cast(kind).alias(f"{part}_{c}") for part, value in values.items()]
    return stated.join(found, ["source_file", "record_type"], "left").select("source_file", "record_type", *out)


def _measure_fields() -> dict[str, dict[str, list[str]]]:
    """Field names summed into each control measure, per table."""
    trailer = {
        "date_trailer": "_fec_pago",
        "bank_trailer": "_er",
        "batch_trailer": "",
    }
    out = {
        "worker_detail": {
            "core": rc.WORKER_CORE,
            "core_surcharge": ["imp_act_recargos_4seg_imss"],
            "retirement": rc.WORKER_RETIREMENT,
            "retirement_surcharge": ["imp_act_recargos_retiro", "imp_act_recargos_ces_vej"],
        },
        "employer_summary": {
            "core": rc.SUMMARY_CORE,
            "core_surcharge": ["imp_act_4seg_imss", "imp_recargos_4seg_imss"],
            "retirement": rc.SUMMARY_RETIREMENT,
            "retirement_surcharge": ["imp_act_retiro_ces_vej", "imp_rec_retiro_ces_vej"],
        },
        "payment_validation": {"core": ["imp_tdep_cta_imss_cuatro"], "retirement": ["imp_tdep_cta_imss_rcv"]},
        "payment": {"core": ["imp_imss"], "retirement": ["imp_rcv"]},
    }
    for table, suffix in trailer.items():
        out[table] = {
            "core": [f"tot_4seg_imss_regs_07{suffix}", f"tot_4seg_imss_regs_08{suffix}"],
            "retirement": [f"tot_rcv_regs_07{suffix}", f"tot_rcv_regs_08{suffix}"],
        }
    return out
