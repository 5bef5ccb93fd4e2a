"""Counts and money totals of decoded tables, checked against the sender's control file.

Every total is one ``groupBy`` with partial aggregation over a union of narrow
per-table projections, so each table is read once and only a few rows per file
and record type are shuffled. Control files hold about a dozen lines per feed;
they are joined by key and left to adaptive execution to broadcast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.codes import control_file_stem, control_key_type, control_stem
from tessera.functions.text import strip_thousands_decimal, strip_thousands_long
from tessera.operators.context import VALID_TYPES
from tessera.sources.feed import split_control_lines

MONEY = DecimalType(18, 2)
MEASURES = ["core", "core_surcharge", "retirement", "retirement_surcharge"]


def _sum(*names: str) -> Column:
    total = F.col(names[0]).cast(MONEY)
    for n in names[1:]:
        total = total + F.col(n).cast(MONEY)
    return total.cast(MONEY)


def _zero() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


# Seven core insurance branches of a worker detail (03) line.
WORKER_CORE = [
    "imp_cuota_fija_eym",
    "imp_cuota_excedente_eym",
    "imp_prest_dinero_eym",
    "imp_gastos_medicos_pensionados",
    "imp_riesgos_trabajo",
    "imp_invalidez_vida",
    "imp_guarderias_prest_sociales",
]
WORKER_RETIREMENT = ["imp_retiro", "imp_ces_vej_pat", "imp_ces_vej_obr"]
# The same seven branches on an employer summary (05) line.
SUMMARY_CORE = [*WORKER_CORE[:6], "imp_guarderia_prest_sociales"]
SUMMARY_RETIREMENT = ["imp_retiro", "imp_ces_vej"]


def _trailer(suffix: str) -> dict[str, Column]:
    return {
        "core": _sum(f"tot_4seg_imss_regs_07{suffix}", f"tot_4seg_imss_regs_08{suffix}"),
        "retirement": _sum(f"tot_rcv_regs_07{suffix}", f"tot_rcv_regs_08{suffix}"),
    }


def measure_matrix() -> dict[str, dict[str, Column]]:
    """Per table, how the four control measures are computed from one row; missing ones are 0."""
    return {
        "worker_detail": {
            "core": _sum(*WORKER_CORE),
            "core_surcharge": _sum("imp_act_recargos_4seg_imss"),
            "retirement": _sum(*WORKER_RETIREMENT),
            "retirement_surcharge": _sum("imp_act_recargos_retiro", "imp_act_recargos_ces_vej"),
        },
        "employer_summary": {
            "core": _sum(*SUMMARY_CORE),
            "core_surcharge": _sum("imp_act_4seg_imss", "imp_recargos_4seg_imss"),
            "retirement": _sum(*SUMMARY_RETIREMENT),
            "retirement_surcharge": _sum("imp_act_retiro_ces_vej", "imp_rec_retiro_ces_vej"),
        },
        "payment_validation": {
            "core": _sum("imp_tdep_cta_imss_cuatro"),
            "retirement": _sum("imp_tdep_cta_imss_rcv"),
        },
        "payment": {"core": _sum("imp_imss"), "retirement": _sum("imp_rcv")},
        "date_trailer": _trailer("_fec_pago"),
        "bank_trailer": _trailer("_er"),
        "batch_trailer": _trailer(""),
    }


def _type_column(name: str) -> Column:
    return F.col("tipo_registro") if name == "payment" else F.col("cve_tipo_registro")


def measured_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Union of every table projected to ``source_file, fecha_carga, record_type`` and the four measures."""
    matrix = measure_matrix()
    parts = []
    for name, df in tables.items():
        m = matrix.get(name, {})
        parts.append(
            df.select(
                "source_file",
                "fecha_carga",
                _type_column(name).alias("record_type"),
                *[(m[k] if k in m else _zero()).alias(k) for k in MEASURES],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and four exact sums per ``(source_file, record_type)`` that has rows."""
    return measured_rows(tables).groupBy("source_file", "record_type").agg(
        F.first("fecha_carga").alias("transfer_date"),
        F.count(F.lit(1)).alias("record_count"),
        *[F.sum(k).cast(MONEY).alias(k) for k in MEASURES],
    )


def record_counts(totals: DataFrame) -> DataFrame:
    """Decoded rows per file and record type, after the payment join."""
    return totals.select("source_file", "transfer_date", "record_type", "record_count")


def control_totals(totals: DataFrame, files: DataFrame) -> DataFrame:
    """Twelve rows per accepted file, one per record type, zeros where a type has no rows.

    ``files`` holds one ``source_file`` per accepted file. The grid of types is an
    ``explode`` of a literal array, not a join.
    """
    grid = files.select("source_file", F.explode(F.array(*[F.lit(t) for t in VALID_TYPES])).alias("record_type"))
    joined = grid.join(totals, ["source_file", "record_type"], "left")
    return joined.select(
        "source_file",
        "record_type",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        *[F.coalesce(F.col(k), _zero()).cast(MONEY).alias(k) for k in MEASURES],
    )


def loaded_total(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded records per accepted file: all record types except incidents (04) and type 08."""
    loaded = counts.filter(~F.col("record_type").isin("04", "08")).groupBy("source_file").agg(
        F.sum("record_count").alias("_n")
    )
    return files.select("source_file").join(loaded, "source_file", "left").select(
        "source_file", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("loaded_records")
    )


def trailer_totals(ctl_totals: DataFrame) -> DataFrame:
    """Declared 07 plus 08 core and retirement amounts of trailer types 09, 10 and 11."""
    return ctl_totals.filter(F.col("record_type").isin("09", "10", "11")).select(
        "source_file", "record_type", "core", "retirement"
    )


def control_fields(control_lines: DataFrame) -> DataFrame:
    """Distinct control-file lines split into seven raw fields."""
    lines = control_lines.select("source_file", "line").distinct()
    return split_control_lines(lines.withColumn("line_no", F.lit(None).cast("bigint")))


def declared_totals(control_lines: DataFrame) -> DataFrame:
    """Declared count and four amounts per control line, keyed by the control file's stem."""
    f = control_fields(control_lines)
    return f.select(
        control_file_stem(F.col("source_file")).alias("control_stem"),
        F.col("source_file").alias("control_file"),
        control_key_type(F.col("tipo_registro")).alias("record_type"),
        strip_thousands_long(F.col("casos")).alias("declared_count"),
        strip_thousands_decimal(F.col("cuatro_ramos")).alias("declared_core"),
        strip_thousands_decimal(F.col("act_recargos")).alias("declared_core_surcharge"),
        strip_thousands_decimal(F.col("rcv")).alias("declared_retirement"),
        strip_thousands_decimal(F.col("act_recargos_rcv")).alias("declared_retirement_surcharge"),
    )


def pair_control(files: DataFrame, control_lines: DataFrame) -> DataFrame:
    """Each feed file with the name of its control file, 'FECH' + stem + '.txt' in any letter case, else null."""
    controls = control_lines.select(F.col("source_file").alias("control_file")).distinct()
    controls = controls.withColumn("control_stem", control_file_stem(F.col("control_file")))
    paired = files.select("source_file").withColumn("control_stem", control_stem(F.col("source_file")))
    return paired.join(controls, "control_stem", "left").groupBy("source_file").agg(
        F.min("control_file").alias("control_file")
    )


def declared_for_files(files: DataFrame, control_lines: DataFrame) -> DataFrame:
    """Declared control rows attached to their feed file's ``source_file``."""
    stems = files.select("source_file", control_stem(F.col("source_file")).alias("control_stem"))
    return stems.join(declared_totals(control_lines), "control_stem").drop("control_stem", "control_file")


def reconciliation_report(ctl_totals: DataFrame, declared: DataFrame) -> DataFrame:
    """Computed against declared count and four amounts, per file and record type present on both sides."""
    joined = ctl_totals.join(declared, ["source_file", "record_type"], "inner")
    return joined.select(
        "source_file",
        "record_type",
        F.col("record_count").alias("computed_count"),
        "declared_count",
        F.col("core").alias("computed_core"),
        "declared_core",
        F.col("core_surcharge").alias("computed_core_surcharge"),
        "declared_core_surcharge",
        F.col("retirement").alias("computed_retirement"),
        "declared_retirement",
        F.col("retirement_surcharge").alias("computed_retirement_surcharge"),
        "declared_retirement_surcharge",
    )


def control_join(ctl_totals: DataFrame, declared: DataFrame) -> DataFrame:
    return reconciliation_report(ctl_totals, declared).select(
        "source_file",
        "record_type",
        "computed_count",
        "declared_count",
        "computed_core",
        "declared_core",
        "computed_retirement",
        "declared_retirement",
    )


def count_check(counts: DataFrame, declared: DataFrame, with_control: DataFrame) -> DataFrame:
    """Computed (type, count) pairs, except 04 and 08, that no declared line of the file states.

    One-directional: a type that is only declared is not listed. ``with_control``
    lists the files that have a control file.
    """
    computed = counts.filter(~F.col("record_type").isin("04", "08")).join(
        with_control.select("source_file"), "source_file"
    )
    d = declared.select(
        "source_file", "record_type", F.col("declared_count").alias("record_count")
    )
    return computed.join(d, ["source_file", "record_type", "record_count"], "left_anti").select(
        "source_file", "record_type", F.col("record_count").alias("computed_count")
    )


def amount_check(trailers: DataFrame, declared: DataFrame, with_control: DataFrame) -> DataFrame:
    """Trailer (type, core, retirement) totals that no declared line of the file states, compared as numbers."""
    computed = trailers.join(with_control.select("source_file"), "source_file")
    d = declared.select(
        "source_file",
        "record_type",
        F.col("declared_core").alias("core"),
        F.col("declared_retirement").alias("retirement"),
    )
    return computed.join(d, ["source_file", "record_type", "core", "retirement"], "left_anti").select(
        "source_file",
        "record_type",
        F.col("core").alias("computed_core"),
        F.col("retirement").alias("computed_retirement"),
    )


def verdict(files: DataFrame, pairing: DataFrame, counts_bad: DataFrame, amounts_bad: DataFrame) -> DataFrame:
    """One verdict per accepted file: NO_CONTROL, OK when both checks are clean, else MISMATCH."""
    nc = counts_bad.groupBy("source_file").agg(F.count(F.lit(1)).alias("count_mismatches"))
    na = amounts_bad.groupBy("source_file").agg(F.count(F.lit(1)).alias("amount_mismatches"))
    out = (
        files.select("source_file")
        .join(pairing, "source_file", "left")
        .join(nc, "source_file", "left")
        .join(na, "source_file", "left")
    )
    has = F.col("control_file").isNotNull()
    cm = F.coalesce(F.col("count_mismatches"), F.lit(0)).cast("bigint")
    am = F.coalesce(F.col("amount_mismatches"), F.lit(0)).cast("bigint")
    return out.select(
        "source_file",
        "control_file",
        has.alias("has_control"),
        cm.alias("count_mismatches"),
        am.alias("amount_mismatches"),
        F.when(~has, "NO_CONTROL").when((cm == 0) & (am == 0), "OK").otherwise("MISMATCH").alias("status"),
    )


def weighted_measures(
    rows: DataFrame,
    measures: dict[str, Column],
    record_type: Column,
    weight: Column,
) -> DataFrame:
    """Project rows to ``source_file, fecha_carga, record_type, n`` and the four measures times ``weight``."""
    w = weight.cast("bigint")
    return rows.select(
        "source_file",
        "fecha_carga",
        record_type.alias("record_type"),
        w.alias("n"),
        *[((measures[k] if k in measures else _zero()) * w).cast(MONEY).alias(k) for k in MEASURES],
    )


def totals_from_measured(measured: DataFrame) -> DataFrame:
    """Row count and four sums per file and record type from weighted measure rows."""
    return measured.groupBy("source_file", "record_type").agg(
        F.max("fecha_carga").alias("transfer_date"),
        F.sum("n").cast("bigint").alias("record_count"),
        *[F.sum(k).cast(MONEY).alias(k) for k in MEASURES],
    ).filter(F.col("record_count") > 0)
