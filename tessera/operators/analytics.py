"""Business reports over decoded record tables and the load registries.

Each report is a single aggregation, join or short iterative job over whole
tables. Distinct counts use Spark's two-phase distinct aggregation, which keeps
a skewed grouping key (a large bank, a large employer) from landing on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import digits_or_zero, implied_decimal
from tessera.operators.components import connected_components
from tessera.operators.reconcile import MONEY, SUMMARY_CORE, SUMMARY_RETIREMENT, WORKER_CORE, WORKER_RETIREMENT


def _total(cols: list[str]) -> Column:
    out = F.col(cols[0]).cast(MONEY)
    for c in cols[1:]:
        out = out + F.col(c).cast(MONEY)
    return out


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(Decimal("0.00"))).cast(MONEY)


def bank_daily_totals(payment: DataFrame) -> DataFrame:
    """Payments per transfer date, receiving bank and payment type, with their amounts."""
    return payment.groupBy("fec_tran", "cve_entidad_origen", "tipo_registro").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("reg_patron").alias("employers"),
        F.sum("imp_imss").cast(MONEY).alias("imss"),
        F.sum("imp_rcv").cast(MONEY).alias("rcv"),
        F.sum("imp_apo_pat").cast(MONEY).alias("housing"),
        F.sum("imp_amor_info").cast(MONEY).alias("amortisation"),
    )


def incident_days_by_type(incidents: DataFrame) -> DataFrame:
    """Incidents, distinct workers and days per incident month and type."""
    month = F.date_format(F.col("fec_movimiento_incidencia"), "yyyy-MM")
    return incidents.groupBy(month.alias("incident_month"), "cve_tipo_movimiento_incidencia").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("cve_nss").alias("workers"),
        F.coalesce(F.sum(digits_or_zero(F.col("num_dias_incidencia"))), F.lit(0)).cast("bigint").alias("days"),
    )


def top_employers_by_amount(payment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employers with the largest total paid, ties by key; a distributed top-k."""
    amount = _total(["imp_imss", "imp_rcv", "imp_apo_pat", "imp_amor_info"])
    totals = payment.filter(F.col("reg_patron").isNotNull()).groupBy("reg_patron").agg(
        F.sum(amount).cast(MONEY).alias("total"), F.count(F.lit(1)).alias("payments")
    )
    top = totals.orderBy(F.desc("total"), F.asc("reg_patron")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("reg_patron")))
    return top.select(rank.cast("int").alias("rank"), "reg_patron", "total", "payments")


def employer_period_totals(summary: DataFrame) -> DataFrame:
    """Declared contributions per employer and pay period across loaded files."""
    surcharges = ["imp_act_4seg_imss", "imp_recargos_4seg_imss", "imp_act_retiro_ces_vej", "imp_rec_retiro_ces_vej"]
    return summary.groupBy("cve_reg_patronal", "num_periodo_pago").agg(
        F.count(F.lit(1)).alias("summaries"),
        _money_sum(_total(SUMMARY_CORE)).alias("core"),
        _money_sum(_total(SUMMARY_RETIREMENT)).alias("retirement"),
        _money_sum(_total(surcharges)).alias("surcharges"),
        F.max("fec_pago").alias("last_paid"),
    )


def worker_contribution_history(detail: DataFrame) -> DataFrame:
    """Per worker and pay period: records, employers, days contributed and amounts."""
    return detail.filter(F.col("cve_nss").isNotNull()).groupBy("cve_nss", "num_periodo_pago").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("cve_reg_patronal").alias("employers"),
        F.coalesce(F.sum(digits_or_zero(F.col("num_dias_cotizados_mes"))), F.lit(0)).cast("bigint").alias("days"),
        _money_sum(_total(WORKER_CORE)).alias("core"),
        _money_sum(_total(WORKER_RETIREMENT)).alias("retirement"),
    )


def late_payments(validation: DataFrame) -> DataFrame:
    """Validations whose payment date is after the stated deadline, with the days late."""
    return validation.filter(
        F.col("fec_limite_pago").isNotNull() & F.col("fec_pago").isNotNull() & (F.col("fec_pago") > F.col("fec_limite_pago"))
    ).select(
        "source_file",
        "cve_reg_patronal",
        "num_folio_sua",
        "fec_limite_pago",
        "fec_pago",
        F.datediff("fec_pago", "fec_limite_pago").cast("int").alias("days_late"),
    )


def payment_exceptions(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Employer groups with no payment or several, with the detail lines they lose or double."""
    details = (
        records.filter(F.col("record_type") == "03")
        .groupBy("source_file", "group_no")
        .agg(F.count(F.lit(1)).alias("detail_lines"))
    )
    odd = matches.filter(F.col("payments") != 1)
    return odd.join(details, ["source_file", "group_no"], "left").select(
        "source_file",
        "group_no",
        "employer_key",
        "folio_no",
        F.col("payments").cast("bigint"),
        F.when(F.col("payments") == 0, "unpaid").otherwise("multiple").alias("kind"),
        F.coalesce(F.col("detail_lines"), F.lit(0)).cast("bigint").alias("detail_lines"),
    )


# Where the 07 and 08 blocks sit in a payment-date trailer (09) and a bank trailer (10):
# (count position, core position, retirement position).
TRAILER_BLOCKS = {
    "09": {"07": (113, 123, 137), "08": (179, 189, 203)},
    "10": {"07": (92, 102, 116), "08": (158, 168, 182)},
}


def trailer_detail_check(records: DataFrame) -> DataFrame:
    """Each 09 and 10 trailer's declared 07/08 counts and amounts against the lines it closes.

    A segment is a file, its batch (count of 00 lines so far) and its bank
    context. A 09 closes the segment's payment lines whose payment date (35,8)
    equals its own (23,8); a 10 closes all of them. Payment lines are summed
    per segment and date first, so the join sees one row per group.
    """
    p = F.col("payload")
    pays = records.filter(F.col("record_type").isin("07", "08")).select(
        "source_file",
        "batch_no",
        "bank",
        F.col("record_type").alias("block"),
        F.substring(p, 35, 8).alias("pay_date"),
        implied_decimal(F.substring(p, 59, 12), 12, 2).alias("core"),
        implied_decimal(F.substring(p, 71, 12), 12, 2).alias("rcv"),
    )
    seg = ["source_file", "batch_no", "bank", "block"]
    by_date = pays.groupBy(*seg, "pay_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("core").alias("core"), F.sum("rcv").alias("rcv")
    )
    by_segment = by_date.groupBy(*seg).agg(
        F.sum("n").alias("n"), F.sum("core").alias("core"), F.sum("rcv").alias("rcv")
    ).withColumn("pay_date", F.lit(None).cast("string"))

    def blocks(rtype: str) -> DataFrame:
        entries = [
            F.struct(
                F.lit(block).alias("block"),
                digits_or_zero(F.substring(p, c, 10)).alias("declared_count"),
                implied_decimal(F.substring(p, k, 14), 14, 2).alias("declared_core"),
                implied_decimal(F.substring(p, r, 14), 14, 2).alias("declared_retirement"),
            )
            for block, (c, k, r) in TRAILER_BLOCKS[rtype].items()
        ]
        date = F.substring(p, 23, 8) if rtype == "09" else F.lit(None).cast("string")
        return records.filter(F.col("record_type") == rtype).select(
            "source_file", "id", "record_type", "batch_no", "bank", date.alias("pay_date"), F.inline(F.array(*entries))
        )

    def check(trailers: DataFrame, actual: DataFrame, by_date_key: bool) -> DataFrame:
        t, a = trailers.alias("t"), actual.alias("a")
        cond = [
            F.col("t.source_file") == F.col("a.source_file"),
            F.col("t.batch_no") == F.col("a.batch_no"),
            F.col("t.bank").eqNullSafe(F.col("a.bank")),
            F.col("t.block") == F.col("a.block"),
        ]
        if by_date_key:
            cond.append(F.col("t.pay_date") == F.col("a.pay_date"))
        zero = F.lit(Decimal("0.00")).cast(MONEY)
        j = t.join(a, cond, "left")
        actual_count = F.coalesce(F.col("a.n"), F.lit(0)).cast("bigint")
        actual_core = F.coalesce(F.col("a.core").cast(MONEY), zero)
        actual_rcv = F.coalesce(F.col("a.rcv").cast(MONEY), zero)
        return j.select(
            F.col("t.source_file").alias("source_file"),
            F.col("t.id").alias("id"),
            F.col("t.record_type").alias("record_type"),
            F.col("t.block").alias("block"),
            F.col("t.declared_count").alias("declared_count"),
            actual_count.alias("actual_count"),
            F.col("t.declared_core").cast(MONEY).alias("declared_core"),
            actual_core.alias("actual_core"),
            F.col("t.declared_retirement").cast(MONEY).alias("declared_retirement"),
            actual_rcv.alias("actual_retirement"),
            (
                (F.col("t.declared_count") == actual_count)
                & (F.col("t.declared_core").cast(MONEY) == actual_core)
                & (F.col("t.declared_retirement").cast(MONEY) == actual_rcv)
            ).alias("matches"),
        )

    return check(blocks("09"), by_date, True).unionByName(check(blocks("10"), by_segment, False))


def duplicate_delivery_detection(landing: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Feed files with a line number on several rows, whether the copies differ, and how often it was delivered."""
    per_line = landing.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("line").alias("_texts")
    )
    per_file = per_line.groupBy("source_file").agg(
        F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).alias("repeated_lines"),
        F.sum(F.when(F.col("_texts") > 1, 1).otherwise(0)).alias("conflicting_lines"),
    ).filter(F.col("repeated_lines") > 0)
    deliveries = landing_files.groupBy(F.col("file_name").alias("source_file")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return per_file.join(deliveries, "source_file", "left").select(
        "source_file",
        F.col("repeated_lines").cast("bigint"),
        F.col("conflicting_lines").cast("bigint"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
    )


def late_deliveries(landing_files: DataFrame, headers: DataFrame, max_days: int = 1) -> DataFrame:
    """Feed deliveries received more than ``max_days`` after their header's transfer date."""
    feeds = landing_files.filter(F.col("file_kind") == "feed")
    h = headers.select(F.col("source_file").alias("file_name"), "transfer_date").filter(
        F.col("transfer_date").isNotNull()
    )
    days = F.datediff(F.to_date("received_at"), F.col("transfer_date"))
    return feeds.join(h, "file_name").filter(days > max_days).select(
        "file_name", "received_at", "transfer_date", days.cast("int").alias("days_late")
    )


def delivery_gap_days(landing_files: DataFrame) -> DataFrame:
    """Weekdays between the first and last feed delivery on which no feed arrived."""
    arrived = landing_files.filter(F.col("file_kind") == "feed").select(
        F.to_date("received_at").alias("missing_date")
    ).distinct()
    span = arrived.agg(F.min("missing_date").alias("lo"), F.max("missing_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    weekdays = days.filter(~F.dayofweek("missing_date").isin(1, 7))
    return weekdays.join(arrived, "missing_date", "left_anti")


def distinct_workers_approx(detail: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct insured workers per bank and transfer month, by HyperLogLog++."""
    month = F.date_format("fec_transferencia", "yyyy-MM")
    return detail.groupBy("cve_entidad_origen", month.alias("transfer_month")).agg(
        F.approx_count_distinct("cve_nss", rsd=relative_error).cast("double").alias("workers_estimate")
    )


def salary_quantiles_approx(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of daily base salary per bank, rank error at most 1/accuracy."""
    s = F.col("imp_ult_sal_dia_int_periodo")
    q = F.percentile_approx(s, [0.5, 0.9], accuracy)
    return detail.filter(s.isNotNull()).groupBy("cve_entidad_origen").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select(
        "cve_entidad_origen",
        "rows",
        F.col("_q")[0].cast("decimal(7,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(7,2)").alias("p90"),
    )


EMPLOYER_ATTRIBUTES = [
    "rfc_patron",
    "des_razon_social",
    "dom_calle_colonia",
    "cve_codigo_postal",
    "cve_delegacion",
    "cve_subdelegacion",
]


def employer_versions(headers: DataFrame) -> DataFrame:
    """Employer attributes per header line with the version key ``(fecha_carga, source_file, id)``."""
    return headers.select(
        "cve_reg_patronal",
        F.struct("fecha_carga", "source_file", "id").alias("version"),
        F.struct(*EMPLOYER_ATTRIBUTES).alias("attrs"),
        F.col("fecha_carga").alias("first_seen"),
        F.col("fecha_carga").alias("last_seen"),
    )


def merge_employers(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert employer versions by registration key; the newest version wins.

    Both inputs have the shape of :func:`employer_versions` (or of a previous
    merge result). The result is the same whatever the order or grouping of the
    updates, and merging the same rows twice changes nothing.
    """
    rows = updates if current is None else current.unionByName(updates)
    return rows.groupBy("cve_reg_patronal").agg(
        F.max_by("attrs", "version").alias("attrs"),
        F.max("version").alias("version"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def employer_table(merged: DataFrame) -> DataFrame:
    return merged.select("cve_reg_patronal", *[F.col(f"attrs.{a}").alias(a) for a in EMPLOYER_ATTRIBUTES], "first_seen", "last_seen")


def identity_groups(headers: DataFrame) -> DataFrame:
    """Registrations of one firm: connected components of registrations that share a tax id.

    Every registration is linked to the smallest one with the same tax id, which joins the same registrations as
    linking all pairs would. A registration without a tax id in common with another is a group of its own.
    """
    known = headers.filter(F.col("cve_reg_patronal").isNotNull()).select("cve_reg_patronal", "rfc_patron").distinct()
    first = known.filter(F.col("rfc_patron").isNotNull()).groupBy("rfc_patron").agg(F.min("cve_reg_patronal").alias("first"))
    groups = connected_components(known.join(first, "rfc_patron"), "cve_reg_patronal", "first")
    labels = (
        known.select("cve_reg_patronal")
        .distinct()
        .join(groups, F.col("cve_reg_patronal") == F.col("node"), "left")
        .select("cve_reg_patronal", F.coalesce("component", "cve_reg_patronal").alias("group_key"))
    )
    sizes = labels.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_key").select("cve_reg_patronal", "group_key", "group_size")
