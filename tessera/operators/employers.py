"""What many feeds together say about employers and workers: histories, payment gaps, workforces and identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_text
from tessera.operators.analytics import EMPLOYER_ATTRIBUTES
from tessera.operators.reconcile import MONEY


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _trimmed(position: int, length: int) -> Column:
    return F.trim(F.substring(F.col("payload"), position, length))


def employer_days(headers: DataFrame) -> DataFrame:
    """Each registration's attributes on each load date, from that day's latest header line.

    Columns: ``cve_reg_patronal, fecha_carga, version, attrs``. Headers without a registration or a date are left out.
    """
    rows = headers.filter(_filled(F.col("cve_reg_patronal")) & F.col("fecha_carga").isNotNull())
    return latest_per_day(
        rows.select(
            "cve_reg_patronal",
            "fecha_carga",
            F.struct("source_file", "id").alias("version"),
            F.struct(*EMPLOYER_ATTRIBUTES).alias("attrs"),
        )
    )


def latest_per_day(days: DataFrame) -> DataFrame:
    """Merge rows shaped like :func:`employer_days`; the order, grouping or repetition of files changes nothing."""
    return days.groupBy("cve_reg_patronal", "fecha_carga").agg(
        F.max("version").alias("version"), F.max_by("attrs", "version").alias("attrs")
    )


def employer_history(days: DataFrame) -> DataFrame:
    """One row per unbroken run of equal attributes of a registration, with the dates between which it held."""
    by_date = Window.partitionBy("cve_reg_patronal").orderBy("fecha_carga")
    changed = (F.row_number().over(by_date) == 1) | ~F.col("attrs").eqNullSafe(F.lag("attrs").over(by_date))
    starts = days.withColumn("_changed", changed).filter("_changed")
    following = F.lead("fecha_carga").over(by_date)
    return starts.select(
        "cve_reg_patronal",
        F.col("fecha_carga").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
        *[F.col(f"attrs.{a}").alias(a) for a in EMPLOYER_ATTRIBUTES],
    )


def office_collections(payment: DataFrame, history: DataFrame) -> DataFrame:
    """Payments and amounts per month and office, each credited to the office in charge of the employer on that day.

    ``history`` is that of :func:`employer_history`. A payment before an employer's first version counts for that
    version's office; one without a date or a known employer has no office. Payments are added up per employer and day
    before they meet the history, and every day falls into one version only, so no payment is lost or doubled.
    """
    amounts = {"core": ["imp_imss"], "retirement": ["imp_rcv"], "housing": ["imp_apo_pat", "imp_amor_info"]}
    per_day = payment.groupBy(clean_text(F.col("reg_patron")).alias("employer"), "fec_pago").agg(
        F.count(F.lit(1)).alias("payments"),
        *[sum((F.sum(c) for c in names[1:]), F.sum(names[0])).cast(MONEY).alias(name) for name, names in amounts.items()],
    )
    first = F.row_number().over(Window.partitionBy("cve_reg_patronal").orderBy("valid_from")) == 1
    versions = history.select(
        F.col("cve_reg_patronal").alias("_employer"),
        F.when(~first, F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"),
        "cve_delegacion",
        "cve_subdelegacion",
    )
    day = F.col("fec_pago")
    valid = (F.col("_from").isNull() | (day >= F.col("_from"))) & (F.col("_to").isNull() | (day <= F.col("_to")))
    credited = per_day.join(versions, (F.col("employer") == F.col("_employer")) & day.isNotNull() & valid, "left")
    return credited.groupBy(F.date_format(day, "yyyy-MM").alias("pay_month"), "cve_delegacion", "cve_subdelegacion").agg(
        F.sum("payments").alias("payments"),
        F.count_distinct(F.when(F.col("employer") != "", F.col("employer"))).alias("employers"),
        *[F.sum(name).cast(MONEY).alias(name) for name in amounts],
    )


def payment_gaps(payment: DataFrame) -> DataFrame:
    """Runs of calendar months without a payment between two paid months of an employer.

    Pay periods that are no month (``yyyyMM`` in digits) and rows without a registration do not count.
    """
    period = F.col("per_pago")
    month = F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 5, 2).cast("int") - 1
    paid = (
        payment.filter(F.col("reg_patron").isNotNull() & period.rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"))
        .select("reg_patron", "per_pago")
        .distinct()
        .select("reg_patron", month.alias("month"))
    )
    before = F.lag("month").over(Window.partitionBy("reg_patron").orderBy("month"))

    def text(m: Column) -> Column:
        return F.format_string("%04d%02d", F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"))

    return paid.withColumn("before", before).filter(F.col("month") - F.col("before") > 1).select(
        "reg_patron",
        text(F.col("before") + 1).alias("gap_from"),
        text(F.col("month") - 1).alias("gap_to"),
        (F.col("month") - F.col("before") - 1).cast("int").alias("months"),
    )


def workforce_changes(records: DataFrame) -> DataFrame:
    """Workers, joiners and leavers per employer and declared pay period, against the employer's previous period.

    Every worker of a period is counted there and, as someone who may leave, in the employer's next period. So
    both periods meet in one aggregation, without a join of workers to workers.
    """
    workers = (
        records.filter(F.col("record_type") == "03")
        .select(_trimmed(1, 11).alias("employer_key"), _trimmed(25, 6).alias("period"), _trimmed(31, 11).alias("worker"))
        .filter("employer_key != '' AND period != '' AND worker != ''")
        .distinct()
    )
    by_period = Window.partitionBy("employer_key").orderBy("period")
    periods = workers.select("employer_key", "period").distinct().select(
        "employer_key",
        "period",
        F.lag("period").over(by_period).alias("previous_period"),
        F.lead("period").over(by_period).alias("next_period"),
    )
    seen = workers.join(periods, ["employer_key", "period"]).select(
        "employer_key",
        "worker",
        F.inline(
            F.array(
                F.struct(F.col("period").alias("period"), F.lit(1).alias("now"), F.lit(0).alias("earlier")),
                F.struct(F.col("next_period").alias("period"), F.lit(0).alias("now"), F.lit(1).alias("earlier")),
            )
        ),
    )
    per_worker = seen.filter(F.col("period").isNotNull()).groupBy("employer_key", "period", "worker").agg(
        F.max("now").alias("now"), F.max("earlier").alias("earlier")
    )
    counts = per_worker.groupBy("employer_key", "period").agg(
        F.sum("now").alias("workers"),
        F.count(F.when(F.col("earlier") == 0, 1)).alias("joined"),
        F.count(F.when(F.col("now") == 0, 1)).alias("departed"),
    )
    has_previous = F.col("previous_period").isNotNull()
    return counts.join(periods, ["employer_key", "period"]).select(
        "employer_key",
        "period",
        "workers",
        "previous_period",
        F.when(has_previous, F.col("joined")).alias("joined"),
        F.when(has_previous, F.col("departed")).alias("departed"),
    )


def identity_conflicts(records: DataFrame) -> DataFrame:
    """Worker numbers used with several population keys (kind 'nss'), and keys used with several numbers ('curp')."""
    lines = (
        records.filter(F.col("record_type") == "03")
        .select(
            _trimmed(31, 11).alias("nss"),
            clean_text(F.substring(F.col("payload"), 55, 18)).alias("curp"),
            F.substring(F.col("payload"), 1, 11).alias("employer"),
        )
        .filter(_filled(F.col("nss")) & _filled(F.col("curp")))
        .distinct()
    )
    uses = lines.select(
        F.inline(
            F.array(
                F.struct(F.lit("nss").alias("kind"), F.col("nss").alias("identifier"), F.col("curp").alias("other")),
                F.struct(F.lit("curp").alias("kind"), F.col("curp").alias("identifier"), F.col("nss").alias("other")),
            )
        ),
        F.when(F.trim("employer") != "", F.col("employer")).alias("employer"),
    )
    return uses.groupBy("kind", "identifier").agg(
        F.count_distinct("other").alias("counterparts"), F.count_distinct("employer").alias("employers")
    ).filter(F.col("counterparts") > 1)
