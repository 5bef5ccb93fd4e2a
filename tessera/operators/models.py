"""Learned checks over decoded contributions: an employer baseline and a late-payment classifier.

Both models pre-aggregate before any per-employer step, so a very large
employer contributes a short series (one row per pay period), never its raw
rows, to a single task.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.reconcile import MONEY, SUMMARY_CORE


GROUP = ["source_file", "batch_no", "group_no"]


def group_profile(summary: DataFrame, records: DataFrame) -> DataFrame:
    """One row per employer group's summary: employer, folio, period, worker lines and core amount.

    Both inputs have the columns of ``GROUP``, since a folio may repeat in a file. Worker lines are counted before any
    payment is joined, so that a group paid twice counts once.
    """
    core = sum((F.col(c).cast(MONEY) for c in SUMMARY_CORE[1:]), F.col(SUMMARY_CORE[0]).cast(MONEY))
    groups = summary.select(*GROUP, "cve_reg_patronal", "num_folio_sua", "num_periodo_pago", core.cast("double").alias("core"))
    workers = records.filter("record_type = '03'").groupBy(*GROUP).agg(F.count(F.lit(1)).cast("double").alias("workers"))
    return groups.join(workers, GROUP, "left").fillna(0.0, ["workers"])


def contribution_anomalies(profile: DataFrame, threshold: float = 3.5, min_groups: int = 3) -> DataFrame:
    """Flag groups whose core amount or worker count departs from the employer's usual level.

    The employer's usual level is the median of ``log1p`` of each measure over
    all its groups, and its spread the median absolute deviation (both by
    approximate percentiles, which aggregate partially). Employers with fewer
    than ``min_groups`` groups have no level of their own: theirs is the median
    over the groups of all employers, with half the interquartile range as its
    spread. A group is flagged when a robust z-score exceeds ``threshold``.
    """
    logged = profile.withColumn("_lc", F.log1p("core")).withColumn("_lw", F.log1p("workers"))
    everyone = logged.select(
        F.struct(*[F.percentile_approx(m, [0.25, 0.5, 0.75], 10000).alias(m) for m in ("_lc", "_lw")])
    ).scalar()
    own = logged.groupBy("cve_reg_patronal").agg(
        F.count(F.lit(1)).alias("groups"),
        F.percentile_approx("_lc", 0.5, 10000).alias("_oc"),
        F.percentile_approx("_lw", 0.5, 10000).alias("_ow"),
    )
    few = F.col("groups") < min_groups
    centre = own.withColumn("_all", F.when(few, everyone)).select(
        "cve_reg_patronal",
        "groups",
        "_all",
        F.coalesce(F.col("_all._lc")[1], "_oc").alias("_mc"),
        F.coalesce(F.col("_all._lw")[1], "_ow").alias("_mw"),
    )
    dev = logged.join(centre, "cve_reg_patronal").withColumn("_dc", F.abs(F.col("_lc") - F.col("_mc"))).withColumn(
        "_dw", F.abs(F.col("_lw") - F.col("_mw"))
    )

    def half_range(m: str) -> Column:
        quartiles = F.first("_all").getField(m)
        return (quartiles[2] - quartiles[0]) / 2

    spread = dev.groupBy("cve_reg_patronal").agg(
        F.coalesce(half_range("_lc"), F.percentile_approx("_dc", 0.5, 10000)).alias("_sc"),
        F.coalesce(half_range("_lw"), F.percentile_approx("_dw", 0.5, 10000)).alias("_sw"),
    )
    scored = dev.join(spread, "cve_reg_patronal")

    def z(d: str, s: str) -> Column:
        # 1.4826 turns a median absolute deviation into a normal-equivalent standard deviation.
        return F.col(d) / F.greatest(F.col(s) * 1.4826, F.lit(0.05))

    return scored.select(
        "source_file",
        "cve_reg_patronal",
        "num_folio_sua",
        "num_periodo_pago",
        "workers",
        "core",
        "groups",
        F.expm1("_mc").alias("usual_core"),
        F.expm1("_mw").alias("usual_workers"),
        z("_dc", "_sc").alias("core_score"),
        z("_dw", "_sw").alias("workers_score"),
    ).withColumn("anomalous", (F.col("core_score") > threshold) | (F.col("workers_score") > threshold))


FEATURES = ["prior_payments", "prior_late_rate", "prior_mean_days_late", "log_deposit", "deadline_slack"]


def payment_history(validation: DataFrame) -> DataFrame:
    """Per employer and payment month: late payments, payments, and history before that month.

    Validations are first reduced to one row per employer and month, so the
    per-employer window runs over months, not raw rows.
    """
    v = validation.filter(F.col("fec_pago").isNotNull() & F.col("fec_limite_pago").isNotNull())
    late_days = F.datediff("fec_pago", "fec_limite_pago")
    monthly = v.groupBy("cve_reg_patronal", F.trunc("fec_pago", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(late_days > 0, 1).otherwise(0)).alias("late"),
        F.sum(F.greatest(late_days, F.lit(0))).alias("days_late"),
        F.avg(F.log1p(F.col("imp_tdep_cta_imss_cuatro").cast("double"))).alias("log_deposit"),
        F.avg(F.datediff("fec_limite_pago", F.try_to_date(F.concat(F.col("num_periodo_pago"), F.lit("01")), "yyyyMMdd"))).alias(
            "deadline_slack"
        ),
    )
    before = Window.partitionBy("cve_reg_patronal").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    prior_n = F.coalesce(F.sum("payments").over(before), F.lit(0))
    prior_late = F.coalesce(F.sum("late").over(before), F.lit(0))
    prior_days = F.coalesce(F.sum("days_late").over(before), F.lit(0))
    return monthly.select(
        "cve_reg_patronal",
        "month",
        "payments",
        "late",
        "days_late",
        prior_n.cast("double").alias("prior_payments"),
        F.when(prior_n > 0, prior_late / prior_n).otherwise(0.0).alias("prior_late_rate"),
        F.when(prior_n > 0, prior_days / prior_n).otherwise(0.0).alias("prior_mean_days_late"),
        F.coalesce(F.col("log_deposit"), F.lit(0.0)).alias("log_deposit"),
        F.coalesce(F.col("deadline_slack").cast("double"), F.lit(0.0)).alias("deadline_slack"),
        (F.col("late") > 0).cast("double").alias("label"),
    )


def train_late_payment_model(history: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of 'some payment that month was late' on the history features."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(history)
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(rows)


def late_probability(model: LogisticRegressionModel) -> Column:
    """The model's probability of a late payment, as an expression over the feature columns."""
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        odds = odds + F.col(name) * F.lit(float(weight))
    return 1 / (1 + F.exp(-odds))


def next_payment_risk(history: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Each employer's probability that its next payment misses the deadline, from all its months so far."""
    totals = history.groupBy("cve_reg_patronal").agg(
        F.max("month").alias("last_month"),
        F.sum("payments").cast("double").alias("prior_payments"),
        F.sum("late").cast("double").alias("_late"),
        F.sum("days_late").cast("double").alias("_days"),
        F.avg("log_deposit").alias("log_deposit"),
        F.avg("deadline_slack").alias("deadline_slack"),
    )
    current = totals.select(
        "cve_reg_patronal",
        "last_month",
        "prior_payments",
        (F.col("_late") / F.col("prior_payments")).alias("prior_late_rate"),
        (F.col("_days") / F.col("prior_payments")).alias("prior_mean_days_late"),
        "log_deposit",
        "deadline_slack",
    )
    return current.withColumn("late_probability", late_probability(model)).select(
        "cve_reg_patronal",
        "last_month",
        F.col("prior_payments").cast("bigint").alias("payments_seen"),
        "prior_late_rate",
        "late_probability",
        (F.col("late_probability") > 0.5).alias("predicted_late"),
    )
