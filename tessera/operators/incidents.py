"""Incidents of workers that were reported more than once for the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.charset import is_ascii_digits
from tessera.functions.dates import OPEN_END_DATE

# What makes an incident, besides its worker and type.
_OF_INCIDENT = ["cve_reg_patronal", "fec_movimiento_incidencia", "cve_folio_incapacidad", "num_dias_incidencia"]


def overlapping_incidents(incidents: DataFrame) -> DataFrame:
    """Longest unbroken runs of days that two or more incidents of one worker and type cover.

    ``incidents`` are rows of the worker-incident table; equal ones are one incident, in whatever file. Left out are
    those without worker or start date and those without a number of days. Days are counted one by one: an incident
    has 99 at most, and a worker has only so many days, so no worker's incidents meet in one task.
    """
    days = F.when(is_ascii_digits(F.col("num_dias_incidencia")), F.col("num_dias_incidencia").try_cast("int"))
    start = F.col("fec_movimiento_incidencia")
    distinct = (
        incidents.filter(F.col("cve_nss").isNotNull() & (start != F.lit(OPEN_END_DATE)) & (days > 0))
        .select("cve_nss", F.col("cve_tipo_movimiento_incidencia").alias("kind"), *_OF_INCIDENT)
        .distinct()
    )
    covered = distinct.select("*", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
    shared = covered.groupBy("cve_nss", "kind", "day").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    in_order = Window.partitionBy("cve_nss", "kind").orderBy("day")
    # Neighbouring days less their position fall on the same date.
    runs = shared.select(
        F.col("cve_nss").alias("_nss"), F.col("kind").alias("_kind"), F.col("day").alias("_day"),
        F.date_sub("day", F.row_number().over(in_order)).alias("run"),
    )
    same = (F.col("cve_nss") == F.col("_nss")) & F.col("kind").eqNullSafe(F.col("_kind")) & (F.col("day") == F.col("_day"))
    return covered.join(runs, same).groupBy("cve_nss", F.col("kind").alias("cve_tipo_movimiento_incidencia"), "run").agg(
        F.min("day").alias("overlap_from"),
        F.max("day").alias("overlap_to"),
        F.count_distinct(F.struct(*_OF_INCIDENT)).alias("incidents"),
        F.count_distinct("cve_reg_patronal").alias("employers"),
    ).drop("run")
