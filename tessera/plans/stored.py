"""Checks and profiles of the stored target tables, without the feed files they came from."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import reconcile as rc
from tessera.operators.context import VALID_TYPES
from tessera.operators.profile import PROFILE_SCHEMA, file_profiles, merge_profiles
from tessera.plans.decode import TABLE_NAMES
from tessera.session import side_by_side
from tessera.sinks.layers import LayeredStore, dynamic_overwrite, exists

PROFILED_WITHOUT = ("fecha_proceso",)
_TOTALS = ["stored_count", "stored_core", "stored_retirement"]
_DECLARED = ["declared_count", "declared_core", "declared_retirement"]


def reconcile_load_dates(store: LayeredStore, control_lines: DataFrame, load_date: _dt.date | None = None) -> DataFrame:
    """Stored against declared totals per load date and record type, for all dates or for one.

    With a ``load_date``, only that date's partitions are read. Dates may be null; a date without stored rows is absent.
    Everything is added up in one aggregation over stored totals, declared totals and a row per file and type, so no
    join has to match a null date.
    """
    tables = {name: store.target(name) for name in TABLE_NAMES}
    if load_date is not None:
        tables = {name: t.filter(F.col("fecha_carga") == F.lit(load_date)) for name, t in tables.items()}
    own = {name: t.filter("tipo_orig = 1") if "tipo_orig" in t.columns else t for name, t in tables.items()}
    stored = rc.measured_rows(own).groupBy("source_file", "fecha_carga", "record_type").agg(
        F.count(F.lit(1)).alias("stored_count"),
        F.sum("core").alias("stored_core"),
        F.sum("retirement").alias("stored_retirement"),
    )
    held = None
    for t in tables.values():
        part = t.select("source_file", "fecha_carga")
        held = part if held is None else held.unionByName(part)
    files = held.distinct()
    paired = files.join(rc.pair_control(files.select("source_file").distinct(), control_lines), "source_file")
    grid = paired.select(
        "fecha_carga",
        F.explode(F.array(*[F.lit(t) for t in VALID_TYPES])).alias("record_type"),
        F.lit(1).alias("files"),
        F.when(F.col("control_file").isNull(), 1).otherwise(0).alias("files_without_control"),
    )
    stems = rc.declared_for_files(files.select("source_file").distinct(), control_lines)
    declared = files.join(stems, "source_file").filter(F.col("record_type").isin(VALID_TYPES))
    rows = grid.unionByName(stored.drop("source_file"), allowMissingColumns=True).unionByName(
        declared.select("fecha_carga", "record_type", *_DECLARED), allowMissingColumns=True
    )
    sums = rows.groupBy(F.col("fecha_carga").alias("load_date"), "record_type").agg(
        *[F.sum(c).alias(c) for c in ("files", "files_without_control", *_TOTALS, *_DECLARED)]
    )
    out = [("files", "bigint"), ("files_without_control", "bigint"), ("stored_count", "bigint"), ("declared_count", "bigint")]
    out += [(f"{side}_{m}", "decimal(18,2)") for m in ("core", "retirement") for side in ("stored", "declared")]
    return sums.select(
        F.col("load_date").cast("date"),
        "record_type",
        *[(F.col(c) if c in _DECLARED else F.coalesce(c, F.lit(0))).cast(kind).alias(c) for c, kind in out],
    )


def profile_new_files(store: LayeredStore, again: Collection[str] = ()) -> DataFrame:
    """Profile the stored files that have no profile yet, keep the new profiles, and return all of them.

    Profiles lie beside the tables, partitioned by table, load date and file. Only partitions without a profile are
    read, so a day's load costs a pass over that day's rows. ``again`` names files that were loaded anew since.
    """
    spark, path = store.spark, f"{store.root}/profiles"

    def kept() -> DataFrame:
        return spark.read.schema(PROFILE_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], PROFILE_SCHEMA)

    done = kept().filter(~F.col("source_file").isin(list(again))).select("table_name", "source_file", "fecha_carga").distinct().collect()

    def profile(name: str) -> None:
        table = store.target(name)
        held = {(r["source_file"], r["fecha_carga"]) for r in table.select("source_file", "fecha_carga").distinct().collect()}
        new = held - {(r["source_file"], r["fecha_carga"]) for r in done if r["table_name"] == name}
        if new:
            dates = {date for _, date in new}
            of_dates = F.col("fecha_carga").isin([d for d in dates if d]) | (F.lit(None in dates) & F.col("fecha_carga").isNull())
            rows = table.filter(of_dates & F.col("source_file").isin([file for file, _ in new]))
            write = file_profiles(name, rows, PROFILED_WITHOUT).write.mode("overwrite")
            write.partitionBy("table_name", "fecha_carga", "source_file").parquet(path)

    with dynamic_overwrite(spark):
        side_by_side(spark, profile, TABLE_NAMES)
    return kept()


def merged_profile(profiles: DataFrame, store: LayeredStore) -> DataFrame:
    """One row per column of every target table, from the profiles of any set of files; zeros for tables without rows."""
    every = [
        (name, f.name, f.dataType.simpleString(), 0, 0)
        for name in TABLE_NAMES
        for f in store.target(name).schema.fields
        if f.name not in PROFILED_WITHOUT
    ]
    columns = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint"
    return merge_profiles(profiles.unionByName(profiles.sparkSession.createDataFrame(every, columns), allowMissingColumns=True)).withColumn(
        "distinct_estimate", F.coalesce("distinct_estimate", F.lit(0))
    )
