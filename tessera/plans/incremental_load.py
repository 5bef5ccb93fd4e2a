"""Landing registry to target tables, with what each day on which feed files arrived brought in.

The registry, the load log and the target tables are kept under one folder. A later call with the same folder goes on
from there: files that are loaded already are skipped, so repeating a run changes no table.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.codes import file_stem
from tessera.operators import audit as au
from tessera.operators.reconcile import loaded_total, record_counts, type_totals
from tessera.plans.daily_load import checkpointed, stage_and_promote
from tessera.plans.decode import TABLE_NAMES, Decoded, prepare
from tessera.session import materialize
from tessera.sinks.kept import kept_table, update_table
from tessera.sinks.layers import LayeredStore, exists
from tessera.sources.feed import only_feed_files

RUN_COLUMNS = (
    "run_date date, loaded_files bigint, rejected_files bigint, skipped_files bigint, rows_added bigint, target_rows bigint"
)


def load_day_by_day(
    spark: SparkSession,
    landing: DataFrame,
    landing_files: DataFrame,
    load_log: DataFrame,
    root: str,
    fecha_proceso: _dt.datetime,
    run_kind: str = "D",
) -> DataFrame:
    """Load each day's pending feed files; one row per day, in date order, with what was loaded and added.

    A file that is rejected stays pending and is tried again when it is delivered again. ``landing_files`` starts the
    registry of a new ``root`` and adds its new deliveries to a kept one; ``load_log`` starts the log of a new ``root``.
    """
    root = root.rstrip("/")
    registry, log = f"{root}/registry", f"{root}/load_log"
    known = kept_table(spark, registry)
    new = landing_files if known is None else new_deliveries(known, landing_files)
    if known is None or not new.isEmpty():
        update_table(spark, registry, lambda held: new if held is None else held.unionByName(new))
    if not exists(spark, log):
        load_log.write.parquet(log)

    pending = au.pending_files(kept_table(spark, registry), spark.read.parquet(log))
    # Files that are loaded already are skipped by name, so their lines are not decoded.
    feeds = only_feed_files(landing).join(pending.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    decoded = checkpointed(prepare(feeds, fecha_proceso))
    held = materialize(
        feeds.select("source_file").distinct().join(decoded.context.files, "source_file", "left"), "landed-files"
    )
    plan = materialize(plan_of_days(kept_table(spark, registry), pending, held, landing_files), "day-plan")
    total = _rows_held(spark, root)
    added: dict[str, int] = {}
    chosen = plan.filter("action = 'load'").select("source_file", F.col("transfer_date").alias("fecha_carga"))
    if not chosen.isEmpty():
        # The days are loaded together: each load writes every table, which takes long however few files a day has.
        batch = Decoded(decoded.context, decoded.records.join(chosen, "source_file", "left_semi"), fecha_proceso)
        result = stage_and_promote(spark, landing, root, fecha_proceso, chosen, batch)
        added = result.promoted
        _close_run(spark, root, result.store, chosen, fecha_proceso, run_kind)

    # One row per calendar day and file with a delivery.
    actions: dict[_dt.date, Counter] = defaultdict(Counter)
    for row in plan.select("day", "source_file", "action").collect():
        of_day = actions[row["day"]]
        of_day[row["action"]] += 1
        of_day["rows"] += added.get(row["source_file"], 0) if row["action"] == "load" else 0
    runs = []
    for day, n in sorted(actions.items()):
        total += n["rows"]
        runs.append((day, n["load"], n["reject"], n["skip"], n["rows"], total))
    return spark.createDataFrame(runs, RUN_COLUMNS)


def new_deliveries(registry: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Rows of ``landing_files`` whose file name and time of arrival the registry does not hold yet."""
    held = registry.select(F.col("file_name").alias("_name"), F.col("received_at").alias("_at")).distinct()
    same = F.col("file_name").eqNullSafe(F.col("_name")) & F.col("received_at").eqNullSafe(F.col("_at"))
    return landing_files.join(held, same, "left_anti")


def plan_of_days(registry: DataFrame, pending: DataFrame, held: DataFrame, landing_files: DataFrame) -> DataFrame:
    """What to do with each feed file on each day of ``landing_files`` that delivered it: load, reject or skip it.

    ``pending`` are the files to load before the first day. A file is loaded on the first day that delivers it; from
    the next day on, files of its stem are loaded ones, which are skipped.
    """
    arrived = F.to_date("received_at").alias("day")
    days = au.feed_deliveries(landing_files).select(arrived).distinct()
    delivered = au.feed_deliveries(registry).select("file_name", arrived).distinct().join(days, "day", "left_semi")
    waiting = pending.select("file_name", F.lit(True).alias("pending"))
    landed = held.select(F.col("source_file").alias("file_name"), "source_file", "transfer_date", "accepted")
    known = delivered.join(waiting, "file_name", "left").join(landed, "file_name", "left")
    ready = F.col("pending").isNotNull() & F.col("source_file").isNotNull()
    loadable = ready & F.coalesce("accepted", F.lit(False))
    loaded_on = F.min(F.when(loadable, F.col("day"))).over(Window.partitionBy(file_stem(F.col("file_name"))))
    action = F.when(~ready | F.coalesce(F.col("day") > loaded_on, F.lit(False)), "skip").when(loadable, "load").otherwise("reject")
    return known.select("day", F.col("file_name").alias("source_file"), "transfer_date", action.alias("action"))


def _close_run(spark: SparkSession, root: str, store: LayeredStore, chosen: DataFrame, loaded_at: _dt.datetime, run_kind: str) -> None:
    """Mark the run's files as loaded in the registry, then log them; the log row says that a file is complete."""
    counts = record_counts(type_totals({name: store.staged(name) for name in TABLE_NAMES}))
    rows = materialize(au.load_log_rows(chosen, loaded_total(counts, chosen), loaded_at, run_kind), "load-log-rows")
    done = chosen.select(F.col("source_file").alias("file_name"), F.lit(1).alias("_done"))
    update_table(
        spark,
        f"{root}/registry",
        lambda registry: registry.join(done, "file_name", "left")
        .withColumn("status", F.coalesce("_done", "status"))
        .select(*registry.columns),
    )
    rows.write.mode("append").parquet(f"{root}/load_log")


def _rows_held(spark: SparkSession, root: str) -> int:
    store = LayeredStore(spark, root)
    return sum(store.target(name).count() for name in TABLE_NAMES if exists(spark, store.target_path(name)))
