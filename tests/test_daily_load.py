"""The daily load end to end: outcomes, written layers, and a second run that changes nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tessera.plans.daily_load import run_daily_load

RUN_TIME = dt.datetime(2025, 1, 1)


def _inputs(spark, folder):
    def read(name):
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

    return dict(
        landing=read("feed_lines"),
        control_lines=read("control_lines"),
        landing_files=read("landing_files"),
        load_log=read("load_log"),
        step_audit_log=read("step_audit_log"),
        error_catalog=read("error_catalog"),
    )


def _snapshot(spark, root):
    out = {}
    for part in ("load_log", "step_audit_log"):
        out[part] = spark.read.parquet(f"{root}/{part}").count()
    for table in ("worker_detail", "payment", "worker_incident"):
        out[table] = [spark.read.parquet(f"{root}/{layer}/{table}").count() for layer in ("staging", "target")]
    return out


def test_daily_load_twice(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.source_file: r for r in run_daily_load(spark, **_inputs(spark, folder), root=root, fecha_proceso=RUN_TIME).collect()}
    feeds = {r.source_file for r in spark.read.parquet(f"{folder}/feed_lines.parquet").select("source_file").distinct().collect()}
    assert set(first) == feeds
    assert {r.outcome for r in first.values()} <= {"OK", "MISMATCH", "NO_CONTROL", "REJECTED", "SKIPPED"}
    loaded = [r for r in first.values() if r.outcome in ("OK", "MISMATCH", "NO_CONTROL")]
    assert loaded and all(r.loaded_records and r.loaded_records > 0 for r in loaded)
    assert all(r.loaded_records is None for r in first.values() if r.outcome == "REJECTED")
    before = _snapshot(spark, root)
    log = spark.read.parquet(f"{root}/load_log")
    assert log.filter(F.col("reg_totales") > 0).count() == len(loaded)

    second = {r.source_file: r.outcome for r in run_daily_load(spark, **_inputs(spark, folder), root=root, fecha_proceso=RUN_TIME).collect()}
    for name, r in first.items():
        assert second[name] == ("SKIPPED" if r.outcome != "REJECTED" else "REJECTED")
    assert _snapshot(spark, root) == before
