"""Tables kept between runs: deliveries accumulate, and a repeated run changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.plans import incremental_load
from tessera.plans import queries as q
from tessera.plans.decode import TABLE_NAMES
from tessera.plans.incremental_load import load_day_by_day, new_deliveries

from .conftest import rows_of_spark


def test_deliveries_of_two_runs_accumulate(spark, data_root):
    landing, registry, log = [
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{n}.parquet")) for n in ("feed_lines", "landing_files", "load_log")
    ]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def load():
        return load_day_by_day(spark, landing, registry, log, root, q.DEFAULT_RUN_TIME).collect()

    def held():
        targets = [spark.read.parquet(f"{root}/target/{name}") for name in TABLE_NAMES]
        return sum(t.count() for t in targets), spark.read.parquet(f"{root}/load_log").count()

    first = load()
    loaded = sum(r.loaded_files for r in first)
    assert loaded > 1 and [r.run_date for r in first] == sorted(r.run_date for r in first)
    total = 0
    for r in first:
        total += r.rows_added
        assert r.target_rows == total and (r.rows_added > 0) == (r.loaded_files > 0)
    assert held() == (total, log.count() + loaded)
    assert {(r.loaded_files, r.rows_added, r.target_rows) for r in load()} == {(0, 0, total)}
    assert held() == (total, log.count() + loaded)


def test_only_deliveries_that_the_registry_lacks_are_new(spark):
    columns = "file_name string, received_at string, status int"
    registry = spark.createDataFrame([("a.csv", "2024-01-01", 1), ("b.csv", None, 1)], columns)
    landed = spark.createDataFrame([("a.csv", "2024-01-01", 0), ("b.csv", None, 0), ("a.csv", "2024-01-02", 0), ("c.csv", "2024-01-02", 0)], columns)
    assert rows_of_spark(new_deliveries(registry, landed)) == [("a.csv", "2024-01-02", 0), ("c.csv", "2024-01-02", 0)]


def test_employer_table_is_the_same_after_a_second_merge(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(data_root, "sf0.001")
    first = rows_of_spark(q.employer_latest_attributes(spark, folder, root))
    assert first and rows_of_spark(q.employer_latest_attributes(spark, folder, root)) == first


def test_groups_state_the_amounts_of_their_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    groups = q.group_amount_check(spark, folder)
    validation = q.decode_without_payment(q.decoded(spark, folder), "payment_validation")
    stated = validation.agg(F.sum("imp_tdep_cta_imss_cuatro"), F.sum("imp_tdep_cta_imss_rcv")).first()
    assert groups.agg(F.sum("deposit_core"), F.sum("deposit_retirement")).first() == stated
    headers = q.decoded(spark, folder).records.filter("record_type = '02'").count()
    assert groups.count() == headers


def test_days_that_wait_are_planned_in_order_and_loaded_together(spark, monkeypatch):
    registry = spark.createDataFrame(
        [(f"{n}", "feed", f"2024-01-0{day} 00:00:00", 1, 0) for n, day in [("a.csv", 1), ("bad.csv", 1), ("a.CSV", 2), ("a.csv", 2), ("bad.csv", 2), ("b.csv", 2), ("gone.csv", 3)]],
        "file_name string, file_kind string, received_at string, byte_count int, status int",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    header = "1^00^" + " " * 14 + "20240101001"
    lines = [(n, 1, header) for n in ("a.csv", "a.CSV", "b.csv")] + [("bad.csv", 1, "1^02^")]
    landing = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "load_log.parquet")).limit(0)
    loads = []
    load = incremental_load.stage_and_promote
    monkeypatch.setattr(incremental_load, "stage_and_promote", lambda *a: loads.append(a) or load(*a))
    runs = load_day_by_day(spark, landing, registry, log, tempfile.mkdtemp(prefix="run-", dir="/tmp"), q.DEFAULT_RUN_TIME).collect()
    # On the second day both spellings of a.csv count as loaded, as the log keeps names without their endings.
    assert [tuple(r)[1:] for r in runs] == [(1, 1, 0, 1, 1), (1, 1, 2, 1, 2), (0, 0, 1, 0, 2)]
    assert len(loads) == 1
