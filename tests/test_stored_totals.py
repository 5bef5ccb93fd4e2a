"""Wide lines are cut once, and checks read stored totals instead of all records again."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.layout import amount, project, sl
from tessera.plans.daily_load import checkpointed
from tessera.plans.decode import prepare
from tessera.plans.reconciliation import reconcile
from tessera.sources.feed import LANDING_SCHEMA

# A feed of one batch without payments, made up for the test.
HEADER = "20240105001".rjust(25).ljust(348)
FEED = [("PAGOS1.csv", 1, f"1^00^{HEADER}"), ("PAGOS1.csv", 2, f"2^11^{HEADER}")]


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_field_is_cut_once_and_by_characters(spark):
    lines = spark.createDataFrame([("ab0012345$x",), ("ñb0012345$é",), ("ab",), (None,)], "payload string")
    out = project(lines.repartition(2), [sl("name", 1, 2), amount("paid", 3, 7, 2), sl("rest", 10, 5, "clean")])
    assert plan(out).count("substring(payload") == 3
    found = {tuple(map(str, r)) for r in out.collect()}
    assert found == {("ab", "123.45", "x"), ("ñb", "123.45", "é"), ("ab", "0.00", "None"), ("None", "0.00", "None")}


def test_checks_and_reports_read_stored_totals(spark):
    control = spark.createDataFrame([("FECHPAGOS1.txt", 1, "035300^1^0^0^0^0^OK")], LANDING_SCHEMA)
    found = reconcile(checkpointed(prepare(spark.createDataFrame(FEED, LANDING_SCHEMA), dt.datetime(2025, 1, 1))), control)
    for result in (found.verdict, found.report, found.loaded):
        assert "payload" not in plan(result) and "record_type" in plan(found.report)
    assert found.counts.agg(F.sum("record_count")).first()[0] == 2
