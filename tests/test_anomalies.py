"""Employer groups that depart from the usual level, found among made-up ones."""

import datetime as dt
import random

from tessera.operators.models import GROUP, contribution_anomalies, group_profile
from tessera.plans.decode import decode_without_payment, prepare


def test_planted_groups_are_flagged_for_large_and_small_employers(spark):
    chance = random.Random(5)
    rows = [("f", 1, i, f"large{i % 5}", str(i), "202401", 1000.0 * chance.uniform(0.9, 1.1), 10.0) for i in range(100)]
    rows += [("f", 2, i, f"small{i}", str(i), "202401", 1000.0 * chance.uniform(0.9, 1.1), 10.0) for i in range(30)]
    planted = [("f", 3, 1, "large0", "a", "202402", 90000.0, 10.0), ("f", 3, 2, "large1", "b", "202402", 1000.0, 400.0)]
    planted += [("f", 3, 3, "single", "c", "202402", 90000.0, 10.0)]
    columns = "source_file string, batch_no long, group_no long, cve_reg_patronal string, num_folio_sua string, num_periodo_pago string, core double, workers double"
    got = contribution_anomalies(spark.createDataFrame(rows + planted, columns)).collect()
    assert len(got) == len(rows + planted)
    assert {r.num_folio_sua for r in got if r.anomalous} == {"a", "b", "c"}


def test_group_paid_twice_and_repeated_folio_count_their_workers_once(spark):
    key, folio = "A1234567101", "000123"
    head = key + "X" * 13 + "202401"
    paid = "01" + "0" * 8 + key + "1" + folio + "202401" + "20240105"
    group = [("02", head + folio), ("03", head + "11111111111"), ("03", head + "22222222222"), ("05", head + folio + "0" * 200)]
    lines = [("00", "0" * 14 + "20240110" + "001"), ("01", "0" * 6 + "072"), *group, ("07", paid), ("08", paid), *group, ("07", paid)]
    landing = [("PAGOS1.csv", i, f"{i}^{kind}^{text}") for i, (kind, text) in enumerate(lines, 1)]
    decoded = prepare(spark.createDataFrame(landing, "source_file string, line_no long, line string"), dt.datetime(2024, 5, 1))
    got = group_profile(decode_without_payment(decoded, "employer_summary", GROUP[1:]), decoded.records).collect()
    assert sorted((r.group_no, r.workers) for r in got) == [(1, 2.0), (2, 2.0)]
