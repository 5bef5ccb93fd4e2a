"""Reports checked against brute-force versions computed in Python from the same decoded tables."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import analytics as an
from tessera.operators.models import late_probability, payment_history, train_late_payment_model
from tessera.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def detail(spark, folder):
    return q.materialized(spark, folder).table("worker_detail")


def test_distinct_workers_within_five_percent(spark, detail):
    est = {(r.cve_entidad_origen, r.transfer_month): r.workers_estimate for r in an.distinct_workers_approx(detail).collect()}
    exact = defaultdict(set)
    for r in detail.select("cve_entidad_origen", F.date_format("fec_transferencia", "yyyy-MM").alias("m"), "cve_nss").collect():
        if r.cve_nss is not None:
            exact[(r.cve_entidad_origen, r.m)].add(r.cve_nss)
    assert set(est) >= set(exact)
    for key, workers in exact.items():
        assert abs(est[key] - len(workers)) <= 0.05 * len(workers)


def test_salary_quantiles_rank_error(spark, detail):
    values = defaultdict(list)
    for r in detail.select("cve_entidad_origen", "imp_ult_sal_dia_int_periodo").collect():
        if r.imp_ult_sal_dia_int_periodo is not None:
            values[r.cve_entidad_origen].append(r.imp_ult_sal_dia_int_periodo)
    for r in an.salary_quantiles_approx(detail).collect():
        v = sorted(values[r.cve_entidad_origen])
        n = len(v)
        assert r.rows == n
        for q_, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in v if x < est)
            hi = sum(1 for x in v if x <= est)
            assert lo - 0.01 * n - 1 <= q_ * n <= hi + 0.01 * n + 1


def test_top_employers_brute_force(spark, folder):
    pay = q.decoded(spark, folder).table("payment")
    totals = defaultdict(lambda: [0, 0])
    for r in pay.collect():
        if r.reg_patron is None:
            continue
        totals[r.reg_patron][0] += r.imp_imss + r.imp_rcv + r.imp_apo_pat + r.imp_amor_info
        totals[r.reg_patron][1] += 1
    want = sorted(totals.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    got = an.top_employers_by_amount(pay).orderBy("rank").collect()
    assert [(r.rank, r.reg_patron, r.total, r.payments) for r in got] == [
        (i + 1, k, v[0], v[1]) for i, (k, v) in enumerate(want)
    ]


def test_identity_groups_brute_force(spark, folder):
    headers = q._unpaid_headers(spark, folder)
    rows = headers.select("cve_reg_patronal", "rfc_patron").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_rfc = defaultdict(list)
    for r in rows:
        if r.cve_reg_patronal is None:
            continue
        find(r.cve_reg_patronal)
        if r.rfc_patron is not None:
            by_rfc[r.rfc_patron].append(r.cve_reg_patronal)
    for regs in by_rfc.values():
        for other in regs[1:]:
            a, b = find(regs[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for reg in parent:
        members[find(reg)].append(reg)
    want = {reg: (min(group), len(group)) for group in members.values() for reg in group}
    got = {r.cve_reg_patronal: (r.group_key, r.group_size) for r in q.employer_identity_groups(spark, folder).collect()}
    assert got == want


def test_late_payment_classifier_ranks_habitual_late_payers_first(spark):
    chance, rows = random.Random(8), []
    for employer in range(60):
        for month in range(1, 13):
            late = chance.random() < (0.8 if employer % 2 else 0.1)
            due = dt.date(2024, month, 17)
            paid = due + dt.timedelta(days=9 if late else -2)
            rows.append((f"E{employer:02d}", paid, due, 100.0, "badone" if month == 3 else f"2024{month:02d}"))
    columns = "cve_reg_patronal string, fec_pago date, fec_limite_pago date, imp_tdep_cta_imss_cuatro double, num_periodo_pago string"
    history = payment_history(spark.createDataFrame(rows, columns))
    cut = dt.date(2024, 8, 1)
    model = train_late_payment_model(history.filter(F.col("month") < cut))
    scored = history.filter(F.col("month") >= cut).select("label", late_probability(model).alias("p")).collect()
    late, rest = [r.p for r in scored if r.label == 1], [r.p for r in scored if r.label == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in late for b in rest)
    assert wins / (len(late) * len(rest)) > 0.75


def test_a_long_chain_of_shared_tax_ids_is_one_group(spark):
    rows = [(f"R{i:03d}", f"T{i // 2}") for i in range(400)] + [(f"R{i:03d}", f"U{(i + 1) // 2}") for i in range(400)]
    chain = spark.createDataFrame([*rows, ("X", None)], "cve_reg_patronal string, rfc_patron string")
    groups = {r.cve_reg_patronal: (r.group_key, r.group_size) for r in an.identity_groups(chain).collect()}
    assert groups == {**{f"R{i:03d}": ("R000", 400) for i in range(400)}, "X": ("X", 1)}
