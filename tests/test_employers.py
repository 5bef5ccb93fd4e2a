"""Employer and worker reports against plain Python over made-up feeds."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tessera.operators import consistency, employers
from tessera.operators.analytics import EMPLOYER_ATTRIBUTES

from .conftest import rows_of_spark

RECORDS = "source_file string, batch_no long, bank string, id long, record_type string, payload string"


def worker_line(employer, period, worker, curp=""):
    return f"{employer:<24}{period:<6}{worker:<11}{'':13}{curp:<18}"


@pytest.fixture(scope="module")
def workers():
    chance = random.Random(11)
    rows = [
        (
            chance.choice(["E1", "E2", "E3", ""]),
            chance.choice(["202401", "202402", "202404", ""]),
            chance.choice(["1", "2", "3", "4", "5", ""]),
            chance.choice(["K1", "K2", "k2", "K3?", "K4", ""]),
        )
        for _ in range(60)
    ]
    return rows + rows[:5]


@pytest.fixture(scope="module")
def worker_records(spark, workers):
    lines = [("f", 1, None, i, "03", worker_line(*w)) for i, w in enumerate(workers)]
    return spark.createDataFrame([*lines, ("f", 1, None, 99, "02", worker_line("E1", "202401", "77", "K9"))], RECORDS)


def test_workforce_changes(worker_records, workers):
    present = defaultdict(set)
    for employer, period, worker, _ in workers:
        if employer and period and worker:
            present[employer, period].add(worker)
    expected = []
    for employer, period in present:
        now = present[employer, period]
        earlier = max((p for e, p in present if e == employer and p < period), default=None)
        before = present.get((employer, earlier))
        changes = (len(now - before), len(before - now)) if earlier else (None, None)
        expected.append((employer, period, len(now), earlier, *changes))
    assert rows_of_spark(employers.workforce_changes(worker_records)) == sorted(expected, key=repr)


def test_identity_conflicts(worker_records, workers):
    others, used_by = defaultdict(set), defaultdict(set)
    for employer, _, worker, curp in workers:
        curp = curp.replace("?", "")
        if worker and curp:
            for key, other in ((("nss", worker), curp), (("curp", curp), worker)):
                others[key].add(other)
                used_by[key] |= {employer} - {""}
    expected = [(*k, len(v), len(used_by[k])) for k, v in others.items() if len(v) > 1]
    assert expected and rows_of_spark(employers.identity_conflicts(worker_records)) == sorted(expected, key=repr)


def test_payment_gaps_cross_the_year_and_ignore_what_is_no_month(spark):
    periods = ["202311", "202402", "202402", "202403", "202407", "202413", "2024 5", None]
    rows = [("E1", p) for p in periods] + [("E2", "202401"), (None, "202301"), (None, "202401")]
    got = rows_of_spark(employers.payment_gaps(spark.createDataFrame(rows, "reg_patron string, per_pago string")))
    assert got == [("E1", "202312", "202401", 2), ("E1", "202404", "202406", 3)]


def header(employer, day, name, file="a", line=1):
    values = dict.fromkeys(EMPLOYER_ATTRIBUTES) | {"des_razon_social": name}
    return (employer, day and dt.date(2024, 1, day), file, line, *values.values())


def test_history_is_the_same_in_any_order_of_loading(spark):
    rows = [
        header("E1", 1, "old"), header("E1", 3, "old"), header("E1", 5, "new"), header("E1", 5, "newer", "b"),
        header("E1", 9, "old"), header("E2", 2, None), header("E2", 4, None), header(None, 1, "x"), header("E3", None, "x"),
    ]
    columns = ", ".join(["cve_reg_patronal string, fecha_carga date, source_file string, id long", *[f"{a} string" for a in EMPLOYER_ATTRIBUTES]])

    def days(some):
        return employers.employer_days(spark.createDataFrame(some, columns))

    at_once = employers.employer_history(days(rows))
    late_and_twice = employers.latest_per_day(days(rows[3:]).unionByName(days(rows[:4])))
    shown = ["cve_reg_patronal", "valid_from", "valid_to", "is_current", "des_razon_social"]
    assert rows_of_spark(at_once.select(shown)) == [
        ("E1", "2024-01-01", "2024-01-04", False, "old"),
        ("E1", "2024-01-05", "2024-01-08", False, "newer"),
        ("E1", "2024-01-09", None, True, "old"),
        ("E2", "2024-01-02", None, True, None),
    ]
    assert rows_of_spark(employers.employer_history(late_and_twice)) == rows_of_spark(at_once)


def trailer(record_type, count, cents):
    """A trailer line with ``count`` and four amounts in block 07, and zeros in the others."""
    empty = "0" * 66
    return " " * (consistency.BLOCK_STARTS[record_type] - 1) + empty + f"{count:010d}" + f"{cents:014d}" * 4 + empty


def test_trailers_against_the_trailers_below_them(spark):
    rows = [
        ("f", 1, None, 1, "09", trailer("09", 2, 150)), ("f", 1, None, 2, "09", trailer("09", 1, 50)),
        ("f", 1, None, 3, "10", trailer("10", 3, 200)), ("f", 1, "072", 4, "10", trailer("10", 1, 100)),
        ("f", 1, None, 5, "11", trailer("11", 4, 300)), ("f", 2, None, 6, "11", trailer("11", 0, 0)),
    ]
    got = consistency.trailer_chain(spark.createDataFrame(rows, RECORDS)).collect()
    assert len(got) == 12
    of_07 = {r.id: (r.declared_count, r.summed_count, float(r.declared_acv), float(r.summed_acv), r.matches) for r in got if r.block == "07"}
    assert of_07 == {
        3: (3, 3, 2.0, 2.0, True), 4: (1, 0, 1.0, 0.0, False), 5: (4, 4, 3.0, 3.0, True), 6: (0, 0, 0.0, 0.0, True),
    }


def test_payments_go_to_the_office_in_charge_on_their_day(spark):
    chance, new_year = random.Random(12), dt.date(2024, 1, 1)
    offices = {e: {new_year + dt.timedelta(chance.randrange(200)): chance.choice("123") for _ in range(chance.randint(1, 5))} for e in ("A", "B", "C")}
    attrs = ", ".join(f"{a}:string" for a in EMPLOYER_ATTRIBUTES)
    days = [
        (e, day, tuple(office if a.startswith("cve_") else "x" for a in EMPLOYER_ATTRIBUTES)) for e, of_day in offices.items() for day, office in of_day.items()
    ]
    history = employers.employer_history(spark.createDataFrame(days, f"cve_reg_patronal string, fecha_carga date, attrs struct<{attrs}>"))
    edges = [day + dt.timedelta(k) for of_day in offices.values() for day in of_day for k in (-1, 0, 1)]
    payments = [(chance.choice(["A", "@B", "C", "D", "", None]), chance.choice([*edges, None]), *(Decimal(chance.randrange(999)) for _ in range(4))) for _ in range(500)]
    want = defaultdict(lambda: [0, set(), 0, 0, 0])
    for key, day, core, retirement, housing, loan in payments:
        employer, office = (key or "").replace("@", ""), None
        if day and employer in offices:
            known = sorted(offices[employer])
            office = offices[employer][max((d for d in known if d <= day), default=known[0])]
        row = want[day and day.strftime("%Y-%m"), office, office]
        row[0] += 1
        row[1] |= {employer} - {""}
        for i, amount in enumerate((core, retirement, housing + loan), 2):
            row[i] += amount
    columns = "reg_patron string, fec_pago date, " + ", ".join(f"{c} decimal(12,2)" for c in ("imp_imss", "imp_rcv", "imp_apo_pat", "imp_amor_info"))
    got = employers.office_collections(spark.createDataFrame(payments, columns), history).collect()
    assert {tuple(r) for r in got} == {(*k, v[0], len(v[1]), *v[2:]) for k, v in want.items()} and len(got) == len(want)
