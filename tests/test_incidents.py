"""Overlapping incidents against a count of days in plain Python."""

import datetime as dt
import random
from collections import defaultdict

from tessera.operators.incidents import overlapping_incidents

COLUMNS = """cve_nss string, cve_tipo_movimiento_incidencia string, cve_reg_patronal string, fec_movimiento_incidencia date,
    cve_folio_incapacidad string, num_dias_incidencia string, source_file string"""


def overlaps(rows):
    covering = defaultdict(lambda: defaultdict(set))
    for row in {r[:6] for r in rows}:
        worker, kind, _, start, _, days = row
        if worker and start and start.year < 9999 and (days or "").isdigit():
            for k in range(int(days)):
                covering[worker, kind][start + dt.timedelta(k)].add(row)
    found = set()
    for (worker, kind), days in covering.items():
        shared = sorted(d for d, rows in days.items() if len(rows) > 1)
        while shared:
            end = 1
            while end < len(shared) and shared[end] == shared[end - 1] + dt.timedelta(1):
                end += 1
            involved = set().union(*(days[d] for d in shared[:end]))
            found.add((worker, kind, shared[0], shared[end - 1], len(involved), len({r[2] for r in involved} - {None})))
            shared = shared[end:]
    return found


def test_overlaps_equal_a_count_of_days(spark):
    chance = random.Random(4)
    rows = [
        (
            chance.choice(["1", "2", "3", None]),
            chance.choice(["08", "11", None]),
            chance.choice(["A", "B", None]),
            chance.choice([None, dt.date(9999, 12, 31), *[dt.date(2024, 1, 1) + dt.timedelta(chance.randrange(300))] * 20]),
            chance.choice(["0", None]),
            chance.choice(["3", "07", "14", "00", "x", None]),
            chance.choice(["a.csv", "b.csv"]),
        )
        for _ in range(400)
    ]
    one_after_the_other = [("9", "08", "A", dt.date(2024, 1, d), "0", "2", "a.csv") for d in (1, 3, 5)]
    got = overlapping_incidents(spark.createDataFrame(rows + rows[:50] + one_after_the_other, COLUMNS)).collect()
    want = overlaps(rows)
    assert len(want) > 20 and len(got) == len(want) and {tuple(r) for r in got} == want
