"""Differences of bank trailers, explained by lines planted in a small made-up feed, and against brute force."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np

from tessera.operators import explain
from tessera.plans.decode import prepare

from .test_reconciliation import landing, line


def by_trying_all(amounts, target):
    for size in (1, 2, 3):
        ways = [list(c) for c in itertools.combinations(range(len(amounts)), size) if (amounts[list(c)].sum(axis=0) == target).all()]
        if ways:
            return size, len(ways), min(ways)
    return 0, 0, []


def test_fewest_lines_equal_brute_force():
    chance = np.random.default_rng(3)
    seen = set()
    for _ in range(600):
        amounts = chance.integers(0, chance.choice([4, 30, 200]), (int(chance.integers(1, 14)), 2))
        target = chance.permutation(amounts)[: int(chance.integers(1, 4))].sum(axis=0) + int(chance.random() < 0.2)
        want = by_trying_all(amounts, target)
        assert explain.fewest_lines(amounts, target, np.arange(len(amounts))) == want
        seen.add(want[0])
        if want[0] == 3:
            parts = [explain.fewest_lines(amounts, target, np.arange(p, len(amounts), 3)) for p in range(3)]
            assert sum(p[1] for p in parts) == want[1] and min(p[2] for p in parts if p[1]) == want[2]
    assert seen == {0, 1, 2, 3}


def test_planted_omissions_are_named(spark, monkeypatch):
    monkeypatch.setattr(explain, "LINES_PER_TASK", 7)
    chance = random.Random(5)

    def cents(value, width):
        return str(value).zfill(width)

    lines, number, wanted = [line(1, "00", p15="20240102", p23="001")], 1, {}
    # For each bank, how many of its groups were left out of the trailer (below 0) or have no payment line (above).
    for bank, missing in {"010": 0, "020": 1, "030": -2, "040": 3, "050": None}.items():
        lines.append(line(number := number + 1, "01", p7=bank, p15="20240102", p23="001"))
        groups = [(chance.randrange(10**7), chance.randrange(10**7)) for _ in range(20)]
        named = sorted(chance.sample(range(20), abs(missing or 0)))
        ids, paid, declared = [], [0, 0], [0, 0]
        for i, (core, retirement) in enumerate(groups):
            ids.append(number := number + 1)
            lines.append(line(number, "06", p1=f"K{i:010d}", p71=cents(core, 12), p83=cents(retirement, 12)))
            if not (i in named and missing > 0):
                lines.append(line(number := number + 1, "07", p11=f"K{i:010d}", p35="20240103", p59=cents(core, 12), p71=cents(retirement, 12)))
                paid = [paid[0] + core, paid[1] + retirement]
            if not (i in named and missing < 0):
                declared = [declared[0] + core, declared[1] + retirement]
        if missing is None:
            declared[0] += 1  # A cent that no group explains.
        lines.append(line(number := number + 1, "10", p7=bank, p102=cents(declared[0], 14), p116=cents(declared[1], 14)))
        if missing != 0:
            gaps = [Decimal(d - p).scaleb(-2) for d, p in zip(declared, paid, strict=True)]
            wanted[number] = (*gaps, int(missing is not None), [ids[i] for i in named] or None)
    records = prepare(landing(spark, {"A1.csv": lines}), dt.datetime(2024, 1, 3)).records
    got = {r.id: (r.core_gap, r.retirement_gap, r.explanations, r.validation_ids) for r in explain.trailer_gap_explanation(records).collect()}
    assert got == wanted
