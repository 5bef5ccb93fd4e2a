"""Differences between two deliveries of small made-up files."""

import random
from collections import Counter

from tessera.operators.corrections import changed_fields, record_changes
from tessera.plans.feed_layout import TABLES

from .test_reconciliation import line

COLUMNS = "source_file string, id long, record_type string, payload string, bank string"


def records(spark, rows):
    return spark.createDataFrame([(*r, "570") for r in rows], COLUMNS)


def worker(employer, number, name="ANA", wage="0010000"):
    return line(0, "03", p1=employer, p31=number, p93=name, p143=wage).split("^")[2]


def test_each_kind_of_correction_is_named(spark):
    a, b = "A1111111101", "B2222222202"
    before = [
        ("f", 1, "03", worker(a, "11111111111")),
        ("f", 2, "03", worker(a, "22222222222")),
        ("f", 3, "03", worker(a, "33333333333", "LUZ")),
        ("f", 4, "03", worker(b, "44444444444", "EVA")),
        ("f", 5, "03", worker(b, "55555555555")),
        ("f", 6, "03", worker(b, "55555555555")),
        ("g", 1, "12", None),
    ]
    after = [
        ("f", 1, "03", worker(a, "22222222222")),  # The first worker is left out, so the others move up.
        ("f", 2, "03", worker(a, "33333333333", "LUZ MARIA", "0020000")),
        ("f", 3, "03", worker(b, "44444444449", "EVA")),
        ("f", 4, "03", worker(b, "55555555555")),
        ("g", 1, "12", "new"),
    ]
    changes = record_changes(records(spark, before), records(spark, after))
    got = {tuple(r) for r in changed_fields(changes, TABLES).collect()}
    assert got == {
        ("f", "03", "removed", 1, None, None, worker(a, "11111111111"), None),
        ("f", "03", "changed", 3, 2, "nom_trabajador", "LUZ".ljust(50), "LUZ MARIA".ljust(50)),
        ("f", "03", "changed", 3, 2, "imp_ult_sal_dia_int_periodo", "0010000", "0020000"),
        ("f", "03", "changed", 4, 3, "cve_nss", "44444444444", "44444444449"),
        ("f", "03", "removed", 6, None, None, worker(b, "55555555555"), None),
        ("g", "12", "changed", 1, 1, None, "", "new"),
    }


def test_applying_the_changes_gives_the_other_delivery(spark):
    chance = random.Random(8)

    def delivery():
        kinds = [chance.choice(["02", "03", "04", "07", "10"]) for _ in range(300)]
        texts = [line(0, k, **{f"p{p}": str(chance.randrange(3)) for p in (1, 7, 12, 31, 90, 200)}).split("^")[2] for k in kinds]
        return [(chance.choice("fg"), i, k, t) for i, (k, t) in enumerate(zip(kinds, texts, strict=True))]

    before, after = delivery(), delivery()
    changes = record_changes(records(spark, before), records(spark, after)).collect()
    old, new = (Counter((f, k, t) for f, _, k, t in side) for side in (before, after))
    taken = Counter((r.source_file, r.record_type, r.old_payload) for r in changes if r.change != "added")
    put = Counter((r.source_file, r.record_type, r.new_payload) for r in changes if r.change != "removed")
    assert taken == old - new and put == new - old
    assert {r.change for r in changes} == {"changed", "removed", "added"}
    for side in ("old_id", "new_id"):
        ids = [r[side] for r in changes if r[side] is not None]
        assert len(ids) == len(set(ids))


def test_equal_and_empty_deliveries(spark):
    rows = records(spark, [("f", 1, "03", worker("A1111111101", "1"))])
    assert record_changes(rows, rows).count() == 0
    assert record_changes(rows.limit(0), rows.limit(0)).count() == 0
    assert [r.change for r in record_changes(rows.limit(0), rows).collect()] == ["added"]
