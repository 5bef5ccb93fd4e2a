"""Linking misspelt identities, and releasing worker records without personal data."""

import contextlib
import datetime as dt
import hashlib
import hmac
import io
import random
from decimal import Decimal

import pytest

from tessera.operators.linkage import IDENTITY, latest_identities, link_records
from tessera.operators.pseudonyms import release

PEOPLE = "number string, " + ", ".join(f"{c} string" for c in IDENTITY)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def invented_people(n, chance):
    def text(size):
        return "".join(chance.choices(LETTERS, k=size))

    return [(f"{k:011}", text(13), text(18), f"{text(6)} {text(7)}") for k in range(n)]


def misspelt(text, chance):
    at = chance.randrange(len(text))
    return text[:at] + chance.choice(["", text[at] * 2, "#"]) + text[at + 1 :]


def test_misspelt_records_find_their_person_and_strangers_nobody(spark):
    chance = random.Random(5)
    people = invented_people(80, chance)
    copies = [(f"C{n}", *[misspelt(t, chance) for t in texts]) for n, *texts in people[:50]]
    # Relatives, say: half of both keys agrees, the rest doesn't.
    strangers = [(f"S{n}", rfc[:6] + "#" * 7, curp[:9] + "#" * 9, "NOBODY") for n, rfc, curp, _ in people[50:]]
    odd = [("N1", None, people[0][2], people[0][3]), ("N2", "", "", "")]
    again = [("99999999999", *people[3][1:])]  # a second number of one person
    found = link_records(spark.createDataFrame(copies + strangers + odd, PEOPLE), spark.createDataFrame(people + again, PEOPLE)).collect()
    assert {r.number: r.known_number for r in found} == {f"C{n}": n for n, *_ in people[:50]}
    assert all(0.5 <= r.match_probability <= 1 for r in found)


def test_nobody_to_link(spark):
    nobody = spark.createDataFrame([], PEOPLE)
    assert link_records(nobody, nobody).count() == 0


def test_identity_is_that_of_the_latest_line(spark):
    day = dt.date(2024, 1, 1)
    rows = [
        ("1", "A", "B", "OLD", day, "a.csv", 9),
        ("1", "A", "B", "NEW", day, "b.csv", 1),
        ("2", "A", "B", "C", day, "a.csv", 1),
        ("2", "A", None, "C", day, "a.csv", 2),
        (None, "A", "B", "C", day, "a.csv", 3),
    ]
    details = spark.createDataFrame(rows, "cve_nss string, " + ", ".join(f"{c} string" for c in IDENTITY) + ", fecha_carga date, source_file string, id long")
    assert [tuple(r) for r in latest_identities(details).collect()] == [("1", "A", "B", "NEW")]


def test_tokens_join_across_tables_and_hide_the_secret(spark):
    secret, day = b"made up for this test", dt.date(2024, 1, 1)
    details = spark.createDataFrame(
        [("123", "H1", "ANA", day, Decimal("1.50"))] * 2 + [(None, "H@2", "EVA", None, Decimal(0))],
        "cve_nss string, cve_reg_patronal string, nom_trabajador string, fec_pago date, imp_ult_sal_dia_int_periodo decimal(7,2)",
    )
    incidents = spark.createDataFrame(
        [("12?3", "H2", day, Decimal("2.00")), ("?", None, day, Decimal("2.00"))],
        "cve_nss string, cve_reg_patronal string, fec_movimiento_incidencia date, imp_sal_dia_int decimal(7,2)",
    )

    def token(text):
        return hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()

    released = release(details, incidents, secret)
    want = [("worker_detail", token("123"), token("H1"), day, Decimal("1.50"))] * 2
    want += [("worker_detail", None, token("H2"), None, Decimal(0))]
    want += [("worker_incident", token("123"), token("H2"), day, Decimal("2.00")), ("worker_incident", None, None, day, Decimal("2.00"))]
    assert sorted(map(tuple, released.collect()), key=repr) == sorted(want, key=repr)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        released.explain("extended")
    assert secret.decode() not in plan.getvalue() and secret.hex() not in plan.getvalue()
    tokens = {r.worker_token for r in release(details, incidents).collect()} - {None}
    assert len(tokens) == 1 and tokens != {token("123")}
    with pytest.raises(ValueError):
        release(details, incidents, b"short")
