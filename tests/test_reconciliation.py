"""Control checks of a small made-up feed whose counts and amounts can be worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators.audit import pending_files
from tessera.plans.decode import prepare
from tessera.plans.reconciliation import reconcile, reconciliation_breakdown


def line(number, kind, **fields):
    """A feed line with texts at positions ``p<start>``."""
    payload = [" "] * 348
    for at, text in fields.items():
        payload[int(at[1:]) - 1 : int(at[1:]) - 1 + len(text)] = text
    return f"{number}^{kind}^{''.join(payload)}"


def group(first, key, folio, payments):
    """An employer header, a worker with 10.00 core and 5.00 retirement, and a payment of 12.00 and 6.00 for each type."""
    yield line(first, "02", p1=key, p31=folio)
    yield line(first + 1, "03", p1=key, p31="12345678901", p158="0000700", p200="0000300", p220="0000500")
    for n, kind in enumerate(payments):
        yield line(first + 2 + n, kind, p11=key, p23=folio, p35=f"2024010{n + 3}", p59="000000001200", p71="000000000600")


def trailer(number, kind, at):
    """Declared totals of the three payments: 24.00 and 12.00 for type 07, 12.00 and 6.00 for type 08."""
    fields = {at[0]: "00000000002400", at[0] + 14: "00000000001200", at[1]: "00000000001200", at[1] + 14: "00000000000600"}
    return line(number, kind, p7="040", p15="20240102", p23="001", **{f"p{k}": v for k, v in fields.items()})


FEED = [
    line(1, "00", p15="20240102", p23="001"),
    line(2, "01", p7="040", p15="20240102", p23="001"),
    *group(10, "A1111111101", "000001", ["07"]),
    *group(20, "B2222222202", "000002", []),
    *group(30, "C3333333303", "000003", ["07", "08"]),
    trailer(40, "09", (123, 189)),
    trailer(41, "10", (102, 168)),
    trailer(42, "11", (102, 168)),
]
# Group B has no payment and drops out, group C has two and counts twice.
COUNTS = {"00": 1, "01": 1, "02": 3, "03": 3, "04": 0, "05": 0, "06": 0, "07": 2, "08": 1, "09": 1, "10": 1, "11": 1}
CORE = {"03": "30.00", "07": "24.00", "08": "12.00", "09": "36.00", "10": "36.00", "11": "36.00"}
RETIREMENT = {"03": "15.00", "07": "12.00", "08": "6.00", "09": "18.00", "10": "18.00", "11": "18.00"}
# The control file states one payment too many and a cent too much for bank trailers.
CONTROL = {
    kind: f" 0353{kind} ^{n + (kind == '07')}^{'36.01' if kind == '10' else CORE.get(kind, '0')}^0^{RETIREMENT.get(kind, '0.0')}^0^OK"
    for kind, n in COUNTS.items()
    if n
}


def landing(spark, files):
    rows = [(name, n, text) for name, lines in files.items() for n, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


@pytest.fixture(scope="module")
def checked(spark):
    controls = {"FECHA1.Txt": CONTROL.values(), "FECHA1.old.txt": ["035302^77^0^0^0^0^OK"], "FECHA2.csv": ["035302^1^0^0^0^0^OK"]}
    feeds = landing(spark, {"A1.csv": FEED, "A2.csv": FEED[:6]})
    return reconcile(prepare(feeds, dt.datetime(2024, 1, 3)), landing(spark, controls))


def test_totals_follow_the_payments(checked):
    totals = {r.record_type: r for r in checked.control_totals.filter("source_file = 'A1.csv'").collect()}
    assert {t: r.record_count for t, r in totals.items()} == COUNTS
    assert {t: str(r.core) for t, r in totals.items() if r.core} == CORE
    assert {t: str(r.retirement) for t, r in totals.items() if r.retirement} == RETIREMENT
    assert {r.source_file: r.loaded_records for r in checked.loaded.collect()} == {"A1.csv": 13, "A2.csv": 5}


def test_report_sets_declared_beside_computed_totals(checked):
    report = {r.record_type: r for r in checked.report.collect()}
    assert set(report) == set(CONTROL) and {r.source_file for r in report.values()} == {"A1.csv"}
    assert (report["07"].computed_count, report["07"].declared_count) == (2, 3)
    assert (report["10"].computed_core, report["10"].declared_core) == (Decimal("36.00"), Decimal("36.01"))


def test_each_error_is_named_once(checked):
    assert [tuple(r) for r in checked.count_mismatches.collect()] == [("A1.csv", "07", 2)]
    assert [tuple(r)[:3] for r in checked.amount_mismatches.collect()] == [("A1.csv", "10", Decimal("36.00"))]


def test_verdicts(checked):
    got = {r.source_file: (r.control_file, r.count_mismatches, r.amount_mismatches, r.status) for r in checked.verdict.collect()}
    assert got == {"A1.csv": ("FECHA1.Txt", 1, 1, "MISMATCH"), "A2.csv": (None, 0, 0, "NO_CONTROL")}


def test_pending_files_find_the_same_control_file(spark):
    names = [("A1.csv", 0), ("FECHA1.TxT", None), ("FECHA1.old.txt", None)]
    registry = spark.createDataFrame([(n, dt.datetime(2024, 1, 3), s) for n, s in names], "file_name string, received_at timestamp, status int")
    log = spark.createDataFrame([], "nom_archivo string")
    assert [r.control_file for r in pending_files(registry, log).collect()] == ["FECHA1.TxT"]


def test_breakdown_names_unpaid_groups_and_repeated_payments(spark):
    """One worker of 10.00 and 5.00 each: group B is lost, group C counts twice, and a fourth one is only declared."""
    control = landing(spark, {"FECHA1.TXT": [" 035303^4^41.50^0^15^0^OK", " 035302^3^0^0^0^0^OK", " 035305^1^2^0^3^0^OK", " 035307^3^0^0^0^0^OK"]})
    decoded = prepare(landing(spark, {"A1.csv": FEED}), dt.datetime(2024, 1, 3))
    got = {r.record_type: [str(v) for v in r[2:]] for r in reconciliation_breakdown(decoded, control).collect()}
    assert got == {
        "02": ["0", "1", "1", "0"] + ["0.00"] * 8,
        "03": ["1", "1", "1", "1", "11.50", "10.00", "10.00", "11.50", "0.00", "5.00", "5.00", "0.00"],
        "05": ["1", "0", "0", "1", "2.00", "0.00", "0.00", "2.00", "3.00", "0.00", "0.00", "3.00"],
    }
