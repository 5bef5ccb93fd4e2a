"""Context carry-forward, group numbers and ordinals must not depend on chunking or row order."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.context import build_context, distinct_lines, number_in_file
from tessera.sources.feed import split_feed_lines


def _payload(**fields):
    s = [" "] * 348
    for pos, val in fields.values():
        s[pos - 1 : pos - 1 + len(val)] = list(val)
    return "".join(s)


SEQUENCE = [
    (1, "00", {}), (2, "01", {"b": (7, "002")}), (3, "02", {"f": (31, "000111")}), (4, "03", {}), (5, "07", {}),
    (6, "02", {"f": (31, "000111")}), (7, "08", {}), (8, "01", {"b": (7, "014")}), (9, "02", {"f": (31, "000222")}),
    (10, "00", {}), (11, "02", {"f": (31, "000333")}),
]
EXPECTED = {
    1: (None, None, 0), 2: ("002", None, 0), 3: ("002", "000111", 1), 4: ("002", "000111", 1), 5: ("002", "000111", 1),
    6: ("002", "000111", 2), 7: ("002", "000111", 2), 8: ("014", "000111", 2), 9: ("014", "000222", 3),
    10: (None, None, 0), 11: (None, "000333", 1),
}


@pytest.fixture(scope="module")
def landing(spark):
    rows = []
    for f in ("a.csv", "b.csv"):
        for i, (id_, t, kv) in enumerate(SEQUENCE):
            rows.append((f, i + 1, f"{id_}^{t}^{_payload(**kv)}"))
    rows.append(("a.csv", 99, "4^03^" + _payload()))  # a repeated line counts once
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 4, 5, 100])
def test_context_sequence(spark, landing, chunk):
    ctx = build_context(split_feed_lines(landing), chunk)
    got = {
        (r.source_file, r.id): (r.bank, r.folio, r.group_no)
        for r in ctx.records.select("source_file", "id", "bank", "folio", "group_no").collect()
    }
    assert len(got) == 22
    for f in ("a.csv", "b.csv"):
        for id_, exp in EXPECTED.items():
            assert got[(f, id_)] == exp, (f, id_, chunk)


@pytest.mark.parametrize("chunk", [1, 2, 4, 100])
def test_ordinals_dense(spark, landing, chunk):
    lines = distinct_lines(split_feed_lines(landing), chunk)
    out = number_in_file(lines, ["id", "payload", "record_type"]).filter(F.col("source_file") == "a.csv")
    pairs = sorted((r.id, r.ordinal) for r in out.collect())
    assert pairs == [(i, i) for i in range(1, 12)]


def test_files_accepted(spark, landing):
    ctx = build_context(split_feed_lines(landing), 3)
    files = {r.source_file: r.accepted for r in ctx.files.collect()}
    assert files == {"a.csv": True, "b.csv": True}


def test_duplicate_id_and_missing_header_reject(spark):
    # Made-up broken files: one repeats an id with other content, one has no batch header.
    rows = [
        ("dup.csv", 1, "1^00^" + _payload()), ("dup.csv", 2, "2^01^" + _payload(b=(7, "002"))),
        ("dup.csv", 3, "2^02^" + _payload()),
        ("nohdr.csv", 1, "5^01^" + _payload()), ("nohdr.csv", 2, "6^00^" + _payload()),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    files = {r.source_file: r.accepted for r in build_context(split_feed_lines(df), 2).files.collect()}
    assert files == {"dup.csv": False, "nohdr.csv": False}


def _walk(types_and_values):
    """Brute-force context of one file: the rules applied line by line in id order."""
    out, bank, folio, group, batch = {}, None, None, 0, 0
    for id_, t, v in types_and_values:
        if t == "00":
            bank, folio, group, batch = None, None, 0, batch + 1
        elif t == "01":
            bank = v
        elif t == "02":
            folio, group = v, group + 1
        out[id_] = (bank, folio, group, batch)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_context_random_against_walk(spark, seed):
    rnd = random.Random(seed)
    rows, expected = [], {}
    for f in ("x.csv", "y.csv", "z.csv"):
        seq, id_ = [], 0
        for _ in range(rnd.randint(20, 60)):
            id_ += rnd.choice([1, 1, 1, 2, 5])  # gaps in ids
            t = rnd.choice(["00", "01", "02", "02", "03", "03", "03", "07"])
            v = f"{rnd.randint(0, 999):03d}" if t == "01" else f"{rnd.randint(0, 999999):06d}"
            fields = {"b": (7, v)} if t == "01" else ({"f": (31, v)} if t == "02" else {})
            seq.append((id_, t, v))
            rows.append((f, len(rows) + 1, f"{id_}^{t}^{_payload(**fields)}"))
        expected[f] = _walk(seq)
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    for chunk in (1, 4, 7, 1000):
        ctx = build_context(split_feed_lines(df), chunk)
        got = {
            (r.source_file, r.id): (r.bank, r.folio, r.group_no, r.batch_no)
            for r in ctx.records.select("source_file", "id", "bank", "folio", "group_no", "batch_no").collect()
        }
        for f, per_id in expected.items():
            for id_, exp in per_id.items():
                assert got[(f, id_)] == exp, (f, id_, chunk)


def test_the_lines_are_read_and_shuffled_once(spark, data_root):
    landing = spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet")
    records = build_context(split_feed_lines(landing)).accepted_records()
    records.write.format("noop").mode("overwrite").save()
    records.collect()
    final = records._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
    assert final.count("ReusedExchange") == 1
