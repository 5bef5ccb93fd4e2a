"""Quarantine reasons, the text-file reader, and plan properties of the decoding jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators.quality import quarantine
from tessera.plans import queries as q
from tessera.sources.feed import lines_of_files, read_landing_text, split_control_lines, split_feed_lines, with_text

PAYLOAD = " " * 348


def test_quarantine_reasons(spark):
    # Made-up broken lines covering each reason; the first reason that applies wins.
    rows = [
        ("a.csv", 1, "1^00^" + PAYLOAD),
        ("a.csv", 2, "FIN DE ARCHIVO"),
        ("a.csv", 3, ""),
        ("a.csv", 4, " 4^03^" + PAYLOAD),
        ("a.csv", 5, "5^13^" + PAYLOAD),
        ("a.csv", 6, "6^03^" + PAYLOAD),
        ("a.csv", 7, "6^05^" + PAYLOAD),
        ("a.csv", 8, "8^03^" + PAYLOAD),
        ("a.csv", 9, "8^03^" + PAYLOAD),
        ("b.csv", 1, "3^01^" + PAYLOAD),
        ("b.csv", 2, "4^00^" + PAYLOAD),
        ("b.csv", 3, "x"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {(r.source_file, r.line_no): r.reason for r in quarantine(split_feed_lines(df)).collect()}
    assert got == {
        ("a.csv", 2): "unsplittable",
        ("a.csv", 3): "unsplittable",
        ("a.csv", 4): "bad_id",
        ("a.csv", 5): "bad_type",
        ("a.csv", 6): "duplicate_id",
        ("a.csv", 7): "duplicate_id",
        ("b.csv", 1): "no_header",
        ("b.csv", 2): "no_header",
        ("b.csv", 3): "unsplittable",
    }


def test_split_keeps_separator_inside_payload(spark):
    df = spark.createDataFrame([("f.csv", 1, "12^02^AB^C^D Ñ"), ("f.csv", 2, "12^02")], "source_file string, line_no long, line string")
    rows = sorted(split_feed_lines(df).collect(), key=lambda r: r.line_no)
    assert (rows[0].id, rows[0].record_type, rows[0].payload, rows[0].parts) == (12, "02", "AB^C^D Ñ", 3)
    assert (rows[1].id, rows[1].record_type, rows[1].payload, rows[1].parts) == (None, None, None, 2)


def test_control_split_fields(spark):
    df = spark.createDataFrame([("c.txt", 1, "035303^1,204^98,765.40^^45.1"), ("c.txt", 2, "a^b^c^d^e^f^g^h")], "source_file string, line_no long, line string")
    rows = sorted(split_control_lines(df).collect(), key=lambda r: r.line_no)
    assert (rows[0].casos, rows[0].act_recargos, rows[0].rcv, rows[0].act_recargos_rcv, rows[0].status) == ("1,204", "", "45.1", None, None)
    assert rows[1].status == "g"


def test_text_reader_round_trip(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_lines.parquet"))
    one_copy = lines.dropDuplicates(["source_file", "line_no"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in [r.source_file for r in one_copy.select("source_file").distinct().collect()]:
        text = [r.line for r in one_copy.filter(F.col("source_file") == name).orderBy("line_no").collect()]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(text) + "\n")
    with open(os.path.join(folder, "notes.xlsx"), "w") as fh:
        fh.write("not a feed\n")
    back = read_landing_text(spark, folder)
    assert sorted(back.collect()) == sorted(one_copy.collect())


def test_decoding_plans_stay_in_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (q.worker_detail, q.worker_incident, q.control_totals, q.carry_context):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = q.carry_context(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,line:string>" in plan


def test_same_named_files_and_latin_1_text(spark, tmp_path):
    for folder, letters in (("a", "Ñ1\nx2\n"), ("b", "Ñ1\n")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "feed.Csv").write_bytes(letters.encode("latin-1"))
    rows = read_landing_text(spark, str(tmp_path), encoding="ISO-8859-1").collect()
    assert sorted((r.source_file, r.line_no, r.line) for r in rows) == [("feed.Csv", 1, "Ñ1"), ("feed.Csv", 1, "Ñ1"), ("feed.Csv", 2, "x2")]


def test_whole_files_in_several_encodings(spark):
    text = "1^Ñ\r\n\n2^b"
    files = [("u", None, text.encode()), ("l", "iso-8859-1", (text + "\n").encode("latin-1")), ("bad", "utf-8", b"\xd1"), ("odd", "EBCDIC", b"a")]
    read = with_text(spark.createDataFrame(files, "file_name string, charset string, content binary"))
    assert {r.file_name: r.reason for r in read.collect()} == {"u": None, "l": None, "bad": "bad_bytes", "odd": "unknown_charset"}
    lines = lines_of_files(read.where("reason IS NULL")).collect()
    want = [(1, "1^Ñ"), (2, ""), (3, "2^b")]
    assert all(sorted((r.line_no, r.line) for r in lines if r.source_file == f) == want for f in "ul")


def test_each_file_is_cut_into_lines_once(spark):
    lines = lines_of_files(with_text(spark.createDataFrame([("f", None, b"a\nb")], "file_name string, charset string, content binary")))
    per_line, _ = lines._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)
    assert "split(" not in per_line


def test_payloads_are_cut_by_bytes(spark):
    landing = spark.createDataFrame([("f", 1, "7^03^Ñandú^^x ")], "source_file string, line_no bigint, line string")
    cut = split_feed_lines(landing)
    assert tuple(cut.select("id", "record_type", "payload", "parts").first()) == (7, "03", "Ñandú^^x ", 3)
    # Cut by characters, each line's payload is stepped through several times.
    assert "substring(line#" not in cut._jdf.queryExecution().optimizedPlan().toString()
