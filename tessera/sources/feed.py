"""Landing lines of feed and control files, read and split into fields.

A landing line is ``(source_file, line_no, line)``. Lines may come from a table
that already holds them, or straight from delivered text files with
:func:`read_landing_text`. Both give the same shape, so everything downstream is
independent of where the lines came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.charset import is_ascii_digits

# Shape of a landing line, whatever its source.
LANDING_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Field separator of feed and control lines.
SEPARATOR = "^"
FEED_GLOB = "*.[cC][sS][vV]"
CONTROL_GLOB = "*.[tT][xX][tT]"
# Names of the seven control-file fields, in file order.
CONTROL_FIELDS = [
    "tipo_registro",
    "casos",
    "cuatro_ramos",
    "act_recargos",
    "rcv",
    "act_recargos_rcv",
    "status",
]


def read_landing_text(spark: SparkSession, path: str, glob: str = FEED_GLOB, encoding: str = "UTF-8") -> DataFrame:
    """Read every delivered text file under ``path`` matching ``glob`` in one scan, in the given text ``encoding``.

    ``source_file`` is the file's name and ``line_no`` the 1-based physical line
    number. Line numbers are computed without putting a whole file on one task:
    rows of one file split are numbered in read order, and each split is offset
    by the line count of the earlier splits of the same file. Files of one name in
    different folders are deliveries of one file, each numbered from 1.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.decode(F.col("value").cast("binary"), encoding).alias("line"),
        )
    )
    in_block = Window.partitionBy("_path", "_block").orderBy("_pos")
    numbered = raw.withColumn("_n", F.row_number().over(in_block))
    blocks = numbered.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return numbered.join(offsets, ["_path", "_block"]).select(
        "source_file",
        (F.col("_offset") + F.col("_n")).cast("bigint").alias("line_no"),
        "line",
    )


def with_text(files: DataFrame) -> DataFrame:
    """Whole delivered files ``(file_name, charset, content)`` with their ``text``, or the ``reason`` why there is none.

    ``charset`` is UTF-8 or ISO-8859-1 in any letter case; null means UTF-8.
    """
    charset = F.upper(F.coalesce("charset", F.lit("UTF-8")))
    utf8 = F.col("content").cast("string")
    text = F.when((charset == "UTF-8") & F.is_valid_utf8(utf8), utf8).when(
        charset == "ISO-8859-1", F.decode("content", "ISO-8859-1")
    )
    reason = F.when(~charset.isin("UTF-8", "ISO-8859-1"), "unknown_charset").when(text.isNull(), "bad_bytes")
    return files.select("file_name", text.alias("text"), reason.alias("reason"))


def lines_of_files(readable: DataFrame) -> DataFrame:
    """Landing lines of the files of :func:`with_text`, without their LF or CR LF.

    What follows the last line end is a line only if it isn't empty.
    """
    pieces = F.split("text", "\r?\n", -1)
    # Cut here, once for each file; above the explode it would split the whole file again for each of its lines.
    lines = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    rows = readable.select(F.col("file_name").alias("source_file"), F.posexplode(lines).alias("_at", "line"))
    return rows.select("source_file", (F.col("_at") + 1).cast("bigint").alias("line_no"), "line")


def split_feed_lines(landing: DataFrame) -> DataFrame:
    """Cut each line at its first two '^' into ``id``, ``record_type`` and ``payload``.

    The payload keeps any later '^'. ``id`` is a long only when it is ASCII digits.
    A line with fewer than two '^' has null type and payload, and its id is read
    from the whole line. Adds ``parts``: the number of pieces found (1 to 3).
    Lines are cut by bytes, as stepping through a long payload by characters takes most of a scan's time.
    """
    line = F.col("line")
    head = F.substring_index(line, SEPARATOR, 2)
    three = F.octet_length(head) < F.octet_length(line)
    id_text = F.when(three, F.substring_index(line, SEPARATOR, 1)).otherwise(line)
    rest = F.substring(line.cast("binary"), F.octet_length(head) + 2, F.octet_length(line))
    parts = F.when(three, 3).when(F.contains(line, F.lit(SEPARATOR)), 2).otherwise(1)
    return landing.select(
        "source_file",
        "line_no",
        "line",
        F.when(is_ascii_digits(id_text), id_text.try_cast("bigint")).alias("id"),
        F.when(three, F.substring_index(head, SEPARATOR, -1)).alias("record_type"),
        F.when(three, rest.cast("string")).alias("payload"),
        parts.alias("parts"),
    )


def split_control_lines(control: DataFrame) -> DataFrame:
    """Split control lines at every '^' into the seven raw text fields.

    Missing fields are null, empty ones '', and fields after the seventh are dropped.
    """
    pieces = F.split(F.col("line"), r"\^", -1)
    return control.select(
        "source_file",
        "line_no",
        "line",
        *[F.try_element_at(pieces, F.lit(i + 1)).alias(name) for i, name in enumerate(CONTROL_FIELDS)],
    )


def only_control_files(control: DataFrame) -> DataFrame:
    """Keep rows of files named ``*.txt`` or ``*.TXT``."""
    return control.filter(F.col("source_file").rlike(r"\.(txt|TXT)\z"))


def only_feed_files(landing: DataFrame) -> DataFrame:
    """Keep rows of files whose name ends in '.csv' in any letter case."""
    return landing.filter(F.lower(F.col("source_file")).endswith(".csv"))
