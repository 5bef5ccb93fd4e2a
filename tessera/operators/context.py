"""Order-dependent context of a hierarchical feed, computed without whole-file tasks.

A feed's hierarchy exists only in line order: a batch header (00) sets the
transfer date and batch number, a bank header (01) the bank, an employer header
(02) the folio and the group number, and every later line inherits them. A plain
window per file would put each file on one task, so the work runs in two levels:

1. Lines are split into chunks of ``chunk_size`` consecutive ids and hash
   partitioned by ``(source_file, chunk)``. Running values are computed inside
   each chunk.
2. One summary row per chunk goes through a window per file, which gives each
   chunk the state carried in from earlier chunks and the checks of its file. It
   is joined back on ``(source_file, chunk)``; the lines keep their partitioning.

A file of a billion lines has 122,000 chunks, so the window per file stays small.
The lines are read and shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tessera.functions.dates import strict_date

# Record types of a well-formed feed.
VALID_TYPES = [f"{t:02d}" for t in range(12)]
# Lines per chunk of the two-level windows.
DEFAULT_CHUNK = 1 << 13
# Tie-break order of lines inside a file.
LINE_ORDER = ["id", "payload", "record_type"]


def chunk_of(id_col: Column, chunk_size: int) -> Column:
    return F.floor(id_col / F.lit(chunk_size)).cast("bigint")


def distinct_lines(parsed: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Lines with an integer id, equal lines of a file counted once.

    The result is hash partitioned by ``(source_file, chunk)`` so that the
    windows and aggregates that follow need no further shuffle.
    """
    return (
        parsed.filter(F.col("id").isNotNull())
        .withColumn("chunk", chunk_of(F.col("id"), chunk_size))
        # Stated here so that every consumer of these lines shares one identical shuffle;
        # a join on the chunk would otherwise add this filter to one branch only.
        .filter(F.col("source_file").isNotNull() & F.col("chunk").isNotNull())
        .select("source_file", "chunk", "id", "record_type", "payload")
        .repartition("source_file", "chunk")
        .distinct()
    )


def _earlier_chunks(chunk: str) -> WindowSpec:
    return Window.partitionBy("source_file").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)


def number_in_file(df: DataFrame, order: list[str], name: str = "ordinal", chunk: str = "chunk") -> DataFrame:
    """Add a 1..n ``name`` per ``source_file`` in ``order``, chunk by chunk.

    Rows are numbered inside their ``(source_file, chunk)`` and shifted by the
    row count of the file's earlier chunks, so no file is ordered on one task.
    ``order`` must sort rows of a lower chunk first.
    """
    in_chunk = Window.partitionBy("source_file", chunk).orderBy(*order)
    offsets = df.groupBy("source_file", chunk).agg(F.count(F.lit(1)).alias("_rows")).select(
        "source_file", chunk, F.coalesce(F.sum("_rows").over(_earlier_chunks(chunk)), F.lit(0)).alias("_offset")
    )
    return (
        df.withColumn("_rn", F.row_number().over(in_chunk))
        .join(offsets, ["source_file", chunk])
        .withColumn(name, (F.col("_rn") + F.col("_offset")).cast("bigint"))
        .drop("_rn", "_offset")
    )


@dataclass
class FeedContext:
    """Lines with their context, and one summary row per file.

    ``records``: ``source_file, chunk, id, record_type, payload, valid, bank,
    folio, group_no, transfer_date, batch_seq, batch_no, accepted, fecha_carga``
    where ``batch_no`` counts the 00 lines at or before the line, and the last
    two are those of the file.

    ``files``: ``source_file, transfer_date, accepted``, the date being that of
    the file's first header. A file is accepted when its lowest-id valid line is
    a batch header and no two different valid lines share an id.
    """

    records: DataFrame
    files: DataFrame

    def accepted_records(self) -> DataFrame:
        """Records of accepted files, with ``fecha_carga`` (the file's header transfer date)."""
        return self.records.filter("accepted").drop("accepted")


def build_context(parsed: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> FeedContext:
    """Carry batch, bank and group context down every line of each file.

    Rules, per file in id order: bank is (7,3) of the latest 01 and folio (31,6)
    of the latest 02, both cleared by each 00; a line sees its own update; a new
    01 keeps the folio. ``group_no`` is 0 at each 00 and adds one at each 02.
    ``transfer_date`` (15,8) and ``batch_seq`` (23,3) come from the latest 00 and
    are null before the first one.
    """
    lines = distinct_lines(parsed, chunk_size)
    p = F.col("payload")
    rt = F.col("record_type")
    is00 = rt == "00"
    null_text = F.lit(None).cast("string")
    marked = lines.select(
        "*",
        F.coalesce(rt.isin(VALID_TYPES), F.lit(False)).alias("valid"),
        F.when(is00, _header(p)).alias("_hdr"),
        F.when(rt == "01", F.struct(F.substring(p, 7, 3).alias("v")))
        .when(is00, F.struct(null_text.alias("v"))).alias("_bank"),
        F.when(rt == "02", F.struct(F.substring(p, 31, 6).alias("v")))
        .when(is00, F.struct(null_text.alias("v"))).alias("_folio"),
        F.when(is00, 1).otherwise(0).alias("_is00"),
        F.when(rt == "02", 1).otherwise(0).alias("_is02"),
    )
    summary = chunk_summary(marked)
    carry = carried_state(summary)

    # Per-line pass: running values inside the chunk, then the carried-in state.
    upto = Window.partitionBy("source_file", "chunk").orderBy(*LINE_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = marked.select(
        "*",
        F.last("_hdr", ignorenulls=True).over(upto).alias("_lhdr"),
        F.last("_bank", ignorenulls=True).over(upto).alias("_lbank"),
        F.last("_folio", ignorenulls=True).over(upto).alias("_lfolio"),
        F.sum("_is00").over(upto).alias("_n00"),
        F.sum("_is02").over(upto).alias("_c02"),
        F.last(F.when(is00, F.sum("_is02").over(upto)), ignorenulls=True).over(upto).alias("_c02_at00"),
    )
    hdr = F.coalesce(F.col("_lhdr"), F.col("_carry_hdr"))
    records = running.join(carry, ["source_file", "chunk"]).select(
        "source_file",
        "chunk",
        "id",
        "record_type",
        "payload",
        "valid",
        F.coalesce(F.col("_lbank"), F.col("_carry_bank")).getField("v").alias("bank"),
        F.coalesce(F.col("_lfolio"), F.col("_carry_folio")).getField("v").alias("folio"),
        F.when(F.col("_n00") > 0, F.col("_c02") - F.col("_c02_at00"))
        .otherwise(F.col("_carry_group") + F.col("_c02"))
        .cast("bigint")
        .alias("group_no"),
        hdr.getField("transfer_date").alias("transfer_date"),
        hdr.getField("batch_seq").alias("batch_seq"),
        (F.col("_carry_batches") + F.col("_n00")).cast("bigint").alias("batch_no"),
        "accepted",
        "fecha_carga",
    )
    files = summary.groupBy("source_file").agg(*[f.alias(n) for n, f in _file_checks().items()]).select(
        "source_file", _transfer_date().alias("transfer_date"), _accepted().alias("accepted")
    )
    return FeedContext(records=records, files=files)


def _header(payload: Column) -> Column:
    return F.struct(
        strict_date(F.substring(payload, 15, 8)).alias("transfer_date"), F.substring(payload, 23, 3).alias("batch_seq")
    )


def chunk_summary(marked: DataFrame) -> DataFrame:
    """One row per chunk: the state it hands to the next chunk, and what the checks of its file need.

    ``_tail`` counts the employer headers after the chunk's last batch header, or
    all of them when it has none. The lists hold at most one chunk's lines.
    """
    order = F.struct(*LINE_ORDER)
    is00 = F.col("_is00") == 1

    def last_of(mark: str) -> Column:
        return F.max_by(F.col(mark), F.when(F.col(mark).isNotNull(), order))

    rows = marked.groupBy("source_file", "chunk").agg(
        last_of("_hdr").alias("_lhdr"),
        last_of("_bank").alias("_lbank"),
        last_of("_folio").alias("_lfolio"),
        F.sum("_is00").alias("_n00"),
        F.max(F.when(is00, order)).alias("_last00"),
        F.collect_list(F.when(F.col("_is02") == 1, order)).alias("_groups"),
        F.min(F.when(F.col("valid"), order)).alias("_first_valid"),
        F.min(F.when(is00, F.struct("id", "payload"))).alias("_first00"),
        F.collect_list(F.when(F.col("valid"), F.col("id"))).alias("_ids"),
    )
    after_last00 = F.filter("_groups", lambda g: F.col("_last00").isNull() | (g > F.col("_last00")))
    return rows.select(
        "source_file",
        "chunk",
        *_MARKS,
        "_n00",
        F.size(after_last00).alias("_tail"),
        "_first_valid",
        "_first00",
        (F.size("_ids") - F.size(F.array_distinct("_ids"))).alias("_repeated_ids"),
    )


_MARKS = ["_lhdr", "_lbank", "_lfolio"]


def _file_checks() -> dict[str, Column]:
    """Aggregates over a file's chunks, used per file and in the window that carries state."""
    return {
        "_file_first": F.min("_first_valid"),
        "_file_header": F.min("_first00"),
        "_file_repeated": F.sum("_repeated_ids"),
    }


def _accepted() -> Column:
    return (F.col("_file_repeated") == 0) & F.coalesce(F.col("_file_first.record_type") == "00", F.lit(False))


def _transfer_date() -> Column:
    return strict_date(F.substring(F.col("_file_header.payload"), 15, 8))


def carried_state(summary: DataFrame) -> DataFrame:
    """For each chunk, the context state at its start, and whether its file is accepted and of which date."""
    in_file = Window.partitionBy("source_file")
    through = in_file.orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _earlier_chunks("chunk")
    resets = summary.select(
        "*",
        *[F.last(m, ignorenulls=True).over(before).alias("_carry" + m) for m in _MARKS],
        F.coalesce(F.sum("_n00").over(before), F.lit(0)).alias("_carry_batches"),
        F.sum(F.when(F.col("_n00") > 0, 1).otherwise(0)).over(through).alias("_resets"),
        *[f.over(in_file).alias(n) for n, f in _file_checks().items()],
    )
    since_reset = Window.partitionBy("source_file", "_resets").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = resets.withColumn("_reached", F.sum("_tail").over(since_reset))
    return reached.select(
        "source_file",
        "chunk",
        F.col("_carry_lhdr").alias("_carry_hdr"),
        F.col("_carry_lbank").alias("_carry_bank"),
        F.col("_carry_lfolio").alias("_carry_folio"),
        F.coalesce(F.lag("_reached", 1).over(in_file.orderBy("chunk")), F.lit(0)).alias("_carry_group"),
        "_carry_batches",
        _accepted().alias("accepted"),
        _transfer_date().alias("fecha_carga"),
    )


def header_attributes(parsed: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Each file's constant header values, from its lowest-id 00 line.

    One row per source file: ``transfer_date`` (15,8), its ``yyyy-MM`` and
    ``yyyy`` forms, and ``batch_seq`` (23,3). A file without a 00 line gives nulls.
    """
    header = (
        parsed.filter(F.col("id").isNotNull() & (F.col("record_type") == "00"))
        .groupBy("source_file")
        .agg(F.min(F.struct("id", "payload")).alias("_h"))
    )
    every_file = parsed.select("source_file").distinct()
    p = F.col("_h.payload")
    d = strict_date(F.substring(p, 15, 8))
    return every_file.join(header, "source_file", "left").select(
        "source_file",
        d.alias("transfer_date"),
        F.date_format(d, "yyyy-MM").alias("transfer_month"),
        F.date_format(d, "yyyy").alias("transfer_year"),
        F.substring(p, 23, 3).alias("batch_seq"),
    )
