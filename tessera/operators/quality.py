"""Malformed lines and files that break the feed structure, set apart with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.context import VALID_TYPES

# Quarantine reasons, in the order they are tested; the first that applies wins.
REASONS = ["unsplittable", "bad_id", "bad_type", "duplicate_id", "no_header"]


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Lines with three parts, an ASCII-digit id and a record type 00-11."""
    return parsed.filter(
        (F.col("parts") == 3) & F.col("id").isNotNull() & F.col("record_type").isin(VALID_TYPES)
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """One row per quarantined ``(source_file, line_no)`` with its ``reason`` and text, and whether its file has a header.

    ``unsplittable``: fewer than two '^'; ``bad_id``: id not ASCII digits;
    ``bad_type``: type not 00-11; ``duplicate_id``: another different valid line
    of the file has the same id (every such line is listed); ``no_header``: the
    file's lowest-id valid line is not 00 (every line of the file is listed).
    """
    valid = valid_lines(parsed)
    dup_ids = (
        valid.groupBy("source_file", "id")
        .agg(F.count_distinct("record_type", "payload").alias("_versions"))
        .filter(F.col("_versions") > 1)
        .select("source_file", "id", F.lit(True).alias("_dup"))
    )
    headed = valid.groupBy("source_file").agg(
        F.min(F.struct("id", "payload", "record_type")).alias("_first")
    ).select("source_file", (F.col("_first.record_type") == "00").alias("_headed"))
    lines = parsed.join(dup_ids, ["source_file", "id"], "left").join(headed, "source_file", "left")
    rank = (
        F.when(F.col("parts") < 3, 0)
        .when(F.col("id").isNull(), 1)
        .when(~F.coalesce(F.col("record_type").isin(VALID_TYPES), F.lit(False)), 2)
        .when(F.coalesce(F.col("_dup"), F.lit(False)), 3)
        .when(~F.coalesce(F.col("_headed"), F.lit(False)), 4)
    )
    reasons = F.array(*[F.lit(r) for r in REASONS])
    return (
        lines.select("source_file", "line_no", "line", rank.alias("_rank"), F.coalesce("_headed", F.lit(False)).alias("has_header"))
        .filter(F.col("_rank").isNotNull())
        .groupBy("source_file", "line_no")
        .agg(F.min(F.struct("_rank", "line")).alias("_first"), F.min("has_header").alias("has_header"))
        .select(
            "source_file", "line_no", F.element_at(reasons, F.col("_first._rank") + 1).alias("reason"), "_first.line", "has_header"
        )
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Lines per file and reason, with the first of them, and whether the whole file is rejected."""
    per_reason = quarantined.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct("line_no", "line")).alias("first"),
        F.max(~F.col("has_header") | (F.col("reason") == "duplicate_id")).alias("rejects"),
    )
    # A file has one row per reason here, so this window is short.
    rejected = F.max("rejects").over(Window.partitionBy("source_file"))
    return per_reason.select(
        "source_file",
        "reason",
        "lines",
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.line").alias("first_line"),
        rejected.alias("file_rejected"),
    )
