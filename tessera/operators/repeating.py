"""Repeating groups: incident lines pack seven fixed 38-character slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.codes import FIFTEEN_NINES, default_worker
from tessera.operators.context import number_in_file

SLOT_WIDTH = 38
SLOT_COUNT = 7
FIRST_SLOT = 12
# Incident fields, (position, length) inside one slot.
SLOT_FIELDS = {
    "worker": (1, 11),
    "incident_type": (12, 2),
    "incident_date": (14, 8),
    "certificate": (22, 8),
    "days": (30, 2),
    "salary": (32, 7),
}


def unpivot_slots(records: DataFrame, keep_blank: bool = False) -> DataFrame:
    """One row per slot of each line, in a single pass over the lines.

    Adds ``slot`` (0-6) and ``slot_text``, the 38 characters at 12 + 38k padded
    with blanks when the payload is short. All-blank slots are dropped unless
    ``keep_blank``.
    """
    p = F.col("payload")
    slots = F.array(
        *[
            F.struct(
                F.lit(k).alias("slot"),
                F.rpad(F.substring(p, FIRST_SLOT + SLOT_WIDTH * k, SLOT_WIDTH), SLOT_WIDTH, " ").alias("text"),
            )
            for k in range(SLOT_COUNT)
        ]
    )
    out = records.select("*", F.inline(slots)).withColumnRenamed("text", "slot_text")
    if not keep_blank:
        out = out.filter(F.trim(F.col("slot_text")) != "")
    return out


def slot_fields(slots: DataFrame) -> DataFrame:
    """Slice the raw incident fields out of ``slot_text``."""
    t = F.col("slot_text")
    return slots.select("*", *[F.substring(t, pos, n).alias(name) for name, (pos, n) in SLOT_FIELDS.items()])


def numbered_incidents(records: DataFrame, dedupe: bool = True, numbered: bool = True) -> DataFrame:
    """Filled incident slots of 04 lines, deduplicated and numbered per file.

    With ``dedupe``, identical slots of the same file and group keep only the
    one with the least ``(id, slot)``. Slots whose worker is missing (fifteen 9s
    after defaulting) are dropped. ``num_consecutivo`` numbers the rest 1..n per
    file by ``(id, slot)``, chunk by chunk, unless ``numbered`` is false.
    """
    slots = unpivot_slots(records.filter(F.col("record_type") == "04"))
    if dedupe:
        same = Window.partitionBy("source_file", "group_no", "slot_text").orderBy("id", "slot")
        slots = slots.withColumn("_rank", F.row_number().over(same)).filter("_rank = 1").drop("_rank")
    fields = slot_fields(slots).withColumn("_nss", default_worker(F.col("worker")))
    fields = fields.filter(F.col("_nss") != FIFTEEN_NINES)
    if not numbered:
        return fields
    return number_in_file(fields, ["id", "slot"], name="num_consecutivo")
