"""Which lines make up the difference between a bank trailer's totals and its payment lines.

Forgotten or doubled employer groups leave a difference equal to the sum of their deposits. One line is found by its
amounts. For two and three, one or two lines are taken and the rest that is missing is looked up, so that three lines
cost a pass over pairs and memory for the lines alone. More than three would fit by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import implied_decimal
from tessera.operators.analytics import trailer_detail_check

# Lines whose pairs one task looks through for a trailer; more lines are shared out among several tasks.
LINES_PER_TASK = 2000
# Odd factors that fold both amounts of a line into one number. Sums of amounts fold into sums of these numbers.
_FOLD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
EXPLANATION = "source_file string, id bigint, lines int, explanations bigint, validation_ids array<bigint>"


class _Lookup:
    """Finds lines by their folded amounts, those after a given line only."""

    def __init__(self, folded: np.ndarray) -> None:
        self.values, group = np.unique(folded, return_inverse=True)
        self.size = len(folded)
        self.places = np.sort(group * self.size + np.arange(self.size))

    def after(self, wanted: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted value, how many lines after ``line`` have it, and the first of them (where there is one)."""
        group = np.minimum(np.searchsorted(self.values, wanted), len(self.values) - 1)
        first = np.searchsorted(self.places, group * self.size + line, "right")
        count = np.searchsorted(self.places, (group + 1) * self.size) - first
        count[self.values[group] != wanted] = 0
        return count, self.places[np.minimum(first, self.size - 1)] - group * self.size


def fewest_lines(amounts: np.ndarray, target: np.ndarray, own: np.ndarray) -> tuple[int, int, list[int]]:
    """The fewest lines, up to three, whose amounts add up to ``target``: how many, in how many ways, and the first way.

    ``amounts`` has two columns. Ways are compared by line numbers. Of ways with three lines only those beginning with a
    line of ``own`` count. All zeros without a way.
    """
    folded, wanted = (amounts.astype(np.uint64) * _FOLD).sum(axis=1), (target.astype(np.uint64) * _FOLD).sum()
    lookup, lines = _Lookup(folded), np.arange(len(folded))
    (single,) = np.nonzero(folded == wanted)
    if len(single):
        return 1, len(single), [int(single[0])]
    ways, last = lookup.after(wanted - folded, lines)
    if ways.any():
        first = int(np.flatnonzero(ways)[0])
        return 2, int(ways.sum()), [first, int(last[first])]
    total, best = 0, []
    for line in own:
        later = lines[line + 1 :]
        if len(later):
            ways, last = lookup.after(wanted - (folded[line] + folded[later]), later)
            if not best and ways.any():
                second = int(np.flatnonzero(ways)[0])
                best = [int(line), int(later[second]), int(last[second])]
            total += int(ways.sum())
    return (3, total, best) if best else (0, 0, [])


def _explain(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("line_id", ignore_index=True)
    part, parts = int(rows["part"].iloc[0]), int(rows["parts"].iloc[0])
    target = rows[["core_gap", "retirement_gap"]].iloc[0].abs().to_numpy(np.int64)
    own = np.arange(part, len(rows), parts)
    lines, ways, first = fewest_lines(rows[["core", "retirement"]].to_numpy(np.int64), target, own)
    if lines < 3 and part:  # Every part sees these; one tells.
        return pd.DataFrame(columns=["source_file", "id", "lines", "explanations", "validation_ids"])
    found = (rows["source_file"].iloc[0], rows["id"].iloc[0], lines, ways, rows["line_id"].iloc[first].tolist())
    return pd.DataFrame([found], columns=["source_file", "id", "lines", "explanations", "validation_ids"])


def trailer_gap_explanation(records: DataFrame) -> DataFrame:
    """Every bank trailer (10) whose totals differ from its payment lines, with the validations (06) that make it up.

    A set of one to three validations explains a trailer if their deposits add up to both differences, or to both with
    their signs turned. ``explanations`` counts the sets with the fewest lines, ``validation_ids`` is the first of them by
    ids, null when there is none. Deposits are never negative, so only lines within the difference can take part.
    """
    cents = F.lit(100)
    differences = trailer_detail_check(records).filter("record_type = '10'").groupBy("source_file", "id").agg(
        F.sum(F.col("declared_core") - F.col("actual_core")).cast("decimal(18,2)").alias("core_gap"),
        F.sum(F.col("declared_retirement") - F.col("actual_retirement")).cast("decimal(18,2)").alias("retirement_gap"),
    )
    gaps = differences.filter("core_gap <> 0 OR retirement_gap <> 0")
    segment = records.filter("record_type = '10'").select("source_file", "id", "batch_no", F.coalesce("bank", F.lit("")).alias("bank"))
    p = F.col("payload")
    deposits = records.filter("record_type = '06'").select(
        "source_file",
        F.col("id").alias("line_id"),
        "batch_no",
        F.coalesce("bank", F.lit("")).alias("bank"),
        (implied_decimal(F.substring(p, 71, 12), 12, 2) * cents).cast("long").alias("core"),
        (implied_decimal(F.substring(p, 83, 12), 12, 2) * cents).cast("long").alias("retirement"),
    )
    within = (
        (F.col("core") + F.col("retirement") > 0)
        & (F.col("core") <= F.abs("core_gap"))
        & (F.col("retirement") <= F.abs("retirement_gap"))
        & (F.col("core_gap") * F.col("retirement_gap") >= 0)
    )
    in_cents = [(F.col(c) * cents).cast("long").alias(c) for c in ("core_gap", "retirement_gap")]
    lines = gaps.select("source_file", "id", *in_cents).join(segment, ["source_file", "id"])
    lines = lines.join(deposits, ["source_file", "batch_no", "bank"]).filter(within).drop("batch_no", "bank")
    sizes = lines.groupBy("source_file", "id").agg(F.ceil(F.count(F.lit(1)) / LINES_PER_TASK).cast("int").alias("parts"))
    shared = lines.join(sizes, ["source_file", "id"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = shared.groupBy("source_file", "id", "part").applyInPandas(_explain, EXPLANATION).filter("lines > 0")
    merged = found.groupBy("source_file", "id").agg(F.sum("explanations").alias("_n"), F.min("validation_ids").alias("validation_ids"))
    return gaps.join(merged, ["source_file", "id"], "left").select(
        "source_file", "id", "core_gap", "retirement_gap", F.coalesce("_n", F.lit(0)).cast("bigint").alias("explanations"), "validation_ids"
    )
