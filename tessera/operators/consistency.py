"""Whether the records of a feed agree with each other: groups with their payments, trailers with their parts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import digits_or_zero, implied_decimal
from tessera.operators.reconcile import MONEY, measure_matrix

GROUP = ["source_file", "batch_no", "group_no"]

# The record tables that state a group's amounts, and what each of them is to the group.
STATED_BY = {
    "worker_detail": "detail",
    "employer_summary": "summary",
    "payment_validation": "deposit",
    "payment": "paid",
}


def group_amounts(headers: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Core and retirement amounts of every employer group as its details, summary, deposit and payments state them.

    ``headers`` are the groups; the tables, named as in ``STATED_BY``, are decoded before any payment join and keep
    ``batch_no`` and ``group_no``. One aggregation takes all of them, so that no table is joined to another.
    """
    measures = measure_matrix()
    names = [f"{side}_{m}" for m in ("core", "retirement") for side in STATED_BY.values()]

    def stated(table: str) -> DataFrame:
        own = {f"{STATED_BY[table]}_{m}": measures[table][m] for m in ("core", "retirement")}
        return tables[table].select(*GROUP, F.lit(0).alias("_header"), *[own.get(n, F.lit(0).cast(MONEY)).alias(n) for n in names])

    groups = headers.select(*GROUP, F.lit(1).alias("_header"), *[F.lit(0).cast(MONEY).alias(n) for n in names])
    rows = reduce(DataFrame.unionByName, [stated(t) for t in STATED_BY], groups)
    sums = rows.groupBy(*GROUP).agg(F.max("_header").alias("_header"), *[F.sum(n).cast(MONEY).alias(n) for n in names])

    def agree(a: str, b: str) -> Column:
        return (F.col(f"{a}_core") == F.col(f"{b}_core")) & (F.col(f"{a}_retirement") == F.col(f"{b}_retirement"))

    return sums.filter(F.col("_header") == 1).select(
        *GROUP, *names, agree("detail", "summary").alias("details_match"), agree("deposit", "paid").alias("payment_match")
    )


# First position of a trailer's blocks; each has a count of 10 digits and four amounts of 14.
BLOCK_STARTS = {"09": 47, "10": 26, "11": 26}
BLOCKS = ["06", "07", "08"]
BLOCK_WIDTH = 66
TOTALS = ["count", "core", "retirement", "housing", "acv"]


def _blocks(start: int) -> Column:
    p = F.col("payload")

    def block(name: str, at: int) -> Column:
        amounts = [
            implied_decimal(F.substring(p, at + 10 + 14 * i, 14), 14, 2).cast(MONEY).alias(t) for i, t in enumerate(TOTALS[1:])
        ]
        return F.struct(F.lit(name).alias("block"), digits_or_zero(F.substring(p, at, 10)).cast("bigint").alias("count"), *amounts)

    return F.array(*[block(name, start + i * BLOCK_WIDTH) for i, name in enumerate(BLOCKS)])


def trailer_chain(records: DataFrame) -> DataFrame:
    """Every batch and bank trailer's declared totals against the sum of the trailers below it.

    A batch trailer (11) closes the bank trailers (10) of its batch; a bank trailer closes the payment-date trailers
    (09) of its batch and bank. One row per trailer and block of payment records.
    """

    def trailers(record_type: str) -> DataFrame:
        return records.filter(F.col("record_type") == record_type).select(
            "source_file", "batch_no", "bank", "id", "record_type", F.inline(_blocks(BLOCK_STARTS[record_type]))
        )

    def compare(whole: str, part: str, keys: list[str]) -> DataFrame:
        sums = trailers(part).groupBy(*keys).agg(*[F.sum(t).alias(f"_{t}") for t in TOTALS])
        w, s = trailers(whole).alias("w"), sums.alias("s")
        same = [F.col(f"w.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
        pairs = []
        for t in TOTALS:
            kind = "bigint" if t == "count" else MONEY
            pairs.append(F.col(f"w.{t}").alias(f"declared_{t}"))
            pairs.append(F.coalesce(F.col(f"s._{t}"), F.lit(0)).cast(kind).alias(f"summed_{t}"))
        return w.join(s, same, "left").select("w.source_file", "w.id", "w.record_type", "w.block", *pairs)

    both = compare("11", "10", ["source_file", "batch_no", "block"]).unionByName(
        compare("10", "09", ["source_file", "batch_no", "bank", "block"])
    )
    agree = reduce(Column.__and__, [F.col(f"declared_{t}") == F.col(f"summed_{t}") for t in TOTALS])
    return both.withColumn("matches", agree)
