"""Column profiles that can be merged: one per file, added up to any set of files without reading their rows again.

Counts and ranges merge exactly. Distinct values and the median come from sketches, whose error doesn't grow when they
are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

# 2^13 hashes of distinct values: exact up to so many values, then an error of about 1.1 % (standard deviation).
DISTINCT_SIZE = 13
# Rank error of the median below 1 %.
QUANTILE_SIZE = 400

PROFILE_SCHEMA = (
    "source_file string, fecha_carga date, table_name string, column_name string, data_type string, row_count bigint, "
    "null_count bigint, min_value struct<number:decimal(38,6),text:string>, max_value struct<number:decimal(38,6),text:string>, "
    "distinct_values binary, quantiles binary"
)


def _as_text(column: Column) -> Column:
    return column.cast("string")


def _ordered(column: Column, numeric: bool) -> Column:
    """A value as text with what orders it before other texts; null for a null value."""
    number = column.cast("decimal(38,6)") if numeric else F.lit(None).cast("decimal(38,6)")
    return F.when(column.isNotNull(), F.struct(number.alias("number"), _as_text(column).alias("text")))


def file_profiles(name: str, table: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """A profile of every column for each ``(source_file, fecha_carga)`` of a table, in one pass over its rows."""
    columns = [f for f in table.schema.fields if f.name not in without]
    totals = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(columns):
        c, numeric = F.col(f"`{f.name}`"), isinstance(f.dataType, NumericType)
        totals += [
            F.count(c).alias(f"_n{i}"),
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
            F.theta_sketch_agg(_as_text(c), DISTINCT_SIZE).alias(f"_distinct{i}"),
        ]
        if numeric:
            totals.append(F.kll_sketch_agg_double(c.cast("double"), QUANTILE_SIZE).alias(f"_quantiles{i}"))
    per_file = table.groupBy(F.col("source_file").alias("_file"), F.col("fecha_carga").alias("_date")).agg(*totals)

    def profile(i: int, f: StructField) -> Column:
        numeric = isinstance(f.dataType, NumericType)
        return F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
            _ordered(F.col(f"_min{i}"), numeric).alias("min_value"),
            _ordered(F.col(f"_max{i}"), numeric).alias("max_value"),
            F.col(f"_distinct{i}").alias("distinct_values"),
            (F.when(F.col(f"_n{i}") > 0, F.col(f"_quantiles{i}")) if numeric else F.lit(None).cast("binary")).alias("quantiles"),
        )

    profiles = F.array(*[profile(i, f) for i, f in enumerate(columns)])
    return per_file.select(
        F.col("_file").alias("source_file"), F.col("_date").alias("fecha_carga"), F.lit(name).alias("table_name"), F.inline(profiles)
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles of the same column added up: one row per table and column."""
    merged = profiles.groupBy("table_name", "column_name", "data_type").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.min("min_value").alias("_min"),
        F.max("max_value").alias("_max"),
        F.theta_union_agg("distinct_values", DISTINCT_SIZE).alias("_distinct"),
        F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).alias("_quantiles"),
        F.count("quantiles").alias("_measured"),
    )
    median = F.when(F.col("_measured") > 0, F.kll_sketch_get_quantile_double("_quantiles", F.lit(0.5)))
    return merged.select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        F.col("_min.text").alias("min_value"),
        F.col("_max.text").alias("max_value"),
        F.theta_sketch_estimate("_distinct").alias("distinct_estimate"),
        median.alias("median_estimate"),
    )
