"""Tables that are kept between runs and replaced as a whole by merging new rows into them.

Every update writes a new numbered version beside the earlier ones and readers take the newest complete one. A run
that fails leaves the table as it was, and readers of an earlier version are not disturbed. Earlier versions stay
until whoever owns the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def newest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest complete version under ``root``; 0 when there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName().removeprefix("version-")) for f in found), default=0)


def kept_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table kept under ``root``, or None before the first update."""
    version = newest_version(spark, root)
    return spark.read.parquet(f"{root}/version-{version}") if version else None


def update_table(spark: SparkSession, root: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Store ``merge(current table)`` as the table's next version and return it.

    Of two runs that update the same version at once, the second fails instead of overwriting the first.
    """
    version = newest_version(spark, root)
    merge(kept_table(spark, root)).write.mode("errorifexists").parquet(f"{root}/version-{version + 1}")
    return kept_table(spark, root)
