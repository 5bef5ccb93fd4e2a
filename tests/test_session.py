import time

from pyspark.sql import functions as F

from tessera.session import DROP_SHUFFLES, materialize, run_once


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f.getPath() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_")}


def test_written_copies_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    written = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).agg(F.sum("id").alias("total")), "totals")
    deadline = time.time() + 20  # Spark deletes them in the background.
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert written.agg(F.sum("total")).first()[0] == 499500


def test_overlapping_blocks_restore_the_setting(spark):
    first, second = run_once(spark), run_once(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(DROP_SHUFFLES) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(DROP_SHUFFLES) == "false"
