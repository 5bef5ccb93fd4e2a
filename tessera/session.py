"""Where jobs keep checkpoints and the tables they write.

Checkpoints and run outputs go under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. When a local session has none, a fresh temporary
folder is taken; on a cluster an unset folder is an error, because a
machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Folders written by materialize in this process, by the DataFrame that reads them.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# What the setting was when each open block of run_once began, by session.
_open: defaultdict[SparkSession, list[str]] = defaultdict(list)
_lock = threading.Lock()

# Independent jobs submitted at the same time; they share the cluster.
PARALLEL_JOBS = 4

T = TypeVar("T")
R = TypeVar("R")


def side_by_side(spark: SparkSession, work: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """``work`` done for each of a few items, ``PARALLEL_JOBS`` at a time, with the results in order.

    The work submits Spark jobs that don't depend on each other, such as one table's write each.
    """
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def run_once(spark: SparkSession) -> Iterator[None]:
    """Queries started in here, such as writes, leave no shuffle files behind when they end.

    Spark keeps them otherwise until the driver happens to collect its garbage. Blocks may overlap; the session gets its
    own setting back after the last.
    """
    with _lock:
        _open[spark].append(spark.conf.get(DROP_SHUFFLES, "false"))
        spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        with _lock:
            before = _open[spark].pop()
            if not _open[spark]:
                del _open[spark]
                spark.conf.set(DROP_SHUFFLES, before)


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """For queries started in here whose rows have dozens of computed columns.

    Spark writes such a row's code as one method. The JVM only interprets methods above 8,000 bytes, so Spark is told to
    split the code of larger ones.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but keeps a columnar copy, so later
    readers prune columns and push filters down to the files. ``compression`` is
    one of Parquet's codecs, by default the session's.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with run_once(spark):
        df.write.parquet(path, compression=compression)
    copy = spark.read.schema(df.schema).parquet(path)
    _written[copy] = path
    return copy


def discard(*copies: DataFrame) -> None:
    """Delete the files behind DataFrames that ``materialize`` returned, once nothing reads them any more."""
    for copy in copies:
        path = _written.pop(copy, None)
        if path:
            jvm = copy.sparkSession._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(copy.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
