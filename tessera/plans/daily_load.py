"""The daily feed load: landing lines to staged and promoted record tables, reconciled and logged.

One Spark application handles every file of the run in one plan keyed by
``source_file``. The accepted records are checkpointed once to the shared
checkpoint folder, so the eleven table writes read them without recomputing
the context pass and survive the loss of an executor.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.codes import file_stem
from tessera.operators import audit as au
from tessera.operators import reconcile as rc
from tessera.operators.quality import quarantine
from tessera.plans.decode import TABLE_NAMES, Decoded, prepare
from tessera.plans.reconciliation import accepted_files, reconcile
from tessera.session import compiled_in_parts, materialize, run_once, side_by_side
from tessera.sinks.export import write_reports
from tessera.sinks.layers import LayeredStore, dynamic_overwrite, exists
from tessera.sources.feed import only_feed_files, split_feed_lines

# Error codes of a run that found no feed file to load, and of a table that could not be written.
NO_FILES_ERROR = "3.2"
WRITE_ERROR = "1.0"


@dataclass
class Step:
    """One table written to one layer. A failed one has an error and the files whose rows it should have written."""

    table: str
    layer: str
    error: str | None = None
    files: set[str] = field(default_factory=set)


@dataclass
class StageResult:
    """Rows written per table, layer ('staging' or 'target') and file, how many rows each file brought to target tables, and each step."""

    counts: DataFrame
    decoded: Decoded
    store: LayeredStore
    promoted: dict[str, int]
    steps: list[Step]

    @property
    def pending(self) -> set[str]:
        """Files with rows that some table lacks because writing it failed."""
        return set().union(*(s.files for s in self.steps))

    def staged(self, name: str) -> DataFrame:
        """The staged table, or its rows decoded anew if staging it failed."""
        failed = any(s.table == name and s.layer == au.STAGING and s.error for s in self.steps)
        return self.decoded.table(name) if failed else self.store.staged(name)


def checkpointed(decoded: Decoded) -> Decoded:
    """Write the records with their context once to the shared checkpoint folder.

    Every table of the run and the file summary, which is stored too, then read this columnar copy
    instead of repeating the context pass, and a lost executor costs a re-read, not a recompute.
    """
    context = decoded.context
    context.records = materialize(context.records, "records")
    files = context.records.groupBy("source_file").agg(
        F.any_value("fecha_carga").alias("transfer_date"), F.any_value("accepted").alias("accepted")
    )
    context.files = materialize(files, "files")
    decoded.records = context.accepted_records()
    return decoded


def stage_and_promote(
    spark: SparkSession,
    landing: DataFrame,
    root: str,
    fecha_proceso: _dt.datetime,
    scope: DataFrame | None = None,
    decoded: Decoded | None = None,
    store: LayeredStore | None = None,
    isolate: bool = False,
) -> StageResult:
    """Decode accepted files, overwrite staging, then promote each table to target.

    ``scope`` lists the files whose target rows this run replaces (by default
    the accepted files of ``landing``). A table is promoted only after its
    staging write succeeded; incident rows without worker, employer or type
    stay in staging. One counting job over all staged tables tells which files
    of the scope have nothing to promote to a table, so only those partitions
    are touched beyond the dynamic overwrite.

    A step that fails ends the run, unless ``isolate`` is set: then the other
    tables go on and the result names the failed steps and the files concerned.
    """
    store = store or LayeredStore(spark, root)
    decoded = decoded or checkpointed(prepare(landing, fecha_proceso))
    accepted = decoded.context.files.filter("accepted").select("source_file")
    scope = accepted if scope is None else scope
    keep = {"worker_incident": au.promotable_condition()}
    in_scope = {r["source_file"] for r in scope.select("source_file").distinct().collect()}
    with run_once(spark), compiled_in_parts(spark):
        steps = run_steps(spark, TABLE_NAMES, au.STAGING, lambda name: store.stage(name, decoded.table(name)), isolate)
    for step in steps:
        if step.error:
            step.files = _files_of(decoded, step.table, in_scope)
    staged = [s.table for s in steps if not s.error]
    promotable = staged_counts(store, keep, staged)
    loaded: dict[str, set[str]] = {name: set() for name in staged}
    for r in promotable:
        if r["promoted"] > 0:
            loaded[r["table_name"]].add(r["source_file"])
    with dynamic_overwrite(spark), run_once(spark):
        promotions = run_steps(
            spark, staged, au.TARGET, lambda name: store.promote(name, sorted(in_scope - loaded[name]), keep.get(name)), isolate
        )
    for step in promotions:
        if step.error:
            step.files = loaded[step.table]
    written = {s.table for s in promotions if not s.error}
    promoted: Counter = Counter()
    for r in promotable:
        if r["table_name"] in written:
            promoted[r["source_file"]] += r["promoted"]
    return StageResult(layer_file_counts(spark, store, staged), decoded, store, promoted, steps + promotions)


def run_steps(spark: SparkSession, tables: list[str], layer: str, write: Callable[[str], object], isolate: bool) -> list[Step]:
    """Write the tables side by side. With ``isolate``, a failure is noted in its step and the other tables go on."""

    def step(table: str) -> Step:
        try:
            write(table)
        except (PySparkException, Py4JError) as error:
            if not isolate:
                raise
            return Step(table, layer, str(error).splitlines()[0])
        return Step(table, layer)

    return side_by_side(spark, step, tables)


def _files_of(decoded: Decoded, name: str, in_scope: set[str]) -> set[str]:
    """The files with rows for a table; all of the run if the table can't even be decoded."""
    try:
        return {r["source_file"] for r in decoded.table(name).select("source_file").distinct().collect()}
    except (PySparkException, Py4JError):
        return in_scope


def staged_counts(store: LayeredStore, keep: dict, tables: list[str]) -> list:
    """Rows per staged table and file, and how many of them may be promoted, in one job.

    The result has one row per table and file of the run, so it is small.
    """
    if not tables:
        return []
    parts = []
    for name in tables:
        ok = keep.get(name, F.lit(True))
        parts.append(
            store.staged(name)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("staged"), F.count(F.when(ok, 1)).alias("promoted"))
            .select(F.lit(name).alias("table_name"), "source_file", "staged", "promoted")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.collect()


def layer_file_counts(spark: SparkSession, store: LayeredStore, staged: list[str] = TABLE_NAMES) -> DataFrame:
    """Rows per table, layer and file now held in target and, for the ``staged`` tables, in staging."""
    parts = []
    for name in TABLE_NAMES:
        if name in staged:
            counted = store.staged(name).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_written"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit("staging").alias("layer"), "source_file", "rows_written"))
        target = store.target_counts(name).withColumnRenamed("rows", "rows_written")
        parts.append(target.select(F.lit(name).alias("table_name"), F.lit("target").alias("layer"), "source_file", "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def _table_or(spark: SparkSession, path: str, initial: DataFrame) -> DataFrame:
    """The table at ``path``, created from ``initial`` the first time."""
    if not exists(spark, path):
        initial.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def step_outcomes(result: StageResult) -> DataFrame:
    """One row per step tried: the rows its table now holds in that layer, its error and how many files it left pending."""
    spark = result.store.spark
    layer = F.when(F.col("layer") == "staging", au.STAGING).otherwise(au.TARGET).alias("des_capa")
    held = result.counts.groupBy("table_name", layer).agg(F.sum("rows_written").alias("_rows"))
    steps = spark.createDataFrame(
        [(s.table, s.layer, WRITE_ERROR if s.error else None, s.error, len(s.files)) for s in result.steps],
        "table_name string, des_capa string, error_code string, detail string, pending_files bigint",
    )
    rows = F.when(F.col("error_code").isNull(), F.coalesce("_rows", F.lit(0))).otherwise(0).cast("bigint")
    return steps.join(held, ["table_name", "des_capa"], "left").withColumn("num_registros", rows).drop("_rows")


def audit_steps(spark: SparkSession, result: StageResult, catalog: DataFrame, root: str, run: au.RunInfo) -> DataFrame:
    """Append one audit row per step of a load, failed ones with their error, and return the steps' outcomes."""
    outcomes = materialize(step_outcomes(result), "step-outcomes")
    errors = outcomes.select("table_name", "des_capa", "error_code", "detail")
    counts = outcomes.select("table_name", "des_capa", "num_registros")
    append_audit(spark, f"{root}/step_audit_log", au.step_audit_rows(counts, catalog, run, errors))
    return outcomes


def load_unlogged(
    spark: SparkSession,
    landing: DataFrame,
    error_catalog: DataFrame,
    root: str,
    fecha_proceso: _dt.datetime,
    run_kind: str = "D",
    store: LayeredStore | None = None,
) -> DataFrame:
    """Load the accepted files that the load log under ``root`` doesn't name, table by table; one row per step tried.

    A table that can't be written gets an audit row with its error and the others go on. Only files whose rows all
    reached their tables are logged, so the next call loads the rest again.
    """
    root = root.rstrip("/")
    log = f"{root}/load_log"
    if exists(spark, log):
        done = spark.read.parquet(log).select("nom_archivo").distinct()
        landing = landing.join(done, file_stem(F.col("source_file")) == F.col("nom_archivo"), "left_anti")
    decoded = checkpointed(prepare(landing, fecha_proceso))
    result = stage_and_promote(spark, landing, root, fecha_proceso, decoded=decoded, store=store, isolate=True)
    outcomes = audit_steps(spark, result, error_catalog, root, au.RunInfo.default(fecha_proceso))
    files = accepted_files(decoded)
    loaded = rc.loaded_total(rc.record_counts(rc.type_totals({n: result.staged(n) for n in TABLE_NAMES})), files)
    _append(au.load_log_rows(complete_files(files, result), loaded, fecha_proceso, run_kind), log)
    return outcomes


def complete_files(files: DataFrame, result: StageResult) -> DataFrame:
    """Those of ``files`` that no failed step left pending."""
    return files.filter(~F.col("source_file").isin(sorted(result.pending))) if result.pending else files


def append_audit(spark: SparkSession, audit_path: str, rows: DataFrame) -> DataFrame:
    """Append audit rows with ids above the current maximum, increasing with ``fec_proceso_fin``."""
    if not exists(spark, audit_path):
        rows.withColumn("id", F.lit(0).cast("bigint")).limit(0).write.parquet(audit_path)
    current = spark.read.parquet(audit_path)
    top = current.agg(F.max("id")).first()[0] or 0
    # A run appends a few rows per table, so numbering them in one window is cheap.
    order = F.row_number().over(Window.orderBy("fec_proceso_fin", "nom_tabla"))
    fields = {f.name: f.dataType for f in current.schema.fields}
    new = rows.withColumn("id", (F.lit(top) + order).cast("bigint"))
    new = new.select(*[F.col(c).cast(fields[c]).alias(c) for c in current.columns])
    _append(new, audit_path)
    return spark.read.parquet(audit_path)


def run_daily_load(
    spark: SparkSession,
    landing: DataFrame,
    control_lines: DataFrame,
    landing_files: DataFrame,
    load_log: DataFrame,
    step_audit_log: DataFrame,
    error_catalog: DataFrame,
    root: str,
    fecha_proceso: _dt.datetime,
    run_kind: str = "D",
) -> DataFrame:
    """Load every pending feed file under ``root`` and return one outcome row per source file.

    Writes, under ``root``: ``quarantine``, ``staging/*``, ``target/*``,
    ``reports/<file>``, ``control``, and the run's ``load_log`` and
    ``step_audit_log`` (created from the given tables on first use, then
    appended). Outcome is SKIPPED (already loaded), REJECTED (structure broken),
    PENDING (some table could not be written, so the next run loads the file again)
    or the file's verdict: OK, MISMATCH or NO_CONTROL. A run without a file to load leaves every table as it was.
    """
    root = root.rstrip("/")
    log = _table_or(spark, f"{root}/load_log", load_log)
    audit_path = f"{root}/step_audit_log"
    _table_or(spark, audit_path, step_audit_log)
    parsed = split_feed_lines(only_feed_files(landing))
    quarantine(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")

    files = parsed.select("source_file").distinct()
    skipped_by_registry = landing_files.filter(F.col("status") == 1).select(F.col("file_name").alias("source_file"))
    skipped_by_log = files.join(
        log.select(F.col("nom_archivo").alias("_stem")).distinct(), file_stem(F.col("source_file")) == F.col("_stem")
    ).select("source_file")
    skipped = skipped_by_registry.unionByName(skipped_by_log).distinct()
    todo = only_feed_files(landing).join(skipped, "source_file", "left_anti")

    decoded = checkpointed(prepare(todo, fecha_proceso))
    ctx_files = decoded.context.files
    run = au.RunInfo.default(fecha_proceso)
    catalog = error_catalog

    if files.limit(1).count() == 0:
        failure = spark.createDataFrame(
            [("feed_files", "lt", NO_FILES_ERROR, "no feed file in the landing area")],
            "table_name string, des_capa string, error_code string, detail string",
        )
        rows = au.step_audit_rows(
            failure.select("table_name", "des_capa", F.lit(0).cast("bigint").alias("num_registros")),
            catalog, run, failure,
        )
        append_audit(spark, audit_path, rows)
        return spark.createDataFrame([], "source_file string, transfer_date date, outcome string, loaded_records bigint")

    accepted = ctx_files.filter("accepted").select("source_file")
    verdicts = spark.createDataFrame([], "source_file string, _status string")
    loaded_rows = spark.createDataFrame([], "source_file string, loaded_records bigint")
    if not accepted.isEmpty():
        staged = stage_and_promote(spark, todo, root, fecha_proceso, accepted, decoded, isolate=True)
        tables = {n: staged.staged(n) for n in TABLE_NAMES}
        rec = reconcile(decoded, control_lines, tables)
        write_reports(rec.report, f"{root}/reports", header=True)
        au.control_normalise(control_lines, fecha_proceso.date()).write.mode("overwrite").parquet(f"{root}/control")
        audit_steps(spark, staged, catalog, root, run)
        complete = complete_files(rec.files, staged)
        _append(au.load_log_rows(complete, rec.loaded, fecha_proceso, run_kind), f"{root}/load_log")
        verdicts = complete_files(rec.verdict, staged).select("source_file", F.col("status").alias("_status"))
        loaded_rows = complete_files(rec.loaded, staged)

    headers = ctx_files.select("source_file", "transfer_date", "accepted")
    out = (
        files.join(headers, "source_file", "left")
        .join(skipped.withColumn("_skipped", F.lit(True)), "source_file", "left")
        .join(verdicts, "source_file", "left")
        .join(loaded_rows, "source_file", "left")
    )
    skipped_flag = F.coalesce(F.col("_skipped"), F.lit(False))
    outcome = (
        F.when(skipped_flag, "SKIPPED")
        .when(~F.coalesce(F.col("accepted"), F.lit(False)), "REJECTED")
        .otherwise(F.coalesce("_status", F.lit("PENDING")))
    )
    loaded = F.when(~skipped_flag & F.coalesce(F.col("accepted"), F.lit(False)), F.col("loaded_records"))
    header_date = _header_dates(parsed)
    return out.drop("transfer_date").join(header_date, "source_file", "left").select(
        "source_file", "transfer_date", outcome.alias("outcome"), loaded.cast("bigint").alias("loaded_records")
    )


def _header_dates(parsed: DataFrame) -> DataFrame:
    from tessera.operators.context import header_attributes

    return header_attributes(parsed).select("source_file", "transfer_date")
