"""Load registry, load log and step audit: the bookkeeping around a feed load."""

from __future__ import annotations

import datetime as _dt
import getpass
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.codes import control_file_stem, control_stem, file_stem
from tessera.functions.dates import strict_date
from tessera.sources.feed import CONTROL_FIELDS, split_control_lines

# Process number of the feed load in the load log.
LOAD_LOG_PROCESS = 20
# Layers of a load: staging tables are rebuilt each run, target tables accumulate.
STAGING, TARGET = "lt", "te"
LAYERS = [STAGING, TARGET]
# Longest error text kept in an audit row.
MAX_ERROR_TEXT = 149


def _null_text() -> Column:
    return F.lit(None).cast(StringType())


def already_loaded_guard(parsed: DataFrame, load_log: DataFrame) -> DataFrame:
    """Files whose header transfer date already has a successful load in the load log."""
    headers = (
        parsed.filter(F.col("id").isNotNull() & (F.col("record_type") == "00"))
        .groupBy("source_file")
        .agg(F.min(F.struct("id", "payload")).alias("_h"))
        .select("source_file", strict_date(F.substring(F.col("_h.payload"), 15, 8)).alias("transfer_date"))
    )
    loads = (
        load_log.filter(F.col("cve_estatuscarga") == 1)
        .groupBy(F.col("fec_archivo").alias("transfer_date"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    prior = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return headers.join(loads, "transfer_date", "left").select(
        "source_file", "transfer_date", prior.alias("prior_loads"), (prior > 0).alias("guarded")
    )


def _is_feed(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def feed_deliveries(landing_files: DataFrame) -> DataFrame:
    """Registry rows of feed files ('.csv' in any case)."""
    return landing_files.filter(_is_feed(F.col("file_name")))


def pending_files(landing_files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Feed deliveries not yet loaded, one row per name, with their control file.

    A feed is pending when none of its deliveries has status 1 and its stem is
    not in the load log. The control file is the delivery named 'FECH' + stem +
    '.txt', extension in any case.
    """
    feeds = feed_deliveries(landing_files).groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.max(F.when(F.col("status") == 1, 1).otherwise(0)).alias("_loaded"),
    )
    feeds = feeds.filter(F.col("_loaded") == 0).withColumn("_stem", file_stem(F.col("file_name")))
    logged = load_log.select(F.col("nom_archivo").alias("_stem")).distinct()
    feeds = feeds.join(logged, "_stem", "left_anti")
    controls = landing_files.select(F.col("file_name").alias("control_file")).distinct()
    controls = controls.withColumn("_cstem", control_file_stem(F.col("control_file")))
    feeds = feeds.withColumn("_cstem", control_stem(F.col("file_name")))
    return feeds.join(controls, "_cstem", "left").groupBy("file_name", "received_at").agg(
        F.min("control_file").alias("control_file")
    )


def record_selection(pending: DataFrame, path: str, selected_at: _dt.datetime) -> None:
    """Append the files picked for a run to the selection registry at ``path``."""
    pending.withColumn("selected_at", F.lit(selected_at).cast("timestamp")).write.mode("append").parquet(path)


def latest_rows(audit: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` newest audit rows by id (a distributed top-k), or all rows when ``n`` is None."""
    ordered = audit.orderBy(F.desc("id"))
    return ordered if n is None else ordered.limit(n)


def audit_error_summary(audit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Audited steps per day, layer and error class, with the class's catalogue text."""
    per = audit.groupBy(
        F.to_date("fec_proceso_inicio").alias("run_date"), "des_capa", "num_error"
    ).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(F.col("des_estatus") == "ERROR", 1)).alias("failed"),
        F.sum(F.when(F.col("num_registros") >= 0, F.col("num_registros"))).cast("bigint").alias("records"),
    )
    texts = catalog.select(F.col("error_code").alias("_code"), F.col("description").alias("class_text"))
    code = F.concat(F.col("num_error").cast("string"), F.lit(".0"))
    return per.join(F.broadcast(texts), code == F.col("_code"), "left").select(
        "run_date", "des_capa", "num_error", "steps", "failed", "records", "class_text"
    )


def _seconds(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / 1_000_000


def step_duration_summary(audit: DataFrame) -> DataFrame:
    """Step counts, failures and run seconds per audited table (case-insensitive) and layer."""
    secs = _seconds("fec_proceso_inicio", "fec_proceso_fin")
    return audit.groupBy(F.lower(F.trim(F.col("nom_tabla"))).alias("table_name"), "des_capa").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(F.col("des_estatus") == "ERROR", 1)).alias("failures"),
        F.sum(secs).alias("total_seconds"),
        F.max(secs).alias("max_seconds"),
    )


def control_normalise(control_lines: DataFrame, run_date: _dt.date) -> DataFrame:
    """The stored control table: raw concatenation, trimmed key, numbers without commas, repeats removed."""
    f = split_control_lines(control_lines)

    def nocomma(c: str) -> Column:
        return F.replace(F.col(c), F.lit(","), F.lit(""))

    return f.select(
        file_stem(F.col("source_file")).alias("nom_archivo"),
        F.lit(run_date).cast("date").alias("fec_proceso"),
        F.concat_ws("", *[F.col(c) for c in CONTROL_FIELDS]).alias("cifras"),
        F.col("status").alias("estatus"),
        F.trim(F.col("tipo_registro")).alias("tipo_registro"),
        nocomma("casos").alias("casos"),
        nocomma("cuatro_ramos").alias("cuatro_ramos"),
        nocomma("act_recargos").alias("act_recargos"),
        nocomma("rcv").alias("rcv"),
        nocomma("act_recargos_rcv").alias("act_recargos_rcv"),
    ).distinct()


# Incident columns that must be present for a row to reach the target layer.
REQUIRED_INCIDENT_COLUMNS = ["cve_nss", "cve_reg_patronal", "cve_tipo_movimiento_incidencia"]


def promotable_condition() -> Column:
    """True for incident rows whose worker, employer key and incident type are present (not blank)."""
    cond = F.lit(True)
    for c in REQUIRED_INCIDENT_COLUMNS:
        cond = cond & F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    return cond


def promotable_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows that may be promoted to the target layer."""
    return incidents.filter(promotable_condition())


def load_log_rows(files: DataFrame, loaded: DataFrame, load_time: _dt.datetime, run_kind: str) -> DataFrame:
    """One load-log row per loaded file: its date, stem and loaded-record total."""
    j = files.join(loaded, "source_file")
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.col("fecha_carga").alias("fec_archivo"),
        F.lit(load_time).cast("timestamp").alias("fec_carga_dm"),
        F.lit(LOAD_LOG_PROCESS).cast("int").alias("cve_tabladm"),
        F.lit(run_kind).alias("cve_carga"),
        file_stem(F.col("source_file")).alias("nom_archivo"),
        F.col("loaded_records").alias("reg_totales"),
        F.col("loaded_records").alias("reg_insertados"),
        zero.alias("reg_actualizados"),
        zero.alias("reg_borrados"),
        zero.alias("reg_descartados"),
        F.lit(1).cast("int").alias("cve_estatuscarga"),
        F.lit(1).cast("int").alias("cve_origen"),
        F.lit(run_kind).alias("tipo_carga"),
        F.lit(None).cast("bigint").alias("reg_ignorados"),
        *[_null_text().alias(f"futuro{i}") for i in range(1, 8)],
    )


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows each table holds in staging and target after a load into empty layers, in one job.

    Incident rows without worker, employer or type stay in staging only.
    """
    parts = []
    for name, df in tables.items():
        target_ok = promotable_condition() if name == "worker_incident" else F.lit(True)
        parts.append(df.select(F.lit(name).alias("table_name"), F.coalesce(target_ok, F.lit(False)).alias("_te")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias(STAGING), F.count(F.when(F.col("_te"), 1)).alias(TARGET)
    )
    names = [F.lit(n) for n in tables]
    every = agg.sparkSession.range(1).select(F.explode(F.array(*names)).alias("table_name"))
    full = every.join(agg, "table_name", "left")
    return full.select(
        "table_name",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(layer).alias("des_capa"), F.coalesce(F.col(layer), F.lit(0)).cast("bigint").alias("num_registros"))
                    for layer in LAYERS
                ]
            )
        ).alias("_l"),
    ).select("table_name", "_l.des_capa", "_l.num_registros")


@dataclass
class RunInfo:
    """Who ran a load step and when; these are parameters of the run, not data."""

    source: str
    process: str
    user: str
    started: _dt.datetime
    step_started: _dt.datetime
    step_finished: _dt.datetime

    @staticmethod
    def default(at: _dt.datetime, source: str = "contrib") -> "RunInfo":
        try:
            user = getpass.getuser()
        except (KeyError, OSError):
            user = "unknown"
        return RunInfo(source, "load-feed", user, at, at, at)


def step_audit_rows(
    counts: DataFrame,
    catalog: DataFrame,
    run: RunInfo,
    errors: DataFrame | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Audit rows, one per table and layer, with the row count after the step.

    ``counts``: ``table_name, des_capa, num_registros``. ``errors`` (optional):
    ``table_name, des_capa, error_code, detail`` of failed steps; a failed row
    gets the code's first digit as error class and the catalogue text plus the
    detail, cut to 149 characters. ``group_id`` is the run's 32-hex id; a random
    one is drawn when not given.
    """
    rows = counts
    if errors is not None:
        rows = rows.join(errors, ["table_name", "des_capa"], "left")
    else:
        rows = rows.withColumn("error_code", _null_text()).withColumn("detail", _null_text())
    texts = catalog.select(F.col("error_code"), F.col("description").alias("_text"))
    rows = rows.join(F.broadcast(texts), "error_code", "left")
    failed = F.col("error_code").isNotNull() & (F.substring(F.col("error_code"), 1, 1) != "0")
    message = F.substring(F.concat_ws(" ", F.col("_text"), F.col("detail")), 1, MAX_ERROR_TEXT)
    group = F.lit(group_id) if group_id else F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))
    table = F.concat(F.col("des_capa"), F.lit("_"), F.col("table_name"))
    return rows.select(
        table.alias("nom_tabla"),
        "des_capa",
        F.lit(1).cast("int").alias("id_proceso"),
        group.alias("nom_grupo"),
        F.col("num_registros").cast("bigint").alias("num_registros"),
        F.when(failed, F.substring(F.col("error_code"), 1, 1).cast("int")).otherwise(0).alias("num_error"),
        F.when(failed, message).otherwise("").alias("des_error"),
        F.lit(0).cast("int").alias("num_advertencia"),
        F.lit("").alias("des_advertencia"),
        F.when(failed, "ERROR").otherwise("OK").alias("des_estatus"),
        F.lit(run.source).alias("nom_fuente"),
        F.concat(F.lit(run.process + "-"), table).alias("nom_proceso"),
        F.concat(F.lit(run.process + "-"), table).alias("des_proceso"),
        F.lit(run.user).alias("nom_usuario"),
        F.lit(run.started).cast("timestamp").alias("fec_inicio"),
        F.lit(run.step_finished).cast("timestamp").alias("fec_fin"),
        F.lit(run.step_started).cast("timestamp").alias("fec_proceso_inicio"),
        F.lit(run.step_finished).cast("timestamp").alias("fec_proceso_fin"),
    )


AUDIT_COLUMNS = [
    "nom_tabla",
    "des_capa",
    "id_proceso",
    "nom_grupo",
    "num_registros",
    "num_error",
    "des_error",
    "num_advertencia",
    "des_advertencia",
    "des_estatus",
]
