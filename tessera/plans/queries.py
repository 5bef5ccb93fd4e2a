"""Ready-to-run jobs over a folder of landing tables.

Each function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
landing tables as Parquet (``feed_lines``, ``control_lines``, ``landing_files``,
``load_log``, ``step_audit_log``, ``error_catalog``) and returns a lazy
DataFrame. Parameters that a scheduler would pass (processing time, run kind,
row cap) have defaults here so that every job is reproducible.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions import (
    FIFTEEN_NINES,
    base62_amount,
    clean_text,
    control_key_type,
    control_stem,
    date_or_default,
    default_certificate,
    default_worker,
    digits_or_zero,
    employer_key_parts,
    file_stem,
    implied_decimal,
    masked_credit,
    office_code,
    open_ended_date,
    strip_thousands_decimal,
    strip_thousands_long,
)
from tessera.functions.text import text_field
from tessera.operators.context import (
    DEFAULT_CHUNK,
    LINE_ORDER,
    build_context,
    distinct_lines,
    header_attributes as _header_attributes,
    number_in_file,
)
from tessera.operators.enrich import GROUP_KEYS, folio_number, group_key
from tessera.operators.layout import Field, raw_slices, sl
from tessera.operators.quality import quarantine
from tessera.operators.quality import quarantine_summary as summarise_quarantine
from tessera.operators.reconcile import MONEY, WORKER_CORE, WORKER_RETIREMENT, SUMMARY_CORE
from tessera.operators.repeating import FIRST_SLOT, SLOT_COUNT, SLOT_WIDTH, unpivot_slots, slot_fields
from tessera.operators import analytics as an
from tessera.operators import audit as au
from tessera.operators import consistency as co
from tessera.operators import employers as em
from tessera.plans.daily_load import checkpointed
from tessera.plans.decode import Decoded, decode_without_payment, prepare
from tessera.plans.feed_layout import PAYMENT_JOIN
from tessera.plans.reconciliation import Reconciliation, reconcile
from tessera.session import materialize, work_dir
from tessera.sinks.kept import update_table
from tessera.sources.feed import (
    lines_of_files,
    only_control_files,
    only_feed_files,
    split_control_lines,
    split_feed_lines,
    with_text,
)

# Processing time stamped on decoded rows when the caller gives none.
DEFAULT_RUN_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_feed_lines(landing(spark, tables_dir))


def decoded(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK) -> Decoded:
    return prepare(landing(spark, tables_dir), DEFAULT_RUN_TIME, chunk_size)


def materialized(spark: SparkSession, tables_dir: str) -> Decoded:
    """Decoded feed whose accepted records are written once and read back, for jobs that read them many times."""
    return checkpointed(decoded(spark, tables_dir))


def reconciliation(spark: SparkSession, tables_dir: str) -> Reconciliation:
    return reconcile(materialized(spark, tables_dir), read_table(spark, tables_dir, "control_lines"))


def _distinct_of_type(spark: SparkSession, tables_dir: str, types: list[str]) -> DataFrame:
    """Distinct lines of the given record types: ``source_file, id, record_type, payload``."""
    return (
        parsed(spark, tables_dir)
        .filter(F.col("record_type").isin(types))
        .select("source_file", "id", "record_type", "payload")
        .distinct()
    )


# ---------------------------------------------------------------- scans


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines cut into id, record type and payload; repeats kept."""
    return parsed(spark, tables_dir).select("source_file", "line_no", "id", "record_type", "payload")


def multi_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file ('.csv' in any case): distinct line numbers, typed lines and the largest id."""
    p = split_feed_lines(only_feed_files(landing(spark, tables_dir)))
    return p.groupBy("source_file").agg(
        F.count_distinct("line_no").alias("line_count"),
        F.count_distinct(F.when(F.col("parts") == 3, F.col("line_no"))).alias("lines_with_type"),
        F.max("id").alias("max_id"),
    )


def control_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control lines of '.txt'/'.TXT' files split into their seven raw fields; repeats kept."""
    lines = only_control_files(read_table(spark, tables_dir, "control_lines"))
    return split_control_lines(lines).drop("line")


# ---------------------------------------------------------------- routing and slicing


def route_records(spark: SparkSession, tables_dir: str, types: tuple[str, ...] = ("07", "08")) -> DataFrame:
    """Distinct lines of the given record types; codes compare exactly."""
    return _distinct_of_type(spark, tables_dir, list(types))


# Payment fields sliced as raw text by the layout-driven projection.
PAYMENT_RAW_FIELDS = [
    sl("reg_patron", 11, 11),
    sl("fol_sua", 23, 6),
    sl("per_pago", 29, 6),
    sl("fec_pago", 35, 8),
    sl("imp_imss", 59, 12),
    sl("imp_rcv", 71, 12),
    sl("imp_apo_pat", 83, 12),
    sl("imp_amor_info", 95, 12),
]


def fixed_width_project(
    spark: SparkSession, tables_dir: str, layout: list[Field] | None = None
) -> DataFrame:
    """Slice the fields of ``layout`` out of each distinct 07/08 payload, untrimmed."""
    lines = _distinct_of_type(spark, tables_dir, ["07", "08"])
    return raw_slices(lines, layout or PAYMENT_RAW_FIELDS, keep=["source_file", "id"])


# ---------------------------------------------------------------- context


def header_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _header_attributes(parsed(spark, tables_dir))


def carry_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank, folio, group number, transfer date and batch number of every distinct line."""
    ctx = build_context(parsed(spark, tables_dir))
    return ctx.records.select(
        "source_file", "id", "record_type", "bank", "folio", "group_no", "transfer_date", "batch_seq"
    )


def group_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_context(parsed(spark, tables_dir)).records.select("source_file", "id", "group_no")


def _ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_in_file(distinct_lines(parsed(spark, tables_dir)), LINE_ORDER)


def record_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1..n per file by ascending id, ties by payload; gaps in ids leave none in ordinals."""
    return _ordinals(spark, tables_dir).select("source_file", "id", "ordinal")


def row_cap(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` distinct lines of each file by ordinal, for trial runs."""
    return _ordinals(spark, tables_dir).filter(F.col("ordinal") <= n).select(
        "source_file", "id", "record_type", "payload"
    )


def first_record(spark: SparkSession, tables_dir: str, record_type: str = "01") -> DataFrame:
    """The lowest-id line of a record type in each file; ties by smaller payload."""
    lines = _distinct_of_type(spark, tables_dir, [record_type]).filter(F.col("id").isNotNull())
    return lines.groupBy("source_file").agg(F.min(F.struct("id", "payload")).alias("_f")).select(
        "source_file", F.col("_f.id").alias("id"), F.col("_f.payload").alias("payload")
    )


# ---------------------------------------------------------------- field conversions


def split_employer_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    key = F.substring(F.col("payload"), 1, 11)
    keys = _distinct_of_type(spark, tables_dir, ["02"]).select(key.alias("employer_key")).distinct()
    no, mod, chk = employer_key_parts(F.col("employer_key"))
    return keys.select("employer_key", no.alias("employer_no"), mod.alias("modality"), chk.alias("check_digit"))


def _field_job(spark, tables_dir, rtype, pos, length, value) -> DataFrame:
    raw = F.substring(F.col("payload"), pos, length)
    return _distinct_of_type(spark, tables_dir, [rtype]).select(
        "source_file", "id", raw.alias("raw"), value(raw).alias("value" if value is not clean_text else "cleaned")
    )


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker names (93,50) of 03 lines before and after cleaning."""
    return _field_job(spark, tables_dir, "03", 93, 50, clean_text)


def digits_or_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily salary digits (143,7) of 03 lines read strictly."""
    return _field_job(spark, tables_dir, "03", 143, 7, digits_or_zero)


def valid_date_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit start date (83,8) of 03 lines, 1900-01-01 when invalid."""
    return _field_job(spark, tables_dir, "03", 83, 8, date_or_default)


def masked_credit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Housing-credit number (73,10) of 03 lines with the full mask replaced by zeros."""
    return _field_job(spark, tables_dir, "03", 73, 10, masked_credit)


def implied_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate (37,10) at six decimals and subtotal (120,11) at two, from 05 lines."""
    p = F.col("payload")
    return _distinct_of_type(spark, tables_dir, ["05"]).select(
        "source_file",
        "id",
        implied_decimal(F.substring(p, 37, 10), 10, 6).alias("rate"),
        implied_decimal(F.substring(p, 120, 11), 11, 2).alias("subtotal"),
    )


# Start positions of the five base-62 packed amounts of a worker line.
BASE62_POSITIONS = [276, 279, 282, 285, 288]


def base62_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = F.col("payload")
    fields = F.array(
        *[F.struct(F.lit(pos).alias("field_pos"), F.substring(p, pos, 3).alias("raw")) for pos in BASE62_POSITIONS]
    )
    out = _distinct_of_type(spark, tables_dir, ["03"]).select("source_file", "id", F.inline(fields))
    return out.select("source_file", "id", "field_pos", "raw", base62_amount(F.col("raw")).alias("value"))


def _filled_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank incident slots of distinct 04 lines, with ``slot`` and ``start`` (12 + 38k)."""
    slots = unpivot_slots(_distinct_of_type(spark, tables_dir, ["04"]))
    return slots.withColumn("start", F.col("slot") * SLOT_WIDTH + FIRST_SLOT)


def open_ended_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = F.substring(F.col("payload"), F.col("start") + 13, F.lit(8))
    return _filled_slots(spark, tables_dir).select(
        "source_file", "id", "slot", raw.alias("raw"), open_ended_date(raw).alias("value")
    )


def sentinel_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    cert = F.substring(F.col("payload"), F.col("start") + 21, F.lit(8))
    nss = F.substring(F.col("payload"), F.col("start"), F.lit(11))
    return _filled_slots(spark, tables_dir).select(
        "source_file",
        "id",
        "slot",
        cert.alias("cert_raw"),
        default_certificate(cert).alias("cert"),
        nss.alias("nss_raw"),
        default_worker(nss).alias("nss"),
    )


def office_code_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = F.col("payload")
    d, s = F.substring(p, 242, 2), F.substring(p, 244, 2)
    return _distinct_of_type(spark, tables_dir, ["02"]).select(
        "source_file",
        "id",
        d.alias("delegation_raw"),
        office_code(d).alias("delegation"),
        s.alias("subdelegation_raw"),
        office_code(s).alias("subdelegation"),
    )


def strip_thousands(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = split_control_lines(read_table(spark, tables_dir, "control_lines"))
    return f.select(
        "source_file",
        "line_no",
        strip_thousands_long(F.col("casos")).alias("casos"),
        strip_thousands_decimal(F.col("cuatro_ramos")).alias("cuatro_ramos"),
    )


def control_key_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = split_control_lines(read_table(spark, tables_dir, "control_lines"))
    return f.select("source_file", "line_no", control_key_type(F.col("tipo_registro")).alias("record_type"))


def source_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = landing(spark, tables_dir).select("source_file").distinct()
    return files.select(
        "source_file", file_stem(F.col("source_file")).alias("stem"), control_stem(F.col("source_file")).alias("control_stem")
    )


# ---------------------------------------------------------------- record tables


def _table_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return decoded(spark, tables_dir).table(name)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} table of every accepted feed file."
    return job


batch_header = _table_job("batch_header")
bank_header = _table_job("bank_header")
employer_header = _table_job("employer_header")
worker_detail = _table_job("worker_detail")
worker_incident = _table_job("worker_incident")
employer_summary = _table_job("employer_summary")
payment_validation = _table_job("payment_validation")
payment = _table_job("payment")
date_trailer = _table_job("date_trailer")
bank_trailer = _table_job("bank_trailer")
batch_trailer = _table_job("batch_trailer")


def payment_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment side of the group join, one row per payment line of accepted files."""
    pay = decoded(spark, tables_dir).payments
    return pay.select(
        "source_file",
        "employer_key",
        "folio_no",
        "fec_pago",
        "transfer_date",
        text_field(F.col("bank")).alias("bank"),
        text_field(F.col("batch_seq")).alias("batch_seq"),
        "group_no",
    )


def _group_matches(d: Decoded) -> DataFrame:
    headers = group_key(d.records.filter(F.col("record_type") == "02"), "clean", "own")
    pay = d.payments.withColumn("_matched", F.lit(1))
    joined = headers.join(pay, GROUP_KEYS, "left")
    return joined.groupBy("source_file", "id", "group_no", "employer_key", "folio_no").agg(
        F.count("_matched").alias("payments"), F.min("fec_pago").alias("fec_pago")
    )


def group_payment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer header with the number of payment lines of its group and the least payment date."""
    return _group_matches(decoded(spark, tables_dir)).select(
        "source_file", "group_no", "employer_key", "folio_no", F.col("payments").cast("bigint"), "fec_pago"
    )


def unpivot_slots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = slot_fields(unpivot_slots(_distinct_of_type(spark, tables_dir, ["04"])))
    return slots.select("source_file", "id", "slot", "worker", "incident_type", "incident_date", "certificate", "days", "salary")


# ---------------------------------------------------------------- reconciliation


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).counts


def loaded_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).loaded


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).control_totals


def trailer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).trailers


def control_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tessera.operators.reconcile import control_join as _cj

    r = reconciliation(spark, tables_dir)
    return _cj(r.control_totals, r.declared)


def count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).count_mismatches


def amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).amount_mismatches


def reconciliation_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's differences from its control file, split into unpaid groups, repeated payments and the rest."""
    from tessera.plans.reconciliation import reconciliation_breakdown as breakdown

    return breakdown(materialized(spark, tables_dir), read_table(spark, tables_dir, "control_lines"))


def verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation(spark, tables_dir).verdict.drop("control_file")


def _stored_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(quarantine(parsed(spark, tables_dir)), "quarantine")


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines with their reason, as stored with their text."""
    return _stored_quarantine(spark, tables_dir).select("source_file", "line_no", "reason")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per file and reason, with an example, to triage rejected deliveries."""
    return summarise_quarantine(_stored_quarantine(spark, tables_dir))


def encoded_feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines of whole files in different text encodings; unreadable files are stored apart with a reason."""
    files = with_text(read_table(spark, tables_dir, "encoded_files"))
    materialize(files.where("reason IS NOT NULL").select("file_name", "reason"), "unreadable-files")
    return materialize(lines_of_files(files.where("reason IS NULL")), "encoded-landing")


def worker_paid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid worker records per accepted file with their exact core and retirement totals."""
    return worker_paid_totals_of(decoded(spark, tables_dir))


def worker_paid_totals_of(d: Decoded) -> DataFrame:
    core = sum((F.col(c) for c in WORKER_CORE[1:]), F.col(WORKER_CORE[0]))
    ret = sum((F.col(c) for c in WORKER_RETIREMENT[1:]), F.col(WORKER_RETIREMENT[0]))
    # Amounts are read before the payment join, so that only they are shuffled and not whole lines.
    keyed = replace(d, records=group_key(d.records, *PAYMENT_JOIN["worker_detail"]))
    w = decode_without_payment(keyed, "worker_detail", GROUP_KEYS[1:]).select(*GROUP_KEYS, core.alias("_core"), ret.alias("_ret"))
    per_file = w.join(d.payments.select(*GROUP_KEYS), GROUP_KEYS).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_core").alias("_core"), F.sum("_ret").alias("_ret")
    )
    files = d.context.files.filter("accepted").select("source_file")
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    return files.join(per_file, "source_file", "left").select(
        "source_file",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("paid_workers"),
        F.coalesce(F.col("_core").cast(MONEY), zero).alias("core"),
        F.coalesce(F.col("_ret").cast(MONEY), zero).alias("retirement"),
    )


# ---------------------------------------------------------------- reports over decoded tables


def bank_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.bank_daily_totals(decoded(spark, tables_dir).table("payment"))


def incident_days_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.incident_days_by_type(decoded(spark, tables_dir).table("worker_incident"))


def overlapping_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods for which the same kind of incident was reported more than once for a worker."""
    from tessera.operators.incidents import overlapping_incidents as overlaps

    return overlaps(decoded(spark, tables_dir).table("worker_incident"))


def top_employers_by_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return an.top_employers_by_amount(decoded(spark, tables_dir).table("payment"), k)


def employer_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.employer_period_totals(decoded(spark, tables_dir).table("employer_summary"))


def worker_contribution_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.worker_contribution_history(decoded(spark, tables_dir).table("worker_detail"))


def late_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.late_payments(decoded(spark, tables_dir).table("payment_validation"))


def payment_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded(spark, tables_dir)
    return an.payment_exceptions(_group_matches(d), d.records)


def trailer_detail_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.trailer_detail_check(decoded(spark, tables_dir).records)


def trailer_gap_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank trailers that differ from their payment lines, with the employer groups that make up the difference."""
    from tessera.operators.explain import trailer_gap_explanation as explain

    return explain(materialize(decoded(spark, tables_dir).records, "records"))


def distinct_workers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.distinct_workers_approx(decoded(spark, tables_dir).table("worker_detail"))


def salary_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.salary_quantiles_approx(decoded(spark, tables_dir).table("worker_detail"))


def _unpaid_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_without_payment(decoded(spark, tables_dir), "employer_header")


def employer_latest_attributes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The kept employer table after merging every accepted file's employer headers into it.

    ``root`` is the folder that keeps the table between runs; without it the table starts empty.
    """
    versions = an.employer_versions(_unpaid_headers(spark, tables_dir))
    root = root or work_dir(spark, "employers")
    return an.employer_table(update_table(spark, root, lambda current: an.merge_employers(current, versions)))


def employer_attribute_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Which attributes each registration had, and from when to when.

    ``root`` keeps each registration's attributes per load date between runs, so late files fit in where they belong.
    """
    days = em.employer_days(_unpaid_headers(spark, tables_dir))
    root = root or work_dir(spark, "employer-days")
    kept = update_table(
        spark, root, lambda current: days if current is None else em.latest_per_day(current.unionByName(days))
    )
    return em.employer_history(kept)


def office_collections(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Collected contributions per month and office, by the office in charge on the payment date.

    ``root`` is where :func:`employer_attribute_history` keeps its table between runs.
    """
    history = employer_attribute_history(spark, tables_dir, root)
    return em.office_collections(decoded(spark, tables_dir).table("payment"), history)


def employer_payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.payment_gaps(decoded(spark, tables_dir).table("payment"))


def employer_workforce_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.workforce_changes(decoded(spark, tables_dir).records)


def worker_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.identity_conflicts(decoded(spark, tables_dir).records)


def group_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer groups with the amounts that their details, summary, validation and payments state."""
    d = decoded(spark, tables_dir)
    d.records = materialize(d.records, "records")
    tables = {name: decode_without_payment(d, name, co.GROUP[1:]) for name in co.STATED_BY}
    return co.group_amounts(d.records.filter(F.col("record_type") == "02"), tables)


def trailer_chain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.trailer_chain(materialize(decoded(spark, tables_dir).records, "records"))


def employer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.identity_groups(_unpaid_headers(spark, tables_dir))


# ---------------------------------------------------------------- registries


def duplicate_delivery_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.duplicate_delivery_detection(landing(spark, tables_dir), read_table(spark, tables_dir, "landing_files"))


def late_deliveries(spark: SparkSession, tables_dir: str, max_days: int = 1) -> DataFrame:
    headers = _header_attributes(parsed(spark, tables_dir))
    return an.late_deliveries(read_table(spark, tables_dir, "landing_files"), headers, max_days)


def delivery_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.delivery_gap_days(read_table(spark, tables_dir, "landing_files"))


def already_loaded_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.already_loaded_guard(parsed(spark, tables_dir), read_table(spark, tables_dir, "load_log"))


def pending_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending feed deliveries with their control file; the selection is recorded in the run's registry."""
    pending = au.pending_files(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "load_log"))
    path = f"{work_dir(spark, 'pending-selection')}/selection"
    au.record_selection(pending, path, DEFAULT_RUN_TIME)
    return spark.read.parquet(path).select("file_name", "received_at", "control_file")


def latest_rows(spark: SparkSession, tables_dir: str, n: int | None = 100) -> DataFrame:
    return au.latest_rows(read_table(spark, tables_dir, "step_audit_log"), n)


def audit_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.audit_error_summary(
        read_table(spark, tables_dir, "step_audit_log"), read_table(spark, tables_dir, "error_catalog")
    )


def step_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.step_duration_summary(read_table(spark, tables_dir, "step_audit_log"))


def control_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored control table."""
    return materialize(au.control_normalise(read_table(spark, tables_dir, "control_lines"), DEFAULT_RUN_TIME.date()), "control")


def constrained_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.promotable_incidents(decoded(spark, tables_dir).table("worker_incident"))


def load_log_entry(spark: SparkSession, tables_dir: str, run_kind: str = "D") -> DataFrame:
    """The rows appended to the load log, one per loaded file."""
    r = reconciliation(spark, tables_dir)
    rows = materialize(au.load_log_rows(r.files, r.loaded, DEFAULT_RUN_TIME, run_kind), "load-log-rows")
    path = f"{work_dir(spark, 'load-log')}/load_log"
    read_table(spark, tables_dir, "load_log").write.parquet(path)
    rows.write.mode("append").parquet(path)
    return rows


def step_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of a successful load of every table into empty layers, as appended to the audit table."""
    from tessera.plans.daily_load import append_audit

    d = materialized(spark, tables_dir)
    counts = au.layer_counts(d.tables())
    rows = au.step_audit_rows(counts, read_table(spark, tables_dir, "error_catalog"), au.RunInfo.default(DEFAULT_RUN_TIME))
    rows = materialize(rows, "audit-rows")
    path = f"{work_dir(spark, 'step-audit')}/step_audit_log"
    read_table(spark, tables_dir, "step_audit_log").write.parquet(path)
    append_audit(spark, path, rows)
    return rows.select(*au.AUDIT_COLUMNS)


# ---------------------------------------------------------------- loads and exports


def _load_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = ["control_lines", "landing_files", "load_log", "step_audit_log", "error_catalog"]
    return {n: read_table(spark, tables_dir, n) for n in names}


def daily_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every pending feed file into staging and target, reconcile, log and audit; one outcome per file."""
    from tessera.plans.daily_load import run_daily_load

    root = work_dir(spark, "daily-load")
    outcome = run_daily_load(
        spark, landing(spark, tables_dir), **_load_inputs(spark, tables_dir), root=root, fecha_proceso=DEFAULT_RUN_TIME
    )
    outcome.write.mode("overwrite").parquet(f"{root}/outcome")
    return spark.read.parquet(f"{root}/outcome")


def stage_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written per table, layer and file after staging and promoting every accepted file."""
    from tessera.plans.daily_load import stage_and_promote as _run

    result = _run(spark, landing(spark, tables_dir), work_dir(spark, "stage-promote"), DEFAULT_RUN_TIME)
    return result.counts


def incremental_landing_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each delivery day's pending feed files loaded into one set of target tables, kept under ``root`` between runs."""
    from tessera.plans.incremental_load import load_day_by_day

    tables = [read_table(spark, tables_dir, name) for name in ("feed_lines", "landing_files", "load_log")]
    return load_day_by_day(spark, *tables, root=root or work_dir(spark, "incremental-load"), fecha_proceso=DEFAULT_RUN_TIME)


def pseudonymised_release(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Worker details and incidents without personal data, under tokens that join across tables, files and releases.

    Releases made with the same ``secret`` use the same tokens. Without one, a new secret is drawn and forgotten.
    """
    from tessera.operators.pseudonyms import release

    d = materialized(spark, tables_dir)
    return release(d.table("worker_detail"), d.table("worker_incident"), secret)


def audit_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit table after appending one run's step-audit rows above the current largest id."""
    from tessera.plans.daily_load import append_audit

    path = f"{work_dir(spark, 'audit')}/step_audit_log"
    read_table(spark, tables_dir, "step_audit_log").write.mode("overwrite").parquet(path)
    d = materialized(spark, tables_dir)
    rows = au.step_audit_rows(
        au.layer_counts(d.tables()), read_table(spark, tables_dir, "error_catalog"), au.RunInfo.default(DEFAULT_RUN_TIME)
    )
    return append_audit(spark, path, rows)


# ---------------------------------------------------------------- learned checks


def contribution_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer groups scored against the employer's usual core amount and worker count."""
    from tessera.operators.models import GROUP, contribution_anomalies, group_profile

    d = materialized(spark, tables_dir)
    summary = decode_without_payment(d, "employer_summary", GROUP[1:])
    return contribution_anomalies(materialize(group_profile(summary, d.records), "groups"))


def late_payment_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-payment probability of each employer's next payment, from a classifier fit on past validations."""
    from tessera.operators.models import next_payment_risk, payment_history, train_late_payment_model

    history = materialize(payment_history(materialized(spark, tables_dir).table("payment_validation")), "history")
    return next_payment_risk(history, train_late_payment_model(history))
