"""The same jobs restated as plain SQL, used to test the Spark jobs.

Each constant is DuckDB SQL over the landing tables registered as views under
their own names. The statements share no code with the Spark jobs: context is
a plain per-file window instead of chunked windows, and parsing uses regular
expressions instead of ``split``. They are written for clarity, not speed.
"""

from __future__ import annotations

# Feed lines cut at their first two '^'; id only when ASCII digits.
PARSED_LINES = r"""
parsed AS (
  SELECT source_file, line_no, line,
         regexp_matches(line, '^[^^]*\^[^^]*\^') AS three_parts,
         CASE WHEN regexp_matches(line, '^[^^]*\^[^^]*\^') THEN regexp_extract(line, '^([^^]*)\^', 1) ELSE line END AS id_text,
         CASE WHEN regexp_matches(line, '^[^^]*\^[^^]*\^') THEN regexp_extract(line, '^[^^]*\^([^^]*)\^', 1) END AS record_type,
         CASE WHEN regexp_matches(line, '^[^^]*\^[^^]*\^') THEN substr(line, length(regexp_extract(line, '^[^^]*\^[^^]*\^', 0)) + 1) END AS payload
  FROM feed_lines
),
lines AS (
  SELECT source_file, line_no, three_parts, record_type, payload,
         CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS id
  FROM parsed
)"""

# Equal lines of a file once; only lines with an integer id.
DISTINCT_LINES = r"""
dl AS (
  SELECT DISTINCT source_file, id, record_type, payload FROM lines WHERE id IS NOT NULL
)"""

# Files whose lowest-id valid line is a batch header and whose valid lines have distinct ids.
ACCEPTED_FILES = r"""
valid AS (
  SELECT * FROM dl WHERE record_type IN ('00','01','02','03','04','05','06','07','08','09','10','11')
),
file_check AS (
  SELECT source_file,
         first(record_type ORDER BY id, payload, record_type) AS first_type,
         count(*) - count(DISTINCT id) AS dup_lines
  FROM valid GROUP BY source_file
),
header AS (
  SELECT source_file, first(payload ORDER BY id, payload) AS hp
  FROM dl WHERE record_type = '00' GROUP BY source_file
),
accepted AS (
  SELECT f.source_file,
         CASE WHEN regexp_full_match(substr(h.hp, 15, 8), '[0-9]{8}') THEN CAST(try_strptime(substr(h.hp, 15, 8), '%Y%m%d') AS DATE) END AS fecha_carga
  FROM file_check f LEFT JOIN header h USING (source_file)
  WHERE f.first_type = '00' AND f.dup_lines = 0
)"""

# Per-file context by plain windows: a segment starts at each batch header.
CONTEXT = r"""
seg AS (
  SELECT *, sum(CASE WHEN record_type = '00' THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_file ORDER BY id, payload, record_type ROWS UNBOUNDED PRECEDING) AS batch_no
  FROM dl
),
ctx AS (
  SELECT source_file, id, record_type, payload, batch_no,
    last_value(CASE WHEN record_type = '01' THEN substr(payload, 7, 3) END IGNORE NULLS)
      OVER (PARTITION BY source_file, batch_no ORDER BY id, payload, record_type ROWS UNBOUNDED PRECEDING) AS bank,
    last_value(CASE WHEN record_type = '02' THEN substr(payload, 31, 6) END IGNORE NULLS)
      OVER (PARTITION BY source_file, batch_no ORDER BY id, payload, record_type ROWS UNBOUNDED PRECEDING) AS folio,
    sum(CASE WHEN record_type = '02' THEN 1 ELSE 0 END)
      OVER (PARTITION BY source_file, batch_no ORDER BY id, payload, record_type ROWS UNBOUNDED PRECEDING) AS group_no,
    CASE WHEN batch_no > 0 THEN first_value(payload)
      OVER (PARTITION BY source_file, batch_no ORDER BY id, payload, record_type ROWS UNBOUNDED PRECEDING) END AS header_payload
  FROM seg
),
ctx_full AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(header_payload, 15, 8), '[0-9]{8}')
         THEN CAST(try_strptime(substr(header_payload, 15, 8), '%Y%m%d') AS DATE) END AS transfer_date,
    substr(header_payload, 23, 3) AS batch_seq
  FROM ctx
)"""


def _clean(expr: str) -> str:
    """SQL text of the text cleaner applied to ``expr``."""
    step = f"translate({expr}, '$_\\|,\"}}@', '  ')"
    step = f"replace({step}, '     ????', '')"
    step = f"replace({step}, '?', '')"
    step = f"replace({step}, 'yyyymmdd', '')"
    return f"trim({step}, ' ')"


def _folio(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN NULL WHEN regexp_full_match({expr}, '[0-9]+') THEN CAST({expr} AS BIGINT) ELSE 0 END"


def _amount(expr: str, scale: int) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN CAST({expr} AS DECIMAL(38,0)) ELSE 0 END) / {10 ** scale}"


PAYMENTS = f"""
pay AS (
  SELECT c.source_file, {_clean("substr(c.payload, 11, 11)")} AS employer_key, {_folio("substr(c.payload, 23, 6)")} AS folio_no,
         c.transfer_date, c.bank, c.batch_seq, c.group_no
  FROM ctx_full c JOIN accepted a USING (source_file)
  WHERE c.record_type IN ('07', '08')
)"""

WORKER_CORE_POSITIONS = [158, 165, 172, 179, 186, 193, 200]
WORKER_RETIREMENT_POSITIONS = [220, 234, 241]

PAID_WORKERS = f"""
paid AS (
  SELECT w.source_file,
         {" + ".join(_amount(f"substr(w.payload, {p}, 7)", 2) for p in WORKER_CORE_POSITIONS)} AS core,
         {" + ".join(_amount(f"substr(w.payload, {p}, 7)", 2) for p in WORKER_RETIREMENT_POSITIONS)} AS retirement
  FROM ctx_full w JOIN accepted a USING (source_file)
  JOIN pay p ON p.source_file = w.source_file AND p.employer_key = substr(w.payload, 1, 11)
            AND p.folio_no = ({_folio("w.folio")}) AND p.transfer_date = w.transfer_date AND p.bank = w.bank
            AND p.batch_seq = w.batch_seq AND p.group_no = w.group_no
  WHERE w.record_type = '03'
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


FEED_SCAN_SQL = _with(PARSED_LINES) + "\nSELECT source_file, line_no, id, record_type, payload FROM lines"

MULTI_FILE_SCAN_SQL = _with(PARSED_LINES) + r"""
SELECT source_file, count(DISTINCT line_no) AS line_count,
       count(DISTINCT CASE WHEN three_parts THEN line_no END) AS lines_with_type, max(id) AS max_id
FROM lines WHERE lower(source_file) LIKE '%.csv' GROUP BY source_file"""

ROUTE_RECORDS_SQL = _with(PARSED_LINES) + """
SELECT DISTINCT source_file, id, record_type, payload FROM lines WHERE record_type IN ('07', '08')"""

HEADER_ATTRIBUTES_SQL = _with(PARSED_LINES, DISTINCT_LINES) + r"""
, h AS (SELECT source_file, first(payload ORDER BY id, payload) AS hp FROM dl WHERE record_type = '00' GROUP BY source_file)
, d AS (
  SELECT f.source_file,
         CASE WHEN regexp_full_match(substr(h.hp, 15, 8), '[0-9]{8}') THEN CAST(try_strptime(substr(h.hp, 15, 8), '%Y%m%d') AS DATE) END AS transfer_date,
         substr(h.hp, 23, 3) AS batch_seq
  FROM (SELECT DISTINCT source_file FROM feed_lines) f LEFT JOIN h USING (source_file)
)
SELECT source_file, transfer_date, strftime(transfer_date, '%Y-%m') AS transfer_month,
       strftime(transfer_date, '%Y') AS transfer_year, batch_seq FROM d"""

CARRY_CONTEXT_SQL = _with(PARSED_LINES, DISTINCT_LINES, CONTEXT) + """
SELECT source_file, id, record_type, bank, folio, group_no, transfer_date, batch_seq FROM ctx_full"""

RECORD_ORDINALS_SQL = _with(PARSED_LINES, DISTINCT_LINES) + """
SELECT source_file, id, row_number() OVER (PARTITION BY source_file ORDER BY id, payload, record_type) AS ordinal FROM dl"""

FIRST_RECORD_SQL = _with(PARSED_LINES, DISTINCT_LINES) + """
SELECT source_file, min(id) AS id, first(payload ORDER BY id, payload) AS payload FROM dl WHERE record_type = '01' GROUP BY source_file"""

CLEAN_TEXT_SQL = _with(PARSED_LINES) + f"""
SELECT DISTINCT source_file, id, record_type, payload, substr(payload, 93, 50) AS raw FROM lines WHERE record_type = '03'
"""
CLEAN_TEXT_SQL = f"SELECT source_file, id, raw, {_clean('raw')} AS cleaned FROM ({CLEAN_TEXT_SQL})"

DIGITS_OR_ZERO_SQL = _with(PARSED_LINES) + """
SELECT source_file, id, raw, CASE WHEN raw IS NULL THEN NULL WHEN regexp_full_match(raw, '[0-9]+') THEN CAST(raw AS BIGINT) ELSE 0 END AS value
FROM (SELECT DISTINCT source_file, id, record_type, payload, substr(payload, 143, 7) AS raw FROM lines WHERE record_type = '03')"""

BASE62_AMOUNTS_SQL = _with(PARSED_LINES) + r"""
, l AS (SELECT DISTINCT source_file, id, record_type, payload FROM lines WHERE record_type = '03')
, f AS (SELECT source_file, id, pos AS field_pos, substr(payload, pos, 3) AS raw FROM l, (VALUES (276), (279), (282), (285), (288)) t(pos))
SELECT source_file, CAST(id AS BIGINT) AS id, CAST(field_pos AS INTEGER) AS field_pos, raw,
  CAST(CASE WHEN regexp_full_match(raw, '[0-9A-Za-z]{3}') THEN
    (3844 * (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substr(raw, 1, 1)) - 1)
     + 62 * (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substr(raw, 2, 1)) - 1)
     + (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', substr(raw, 3, 1)) - 1)) / 100.0
  ELSE 0 END AS DECIMAL(6,2)) AS value
FROM f"""

VALID_DATE_OR_DEFAULT_SQL = _with(PARSED_LINES) + r"""
SELECT source_file, id, raw,
  coalesce(CASE WHEN regexp_full_match(raw, '[0-9]{8}') THEN CAST(try_strptime(raw, '%Y%m%d') AS DATE) END, DATE '1900-01-01') AS value
FROM (SELECT DISTINCT source_file, id, record_type, payload, substr(payload, 83, 8) AS raw FROM lines WHERE record_type = '03')"""

STRIP_THOUSANDS_SQL = r"""
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(trim(replace(split_part(line, '^', 2), ',', ''), ' '), '[+-]?[0-9]+')
       THEN CAST(trim(replace(split_part(line, '^', 2), ',', ''), ' ') AS BIGINT) END AS casos,
  CASE WHEN regexp_full_match(trim(replace(split_part(line, '^', 3), ',', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(trim(replace(split_part(line, '^', 3), ',', ''), ' ') AS DECIMAL(18,2)) END AS cuatro_ramos
FROM control_lines"""

SOURCE_LABELS_SQL = """
SELECT source_file, split_part(source_file, '.', 1) AS stem, 'FECH' || split_part(source_file, '.', 1) AS control_stem
FROM (SELECT DISTINCT source_file FROM feed_lines)"""

WORKER_PAID_TOTALS_SQL = _with(PARSED_LINES, DISTINCT_LINES, ACCEPTED_FILES, CONTEXT, PAYMENTS, PAID_WORKERS) + """
SELECT a.source_file, count(p.source_file) AS paid_workers,
       CAST(coalesce(sum(p.core), 0) AS DECIMAL(18,2)) AS core, CAST(coalesce(sum(p.retirement), 0) AS DECIMAL(18,2)) AS retirement
FROM accepted a LEFT JOIN paid p USING (source_file) GROUP BY a.source_file"""

DUPLICATE_DELIVERY_SQL = """
WITH per_line AS (
  SELECT source_file, line_no, count(*) AS n, count(DISTINCT line) AS texts FROM feed_lines GROUP BY source_file, line_no
), per_file AS (
  SELECT source_file, count(*) FILTER (WHERE n > 1) AS repeated_lines, count(*) FILTER (WHERE texts > 1) AS conflicting_lines
  FROM per_line GROUP BY source_file
)
SELECT f.source_file, f.repeated_lines, f.conflicting_lines,
       (SELECT count(*) FROM landing_files l WHERE l.file_name = f.source_file) AS deliveries
FROM per_file f WHERE repeated_lines > 0"""

DELIVERY_GAP_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM landing_files WHERE file_kind = 'feed'),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span)
SELECT missing_date FROM days
WHERE dayofweek(missing_date) NOT IN (0, 6) AND missing_date NOT IN (SELECT day FROM d)"""

LATEST_ROWS_SQL = "SELECT * FROM step_audit_log ORDER BY id DESC LIMIT 100"

AUDIT_ERROR_SUMMARY_SQL = """
SELECT CAST(s.fec_proceso_inicio AS DATE) AS run_date, s.des_capa, s.num_error, count(*) AS steps,
       count(*) FILTER (WHERE s.des_estatus = 'ERROR') AS failed,
       sum(CASE WHEN s.num_registros >= 0 THEN s.num_registros END) AS records,
       any_value(c.description) AS class_text
FROM step_audit_log s LEFT JOIN error_catalog c ON c.error_code = CAST(s.num_error AS VARCHAR) || '.0'
GROUP BY 1, 2, 3"""

PENDING_FILE_LOAD_SQL = """
WITH feeds AS (
  SELECT file_name, max(received_at) AS received_at, bool_or(coalesce(status, 0) = 1) AS loaded
  FROM landing_files WHERE lower(file_name) LIKE '%.csv' GROUP BY file_name
), pending AS (
  SELECT * FROM feeds WHERE NOT loaded AND split_part(file_name, '.', 1) NOT IN (SELECT nom_archivo FROM load_log)
)
SELECT p.file_name, p.received_at,
       (SELECT min(l.file_name) FROM landing_files l
        WHERE lower(l.file_name) = lower('FECH' || split_part(p.file_name, '.', 1) || '.txt')
          AND left(l.file_name, length(l.file_name) - 4) = 'FECH' || split_part(p.file_name, '.', 1)) AS control_file
FROM pending p"""

SQL_BY_JOB = {
    "feed_scan": FEED_SCAN_SQL,
    "multi_file_scan": MULTI_FILE_SCAN_SQL,
    "route_records": ROUTE_RECORDS_SQL,
    "header_attributes": HEADER_ATTRIBUTES_SQL,
    "carry_context": CARRY_CONTEXT_SQL,
    "record_ordinals": RECORD_ORDINALS_SQL,
    "first_record": FIRST_RECORD_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "digits_or_zero": DIGITS_OR_ZERO_SQL,
    "base62_amounts": BASE62_AMOUNTS_SQL,
    "valid_date_or_default": VALID_DATE_OR_DEFAULT_SQL,
    "strip_thousands": STRIP_THOUSANDS_SQL,
    "source_labels": SOURCE_LABELS_SQL,
    "worker_paid_totals": WORKER_PAID_TOTALS_SQL,
    "duplicate_delivery_detection": DUPLICATE_DELIVERY_SQL,
    "delivery_gap_days": DELIVERY_GAP_DAYS_SQL,
    "latest_rows": LATEST_ROWS_SQL,
    "audit_error_summary": AUDIT_ERROR_SUMMARY_SQL,
    "pending_file_load": PENDING_FILE_LOAD_SQL,
}
