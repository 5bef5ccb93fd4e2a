"""Spark jobs against their SQL restatements in DuckDB, on the small and the odd table sets."""

import pytest

from tessera.plans import queries as q
from tessera.plans.sql_restatements import SQL_BY_JOB

from .conftest import rows_of_duckdb, rows_of_spark, tables_dir

JOBS = {
    "feed_scan": q.feed_scan,
    "multi_file_scan": q.multi_file_scan,
    "route_records": q.route_records,
    "header_attributes": q.header_attributes,
    "carry_context": q.carry_context,
    "record_ordinals": q.record_ordinals,
    "first_record": q.first_record,
    "clean_text": q.clean_text_job,
    "digits_or_zero": q.digits_or_zero_job,
    "base62_amounts": q.base62_amounts,
    "valid_date_or_default": q.valid_date_or_default,
    "strip_thousands": q.strip_thousands,
    "source_labels": q.source_labels,
    "worker_paid_totals": q.worker_paid_totals,
    "duplicate_delivery_detection": q.duplicate_delivery_detection,
    "delivery_gap_days": q.delivery_gap_days,
    "latest_rows": q.latest_rows,
    "audit_error_summary": q.audit_error_summary,
    "pending_file_load": q.pending_file_load,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    path = tables_dir(data_root, folder)
    df = JOBS[name](spark, path)
    expected = rows_of_duckdb(SQL_BY_JOB[name], path, df.columns)
    assert rows_of_spark(df) == expected
