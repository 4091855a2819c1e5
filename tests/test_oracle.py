"""Jobs against their reference SQL in DuckDB, over the sf0.01 tables and the odd tables."""

import pytest

from kvshift.plans import change_jobs, oracle, report_jobs, snapshot_jobs, stream_jobs
from tests.helpers import compare_with_sql

JOBS = {
    "parse_export_items": snapshot_jobs.parse_export_items,
    "quarantine_bad_export_lines": snapshot_jobs.quarantine_bad_export_lines,
    "dedupe_snapshot_items": snapshot_jobs.dedupe_snapshot_items,
    "duplicate_key_report": snapshot_jobs.duplicate_key_report,
    "read_catalog_table": snapshot_jobs.read_catalog_table_job,
    "concat_usecase_version": snapshot_jobs.concat_usecase_version,
    "null_pattern_id": snapshot_jobs.null_pattern_id_job,
    "drop_complete_rows": snapshot_jobs.drop_complete_rows,
    "explode_document_metadata": snapshot_jobs.explode_document_metadata,
    "state_counts_by_use_case": report_jobs.state_counts_by_use_case,
    "documents_per_item_histogram": report_jobs.documents_per_item_histogram,
    "item_size_by_use_case": report_jobs.item_size_by_use_case,
    "items_per_tenant_month": report_jobs.items_per_tenant_month,
    "validate_export_files": report_jobs.validate_export_files,
    "word_count_documents": report_jobs.word_count_documents,
    "duplicate_change_deliveries": change_jobs.duplicate_change_deliveries,
    "change_log_compaction": change_jobs.change_log_compaction,
    "late_change_records": change_jobs.late_change_records,
    "change_key_anomalies": change_jobs.change_key_anomalies,
    "change_counts_hourly_stream": stream_jobs.change_counts_hourly_stream,
    "stream_stuck_requests": stream_jobs.stream_stuck_requests,
}


def test_every_reference_query_has_a_job():
    assert set(oracle.SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf_mid, name):
    ok, message = compare_with_sql(spark, JOBS[name], oracle.SQL[name], sf_mid)
    assert ok, message


@pytest.mark.parametrize("name", ["dedupe_snapshot_items", "quarantine_bad_export_lines", "parse_export_items", "change_log_compaction", "stream_stuck_requests"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    ok, message = compare_with_sql(spark, JOBS[name], oracle.SQL[name], data_root.rstrip("/") + "/odd")
    assert ok, message
