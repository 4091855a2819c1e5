"""Reference SQL (DuckDB dialect) stating what jobs return, keyed by job name.

Each statement runs over the source tables registered as views under their own names.
"""

from kvshift.plans import change_jobs as c
from kvshift.plans import report_jobs as r
from kvshift.plans import snapshot as s
from kvshift.plans import snapshot_jobs as j
from kvshift.plans import stream_jobs as t


def _on_latest(select: str) -> str:
    return s.LATEST_ITEMS_SQL + select


SQL: dict[str, str] = {
    "parse_export_items": _on_latest(j.PARSE_EXPORT_ITEMS_SQL),
    "quarantine_bad_export_lines": _on_latest(j.QUARANTINE_BAD_EXPORT_LINES_SQL),
    "dedupe_snapshot_items": _on_latest(j.DEDUPE_SNAPSHOT_ITEMS_SQL),
    "duplicate_key_report": _on_latest(j.DUPLICATE_KEY_REPORT_SQL),
    "read_catalog_table": _on_latest(j.READ_CATALOG_TABLE_SQL),
    "concat_usecase_version": _on_latest(j.CONCAT_USECASE_VERSION_SQL),
    "null_pattern_id": _on_latest(j.NULL_PATTERN_ID_SQL),
    "drop_complete_rows": _on_latest(j.DROP_COMPLETE_ROWS_SQL),
    "explode_document_metadata": _on_latest(j.EXPLODE_DOCUMENT_METADATA_SQL),
    "state_counts_by_use_case": _on_latest(r.STATE_COUNTS_BY_USE_CASE_SQL),
    "documents_per_item_histogram": _on_latest(r.DOCUMENTS_PER_ITEM_HISTOGRAM_SQL),
    "item_size_by_use_case": _on_latest(r.ITEM_SIZE_BY_USE_CASE_SQL),
    "items_per_tenant_month": _on_latest(r.ITEMS_PER_TENANT_MONTH_SQL),
    "validate_export_files": _on_latest(r.VALIDATE_EXPORT_FILES_SQL),
    "word_count_documents": _on_latest(r.WORD_COUNT_DOCUMENTS_SQL),
    "duplicate_change_deliveries": c.DUPLICATE_CHANGE_DELIVERIES_SQL,
    "change_counts_hourly_stream": c.CHANGE_COUNTS_HOURLY_SQL,
    "change_log_compaction": c.CHANGE_RECORDS_SQL + c.CHANGE_LOG_COMPACTION_SQL,
    "late_change_records": c.CHANGE_RECORDS_SQL + c.LATE_CHANGE_RECORDS_SQL,
    "stream_stuck_requests": c.CHANGE_RECORDS_SQL + t.STREAM_STUCK_REQUESTS_SQL,
    "change_key_anomalies": s.LATEST_ITEMS_SQL.replace("WITH obj AS", "WITH records AS ("
        + c.CHANGE_RECORDS_SQL.split("WITH records AS (", 1)[1].rsplit(")", 1)[0] + "), obj AS", 1)
        + c.CHANGE_KEY_ANOMALIES_SQL,
}
