"""Shared first stages of every snapshot job: valid lines and the latest item per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.plans.profiles import Profile, TargetContract, load_contract, load_profile
from kvshift.sources.export import classify_lines, latest_items, latest_order, parse_items
from kvshift.sources.tables import read_table

EXPORT = "kv_export_lines"


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT)


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_lines(export_lines(spark, data_dir))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid item per key, header fields only (no wide parse)."""
    return latest_items(export_lines(spark, data_dir))


def latest_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid item per key with the whole tagged item in column ``item``."""
    return parse_items(latest(spark, data_dir))


def latest_item_columns(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("request_key",)) -> DataFrame:
    """Latest item per key with one top-level column per attribute, plus ``keep`` columns."""
    return latest_parsed(spark, data_dir).select(*keep, "item.*")


def profile(spark: SparkSession, data_dir: str, name: str) -> Profile:
    return load_profile(read_table(spark, data_dir, "rename_rules"), name)


def contract(spark: SparkSession, data_dir: str) -> TargetContract:
    return load_contract(read_table(spark, data_dir, "target_columns"))


# Reference SQL (DuckDB) for the shared stages: classified lines, valid lines and the latest valid
# item per key.  Job-level reference queries append their SELECT to this WITH clause.
LATEST_ITEMS_SQL = """
WITH obj AS (
  SELECT file_name, line_no, line,
         CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM kv_export_lines
), fields AS (
  SELECT file_name, line_no, line, is_object,
    CASE WHEN is_object AND json_type(line, '$.TenantIdTransactionId.s') = 'VARCHAR'
         THEN json_extract_string(line, '$.TenantIdTransactionId.s') END AS request_key,
    CASE WHEN is_object AND json_type(line, '$.useCaseId.s') = 'VARCHAR'
         THEN json_extract_string(line, '$.useCaseId.s') END AS use_case_id,
    CASE WHEN is_object AND json_type(line, '$.version.n') = 'VARCHAR'
         THEN json_extract_string(line, '$.version.n') END AS version_text,
    CASE WHEN is_object AND json_type(line, '$.lastUpdatedDate.n') = 'VARCHAR'
         THEN json_extract_string(line, '$.lastUpdatedDate.n') END AS last_updated_text,
    CASE WHEN is_object AND json_type(line, '$.state.s') = 'VARCHAR'
         THEN json_extract_string(line, '$.state.s') END AS state
  FROM obj
), classified AS (
  SELECT *, CASE
      WHEN NOT is_object THEN 'not_json'
      WHEN request_key IS NULL THEN 'no_key'
      WHEN use_case_id IS NULL THEN 'no_use_case'
      WHEN version_text IS NULL OR NOT regexp_full_match(version_text, '[0-9]+') THEN 'no_version'
      WHEN last_updated_text IS NULL OR NOT regexp_full_match(last_updated_text, '[0-9]+') THEN 'no_last_updated'
      WHEN state IS NULL THEN 'no_state'
    END AS reason
  FROM fields
), valid AS (
  SELECT *, CAST(version_text AS DECIMAL(38,0)) AS version_dec,
         CAST(last_updated_text AS DECIMAL(38,0)) AS last_updated_dec,
         CAST(version_text AS BIGINT) AS version, CAST(last_updated_text AS BIGINT) AS last_updated
  FROM classified WHERE reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_key
                               ORDER BY version_dec DESC, last_updated_dec DESC, line DESC) AS rn
  FROM valid
), latest AS (
  SELECT * FROM ranked WHERE rn = 1
)
"""
