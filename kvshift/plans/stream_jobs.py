"""Jobs that run the streaming and resumable migrations end to end.

Streams get their input in several deliveries.  A stream ends when it has taken in what is there, and starts
again from its checkpoint after the next delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.plans import snapshot as snap
from kvshift.plans.change_jobs import CHANGES, _final_profile_rows, snapshot_rows
from kvshift.session import new_run_dir
from kvshift.sinks.keyed_table import KeyedTable
from kvshift.streaming.change_stream import apply_change_stream, hourly_change_counts_stream, latest_counts
from kvshift.sources.tables import read_table
from kvshift.streaming.export_stream import migrate_export_stream, resumable_migration
from kvshift.streaming.stuck_requests import stuck_requests, watch_requests

DELIVERIES = 3

# Reads ``records``, one row per change.
STREAM_STUCK_REQUESTS_SQL = """
, images AS (
  SELECT *, CASE WHEN coalesce(json_valid(new_image), false) THEN new_image END AS image FROM records
), applied AS (
  SELECT *, json_extract_string(image, '$.state.s') AS state FROM images
  WHERE event_name = 'REMOVE' OR (
    json_type(image, '$.TenantIdTransactionId.s') = 'VARCHAR' AND json_type(image, '$.useCaseId.s') = 'VARCHAR'
    AND json_type(image, '$.state.s') = 'VARCHAR'
    AND json_type(image, '$.version.n') = 'VARCHAR' AND json_type(image, '$.lastUpdatedDate.n') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(image, '$.version.n'), '[0-9]+')
    AND regexp_full_match(json_extract_string(image, '$.lastUpdatedDate.n'), '[0-9]+'))
), followed AS (
  SELECT *, lead(created_at) OVER (PARTITION BY request_key ORDER BY sequence_number, event_id) AS changed_at FROM applied
)
SELECT event_id, request_key, state, created_at AS stuck_since, changed_at FROM followed
WHERE event_name <> 'REMOVE' AND state <> 'COMPLETE'
  AND coalesce(changed_at, (SELECT max(created_at) FROM kv_change_lines)) > created_at + INTERVAL 24 HOURS
"""


def deliveries(rows: DataFrame, turn: Column, folder: str) -> Iterator[int]:
    """Add ``rows`` to ``folder`` in ``DELIVERIES`` parts, by their ``turn`` from 0; yields after each."""
    for i in range(DELIVERIES):
        rows.where(turn == i).write.mode("append").parquet(folder)
        yield i


def change_deliveries(spark: SparkSession, data_dir: str, folder: str) -> Iterator[int]:
    """The change log delivered in order of arrival, in parts of about the same size."""
    changes = read_table(spark, data_dir, CHANGES, spread=False)
    cuts = changes.agg(F.percentile_approx("arrived_at", [i / DELIVERIES for i in range(1, DELIVERIES)])).first()[0] or []
    turn = sum((F.coalesce(F.col("arrived_at") > F.lit(cut), F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    return deliveries(changes, turn, folder)


def _items(table: KeyedTable) -> DataFrame:
    return table.current().select(F.col("request_key").alias("request_id"), "item_json")


def stream_migrate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into the final-profile target as its files are delivered, and return the target."""
    run = new_run_dir(spark, "export-stream")
    args = (
        spark, f"{run}/landed", f"{run}/target", f"{run}/quarantine", f"{run}/checkpoint",
        snap.profile(spark, data_dir, "final"), snap.contract(spark, data_dir),
    )
    lines = read_table(spark, data_dir, snap.EXPORT, spread=False)
    turn = F.pmod(F.xxhash64("file_name"), F.lit(DELIVERIES))
    for _ in deliveries(lines, turn, f"{run}/landed"):
        migrate_export_stream(*args).awaitTermination()
    return _items(KeyedTable(spark, f"{run}/target"))


def resume_interrupted_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a file-by-file final-profile migration after one batch, restart it, run it once more
    (a no-op) and return the output."""
    run = new_run_dir(spark, "resume")
    lines = snap.export_lines(spark, data_dir)
    args = (spark, lines, f"{run}/target", f"{run}/quarantine",
            snap.profile(spark, data_dir, "final"), snap.contract(spark, data_dir))
    resumable_migration(*args, stop_after_batches=1)
    resumable_migration(*args)
    table = resumable_migration(*args)
    return _items(table)


def stream_apply_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot target, stream the change records into it as they arrive, and return it."""
    run = new_run_dir(spark, "change-stream")
    table = KeyedTable(spark, f"{run}/target")
    table.merge(_final_profile_rows(spark, data_dir, snapshot_rows(snap.export_lines(spark, data_dir))), ["snapshot"])
    prof, con = snap.profile(spark, data_dir, "final"), snap.contract(spark, data_dir)
    for _ in change_deliveries(spark, data_dir, f"{run}/landed"):
        apply_change_stream(spark, f"{run}/landed", table, f"{run}/checkpoint", prof, con).awaitTermination()
    return table.current().select(F.col("request_key").alias("request_id"), "version", "state", "source", "item_json")


def change_counts_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct change events per type from the change log read as a stream."""
    run = new_run_dir(spark, "hourly-counts")
    for _ in change_deliveries(spark, data_dir, f"{run}/landed"):
        hourly_change_counts_stream(spark, f"{run}/landed", f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return latest_counts(spark, f"{run}/counts")


def stream_stuck_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that left a request unfinished for over a day without a further change, from the change log as a stream."""
    run = new_run_dir(spark, "stuck-requests")
    for _ in change_deliveries(spark, data_dir, f"{run}/landed"):
        watch_requests(spark, f"{run}/landed", f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return stuck_requests(spark, f"{run}/state")
