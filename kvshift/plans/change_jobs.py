"""Jobs over the change log: compaction, delivery anomalies, and bringing the target up to date.

Applying changes needs no sequential replay: per key, the change of greatest sequence number among
those that take effect decides the final state (a removal deletes; an insert or modification sets
the item), and a key without such a change keeps its snapshot item.  So the snapshot's valid lines
and the effective changes are ranked together in one shuffle on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.plans import snapshot as snap
from kvshift.plans.migrate import migrate_lines
from kvshift.session import new_run_dir
from kvshift.operators.overtaking import overtaking_counts
from kvshift.operators.previous import with_previous
from kvshift.sinks.json_lines import read_lines
from kvshift.sinks.keyed_table import KeyedTable, keep_highest
from kvshift.sources.changes import applied_changes, change_records, distinct_records_by_key, with_image_fields
from kvshift.sources.export import is_digits, valid_items
from kvshift.sources.tables import read_table

CHANGES = "kv_change_lines"
POINT_IN_TIME = dt.datetime(2020, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Reference SQL (DuckDB); change-record CTEs are self-contained.
CHANGE_RECORDS_SQL = """
WITH records AS (
  SELECT DISTINCT ON (event_id) event_id, shard_id, sequence_number, event_name, created_at, arrived_at,
         json_extract_string(keys_json, '$.TenantIdTransactionId.s') AS request_key, new_image
  FROM kv_change_lines
)
"""

CHANGE_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', created_at) AS hour, event_name, count(DISTINCT event_id) AS n_events
FROM kv_change_lines GROUP BY ALL
"""

DUPLICATE_CHANGE_DELIVERIES_SQL = """
SELECT event_id, count(*) AS n_deliveries FROM kv_change_lines GROUP BY event_id HAVING count(*) >= 2
"""

CHANGE_LOG_COMPACTION_SQL = """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY sequence_number DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY request_key) AS n_changes
  FROM records
)
SELECT request_key, event_name, sequence_number,
  CASE WHEN event_name <> 'REMOVE' AND coalesce(json_valid(new_image), false)
        AND json_type(new_image, '$.version.n') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(new_image, '$.version.n'), '[0-9]+')
       THEN CAST(json_extract_string(new_image, '$.version.n') AS BIGINT) END AS version,
  n_changes
FROM ranked WHERE rn = 1
"""

CHANGE_KEY_ANOMALIES_SQL = """
, snapshot_keys AS (SELECT DISTINCT request_key FROM valid)
, ordered AS (
  SELECT r.*, lag(r.event_name) OVER (PARTITION BY r.request_key ORDER BY r.sequence_number, r.event_id) AS prev,
         s.request_key IS NOT NULL AS in_snapshot
  FROM records r LEFT JOIN snapshot_keys s ON r.request_key = s.request_key
), states AS (
  SELECT *, CASE WHEN prev IS NULL THEN in_snapshot ELSE prev <> 'REMOVE' END AS existed FROM ordered
)
SELECT event_id, request_key, event_name, sequence_number,
  CASE WHEN event_name = 'INSERT' AND existed THEN 'insert_existing'
       WHEN event_name IN ('MODIFY', 'REMOVE') AND NOT existed THEN 'change_missing' END AS anomaly
FROM states
WHERE (event_name = 'INSERT' AND existed) OR (event_name IN ('MODIFY', 'REMOVE') AND NOT existed)
"""

LATE_CHANGE_RECORDS_SQL = """
SELECT r.event_id, r.request_key, r.sequence_number, count(*) AS n_overtaking
FROM records r JOIN records q
  ON q.request_key = r.request_key AND q.sequence_number > r.sequence_number AND q.arrived_at < r.arrived_at
GROUP BY r.event_id, r.request_key, r.sequence_number
"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_records(read_table(spark, data_dir, CHANGES))


def duplicate_change_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered on two or more rows, with their number of deliveries."""
    return (
        read_table(spark, data_dir, CHANGES)
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n_deliveries"))
        .filter(F.col("n_deliveries") >= 2)
    )


def change_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last change of every key, with the key's number of distinct changes.

    One hash aggregation per key: the last change is the maximum of (sequence number, event id,
    change), which is combined map-side, so a key with very many changes costs one row per map task
    in the shuffle rather than a sort of all its changes in one task.
    """
    records = with_image_fields(distinct_records_by_key(_records(spark, data_dir)))
    version = F.when(
        (F.col("event_name") != "REMOVE") & is_digits(F.col("image_version_text")),
        F.col("image_version_text").try_cast("bigint"),
    )
    last = F.max(F.struct("sequence_number", "event_id", "event_name", version.alias("version")))
    return records.groupBy("request_key").agg(last.alias("_last"), F.count(F.lit(1)).alias("n_changes")).select(
        "request_key",
        F.col("_last.event_name").alias("event_name"),
        F.col("_last.sequence_number").alias("sequence_number"),
        F.col("_last.version").alias("version"),
        "n_changes",
    )


def late_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records overtaken in delivery by a later change of the same key, with the overtaking count.

    An exact per-record dominance count (greater sequence number, strictly earlier arrival) within
    each key; keys with very many changes are split into bounded blocks rather than handled whole.
    """
    records = distinct_records_by_key(_records(spark, data_dir)).select(
        "event_id", "request_key", "sequence_number", F.unix_micros("arrived_at").alias("arrived_us")
    )
    counts = overtaking_counts(records, "request_key", "sequence_number", "arrived_us", "event_id")
    return (
        counts.filter(F.col("n_overtaking") > 0)
        .join(records, "event_id")
        .select("event_id", "request_key", "sequence_number", "n_overtaking")
    )


def change_key_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts of existing keys and changes or removals of missing keys, in sequence order per key."""
    records = distinct_records_by_key(_records(spark, data_dir))
    snapshot_keys = (
        snap.classified_lines(spark, data_dir).filter(F.col("reason").isNull()).select("request_key").distinct()
        .withColumn("_in_snapshot", F.lit(True))
    )
    joined = with_previous(
        records.join(snapshot_keys, "request_key", "left"),
        "request_key", ["sequence_number", "event_id"], "event_name", "_prev",
    )
    prev = F.col("_prev")
    exists_before = F.when(prev.isNull(), F.coalesce(F.col("_in_snapshot"), F.lit(False))).otherwise(prev != "REMOVE")
    with_state = joined.withColumn("_exists", exists_before)
    anomaly = (
        F.when((F.col("event_name") == "INSERT") & F.col("_exists"), F.lit("insert_existing"))
        .when(F.col("event_name").isin("MODIFY", "REMOVE") & ~F.col("_exists"), F.lit("change_missing"))
    )
    return (
        with_state.withColumn("anomaly", anomaly)
        .filter(F.col("anomaly").isNotNull())
        .select("event_id", "request_key", "event_name", "sequence_number", "anomaly")
    )


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: number of distinct events, estimated median and 99th percentile lag, max lag."""
    records = read_table(spark, data_dir, CHANGES).dropDuplicates(["event_id"])
    lag = (F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.99], 10_000)
    return (
        records.groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("n_events"), q.alias("q"), F.max(lag).alias("max_lag"))
        .select("event_name", "n_events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "max_lag")
    )


# --- applying changes -------------------------------------------------------------------------


def snapshot_rows(lines: DataFrame) -> DataFrame:
    """Valid export lines as keyed-table rows (no sequence number: older than any change)."""
    return item_rows(valid_items(lines))


def item_rows(valid: DataFrame) -> DataFrame:
    """Lines already found valid, with their header fields, as keyed-table rows."""
    return valid.select(
        "request_key",
        F.lit(None).cast("bigint").alias("seq"),
        F.col("version_text").try_cast("decimal(38,0)").alias("version_dec"),
        F.col("last_updated_text").try_cast("decimal(38,0)").alias("last_updated_dec"),
        "line",
        F.lit(False).alias("deleted"),
        F.lit("snapshot").alias("source"),
        "version",
        "state",
    )


def change_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Effective change records as keyed-table rows; a removal becomes a tombstone.  Columns ``keep`` are carried along."""
    applied = applied_changes(records)
    removal = F.col("event_name") == "REMOVE"
    return applied.select(
        "request_key",
        F.col("sequence_number").alias("seq"),
        F.when(~removal, F.col("image_version_text").try_cast("decimal(38,0)")).alias("version_dec"),
        F.when(~removal, F.col("image_last_updated_text").try_cast("decimal(38,0)")).alias("last_updated_dec"),
        F.when(~removal, F.col("new_image")).alias("line"),
        removal.alias("deleted"),
        F.lit("change").alias("source"),
        F.when(~removal, F.col("image_version")).alias("version"),
        F.when(~removal, F.col("image_state")).alias("state"),
        *keep,
    )


def resolve_final_items(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Per key, the highest-precedence row over snapshot lines and effective changes."""
    return keep_highest(snapshot.unionByName(changes))


def point_in_time_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table as it stood at the fixed point in time."""
    records = _records(spark, data_dir).filter(F.col("created_at") <= F.lit(POINT_IN_TIME))
    final = resolve_final_items(snapshot_rows(snap.export_lines(spark, data_dir)), change_rows(records))
    return final.filter(~F.col("deleted")).select("request_key", "version", "state", "source")


def _final_profile_rows(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return migrate_lines(rows, snap.profile(spark, data_dir, "final"), snap.contract(spark, data_dir))


def target_after_changes(spark: SparkSession, data_dir: str) -> KeyedTable:
    """The target table of the final profile: the snapshot written first, then the changes merged into it.

    Only the row that counts for a key is migrated, not each of its copies and changes.
    """
    table = KeyedTable(spark, new_run_dir(spark, "target-table"))
    migrated = lambda rows: _final_profile_rows(spark, data_dir, rows)
    table.merge(snapshot_rows(snap.export_lines(spark, data_dir)), ["snapshot"], migrated)
    table.merge(change_rows(_records(spark, data_dir)), [CHANGES], migrated)
    return table


def apply_change_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change records into the written target table: upserts, deletions, idempotent."""
    return target_after_changes(spark, data_dir).current().select(
        F.col("request_key").alias("request_id"), "version", "state", "source", "item_json"
    )


def incremental_migrate_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the target's delta since the snapshot: upserts of changed keys and deleted keys.

    Both parts are written in one pass, to ``action=upsert`` (sparse JSON items) and
    ``action=delete`` (key list).
    """
    changed = change_rows(_records(spark, data_dir))
    last = keep_highest(changed)
    rows = _final_profile_rows(spark, data_dir, last)
    action = F.when(F.col("deleted"), F.lit("delete")).otherwise(F.lit("upsert"))
    out = new_run_dir(spark, "delta")
    (
        rows.select(action.alias("action"), F.when(F.col("deleted"), F.col("request_key")).otherwise(F.col("item_json")).alias("value"))
        .write.mode("errorifexists").partitionBy("action").text(out)
    )
    written = read_lines(spark, out, "value string, action string")
    is_delete = F.col("action") == "delete"
    return written.select(
        F.when(is_delete, F.col("value")).otherwise(F.get_json_object("value", "$.RequestId.s")).alias("request_id"),
        F.col("action"),
        F.when(~is_delete, F.col("value")).alias("item_json"),
    )


