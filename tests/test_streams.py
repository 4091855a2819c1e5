"""Streams that stop and start again between deliveries, against plain Python versions."""

import datetime as dt

from kvshift.plans import change_jobs, migration_jobs, stream_jobs
from kvshift.plans.profiles import Profile
from kvshift.sinks.keyed_table import KeyedTable
from kvshift.streaming.export_stream import MAX_GROUPS, migrate_export_stream, resumable_migration
from kvshift.streaming.stuck_requests import stuck_requests, watch_requests
from tests.test_changes import DDL, T0, _item


def _record(event, key, seq, hours, state="OPEN", name="MODIFY", image=None):
    at = T0 + dt.timedelta(hours=hours)
    return (event, "s", seq, name, at, at, f'{{"TenantIdTransactionId":{{"s":"{key}"}}}}', image or (None if name == "REMOVE" else _item(key, seq, state)))


# Made-up changes in three deliveries: late ones, repeats, a removal and an image cut short.
DELIVERED = [
    [_record("a1", "A", 1, 0), _record("b1", "B", 1, 0, "COMPLETE"), _record("c1", "C", 1, 0), _record("d1", "D", 1, 1, "COMPLETE ")],
    [_record("a3", "A", 3, 40), _record("c2", "C", 2, 30, name="REMOVE"), _record("a1", "A", 1, 0), _record("d2", "D", 2, 20, image='{"state"')],
    [_record("a2", "A", 2, 20), _record("a3", "A", 3, 40), _record("e1", "E", 1, 65)],
]


def expected(rows):
    records = {r[0]: r for r in rows}.values()
    now, found = max(r[4] for r in records), {}
    records = sorted((r for r in records if r[7] != '{"state"'), key=lambda r: (r[6], r[2]))
    for r, after in zip(records, [*records[1:], None]):
        changed = after[4] if after and after[6] == r[6] else None
        if r[3] != "REMOVE" and '"s":"COMPLETE"' not in r[7] and (changed or now) - r[4] > dt.timedelta(hours=24):
            found[r[0]] = (r[4], changed)
    return found


def test_flags_are_current_after_every_delivery(spark, tmp_path):
    seen, flags = [], []
    for rows in DELIVERED:
        seen += rows
        spark.createDataFrame(rows, DDL).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        for _ in range(2):  # the second run finds nothing new
            watch_requests(spark, f"{tmp_path}/landed", f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
        found = stuck_requests(spark, f"{tmp_path}/state").collect()
        flags.append({r.event_id: (r.stuck_since, r.changed_at) for r in found})
        assert len(found) == len(flags[-1]) and flags[-1] == expected(seen)
    assert "a1" in flags[1] and "a1" not in flags[2]  # withdrawn by the late a2


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_streamed_migration_equals_the_batch_migration(spark, sf_small):
    streamed = stream_jobs.stream_migrate_export_files(spark, sf_small)
    batch = migration_jobs.migrate_snapshot_final_profile(spark, sf_small)
    assert _rows(streamed, "request_id", "item_json") == _rows(batch, "request_id", "item_json")


def test_streamed_changes_equal_one_upsert(spark, sf_small):
    columns = ["request_id", "version", "state", "source", "item_json"]
    streamed = stream_jobs.stream_apply_change_records(spark, sf_small)
    assert _rows(streamed, *columns) == _rows(change_jobs.apply_change_records_upsert(spark, sf_small), *columns)


def _export(spark, n):
    """Made-up export lines, one file each."""
    return spark.createDataFrame([(f"f{i:03d}", 1, _item(f"K{i}", 1)) for i in range(n)], "file_name string, line_no bigint, line string")


def test_small_files_share_a_micro_batch(spark, tmp_path):
    _export(spark, 6).repartition(3).write.parquet(f"{tmp_path}/landed")
    folders = [f"{tmp_path}/{name}" for name in ("landed", "target", "quarantine", "checkpoint")]
    migrate_export_stream(spark, *folders, Profile("final"), None).awaitTermination()
    table = KeyedTable(spark, folders[1])
    assert table.committed_inputs() == {"epoch-0"} and table.current().count() == 6


def test_groups_of_files_grow_with_their_number(spark, tmp_path):
    n = 40 * MAX_GROUPS
    table = resumable_migration(spark, _export(spark, n), f"{tmp_path}/target", f"{tmp_path}/quarantine", Profile("final"), None, stop_after_batches=1)
    assert table.committed_inputs() == {f"f{i:03d}" for i in range(40)}
