"""Change-log operators against brute-force versions on small made-up change records."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from kvshift.operators.overtaking import overtaking_counts
from kvshift.plans.change_jobs import change_rows, resolve_final_items, snapshot_rows
from kvshift.sinks.keyed_table import KeyedTable
from kvshift.sources.changes import change_records, distinct_records_by_key
from kvshift.streaming.change_stream import hourly_change_counts_stream, latest_counts

DDL = "event_id string, shard_id string, sequence_number bigint, event_name string, created_at timestamp, arrived_at timestamp, keys_json string, new_image string"
T0 = dt.datetime(2020, 6, 1)


def _item(key, version, state="OPEN"):
    return (
        f'{{"TenantIdTransactionId":{{"s":"{key}"}},"useCaseId":{{"s":"U"}},"version":{{"n":"{version}"}},'
        f'"lastUpdatedDate":{{"n":"1"}},"state":{{"s":"{state}"}}}}'
    )


def _change(eid, seq, name, key, arrive_minutes, image=None):
    return (eid, "s", seq, name, T0, T0 + dt.timedelta(minutes=arrive_minutes), f'{{"TenantIdTransactionId":{{"s":"{key}"}}}}', image)


# Made-up change log: repeats, late arrivals, a removal, an invalid image.
CHANGES = [
    _change("e1", 1, "MODIFY", "A", 5, _item("A", 2)),
    _change("e2", 2, "MODIFY", "A", 1, _item("A", 3)),
    _change("e2", 2, "MODIFY", "A", 1, _item("A", 3)),
    _change("e3", 3, "MODIFY", "A", 3, _item("A", 4)),
    _change("e4", 1, "REMOVE", "B", 2),
    _change("e5", 1, "INSERT", "C", 2, _item("C", 1)),
    _change("e6", 2, "MODIFY", "C", 3, '{"broken"'),
    _change("e7", 1, "INSERT", "D", 9, _item("D", 1)),
    _change("e8", 2, "REMOVE", "D", 1),
]
SNAPSHOT = [_item("A", 1), _item("B", 1), _item("E", 5)]


def brute_force_late(records):
    out = {}
    seen = {}
    for r in records:
        seen[r[0]] = r
    recs = list(seen.values())
    for r in recs:
        n = sum(1 for q in recs if q[6] == r[6] and q[2] > r[2] and q[5] < r[5])
        if n:
            out[r[0]] = n
    return out


def test_late_records_match_brute_force(spark):
    recs = spark.createDataFrame(CHANGES, DDL)
    distinct = distinct_records_by_key(change_records(recs)).withColumn("arrived_us", F.unix_micros("arrived_at"))
    assert distinct.count() == 8
    for group_limit, blocks in [(100_000, 512), (1, 2)]:
        counts = overtaking_counts(distinct, "request_key", "sequence_number", "arrived_us", "event_id", group_limit, blocks)
        got = {r["event_id"]: r["n_overtaking"] for r in counts.filter("n_overtaking > 0").collect()}
        assert got == brute_force_late(CHANGES)


def test_final_state_equals_sequential_replay(spark):
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(SNAPSHOT)], "file_name string, line_no bigint, line string")
    recs = change_records(spark.createDataFrame(CHANGES, DDL))
    final = resolve_final_items(snapshot_rows(lines), change_rows(recs)).filter(~F.col("deleted"))
    got = {r["request_key"]: (r["version"], r["source"]) for r in final.collect()}
    # sequential replay by hand: A ends at version 4, B removed, C inserted (broken modify skipped),
    # D inserted then removed, E untouched
    assert got == {"A": (4, "change"), "C": (1, "change"), "E": (5, "snapshot")}


def test_keyed_table_merge_is_idempotent(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kvshift-test-") + "/t")
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(SNAPSHOT)], "file_name string, line_no bigint, line string")
    rows = snapshot_rows(lines).withColumn("item_json", F.lit(None).cast("string"))
    table.merge(rows, ["snapshot"])
    changes = change_rows(change_records(spark.createDataFrame(CHANGES, DDL))).withColumn("item_json", F.lit(None).cast("string"))
    table.merge(changes, ["changes"])
    first = sorted(tuple(r) for r in table.current().select("request_key", "version", "source").collect())
    table.merge(changes, ["changes-again"])
    second = sorted(tuple(r) for r in table.current().select("request_key", "version", "source").collect())
    assert first == second == [("A", 4, "change"), ("C", 1, "change"), ("E", 5, "snapshot")]
    assert table.committed_inputs() == {"snapshot", "changes", "changes-again"}


def test_hourly_counts_do_not_depend_on_file_order(spark):
    # Made-up changes, ten a file, each file ten days older than the one stored before it; one event is delivered twice.
    run = tempfile.mkdtemp()
    for part in range(4):
        at = T0 - dt.timedelta(days=10 * part)
        rows = [(f"e{part}-{i}", "s", i, "MODIFY", at, at, "{}", None) for i in range(10)] + [("e0-0", "s", 0, "MODIFY", T0, T0, "{}", None)]
        spark.createDataFrame(rows, DDL).coalesce(1).write.mode("append").parquet(f"{run}/changes")
    for _ in range(2):
        hourly_change_counts_stream(spark, f"{run}/changes", f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    found = {r.hour: r.n_events for r in latest_counts(spark, f"{run}/counts").collect()}
    assert found == {T0 - dt.timedelta(days=10 * part): 10 for part in range(4)}


def _row(key, seq, text, deleted=False):
    return (key, seq, None, None, text, deleted, "change", seq, "A", text)


def _table_rows(spark, rows):
    from kvshift.sinks.keyed_table import ROW_DDL

    return spark.createDataFrame(rows, ROW_DDL)


def test_a_small_merge_leaves_other_buckets_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    table.merge(_table_rows(spark, [_row(f"k{i}", 1, "old") for i in range(500)]), ["first"])
    before = table.buckets()
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    table.merge(_table_rows(spark, [_row("k7", 2, "new"), _row("k8", 2, None, deleted=True)]), ["second"])
    changed = [b for b, folders in table.buckets().items() if folders != before.get(b)]
    assert 1 <= len(changed) <= 2
    assert {p: p.stat().st_mtime_ns for p in files} == files
    assert len(list(tmp_path.rglob("*.parquet"))) - len(files) == len(changed)
    found = {r.request_key: r.line for r in table.current().collect()}
    assert len(found) == 499 and found["k7"] == "new" and "k8" not in found


def test_many_merges_keep_the_number_of_folders_bounded(spark, tmp_path, monkeypatch):
    from kvshift.sinks import keyed_table

    monkeypatch.setattr(keyed_table, "MAX_DELTAS", 2)
    table = KeyedTable(spark, str(tmp_path / "t"))
    for seq in [1, 5, 3, 4, 2]:  # late changes among them
        table.merge(_table_rows(spark, [_row("a", seq, f"a{seq}"), _row(f"b{seq}", seq, "b")]), [str(seq)])
        assert max(len(folders) for folders in table.buckets().values()) <= 2
    table.merge(_table_rows(spark, [_row("a", 3, "a3")]), ["again"])
    assert {r.request_key: r.line for r in table.current().collect()} == {"a": "a5"} | {f"b{i}": "b" for i in range(1, 6)}
    assert table.committed_inputs() == {"1", "2", "3", "4", "5", "again"}


def test_only_the_row_that_counts_for_a_key_is_completed(spark, tmp_path):
    seen = []

    def complete(rows):
        seen.extend(sorted((r.request_key, r.seq) for r in rows.collect()))
        return rows.withColumn("item_json", F.concat(F.lit("new "), "line"))

    table = KeyedTable(spark, str(tmp_path / "t"))
    updates = _table_rows(spark, [_row("a", 1, "a1"), _row("a", 2, "a2"), _row("b", 3, "b3"), _row("b", 3, "b3")]).drop("item_json")
    table.merge(updates, ["first"], complete)
    assert seen == [("a", 2), ("b", 3)]
    assert {r.request_key: r.item_json for r in table.current().collect()} == {"a": "new a2", "b": "new b3"}
