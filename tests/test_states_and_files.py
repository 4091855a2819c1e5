"""Item histories, open requests, held-back files, lost lines and drift against plain Python on whole tables."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from kvshift.plans import change_jobs, history_jobs, migration_jobs, snapshot_jobs

DIGITS = re.compile(r"[0-9]+")


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def no_repeats(pairs):
    if len({k for k, _ in pairs}) < len(pairs):
        raise ValueError("a name occurs twice")
    return dict(pairs)


def item_of(text):
    """The item if a text is one, and the reason if not."""
    try:
        item = json.loads(text, object_pairs_hook=no_repeats)
    except (TypeError, ValueError):
        return None, "not_json"
    if not isinstance(item, dict):
        return None, "not_json"

    def string(name, tag):
        value = item.get(name)
        found = value.get(tag) if isinstance(value, dict) else None
        return found if isinstance(found, str) else None

    for name, tag, reason in [("TenantIdTransactionId", "s", "no_key"), ("useCaseId", "s", "no_use_case"), ("version", "n", "no_version"),
                              ("lastUpdatedDate", "n", "no_last_updated"), ("state", "s", "no_state")]:
        found = string(name, tag)
        if found is None or tag == "n" and not DIGITS.fullmatch(found):
            return item, reason
    return item, None


def rank(item, line):
    return int(item["version"]["n"]), int(item["lastUpdatedDate"]["n"]), line


def latest_items(folder, files=None):
    best = {}
    for row in read(folder, "kv_export_lines"):
        item, reason = item_of(row["line"])
        if reason is None and (files is None or row["file_name"] in files):
            key = item["TenantIdTransactionId"]["s"]
            best[key] = max(best.get(key, ((-1,), None)), (rank(item, row["line"]), item), key=lambda b: b[0])
    return {key: (order, item) for key, (order, item) in best.items()}


def changes_by_key(folder, until=None):
    """Distinct changes that take effect per key, in order: ``(sequence, created, item or None)``."""
    found = defaultdict(dict)
    for r in read(folder, "kv_change_lines"):
        if until is not None and r["created_at"] >= until:
            continue
        item, reason = (None, None) if r["event_name"] == "REMOVE" else item_of(r["new_image"])
        if reason is None:
            key = json.loads(r["keys_json"])["TenantIdTransactionId"]["s"]
            found[key][r["sequence_number"], r["event_id"]] = (r["created_at"], item)
    return {k: [(s, *c) for s, c in sorted(rows.items())] for k, rows in found.items()}


def naive(t):
    return t and t.replace(tzinfo=None)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_item_history(spark, folder):
    want, snapshot, changes = set(), latest_items(folder), changes_by_key(folder)
    for key in snapshot.keys() | changes.keys():
        states = [(None, snapshot[key][1])] if key in snapshot else []
        states += [(created, item) for _, created, item in changes.get(key, [])]
        revision = 0
        for i, (created, item) in enumerate(states):
            if item is not None:
                revision += 1
                end = states[i + 1][0] if i + 1 < len(states) else None
                want.add((key, revision, int(item["version"]["n"]), item["state"]["s"], naive(created), naive(end)))
    got = history_jobs.build_item_history(spark, folder)
    assert {tuple(r) for r in got.collect()} == want
    current = {(r.request_key, r.version, r.state) for r in got.where("valid_to IS NULL").collect()}
    assert current == {(r.request_id, r.version, r.state) for r in change_jobs.apply_change_records_upsert(spark, folder).collect()}


def test_open_requests_by_hour(spark, folder):
    snapshot = latest_items(folder)
    hours = sorted({r["created_at"].replace(minute=0, second=0, microsecond=0) for r in read(folder, "kv_change_lines")})
    got = {r.hour: (r.n_items, r.n_open) for r in history_jobs.open_requests_by_hour(spark, folder).collect()}
    assert set(got) == {naive(h) for h in hours}
    for hour in hours[:: max(1, len(hours) // 12)] + hours[-1:]:
        items = {k: item for k, (_, item) in snapshot.items()}
        items |= {k: rows[-1][2] for k, rows in changes_by_key(folder, hour + dt.timedelta(hours=1)).items()}
        states = [item["state"]["s"] for item in items.values() if item is not None]
        assert got[naive(hour)] == (len(states), sum(s != "COMPLETE" for s in states))


def test_files_that_differ_from_their_manifest_are_held_back(spark, folder):
    lines, declared = Counter(), {r["file_name"]: r for r in read(folder, "export_manifest")}
    size = Counter()
    for r in read(folder, "kv_export_lines"):
        lines[r["file_name"]] += 1
        size[r["file_name"]] += len(r["line"].encode()) + 1
    good = {f for f, r in declared.items() if 0 < lines[f] == r["items_declared"] and r["bytes_written"] in (None, size[f])}
    everywhere, verified = latest_items(folder), latest_items(folder, good)
    want = {k: "held" if k not in verified else "current" if verified[k][0] == order else "outdated" for k, (order, _) in everywhere.items()}
    got = migration_jobs.migrate_verified_files(spark, folder).collect()
    assert {r.request_id: r.status for r in got} == want and len(got) == len(want)
    for r in got:
        if r.item_json is not None:
            assert json.loads(r.item_json)["Version"] == verified[r.request_id][1]["version"]
    assert {r.request_id for r in got if r.item_json is None} == {k for k, s in want.items() if s == "held"}


def test_schema_drift(spark, folder):
    def tags(value, path):
        tag = next(iter(value)) if isinstance(value, dict) and len(value) == 1 and next(iter(value)) in "snml" else "other"
        yield path, tag
        inner = value[tag] if tag != "other" else None
        if tag == "m" and isinstance(inner, dict):
            for name, child in inner.items():
                yield from tags(child, f"{path}.m.{name}")
        if tag == "l" and isinstance(inner, list):
            for child in inner:
                yield from tags(child, f"{path}.l[]")

    counts = Counter()
    for row in read(folder, "kv_export_lines"):
        item, reason = item_of(row["line"])
        if reason != "not_json":
            counts.update({t for name, value in item.items() for t in tags(value, name)})
    got = {(r.path, r.tag): (r.status, r.n_lines) for r in snapshot_jobs.schema_drift_report(spark, folder).collect()}
    assert {k: n for k, (_, n) in got.items() if n} == dict(counts)
    assert got["version", "s"][0] == "retagged" if ("version", "s") in counts else True
    assert got["version", "n"][0] == "ok" and got.get(("ttlEpoch", "n"), ("undeclared",))[0] == "undeclared"
    assert all(status in ("ok", "unseen") for (path, tag), (status, _) in got.items() if (path, tag) == ("results.l[].m.otherAttributes.m.orderId", "s"))
