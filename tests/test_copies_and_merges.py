"""Masked copies, flat tables, retention and daily merges against plain Python on whole tables."""

import datetime as dt
import hashlib
import json
import re
from collections import Counter, defaultdict

import pytest

from kvshift.functions.item_forms import mask_item, table_rows
from kvshift.plans import change_jobs, copy_jobs, daily_jobs
from kvshift.plans.migration_jobs import migrate_snapshot_final_profile
from kvshift.sinks.keyed_table import KeyedTable
from tests.test_states_and_files import item_of, latest_items, read

OPEN = """useCaseId state DOCUMENT_DOMAIN MIME_TYPE storageType marketplaceId marketplaceTimeZone invoiceCreationDate
    invoiceDate invoiceType Flavor documentType groupIdDomain domain source""".split()
DIGITS = re.compile(r"[0-9]+")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def strings(value, path=()):
    """Every string value with the names and list positions that lead to it."""
    if isinstance(value, (dict, list)):
        for step, child in value.items() if isinstance(value, dict) else enumerate(value):
            yield from strings(child, (*path, step))
    elif isinstance(value, str):
        yield path, value


def masked(path, text):
    stays = text == "" or path[-1] == "n" and re.fullmatch(r"-?\d+(\.\d+)?", text, re.A) or path[-1] == "s" and path[-2:-1] and path[-2] in OPEN
    return text if stays else hashlib.sha256(f"rehearsal:{text}".encode()).hexdigest()


def test_masked_export(spark, folder):
    got = defaultdict(list)
    for r in copy_jobs.mask_export_for_rehearsal(spark, folder).collect():
        got[r.file_name, r.line_no].append(r.masked_json)
    for row in read(folder, "kv_export_lines"):
        item, reason = item_of(row["line"])
        if reason == "not_json":
            assert (row["file_name"], row["line_no"]) not in got
            continue
        text = got[row["file_name"], row["line_no"]].pop()
        assert list(strings(json.loads(text))) == [(path, masked(path, s)) for path, s in strings(item)]
        assert item_of(text)[1] == reason
    assert not any(got.values())


def test_masking_keeps_what_is_no_identifier():
    # A made-up item; its strings stand in for identifiers.
    item = {"state": {"s": "NEW", "n": "-1.5"}, "a": {"n": "1.", "s": ""}, "l": ["x", 1.50, None, True], "source": {"l": [{"s": "x"}]}}
    x, dot = (hashlib.sha256(f"rehearsal:{t}".encode()).hexdigest() for t in ("x", "1."))
    want = {"state": {"s": "NEW", "n": "-1.5"}, "a": {"n": dot, "s": ""}, "l": [x, 1.5, None, True], "source": {"l": [{"s": x}]}}
    assert json.loads(mask_item(json.dumps(item), "rehearsal")) == want
    assert mask_item('"x"', "rehearsal") is None


def test_flat_rows_of_an_odd_item():
    # A made-up item with empty, nested and untagged values and a dot in a name.
    item = {
        "a.b": {"m": {"c": {"n": "1"}, "d": {"l": []}, "e": {"m": {}}}}, "plain": 5, "none": {"s": None},
        "L": {"l": [{"m": {"x": {"s": "y"}, "in": {"m": {"deep": {"l": [{"s": "z"}, {"m": {}}]}}}}}, {"l": [{"s": "kept"}]}]},
    }
    assert {(t, p): json.loads(row) for t, p, row in table_rows(item)} == {
        ("requests", ""): {"a\\.b.c": "1", "a\\.b.d": {"l": []}, "a\\.b.e": {"m": {}}, "plain": 5, "none": {"s": None}},
        ("L", "0"): {"x": "y"}, ("L", "1"): {"value": {"l": [{"s": "kept"}]}},
        ("L.in.deep", "0.0"): {"value": "z"}, ("L.in.deep", "0.1"): {"value": {"m": {}}},
    }


def test_flat_tables_hold_every_value_once(spark, folder):
    rows = copy_jobs.split_items_into_tables(spark, folder).collect()
    assert len({(r.table_name, r.request_id, r.position) for r in rows}) == len(rows)
    got = defaultdict(Counter)
    for r in rows:
        lists = [] if r.table_name == "requests" else [r.table_name]
        for name, value in json.loads(r.row_json).items():
            if isinstance(value, str):
                got[r.request_id][".".join([*lists, *([] if lists and name == "value" else [name])]), r.position, value] += 1
    for r in migrate_snapshot_final_profile(spark, folder).collect():
        want = Counter()
        for path, text in strings(json.loads(r.item_json)):
            # Names and tags alternate, but for list positions, which a tag follows.
            names, steps, tag_next = [], [], False
            for step in path:
                if isinstance(step, int):
                    steps.append(str(step))
                    tag_next = True
                elif tag_next:
                    tag_next = False
                else:
                    names.append(step)
                    tag_next = True
            want[".".join(names), ".".join(steps), text] += 1
        assert got.pop(r.request_id) == want
    assert not got


def test_retention_schedule(spark, folder):
    ends, requests = defaultdict(list), defaultdict(set)
    for key, (_, item) in latest_items(folder).items():
        for document in item.get("results", {}).get("l") or []:
            members = document.get("m", {})
            for entry in [members.get("storageAttributes"), *(members.get("storageAttributesList", {}).get("l") or [])]:
                inner = (entry or {}).get("m", {})
                name = inner.get("storageTypeSpecificAttributes", {}).get("m", {}).get("DOCUMENT_ID", {}).get("s")
                if name is not None:
                    date, days = (inner.get(m, {}).get("n") or "" for m in ("storageDate", "retentionPeriodInDays"))
                    known = DIGITS.fullmatch(date) and DIGITS.fullmatch(days)
                    ms = int(date) + int(days) * 86_400_000 if known else None
                    ends[name].append(ms if known and ms < 253_402_300_800_000 else None)
                    requests[name].add(key)
    start, epoch = dt.datetime(2020, 5, 28, 16, 8), dt.datetime(1970, 1, 1)
    want = {}
    for name, all_ends in ends.items():
        end = None if None in all_ends else epoch + dt.timedelta(milliseconds=max(all_ends))
        want[name] = (end, len(requests[name]), end is not None and end <= start)
    got = copy_jobs.document_retention_schedule(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_storage_entries_that_never_end(spark):
    # Made-up storage entries: without a period, with words for digits, beyond any calendar, and shared by a list.
    place = {"storageTypeSpecificAttributes": {"m": {"DOCUMENT_ID": {"s": "d"}}}}
    entry = lambda date, days: {"m": place | {"storageDate": {"n": date}} | ({"retentionPeriodInDays": {"n": days}} if days else {})}
    cases = [("1000", "1"), ("1000", None), ("1000", "one"), ("1000", "9" * 18), ("9" * 40, "1"), ("0", "2932896"), ("0", "2932897")]
    line = json.dumps({"results": {"l": [{"m": {"storageAttributesList": {"l": [entry(*c) for c in cases] + [{"s": "x"}]}}}, {"m": {}}, {"s": "y"}]}})
    rows = spark.createDataFrame([(line,), ("{}",), (None,)], "line string")
    found = [tuple(e) for r in rows.select(copy_jobs.storage_entries(rows.line)).collect() for e in r[0] if e[0]]
    assert found == [("d", ms) for ms in (86_401_000, None, None, None, None, 253_402_214_400_000, None)]


def test_effects_of_several_merges_in_one_pass(spark):
    # Made-up changes: late ones, a removal of a missing key, records without effect and a record without a key.
    table = spark.createDataFrame([("a", None, False), ("b", None, False), ("c", 4, True)], "request_key string, seq bigint, deleted boolean")
    batches = {
        "1": [("a", 5, False), ("a", 3, True), ("b", 2, True), ("x", 1, True), (None, 7, False)],
        "2": [("a", 4, True), ("b", 1, False), ("c", 3, False), ("d", 8, False), ("d", 8, True)],
        "3": [("a", 6, True), ("b", 9, False), ("c", 5, False), ("d", 9, False), (None, 6, True)],
    }
    changes = [(batch, *row) for batch, rows in batches.items() for row in rows]
    columns = "batch string, request_key string, seq bigint, deleted boolean"
    without_effect = [("2", "x", 20, False), ("3", "new", 20, False), ("4", "d", 20, False)]
    got = daily_jobs.merge_effects(table, spark.createDataFrame(changes + without_effect, columns), spark.createDataFrame(changes, columns))
    assert got == {
        "": {"inserted": 2, "unchanged": 1},
        "1": {"updated": 1, "deleted": 1, "unchanged": 1, "inserted": 1},
        "2": {"unchanged": 4, "inserted": 1},
        "3": {"deleted": 1, "inserted": 2, "updated": 1, "unchanged": 2},
        "4": {"unchanged": 1},
    }
    none = daily_jobs.merge_effects(table.limit(0), spark.createDataFrame([], columns), spark.createDataFrame([], columns))
    assert none == {}


def test_daily_merges(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    records = {r["event_id"]: r for r in read(folder, "kv_change_lines")}.values()
    days = defaultdict(list)
    for r in records:
        days[r["arrived_at"].date()].append(r)
    state = {key: (-1, True) for key in latest_items(folder)}
    want = []
    for day in sorted(days):
        before = dict(state)
        keys = set()
        for r in days[day]:
            key = json.loads(r["keys_json"])["TenantIdTransactionId"]["s"]
            keys.add(key)
            removed = r["event_name"] == "REMOVE"
            if removed or item_of(r["new_image"])[1] is None:
                state[key] = max(state.get(key, (-2, False)), (r["sequence_number"], not removed))
        there = lambda states, key: states.get(key, (0, False))[1]
        effects = Counter(
            "i" if there(state, k) and not there(before, k) else "d" if there(before, k) and not there(state, k)
            else "u" if there(state, k) and state[k] != before[k] else "same" for k in keys
        )
        want.append((day, effects["i"], effects["u"], effects["d"], effects["same"], sum(p for _, p in state.values())))
    reads, standing = [], KeyedTable.standing
    monkeypatch.setattr(KeyedTable, "standing", lambda table: reads.append(table) or standing(table))
    table, report = daily_jobs.merge_by_day(spark, folder)
    # The table is read for all reports at once and for the final count, not once a day.
    assert report == want and len(reads) == 2
    items = lambda rows, key: {(r[key], r["version"], r["state"], r["item_json"]) for r in rows.collect()}
    merged = items(table.current(), "request_key")
    assert merged == items(change_jobs.apply_change_records_upsert(spark, folder), "request_id")
    # The last day merged again, under its old name and under a new one, changes nothing.
    last = change_jobs.distinct_records_by_key(change_jobs._records(spark, folder)).where(f"to_date(arrived_at) = '{want[-1][0]}'")
    profile = daily_jobs.snap.profile(spark, folder, "final")
    for name, version in ((f"changes-{want[-1][0]}", 0), ("again", 1)):
        at = table.last_version()
        assert set(daily_jobs.merge_batch(table, last, name, profile)) == {"unchanged"}
        assert table.last_version() == at + version and items(table.current(), "request_key") == merged
