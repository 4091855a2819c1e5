"""Jobs on whole items against plain Python, with members on every level that no schema names."""

import json

import pytest

from kvshift.plans import history_jobs, migration_jobs as mj, snapshot_jobs as sj

TAGS = {"s", "n", "m", "l"}
NUMBERS = {"version", "lastUpdatedDate", "retentionPeriodInDays", "storageDate", "ttlEpoch"}
PATTERN = {"index1": 1, "index2": 2, "index3": 4, "index4": 8, "updateMetadataApprovalMap": 16}


def made_up_item(key, version="1", **more):
    storage = {"m": {"storageType": {"s": "FILE"}, "extraPlace": {"m": {"shelf": {"n": "1.50"}}}}}
    document = {
        "storageAttributes": storage, "storageAttributesList": {"l": [storage]},
        "otherAttributes": {"m": {"orderId": {"s": "o 1"}, "m": {"s": "a member called m"}, "extra.tag": {"s": '"},{'}}},
        "documentExchangeDetailsDO": {"m": {}}, "rawDataStorageDetailsList": {"l": []}, "extraList": {"l": [{"l": []}, {"s": ""}]},
    }
    return {
        "TenantIdTransactionId": {"s": key}, "useCaseId": {"s": "Sale:x"}, "version": {"n": version},
        "lastUpdatedDate": {"n": "1590962400000"}, "state": {"s": "COMPLETE"},
        "results": {"l": [{"m": document}, {"m": {}}]}, "workflowId": {"m": {"workId": {"s": "w"}, "extraStep": {"s": "é"}}},
        "index1": {"s": ""}, "ttlEpoch": {"n": "7"}, "extraTop": {"m": {"deep": {"l": [{"n": "1"}]}}},
    } | more


ITEMS = {
    "T:1": made_up_item("T:1"),
    "T:2": made_up_item("T:2", "12", results={"l": []}, workflowId={"m": {}}, index2={"s": "b"}),
}
BARE = {k: v for k, v in made_up_item("T:3").items() if k not in ("results", "workflowId", "index1")}
ITEMS["T:3"] = BARE


@pytest.fixture(scope="module")
def folder(spark, sf_small, tmp_path_factory):
    path = tmp_path_factory.mktemp("items")
    for name in ("rename_rules", "target_columns", "kv_change_lines"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (table.limit(0) if name == "kv_change_lines" else table).write.parquet(f"{path}/{name}.parquet")
    older = json.dumps(made_up_item("T:2", "3"))
    texts = [json.dumps(item, ensure_ascii=False) for item in ITEMS.values()] + [older, older]
    rows = [(f"f{i % 2}", i, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{path}/kv_export_lines.parquet")
    return str(path)


@pytest.fixture(scope="module")
def rules(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/rename_rules.parquet").collect()]


def renames(rules, profile, scope):
    return {r["old_name"]: r["new_name"] for r in rules if (r["profile"], r["scope"], r["action"]) == (profile, scope, "rename")}


def edited(results, edit):
    return results and {"l": [{"m": edit(d["m"])} for d in results["l"]]}


def migrated(item, rules, profile):
    names = renames(rules, profile, "results")
    dropped = {"storageAttributes"} if profile == "final" else set()
    item = item | {"useCaseId": {"s": f"{item['useCaseId']['s']}:{item['version']['n']}"}}
    if "workflowId" in item:
        item["workflowId"] = {"m": {"generateInvoiceGraph": item["workflowId"]}}
    if "results" in item:
        item["results"] = edited(item["results"], lambda m: {names.get(k, k): v for k, v in m.items() if k not in dropped})
    target = {renames(rules, profile, "top").get(k, k): v for k, v in item.items()}
    return target if profile == "final" else {k: v for k, v in target.items() if k not in ("ttlEpoch", "extraTop")}


def pattern(item):
    return sum(bit for name, bit in PATTERN.items() if name not in item)


def no_nulls(value):
    if isinstance(value, dict):
        return {k: no_nulls(v) for k, v in value.items() if v is not None}
    return [no_nulls(v) for v in value] if isinstance(value, list) else value


def untagged(value):
    [(tag, inner)] = value.items()
    if tag == "m":
        return {k: untagged(v) for k, v in inner.items()}
    return [untagged(v) for v in inner] if tag == "l" else inner


def leaves(value, path=""):
    if isinstance(value, dict) and value:
        return [x for k, v in value.items() for x in leaves(v, f"{path}.{k}" if path else k)]
    if isinstance(value, list) and value:
        return [x for i, v in enumerate(value) for x in leaves(v, f"{path}[{i}]")]
    return [(path, {"{}": "{}", "[]": "[]"}.get(str(value), value) if not isinstance(value, str) else value)]


def by_key(df, column, key=None):
    rows = {r[key or df.columns[0]]: r[column] for r in df.collect()}
    return {k: json.loads(v) if v is not None else None for k, v in rows.items()}


@pytest.mark.parametrize("job", [mj.migrate_snapshot_final_profile, mj.write_json_sparse_job])
def test_final_profile_keeps_every_member(spark, folder, rules, job):
    got = job(spark, folder)
    assert by_key(got, got.columns[-1]) == {k: migrated(v, rules, "final") for k, v in ITEMS.items()}


@pytest.mark.parametrize("job", [mj.migrate_snapshot_script_profile, mj.write_json_nested_nulls_job, mj.exclude_null_pattern_job])
def test_script_profile_keeps_every_member_of_its_columns(spark, folder, rules, job):
    got = job(spark, folder)
    want = {k: migrated(v, rules, "script") for k, v in ITEMS.items() if job is not mj.exclude_null_pattern_job or pattern(v) != 30}
    found = by_key(got, got.columns[-1])
    assert {k: no_nulls(v) for k, v in found.items()} == want
    assert all(v is not None for item in found.values() for v in item.values())
    if "null_pattern" in got.columns:
        assert {r.request_id: r.null_pattern for r in got.collect()} == {k: pattern(ITEMS[k]) for k in want}


def test_nested_nulls_are_spelled_out_for_members_of_other_items(spark, folder):
    written = by_key(mj.write_json_nested_nulls_job(spark, folder), "line_json")
    assert written["T:2"]["WorkflowIdentifierMap"]["m"]["generateInvoiceGraph"]["m"]["extraStep"] is None
    assert written["T:1"]["DocumentMetadataList"]["l"][1]["m"]["extraList"] is None


def test_single_steps_keep_every_member(spark, folder, rules):
    results = {k: v.get("results") for k, v in ITEMS.items()}
    names = renames(rules, "script", "results")
    keep = {r["old_name"] for r in rules if r["profile"] == "final_keep" and r["action"] == "keep"}
    renamed = by_key(sj.rename_nested_fields(spark, folder), "results_json")
    assert renamed == {k: edited(r, lambda m: {names.get(n, n): v for n, v in m.items()}) for k, r in results.items()}
    dropped = by_key(sj.drop_nested_storage_attributes(spark, folder), "results_json")
    assert dropped == {k: edited(r, lambda m: {n: v for n, v in m.items() if n != "storageAttributes"}) for k, r in results.items()}
    kept = by_key(sj.keep_nested_fields(spark, folder), "results_json")
    listed = {k: edited(r, lambda m: {n: v for n, v in m.items() if n in keep}) for k, r in results.items()}
    final_names = renames(rules, "final_keep", "results")
    assert not final_names and kept == listed
    workflows = by_key(sj.wrap_workflow_struct(spark, folder), "workflow_json")
    assert workflows == {k: v.get("workflowId") and {"m": {"generateInvoiceGraph": v["workflowId"]}} for k, v in ITEMS.items()}
    top = renames(rules, "script", "top")
    found = {r.request_key: r.top_members for r in sj.rename_top_level_columns(spark, folder).collect()}
    assert found == {k: sorted(top.get(n, n) for n in v) for k, v in ITEMS.items()}
    present = {r.request_id: (r.present_columns, r.n_unlisted) for r in sj.select_target_columns(spark, folder).collect()}
    assert present["T:3"] == (["RequestId", "UsecaseIdAndVersion", "Version", "LastUpdatedTime", "RequestState"], 2)


def test_tags_come_off_and_back_on(spark, folder):
    decoded = by_key(sj.decode_attributes_job(spark, folder), "decoded_json")
    assert decoded == {k: {n: untagged(v) for n, v in item.items()} for k, item in ITEMS.items()}
    encoded = by_key(sj.encode_attributes_job(spark, folder), "item_json")
    text = lambda item: json.dumps(item, sort_keys=True)
    # Only numbers at unlisted names lose their tag on the way.
    assert text(encoded["T:2"]) == text(ITEMS["T:2"]).replace('[{"n": "1"}]', '[{"s": "1"}]')


def test_leaves_are_found_at_every_depth(spark, folder):
    got = {(r.request_key, r.path, r.value) for r in sj.flatten_leaves_job(spark, folder).collect()}
    assert got == {(k, p, v) for k, item in ITEMS.items() for p, v in leaves(item)}


def test_checks_pass_a_correct_migration_and_find_a_lost_member(spark, folder, monkeypatch):
    report = mj.reconcile_migrated_snapshot(spark, folder).first()
    assert report.ok and report.n_match == 3
    assert {(r.status, r.pattern_ok) for r in mj.verify_written_output(spark, folder).collect()} == {("match", True)}
    fields = {r.path: (r.target_path, r.n_source, r.n_arrived) for r in mj.account_for_source_fields(spark, folder).collect()}
    place = "DocumentMetadataList.l[].m.generatedDocumentDetailsList.l[].m.extraPlace.m.shelf.n"
    assert fields["results.l[].m.storageAttributesList.l[].m.extraPlace.m.shelf.n"] == (place, 1, 1)
    assert fields["results.l[].m.storageAttributes.m.storageType.s"] == (None, 1, 0)
    assert fields["useCaseId.s"] == ("UsecaseIdAndVersion.s", 3, 3)
    read = mj.read_lines
    # A made-up fault: one member of one item is missing from what is read back.
    monkeypatch.setattr(mj, "read_lines", lambda *a: read(*a).selectExpr("""replace(value, '"extraStep":{"s":"é"},', '') AS value"""))
    assert mj.reconcile_migrated_snapshot(spark, folder).first().n_mismatch == 1
    with pytest.raises(RuntimeError, match="lost values"):
        mj.account_for_source_fields(spark, folder)


def test_catalog_rows_are_all_migrated(spark, folder, rules):
    got = mj.migrate_catalog_table(spark, folder).collect()
    assert sorted(r.request_id for r in got) == ["T:1", "T:2", "T:2", "T:2", "T:3"]
    newest = [r for r in got if '"Version":{"n":"12"}' in r.item_json]
    assert [(no_nulls(json.loads(r.item_json)), r.null_pattern) for r in newest] == [(migrated(ITEMS["T:2"], rules, "script"), 28)]


def test_a_missing_catalog_table_fails_the_run_and_writes_nothing(spark, folder, tmp_path):
    from kvshift.plans import snapshot as snap
    from kvshift.plans.migrate import run_catalog_migration

    args = snap.profile(spark, folder, "script"), snap.contract(spark, folder)
    with pytest.raises(RuntimeError, match="no_such_table"):
        run_catalog_migration(spark, "default", "no_such_table", str(tmp_path / "out"), *args)
    assert not (tmp_path / "out").exists()


def test_a_migration_can_be_rolled_back(spark, folder):
    rows = history_jobs.roll_back_migration(spark, folder)
    assert by_key(rows, "source_json") == ITEMS
    assert {r.is_exact for r in rows.collect()} == {True}
