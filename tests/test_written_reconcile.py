"""Reconciliation of written migration output against the planned items."""
from kvshift.plans import snapshot as snap
from kvshift.plans.migration_jobs import reconcile_migrated_snapshot


def test_final_migration_reconciles_with_latest_items(spark, sf_small):
    report = reconcile_migrated_snapshot(spark, sf_small).collect()
    assert len(report) == 1
    row = report[0]
    n_keys = snap.latest(spark, sf_small).select("request_key").distinct().count()
    assert row["ok"] is True
    assert row["expected_rows"] == row["actual_rows"] == row["n_match"] == n_keys
    assert row["n_mismatch"] == row["n_missing"] == row["n_unexpected"] == row["n_duplicate"] == 0


def test_null_pattern_report_matches_written_folders(spark, sf_small):
    from kvshift.plans.migration_jobs import migration_null_pattern_report, migrate_snapshot_script_profile

    report = migration_null_pattern_report(spark, sf_small).collect()
    assert report and all(r["ok"] for r in report)
    assert len({r["null_pattern"] for r in report}) == len(report)
    n_keys = snap.latest(spark, sf_small).select("request_key").distinct().count()
    assert sum(r["expected_rows"] for r in report) == sum(r["written_rows"] for r in report) == n_keys
    written = migrate_snapshot_script_profile(spark, sf_small).groupBy("null_pattern").count().collect()
    assert {r["null_pattern"]: r["count"] for r in written} == {r["null_pattern"]: r["written_rows"] for r in report}


def test_typed_json_round_trip_keeps_empty_and_absent(spark, sf_small):
    from kvshift.plans.migration_jobs import read_typed_json_round_trip

    row = read_typed_json_round_trip(spark, sf_small).first()
    n_keys = snap.latest(spark, sf_small).select("request_key").distinct().count()
    assert row["ok"] is True
    assert row["expected_rows"] == row["actual_rows"] == row["n_match"] == n_keys


def test_read_typed_json_distinguishes_empty_from_absent(spark, tmp_path):
    from kvshift.sources.typed_json import read_typed_json

    path = str(tmp_path / "items")
    # Made-up items: one with an empty map and an empty list, one lacking both.
    lines = ['{"k":{"s":"a"},"t":{"m":{}},"l":{"l":[]}}', '{"k":{"s":"b"}}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    schema = "k struct<s:string>, t struct<m:struct<>>, l struct<l:array<string>>"
    rows = {r["k"]["s"]: r for r in read_typed_json(spark, path, schema).collect()}
    assert rows["a"]["t"] is not None and rows["a"]["t"]["m"] is not None
    assert rows["a"]["l"]["l"] == []
    assert rows["b"]["t"] is None and rows["b"]["l"] is None
    inferred = read_typed_json(spark, path)
    assert inferred.schema.simpleString() == "struct<k:struct<s:string>,l:struct<l:array<string>>,t:struct<m:struct<>>>"
    assert {r["k"]["s"]: r["t"] is None for r in inferred.collect()} == {"a": False, "b": True}


def test_union_schema_resolves_conflicts(spark):
    from kvshift.operators.json_nodes import infer_union_schema
    from kvshift.sources.typed_json import schema_from_union

    # Made-up lines: a list empty on one line and of objects on another, a map empty on one line,
    # a member that is a number on one line and text on another, and one that is a list or a map.
    lines = [
        '{"a":{"l":[]},"b":{"m":{}},"c":1,"d":[1],"e":true}',
        '{"a":{"l":[{"m":{"x":{"s":"1"}}}]},"b":{"m":{"y":{"n":"2"}}},"c":"z","d":{"q":1},"e":false}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    schema = schema_from_union(infer_union_schema(df))
    assert schema.simpleString() == (
        "struct<a:struct<l:array<struct<m:struct<x:struct<s:string>>>>>,"
        "b:struct<m:struct<y:struct<n:string>>>,c:string,d:string,e:boolean>"
    )


def test_pattern_of_lacking_attributes_takes_one_scan(spark):
    from kvshift.plans.migration_jobs import with_lacking_pattern

    # Made-up lines: absent, null and empty attributes, one inside another attribute, and one that is no text Unicode allows.
    lines = {
        "{}": 7, '{"a":null,"b":{}}': 5, '{"a":{"s":null},"b":"","c":[]}': 0, '{"x":{"a":{"s":"1"}},"c":0}': 3,
        '{"a":{"s":"\\u00e9"},"b":false}': 4, '{"a":{"s":"\\ud800"},"c":{"n":"1"}}': 2,
    }
    items = spark.createDataFrame([(i, line) for i, line in enumerate(lines)] + [(9, None)], "id int, line string")
    found = with_lacking_pattern(items, [("a", 0), ("b", 1), ("c", 2)])
    assert found.columns == ["id", "line", "pattern"]
    assert {r.line: r.pattern for r in found.collect()} == lines | {None: 7}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("json_tuple(") == 1 and "get_json_object(" not in plan
    assert {r.pattern for r in with_lacking_pattern(items, []).collect()} == {0}
