"""Which lines count as items, on made-up lines; and outputs that turn out empty."""

from kvshift.operators.rules import resolve_rename_chains
from kvshift.plans import change_jobs, migration_jobs, report_jobs
from kvshift.sources.export import classify_lines

GOOD = '{"TenantIdTransactionId":{"s":"T:1"},"useCaseId":{"s":"u"},"version":{"n":"3"},"lastUpdatedDate":{"n":"1590962400000"},"state":{"s":"COMPLETE"}'


def test_a_valid_line_is_exactly_one_object_with_typed_members(spark):
    cases = {
        GOOD + "}": None,
        GOOD + ',"index1":"plain","results":{"l":"text"}}': None,
        GOOD + "} xyz": "not_json",
        GOOD + "}" + GOOD + "}": "not_json",
        GOOD.replace('"', "'") + "}": "not_json",
        "[]": "not_json",
        "": "not_json",
        GOOD.replace('{"n":"3"}', '{"n":3}') + "}": "no_version",
        GOOD.replace('"3"', '"3\\n"') + "}": "no_version",
        GOOD.replace('{"s":"u"}', '{"s":{}}') + "}": "no_use_case",
    }
    found = classify_lines(spark.createDataFrame([(line,) for line in cases], "line string"))
    assert {r.line: r.reason for r in found.collect()} == cases


def test_long_rename_chains_resolve(spark):
    rules = [("p", "top", "rename", f"n{i}", f"n{i + 1}") for i in range(120)]
    found = resolve_rename_chains(spark, spark.createDataFrame(rules, "profile string, scope string, action string, old_name string, new_name string"))
    assert found.where("old_name = 'n0'").first().final_name == "n120"


def test_nothing_to_migrate_gives_no_rows_and_months_are_utc(spark, sf_small, tmp_path):
    for name in ("rename_rules", "target_columns"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([("f", 1, GOOD + "}")], "file_name string, line_no bigint, line string").write.parquet(str(tmp_path / "kv_export_lines.parquet"))
    spark.read.parquet(f"{sf_small}/kv_change_lines.parquet").limit(0).write.parquet(str(tmp_path / "kv_change_lines.parquet"))
    assert migration_jobs.migrate_snapshot_final_drop_complete(spark, str(tmp_path)).count() == 0
    assert change_jobs.incremental_migrate_changed_items(spark, str(tmp_path)).count() == 0
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert [r.month for r in report_jobs.items_per_tenant_month(spark, str(tmp_path)).collect()] == ["2020-05"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
