"""Both migration profiles end to end on made-up export lines, and the shape of their plans."""

import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from kvshift.plans.migrate import migrate_items, plan_contract_output, plan_sparse_output, run_migration
from kvshift.plans.profiles import Profile, TargetContract
from kvshift.sources.export import classify_lines, parse_items

SCRIPT_DOCS = {
    "documentExchangeDetailsDO": "documentExchangeDetailsList",
    "rawDataStorageDetailsList": "rawDocumentDetailsList",
    "documentConsumers": "documentConsumerList",
    "storageAttributes": "storageAttributes",
    "documentIdentifiers": "documentIdentifierList",
    "storageAttributesList": "generatedDocumentDetailsList",
    "otherAttributes": "documentTags",
}
TOP = {
    "TenantIdTransactionId": "RequestId", "version": "Version", "state": "RequestState",
    "workflowId": "WorkflowIdentifierMap", "lastUpdatedDate": "LastUpdatedTime",
    "useCaseId": "UsecaseIdAndVersion", "results": "DocumentMetadataList",
}
SCRIPT = Profile("script", TOP, SCRIPT_DOCS, keep_unlisted=False)
FINAL = Profile("final", TOP, {k: v for k, v in SCRIPT_DOCS.items() if k != "storageAttributes"}, ("storageAttributes",))
CONTRACT = TargetContract(
    ("RequestId", "UsecaseIdAndVersion", "Version", "LastUpdatedTime", "RequestState", "DocumentMetadataList", "WorkflowIdentifierMap"),
    (("index1", 0), ("index2", 1), ("index3", 2), ("index4", 3), ("updateMetadataApprovalMap", 4)),
)

# Made-up items: a nested one, one with an empty workflow, one without a workflow.
GOLDEN_IN = [
    '{"TenantIdTransactionId":{"s":"T:a%3A1"},"useCaseId":{"s":"Sale"},"version":{"n":"3"},"lastUpdatedDate":{"n":"1000"},"state":{"s":"COMPLETE"},"results":{"l":[{"m":{"storageAttributes":{"m":{"storageType":{"s":"FILE"}}},"storageAttributesList":{"l":[{"m":{"storageType":{"s":"FILE"}}}]},"otherAttributes":{"m":{"itemNames":{"s":"{A:\\"pen\\"}"}}},"documentExchangeDetailsDO":{"m":{}},"rawDataStorageDetailsList":{"l":[]},"documentConsumers":{"l":[{"m":{"domain":{"s":"buyer"},"id":{"s":"7"}}}]},"documentIdentifiers":{"l":[]}}}]},"workflowId":{"m":{"workId":{"s":"w1"}}},"index1":{"s":"i1"}}',
    '{"TenantIdTransactionId":{"s":"T:2"},"useCaseId":{"s":"Refund"},"version":{"n":"10"},"lastUpdatedDate":{"n":"2000"},"state":{"s":"PROCESSING"},"results":{"l":[]},"workflowId":{"m":{}},"index4":{"s":""}}',
    '{"TenantIdTransactionId":{"s":"T:3"},"useCaseId":{"s":"Sale"},"version":{"n":"1"},"lastUpdatedDate":{"n":"3000"},"state":{"s":"PROCESSING"},"results":{"l":[]}}',
]
GOLDEN_FINAL = [
    {"RequestId": {"s": "T:a%3A1"}, "UsecaseIdAndVersion": {"s": "Sale:3"}, "Version": {"n": "3"}, "LastUpdatedTime": {"n": "1000"}, "RequestState": {"s": "COMPLETE"}, "DocumentMetadataList": {"l": [{"m": {"generatedDocumentDetailsList": {"l": [{"m": {"storageType": {"s": "FILE"}}}]}, "documentTags": {"m": {"itemNames": {"s": '{A:"pen"}'}}}, "documentExchangeDetailsList": {"m": {}}, "rawDocumentDetailsList": {"l": []}, "documentConsumerList": {"l": [{"m": {"domain": {"s": "buyer"}, "id": {"s": "7"}}}]}, "documentIdentifierList": {"l": []}}}]}, "WorkflowIdentifierMap": {"m": {"generateInvoiceGraph": {"m": {"workId": {"s": "w1"}}}}}, "index1": {"s": "i1"}},
    {"RequestId": {"s": "T:2"}, "UsecaseIdAndVersion": {"s": "Refund:10"}, "Version": {"n": "10"}, "LastUpdatedTime": {"n": "2000"}, "RequestState": {"s": "PROCESSING"}, "DocumentMetadataList": {"l": []}, "WorkflowIdentifierMap": {"m": {"generateInvoiceGraph": {"m": {}}}}, "index4": {"s": ""}},
    {"RequestId": {"s": "T:3"}, "UsecaseIdAndVersion": {"s": "Sale:1"}, "Version": {"n": "1"}, "LastUpdatedTime": {"n": "3000"}, "RequestState": {"s": "PROCESSING"}, "DocumentMetadataList": {"l": []}},
]
GOLDEN_SCRIPT_2 = {"RequestId": {"s": "T:2"}, "UsecaseIdAndVersion": {"s": "Refund:10"}, "Version": {"n": "10"}, "LastUpdatedTime": {"n": "2000"}, "RequestState": {"s": "PROCESSING"}, "DocumentMetadataList": {"l": []}, "WorkflowIdentifierMap": {"m": {"generateInvoiceGraph": {"m": {"clientId": None, "instructionId": None, "objectId": None, "workId": None}}}}, "index4": {"s": ""}}


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")


def _run(spark, lines, profile, **kw):
    out = tempfile.mkdtemp(prefix="kvshift-test-") + "/out"
    return run_migration(spark, lines, out, profile, CONTRACT, **kw)


def _read_lines(path):
    rows = []
    for root, _, files in os.walk(path):
        for name in files:
            if name.startswith("part-"):
                with open(os.path.join(root, name), encoding="utf-8") as fh:
                    rows += [(root, line.rstrip("\n")) for line in fh if line.strip()]
    return rows


def test_final_profile_golden(spark):
    result = _run(spark, _lines(spark, GOLDEN_IN), FINAL)
    got = sorted((json.loads(t) for _, t in _read_lines(result.items_path)), key=lambda d: d["RequestId"]["s"])
    assert got == sorted(GOLDEN_FINAL, key=lambda d: d["RequestId"]["s"])
    assert _read_lines(result.quarantine_path) == []
    stages = {s["stage"]: s for s in result.stages}
    assert stages["read"]["rows_in"] == 3 and stages["write"]["rows_out"] == 3
    assert stages["write"]["null_mandatory"] == 1


def test_script_profile_golden_and_pattern_folders(spark):
    result = _run(spark, _lines(spark, GOLDEN_IN), SCRIPT)
    lines = _read_lines(result.items_path)
    by_key = {json.loads(t)["RequestId"]["s"]: (folder, t) for folder, t in lines}
    assert json.loads(by_key["T:2"][1]) == GOLDEN_SCRIPT_2
    assert by_key["T:a%3A1"][0].endswith("null_pattern=30")
    assert by_key["T:2"][0].endswith("null_pattern=23")
    assert by_key["T:3"][0].endswith("null_pattern=31")
    assert all('null,' not in t.split('"DocumentMetadataList"')[0] for _, t in lines)


def test_quarantine_and_latest_copy(spark):
    texts = GOLDEN_IN + [
        "",  # made-up junk lines
        '{"TenantIdTransactionId":{"s":"T:3"}',
        '{"TenantIdTransactionId":{"s":"T:9"},"useCaseId":{"s":"X"},"version":{"s":"1"},"lastUpdatedDate":{"n":"1"},"state":{"s":"A"}}',
        GOLDEN_IN[2].replace('"version":{"n":"1"}', '"version":{"n":"2"}'),
    ]
    result = _run(spark, _lines(spark, texts), FINAL)
    reasons = sorted(json.loads(t)["reason"] for _, t in _read_lines(result.quarantine_path))
    assert reasons == ["no_version", "not_json", "not_json"]
    items = {json.loads(t)["RequestId"]["s"]: json.loads(t) for _, t in _read_lines(result.items_path)}
    assert items["T:3"]["Version"] == {"n": "2"}
    assert len(items) == 3


def test_drop_states_is_exact(spark):
    texts = [GOLDEN_IN[0], GOLDEN_IN[1].replace("PROCESSING", "COMPLETE "), GOLDEN_IN[2].replace("PROCESSING", "complete")]
    result = _run(spark, _lines(spark, texts), FINAL, drop_states=("COMPLETE",))
    kept = sorted(json.loads(t)["RequestState"]["s"] for _, t in _read_lines(result.items_path))
    assert kept == ["COMPLETE ", "complete"]
    assert result.stages[1]["dropped_by_state"] == 1


def test_failing_stage_is_logged_and_raised(spark):
    out = tempfile.mkdtemp(prefix="kvshift-test-")
    lines = _lines(spark, GOLDEN_IN)
    try:
        run_migration(spark, lines, out, FINAL, CONTRACT)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert any("failed" in t for _, t in _read_lines(out + "/_stage_log"))


def test_migration_plan_has_no_shuffle_and_no_python(spark):
    items = parse_items(classify_lines(_lines(spark, GOLDEN_IN))).select("item.*")
    plan = migrate_items(items, FINAL)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"(^|\n)[ :+\-*]*Exchange ", plan)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_one_shuffle_for_the_whole_run(spark):
    plan = plan_contract_output(_lines(spark, GOLDEN_IN), SCRIPT, CONTRACT)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_each_line_is_parsed_once_however_it_is_filtered(spark, tmp_path):
    _lines(spark, GOLDEN_IN).write.parquet(str(tmp_path / "lines"))
    bad = classify_lines(spark.read.parquet(str(tmp_path / "lines"))).where("reason IS NOT NULL").select("file_name", "reason")
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_items_in_which_a_rename_collides_are_set_aside(spark):
    # Made-up items that already use a target name: at the top, and in a document.
    top = GOLDEN_IN[2][:-1] + ',"Version":{"n":"9"}}'
    document = GOLDEN_IN[0].replace('"documentIdentifiers":', '"documentTags":{"s":"x"},"documentIdentifiers":')
    for profile in (FINAL, SCRIPT):
        result = _run(spark, _lines(spark, [top, document, GOLDEN_IN[1]]), profile)
        assert [json.loads(t)["reason"] for _, t in _read_lines(result.quarantine_path)] == ["name_collision"] * 2
        assert [json.loads(t)["RequestId"]["s"] for _, t in _read_lines(result.items_path)] == ["T:2"]


def test_members_that_no_schema_names_arrive(spark):
    # Made-up members on every level, one of them null, and a text that looks like a null member.
    item = json.loads(GOLDEN_IN[0])
    item |= {"extra": {"m": {"deep": {"l": [{"n": "1"}]}}}, "index2": "plain", "gone": None}
    item["workflowId"]["m"]["extraStep"] = {"s": '","a":null,"'}
    document = item["results"]["l"][0]["m"]
    document |= {"extraList": {"l": []}, "noList": {"m": {"a": None, "b": {"s": ":null"}, "c": None}}}
    document["otherAttributes"]["m"]["extraTag"] = {"s": "\\"}
    document["storageAttributesList"]["l"][0]["m"]["extraPlace"] = {"s": "x"}
    result = _run(spark, _lines(spark, [json.dumps(item, separators=(",", ":"))]), FINAL)
    [(_, written)] = _read_lines(result.items_path)
    want = json.loads(json.dumps(GOLDEN_FINAL[0]))
    want |= {"extra": item["extra"], "index2": "plain"}
    want["WorkflowIdentifierMap"]["m"]["generateInvoiceGraph"] = item["workflowId"]
    target = want["DocumentMetadataList"]["l"][0]["m"]
    target |= {"extraList": {"l": []}, "noList": {"m": {"b": {"s": ":null"}}}}
    target["documentTags"] = document["otherAttributes"]
    target["generatedDocumentDetailsList"] = document["storageAttributesList"]
    assert json.loads(written) == want


def test_final_profile_takes_one_scan_and_one_shuffle(spark, tmp_path):
    _lines(spark, GOLDEN_IN).write.parquet(str(tmp_path / "lines"))
    planned = plan_sparse_output(spark.read.parquet(str(tmp_path / "lines")), FINAL, CONTRACT)
    plan = planned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan
