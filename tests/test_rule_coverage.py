"""Rename rule coverage against a Python count over the latest items' raw lines."""

import json

import pytest

from kvshift.plans import snapshot as snap
from kvshift.plans.snapshot_jobs import rename_rule_coverage


def brute(lines, rules):
    items = [json.loads(x) for x in lines]
    out = {}
    for profile, scope, old in rules:
        if scope == "top":
            out[(profile, scope, old)] = (sum(old in it for it in items), None)
            continue
        n_items = n_docs = 0
        for it in items:
            results = it.get("results")
            docs = results.get("l") if isinstance(results, dict) else None
            hits = sum(1 for d in docs or [] if isinstance(d, dict) and old in (d.get("m") or {}))
            n_docs += hits
            n_items += hits > 0
        out[(profile, scope, old)] = (n_items, n_docs)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coverage_matches_python_count(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = rename_rule_coverage(spark, data_dir).collect()
    rules = spark.read.parquet(f"{data_dir}/rename_rules.parquet").filter("action = 'rename'")
    keys = [(r["profile"], r["scope"], r["old_name"]) for r in rules.collect()]
    assert len(got) == len(set(keys))
    lines = [r["line"] for r in snap.latest(spark, data_dir).select("line").collect()]
    expected = brute(lines, set(keys))
    assert {(r["profile"], r["scope"], r["old_name"]): (r["n_items"], r["n_documents"]) for r in got} == expected
    assert any(n > 0 for n, _ in expected.values())
