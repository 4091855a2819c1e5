"""Document member census against a Python walk of the latest items' raw lines."""

import json
from collections import Counter

import pytest

from kvshift.plans import snapshot as snap
from kvshift.plans.snapshot_jobs import empty_vs_absent_census


def brute(lines):
    present, empty, n_docs = Counter(), Counter(), 0
    for line in lines:
        results = json.loads(line).get("results")
        docs = results.get("l") if isinstance(results, dict) else None
        for doc in docs or []:
            n_docs += 1
            members = doc.get("m") if isinstance(doc, dict) else None
            for name, value in (members or {}).items():
                present[name] += 1
                if value in ({"m": {}}, {"l": []}):
                    empty[name] += 1
    return {m: (present[m], empty[m], n_docs - present[m]) for m in present}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_census_matches_python_walk(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = empty_vs_absent_census(spark, data_dir)
    assert got.columns == ["member", "n_present", "n_empty", "n_absent"]
    result = {r["member"]: (r["n_present"], r["n_empty"], r["n_absent"]) for r in got.collect()}
    lines = [r["line"] for r in snap.latest(spark, data_dir).select("line").collect()]
    expected = brute(lines)
    assert expected
    assert result == expected
    assert len({p + a for p, _, a in result.values()}) == 1
