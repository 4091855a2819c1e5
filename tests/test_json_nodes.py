"""The node walk against a plain Python walk of the same JSON lines."""

import json
from collections import defaultdict

import pandas as pd
import pytest

from kvshift.operators.json_nodes import WALKED_LINES, infer_union_schema, tag_conflict_paths, text_function

TAGS = {"s", "n", "m", "l"}


def _kind(value):
    if isinstance(value, dict):
        return "empty_object" if not value else None
    if isinstance(value, list):
        return "empty_array" if not value else None
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def _walk(value, path, out):
    if path:
        tag = next(iter(value)) if isinstance(value, dict) and len(value) == 1 and next(iter(value)) in TAGS else None
        out.append((path, _kind(value), tag))
    if isinstance(value, dict):
        for key, child in value.items():
            _walk(child, key if not path else f"{path}.{key}", out)
    elif isinstance(value, list):
        for child in value:
            _walk(child, f"{path}[]", out)


def _objects(texts):
    for text in texts:
        try:
            value = json.loads(text) if text is not None else None
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def brute_union_schema(texts):
    counts = defaultdict(int)
    for value in _objects(texts):
        nodes = []
        _walk(value, "", nodes)
        for path, leaf in {(p, k) for p, k, _ in nodes if k is not None}:
            counts[(path, leaf)] += 1
    return dict(counts)


def brute_tag_conflicts(texts):
    tags, lines = defaultdict(set), defaultdict(int)
    for value in _objects(texts):
        nodes = []
        _walk(value, "", nodes)
        seen = defaultdict(set)
        for path, _, tag in nodes:
            if tag is not None:
                seen[path].add(tag)
        for path, found in seen.items():
            tags[path] |= found
            lines[path] += 1
    return {p: (sorted(t), lines[p]) for p, t in tags.items() if len(t) >= 2}


# Made-up lines for the test: nesting, empty containers, tag drift, escaped quotes and brackets
# inside strings, non-object and broken lines.
ODD_LINES = [
    '{"a":{"s":"x"},"b":{"l":[{"m":{"c":{"n":"1"}}},{"m":{}}]},"e":{"l":[]}}',
    '{"a":{"n":"2"},"b":{"l":[[{"s":"]]}}\\"{"}]]},"z":null,"t":true,"f":1.5}',
    '{"a":{"m":{"deep":{"l":[{"l":[{"m":{"x":{"s":"y"}}}]}]}}}}',
    "[1, 2, 3]",
    '"just a string"',
    "{broken",
    "{}",
    None,
]


def test_a_very_deep_line_is_walked_whole(spark):
    deep = '{"a":' + '{"b":' * 300 + "[]" + "}" * 301
    rows = infer_union_schema(spark.createDataFrame([(deep,), ('{"a":"x"}',)], "line string")).collect()
    assert {(r.path, r.leaf, r.n_lines) for r in rows} == {("a", "string", 1), ("a" + ".b" * 300, "empty_array", 1)}


def test_union_schema_and_tag_conflicts_on_made_up_lines(spark):
    lines = spark.createDataFrame([(t,) for t in ODD_LINES], "line string")
    got = {(r.path, r.leaf): r.n_lines for r in infer_union_schema(lines).collect()}
    assert got == brute_union_schema(ODD_LINES)
    conflicts = {r.path: (list(r.tags), r.n_lines) for r in tag_conflict_paths(lines).collect()}
    assert conflicts == brute_tag_conflicts(ODD_LINES)
    assert conflicts["a"] == (["m", "n", "s"], 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_union_schema_and_tag_conflicts_on_export(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/kv_export_lines.parquet")
    texts = [r.line for r in lines.select("line").collect()]
    got = {(r.path, r.leaf): r.n_lines for r in infer_union_schema(lines).collect()}
    assert got == brute_union_schema(texts)
    conflicts = {r.path: (list(r.tags), r.n_lines) for r in tag_conflict_paths(lines).collect()}
    assert conflicts == brute_tag_conflicts(texts)


def test_converted_texts_are_handed_on_in_parts(spark):
    texts = ["a", None, "b"] * WALKED_LINES
    parts = list(text_function(str.upper).func(iter([pd.Series(texts)])))
    assert max(map(len, parts)) <= WALKED_LINES
    assert [t for part in parts for t in part] == ["A", None, "B"] * WALKED_LINES
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").coalesce(1)
    assert all(r.u == (r.t and r.t.upper()) for r in rows.select("t", text_function(str.upper)("t").alias("u")).collect())
