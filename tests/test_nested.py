"""Nested reshaping operators on small made-up items."""

import json

import pytest
from pyspark.sql import functions as F

from kvshift.functions.tagged import concat_attributes, decode_attributes, encode_attributes, null_pattern_id
from kvshift.operators.nested import drop_nested, keep_nested, rename_columns, rename_nested, split_path, widen_void_types, wrap_struct


def test_split_path():
    assert split_path("l[].m") == ["l", "[]", "m"]
    assert split_path("a[][]") == ["a", "[]", "[]"]
    assert split_path("") == []


def test_rename_columns_all_at_once_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = rename_columns(df, {"a": "b", "b": "c", "zzz": "y"})
    assert out.columns == ["b", "c"]
    assert out.first() == (1, 2)


def test_rename_columns_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})


DOCS = "results struct<l:array<struct<m:struct<x:struct<s:string>,annulled:struct<s:string>,v:struct<l:array<void>>>>>>"


def test_rename_nested_whole_names_at_one_level(spark):
    df = spark.createDataFrame([], DOCS).unionByName(
        spark.createDataFrame([('{"l":[{"m":{"x":{"s":"1"},"annulled":{"s":"k"},"v":{"l":[]}}},{"m":{}}]}',)], "j string")
        .select(F.from_json("j", DOCS.split(" ", 1)[1]).alias("results"))
    )
    out = rename_nested(df, "results", {"x": "y", "ann": "zzz"}, "l[].m")
    element = out.schema["results"].dataType["l"].dataType.elementType["m"].dataType
    assert element.fieldNames() == ["y", "annulled", "v"]
    assert str(element["v"].dataType["l"].dataType.elementType) == "StringType()"
    got = json.loads(out.select(F.to_json("results")).first()[0])
    assert got == {"l": [{"m": {"y": {"s": "1"}, "annulled": {"s": "k"}, "v": {"l": []}}}, {"m": {}}]}
    back = rename_nested(out, "results", {"y": "x"}, "l[].m")
    assert back.schema["results"].dataType["l"].dataType.elementType["m"].dataType.fieldNames() == ["x", "annulled", "v"]


def test_widen_void_types(spark):
    df = spark.createDataFrame([('{"v":{"l":[]}}',)], "j string").select(F.from_json("j", "v struct<l:array<void>>").alias("c"))
    out = widen_void_types(df, "c")
    assert out.schema["c"].dataType["v"].dataType["l"].dataType.elementType.typeName() == "string"
    assert out.first()[0]["v"]["l"] == []


def test_wrap_struct_keeps_null_and_wraps_empty(spark):
    ddl = "w struct<m:struct<a:struct<s:string>>>"
    df = spark.createDataFrame(
        [('{"w":{"m":{"a":{"s":"1"}}}}',), ('{"w":{"m":{}}}',), ("{}",)], "j string"
    ).select(F.from_json("j", ddl).alias("r")).select("r.*")
    out = wrap_struct(df, "w", ["m", "generateInvoiceGraph"])
    got = [r[0] for r in out.select(F.to_json("w")).collect()]
    assert got == ['{"m":{"generateInvoiceGraph":{"m":{"a":{"s":"1"}}}}}', '{"m":{"generateInvoiceGraph":{"m":{}}}}', None]


def test_drop_and_keep_nested(spark):
    df = spark.createDataFrame(
        [('{"l":[{"m":{"x":{"s":"1"},"annulled":{"s":"k"}}},{"m":{}}]}',), ('{"l":[]}',), (None,)], "j string"
    ).select(F.from_json("j", DOCS.split(" ", 1)[1]).alias("results"))
    dropped = drop_nested(df, "results", "l[].m", ["x", "missing"])
    assert [r[0] for r in dropped.select(F.to_json("results")).collect()] == [
        '{"l":[{"m":{"annulled":{"s":"k"}}},{"m":{}}]}', '{"l":[]}', None,
    ]
    kept = keep_nested(df, "results", "l[].m", ["x", "absent"])
    assert [r[0] for r in kept.select(F.to_json("results")).collect()] == [
        '{"l":[{"m":{"x":{"s":"1"}}},{"m":{}}]}', '{"l":[]}', None,
    ]
    assert drop_nested(df, "results", "no.such[].path", ["x"]).schema == df.schema


def test_concat_attributes_and_missing_part_raises(spark):
    df = spark.createDataFrame([(("INVC",), ("10",))], "u struct<s:string>, v struct<n:string>")
    assert concat_attributes(df, "u", [("u", "s"), ("v", "n")]).first()["u"]["s"] == "INVC:10"
    bad = spark.createDataFrame([(("INVC",), None)], "u struct<s:string>, v struct<n:string>")
    with pytest.raises(Exception):
        concat_attributes(bad, "u", [("u", "s"), ("v", "n")]).collect()


ITEM = (
    "version struct<n:string>, name struct<s:string>, "
    "m struct<m:struct<s:struct<s:string>, e:struct<m:struct<>>, l:struct<l:array<struct<s:string>>>>>"
)


def test_decode_then_encode_restores_items(spark):
    # made-up item whose map has members named like tags (s, l), which must stay names
    text = '{"version":{"n":"7"},"name":{"s":"x"},"m":{"m":{"s":{"s":"inner"},"e":{"m":{}},"l":{"l":[{"s":"a"},{"s":""}]}}}}'
    df = spark.createDataFrame([(text,)], "j string").select(F.from_json("j", ITEM).alias("r")).select("r.*")
    decoded = decode_attributes(df)
    assert json.loads(decoded.select(F.to_json(F.struct(*decoded.columns))).first()[0]) == {
        "version": "7", "name": "x", "m": {"s": "inner", "e": {}, "l": ["a", ""]},
    }
    encoded = encode_attributes(decoded)
    assert json.loads(encoded.select(F.to_json(F.struct(*encoded.columns))).first()[0]) == json.loads(text)


def test_null_pattern_id(spark):
    df = spark.createDataFrame([("a", None, ""), (None, None, None), ("a", "b", "c")], "x string, y string, z string")
    got = [r[0] for r in df.select(null_pattern_id([("x", 0), ("y", 1), ("z", 2)])).collect()]
    assert got == [2, 7, 0]
