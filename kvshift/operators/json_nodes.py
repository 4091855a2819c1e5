"""Walking arbitrary JSON lines node by node, for schema inference and drift detection.

A declared schema sees only the members it names; these operators see every node, however deep.  Each
task walks its lines and adds up, per path, the lines that have it; only these sums are shuffled.  Paths
join member names with ``.`` and write every list element as ``[]``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from kvshift.functions.json_trees import (
    ELEMENT, leaf_kind, leaves, member_places, nodes, parse_object, render, spell_out_nulls, tag_of, tagged_values,
)
from kvshift.sources.tables import collect_config

HELD_PATHS = 100_000
"""Distinct facts a task holds before it hands on their counts and starts anew."""

WALKED_LINES = 256
"""Lines whose leaves, or converted texts, a task holds at once."""


def text_function(convert: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """A column function that converts texts in Arrow batches; null stays null.

    The results are handed on in parts, so that a task never holds those of a whole batch of long texts.
    """

    def converted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for start in range(0, len(texts), WALKED_LINES):
                yield texts.iloc[start : start + WALKED_LINES].map(convert, na_action="ignore")

    return F.pandas_udf(converted, "string")


def count_facts(lines: DataFrame, facts: Callable[[dict], Iterable[tuple[str, str]]], line_col: str = "line") -> DataFrame:
    """``(path, kind, n_lines)``: for every fact, the number of object lines it holds for.

    Lines that are not one JSON object count nowhere.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def held() -> pa.RecordBatch:
            paths, kinds = zip(*counts) if counts else ((), ())
            return pa.record_batch(
                [pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(counts.values(), pa.int64())],
                names=["path", "kind", "n"],
            )

        for batch in batches:
            for text in batch.column(0):
                item = parse_object(text.as_py())
                if item is not None:
                    counts.update(set(facts(item)))
                if len(counts) > HELD_PATHS:
                    yield held()
                    counts.clear()
        yield held()

    found = lines.select(line_col).mapInArrow(walk, "path string, kind string, n bigint")
    return found.groupBy("path", "kind").agg(F.sum("n").alias("n_lines"))


def _leaf_kinds(item: dict) -> Iterator[tuple[str, str]]:
    return ((path, kind) for path, value in nodes(item) if (kind := leaf_kind(value)) is not None)


def _tags(item: dict) -> Iterator[tuple[str, str]]:
    for path, value in nodes(item):
        tag = tag_of(value)
        if tag is not None:
            yield path, tag
            yield path, "any"


def infer_union_schema(lines: DataFrame) -> DataFrame:
    """Distinct ``(path, leaf)`` pairs over all object lines, with the number of lines having each.

    ``leaf`` is string, number, boolean, null, empty_object or empty_array.  Leaves that are always empty
    maps or lists are kept, unlike in Spark's JSON inference.
    """
    return count_facts(lines, _leaf_kinds).withColumnRenamed("kind", "leaf")


def tag_conflict_paths(lines: DataFrame) -> DataFrame:
    """Paths whose tagged values carry two or more different tags across lines."""
    per_path = count_facts(lines, _tags).groupBy("path").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") != "any", F.col("kind")))).alias("tags"),
        F.max(F.when(F.col("kind") == "any", F.col("n_lines"))).alias("n_lines"),
    )
    return per_path.filter(F.size("tags") >= 2)


def found_tags(lines: DataFrame) -> DataFrame:
    """``(path, tag, n_lines)`` of all tagged values: attributes, members of maps and elements of lists."""
    return count_facts(lines, tagged_values).withColumnRenamed("kind", "tag")


def line_leaves(lines: DataFrame, line_col: str, key: str) -> DataFrame:
    """One row per leaf of each line: ``key, path, value``, with list positions written ``[i]`` from 0.

    Strings are given as they are, empty objects and lists as ``{}`` and ``[]``, others as JSON text.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WALKED_LINES):
                part = batch.slice(start, WALKED_LINES)
                rows = [
                    (k, path, value)
                    for k, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    for path, value in leaves(parse_object(text) or {})
                ]
                keys, paths, values = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch(
                    [pa.array(keys, batch.schema.field(0).type), pa.array(paths, pa.string()), pa.array(values, pa.string())],
                    names=[key, "path", "value"],
                )

    kept = lines.select(key, line_col)
    return kept.mapInArrow(walk, f"`{key}` {kept.schema[key].dataType.simpleString()}, path string, value string")


def known_members(lines: DataFrame, line_col: str = "line", limit: int = 100_000) -> dict:
    """All members that occur in the lines, as a tree of names.

    The tree is a schema, so it is brought to the driver, within a limit: items whose maps use data for
    names have no schema that could be written out.
    """
    known: dict = {}
    for row in collect_config(count_facts(lines, member_places, line_col).select("path"), limit):
        node = known
        for name in row["path"].split("\x00"):
            node = node.setdefault(name, {})
    return known


def merge_members(known: dict, dtype: DataType) -> dict:
    """The tree of :func:`known_members` with the members of a declared type added."""
    if isinstance(dtype, StructType):
        for field in dtype.fields:
            merge_members(known.setdefault(field.name, {}), field.dataType)
    elif isinstance(dtype, ArrayType):
        merge_members(known.setdefault(ELEMENT, {}), dtype.elementType)
    return known


def with_nested_nulls(text: Column, known: dict) -> Column:
    """JSON items with the members that their nested objects lack spelled out as null.

    No member is added at the top level, and none is ever taken away.
    """

    def filled(item: str) -> str:
        value = parse_object(item) or {}
        return render({name: spell_out_nulls(v, known.get(name, {})) for name, v in value.items()})

    return text_function(filled)(text)
