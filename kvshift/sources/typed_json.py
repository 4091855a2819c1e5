"""Scan of type-tagged JSON lines written by a migration (or any writer of the same form).

Absent attributes become NULL; ``{"m":{}}`` and ``{"l":[]}`` stay an empty struct and an empty
list, so empty and absent remain distinct after a round trip.  A line that does not fit the schema
fails the scan instead of silently turning into a row of nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType

from kvshift.sources.tables import collect_config

_SEGMENT = re.compile(r"\[\]|[^.\[\]]+")


class _Node:
    def __init__(self) -> None:
        self.members: dict[str, _Node] = {}
        self.element: _Node | None = None
        self.leaves: set[str] = set()

    def add(self, segments: list[str], leaf: str) -> None:
        if not segments:
            self.leaves.add(leaf)
            return
        head, rest = segments[0], segments[1:]
        if head == "[]":
            self.element = self.element or _Node()
            self.element.add(rest, leaf)
        else:
            self.members.setdefault(head, _Node()).add(rest, leaf)

    def data_type(self) -> DataType:
        scalars = self.leaves - {"empty_object", "empty_array", "null"}
        if self.members and not self.element and not scalars and "empty_array" not in self.leaves:
            return StructType([StructField(n, c.data_type()) for n, c in sorted(self.members.items())])
        if self.element and not self.members and not scalars and "empty_object" not in self.leaves:
            return ArrayType(self.element.data_type())
        if not self.members and not self.element:
            if self.leaves == {"empty_object"} or self.leaves == {"empty_object", "null"}:
                return StructType([])
            if self.leaves == {"empty_array"} or self.leaves == {"empty_array", "null"}:
                return ArrayType(StringType())
            if scalars == {"boolean"}:
                return BooleanType()
        # Numbers keep their text; a path that is an object on one line and a list or scalar on
        # another reads as the raw JSON text of its value.
        return StringType()


def schema_from_union(paths: DataFrame, limit: int = 100_000) -> StructType:
    """Struct type of the ``(path, leaf)`` rows of :func:`kvshift.operators.json_nodes.infer_union_schema`.

    The rows are one per distinct path and leaf kind, so they are brought to the driver under a
    size check.  Members are sorted by name; always-empty objects become empty structs and
    always-empty lists become lists of strings.
    """
    root = _Node()
    for row in collect_config(paths.select("path", "leaf").distinct(), limit):
        root.add(_SEGMENT.findall(row["path"]), row["leaf"])
    return StructType([StructField(n, c.data_type()) for n, c in sorted(root.members.items())])


def read_typed_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines under ``path`` with ``schema``; with no schema, the union schema of all
    lines is found first by walking every node (one extra pass), keeping always-empty maps and lists.
    """
    if schema is None:
        from kvshift.operators.json_nodes import infer_union_schema

        lines = spark.read.text(path).withColumnRenamed("value", "line")
        schema = schema_from_union(infer_union_schema(lines))
    return spark.read.option("mode", "FAILFAST").schema(schema).json(path)
