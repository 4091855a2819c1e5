"""JSON-lines sinks that keep empty values distinct from absent ones.

* nested-nulls rendering: null top-level columns are omitted, nested nulls are written as ``null``;
* sparse rendering: nulls are omitted at every depth;
* null-pattern layout: one folder per null pattern of the optional columns, in one write.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.functions.tagged import null_pattern_id


def render_nested_nulls(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row: top-level nulls omitted, nested nulls spelled out."""
    members = []
    for c in columns or df.columns:
        prefix = json.dumps(c) + ":"
        members.append(
            F.when(F.col(c).isNotNull(), F.concat(F.lit(prefix), F.to_json(F.col(c), {"ignoreNullFields": "false"})))
        )
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def write_json_nested_nulls(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.select(render_nested_nulls(df).alias("value")).write.mode(mode).text(path)


def write_json_sparse(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def write_by_null_pattern(
    df: DataFrame,
    path: str,
    optional: list[tuple[str, int]],
    render: Callable[[DataFrame], Column] = render_nested_nulls,
    mode: str = "errorifexists",
) -> None:
    """Write every row once, into the folder ``null_pattern=<p>`` of its own pattern.

    One partitioned write replaces one query per pattern; a pattern without rows gets no folder
    and no data file.
    """
    (
        df.select(render(df).alias("value"), null_pattern_id(optional).alias("null_pattern"))
        .write.mode(mode)
        .partitionBy("null_pattern")
        .text(path)
    )


def write_if_nonempty(df: DataFrame, writer: Callable[[DataFrame], None]) -> bool:
    """Run ``writer`` only when ``df`` has a row; an empty result is a success that writes nothing."""
    if df.isEmpty():
        return False
    writer(df)
    return True


def read_lines(spark: SparkSession, path: str, ddl: str = "value string") -> DataFrame:
    """Lines written under ``path`` with their partition columns; no rows if nothing was written there."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)
    names = {column.split()[0] for column in ddl.split(",")}
    # An empty partitioned output is a folder without partition columns.
    return lines if names <= set(lines.columns) else spark.createDataFrame([], ddl)
