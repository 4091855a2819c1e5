"""Row and column selection on migrated items: contract projection, null patterns, state filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.functions.tagged import null_pattern_id


def select_contract(df: DataFrame, mandatory: list[str], optional: list[str]) -> DataFrame:
    """Project mandatory columns, then optional ones, dropping every other column.

    A mandatory column missing from the schema raises; an optional one is taken as all null.
    """
    missing = [c for c in mandatory if c not in df.columns]
    if missing:
        raise ValueError(f"mandatory columns missing from the schema: {missing}")
    optional_cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in optional]
    return df.select(*[F.col(c) for c in mandatory], *optional_cols)


def pattern_predicate(optional: list[tuple[str, int]], pattern: int) -> Column:
    """True exactly for rows whose null pattern is ``pattern``; plain null tests reach the scan."""
    terms = [F.col(c).isNull() if pattern >> b & 1 else F.col(c).isNotNull() for c, b in optional]
    pred = terms[0]
    for t in terms[1:]:
        pred = pred & t
    return pred


def filter_null_pattern(df: DataFrame, optional: list[tuple[str, int]], pattern: int) -> DataFrame:
    """Rows with exactly null pattern ``pattern``, without that pattern's absent optional columns."""
    absent = [c for c, b in optional if pattern >> b & 1]
    return df.filter(pattern_predicate(optional, pattern)).drop(*absent)


def exclude_null_pattern(df: DataFrame, optional: list[tuple[str, int]], pattern: int) -> DataFrame:
    """Rows that :func:`filter_null_pattern` does not select, with all columns.

    The predicate is never null, so the two parts split the input exactly.
    """
    return df.filter(~pattern_predicate(optional, pattern))


def drop_rows_by_state(df: DataFrame, column: Column | str, values: list[str]) -> DataFrame:
    """Drop rows whose state equals one of ``values`` exactly; a null state is kept."""
    c = F.col(column) if isinstance(column, str) else column
    return df.filter(~F.coalesce(c.isin(values), F.lit(False)))


def sql_over_view(spark: SparkSession, df: DataFrame, query: str, name: str = "items") -> DataFrame:
    """Expose ``df`` as the temporary view ``name`` and run ``query`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(query)



def null_pattern_counts(df: DataFrame, optional: list[tuple[str, int]]) -> DataFrame:
    """The null patterns that occur, with their row counts (partial aggregation before the shuffle)."""
    return df.groupBy(null_pattern_id(optional).alias("null_pattern")).agg(F.count(F.lit(1)).alias("n_items"))
