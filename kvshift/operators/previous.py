"""Positions and neighbours of rows within their key, in a given order, without gathering a key whole.

A window over a key sorts all its rows in one task.  Here all rows are dealt by range of (key, order), so a
task holds a bounded run of rows whatever the keys: a large key spans many tasks.  Windows within each
run answer all rows but those at its ends; these take their answer from one summary row per key and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvshift.session import cut_lineage


def with_neighbours(
    rows: DataFrame, key: str, order: list[str], value: str, position: str, before: str, after: str, runs: int | None = None
) -> DataFrame:
    """``rows`` with their ``position`` in their key from 1, and ``value`` of the rows just ``before`` and ``after``.

    ``order`` must order the rows of a key totally.  The first row of a key has null before it, the last has
    null after it.  Rows with a null key form no group and get nulls.  ``runs`` sets the number of ranges.
    """
    dealt = rows.repartitionByRange(runs, key, *order) if runs else rows.repartitionByRange(key, *order)
    # Where a range ends depends on a sample of the rows, so the ranges are saved before they are read twice.
    placed = cut_lineage(dealt.withColumn("_run", F.spark_partition_id()))
    in_run = Window.partitionBy(key, "_run").orderBy(*order)
    runs_of_key = Window.partitionBy(key).orderBy("_run")
    ends = placed.where(F.col(key).isNotNull()).groupBy(key, "_run").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(value), F.struct(*order)).alias("_first"),
        F.max_by(F.struct(value), F.struct(*order)).alias("_last"),
    ).select(
        key, "_run", "_n",
        F.coalesce(F.sum("_n").over(runs_of_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_passed"),
        F.lag("_last").over(runs_of_key).alias("_left"),
        F.lead("_first").over(runs_of_key).alias("_right"),
    )
    numbered = placed.withColumns(
        {"_i": F.row_number().over(in_run), "_b": F.lag(value).over(in_run), "_a": F.lead(value).over(in_run)}
    )
    return numbered.join(ends, [key, "_run"], "left").select(
        *rows.columns,
        (F.col("_passed") + F.col("_i")).alias(position),
        F.when(F.col("_i") == 1, F.col(f"_left.{value}")).when(F.col("_n").isNotNull(), F.col("_b")).alias(before),
        F.when(F.col("_i") == F.col("_n"), F.col(f"_right.{value}")).when(F.col("_n").isNotNull(), F.col("_a")).alias(after),
    )


def with_previous(rows: DataFrame, key: str, order: list[str], value: str, out: str, runs: int | None = None) -> DataFrame:
    """``rows`` with column ``out``: ``value`` of the row just before, within ``key``, by ``order``."""
    return with_neighbours(rows, key, order, value, "_position", out, "_after", runs).drop("_position", "_after")
