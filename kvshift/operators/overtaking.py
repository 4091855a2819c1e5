"""Counting, per record, the records of the same key that are later in order but arrived earlier.

For record r of key k: ``n_overtaking(r) = #{r' of k : order(r') > order(r) and arrival(r') < arrival(r)}``,
a two-dimensional dominance count within each key.

Keys with at most ``group_limit`` records are counted whole, one key per pandas group, with a
Fenwick tree over arrival ranks (O(n log n)).  Larger keys are never gathered into one group:
their records are cut into ``blocks`` order blocks and ``blocks`` arrival blocks at approximate
quantiles (value ranges, so both block numbers are monotone in their values), and the count splits
exactly into three parts that are each computed over bounded groups:

- r' in the same order block: a Fenwick count within the (key, order block) group;
- r' in a later order block and the same arrival block: a Fenwick count within the
  (key, arrival block) group, with the order block standing in for the order;
- r' in a later order block and an earlier arrival block: a sum over the key's
  ``blocks x blocks`` grid of cell counts, read from a suffix-prefix sum of that grid.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUT_DDL = "_id string, n_overtaking bigint"


def dominance_counts(order: np.ndarray, arrival: np.ndarray) -> np.ndarray:
    """For each i: how many j have ``order[j] > order[i]`` and ``arrival[j] < arrival[i]``."""
    n = len(order)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    ranks = pd.Series(arrival).rank(method="dense").astype(np.int64).to_numpy()
    size = int(ranks.max())
    tree = np.zeros(size + 1, dtype=np.int64)
    by_order = np.argsort(-order, kind="stable")
    counts = np.zeros(n, dtype=np.int64)
    i = 0
    while i < n:
        j = i
        while j < n and order[by_order[j]] == order[by_order[i]]:
            j += 1
        for k in by_order[i:j]:
            r, total = ranks[k] - 1, 0
            while r > 0:
                total += tree[r]
                r -= r & -r
            counts[k] = total
        for k in by_order[i:j]:
            r = ranks[k]
            while r <= size:
                tree[r] += 1
                r += r & -r
        i = j
    return counts


def _counts_by(order_col: str, arrival_col: str):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        n = dominance_counts(pdf[order_col].to_numpy(), pdf[arrival_col].to_numpy())
        return pd.DataFrame({"_id": pdf["_id"].to_numpy(), "n_overtaking": n})

    return count


def _grid_counts(blocks: int):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        grid = np.zeros((blocks, blocks), dtype=np.int64)
        np.add.at(grid, (pdf["_s"].to_numpy(), pdf["_a"].to_numpy()), pdf["_n"].to_numpy())
        later = np.zeros_like(grid)
        later[:-1] = np.cumsum(grid[::-1], axis=0)[::-1][1:]
        earlier = np.zeros_like(grid)
        earlier[:, 1:] = np.cumsum(later, axis=1)[:, :-1]
        out = pdf[["_key", "_s", "_a"]].copy()
        out["_n_grid"] = earlier[pdf["_s"].to_numpy(), pdf["_a"].to_numpy()]
        return out

    return count


def overtaking_counts(
    records: DataFrame,
    key: str,
    order: str,
    arrival: str,
    record_id: str,
    group_limit: int = 100_000,
    blocks: int = 512,
) -> DataFrame:
    """``(record_id, n_overtaking)``; ``order`` and ``arrival`` are numeric columns.

    Every record with a nonzero count is listed; a record of a small key none of whose records is
    overtaken is left out, so its count is zero.  ``record_id`` must be unique.  Records with a null key, order or arrival compare with nothing,
    as in SQL, so they count zero and are left out.  No group handed to Python holds more than
    ``group_limit`` records of a small key, about ``1/blocks`` of a large key, or ``blocks**2`` grid
    cells.
    """
    r = records.select(
        F.col(record_id).cast("string").alias("_id"),
        F.col(key).cast("string").alias("_key"),
        F.col(order).cast("long").alias("_o"),
        F.col(arrival).cast("long").alias("_t"),
    ).filter(F.col("_key").isNotNull() & F.col("_o").isNotNull() & F.col("_t").isNotNull())
    sizes = r.groupBy("_key").agg(F.count(F.lit(1)).alias("_size"))
    sized = r.join(sizes, "_key")
    small = sized.filter(F.col("_size") <= group_limit).drop("_size")
    large = sized.filter(F.col("_size") > group_limit).drop("_size")

    # A small key needs counting only when some record of it was overtaken at all: the earliest
    # arrival among its later records precedes its own.  Windows here hold one small key each.
    later = Window.partitionBy("_key").orderBy(F.col("_o").desc()).rangeBetween(Window.unboundedPreceding, -1)
    overtaken = F.coalesce(F.min("_t").over(later) < F.col("_t"), F.lit(False))
    key_overtaken = F.max(F.col("_overtaken").cast("int")).over(Window.partitionBy("_key"))
    candidates = (
        small.withColumn("_overtaken", overtaken).withColumn("_key_overtaken", key_overtaken)
        .filter(F.col("_key_overtaken") == 1).select("_id", "_key", "_o", "_t")
    )
    small_counts = candidates.groupBy("_key").applyInPandas(_counts_by("_o", "_t"), OUT_DDL)
    if sizes.filter(F.col("_size") > group_limit).isEmpty():
        return small_counts.withColumnRenamed("_id", record_id)

    cuts = [i / blocks for i in range(1, blocks)]
    bounds = large.groupBy("_key").agg(
        F.percentile_approx("_o", cuts, 100 * blocks).alias("_ob"),
        F.percentile_approx("_t", cuts, 100 * blocks).alias("_tb"),
    )
    placed = large.join(bounds, "_key").select(
        "_id", "_key", "_o", "_t",
        F.size(F.filter("_ob", lambda b: b < F.col("_o"))).alias("_s"),
        F.size(F.filter("_tb", lambda b: b < F.col("_t"))).alias("_a"),
    )
    same_order_block = placed.groupBy("_key", "_s").applyInPandas(_counts_by("_o", "_t"), OUT_DDL)
    same_arrival_block = placed.groupBy("_key", "_a").applyInPandas(_counts_by("_s", "_t"), OUT_DDL)
    cells = placed.groupBy("_key", "_s", "_a").agg(F.count(F.lit(1)).alias("_n"))
    grid = cells.groupBy("_key").applyInPandas(_grid_counts(blocks), "_key string, _s int, _a int, _n_grid bigint")
    large_counts = (
        placed.select("_id", "_key", "_s", "_a")
        .join(grid, ["_key", "_s", "_a"])
        .join(same_order_block.withColumnRenamed("n_overtaking", "_n1"), "_id")
        .join(same_arrival_block.withColumnRenamed("n_overtaking", "_n2"), "_id")
        .select("_id", (F.col("_n_grid") + F.col("_n1") + F.col("_n2")).alias("n_overtaking"))
    )
    return small_counts.unionByName(large_counts).withColumnRenamed("_id", record_id)
