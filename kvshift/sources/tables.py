"""Loading the raw tables a migration works from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``.

    With ``spread``, a table that splits into fewer tasks than the cluster has cores (a single file
    with one row group, say) is dealt round-robin over all cores before any row-wise parsing, so
    the parsing is not confined to one task.  Large inputs split into many tasks and are left alone.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_small_input(df) if spread else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin repartition ``df`` to the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def collect_config(df: DataFrame, limit: int = 10_000) -> list:
    """Collect a small configuration table (rules, column contracts) to the driver.

    Configuration is bounded by design; a table beyond ``limit`` rows is refused instead of being
    pulled through the driver.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"configuration table has more than {limit} rows")
    return rows
