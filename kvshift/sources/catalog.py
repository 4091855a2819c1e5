"""Catalog tables: register an export snapshot by database and table name, and load it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvshift.session import shared_dir


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(spark: SparkSession, df: DataFrame, database: str, table: str) -> tuple[str, str]:
    """Write ``df`` as parquet under the shared folder and register it as ``database.table``."""
    root = f"{shared_dir(spark)}/catalog/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{root}'")
    path = f"{root}/{table}"
    df.write.mode("errorifexists").parquet(path)
    spark.catalog.createTable(f"{_quote(database)}.{_quote(table)}", path=path, source="parquet")
    return database, table


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Load a whole table by database and table name; a missing or unreadable table raises."""
    name = f"{_quote(database)}.{_quote(table)}"
    try:
        df = spark.table(name)
        df.schema
    except Exception as exc:
        raise RuntimeError(f"cannot read catalog table {database}.{table}: {exc}") from exc
    return df
