"""Sizing and census reports over the snapshot, the manifest and free text.

All aggregations are partial (combined map-side before the shuffle), so a heavily skewed tenant or
use case costs one pre-aggregated row per task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.plans import snapshot as snap
from kvshift.plans.snapshot_jobs import explode_document_metadata
from kvshift.session import cut_lineage
from kvshift.sinks.flags import flag_run
from kvshift.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy; rank error is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


# Reference SQL (DuckDB) of the exact reports, appended to snap.LATEST_ITEMS_SQL.
STATE_COUNTS_BY_USE_CASE_SQL = """
SELECT use_case_id, state, count(*) AS n_items FROM latest GROUP BY ALL
"""

DOCUMENTS_PER_ITEM_HISTOGRAM_SQL = """
SELECT CASE WHEN json_type(line, '$.results.l') = 'ARRAY'
            THEN CAST(json_array_length(line, '$.results.l') AS INTEGER) END AS n_documents,
       count(*) AS n_items
FROM latest GROUP BY ALL
"""

ITEM_SIZE_BY_USE_CASE_SQL = """
SELECT use_case_id, count(*) AS n_items, CAST(sum(strlen(line)) AS BIGINT) AS total_bytes,
       CAST(max(strlen(line)) AS BIGINT) AS max_bytes, sum(strlen(line)) / count(*) AS mean_bytes
FROM latest GROUP BY ALL
"""

ITEMS_PER_TENANT_MONTH_SQL = """
SELECT split_part(request_key, ':', 1) AS tenant, strftime(epoch_ms(last_updated), '%Y-%m') AS month,
       count(*) AS n_items
FROM latest GROUP BY ALL
"""

VALIDATE_EXPORT_FILES_SQL = """
, found AS (
  SELECT file_name, count(*) AS lines_found, sum(strlen(line) + 1) AS bytes_found
  FROM kv_export_lines GROUP BY file_name
), joined AS (
  SELECT coalesce(m.file_name, f.file_name) AS file_name, m.items_declared, m.bytes_written AS bytes_declared,
         CAST(coalesce(f.lines_found, 0) AS BIGINT) AS lines_found,
         CAST(coalesce(f.bytes_found, 0) AS BIGINT) AS bytes_found, m.file_name IS NOT NULL AS listed
  FROM export_manifest m FULL OUTER JOIN found f ON m.file_name = f.file_name
)
SELECT file_name, items_declared, bytes_declared, lines_found, bytes_found,
  CASE WHEN NOT listed THEN 'unlisted' WHEN lines_found = 0 THEN 'missing'
       WHEN lines_found < items_declared THEN 'short' WHEN lines_found > items_declared THEN 'long'
       WHEN bytes_declared IS NOT NULL AND bytes_declared <> bytes_found THEN 'bytes_differ'
       ELSE 'ok' END AS status
FROM joined
"""

WORD_COUNT_DOCUMENTS_SQL = """
, words AS (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents)
SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word
"""


def tenant_of(key: F.Column) -> F.Column:
    """Tenant of a key: its text up to, not including, the first ':' (the whole key without one)."""
    return F.substring_index(key, ":", 1)


def state_counts_by_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        snap.latest(spark, data_dir)
        .groupBy("use_case_id", "state")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def documents_per_item_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        snap.latest(spark, data_dir)
        .groupBy(F.col("n_documents").cast("int").alias("n_documents"))
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def item_size_by_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    size = F.octet_length("line").cast("bigint")
    return (
        snap.latest(spark, data_dir)
        .groupBy("use_case_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum(size).alias("total_bytes"),
            F.max(size).alias("max_bytes"),
        )
        .withColumn("mean_bytes", F.col("total_bytes") / F.col("n_items"))
    )


def approx_item_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    size = F.octet_length("line").cast("bigint")
    q = F.percentile_approx(size, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        snap.latest(spark, data_dir)
        .groupBy("use_case_id")
        .agg(F.count(F.lit(1)).alias("n_items"), q.alias("q"))
        .select("use_case_id", "n_items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_keys_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = snap.classified_lines(spark, data_dir).filter(F.col("reason").isNull())
    return valid.groupBy(tenant_of(F.col("request_key")).alias("tenant")).agg(
        F.approx_count_distinct("request_key", DISTINCT_RSD).cast("double").alias("distinct_keys")
    )


def items_per_tenant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    # Whole days since 1970, so that the month is a UTC month in any session time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("last_updated") / 86_400_000).cast("int"))
    month = F.date_format(day, "yyyy-MM")
    return (
        snap.latest(spark, data_dir)
        .groupBy(tenant_of(F.col("request_key")).alias("tenant"), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def documents_by_marketplace_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct items per (marketplace, invoice type), nulls as their own group.

    Distinct items are counted in two partial aggregations (per group and key, then per group)
    rather than with a distinct set per group.
    """
    docs = explode_document_metadata(spark, data_dir)
    per_item = docs.groupBy("marketplace_id", "invoice_type", "request_key").agg(F.count(F.lit(1)).alias("n"))
    return per_item.groupBy("marketplace_id", "invoice_type").agg(
        F.sum("n").cast("bigint").alias("n_documents"), F.count(F.lit(1)).alias("n_items")
    )


def file_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file against its manifest entry: lost, unlisted, short, long or resized files."""
    lines = snap.export_lines(spark, data_dir)
    found = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_found"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes_found"),
    )
    manifest = read_table(spark, data_dir, "export_manifest").select(
        "file_name", "items_declared", F.col("bytes_written").alias("bytes_declared"), F.lit(True).alias("_listed")
    )
    joined = manifest.join(found, "file_name", "full_outer")
    lines_found = F.coalesce(F.col("lines_found"), F.lit(0)).cast("bigint")
    bytes_found = F.coalesce(F.col("bytes_found"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(lines_found == 0, F.lit("missing"))
        .when(lines_found < F.col("items_declared"), F.lit("short"))
        .when(lines_found > F.col("items_declared"), F.lit("long"))
        .when(F.col("bytes_declared").isNotNull() & (F.col("bytes_declared") != bytes_found), F.lit("bytes_differ"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name", "items_declared", "bytes_declared",
        lines_found.alias("lines_found"), bytes_found.alias("bytes_found"), status.alias("status"),
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file against its manifest entry; a file that is not as listed flags the run."""
    files = cut_lineage(file_statuses(spark, data_dir))
    flag_run(files.where("status <> 'ok'"), "export-files")
    return files


def word_count(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each word of a text column, splitting on runs of ASCII whitespace."""
    words = df.select(F.explode(F.split(F.col(column), "[ \\t\\n\\r\\f]+")).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "documents").select("text"), "text")
