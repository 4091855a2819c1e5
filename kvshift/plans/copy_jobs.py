"""Jobs that hand items on in another form: masked, as flat linked tables, or as a list of documents to delete."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.functions.item_forms import mask_item, table_rows
from kvshift.functions.json_trees import parse_object
from kvshift.operators.json_nodes import WALKED_LINES, text_function
from kvshift.plans import snapshot as snap
from kvshift.plans.migration_jobs import migrate_snapshot_final_profile
from kvshift.session import new_run_dir
from kvshift.sources.export import as_number, text_member

log = logging.getLogger(__name__)

REHEARSAL_SALT = "rehearsal"
EXPORT_START = "2020-05-28 16:08:00"
"""When the export began (UTC); documents that had expired by then need not be carried over."""

DAY_MS = 86_400_000
YEAR_10000_MS = 253_402_300_800_000
FLAT_ROWS_DDL = "table_name string, request_id string, position string, row_json string"


def mask_export_for_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with identifiers replaced by salted digests, for rehearsals outside production.

    Equal identifiers stay equal wherever they stand, and a masked line is a valid item exactly when its
    original is.  Lines that are not one JSON object are left out and counted in a warning, as their
    identifiers cannot be told apart.  The masked lines are also written as text, ready to be imported.
    """
    out = new_run_dir(spark, "masked")
    masked = text_function(lambda line: mask_item(line, REHEARSAL_SALT))(F.col("line"))
    lines = snap.classified_lines(spark, data_dir).select(
        "file_name", "line_no", F.when(F.coalesce(F.col("reason") != "not_json", F.lit(True)), F.col("line")).alias("line")
    )
    lines.select("file_name", "line_no", masked.alias("masked_json")).write.parquet(f"{out}/lines")
    written = spark.read.parquet(f"{out}/lines")
    left_out = written.where("masked_json IS NULL").count()
    if left_out:
        log.warning("%d lines were left out of the masked export in %s", left_out, out)
    kept = written.where("masked_json IS NOT NULL")
    kept.select("masked_json").write.text(f"{out}/import")
    return kept


def flat_rows(items: DataFrame) -> DataFrame:
    """The rows of :func:`table_rows` for items given as ``request_id, item_json``, made a few items at a time."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WALKED_LINES):
                part = batch.slice(start, WALKED_LINES)
                rows = [
                    (table, key, position, row)
                    for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    for table, position, row in table_rows(parse_object(text) or {})
                ]
                columns = zip(*rows) if rows else ((),) * 4
                yield pa.record_batch([pa.array(c, pa.string()) for c in columns], names=["table_name", "request_id", "position", "row_json"])

    return items.select("request_id", "item_json").mapInArrow(split, FLAT_ROWS_DDL)


def split_items_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The migrated items as flat tables linked by request and position: ``requests``, and one for each nested list.

    Each table is written to a folder of its own, from which a warehouse can load it.
    """
    out = new_run_dir(spark, "tables")
    rows = flat_rows(migrate_snapshot_final_profile(spark, data_dir))
    rows.withColumn("table", F.col("table_name")).write.partitionBy("table").parquet(out)
    return spark.read.schema(FLAT_ROWS_DDL).parquet(out).select("table_name", "request_id", "position", "row_json")


def storage_entries(line: Column) -> Column:
    """Every storage entry of an item's documents, as an array of ``(document_id, ends_ms)``.

    ``ends_ms`` is null for an entry that never ends: without a storage date and retention period in digits, or
    with an end after the year 9999.
    """

    def entry(e: Column) -> Column:
        stored = as_number(text_member(e, "$.m.storageDate.n"))
        days = as_number(text_member(e, "$.m.retentionPeriodInDays.n"))
        ends = F.try_add(stored, F.try_multiply(days, F.lit(DAY_MS).cast("bigint")))
        return F.struct(
            text_member(e, "$.m.storageTypeSpecificAttributes.m.DOCUMENT_ID.s").alias("document_id"),
            F.when(ends < YEAR_10000_MS, ends).alias("ends_ms"),
        )

    none = F.array().cast("array<variant>")
    entries = lambda document: F.concat(
        F.array(F.try_variant_get(document, "$.m.storageAttributes", "variant")),
        F.coalesce(F.try_variant_get(document, "$.m.storageAttributesList.l", "array<variant>"), none),
    )
    documents = F.coalesce(F.try_variant_get(F.try_parse_json(line), "$.results.l", "array<variant>"), none)
    return F.transform(F.flatten(F.transform(documents, entries)), entry)


def document_retention_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each stored document's retention ends, over all requests that refer to it.

    A document that any entry keeps for ever has no end.  Expired documents are also written as a list of
    deletions.  References are first reduced to one per document and request, so a document that very many
    requests share is counted from partial sums.
    """
    entries = snap.latest(spark, data_dir).select("request_key", F.inline(storage_entries(F.col("line")))).where("document_id IS NOT NULL")
    ends = lambda ms, kept: (F.max(ms).alias("ends_ms"), F.max(kept).alias("kept"))
    documents = (
        entries.groupBy("document_id", "request_key").agg(*ends(F.col("ends_ms"), F.col("ends_ms").isNull()))
        .groupBy("document_id").agg(*ends(F.col("ends_ms"), F.col("kept")), F.count(F.lit(1)).alias("n_requests"))
        .withColumn("expires_at", F.when(~F.col("kept"), F.timestamp_millis("ends_ms")))
    )
    expired = F.coalesce(F.col("expires_at") <= F.lit(EXPORT_START).cast("timestamp"), F.lit(False))
    out = new_run_dir(spark, "retention")
    documents.select("document_id", "expires_at", "n_requests", expired.alias("is_expired")).write.parquet(f"{out}/schedule")
    schedule = spark.read.parquet(f"{out}/schedule")
    schedule.where("is_expired").select("document_id").write.json(f"{out}/deletions")
    return schedule
