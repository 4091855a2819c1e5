"""Change records of the source table after the export.

Delivery is at least once, so a record may appear on several rows; every consumer counts a record
once per event id.  A record's key is the key member of ``keys_json``; its order among the key's
changes is ``sequence_number``, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvshift.sources.export import item_headers

KEYS_DDL = "TenantIdTransactionId struct<s:string>"


def change_records(changes: DataFrame) -> DataFrame:
    """Change rows with their key (``request_key``) extracted; repeats are kept."""
    return changes.withColumn("request_key", F.from_json("keys_json", KEYS_DDL)["TenantIdTransactionId"]["s"])


def distinct_records_by_key(records: DataFrame) -> DataFrame:
    """One row per event id.

    Repeated deliveries are identical rows, so any one of them stands for the record.  The dedupe is
    keyed by event id, which is unique per change: repeats are dropped map-side before the shuffle,
    and a key with very many changes is still spread over all tasks.
    """
    return records.dropDuplicates(["event_id"])


def with_image_fields(records: DataFrame) -> DataFrame:
    """Validity and header fields of each record's new image (null image: not valid)."""
    image = F.col("_image")
    return records.select("*", F.explode(item_headers(F.col("new_image"))).alias("_image")).withColumns(
        {
            "image_reason": F.when(F.col("new_image").isNull(), F.lit("no_image")).otherwise(image["reason"]),
            "image_version_text": image["version_text"],
            "image_last_updated_text": image["last_updated_text"],
            "image_state": image["state"],
            "image_version": image["version"],
        }
    ).drop("_image")


def applied_changes(records: DataFrame) -> DataFrame:
    """Records that take effect: removals, and inserts or modifications with a valid new image."""
    r = with_image_fields(records)
    return r.filter((F.col("event_name") == "REMOVE") | F.col("image_reason").isNull())
