"""Jobs over the states that items had: their history, open requests over time, and the way back.

An item's states are its latest snapshot copy and then each change that takes effect, in order of
sequence number, however late or often a change was delivered.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvshift.functions.json_trees import parse_object, render
from kvshift.operators.json_nodes import text_function
from kvshift.operators.previous import with_neighbours
from kvshift.plans import snapshot as snap
from kvshift.plans.change_jobs import CHANGES, target_after_changes
from kvshift.plans.profiles import RESULTS_COLUMN, Profile
from kvshift.session import new_run_dir
from kvshift.sources.changes import applied_changes, change_records, distinct_records_by_key
from kvshift.sources.tables import read_table


def _applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that take effect, once each."""
    return applied_changes(distinct_records_by_key(change_records(read_table(spark, data_dir, CHANGES))))


def build_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each item had, numbered per key, with the period in which it was valid.

    The snapshot's state has no known start; the last state has no end.  A removal ends a state and adds none.
    """
    first = snap.latest(spark, data_dir).select(
        "request_key", F.lit(-1).cast("bigint").alias("sequence_number"), F.lit("").alias("event_id"),
        F.lit(False).alias("removed"), "version", "state", F.lit(None).cast("timestamp").alias("valid_from"),
    )
    changes = _applied(spark, data_dir).select(
        "request_key", "sequence_number", "event_id", (F.col("event_name") == "REMOVE").alias("removed"),
        F.col("image_version").alias("version"), F.col("image_state").alias("state"), F.col("created_at").alias("valid_from"),
    )
    order = ["sequence_number", "event_id"]
    ordered = with_neighbours(first.unionByName(changes), "request_key", order, "valid_from", "_i", "_before", "valid_to")
    states = ordered.where("NOT removed").drop("_i", "_before")
    return with_neighbours(states, "request_key", order, "state", "revision", "_before", "_after").select(
        "request_key", F.col("revision").cast("int").alias("revision"), "version", "state", "valid_from", "valid_to"
    )


def open_requests_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items present and items unfinished at the end of every hour in which something changed.

    Only a key's last change of an hour can count at its end, so changes are first reduced to one per key and
    hour; what each adds to or takes from the totals is then summed over the hours.
    """
    hour = F.date_trunc("hour", "created_at")
    last = lambda seq, removed, state: F.struct(
        seq.alias("seq"), (~removed).alias("present"), (~removed & F.coalesce(state != "COMPLETE", F.lit(True))).alias("open")
    )
    start = snap.latest(spark, data_dir).select(
        "request_key", F.lit(None).cast("timestamp").alias("hour"), last(F.lit(-1).cast("bigint"), F.lit(False), F.col("state")).alias("last")
    )
    changes = _applied(spark, data_dir).groupBy("request_key", hour.alias("hour")).agg(
        F.max(last(F.col("sequence_number"), F.col("event_name") == "REMOVE", F.col("image_state"))).alias("last")
    )
    hours_of_key = Window.partitionBy("request_key").orderBy(F.col("hour").asc_nulls_first())
    states = start.unionByName(changes).withColumn("now", F.max("last").over(hours_of_key))
    states = states.withColumn("then", F.lag("now").over(hours_of_key))
    gain = lambda flag: F.sum(F.col(f"now.{flag}").cast("bigint") - F.coalesce(F.col(f"then.{flag}").cast("bigint"), F.lit(0)))
    gains = states.groupBy("hour").agg(gain("present").alias("items"), gain("open").alias("opened"))
    # From here on there is one row per hour.
    hours = read_table(spark, data_dir, CHANGES).select(hour.alias("hour")).distinct().withColumn("_listed", F.lit(True))
    so_far = Window.orderBy(F.col("hour").asc_nulls_first())
    totals = gains.join(hours, "hour", "full").select(
        "hour",
        "_listed",
        F.coalesce(F.sum("items").over(so_far), F.lit(0)).alias("n_items"),
        F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("n_open"),
    )
    return totals.where("_listed").drop("_listed")


def restore_item(written: str, profile: Profile) -> str | None:
    """A target item's text turned back into the source item: old names, tags apart, unwrapped workflow.

    What the profile drops from documents is rebuilt where the document still holds it: ``storageAttributes``
    as the first entry of a non-empty ``storageAttributesList``.  All else is unchanged.
    """
    target = parse_object(written)
    if target is None:
        return None
    top = {new: old for old, new in profile.top_renames.items()}
    inner = {new: old for old, new in profile.document_renames.items()}
    item = {top.get(name, name): value for name, value in target.items()}
    if "useCaseId" in item:
        item["useCaseId"] = item["useCaseId"] | {"s": item["useCaseId"]["s"].rpartition(":")[0]}
    if "workflowId" in item:
        item["workflowId"] = item["workflowId"]["m"]["generateInvoiceGraph"]
    results = item.get(RESULTS_COLUMN)
    for document in (results.get("l") if isinstance(results, dict) else None) or []:
        if not isinstance(document, dict) or not isinstance(document.get("m"), dict):
            continue
        document["m"] = members = {inner.get(name, name): value for name, value in document["m"].items()}
        stored = members.get("storageAttributesList")
        entries = stored.get("l") if isinstance(stored, dict) else None
        if "storageAttributes" in profile.document_drops and isinstance(entries, list) and entries:
            members["storageAttributes"] = entries[0]
    return render(item)


def same_item(one: Column | str, other: Column | str) -> Column:
    """Whether two texts hold the same JSON object, whatever the order of its members; null if one is null."""

    def same(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else parse_object(x) == parse_object(y) for x, y in zip(a, b)], dtype=object)

    return F.pandas_udf(same, "boolean")(one, other)


def roll_back_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source items rebuilt from the current target table and written for import, one per key.

    ``is_exact`` tells whether a rebuilt item equals the source item that the target item came from.
    """
    profile = snap.profile(spark, data_dir, "final")
    table = target_after_changes(spark, data_dir).current()
    restored = text_function(lambda written: restore_item(written, profile))(F.col("item_json"))
    out = new_run_dir(spark, "rolled-back")
    table.select("request_key", "line", restored.alias("source_json")).write.parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    items.select("source_json").write.text(f"{out}/import")
    return items.select(F.col("request_key").alias("request_id"), "source_json", same_item("source_json", "line").alias("is_exact"))
