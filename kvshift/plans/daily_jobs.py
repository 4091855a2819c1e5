"""Upkeep of the migrated target table: one merge per day of arrived changes, with a report of each."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvshift.plans import snapshot as snap
from kvshift.plans.change_jobs import CHANGES, change_rows, snapshot_rows
from kvshift.plans.migrate import migrate_lines
from kvshift.plans.profiles import Profile
from kvshift.session import new_run_dir
from kvshift.sinks.keyed_table import KeyedTable
from kvshift.sources.changes import change_records, distinct_records_by_key
from kvshift.sources.tables import collect_config, read_table

REPORT_DDL = "merge_date date, n_inserted bigint, n_updated bigint, n_deleted bigint, n_unchanged bigint, n_items bigint"


def merge_effects(table: DataFrame, records: DataFrame, changes: DataFrame) -> dict[str, dict[str, int]]:
    """How many keys the merge of each batch inserts, updates, deletes or leaves as they are, by batch.

    ``table`` holds the rows before the first merge, tombstones included; ``changes`` are the records that take
    effect.  Both name their ``batch``, and batches are merged in the order of their names.  The table's own rows
    count as the batch ``""``, merged into an empty table.  One pass serves all batches, so the table is not read
    again for each of them.
    """
    state = F.struct(F.coalesce("seq", F.lit(-1)).alias("seq"), (~F.col("deleted")).alias("present"))
    arrived = changes.select("batch", "request_key", state.alias("new"))
    listed = records.select("batch", "request_key", F.lit(None).alias("new"))
    per_batch = arrived.unionByName(listed).groupBy("batch", "request_key").agg(F.max("new").alias("new"))
    merges = table.select(F.lit("").alias("batch"), "request_key", state.alias("new")).unionByName(per_batch)
    earlier = Window.partitionBy("request_key").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    # Of equal sequence numbers in different batches, a deletion counts, as in KeyedTable.standing.
    old = F.max(F.struct("new.seq", (~F.col("new.present")).alias("deleted"))).over(earlier)
    there = F.coalesce(~F.col("old.deleted"), F.lit(False))
    wins = F.coalesce(F.col("new.seq") > F.coalesce("old.seq", F.lit(-2)), F.lit(False))
    stays = F.when(wins, F.col("new.present")).otherwise(there)
    effect = F.when(~there & stays, "inserted").when(there & ~stays, "deleted").when(there & wins, "updated").otherwise("unchanged")
    effects: dict[str, dict[str, int]] = defaultdict(dict)
    for r in merges.withColumn("old", old).groupBy("batch", effect.alias("effect")).count().collect():
        effects[r["batch"]][r["effect"]] = r["count"]
    return effects


def merge_batch(table: KeyedTable, records: DataFrame, name: str, profile: Profile, effects: dict[str, int] | None = None) -> dict[str, int]:
    """Merge a batch of distinct change records into the table under ``name``; its effects.

    They are worked out by :func:`merge_effects` unless given.  A batch whose name the table has already committed
    changes nothing.
    """
    if effects is None:
        named = records.withColumn("batch", F.lit(name))
        effects = merge_effects(table.standing(), named, change_rows(named, "batch"))[name]
    if name not in table.committed_inputs():
        table.merge(change_rows(records), [name], lambda rows: migrate_lines(rows, profile, None))
    return effects


def merge_by_day(spark: SparkSession, data_dir: str) -> tuple[KeyedTable, list[tuple]]:
    """The target table with every day's changes merged in turn, and a report row for each day."""
    run, profile = new_run_dir(spark, "daily"), snap.profile(spark, data_dir, "final")
    table = KeyedTable(spark, f"{run}/target")
    table.merge(snapshot_rows(snap.export_lines(spark, data_dir)), ["snapshot"], lambda rows: migrate_lines(rows, profile, None))
    # Dealt to one folder a day, so that a merge reads its own day only.
    records = distinct_records_by_key(change_records(read_table(spark, data_dir, CHANGES)))
    records.withColumn("day", F.to_date("arrived_at").cast("string")).write.partitionBy("day").parquet(f"{run}/arrived")
    arrived = spark.read.schema(records.withColumn("day", F.lit("")).schema).parquet(f"{run}/arrived")
    named = arrived.withColumnRenamed("day", "batch")
    effects = merge_effects(table.standing(), named, change_rows(named, "batch"))
    n_items, report = effects[""].get("inserted", 0), []
    for day in sorted(r["day"] for r in collect_config(arrived.select("day").distinct())):
        n = merge_batch(table, arrived.where(F.col("day") == day), f"changes-{day}", profile, effects[day])
        n_items += n.get("inserted", 0) - n.get("deleted", 0)
        report.append((dt.date.fromisoformat(day), *(n.get(e, 0) for e in ("inserted", "updated", "deleted", "unchanged")), n_items))
    if table.standing().where("NOT deleted").count() != n_items:
        raise RuntimeError(f"the merges report {n_items} items, but the table holds another number")
    return table, report


def merge_daily_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the migrated target table current by one merge per day, and report what each merge did.

    Changes are merged on the UTC day on which they arrived.  A late change neither overwrites a later one nor
    brings back a removed key.
    """
    _, report = merge_by_day(spark, data_dir)
    return spark.createDataFrame(report, REPORT_DDL)
