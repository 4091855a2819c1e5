"""Requests left unfinished without a change, flagged while change records still arrive.

A change says how long its key's previous state lasted.  So each micro-batch saves what its own records say:
the unfinished states that they begin, and those of earlier records that they end.  Of several statements
about one record the latest counts, which is how a late record withdraws a flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kvshift.operators.previous import with_neighbours
from kvshift.sources.changes import applied_changes, change_records, distinct_records_by_key
from kvshift.streaming.sources import read_parquet_stream

ALLOWED_HOURS = 24


def note_states(spark: SparkSession, batch: DataFrame, epoch_id: int, state_dir: str) -> None:
    """Save what a batch's records say about unfinished states; a batch given again replaces its own rows.

    Earlier records are read only for the batch's keys.
    """
    batch.agg(F.max("created_at").alias("created_at")).write.mode("overwrite").parquet(f"{state_dir}/clock/epoch={epoch_id}")
    applied_changes(distinct_records_by_key(change_records(batch))).select(
        "event_id", "request_key", "sequence_number", "created_at",
        ((F.col("event_name") != "REMOVE") & F.coalesce(F.col("image_state") != "COMPLETE", F.lit(True))).alias("unfinished"),
        F.col("image_state").alias("state"),
    ).write.mode("overwrite").parquet(f"{state_dir}/records/epoch={epoch_id}")
    records = spark.read.parquet(f"{state_dir}/records")
    new = records.where(F.col("epoch") == epoch_id).drop("epoch")
    old = (
        records.where(F.col("epoch") < epoch_id).drop("epoch").join(new.select("request_key").distinct(), "request_key", "left_semi")
        .join(new.select("event_id"), "event_id", "left_anti").dropDuplicates(["event_id"])
    )
    of_keys = new.withColumn("is_new", F.lit(True)).unionByName(old.withColumn("is_new", F.lit(False)))
    of_keys = of_keys.withColumn("change", F.struct(F.col("created_at").alias("at"), "is_new"))
    states = with_neighbours(of_keys, "request_key", ["sequence_number", "event_id"], "change", "_position", "_before", "_next")
    states.where(F.col("unfinished") & (F.col("is_new") | F.coalesce("_next.is_new", F.lit(False)))).select(
        "event_id", "request_key", "state", F.col("created_at").alias("stuck_since"), F.col("_next.at").alias("changed_at")
    ).write.mode("overwrite").parquet(f"{state_dir}/states/epoch={epoch_id}")


def watch_requests(
    spark: SparkSession, source_path: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 16
) -> StreamingQuery:
    """Follow change records as they arrive, for :func:`stuck_requests` to read at any time."""
    return (
        read_parquet_stream(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, epoch_id: note_states(spark, batch, epoch_id, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stuck_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    """Unfinished states that lasted, or have lasted so far, for more than ``ALLOWED_HOURS``.

    The time now is that of the latest change seen.  ``changed_at`` is null while nothing has followed.
    """
    states = spark.read.parquet(f"{state_dir}/states")
    fields = ["request_key", "state", "stuck_since", "changed_at"]
    latest = states.groupBy("event_id").agg(F.max_by(F.struct(*fields), "epoch").alias("last")).select("event_id", "last.*")
    now = spark.read.parquet(f"{state_dir}/clock").agg(F.max("created_at")).scalar()
    return latest.where(F.coalesce("changed_at", now) > F.col("stuck_since") + F.expr(f"INTERVAL {ALLOWED_HOURS} HOURS"))
