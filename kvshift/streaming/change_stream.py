"""Change records read as a stream: keeping the target current, and hourly change counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kvshift.plans.change_jobs import change_rows
from kvshift.plans.migrate import migrate_lines
from kvshift.plans.profiles import Profile, TargetContract
from kvshift.sinks.keyed_table import KeyedTable, keep_highest
from kvshift.streaming.sources import read_parquet_stream
from kvshift.sources.changes import change_records
from kvshift.sources.tables import spread_small_input


def apply_change_stream(
    spark: SparkSession,
    source_path: str,
    table: KeyedTable,
    checkpoint_dir: str,
    profile: Profile,
    contract: TargetContract | None,
) -> StreamingQuery:
    """Merge each micro-batch of change records into the keyed target table.

    A repeated delivery carries the same sequence number as the first and merges to the same row; a
    record older than the table's row of its key loses the merge, whatever its arrival.
    """
    stream = read_parquet_stream(spark, source_path)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = keep_highest(change_rows(change_records(spread_small_input(batch))))
        table.merge(migrate_lines(rows, profile, contract), [f"changes-epoch-{epoch_id}"])

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def hourly_change_counts_stream(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Keep the id, hour of change and type of every change event, for :func:`latest_counts`.

    Each micro-batch adds its distinct events to the table at ``output_dir``.  Repeated deliveries and
    replayed batches add events again, which the counts see once; so neither the order in which files
    arrive nor their lateness changes a count.
    """
    stream = read_parquet_stream(spark, source_path)
    events = stream.select(F.date_trunc("hour", "created_at").alias("hour"), "event_name", "event_id")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.distinct().write.mode("append").parquet(output_dir)

    return (
        events.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Distinct change events per hour of change time and event type, of all batches so far."""
    return spark.read.parquet(output_dir).groupBy("hour", "event_name").agg(F.count_distinct("event_id").alias("n_events"))
