"""Migrating export files as they land, and resuming an interrupted file-by-file migration.

Both keep one current target item per key in a :class:`~kvshift.sinks.keyed_table.KeyedTable`,
whose merge never replaces a newer version by an older one, so batches may arrive in any order and
a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kvshift.plans.change_jobs import item_rows
from kvshift.plans.migrate import migrate_lines
from kvshift.plans.profiles import Profile, TargetContract
from kvshift.sinks.keyed_table import KeyedTable, keep_highest
from kvshift.streaming.sources import read_parquet_stream
from kvshift.sources.export import classify_lines
from kvshift.sources.tables import spread_small_input

MIN_FILES = 16
MAX_GROUPS = 8
"""A resumable run commits groups of at least ``MIN_FILES`` files, and at most ``MAX_GROUPS`` groups."""


def merge_export_batch(
    batch: DataFrame, table: KeyedTable, quarantine_dir: str, batch_name: str, profile: Profile,
    contract: TargetContract | None, inputs: list[str],
) -> None:
    """Quarantine a batch's invalid lines and merge its valid items into the target by key."""
    lines = classify_lines(spread_small_input(batch)).persist()
    try:
        (
            lines.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line")
            .write.mode("overwrite").json(f"{quarantine_dir}/batch={batch_name}")
        )
        table.merge(migrate_lines(keep_highest(item_rows(lines.filter(F.col("reason").isNull()))), profile, contract), inputs)
    finally:
        lines.unpersist()


def migrate_export_stream(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    profile: Profile,
    contract: TargetContract | None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream export lines from ``source_path`` (parquet) into the keyed target table.

    Progress is checkpointed, so a restarted query continues after the last committed batch; a batch
    replayed after a failure merges to the same result.
    """
    stream = read_parquet_stream(spark, source_path, max_files_per_trigger)
    table = KeyedTable(spark, table_path)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_export_batch(batch, table, quarantine_dir, str(epoch_id), profile, contract, [f"epoch-{epoch_id}"])

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def resumable_migration(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_dir: str,
    profile: Profile,
    contract: TargetContract | None,
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> KeyedTable:
    """Migrate export files in file-name order, committing each group of files with the table.

    Started again with the same arguments, it skips the files already committed and processes the
    rest.  Each group is read from the whole input, so unless ``files_per_batch`` is given there are at most
    ``MAX_GROUPS`` groups, however many files there are.  ``stop_after_batches`` ends the run early, as an interruption would.  Only file names
    (not rows) are listed on the driver.
    """
    table = KeyedTable(spark, table_path)
    done = table.committed_inputs()
    files = [r["file_name"] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    todo = [f for f in files if f not in done]
    files_per_batch = files_per_batch or max(MIN_FILES, -(-len(todo) // MAX_GROUPS))
    for i in range(0, len(todo), files_per_batch):
        if stop_after_batches is not None and i // files_per_batch >= stop_after_batches:
            break
        group = todo[i : i + files_per_batch]
        batch = lines.filter(F.col("file_name").isin(group))
        merge_export_batch(batch, table, quarantine_dir, f"files-{i // files_per_batch}-{len(done)}", profile, contract, group)
    return table
