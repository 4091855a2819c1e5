"""A keyed target table with a commit log: merge by key, never losing a newer row.

Layout under the table folder:

* ``data/<id>/bucket=<b>/`` holds rows of one merge or compaction (parquet), by hash of the key;
* ``_commits/<n>/`` holds one JSON row per commit: the inputs it consumed and the folders of every bucket.

A merge writes only its own rows, next to the buckets they belong to, so its cost follows the size of the update and
not that of the table.  A bucket that has gathered ``MAX_DELTAS`` folders is rewritten as one; all others keep their
files.  What a merge writes becomes visible only with its commit record, so a job stopped mid-write leaves nothing
half-visible, and a restart writes new folders.

Each row carries its precedence (``seq``, then ``version_dec``, ``last_updated_dec``, ``line``); of all rows of a
key, readers see the highest.  Deletions are kept as tombstones (``deleted``) so that re-applying older changes cannot
bring a removed key back.  Merging the same updates twice therefore changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_DDL = (
    "request_key string, seq bigint, version_dec decimal(38,0), last_updated_dec decimal(38,0), "
    "line string, deleted boolean, source string, version bigint, state string, item_json string"
)
ROW_COLUMNS = [c.strip().split(" ")[0] for c in ROW_DDL.split(", ")]
COMMIT_DDL = "version bigint, inputs array<string>, buckets map<string,array<string>>"

BUCKETS = 64
"""Parts of the key space that are rewritten on their own."""

MAX_DELTAS = 8
"""Folders that a bucket may gather before it is rewritten."""


def precedence() -> list[Column]:
    """Order of rows of one key, most authoritative first."""
    return [
        F.col("seq").desc_nulls_last(),
        F.col("version_dec").desc_nulls_last(),
        F.col("last_updated_dec").desc_nulls_last(),
        F.col("line").desc_nulls_last(),
        F.col("deleted").desc_nulls_last(),
    ]


def keep_highest(rows: DataFrame, *within: str) -> DataFrame:
    """Per key, the row of highest precedence (one shuffle on the key).

    Columns ``within`` follow from the key; the rows come out in their order.
    """
    w = Window.partitionBy(*within, "request_key").orderBy(*precedence())
    return rows.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> list[dict]:
        try:
            rows = (
                self.spark.read.schema(COMMIT_DDL).option("recursiveFileLookup", "true")
                .json(f"{self.path}/_commits").collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((r.asDict() for r in rows), key=lambda r: r["version"])

    def last_version(self) -> int:
        commits = self._commits()
        return commits[-1]["version"] if commits else 0

    def committed_inputs(self) -> set[str]:
        return {name for c in self._commits() for name in (c["inputs"] or [])}

    def buckets(self) -> dict[int, list[str]]:
        """The folders that make up each bucket, as of the last commit."""
        commits = self._commits()
        return {int(b): list(names) for b, names in commits[-1]["buckets"].items()} if commits else {}

    def _rows(self, folders: dict[int, list[str]]) -> DataFrame:
        """All stored rows of some buckets."""
        paths = [f"{self.path}/data/{name}/bucket={b}" for b, names in folders.items() for name in names]
        if not paths:
            return self.spark.createDataFrame([], ROW_DDL)
        return self.spark.read.schema(ROW_DDL).parquet(*paths)

    def current(self, include_deleted: bool = False) -> DataFrame:
        rows = keep_highest(self._rows(self.buckets()))
        return rows if include_deleted else rows.filter(~F.col("deleted"))

    def standing(self) -> DataFrame:
        """``request_key, seq, deleted`` of every key, tombstones included, without reading any item."""
        paths = [f"{self.path}/data/{name}/bucket={b}" for b, names in self.buckets().items() for name in names]
        if not paths:
            return self.spark.createDataFrame([], "request_key string, seq bigint, deleted boolean")
        rows = self.spark.read.schema(ROW_DDL).parquet(*paths)
        last = F.max(F.struct(F.coalesce("seq", F.lit(-1)).alias("order"), "seq", "deleted"))
        return rows.groupBy("request_key").agg(last.alias("last")).select("request_key", "last.seq", "last.deleted")

    def _write(self, rows: DataFrame, complete: Callable[[DataFrame], DataFrame] | None = None) -> tuple[str, list[int]]:
        """Save the highest row of every key in a new folder; its name and the buckets they fall into."""
        name = uuid.uuid4().hex
        bucket = F.pmod(F.xxhash64("request_key"), F.lit(BUCKETS)).cast("int")
        # Ranked bucket by bucket, the rows are in order for the writer, so that a task sorts its items once only.
        highest = keep_highest(rows.withColumn("bucket", bucket), "bucket")
        (complete(highest) if complete else highest).select(*ROW_COLUMNS, "bucket").write.partitionBy("bucket").parquet(f"{self.path}/data/{name}")
        written = self.spark.read.schema(f"{ROW_DDL}, bucket int").parquet(f"{self.path}/data/{name}")
        return name, [r["bucket"] for r in written.select("bucket").distinct().collect()]

    def merge(self, updates: DataFrame, inputs: list[str], complete: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Merge ``updates`` (rows of :data:`ROW_DDL`) by key and commit them with ``inputs``.

        ``complete`` adds the columns that ``updates`` lack, for the rows that count for their keys only.
        """
        version, folders = self.last_version() + 1, self.buckets()
        name, touched = self._write(updates, complete)
        for b in touched:
            folders.setdefault(b, []).append(name)
        full = {b: folders[b] for b in touched if len(folders[b]) > MAX_DELTAS}
        if full:
            name, _ = self._write(self._rows(full))
            folders |= {b: [name] for b in full}
        record = json.dumps({"version": version, "inputs": list(inputs), "buckets": folders})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.path}/_commits/{version:06d}"
        )
        return version
