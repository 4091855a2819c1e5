"""Loading target items into a key-value table at a bounded write rate, retrying throttled writes.

Each Spark task owns a share of the table's write capacity and writes fixed-size batches through a
client object.  A client raises :class:`ThrottledError` when the store refuses a batch for lack of
capacity; the batch is retried with exponential back-off.  Batch ids are derived from the partition
and the batch's position, and partitions are sorted by key, so a retried task rewrites the same
batches: loading is idempotent.
"""

from __future__ import annotations

import json
import os
import random
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_DDL = "partition int, batches bigint, items bigint, attempts bigint, throttled bigint, seconds double"


class ThrottledError(Exception):
    """The store refused a write for lack of provisioned capacity."""


class FolderStore:
    """A key-value table stored as one JSON-lines file per batch in a folder visible to all tasks.

    Writing a batch replaces the file of that batch id, so replays do not duplicate items.
    """

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, batch_id: str, items: list[tuple[str, str]]) -> None:
        os.makedirs(self.path, exist_ok=True)
        target = os.path.join(self.path, f"batch-{batch_id}.jsonl")
        partial = target + ".partial"
        with open(partial, "w", encoding="utf-8") as out:
            for key, item in items:
                out.write(json.dumps({"key": key, "item": json.loads(item)}, ensure_ascii=False) + "\n")
        os.replace(partial, target)


class TokenBucket:
    """Allows ``rate`` writes per second on average, with bursts up to ``burst``."""

    def __init__(self, rate: float, burst: float):
        self.rate, self.capacity, self.tokens, self.stamp = rate, burst, burst, time.monotonic()

    def take(self, n: float) -> None:
        while True:
            now = time.monotonic()
            self.tokens = min(self.capacity, self.tokens + (now - self.stamp) * self.rate)
            self.stamp = now
            if self.tokens >= n:
                self.tokens -= n
                return
            time.sleep((n - self.tokens) / self.rate)


def load_items(
    items: DataFrame,
    store_factory: Callable[[], object],
    writes_per_second: float,
    n_writers: int,
    batch_size: int = 25,
    max_attempts: int = 8,
    backoff_seconds: float = 0.05,
    key: str = "request_id",
    value: str = "item_json",
) -> DataFrame:
    """Write ``(key, value)`` rows through clients from ``store_factory``; one report row per writer.

    The total rate is split evenly over ``n_writers`` partitions, which bounds the store's load even
    when every writer runs at once.
    """
    per_writer = max(writes_per_second / n_writers, 1e-6)

    def write_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        store = store_factory()
        bucket = TokenBucket(per_writer, max(per_writer, float(batch_size)))
        batches = items_done = attempts = throttled = 0
        started = time.monotonic()
        pending: list[tuple[str, str]] = []

        def flush() -> None:
            nonlocal batches, items_done, attempts, throttled, pending
            if not pending:
                return
            bucket.take(len(pending))
            for attempt in range(1, max_attempts + 1):
                attempts += 1
                try:
                    store.write_batch(f"{partition:05d}-{batches:09d}", pending)
                    break
                except ThrottledError:
                    throttled += 1
                    if attempt == max_attempts:
                        raise
                    time.sleep(backoff_seconds * (2 ** (attempt - 1)) * (0.5 + random.random()))
            batches += 1
            items_done += len(pending)
            pending = []

        for frame in frames:
            for k, v in zip(frame[key].tolist(), frame[value].tolist()):
                pending.append((k, v))
                if len(pending) == batch_size:
                    flush()
        flush()
        yield pd.DataFrame(
            [[partition, batches, items_done, attempts, throttled, time.monotonic() - started]],
            columns=["partition", "batches", "items", "attempts", "throttled", "seconds"],
        )

    spread = items.select(key, value).repartition(n_writers, F.col(key)).sortWithinPartitions(key)
    return spread.mapInPandas(write_partition, REPORT_DDL)
