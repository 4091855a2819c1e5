"""Find benchmark phrases in training texts with an FM-index per shard.

Each task indexes the texts of its shard (about four megabytes at a time), searches every benchmark
window backwards through the index, locates the occurrences and merges them into removal spans.  The
work on the corpus is one pass without a shuffle.  Benchmark windows are broadcast in blocks of at
most ``BLOCK_WORDS`` words; a larger benchmark means further passes, never a larger broadcast.  What one pass
found is saved before the next block is read, so the driver and the tasks hold one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvshift.llm import words as W
from kvshift.llm.fm_index import FmIndex
from kvshift.session import cut_lineage

BLOCK_WORDS = 1_000_000
FOUND = "spans array<struct<start:bigint,end:bigint>>, items array<string>"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per input row: ``id, n_words, n_hit, spans, items``.

    A window is ``window`` consecutive words of a benchmark item; an item of fewer words, but not none,
    is one window.  ``spans`` are the merged word ranges (from 0, end exclusive) that occurrences of
    windows cover, ``n_hit`` their words, ``items`` the sorted ids of the items found.  Words are runs of
    letters, digits and non-ASCII characters, A-Z as a-z.  Null texts have no words; benchmark rows with
    a null id or text are left out; an empty benchmark finds nothing.  Other columns are not read.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<struct<start:bigint,end:bigint>>)").alias("spans"), F.expr("CAST(array() AS array<string>)").alias("items"),
    )
    schema = found.schema
    shared = None
    for phrases in _blocks(benchmark, window, block_words):
        if shared is not None:
            found = cut_lineage(found)
            shared.unpersist()
        shared = spark.sparkContext.broadcast(phrases)
        found = found.mapInArrow(_search(shared, schema), schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[tuple]:
    """Distinct windows with the items that hold them, in blocks; at least one block, if an empty one."""
    ids, texts, size, sent = [], [], 0, False
    for row in benchmark.selectExpr("CAST(item_id AS string) AS id", "text").where("id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text) // 4
        if size >= block_words:
            yield _windows(ids, texts, window)
            ids, texts, size, sent = [], [], 0, True
    if ids or not sent:
        yield _windows(ids, texts, window)


def _windows(ids: list[str], texts: list[str], window: int) -> tuple:
    words, first = W.word_hashes(*W.text_bytes(pa.array(texts, pa.string())), W.ALPHANUMERIC)
    n = np.diff(first)
    length = np.minimum(n, window)
    count = np.where(n > 0, n - length + 1, 0)
    item = np.repeat(np.arange(len(ids)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[:-1][item]
    length = length[item]
    column = np.arange(window)[None, :] - (window - length)[:, None]
    phrases = np.where(column >= 0, words[np.minimum(start[:, None] + np.maximum(column, 0), max(len(words) - 1, 0))], np.uint64(0)) if len(start) else np.zeros((0, window), np.uint64)
    distinct, of = np.unique(phrases, axis=0, return_inverse=True) if len(start) else (phrases, item)
    order = np.argsort(of, kind="stable")
    holder = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(distinct)))]).astype(np.int64)
    size = np.zeros(len(distinct), np.int64)
    size[of] = length
    return distinct, size, holder, item[order], np.array(ids, object)


def _search(shared, schema: T.StructType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, length, holder, items, names = shared.value
        for batch in batches:
            for rows, body, at in W.row_blocks(batch, "text"):
                words, first = W.word_hashes(body, at, W.ALPHANUMERIC)
                old = rows.column("spans").to_pylist(), rows.column("items").to_pylist()
                spans, held = dict(enumerate(old[0])), dict(enumerate(old[1]))
                if len(words):
                    _find(FmIndex(words, first), first, phrases, length, holder, items, names, spans, held)
                yield pa.record_batch(
                    [
                        rows.column("id"), rows.column("text"), pa.array(np.diff(first), pa.int64()),
                        pa.array(list(spans.values()), batch.schema.field("spans").type), pa.array(list(held.values()), pa.list_(pa.string())),
                    ],
                    names=schema.names,
                )

    return search


def _find(index: FmIndex, first: np.ndarray, phrases, length, holder, items, names, spans: dict, held: dict) -> None:
    """Add what occurs in the shard to the spans and items of its rows."""
    which, low, high = index.search(phrases, length)
    if not len(which):
        return
    n = high - low
    phrase = np.repeat(which, n)
    # The index has one separator after each row; row r's word i stands at first[r] + r + i.
    place = index.locate(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n))
    row = np.searchsorted(first[:-1] + np.arange(len(first) - 1), place, "right") - 1
    start = place - first[row] - row
    for r in np.unique(row):
        own = row == r
        begin, end = start[own], start[own] + length[phrase[own]]
        ranges = np.concatenate([np.stack([begin, end], 1), np.array([(s["start"], s["end"]) for s in spans[r]], np.int64).reshape(-1, 2)])
        ranges = ranges[np.argsort(ranges[:, 0])]
        reach = np.maximum.accumulate(ranges[:, 1])
        opens = np.flatnonzero(np.concatenate([[True], ranges[1:, 0] > reach[:-1]]))
        closes = reach[np.concatenate([opens[1:] - 1, [len(ranges) - 1]])]
        spans[r] = [{"start": int(s), "end": int(e)} for s, e in zip(ranges[opens, 0], closes)]
        of = np.unique(np.concatenate([items[holder[p] : holder[p + 1]] for p in np.unique(phrase[own])]))
        held[r] = sorted({*held[r], *names[of]})
