"""Language-model scores of whole texts: prediction by partial matching over bytes, and word frequencies.

The byte model is a context trie learned from all training texts, with every context of up to two, of
three and of five bytes that occurs in them.  A symbol unseen in a context costs an escape, and the next
shorter context excludes the symbols that the longer one predicts.

Contexts of up to two bytes are few in any corpus and are broadcast whole.  The longer ones and the word
frequencies grow with the corpus, so they are tables: a fixed number of their most frequent entries is
broadcast, and the occurrences of all others, none of which is common enough to skew a join, meet theirs
by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvshift.llm import words as W
from kvshift.session import cut_lineage

FREQUENT_WORDS = 1 << 18
DEPTHS = (3, 5)
"""Lengths of the longer contexts."""
FREQUENT_GRAMS = 1 << 19
SLOT_BITS = 21
END = 0
"""Closes every text; also stands for what precedes it."""
ESCAPE = 255
"""In place of a byte, which it never is in UTF-8, the symbol that stands for all those unseen in a context."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[ESCAPE] -= 1


def _grams(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte, and an end per row, with the bytes before it in the row in the digits above it (base 256)."""
    closed = at + np.arange(len(at))
    text = np.full(closed[-1], END, np.int64)
    inside = np.ones(len(text), bool)
    inside[closed[1:] - 1] = False
    text[inside] = _LOWER[body]
    gram = text.copy()
    for back in range(1, DEPTHS[-1] + 1):
        gram[back:] |= text[:-back] << 8 * back
    size = np.diff(closed)
    for place in range(DEPTHS[-1]):
        gram[closed[:-1][size > place] + place] &= (1 << 8 * (place + 1)) - 1
    return gram, closed


def context_counts(texts: DataFrame) -> DataFrame:
    """``(gram, n)`` over all rows of ``texts`` (one column, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, body, at in W.row_blocks(batch, "text"):
                gram, n = np.unique(_grams(body, at)[0], return_counts=True)
                yield pa.record_batch([pa.array(gram), pa.array(n)], names=["gram", "n"])

    return texts.mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _last(gram: Column, depth: int) -> Column:
    """The byte of a gram with the ``depth`` bytes before it."""
    return gram.bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _entry(gram: Column, depth: int) -> Column:
    """The key of a gram among those of all depths."""
    return F.shiftleft(gram, 3).bitwiseOR(depth)


def long_contexts(counts: DataFrame) -> DataFrame:
    """``(entry, n, log10)`` for every symbol seen after each context of ``DEPTHS`` bytes, and for its escape.

    A symbol's ``log10`` is that of its probability.  An escape's is that of the factor for the shorter
    context's probabilities; its ``n`` is 0.
    """
    own = Window.partitionBy(F.shiftright("gram", 8))
    level = lambda depth: counts.groupBy(_last(F.col("gram"), depth).alias("gram")).agg(F.sum("n").alias("n"))
    room = F.sum("n").over(own) + F.count("n").over(own)
    shorter, before, found = level(2).withColumn("room", room), 2, []
    for depth in DEPTHS:
        held = shorter.select(F.col("gram").alias("end"), F.col("n").alias("end_n"), F.col("room").alias("end_room"))
        grams = level(depth).withColumn("end", _last(F.col("gram"), before)).join(held, "end")
        # What the shorter context leaves for symbols unseen here, in whole numbers, so that nothing cancels.
        left = F.col("end_room") - F.sum("end_n").over(own)
        escape = F.log10(F.count("n").over(own) / room * F.col("end_room") / left)
        shorter = cut_lineage(grams.select("gram", "n", room.alias("room"), escape.alias("escape"), (F.max("gram").over(own) == F.col("gram")).alias("once")))
        before = depth
        found += [
            shorter.select(_entry(F.col("gram"), depth).alias("entry"), "n", F.log10(F.col("n") / F.col("room")).alias("log10")),
            shorter.where("once").select(_entry(F.col("gram").bitwiseOR(ESCAPE), depth).alias("entry"), F.lit(0).cast("long").alias("n"), F.col("escape").alias("log10")),
        ]
    return cut_lineage(reduce(DataFrame.unionAll, found))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of greatest ``n``, by whole classes of frequency that together hold ``limit`` rows at most.

    Only the sizes of the classes are gathered: no task sorts all rows or hands a share of its own to the driver.
    """
    frequency = F.floor(F.log2("n") * 8)
    least = None
    for r in sorted(counts.groupBy(frequency.alias("f")).count().collect(), reverse=True):
        limit -= r["count"]
        if limit < 0:
            break
        least = r.f
    return counts.where(frequency >= F.lit(least))


def fit_byte_model(texts: DataFrame, frequent_grams: int = FREQUENT_GRAMS) -> tuple[ByteModel, DataFrame]:
    """The model to broadcast, and the table of all longer contexts for what it does not hold."""
    counts = cut_lineage(context_counts(texts))
    short = counts.groupBy(_last(F.col("gram"), 2).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    entries = long_contexts(counts)
    longest = entries.where((F.col("n") > 0) & (F.col("entry").bitwiseAND(7) == DEPTHS[-1]))
    top = most_frequent(longest, frequent_grams).select(F.shiftright("entry", 3).alias("gram"), F.col("log10").cast("float").alias("log10")).toArrow()
    return ByteModel(*(column.to_numpy() for column in (short["gram"], short["n"], top["gram"], top["log10"]))), entries


class ByteModel:
    """log10 probabilities of a byte after up to two before it, and those of frequent grams of the longest depth."""

    def __init__(self, gram: np.ndarray, n: np.ndarray, frequent: np.ndarray, log10: np.ndarray):
        self.counts, self.frequent = (gram, n), (frequent, log10)

    # The tables below are built where they are used: they are much larger than what they are built from.

    @cached_property
    def short(self) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities after each context of up to two bytes, and the row of each pair of bytes in them."""
        gram, n = self.counts
        none = _predict(np.bincount(gram & 0xFF, n, 256)[None, :], np.full((1, 256), 1 / 256))
        one = _predict(np.bincount(gram & 0xFFFF, n, 1 << 16).reshape(256, 256), np.repeat(none, 256, 0))
        # Contexts of two bytes that were never seen are predicted from the last one.
        row = (np.arange(1 << 16) & 0xFF).astype(np.int32)
        contexts, of = np.unique(gram >> 8, return_inverse=True)
        counts = np.zeros((len(contexts), 256))
        counts[of, gram & 0xFF] = n
        row[contexts] = 256 + np.arange(len(contexts), dtype=np.int32)
        return np.log10(np.concatenate([one, _predict(counts, one[contexts & 0xFF])])), row

    @cached_property
    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The frequent grams and their probabilities by slot."""
        frequent, log10 = self.frequent
        held, value = np.full(1 << SLOT_BITS, -1, np.int64), np.zeros(1 << SLOT_BITS, np.float32)
        probe = 0
        while len(frequent):
            slot = self._slot(frequent, probe)
            first = np.zeros(len(slot), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            first &= held[slot] == -1
            held[slot[first]], value[slot[first]] = frequent[first], log10[first]
            frequent, log10, probe = frequent[~first], log10[~first], probe + 1
        return held, value

    def _slot(self, gram: np.ndarray, probe: int) -> np.ndarray:
        return (((gram << 8) + probe).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def shortly(self, gram: np.ndarray) -> np.ndarray:
        """Each gram's last byte as predicted from the two before it."""
        log10, row = self.short
        return log10[row[gram >> 8 & 0xFFFF], gram & 0xFF]

    def score(self, body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sum over each row's frequent grams, all other grams in order, and where each row's begin."""
        gram, closed = _grams(body, at)
        held, value = self.slots
        log10 = np.zeros(len(gram), np.float32)
        known, left, probe = np.zeros(len(gram), bool), np.arange(len(gram)), 0
        while len(left):
            slot = self._slot(gram[left], probe)
            found = held[slot]
            same = found == gram[left]
            log10[left[same]], known[left[same]] = value[slot[same]], True
            # A gram in the table would have taken the first free slot.
            left, probe = left[~same & (found != -1)], probe + 1
        other = np.flatnonzero(~known)
        return np.add.reduceat(log10, closed[:-1], dtype=np.float64), gram[other], np.searchsorted(other, closed)


def gram_scores(grams: DataFrame, model: Broadcast, entries: DataFrame) -> DataFrame:
    """``(gram, log10)`` for each distinct gram: from the longest context that has seen its last byte, after the escapes of those that have not."""

    def shortly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column("gram")
            yield pa.record_batch([gram, pa.array(model.value[0].shortly(gram.to_numpy()))], names=["gram", "log10"])

    asked = [(depth, kind) for depth in DEPTHS for kind in (0, ESCAPE)]
    keys = F.array(*(_entry(_last(F.col("gram"), depth).bitwiseOR(kind), depth) for depth, kind in asked))
    short = grams.distinct().mapInArrow(shortly, "gram bigint, log10 double").withColumnRenamed("log10", "short")
    met = short.select("gram", "short", F.posexplode(keys).alias("place", "entry")).join(entries.select("entry", "log10"), "entry", "left")
    value = lambda *key: F.max(F.when(F.col("place") == asked.index(key), F.col("log10")))
    score = F.first("short")
    for depth in DEPTHS:
        score = F.coalesce(value(depth, 0), F.coalesce(value(depth, ESCAPE), F.lit(0.0)) + score)
    return met.groupBy("gram").agg(score.alias("log10"))


def _predict(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Blend counts with the shorter context's prediction; escapes are estimated by the number of distinct symbols."""
    seen = counts > 0
    total, distinct = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    left = np.where(seen, 0, shorter).sum(1, keepdims=True)
    escape = np.where(left > 0, distinct, 0)
    escape = np.where(total == 0, 1, escape)
    return np.where(seen, counts, escape * shorter / np.where(left > 0, left, 1)) / (total + escape)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` hashes and occurrences over all rows, with one end (word 0) per row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, body, at in W.row_blocks(batch, "text"):
                word, n = np.unique(W.word_hashes(body, at, W.SPACED)[0].view(np.int64), return_counts=True)
                yield pa.record_batch([pa.array(np.append(word, END)), pa.array(np.append(n, rows.num_rows))], names=["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent_words: int = FREQUENT_WORDS, frequent_grams: int = FREQUENT_GRAMS) -> DataFrame:
    """One row per input row: ``id, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are words, A-Z as a-z, and one end.  ``n_known`` of them occur in ``training``, which has
    ``train_tokens`` in all; ``base_score`` is the text's log10 probability by smoothed word frequency and
    ``score`` that by the byte model.  Null texts are empty: an end alone.  With no training rows, every
    byte is equally likely.  Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    learn = training.select(F.col(f"`{text_column}`").alias("text"))
    model, entries = fit_byte_model(learn, frequent_grams)
    counts = cut_lineage(word_counts(learn))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = most_frequent(counts, frequent_words).toArrow().sort_by("word")
    shared = context.broadcast((model, top["word"].to_numpy(), top["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, n = shared.value
        known, n = np.append(known, np.iinfo(np.int64).max), np.append(n, 0)
        logs = np.log10(n + 0.5)
        for number, rows, body, at in W.numbered(batches, "text"):
            hashes, first = W.word_hashes(body, at, W.SPACED)
            word = hashes.view(np.int64)
            place = np.searchsorted(known, word)
            common = (known[place] == word) & (n[place] > 0)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            rare = word[~common]
            bounds = np.concatenate([[0], np.cumsum(~common)])[first]
            likely, grams, from_gram = model.score(body, at)
            yield pa.record_batch(
                [
                    number, rows.column("id"), pa.array(np.diff(first) + 1), pa.array(sums(common)), pa.array(sums(np.where(common, logs[place], 0.0))),
                    pa.array(likely), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(rare)),
                    pa.ListArray.from_arrays(pa.array(from_gram, pa.int32()), pa.array(grams)),
                ],
                names=["row", "id", "n_tokens", "known", "logs", "likely", "rare", "grams"],
            )

    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    scored = cut_lineage(source.mapInArrow(score, f"row bigint, id {kind}, n_tokens bigint, known bigint, logs double, likely double, rare array<bigint>, grams array<bigint>"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")
    )
    grams = scored.select("row", F.explode("grams").alias("gram"))
    unlikely = grams.join(gram_scores(grams.select("gram"), shared, entries), "gram").groupBy("row").agg(F.sum("log10").alias("unlikely"))
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    each = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.drop("rare", "grams").join(rare, "row", "left").join(unlikely, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 0.5)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("likely") + F.coalesce("unlikely", F.lit(0.0))).alias("score"),
    )
