"""License scan by diagonal voting.

All rolling word runs of all texts are joined to the positions where templates hold the same run.  Each
match votes for a diagonal, its position in the text less that in the template.  A phrase stands where
one diagonal has a vote from each of its runs.  For longer notices, diagonals next to each other, as
words added or left out produce them, are merged into places.  A place is verified by the share of the
notice's runs that it holds in their order, within twice the notice's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvshift.llm import words as W
from kvshift.llm.license_templates import NOTICES, PHRASES

RUN = 3
COVERED = 0.6
TEXT_START = 0
"""Stands before the runs of every text and matches a template of its own, so that no text is lost in the join."""


def _templates(docs: DataFrame, phrases: list, notices: list) -> DataFrame:
    """``(run, template, at, runs, exact, label)`` for every run of every template."""
    rows = [(TEXT_START, -1, 0, 1, True, None)]
    for number, (label, text) in enumerate([*phrases, *notices]):
        runs, _ = W.shingles(*W.word_hashes(*W.text_bytes(pa.array([text])), W.ALPHANUMERIC), RUN, whole_if_short=False)
        if not len(runs):
            raise ValueError(f"a template needs {RUN} words or more: {text!r}")
        rows += [(int(run), number, i, len(runs), number < len(phrases), label) for i, run in enumerate(runs.view(np.int64))]
    return docs.sparkSession.createDataFrame(rows, "run bigint, template int, at int, runs int, exact boolean, label string")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows, body, at in W.numbered(batches, "text"):
        hashes, first = W.word_hashes(body, at, W.ALPHANUMERIC)
        runs, begin = W.shingles(hashes, first, RUN, whole_if_short=False)
        marked = np.insert(runs.view(np.int64), begin[:-1], TEXT_START)
        lists = pa.ListArray.from_arrays(pa.array(begin + np.arange(len(begin)), pa.int32()), pa.array(marked))
        yield pa.record_batch([number, rows.column("id"), pa.array(np.diff(first), pa.int64()), lists], names=["row", "id", "n_words", "marked"])


def runs_in_order(pos: np.ndarray, at: np.ndarray, runs: int) -> int:
    """The most runs of a notice that stand in its order, within twice its length.

    Matches come by position ``pos`` in the text, those of one position by falling ``at``, their place in the notice.
    """
    never = -(1 << 60)
    # The latest start of a sequence of c runs that ends with run a.
    start = np.full((runs, runs + 1), never)
    found = 0
    for p, a in zip(pos, at):
        if a:
            np.maximum(start[a, 2:], start[:a, 1:-1].max(0), out=start[a, 2:])
        start[a, 1] = p
        found = max(found, int(np.flatnonzero(p - start[a] < 2 * (runs + RUN - 1))[-1]))
    return found


def _share_in_order(pos: pd.Series, at: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([0.0 if p is None else runs_in_order(p, a, r) / r for p, a, r in zip(pos, at, runs)], dtype="float64")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: list = PHRASES, notices: list = NOTICES) -> DataFrame:
    """One row per input row: ``id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts all places of phrases, ``first_word`` and ``last_word`` are the smallest and largest
    first word of one (null without any).  ``labels`` adds those of notices; both are sorted and joined by
    commas.  ``score`` is 1 with a phrase, else the largest share of a notice found, 0 without any.  Null
    texts have no words.  The templates are the caller's and are broadcast; other columns are not read.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    text, template = ["row", "id", "n_words"], ["template", "label", "exact", "runs"]
    # All that follows groups the matches of one text, so they are moved once.
    matches = (
        source.mapInArrow(_runs, f"row bigint, id {kind}, n_words bigint, marked array<bigint>")
        .select(*text, F.posexplode("marked").alias("i", "run"))
        .join(F.broadcast(_templates(docs, phrases, notices)), "run")
        .select(*text, *template, (F.col("i") - 1).alias("pos"), "at")
        .repartition("row")
    )
    diagonals = matches.groupBy(*text, *template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(F.collect_list("at").alias("at")).where("NOT exact OR size(at) = runs")
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) >= F.col("runs") + RUN, F.lit(True))
    # Sorted, the matches of one position come by falling place in the template.
    voted = F.transform("at", lambda a: F.struct((F.col("diagonal") + a).alias("pos"), (-a).alias("back")))
    places = (
        diagonals.withColumn("voted", voted).withColumn("far", (F.col("exact") | far).cast("int"))
        .withColumn("place", F.sum("far").over(by_diagonal))
        .groupBy(*text, *template, "place")
        .agg(F.min("diagonal").alias("start"), F.sort_array(F.flatten(F.collect_list("voted"))).alias("voted"))
    )
    likely = ~F.col("exact") & (F.size(F.array_distinct("voted.back")) >= COVERED * F.col("runs"))
    share = F.pandas_udf(_share_in_order, "double")(F.when(likely, F.col("voted.pos")), F.when(likely, F.transform("voted", lambda m: -m["back"])), F.col("runs"))
    verified = places.withColumn("covered", F.when(F.col("exact"), F.lit(1.0)).otherwise(share)).where(F.col("exact") | (F.col("covered") >= COVERED))
    found = F.col("template") >= 0
    base = F.col("exact") & found
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return verified.groupBy(*text).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("covered"))), F.lit(0.0)).alias("score"),
    ).drop("row")
