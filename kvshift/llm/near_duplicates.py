"""Near-duplicate documents by min-max hashing.

A document is the set of its ``shingle``-word runs.  Every permutation of the hash space gives two
signature values, the least and the greatest permuted hash, so ``permutations`` evaluations yield
twice as many values, each equal between two documents with the probability of their similarity.
Values are banded; documents that agree on a whole band share a bucket and are compared on their full
sets.  With 288 values in bands of six, a pair at the threshold of 0.8 shares no band once in about
two million cases.

Copies are cheap: documents with equal sets count once from the start, so a text copied a million
times is one member.  Large buckets are compared in slices against their first member, and only
members that this leaves outside the bucket's main component meet the rest, slice by slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvshift.llm import words as W
from kvshift.llm.components import connected_components
from kvshift.session import cut_lineage

PERMUTATIONS = 144
BAND_ROWS = 6
SLICE = 256

FILTER_BITS = 26
"""Logarithm of the bits that mark which texts are wanted; more texts than bits only make the marks less telling."""


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 5,
    similarity_percent: int = 80,
) -> DataFrame:
    """One row per input row: ``id, n_shingles, component_id, kept``.

    Documents whose sets share at least ``similarity_percent`` of their union are linked;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks that document.
    A text of fewer words than a shingle is one shingle.  Null or wordless texts have an empty set,
    link with nothing and are kept.  Rows with a null id are kept with a null component; rows that
    share an id count as versions of one document.  Other columns are not read.
    """
    signed = cut_lineage(signatures(docs, id_column, text_column, shingle))
    sets = ["n_shingles", "set_a", "set_b"]
    same = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*sets).agg(F.min("id").alias("same_as"))
    links = _links(docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text"), signed, same, shingle, similarity_percent)
    component = connected_components(links)
    standing = same.join(component, same.same_as == component.node, "left").select(*sets, F.coalesce("component", "same_as").alias("component_id"))
    found = signed.drop("bands").join(standing, sets, "left")
    return found.select(
        "id",
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def signatures(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """Per row its id, the size of its shingle set, two hashes of that set and its band keys."""
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_column].dataType),
            *(T.StructField(name, T.LongType()) for name in ("n_shingles", "set_a", "set_b")),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(11).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for rows, body, at in W.row_blocks(batch, "text"):
                grams, first = W.shingles(*W.word_hashes(body, at, W.SPACED), shingle)
                facts = np.zeros((3, rows.num_rows), np.uint64)
                keys = []
                for i in range(rows.num_rows):
                    own = np.unique(grams[first[i] : first[i + 1]])
                    if len(own):
                        facts[:, i] = len(own), own.sum(), W.mix(own).sum()
                        keys.append(_band_keys(own, factors))
                counts = np.where(facts[0] > 0, 2 * PERMUTATIONS // BAND_ROWS, 0)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)),
                )
                yield pa.record_batch([rows.column("id"), *(pa.array(x) for x in facts.view(np.int64)), bands], names=schema.names)

    return docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text").mapInArrow(sign, schema)


def _band_keys(own: np.ndarray, factors: np.ndarray, step: int = 1024) -> np.ndarray:
    """Least and greatest value of the set under every permutation, hashed band by band."""
    least, most = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(factors), np.uint64)
    for low in range(0, len(own), step):
        permuted = np.multiply.outer(factors, own[low : low + step])
        np.minimum(least, permuted.min(1), out=least)
        np.maximum(most, permuted.max(1), out=most)
    rows = np.concatenate([least, most]).reshape(-1, BAND_ROWS)
    key = np.arange(len(rows), dtype=np.uint64)
    for value in rows.T:
        key = W.mix(key * np.uint64(0x9E3779B97F4A7C15) + value)
    return key


def _links(texts: DataFrame, signed: DataFrame, same: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(a, b)`` rows that connect exactly the distinct sets that confirmed links connect."""
    bands = signed.join(same.select(F.col("same_as").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    members = cut_lineage(_shared_bands(bands))
    ids = members.select("id").distinct()
    wanted = texts.where(_marks(ids)("id")).join(ids, "id", "left_semi")
    sets = cut_lineage(_shingle_sets(wanted, shingle))

    slices = F.ceil(F.col("n") / SLICE).cast("int")
    members = members.withColumn("slices", slices).withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    near_hub = members.select(
        "band",
        F.explode(F.when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array("slice"))).alias("p"),
        F.lit(0).alias("q"),
        "id",
    )
    links = cut_lineage(_compare(near_hub, sets, percent))

    large = members.where("slices > 1")
    if large.isEmpty():
        return links
    component = connected_components(links)
    large = large.join(component, large.id == component.node, "left").withColumn("part", F.coalesce("component", "id"))
    parts = large.groupBy("band", "part").agg(F.count(F.lit(1)).alias("m"))
    main = parts.groupBy("band").agg(F.max(F.struct("m", "part")).alias("main"), F.sum("m").alias("all"))
    main = main.where("all > main.m").select("band", F.col("main.part").alias("main"), F.ceil((F.col("all") - F.col("main.m")) / SLICE).cast("int").alias("rest"))
    main = cut_lineage(main)
    if main.isEmpty():
        return links
    large = large.join(main, "band").withColumn("of_rest", F.pmod(F.xxhash64("id"), F.col("rest")).cast("int"))
    columns = ["band", "p", "q", "id"]
    every = large.withColumn("p", F.explode(F.sequence(F.lit(0), F.col("rest") - 1))).withColumn("q", F.col("slice")).select(columns)
    apart = large.where("part <> main").withColumn("p", F.col("of_rest")).withColumn("q", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(columns)
    groups = cut_lineage(every.unionByName(apart).distinct())
    return links.unionByName(_compare(groups, sets.where(_marks(groups.select("id").distinct())("id")), percent))


def _shared_bands(bands: DataFrame) -> DataFrame:
    """``band, n, hub, id``: members of the bands that hold several ids, with their number and the smallest of them.

    Of bands that hold the same ids, one is given: they need one comparison.
    """
    # Most bands hold one document, so summing them up before they are dealt out would only widen them.  Dealt out once, they
    # serve both uses; the condition, always true, is the one that the join would add to its own use alone.
    bands = bands.where("band IS NOT NULL").repartition("band")
    size = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("hub"), F.expr("bit_xor(xxhash64(id))").alias("x"), F.expr("sum(xxhash64(id, 1) >> 20)").alias("y")).where("n > 1")
    buckets = size.groupBy("n", "hub", "x", "y").agg(F.min("band").alias("band")).select("band", "n", "hub")
    return bands.join(buckets, "band")


def _marks(ids: DataFrame) -> Callable[[str], Column]:
    """A test of an id column that every one of the ids passes and few others do, so that few texts are moved in vain.

    Each id sets two of a fixed number of bits, which are broadcast.
    """
    places = F.explode(F.array(*(F.shiftright(F.xxhash64("id"), s).bitwiseAND((1 << FILTER_BITS) - 1) for s in (0, 32)))).alias("place")
    set_bits = ids.select(places).groupBy(F.shiftright("place", 5).cast("int").alias("at")).agg(F.bit_or(F.expr("1L << int(place & 31)")).alias("bits")).toArrow()
    words = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    words[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(words)

    def marked(hashes: pd.Series) -> pd.Series:
        passed = np.ones(len(hashes), bool)
        for shift in (0, 32):
            place = hashes.to_numpy(np.int64) >> shift & (1 << FILTER_BITS) - 1
            passed &= shared.value[place >> 5] >> (place & 31).astype(np.uint32) & 1 == 1
        return pd.Series(passed)

    test = F.pandas_udf(marked, "boolean")
    return lambda column: test(F.xxhash64(column))


def _shingle_sets(texts: DataFrame, shingle: int) -> DataFrame:
    schema = T.StructType([texts.schema["id"], T.StructField("grams", T.BinaryType())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, body, at in W.row_blocks(batch, "text"):
                grams, first = W.shingles(*W.word_hashes(body, at, W.SPACED), shingle)
                own = [np.unique(grams[first[i] : first[i + 1]]).tobytes() for i in range(rows.num_rows)]
                yield pa.record_batch([rows.column("id"), pa.array(own, pa.binary())], names=schema.names)

    return texts.mapInArrow(collect, schema)


def _compare(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the members of every ``(band, p, q)`` group on full sets; link each to its first relative."""
    id_type = sets.schema["id"].dataType
    keys = ["band", "p", "q"]
    rows = groups.join(sets, "id").select(*keys, "id", "grams").repartition(*keys).sortWithinPartitions(*keys, "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, own = None, [], []
        a, b = [], []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in (*keys, "id", "grams")]
            for *now, node, grams in zip(*columns):
                if now != key:
                    _relate(ids, own, percent, a, b)
                    key, ids, own = now, [], []
                ids.append(node)
                own.append(np.frombuffer(grams, np.uint64))
            yield pa.record_batch([pa.array(a, batch.schema.field("id").type), pa.array(b, batch.schema.field("id").type)], names=["a", "b"])
            kind = batch.schema.field("id").type
            a, b = [], []
        _relate(ids, own, percent, a, b)
        if a:
            yield pa.record_batch([pa.array(a, kind), pa.array(b, kind)], names=["a", "b"])

    return rows.mapInArrow(compare, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])).distinct()


def _relate(ids: list, own: list[np.ndarray], percent: int, a: list, b: list) -> None:
    if len(ids) < 2:
        return
    first = components_of_similar(own, percent)
    for i in np.flatnonzero(first != np.arange(len(ids))):
        a.append(ids[i])
        b.append(ids[first[i]])


def components_of_similar(own: list[np.ndarray], percent: int, width: int = 4096) -> np.ndarray:
    """For each set the index of the first set that it reaches over pairs similar enough."""
    sizes = np.array([len(x) for x in own])
    grams, owner = np.concatenate(own), np.repeat(np.arange(len(own)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.concatenate([[0], np.cumsum(grams[1:] != grams[:-1])]) if len(grams) else np.zeros(0, np.int64)
    shared = np.bincount(column)[column] > 1 if len(grams) else np.zeros(0, bool)
    owner, column = owner[shared], column[shared]
    column = np.concatenate([[0], np.cumsum(column[1:] != column[:-1])]) if len(column) else column
    common = np.zeros((len(own), len(own)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(own), width), np.float32)
        has[owner[part], column[part] - low] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(own))
    while True:
        least = np.where(linked, first[None, :], len(own)).min(1)
        if (least == first).all():
            return first
        first = least
