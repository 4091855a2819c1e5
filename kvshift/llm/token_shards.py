"""Token-id files: texts encoded, ordered by document id and grammar-compressed shard by shard.

A file is a Parquet part of one-row shards.  Each shard holds the ids of its documents (as 32-bit
symbols and rules, see ``grammar``), the documents' ids and their bounds, so that any document, or any
range of one, decodes without reading its neighbours.  Spark's writer commits whole tasks, so a lost
executor leaves no partial or repeated shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvshift.llm import words as W
from kvshift.llm.grammar import Grammar, compress

SHARD_BYTES = 4 << 20
"""Text per shard; a longer document has a shard of its own."""

CACHED_PIECES = 500_000
"""Distinct pieces of text whose ids a worker remembers; beyond that it forgets and encodes them again."""

# Words of Latin letters and of marks that belong to no contraction or special token.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ.,;:!?#$%&*|()]+")
# Byte-level vocabularies write bytes as characters: visible Latin-1 ones stand for themselves, the others
# follow from U+0100 on in order.
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_MARKS = {byte: 0x100 + i for i, byte in enumerate(HIDDEN)}
RUNS = re.compile("[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")

SPACE, LETTER, MARK, OTHER = range(4)
KIND = np.full(256, OTHER, np.uint8)
"""What each byte is.  A word of ASCII letters and plain marks alone is cut into runs of either."""
KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KIND[list(b".,;:!?#$%&*|()")] = MARK


def pieces(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces that a text's words are encoded in: first bytes, ends, whether each is a plain run, and the text.

    Plain runs are in lower case in the text returned; a word with any other character is one piece, as written.
    """
    starts, ends = W.word_bounds(body, at, W.SPACED_EXACT)
    if not len(starts):
        return starts, ends, np.zeros(0, bool), body
    kind = KIND[body]
    inside = kind != SPACE
    kind[inside] = np.where(np.repeat(np.maximum.reduceat(kind, starts) == OTHER, ends - starts), OTHER, kind[inside])
    begins, closes = np.zeros(len(body), bool), np.zeros(len(body), bool)
    turns = kind[1:] != kind[:-1]
    begins[1:], closes[:-1] = turns & inside[1:], turns & inside[:-1]
    begins[starts], closes[ends - 1] = True, True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, kind[starts] != OTHER, body | (kind == LETTER).view(np.uint8) << 5


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that drops white space, each piece of a word once.

    The tokenizer must encode words, and runs of letters and of marks within a word, independently, as
    those with word-end marks do.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.base = 1 + max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self._forget()

    def _forget(self) -> None:
        self.known, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[bytes], plain: np.ndarray) -> None:
        """Encode new pieces; ``plain`` ones need no rules but the vocabulary's."""
        run = self.tokenizer.model.tokenize
        found = [[t.id for t in run(text.decode())] if simple else self._word(text.decode("utf-8", "replace")) for text, simple in zip(texts, plain.tolist())]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begin = len(self.ids) + np.cumsum(sizes) - sizes
        place = np.searchsorted(self.known, hashes)
        self.known, self.begin, self.size = (np.insert(a, place, b) for a, b in ((self.known, hashes), (self.begin, begin), (self.size, sizes)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])

    def _word(self, text: str) -> list[int]:
        if PLAIN.fullmatch(text) is None:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        runs = (run.encode().decode("latin-1").translate(BYTE_MARKS) for run in RUNS.findall(text.lower()))
        return [t.id for run in runs for t in self.tokenizer.model.tokenize(run)]

    def encode(self, body: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, each closed by ``end_id``, and the index of each row's first id."""
        starts, ends, plain, text = pieces(body, at)
        first = np.searchsorted(starts, at)
        distinct, where, of = np.unique(W.run_hashes(text, starts, ends, W.SPACED_EXACT), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self._forget()
        near = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = near < len(self.known)
        new[inside] = self.known[near[inside]] != distinct[inside]
        if new.any():
            data, at_new = text.tobytes(), where[new]
            self._learn(distinct[new], [data[i:j] for i, j in zip(starts[at_new].tolist(), ends[at_new].tolist())], plain[at_new])
            near = np.searchsorted(self.known, distinct)
        size = self.size[near][of] if len(of) else np.zeros(0, np.int64)
        begin = self.begin[near][of] if len(of) else np.zeros(0, np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        bounds = total[first] + np.arange(len(first))
        ids = np.empty(bounds[-1], np.uint32)
        last = np.zeros(len(ids), bool)
        last[bounds[1:] - 1] = True
        ids[last] = end_id
        ids[~last] = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        return ids, bounds


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process, kept from task to task with the words that it knows."""
    return WordEncoder(definition)


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write all documents in ascending id order.

    Null and empty texts are the end id alone; null ids come first; rows that share an id are all kept.
    An empty table gives an empty set of files.  Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_column].dataType
    schema = T.StructType(
        [
            *(T.StructField(x, T.IntegerType()) for x in ("part", "shard")),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("base", T.IntegerType()),
            T.StructField("ids", T.ArrayType(kind)),
            *(T.StructField(x, T.BinaryType()) for x in ("symbols", "bounds", "rules", "lengths")),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = 0
        for batch in batches:
            encoder = worker_encoder(definition.value)
            for rows, body, at in W.row_blocks(batch, "text", SHARD_BYTES):
                tokens, bounds = encoder.encode(body, at, end_id)
                made = compress(tokens, bounds, encoder.base)
                own = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("id"))
                binary = [made.symbols, made.bounds.astype(np.int64), made.rules.astype(np.uint32), made.lengths.astype(np.uint32)]
                yield pa.record_batch(
                    [
                        pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(tokens)], pa.int64()),
                        pa.array([encoder.base], pa.int32()), own, *(pa.array([x.tobytes()], pa.binary()) for x in binary),
                    ],
                    names=schema.names,
                )
                shard += 1

    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, schema).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``id, start, n_tokens, tokens``: the ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    # One row per written part, then a running sum within each part.
    before = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = sizes.select("part", "shard", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")).alias("within"))
    starts = within.join(before, "part").select("part", "shard", (F.col("before") + F.col("within")).alias("start"))
    kind = shards.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()), T.StructField("id", kind), T.StructField("offset", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                grammar = Grammar(get("symbols", np.uint32), get("bounds", np.int64), get("rules", np.uint32).reshape(-1, 2).astype(np.int64), get("lengths", np.uint32).astype(np.int64), batch.column("base")[i].as_py())
                at = np.concatenate([[0], np.cumsum(grammar.sizes(grammar.symbols))])[grammar.bounds]
                own, data = batch.column("ids")[i].values, pa.py_buffer(grammar.expand().tobytes())
                tokens = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((at * 4).astype(np.int32)), data])
                number = [pa.array(np.full(len(own), batch.column(x)[i].as_py(), np.int32)) for x in ("part", "shard")]
                yield pa.record_batch([*number, own, pa.array(at[:-1]), pa.array(np.diff(at)), tokens], names=schema.names)

    # One row per shard: sent to all tasks, so that the decoded ids stay where they are.
    return shards.mapInArrow(decode, schema).join(F.broadcast(starts), ["part", "shard"]).select("id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "tokens")
