"""Exact token counts of whole texts, from a transducer compiled out of the tokenizer's vocabulary.

A block of texts is cut into chunks that all run through the transducer at once, one byte per step.
The transducer starts afresh at every piece (the units that the tokenizer never merges across), so a
chunk in which a piece starts ends in the same state whatever comes before it.  For the other chunks, in
long unbroken text, maps from the states that may enter them to their last states are composed by a
parallel prefix scan.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvshift.llm import words as W
from kvshift.llm.bpe_transducer import START, CountingTransducer

CHUNK = 128
MAX_STATES = 300_000
"""States a task keeps; beyond that it starts a new transducer and compiles what it meets again."""

LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d"]
"""What forms one piece with an apostrophe before it."""


@cache
def _classes() -> np.ndarray:
    kind = np.full(0x110000, OTHER, np.uint8)
    first = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    kind[first == ord("L")], kind[first == ord("N")] = LETTER, NUMBER
    kind[WHITE_SPACE] = BLANK
    kind[0x20] = SPACE
    return kind


def piece_starts(body: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For every byte, whether a piece of its row starts there.

    A piece is a run of letters, of numbers or of other marks, with one space before it if there is one;
    an apostrophe with its suffix; or white space, of which the last character before a mark stands apart.
    """
    lead = np.flatnonzero((body & 0xC0) != 0x80)
    code = body[lead].astype(np.int32)
    padded = np.concatenate([body, np.zeros(3, np.uint8)])
    for low, size, mask in ((0xC0, 1, 0x1F), (0xE0, 2, 0x0F), (0xF0, 3, 0x07)):
        wide = np.flatnonzero((code >= low) & (code < 0x100) & (body[lead] >= low) & (body[lead] < (0xE0, 0xF0, 0xF8)[size - 1]))
        value = code[wide] & mask
        for k in range(1, size + 1):
            value = value << 6 | padded[lead[wide] + k] & 0x3F
        code[wide] = value
    kind = _classes()[code]
    first = np.zeros(len(lead) + 1, bool)
    first[np.searchsorted(lead, at)] = True
    blank = kind >= SPACE
    starts = first[:-1].copy()
    if len(lead) > 1:
        before, now = kind[:-1], kind[1:]
        last = np.ones(len(lead), bool)
        last[:-1] = ~blank[1:] & ~first[1:-1]
        last[-1] = False
        changed = np.where(blank[1:], ~blank[:-1] | last[1:], np.where(blank[:-1], before == BLANK, before != now))
        starts[1:] |= changed
    for i in np.flatnonzero((code == 0x27) & starts):
        for suffix in SUFFIXES:
            end = i + 1 + len(suffix)
            if end <= len(code) and not first[i + 1 : end].any() and all(code[i + 1 + k] == ord(c) for k, c in enumerate(suffix)):
                starts[i + 1 : end] = False
                if end < len(code):
                    starts[end] |= not blank[end] or starts[end]
                break
    out = np.zeros(len(body), bool)
    out[lead] = starts
    return out


class TokenCounter:
    def __init__(self, definition: str):
        self.definition = definition
        self.special = [t["content"].encode() for t in json.loads(definition).get("added_tokens", [])]
        self._start()

    def _start(self, bits: int = 20) -> None:
        self.transducer = CountingTransducer(self.definition)
        self.size = 0
        self._table(bits)

    def _table(self, bits: int) -> None:
        self.bits = bits
        self.keys, self.next, self.change = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int16)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, key: np.ndarray) -> np.ndarray:
        """The table slot of each transition; compiles those that are not there yet."""
        slot = self._slot(key)
        todo = np.flatnonzero(self.keys[slot] != key)
        while len(todo):
            empty = self.keys[slot[todo]] == -1
            if empty.any():
                new = np.unique(key[todo[empty]])
                if (self.size + len(new)) * 2 > len(self.keys):
                    old = self.keys >= 0
                    held = self.keys[old], self.next[old], self.change[old]
                    self._table(self.bits + 1)
                    self._insert(*held)
                    return self._find(key)
                made = [self.transducer.step(int(k) >> 8, int(k) & 255) for k in new]
                self._insert(new, *(np.array(x) for x in zip(*made)))
                self.size += len(new)
                slot[todo] = self._slot(key[todo])
            else:
                slot[todo] = (slot[todo] + 1) & (len(self.keys) - 1)
            todo = todo[self.keys[slot[todo]] != key[todo]]
        return slot

    def _insert(self, keys: np.ndarray, after: np.ndarray, change: np.ndarray) -> None:
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            own = self.keys[slot] == keys
            self.next[slot[own]], self.change[slot[own]] = after[own], change[own]
            keys, after, change, slot = keys[~own], after[~own], change[~own], (slot[~own] + 1) & (len(self.keys) - 1)

    def _run(self, text: np.ndarray, starts: np.ndarray, change: np.ndarray | None, chunk: np.ndarray, low: np.ndarray, high: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Run chunks from byte ``low`` to ``high``, noting the change at every byte if asked; returns their last states."""
        state = state.copy()
        for j in range(int(low.min()), int(high.max())):
            on = np.flatnonzero((low <= j) & (j < high))
            own = chunk[on]
            slot = self._find(np.where(starts[own, j], START, state[on]).astype(np.int64) << 8 | text[own, j])
            state[on] = self.next[slot]
            if change is not None:
                change[own, j] = self.change[slot]
        return state

    def _scan_maps(self, text: np.ndarray, starts: np.ndarray, whole: np.ndarray, length: np.ndarray, state: np.ndarray) -> None:
        """Fill in the last ``state`` of every chunk in which no piece starts (``whole``).

        Such a chunk's map holds each state that may enter it: the known one after another kind of chunk, else
        what the previous chunk's map leads to, beginning with ``START``.  Maps stay small, since the transducer soon
        forgets how a chunk was entered, or comes back to a state that it had in periodic text.
        """
        own = np.flatnonzero(whole)
        inner = whole[own - 1]
        new = own << 32 | np.where(inner, START, state[own - 1])
        entered = new[~inner]
        entries = last = np.zeros(0, np.int64)
        while len(new):
            chunk = new >> 32
            after = self._run(text, starts, None, chunk, np.zeros(len(new), np.int64), length[chunk], new & 0xFFFFFFFF)
            entries, last = np.concatenate([entries, new]), np.concatenate([last, after])
            goes_on = np.append(whole, False)[chunk + 1]
            new = np.setdiff1d((chunk + 1 << 32 | after)[goes_on], entries)
        order = np.argsort(entries)
        entries, last = entries[order], last[order]
        wanted = (entries >> 32) + 1 << 32 | last
        follows = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
        follows = np.where(entries[follows] == wanted, follows, np.arange(len(entries)))
        real = np.zeros(len(entries), bool)
        real[np.searchsorted(entries, entered)] = True
        # Each turn composes the maps of twice as many neighbouring chunks.
        for _ in range(len(own).bit_length()):
            real[follows[real]] = True
            follows = follows[follows]
        state[entries[real] >> 32] = last[real]

    def count(self, body: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tokens of every row; special strings inside a text count as one token each."""
        if len(self.transducer.states) > MAX_STATES:
            self._start(self.bits)
        cuts, extra = self._special(body, at)
        starts = piece_starts(body, np.union1d(at, cuts.ravel()) if len(cuts) else at)
        chunks = -(-len(body) // CHUNK)
        if not chunks:
            return np.zeros(len(at) - 1, np.int64)
        pad = lambda x: np.concatenate([x, np.zeros(chunks * CHUNK - len(x), x.dtype)]).reshape(chunks, CHUNK)
        text, begin = pad(body), pad(starts)
        length = np.full(chunks, CHUNK)
        length[-1] = len(body) - (chunks - 1) * CHUNK
        change = np.zeros((chunks, CHUNK), np.int16)
        synced = begin.any(1)
        head = np.where(synced, begin.argmax(1), length)
        state = np.full(chunks, -1, np.int64)
        own = np.flatnonzero(synced)
        state[own] = self._run(text, begin, change, own, head[own], length[own], np.zeros(len(own), np.int64))
        if not synced.all():
            self._scan_maps(text, begin, ~synced, length, state)
        own = np.flatnonzero(head)
        if len(own):
            self._run(text, begin, change, own, np.zeros(len(own), np.int64), head[own], state[own - 1])
        flat = change.ravel()
        for low, high in cuts:
            flat[low:high] = 0
        sums = np.concatenate([[0], np.cumsum(flat, dtype=np.int64)])
        return sums[at[1:]] - sums[at[:-1]] + extra

    def _special(self, body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, data = [], body.tobytes()
        for text in self.special:
            low = data.find(text)
            while low >= 0:
                row = np.searchsorted(at, low, "right") - 1
                if low + len(text) <= at[row + 1]:
                    found.append((low, low + len(text), row))
                low = data.find(text, low + len(text))
        found = np.array(found, np.int64).reshape(-1, 3)
        return found[:, :2], np.bincount(found[:, 2], minlength=len(at) - 1)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``id, n_bytes, n_tokens``, as the byte-level BPE tokenizer would count them.

    Null and empty texts have none of either.  Only the id and the text are read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or TokenCounter(shared.value)
            for rows, body, at in W.row_blocks(batch, "text"):
                yield pa.record_batch([rows.column("id"), pa.array(np.diff(at)), pa.array(counter.count(body, at))], names=schema.names)

    return docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(count, schema)
