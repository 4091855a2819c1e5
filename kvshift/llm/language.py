"""Language identification by error-correcting output codes over byte n-grams.

Every language has a binary codeword.  For each bit a linear classifier over hashed three-byte grams
says how much more a text looks like the languages with a one than like those with a zero; decoding
weighs each bit by the loss of its margin and takes the nearest codeword.  Texts whose two nearest
codewords are about equally far are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvshift.llm import words as W

SLOT_BITS = 15
SAMPLE_PER_LANGUAGE = 20_000
"""Labelled texts learned per language at most, chosen by a hash of the text (an expected number)."""

AMBIGUOUS = 0.55
"""Share of the nearest codeword against the second nearest below which a text is flagged."""

UNKNOWN = "und"

# Letters keep their lower-case byte, non-ASCII bytes their own; everything else is a gap.
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    """One row of -1 and 1 per language."""
    weights: np.ndarray
    """For each gram slot the margin it adds to each bit."""


def _gram_slots(body: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The slot of the gram that starts at each byte; slot 0 for gaps and grams over a row's end."""
    letter = _LETTER[body]
    key = letter.copy()
    key[:-1] += letter[1:] << np.uint32(8)
    key[:-2] += letter[2:] << np.uint32(16)
    slot = ((key * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)).astype(np.int32)
    slot[(letter == 0)] = 0
    for back in (1, 2):
        slot[np.maximum(at[1:] - back, 0)[np.diff(at) >= back]] = 0
    return slot


def codewords(n: int) -> np.ndarray:
    """One codeword per class: every way to split up to five classes, else random splits far apart."""
    if n <= 5:
        splits = np.arange(1, 2 ** max(n - 1, 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    bits = 8 * int(np.ceil(np.log2(n)))
    tries = (np.random.default_rng(seed).choice([-1, 1], (n, bits)) for seed in range(50))
    return max(tries, key=lambda c: -(c @ c.T - 2 * bits * np.eye(n)).max())


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a text and a language; with none, the model knows no language."""
    rows = labelled.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((1 << SLOT_BITS, 1), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    totals = chosen.mapInArrow(_count_grams, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = totals.toPandas()
    languages = sorted(sizes)
    counts = np.full((len(languages), 1 << SLOT_BITS), 0.5)
    counts[found.lang.map(languages.index).to_numpy(int), found.slot.to_numpy(int)] += found.n.to_numpy()
    shares = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(languages))
    one = (codes > 0).astype(float)
    ones, zeros = np.maximum(one.sum(0), 1), np.maximum((1 - one).sum(0), 1)
    floor = shares.min()
    weights = np.log((shares.T @ one) / ones + floor) - np.log((shares.T @ (1 - one)) / zeros + floor)
    weights[0] = 0
    return LanguageModel(languages, codes, weights.astype(np.float32))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, body, at in W.row_blocks(batch, "text", 1 << 20):
            slots = _gram_slots(body, at)
            for i, lang in enumerate(rows.column("lang").to_pylist()):
                n = np.bincount(slots[at[i] : at[i + 1]], minlength=1 << SLOT_BITS) if at[i + 1] - at[i] > 1 << SLOT_BITS else None
                held = totals.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                if n is None:
                    np.add.at(held, slots[at[i] : at[i + 1]], 1)
                else:
                    held += n
    for lang, held in totals.items():
        slot = np.flatnonzero(held[1:]) + 1
        yield pa.record_batch([pa.array([lang] * len(slot), pa.string()), pa.array(slot, pa.int32()), pa.array(held[slot])], names=["lang", "slot", "n"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``id, lang_pred, score, ambiguous``.

    Reads the whole text and nothing else.  ``lang_pred`` is a learned language, or ``und`` with a score
    of 0 for null texts, texts without a letter and models without languages.  ``score`` is the share
    of the nearest codeword among all, from 0 to 1; equal distances go to the first language in order.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for rows, body, at in W.row_blocks(batch, "text", 1 << 19):
                best, score, ambiguous = _decode(model, body, at)
                yield pa.record_batch([rows.column("id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(ambiguous)], names=schema.names)

    return docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(identify, schema)


def _decode(model: LanguageModel, body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, slots = len(at) - 1, _gram_slots(body, at)
    sums = np.zeros((rows, model.weights.shape[1]))
    full = np.flatnonzero(np.diff(at))
    if len(full):
        sums[full] = np.add.reduceat(model.weights[slots], at[full], axis=0)
    seen = np.concatenate([[0], np.cumsum(slots > 0)])
    grams = seen[at[1:]] - seen[at[:-1]]
    # Evidence of neighbouring grams overlaps, so margins grow with the root of their number.
    margin = sums / np.sqrt(np.maximum(grams, 1))[:, None]
    loss = np.logaddexp(0, -margin[:, None, :] * model.codes[None, :, :]).mean(2)
    letters = np.array([_has_letter(body[a:b]) for a, b in zip(at, at[1:])], bool)
    if not len(model.languages):
        letters[:] = False
        return np.zeros(rows, int), np.zeros(rows), letters
    near = np.exp(loss.min(1, keepdims=True) - loss)
    best, ordered = near.argmax(1), np.sort(near, 1)
    second = ordered[:, -2] if near.shape[1] > 1 else np.zeros(rows)
    score = 1 / near.sum(1)
    best = np.where(letters, best, len(model.languages))
    return best, np.where(letters, score, 0.0), ~letters | (1 / (1 + second) < AMBIGUOUS)


def _has_letter(text: np.ndarray) -> bool:
    kind = _LETTER[text]
    if ((kind > 0) & (kind < 128)).any():
        return True
    return bool(kind.any()) and any(c.isalpha() for c in text.tobytes().decode("utf-8", "replace"))
