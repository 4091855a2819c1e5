"""Mix documents to target domain weights, with soft domain membership.

A classifier learned from a labelled table gives every document a posterior over domains.  Projected gradient
steps then fit nonnegative document rates (expected repetitions) by least squares, so that the expected tokens per
domain meet the targets.  A step needs one number per domain besides a document's own posteriors; so tasks repeat the
steps so far for each of their documents, and no rates are stored or moved between steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvshift.llm import words as W
from kvshift.session import cut_lineage

SLOT_BITS = 18
SAMPLE_ROWS = 30_000
"""Labelled texts learned at most, chosen by a hash of the text (an expected number)."""

SIGNIFICANT = 5.0
"""Standard errors by which a trait's frequency in a domain must differ from that in all texts to count."""

TRAITS = 512
"""Traits that the classifier weighs at most, those that differ most."""

START_BYTES = 5
"""A word's first bytes are a trait like the word itself: they stand for all its endings and compounds."""

TRAINING_STEPS = 150

DAMPING = 0.1
"""Pull of weights towards zero, so that rare traits decide little."""


class DomainModel:
    """Logistic regression on which words and word starts a text has."""

    def __init__(self, domains: list[str], weights: np.ndarray, bias: np.ndarray):
        self.domains, self.weights, self.bias = domains, weights, bias

    def posteriors(self, body: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One row per text, one column per domain."""
        text, slot = _slots(body, at)
        score = np.stack([np.bincount(text, self.weights[slot, k], len(at) - 1) for k in range(len(self.domains))], 1)
        return _softmax(score + self.bias)


def _softmax(score: np.ndarray) -> np.ndarray:
    chance = np.exp(score - score.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _slots(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of each text's words and word starts, with the number of the text."""
    words, first = W.word_hashes(body, at, W.SPACED)
    begin, end = W.word_bounds(body, at, W.SPACED)
    start = np.full(len(begin), 1, np.uint64)
    for i in range(START_BYTES):
        inside = begin + i < end
        start[inside] = W.mix(start[inside] + W.SPACED.value[body[begin[inside] + i]])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    slots = [(x >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for x in (words, start)]
    held = np.unique(np.concatenate([text << SLOT_BITS | slot for slot in slots]))
    return held >> SLOT_BITS, held & (1 << SLOT_BITS) - 1


def _telling(rows: np.ndarray, holding: np.ndarray) -> np.ndarray:
    """The slots whose frequency differs most between domains, given texts per domain and those that hold each slot."""
    share, overall = (holding + 0.5) / (rows[:, None] + 1), (holding.sum(0) + 0.5) / (rows.sum() + 1)
    differs = (np.abs(share - overall) / np.sqrt(overall * (1 - overall) / np.maximum(rows[:, None], 1) + 1e-24)).max(0)
    differs[overall >= 1] = 0
    found = np.argsort(-differs, kind="stable")[:TRAITS]
    return np.sort(found[differs[found] > SIGNIFICANT])


def _train(has: np.ndarray, domain: np.ndarray, domains: int) -> np.ndarray:
    """Weights per trait and domain by gradient steps, scaled by the gradients so far."""
    wanted = np.eye(domains, dtype=np.float32)[domain]
    weights, past = np.zeros((has.shape[1], domains), np.float32), np.full((has.shape[1], domains), 1e-8, np.float32)
    for _ in range(TRAINING_STEPS):
        gradient = has.T @ (_softmax(has @ weights) - wanted) + DAMPING * weights
        past += gradient**2
        weights -= 0.5 * gradient / np.sqrt(past)
    return weights


def fit_domains(labelled: DataFrame, text_column: str = "text", domain_column: str = "domain", sample: int = SAMPLE_ROWS) -> DomainModel:
    """Learn what tells domains apart from rows with a text and a domain; there must be one at least."""
    rows = labelled.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{domain_column}`").alias("domain")).where("text IS NOT NULL AND domain IS NOT NULL")
    total = rows.count()
    if not total:
        raise ValueError("no labelled texts to learn domains from")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, body, at in W.row_blocks(batch, "text"):
                text, slot = _slots(body, at)
                domains = np.array(part.column("domain").to_pylist(), object)
                for domain in set(domains):
                    own = held.setdefault(domain, np.zeros((1 << SLOT_BITS) + 1, np.int64))
                    own[:-1] += np.bincount(slot[(domains == domain)[text]], minlength=1 << SLOT_BITS)
                    own[-1] += (domains == domain).sum()
        for domain, own in held.items():
            slot = np.flatnonzero(own)
            yield pa.record_batch([pa.array([domain] * len(slot), pa.string()), pa.array(slot), pa.array(own[slot])], names=["domain", "slot", "n"])

    place = F.xxhash64("text")
    chosen = cut_lineage(rows.where(F.pmod(place, F.lit(1_000_000)) < int(min(1.0, sample / total) * 1_000_000)).withColumn("place", place))
    # One row per domain and slot at most, as Arrow data.
    found = chosen.mapInArrow(count, "domain string, slot bigint, n bigint").groupBy("domain", "slot").agg(F.sum("n").alias("n")).toArrow()
    number = pc.dictionary_encode(found["domain"].combine_chunks())
    domains = sorted(number.dictionary.to_pylist())
    if not domains:
        return fit_domains(labelled, text_column, domain_column, total)
    order = np.array([domains.index(d) for d in number.dictionary.to_pylist()])
    counts = np.zeros((len(domains), (1 << SLOT_BITS) + 1))
    counts[order[number.indices.to_numpy()], found["slot"].to_numpy()] = found["n"].to_numpy()
    telling = _telling(counts[:, -1], counts[:, :-1])

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, body, at in W.row_blocks(batch, "text"):
                text, slot = _slots(body, at)
                near = np.minimum(np.searchsorted(telling, slot), max(len(telling) - 1, 0))
                known = telling[near] == slot if len(telling) else np.zeros(len(slot), bool)
                ends = np.searchsorted(text[known], np.arange(part.num_rows + 1))
                held = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near[known], pa.int32()))
                yield pa.record_batch([part.column("place"), part.column("domain"), held], names=["place", "domain", "traits"])

    seen = chosen.mapInArrow(traits, "place bigint, domain string, traits array<int>").toArrow().sort_by([("place", "ascending"), ("domain", "ascending")])
    held = seen["traits"].combine_chunks()
    has = np.zeros((len(held), len(telling) + 1), np.float32)
    has[np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy(zero_copy_only=False)), held.flatten().to_numpy()] = 1
    has[:, -1] = 1  # how frequent each domain is on its own
    trained = _train(has, np.array([domains.index(d) for d in seen["domain"].to_pylist()]), len(domains))
    weights = np.zeros((1 << SLOT_BITS, len(domains)), np.float32)
    weights[telling] = trained[:-1]
    return DomainModel(domains, weights, trained[-1])


def domain_memberships(docs: DataFrame, model: DomainModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``id, n_tokens`` (words) and ``posteriors``, in the order of the model's domains."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, body, at in W.row_blocks(batch, "text"):
                found = model.posteriors(body, at)
                first = W.word_hashes(body, at, W.SPACED)[1]
                ends = pa.array(np.arange(rows.num_rows + 1) * found.shape[1], pa.int32())
                yield pa.record_batch([rows.column("id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=["id", "n_tokens", "posteriors"])

    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return source.mapInArrow(classify, f"id {docs.schema[id_column].dataType.simpleString()}, n_tokens bigint, posteriors array<double>")


def _replay(posteriors: np.ndarray, least: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each document's rate after the given projected steps, and before the last of them."""
    before = now = np.maximum(1.0, least)
    for step in steps:
        before, now = now, np.maximum(now - posteriors @ step, least)
    return now, before


def fit_rates(members: DataFrame, targets: list[float], least: Column | None = None, tolerance: float = 2e-3, max_steps: int = 100) -> DataFrame:
    """``members`` with a ``rate`` per document; ``targets`` are the wanted tokens per domain.

    Rates start at one.  Each step moves them against the gradient of the squared error of the domains' tokens,
    each relative to the domain's size, and projects them onto ``rate >= least`` (0 by default).  The steps
    end when the last one moved less than the part ``tolerance`` of all tokens; where the bounds leave the targets out
    of reach, the rates then meet them about as nearly as they can.  Raises an error if they have not settled after ``max_steps``.
    """
    members = cut_lineage(members.withColumn("least", (F.lit(0.0) if least is None else least).cast("double")))
    wanted = np.array(targets, float)
    k = len(wanted)

    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        posteriors = batch.column("posteriors").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, k)
        return batch.column("n_tokens").to_numpy(zero_copy_only=False).astype(float), posteriors, batch.column("least").to_numpy(zero_copy_only=False)

    def look(steps: list[np.ndarray]) -> np.ndarray:
        """Tokens per domain after the steps, tokens moved by the last one, and tokens per domain at a rate of one."""

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(2 * k + 1)
            for batch in batches:
                n, posteriors, least = columns(batch)
                now, before = _replay(posteriors, least, steps)
                sums += [*((n * now) @ posteriors), n @ np.abs(now - before), *(n @ posteriors)]
            yield pa.record_batch([pa.array([x]) for x in sums], names=[f"t{i}" for i in range(2 * k + 1)])

        found = members.mapInArrow(totals, ", ".join(f"t{i} double" for i in range(2 * k + 1)))
        return np.array(found.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in found.columns)).first(), float)

    steps: list[np.ndarray] = []
    while True:
        found = look(steps)
        size = np.maximum(found[k + 1 :], 1e-9)
        if steps and found[k] <= tolerance * size.sum() or not found[k + 1 :].sum():
            break
        if len(steps) == max_steps:
            raise RuntimeError(f"mixing rates have not settled after {max_steps} steps")
        # Relative to the domains' sizes, no step of this length overshoots.
        steps.append((found[:k] - wanted) / size)

    names = [c for c in members.columns if c != "least"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, posteriors, least = columns(batch)
            yield pa.record_batch([*(batch.column(c) for c in names), pa.array(_replay(posteriors, least, steps)[0])], names=[*names, "rate"])

    return members.mapInArrow(rate, T.StructType([*(members.schema[c] for c in names), T.StructField("rate", T.DoubleType())]))
