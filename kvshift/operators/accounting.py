"""Following every value of a source item to its place in the written target item.

The rules of a profile are read here once more, on plain parsed JSON and without any schema.  Nothing is
shared with the migration but the rules, so a fault in the migration cannot hide in the check of it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvshift.functions.json_trees import parse_object, render
from kvshift.operators.json_nodes import text_function
from kvshift.operators.reconcile import fingerprint
from kvshift.plans.profiles import RESULTS_COLUMN, Profile

DOCUMENT = f"{RESULTS_COLUMN}.l[].m"
"""Path of a document's members."""

KNOWN_PLACES = 20_000
"""Members whose places a task remembers at most between items."""

Steps = tuple[str | int, ...]


def _target(profile: Profile, path: str, name: str) -> tuple[str, ...] | None:
    """The names under which a member arrives, below its parent's place; None if it is dropped."""
    if path == "":
        new = profile.top_renames.get(name, name)
        return (new, "m", "generateInvoiceGraph") if name == "workflowId" else (new,)
    if path == DOCUMENT:
        if name in profile.document_drops or profile.document_keeps and name not in profile.document_keeps:
            return None
        return (profile.document_renames.get(name, name),)
    return (name,)


def expected_leaves(item: dict, profile: Profile, known: dict | None = None) -> Iterator[tuple[str, str | None, Steps, object]]:
    """``(source path, target path, steps to it, value)`` of every leaf; the target is None if dropped.

    Paths write list elements as ``[]``.  JSON nulls are no leaves.  ``known`` keeps where members arrive from one
    item of a profile to the next.
    """
    known = {} if known is None else known
    if len(known) > KNOWN_PLACES:
        known.clear()
    todo: list[tuple[str, str | None, Steps, object]] = [("", "", (), item)]
    while todo:
        path, target, steps, value = todo.pop()
        if isinstance(value, dict) and value:
            for name, child in value.items():
                found = known.get((path, target, name))
                if found is None:
                    names = None if target is None else _target(profile, path, name)
                    place = None if names is None else ".".join((target, *names) if target else names)
                    found = known[path, target, name] = f"{path}.{name}" if path else name, place, names or ()
                todo.append((found[0], found[1], steps + found[2], child))
        elif isinstance(value, list) and value:
            place = None if target is None else f"{target}[]"
            todo += [(f"{path}[]", place, (*steps, i), child) for i, child in enumerate(value)]
        elif path == "useCaseId.s":
            yield path, target, steps, f"{value}:{item['version']['n']}"
        elif value is not None and path:
            yield path, target, steps, value


def written_leaves(item: dict, nulls_count: bool = True) -> Iterator[tuple[Steps, object]]:
    """``(steps to it, value)`` of every leaf.  Unless nulls count, an object with null members only is empty."""
    todo: list[tuple[Steps, object]] = [((), item)]
    while todo:
        steps, value = todo.pop()
        if isinstance(value, dict):
            below = [((*steps, name), child) for name, child in value.items() if nulls_count or child is not None]
        else:
            below = [((*steps, i), child) for i, child in enumerate(value)] if isinstance(value, list) else []
        if below:
            todo += below
        else:
            yield steps, {} if isinstance(value, dict) else value


def _digest(leaves: list[tuple[Steps, object]]) -> str:
    lines = sorted([f"{steps!r}{render(value)}" for steps, value in leaves])
    return hashlib.blake2b("\n".join(lines).encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def expected_fingerprint(line: Column, profile: Profile, columns: list[str] | None = None) -> Column:
    """Fingerprint of the target item that a source line must become, of the given columns only if any."""

    known: dict = {}

    def digest(text: str) -> str:
        found = expected_leaves(parse_object(text) or {}, profile, known)
        return _digest([(s, v) for _, place, s, v in found if place is not None and (columns is None or s[0] in columns)])

    return fingerprint(text_function(digest)(line))


def written_fingerprint(text: Column, nulls_count: bool) -> Column:
    """Fingerprint of a written item.  Where nulls count, a member written as null is a difference."""

    def digest(written: str) -> str:
        return _digest(list(written_leaves(parse_object(written) or {}, nulls_count)))

    return fingerprint(text_function(digest)(text))


def account_for_fields(pairs: DataFrame, profile: Profile) -> DataFrame:
    """Per source path: where it goes, how many leaves it has and how many arrived unchanged.

    ``pairs`` holds ``(line, written)``: a source item and what was written for its key, or null.  Tasks
    add up their items; only these sums are shuffled.
    """

    def at(value, steps: Steps):
        for step in steps:
            if isinstance(step, int) != isinstance(value, list) or not isinstance(value, (dict, list)):
                return None
            if isinstance(step, int) and step >= len(value):
                return None
            value = value[step] if isinstance(step, int) else value.get(step)
        return value

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            sources: Counter = Counter()
            arrived: Counter = Counter()
            for line, text in zip(batch.column(0), batch.column(1)):
                written = parse_object(text.as_py())
                for path, place, steps, value in expected_leaves(parse_object(line.as_py()) or {}, profile, known):
                    sources[path, place] += 1
                    found = at(written, steps) if place is not None else None
                    arrived[path, place] += type(found) is type(value) and found == value
            paths, places = zip(*sources) if sources else ((), ())
            yield pa.record_batch(
                [pa.array(paths, pa.string()), pa.array(places, pa.string()),
                 pa.array(sources.values(), pa.int64()), pa.array([arrived[p] for p in sources], pa.int64())],
                names=["path", "target_path", "n_source", "n_arrived"],
            )

    found = pairs.select("line", "written").mapInArrow(walk, "path string, target_path string, n_source bigint, n_arrived bigint")
    return found.groupBy("path", "target_path").agg(F.sum("n_source").alias("n_source"), F.sum("n_arrived").alias("n_arrived"))
