"""Quality rules as a short-circuit cascade, in DataFrame expressions alone.

Rules differ in what they cost and in how much they reject.  Both are estimated on a sample, and the
rules are ordered by rejection per cost: a cheap rule that rejects much spares the others their work.
The order changes the cost, never the verdict, since a text passes only if no rule rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2_000
"""Rows on which costs and rejections are estimated; the rules themselves always see every row."""

TIMED_PASSES = 3
"""Passes over the sample that a rule's cost is the shortest of."""

LEAST_COST = 1e-3
"""Seconds that a rule costs at least; shorter differences between passes are chance."""

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\u000b\f\r"


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column
    """True for a text that the rule turns away; null counts as false."""


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; null has none of anything."""
    text = F.coalesce(text, F.lit(""))
    squeezed = F.translate(text, WHITE_SPACE, "")
    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    return {
        "words": words,
        "word_chars": F.length(squeezed).cast("long"),
        "n_symbols": (F.length(squeezed) - F.length(F.translate(squeezed, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))))).cast("long"),
    }


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more, the first time included."""
    window = lambda ws: lambda w, i: F.struct(F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"), i.alias("i"))
    # Sorted by hash, equal windows become neighbours.
    windows = _bound(words, lambda ws: F.sort_array(F.transform(F.slice(ws, F.lit(1), F.greatest(F.size(ws) - 2, F.lit(0))), window(ws))))
    same = lambda ws, w, i: F.coalesce(F.get(ws, i)["h"] == w["h"], F.lit(False))
    repeated = _bound(windows, lambda ws: F.filter(ws, lambda w, i: same(ws, w, i + 1) | same(ws, w, i - 1)))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    # A window adds the words that the one before it, in text order, does not cover.
    return _bound(starts, lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(3), i - F.coalesce(F.get(at, k - 1), F.lit(-3)))), F.lit(0).cast("long"), lambda n, more: n + more))


def order_rules(rows: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejection per cost, highest first, as measured on a sample.

    A rule's cost is what it adds to a pass over the saved sample, once its code is compiled.
    """
    sample = rows.limit(sample_rows).persist()

    def timed(rejects: Column) -> tuple[float, int]:
        seconds = []
        for _ in range(1 + TIMED_PASSES):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(F.coalesce(rejects, F.lit(False)))).first()[0]
            seconds.append(time.perf_counter() - began)
        return min(seconds[1:]), rejected

    try:
        total = sample.count()
        idle, _ = timed(F.col("n_words") < 0)
        gain = {}
        for rule in rules:
            seconds, rejected = timed(rule.rejects)
            gain[rule.name] = (rejected + 1) / (total + 2) / max(seconds - idle, LEAST_COST)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a row, null if none does; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def content_rules(text: Column) -> list[Rule]:
    """What no well-formed prose holds: mostly marks, mostly repeated lines, or hardly any letters."""
    lines = F.size(F.split(text, "\n"))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("word_chars")),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > lines),
        Rule("long_words", F.col("word_chars") > F.col("n_words") * 40),
        Rule("few_letters", F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) * 2 < F.col("word_chars")),
    ]


def apply_quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``id``, its measures, ``base_failed``, ``kept`` and the ``rule`` that rejected it.

    Fewer than 50 words, or more than half of them in repeated windows, fail at once; other texts go
    through the cascade.  Null texts have no words and fail.  ``rule`` is the first to reject a text in the
    order in which the rules are listed, whatever order the cascade takes.  Other columns are not read.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    measures = text_measures(F.col("text"))
    rows = rows.withColumns(measures).withColumn("n_words", F.size("words").cast("long"))
    listed = content_rules(F.col("text"))
    rejected = first_rejection(order_rules(rows.drop("words"), listed)).isNotNull()
    rows = rows.withColumn("n_repeat_words", repeated_words(F.col("words")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("rule", F.when(failed, F.lit("base")).when(rejected, first_rejection(listed)))
    return rows.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("rule").isNull().alias("kept"), "rule")
