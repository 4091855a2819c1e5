"""License phrases and notices against a plain search, and notices with words repeated, added and moved."""

import random
import re

import numpy as np

from kvshift.llm.license_scan import runs_in_order, scan_licenses
from kvshift.llm.license_templates import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICE = dict(NOTICES)["bsd"]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_equal_a_plain_search(spark):
    # Made-up texts of words from the phrases; some ids and texts are null or repeated.
    draw = random.Random(5)
    stock = "under the MIT license apache License, version 2 cc by-nc é".split(" ")
    texts = [None, "", "cc by", "CC BY-NC"] + [" ".join(draw.choices(stock, k=draw.randrange(400))) + draw.choice(["", " under the mit license, cc by nc."]) for _ in range(60)]
    rows = [(None if i % 9 == 0 else i // 2, text, "x") for i, text in enumerate(texts)]
    want = []
    for i, text, _ in rows:
        said = words(text)
        at = [(k, label) for label, phrase in PHRASES for n in [len(words(phrase))] for k in range(len(said) - n + 1) if said[k : k + n] == words(phrase)]
        places = [k for k, _ in at]
        want.append((i, len(said), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at}))))
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string").repartition(5)
    assert sorted((tuple(r)[:6] for r in scan_licenses(docs).collect()), key=str) == sorted(want, key=str)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_are_verified_by_order_and_extent(spark):
    said = NOTICE.split(" ")
    half = len(said) // 2
    filler = "Nine more words stand here between the two halves".split()
    # Made-up texts around one notice.
    texts = {
        "whole": (NOTICE, True), "twice": (f"{NOTICE} {NOTICE}", True), "words added": (" ".join(said[:half] + filler + said[half:]), True),
        "after its own start": ("redistribution and use " * 500 + NOTICE, True), "start repeated": ("redistribution and use " * 12, False),
        "halves swapped": (" ".join(said[half:] + said[:half]), False), "far apart": (" ".join(said[:half] + filler * 9 + said[half:]), False),
        "runs from the last to the first": (" x ".join(" ".join(said[i : i + 3]) for i in reversed(range(len(said) - 2))), False),
    }
    found = {r.id: r for r in scan_licenses(spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id string, text string")).collect()}
    assert {k: r.labels for k, r in found.items()} == {k: "bsd" if there else "" for k, (_, there) in texts.items()}
    assert found["whole"].score == found["after its own start"].score == 1.0 and 0.6 <= found["words added"].score < 1


def test_runs_in_order_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(200):
        runs = draw.randrange(1, 6)
        matches = sorted({(draw.randrange(25), -draw.randrange(runs)) for _ in range(draw.randrange(1, 14))})
        best = 0
        for chosen in range(1, 1 << len(matches)):
            some = [m for i, m in enumerate(matches) if chosen >> i & 1]
            ordered = all(p < q and -a < -b for (p, a), (q, b) in zip(some, some[1:]))
            if ordered and some[-1][0] - some[0][0] < 2 * (runs + 2):
                best = max(best, len(some))
        assert runs_in_order(np.array([p for p, _ in matches]), np.array([-a for _, a in matches]), runs) == best
