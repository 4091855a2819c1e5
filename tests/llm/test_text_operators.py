"""Operators that read documents, against plain Python versions on small made-up rows."""

import collections
import functools
import math
import os
import pathlib
import random
import re
import unicodedata

import pyarrow as pa
import pytest

from kvshift.llm.decontamination import benchmark_overlap
from kvshift.llm.jobs import mixing_rates
from kvshift.llm.language import fit_languages, identify_languages
from kvshift.llm.license_scan import scan_licenses
from kvshift.llm.mixing import domain_memberships, fit_domains, fit_rates
from kvshift.llm.near_duplicates import _shared_bands, near_duplicates
from kvshift.llm.quality_rules import apply_quality_rules
from kvshift.llm.text_scoring import score_texts
from kvshift.llm.token_counts import count_tokens
from kvshift.llm.token_shards import WordEncoder, read_token_shards, write_token_shards
from kvshift.llm.words import text_bytes
from kvshift.session import new_run_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")

LONG = " ".join(f"word{i % 997} and" for i in range(20_000))
BASE = " ".join(f"t{i}" for i in range(60))
DISTINCT = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}ord" for i in range(60))
# Made-up texts: null, empty, blank, one word, copies, near copies, a long one, marks and other scripts.
TEXTS = [
    None, "", " \n\t ", "One", "...", BASE, BASE, BASE.upper(), BASE.replace("t30", "changed"), BASE + " more words at its end",
    LONG, "Don't  stop\n\nit's <|endoftext|> here", "l'été dernier, 한국어 😀", "Used under the MIT license and CC BY-NC. under the mit license",
    "a a a a a a a a a a", "x\ny\nx\nx # $ %", DISTINCT,
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns bear the names that operators use inside.
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, row int").repartition(2).cache()


def by_id(rows):
    return {r["id"]: r for r in rows.collect()}


def test_near_duplicates(docs):
    found = by_id(near_duplicates(docs, shingle=4))
    sets = {}
    for i, text in enumerate(TEXTS):
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_overlap_in_one_pass_or_several(spark, docs):
    phrases = [("a", BASE[:80]), ("b", "cc by nc"), ("c", None), (None, "One"), ("a", BASE[:80]), ("d", "")]
    items = spark.createDataFrame(phrases, "item_id string, text string")
    windows = collections.defaultdict(set)
    for item, text in phrases:
        words = ALPHANUMERIC.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words and item else 0):
            windows[tuple(words[k : k + 10])].add(item)
    for block_words in (1_000_000, 1):
        found = by_id(benchmark_overlap(docs, items, block_words=block_words))
        for i, text in enumerate(TEXTS):
            words, hit, held = ALPHANUMERIC.findall(lower(text)), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        held |= owners
            assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(held)), (i, block_words)


def test_licenses(docs):
    found = by_id(scan_licenses(docs))
    assert (found[13].n_base, found[13].first_word, found[13].last_word, found[13].base_labels, found[13].score) == (3, 1, 9, "cc-by-nc,mit", 1.0)
    assert all(r.n_base == 0 and r.labels == "" and r.first_word is None for i, r in found.items() if i != 13)


def test_languages(spark, docs):
    # Made-up training texts of two languages.
    taught = [("the cat and the dog were there with them", "en"), ("le chat et le chien sont dans la maison", "fr"), (None, "en"), ("x", None)]
    model = fit_languages(spark.createDataFrame(taught * 3, "text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog and the cat"), (2, "la maison et le chat"), (3, None), (4, "12 !?"), (5, "")], "doc_id int, text string")
    found = by_id(identify_languages(asked, model))
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "fr", "und", "und", "und"]
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_word_frequency_scores(docs):
    training = docs.where("doc_id % 2 = 0")
    counts = collections.Counter()
    for text in TEXTS[::2]:
        counts.update([*SPACED.findall(lower(text)), None])
    total, distinct = sum(counts.values()), len(counts)
    found = by_id(score_texts(docs, training, frequent_words=3))
    for i, text in enumerate(TEXTS):
        words = [*SPACED.findall(lower(text)), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_byte_scores_use_every_context(docs):
    padded = [bytes(5) + lower(text).encode() + bytes(1) for text in TEXTS]
    seen = {depth: collections.defaultdict(collections.Counter) for depth in (0, 1, 2, 3, 5)}
    for text in padded[::2]:
        for k in range(5, len(text)):
            for depth, contexts in seen.items():
                contexts[text[k - depth : k]][text[k]] += 1

    @functools.cache
    def chances(context):
        """Of all bytes after a context of a length in ``seen``."""
        shorter = chances(context[len(context) - max(d for d in seen if d < len(context)) :]) if context else [1 / 256] * 256
        n = seen[len(context)].get(context)
        if not n:
            return shorter
        room, left = n.total() + len(n), sum(p for b, p in enumerate(shorter) if b not in n)
        return [n[b] / room if b in n else len(n) / room * p / left for b, p in enumerate(shorter)]

    for frequent in (1 << 20, 100, 0):
        found = by_id(score_texts(docs, docs.where("doc_id % 2 = 0"), frequent_grams=frequent))
        for i, text in enumerate(padded):
            assert found[i].score == pytest.approx(sum(math.log10(chances(text[k - 5 : k])[text[k]]) for k in range(5, len(text))), rel=1e-5), (i, frequent)
    assert by_id(score_texts(docs, docs.limit(0)))[3].score == pytest.approx(-4 * math.log10(256))


def test_quality(docs):
    # Made-up texts that one rule each turns away, or none, after 60 different words.
    texts = TEXTS + [f"{DISTINCT} {end}" for end in ("#*$%&|<> " * 12, "\nsame\nsame\nsame\n \n \nsame", "x" * 3_000, "1234567 " + "89" * 300, "plain end")]
    found = by_id(apply_quality_rules(docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        said, chars = text or "", sum(map(len, words))
        lines = [line for line in said.split("\n") if SPACED.search(line)]
        symbols, again = len(re.findall(r"[#*$%&|<>]", said)), len(lines) - len(set(lines))
        letters = sum(unicodedata.category(c)[0] == "L" for c in said)
        rules = {
            "base": len(words) < 50 or 100 * len(repeated) > 50 * len(words), "symbols": symbols * 10 > chars,
            "repeated_lines": again * 2 > said.count("\n") + 1, "long_words": chars > 40 * len(words), "few_letters": letters * 2 < chars,
        }
        rule = next((name for name, rejects in rules.items() if rejects), None)
        want = len(words), chars, symbols, again, len(repeated), rules["base"], rule is None, rule
        assert tuple(found[i])[1:] == want, i
    assert (found[0].rule, found[5].rule, found[16].rule) == ("base", "few_letters", None) and found[16].kept


def test_rates_meet_targets(spark):
    # Made-up texts: a word of their own tells the two domains apart.
    rows = [(i, f"common words {'good' if i % 4 else 'bad'} here", "good" if i % 4 else "bad") for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id int, text string, domain string")
    model = fit_domains(texts)
    members = domain_memberships(texts, model)
    rated = fit_rates(members, [800.0, 800.0]).collect()
    for k in range(2):
        assert sum(r.rate * r.n_tokens * r.posteriors[k] for r in rated) == pytest.approx(800, rel=0.02)
    assert min(r.rate for r in rated) >= 0 and fit_rates(members.limit(0), [1.0, 1.0]).count() == 0
    with pytest.raises(RuntimeError, match="not settled"):
        fit_rates(members, [800.0, 800.0], max_steps=0)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
def test_tokens_match_the_tokenizers(spark, docs):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    counted = by_id(count_tokens(docs, f"{TOKENIZERS}/byte_bpe_50k.json"))
    assert {i: r.n_tokens for i, r in counted.items()} == {i: len(exact.encode(text or "").ids) for i, text in enumerate(TEXTS)}

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    exact, path, start = Tokenizer.from_file(file), new_run_dir(spark, "tokens"), 0
    write_token_shards(docs, path, file)
    read = by_id(read_token_shards(spark, path))
    for i, text in enumerate(TEXTS):
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 2]
        assert (read[i].start, bytes(read[i].tokens)) == (start, b"".join(x.to_bytes(4, "little") for x in ids)), i
        start += len(ids)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
def test_pieces_are_encoded_once_and_ids_are_not_shuffled(spark):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    stems, marks = ["the", "The", "grammar", "compression", "STATION"], ["", ",", "...", "?!", "|", "(", "'s", "<|endoftext|>", "7", "é"]
    # Made-up texts: words between marks, rows that touch, and control strings in either case.
    texts = [" ".join(f"{mark}{stem}{mark}" for stem in stems for mark in marks), "edge", "of rows", "", ",", ".a", "A<|ENDOFTEXT|>", "\u0130stanbul, e\u0301t\u00e9"]
    body, at = text_bytes(pa.array(texts))
    encoder, exact = WordEncoder(pathlib.Path(file).read_text()), Tokenizer.from_file(file)
    ids, bounds = encoder.encode(body, at, 2)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == [*exact.encode(text, add_special_tokens=False).ids, 2], text
    known = len(encoder.known)
    encoder.encode(*text_bytes(pa.array(["(the, (GRAMMAR) compression?! ...station|the"])), 2)
    assert len(encoder.known) == known + 1  # the lone ")"

    docs, path = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), new_run_dir(spark, "tokens")
    write_token_shards(docs, path, file)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_token_shards(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0], plan


def test_bands_are_dealt_out_once(spark):
    bands = spark.range(12).selectExpr("id", "explode(array(id % 2, 10 + id % 2, 100 + id)) AS band").cache()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shared = _shared_bands(bands)
        found = {(r["band"], r["n"], r["hub"], r["id"]) for r in shared.collect()}
        plan = shared._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == {(i % 2, 6, i % 2, i) for i in range(12)}
    assert "ReusedExchange" in plan


def test_domains_are_learned_without_saving_all_texts(spark, tmp_path):
    # Made-up texts of random letters, which no compression makes small.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghij klmnop", k=20_000)) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    folder = pathlib.Path(new_run_dir(spark, "x").removeprefix("file:")).parent
    size = lambda: sum(p.stat().st_size for p in folder.rglob("part-*"))
    before = size()
    assert mixing_rates(spark, str(tmp_path)).count() == 60
    assert size() - before < 1.5 * sum(map(len, texts))
