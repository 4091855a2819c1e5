"""Previous value per key against a brute-force walk, for small keys and keys that span several tasks."""

import random

import pytest

from kvshift.operators.previous import with_neighbours, with_previous


def brute(rows):
    out = {}
    for rid, key, seq, name in rows:
        if key is None:
            out[rid] = None
            continue
        before = [(s2, r2, n2) for r2, k2, s2, n2 in rows if k2 == key and (s2, r2) < (seq, rid)]
        out[rid] = max(before)[2] if before else None
    return out


def made_up_rows(seed):
    # Made-up change records: one large key with repeated sequence numbers, small keys, null keys
    # and null values.
    rng = random.Random(seed)
    rows = []
    for key, n in [("hot", 400), ("a", 9), ("b", 1), ("c", 30)]:
        for i in range(n):
            rows.append((f"{key}-{i:04d}", key, rng.randint(0, 60), rng.choice(["INSERT", "MODIFY", "REMOVE", None])))
    rows += [("n1", None, 1, "INSERT"), ("n2", None, 2, "MODIFY")]
    return rows


@pytest.mark.parametrize("runs", [None, 4, 9])
def test_previous_matches_brute_force(spark, runs):
    rows = made_up_rows(3)
    df = spark.createDataFrame(rows, "rid string, k string, seq bigint, name string")
    got = with_previous(df, "k", ["seq", "rid"], "name", "prev", runs)
    assert sorted(got.columns) == ["k", "name", "prev", "rid", "seq"]
    result = {r["rid"]: r["prev"] for r in got.collect()}
    assert len(result) == len(rows)
    assert result == brute(rows)


def test_positions_and_followers_match_brute_force(spark):
    rows = made_up_rows(5)
    df = spark.createDataFrame(rows, "rid string, k string, seq bigint, name string")
    got = {r.rid: (r.i, r.after) for r in with_neighbours(df, "k", ["seq", "rid"], "rid", "i", "before", "after", 7).collect()}
    for key in {r[1] for r in rows}:
        ordered = [rid for _, rid in sorted((seq, rid) for rid, k, seq, _ in rows if k == key)]
        for i, rid in enumerate(ordered):
            want = (None, None) if key is None else (i + 1, ordered[i + 1] if i + 1 < len(ordered) else None)
            assert got[rid] == want
