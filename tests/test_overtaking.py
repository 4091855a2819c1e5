"""Per-record overtaking counts against a brute-force count, for small and split large keys."""

import random

import numpy as np
import pytest

from kvshift.operators.overtaking import dominance_counts, overtaking_counts


def brute(rows):
    out = {}
    for rid, key, order, arrival in rows:
        if key is None or order is None or arrival is None:
            continue
        out[rid] = sum(
            1 for _, k2, o2, a2 in rows
            if k2 == key and o2 is not None and a2 is not None and o2 > order and a2 < arrival
        )
    return out


def made_up_rows(seed):
    # Made-up change records: one large key, a few small ones, ties in both columns, and nulls.
    rng = random.Random(seed)
    rows = []
    for key, n in [("hot", 300), ("a", 7), ("b", 1), ("c", 12)]:
        for i in range(n):
            rows.append((f"{key}-{i}", key, rng.randint(0, 40), rng.randint(0, 25)))
    rows += [("n1", None, 1, 1), ("n2", "a", None, 3), ("n3", "a", 5, None)]
    return rows


def test_dominance_counts_with_ties():
    order = np.array([3, 1, 2, 2, 5])
    arrival = np.array([1, 4, 2, 0, 1])
    assert dominance_counts(order, arrival).tolist() == [0, 4, 2, 0, 0]


@pytest.mark.parametrize("group_limit,blocks", [(100_000, 512), (20, 4), (5, 7)])
def test_overtaking_counts_match_brute_force(spark, group_limit, blocks):
    rows = made_up_rows(7)
    df = spark.createDataFrame(rows, "rid string, k string, o bigint, t bigint")
    counts = overtaking_counts(df, "k", "o", "t", "rid", group_limit, blocks).collect()
    got = {r["rid"]: r["n_overtaking"] for r in counts if r["n_overtaking"] > 0}
    assert got == {rid: n for rid, n in brute(rows).items() if n > 0}
    assert len({r["rid"] for r in counts}) == len(counts)
