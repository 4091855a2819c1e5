"""Grammar compression on small made-up rows: exact expansion, random access and no pair left to replace."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kvshift.llm.grammar import compress

BASE = 10


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=60), min_size=1, max_size=5), st.data())
def test_rows_expand_exactly_and_in_part(rows, data):
    made = compress(np.array(sum(rows, []), np.uint32), np.cumsum([0, *map(len, rows)]), BASE)
    assert made.expand().tolist() == sum(rows, [])
    seen = {}
    for i, row in enumerate(rows):
        low, high = made.bounds[i], made.bounds[i + 1]
        assert made.expand(low, high).tolist() == row
        if row:
            start = data.draw(st.integers(0, len(row) - 1))
            stop = data.draw(st.integers(start + 1, len(row)))
            assert made.ids(i, start, stop).tolist() == row[start:stop]
        left = made.symbols[low:high].tolist()
        for at, pair in enumerate(zip(left, left[1:])):
            # Only within a run of one symbol may a pair stand twice, overlapping itself.
            assert seen.setdefault(pair, (i, at)) in ((i, at), (i, at - 1))
