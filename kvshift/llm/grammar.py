"""Re-Pair grammar compression of an id sequence, with expansion lengths for random access.

Frequent neighbouring pairs are replaced by new symbols, round after round, until no pair is left that
occurs twice.  A round replaces every pair that is at least as frequent as the two that overlap it.  Rounds
pass over the whole sequence at first; once one shortens it by less than ``GAIN``, the others visit only
the places of pairs that still repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOT_BITS = 19
GAIN = 0.05


@dataclass(frozen=True)
class Grammar:
    symbols: np.ndarray
    """The compressed sequence; values from ``base`` on are rules."""
    bounds: np.ndarray
    """First symbol of every row, one more at the end; no rule spans two rows."""
    rules: np.ndarray
    """Left and right symbol of every rule; a rule refers only to earlier ones."""
    lengths: np.ndarray
    """How many ids each rule expands to."""
    base: int

    def expand(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of a range of symbols."""
        own = self.symbols[first:last].astype(np.int64)
        ends = np.cumsum(self.sizes(own))
        out = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
        at = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        while len(own):
            rule = own >= self.base
            out[at[~rule]] = own[~rule]
            pair, at = self.rules[own[rule] - self.base], at[rule]
            own, at = np.concatenate([pair[:, 0], pair[:, 1]]), np.concatenate([at, at + self.sizes(pair[:, 0])])
        return out

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol expands to."""
        out, rule = np.ones(len(symbols), np.int64), symbols >= self.base
        out[rule] = self.lengths[symbols[rule].astype(np.int64) - self.base]
        return out

    def ids(self, row: int, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of one row, expanding only the symbols that cover them."""
        own = self.symbols[self.bounds[row] : self.bounds[row + 1]].astype(np.int64)
        ends = np.cumsum(self.sizes(own))
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skip = ends[low - 1] if low else 0
        return self.expand(self.bounds[row] + low, min(self.bounds[row] + high, self.bounds[row + 1]))[start - skip : stop - skip]


def compress(ids: np.ndarray, bounds: np.ndarray, base: int, least: int = 2) -> Grammar:
    """Replace pairs that occur ``least`` times or more within rows; ``base`` exceeds every id."""
    sequence, bounds, rules, made, turn = ids.astype(np.uint32), bounds.copy(), [], 0, 0
    while len(sequence) > 1:
        left, right = sequence[:-1], sequence[1:]
        slot = left * np.uint32(0x9E3779B1 + 8 * turn) + right * np.uint32(0x85EBCA77 + 16 * turn)
        slot = ((slot ^ (slot >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)
        count = np.bincount(slot, minlength=1 << SLOT_BITS).astype(np.int32)[slot]
        inner = bounds[1:-1]
        count[inner[(inner > 0) & (inner < len(sequence))] - 1] = 0
        chosen = count >= least
        chosen[1:] &= count[1:] >= count[:-1]
        chosen[:-1] &= count[:-1] >= count[1:]
        at = np.flatnonzero(chosen)
        # Pairs that still overlap are equally frequent; of a run, every other one is taken.
        run = np.zeros(len(at), np.int64)
        run[1:] = np.where(at[1:] != at[:-1] + 1, np.arange(1, len(at)), 0)
        at = at[(np.arange(len(at)) - np.maximum.accumulate(run)) % 2 == 0] if len(at) else at
        # Where different pairs share a slot, one of them waits for the next round's slots.
        key, own = left[at].astype(np.uint64) << np.uint64(32) | right[at], slot[at]
        pair = np.zeros(1 << SLOT_BITS, np.uint64)
        pair[own] = key
        same = pair[own] == key
        at, own = at[same], own[same]
        worth = np.bincount(own, minlength=1 << SLOT_BITS) >= max(2, least // 2)
        good = worth[own]
        at, own = at[good], own[good]
        if not len(at):
            break
        number = np.cumsum(worth, dtype=np.int64) - 1
        sequence[at] = base + made + number[own]
        rules.append(pair[worth])
        made += len(rules[-1])
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        bounds -= np.searchsorted(at + 1, bounds)
        sequence, turn = sequence[keep], turn + 1
        if len(at) < GAIN * len(keep):
            break
    sequence, bounds = _replace_rest(sequence, bounds, base + made, least, rules)
    pair = np.concatenate([np.zeros(0, np.uint64), *rules])
    pair = np.stack([pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)], 1).astype(np.int64)
    return Grammar(sequence, bounds, pair, _lengths(pair, [len(x) for x in rules], base), base)


def _replace_rest(sequence: np.ndarray, bounds: np.ndarray, number: int, least: int, rules: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs until none repeats, adding each round's to ``rules``; the new sequence and bounds.

    A pair that no longer repeats never does so again, as new pairs hold a new symbol.  So a round looks only at
    pairs that repeated in the last one and at those beside the symbols that it made.
    """
    size = len(sequence)
    symbol = np.append(sequence, 0).astype(np.uint64)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    alive, closes = np.ones(size + 1, bool), np.zeros(size + 1, bool)
    closes[bounds[1:][bounds[1:] > 0] - 1] = True
    closes[size] = True
    rank = np.zeros(size + 2, np.int64)
    at = np.flatnonzero(~closes)
    # Most pairs are alone in their slot, so they cannot repeat and need no sorting.
    slot = (symbol[at] * np.uint64(0x9E3779B97F4A7C15) + symbol[after[at]] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(42)).astype(np.int64)
    at = at[np.bincount(slot)[slot] > 1] if len(at) else at
    while len(at):
        key = symbol[at] << np.uint64(32) | symbol[after[at]]
        # Of a run of one symbol, every other pair counts.
        run = np.arange(len(at))
        run[1:][(key[1:] == key[:-1]) & (after[at[:-1]] == at[1:])] = 0
        counts = (np.arange(len(at)) - np.maximum.accumulate(run)) % 2 == 0
        pairs, which = np.unique(key, return_inverse=True)
        times = np.bincount(which[counts], minlength=len(pairs))
        order = np.empty(len(pairs), np.int64)
        order[np.argsort(times, kind="stable")] = np.arange(1, len(pairs) + 1)
        repeats = times[which] >= max(2, least)
        at, which, counts = at[repeats], which[repeats], counts[repeats]
        rank[at] = np.where(counts, order[which], 0)
        chosen = counts & (rank[at] > rank[before[at]]) & (rank[at] > rank[after[at]])
        worth = np.bincount(which[chosen], minlength=len(pairs)) >= 2
        rank[at] = 0
        chosen &= worth[which]
        left = at[chosen]
        right = after[left]
        symbol[left] = (number + np.cumsum(worth) - 1)[which[chosen]]
        rules.append(pairs[worth])
        number += len(rules[-1])
        alive[right], closes[left], after[left] = False, closes[right], after[right]
        before[after[left]] = left
        near = before[left]
        at = np.union1d(at, near[near >= 0])
        at = at[alive[at] & ~closes[at]]
    kept = np.concatenate([[0], np.cumsum(alive[:size])])
    return symbol[:size][alive[:size]].astype(np.uint32), kept[bounds]


def _lengths(pair: np.ndarray, rounds: list[int], base: int) -> np.ndarray:
    """Expansion lengths, round by round: a rule's parts were made in earlier rounds."""
    lengths, low = np.zeros(len(pair), np.int64), 0
    for n in rounds:
        part = pair[low : low + n]
        lengths[low : low + n] = np.where(part >= base, lengths[np.maximum(part - base, 0)], 1).sum(1)
        low += n
    return lengths
