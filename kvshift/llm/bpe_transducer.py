"""A byte-level BPE vocabulary compiled, as far as texts need it, into a transducer that counts tokens.

The transducer reads one byte of a piece at a time.  Each transition is annotated with the change in
the number of tokens of the piece read so far, so the annotations along a piece sum to its token count.

A state holds what the rest of the piece can depend on: for every earlier cut from which the bytes read
since still begin some token, that token prefix, the last token before the cut and the count up to it,
relative to now.  States are compiled on first use and shared by all pieces that reach them.
"""

from __future__ import annotations

import json

import numpy as np

HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
"""Bytes that byte-level vocabularies write as characters from U+0100 on; the others stand for themselves."""

START = 0
NO_TOKEN = -1


class CountingTransducer:
    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        byte_of = {chr(b): b for b in range(256) if b not in HIDDEN} | {chr(0x100 + i): b for i, b in enumerate(HIDDEN)}
        names = list(model["vocab"])
        number = {name: i for i, name in enumerate(names)}
        self.merge, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = number[left], number[right], number[left + right]
            self.merge[a, b] = rank
            self.parts.setdefault(whole, (rank, a, b))
        # Tokens as a tree of bytes: children by (node, byte), and the token that ends at a node.
        self.child: dict[tuple[int, int], int] = {}
        self.token = [NO_TOKEN]
        for name, i in number.items():
            if any(c not in byte_of for c in name) or (len(name) > 1 and i not in self.parts):
                continue
            node = 0
            for c in name:
                after = self.child.get((node, byte_of[c]))
                if after is None:
                    after = self.child[node, byte_of[c]] = len(self.token)
                    self.token.append(NO_TOKEN)
                node = after
            self.token[node] = i
        self.stable: dict[tuple[int, int], bool] = {}
        begin = ((0, NO_TOKEN, 0),)
        self.states, self.number = [begin], {begin: START}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one edge of a token while it is merged, each with the rank that consumes it."""
        out, consumed = [], float("inf")
        while True:
            out.append((token, consumed))
            if token not in self.parts:
                return out
            consumed, token = self.parts[token][0], self.parts[token][1 + side]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens, or parts of them, across their border."""
        found = self.stable.get((left, right))
        if found is None:
            found = self.stable[left, right] = not any(
                (rank := self.merge.get((a, b))) is not None and rank < a_gone and rank <= b_gone
                for a, a_gone in self._edge(left, 1)
                for b, b_gone in self._edge(right, 0)
            )
        return found

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        grown = [(after, last, count) for node, last, count in self.states[state] if (after := self.child.get((node, byte))) is not None]
        for node, last, count in grown:
            token = self.token[node]
            if token != NO_TOKEN and (last == NO_TOKEN or self._stays_apart(last, token)):
                change = count + 1
                break
        else:
            raise ValueError(f"byte {byte} is not in the vocabulary")
        now = tuple((node, last, count - change) for node, last, count in grown) + ((0, token, 0),)
        after = self.number.get(now)
        if after is None:
            after = self.number[now] = len(self.states)
            self.states.append(now)
        return after, change
