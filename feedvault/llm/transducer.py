"""Sorted terms as a minimal acyclic transducer that tells each term's place among them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """One entry an arc, in order of ``keys`` (256 times the state it leaves, plus its byte).

    ``outputs`` tells how many terms of that state come before those over the arc, so the outputs
    on a term's way add up to its place in the sorted terms.  ``last`` says that a term may end there.
    """

    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    last: np.ndarray
    start: int

    def places(self, terms: list[bytes]) -> np.ndarray:
        """The place of each term, -1 where it is none; all terms go byte by byte together."""
        raw = np.frombuffer(b"".join(terms), np.uint8)
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        at = np.cumsum(lengths) - lengths
        found, place, state = np.full(len(terms), -1), np.zeros(len(terms), np.int64), np.full(len(terms), self.start)
        going = np.flatnonzero(lengths > 0) if len(self.keys) else np.empty(0, np.int64)
        step = 0
        while len(going):
            key = state[going] * 256 + raw[at[going] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            going, arc, step = going[known], arc[known], step + 1
            place[going] += self.outputs[arc]
            state[going] = self.targets[arc]
            whole = lengths[going] == step
            ends = whole & self.last[arc]
            found[going[ends]] = place[going[ends]]
            going = going[~whole]
        return found

    def term(self, place: int) -> bytes:
        """The term at a place."""
        state, out = self.start, bytearray()
        while True:
            low, high = np.searchsorted(self.keys, [state * 256, state * 256 + 256])
            arc = low + int(np.searchsorted(self.outputs[low:high], place, "right")) - 1
            out.append(int(self.keys[arc]) % 256)
            place -= int(self.outputs[arc])
            state = int(self.targets[arc])
            if place == 0 and self.last[arc]:
                return bytes(out)


def transducer(terms: Iterable[bytes]) -> Transducer:
    """Built in one pass over distinct, non-empty terms in byte order.

    Only the states on the last term's way are still open.  Once the next term leaves that way, a
    state can't change any more and becomes one with an equal earlier state, if there is one.
    """
    states: dict[tuple, int] = {}
    sizes: list[int] = []  # terms from each state on
    way: list[list] = [[False, []]]  # per open state: whether a term ends there, and its arcs
    before = b""

    def close(down_to: int) -> None:
        while len(way) > down_to:
            ends, arcs = way.pop()
            state = states.setdefault((ends, tuple(arcs)), len(states))
            if state == len(sizes):
                sizes.append(ends + sum(sizes[t] for _, t in arcs))
            if way:
                way[-1][1][-1] = (way[-1][1][-1][0], state)

    for term in terms:
        common = next((k for k, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
        close(common + 1)
        for byte in term[common:]:
            way[-1][1].append((byte, -1))
            way.append([False, []])
        way[-1][0] = True
        before = term
    close(0)

    keys, targets, outputs = [], [], []
    ending = np.fromiter((ends for ends, _ in states), bool, len(states))
    for (ends, arcs), state in states.items():
        passed = int(ends)
        for byte, target in arcs:
            keys.append(state * 256 + byte)
            targets.append(target)
            outputs.append(passed)
            passed += sizes[target]
    to = np.array(targets, np.int64)
    return Transducer(np.array(keys, np.int64), to, np.array(outputs, np.int64), ending[to], len(states) - 1)
