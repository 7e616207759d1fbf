"""Word shingles of whole texts as sets of 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # ASCII letters
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, np.uint64)
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(1 << 16, 1 << n.bit_length())
        _POWERS[:] = [np.cumprod(np.append(np.ones(1, np.uint64), np.full(size - 1, b, np.uint64))) for b in (_BASE, _INVERSE)]
    return _POWERS[0], _POWERS[1]


def lower_words(raw: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: ASCII letters lower-cased, split at ASCII white space."""
    return (raw or b"").translate(_LOWER).split()


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words: ASCII letters lower-cased, words split
    at ASCII white space.  A shorter text is one shingle; a text without words has none."""
    found = lower_words((text or "").encode("utf-8", "surrogatepass"))
    if not found:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(b" ".join(found), np.uint8)
    up, down = _powers(len(raw) + 1)
    # sums[i]: polynomial hash of the first i bytes; a range's hash is a difference, shifted to 0
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * up[: len(raw)])])
    ends = np.append(np.flatnonzero(raw == 32), len(raw))
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(found))
    starts, ends = starts[: len(starts) - k + 1], ends[k - 1 :]
    return np.unique(mix((sums[ends] - sums[starts]) * down[starts]))


def super_min_hash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a set of distinct hashes.

    Each element visits all ``size`` places in a random order of its own; at its j-th visit it
    offers j plus a random fraction, and a place keeps the smallest offer.  Offers of one element
    are thus spread evenly over the places, which lowers the variance of the estimate.  All elements
    take their j-th step together, and the steps end once no later offer can win.
    """
    signature = np.full(size, np.inf)
    if not len(elements):
        return signature
    state, order, rows = elements.copy(), None, np.arange(len(elements))
    for j in range(size):
        state = state + _STEP
        draw = mix(state)
        pick = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - j) >> np.uint64(32)).astype(np.intp)
        offer = j + (mix(draw) >> np.uint64(11)) * 2.0**-53
        if order is None:
            place = pick
        else:
            place = order[rows, pick]
            order[rows, pick] = order[:, j]
        np.minimum.at(signature, place, offer)
        if signature.max() < j + 1:
            break
        if order is None:  # the first swap, made only where a second step is needed
            order = np.tile(np.arange(size, dtype=np.int16), (len(rows), 1))
            order[rows, pick] = 0
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` places of the signature; the band's number is part of it."""
    parts = signature.view(np.uint64).reshape(-1, rows)
    keys = np.arange(1, len(parts) + 1, dtype=np.uint64)
    for column in parts.T:
        keys = mix(keys * _STEP ^ column)
    return keys.view(np.int64)
