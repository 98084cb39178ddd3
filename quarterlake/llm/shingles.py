"""Hashed word shingles of texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_LOTS = np.random.default_rng(20240229)
_STEP = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A random number for each byte; A-Z have those of a-z.
_BYTES = _LOTS.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z as a-z) and each text's number of words."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power("up", _STEP, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _power("down", _BACK, len(data))[starts])
    after = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, after), prepend=0)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``words`` words of each text, in a row, and their number per text.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    for k in range(words):
        joined[:n - k] = mixed(joined[:n - k] + hashes[k:] + np.uint64(k + 1)) if k < n else joined[:0]
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= words:
            sets.append(np.unique(joined[end - count:end - words + 1]))
        elif count:
            whole = np.uint64(0)
            for k, h in enumerate(hashes[end - count:end]):
                whole = mixed(np.array([whole + h + np.uint64(k + 1)], np.uint64))[0]
            sets.append(np.array([whole ^ np.uint64(count)], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(s) for s in sets], np.int64)
