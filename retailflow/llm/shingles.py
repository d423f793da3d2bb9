"""Hashes of words and word shingles, computed with numpy over whole texts."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * n, base)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased; ASCII white space alone parts words."""
    return hash_words(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8))[0]


def hash_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a text given as UTF-8 bytes, and the byte at which it starts."""
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    inside = np.ones(len(raw) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edge = np.diff(inside & 1)
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _powers(len(raw) + 1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((raw + np.uint64(1)) * up[:-1])])
    return mix((total[stop] - total[start]) * down[start] + (stop - start).astype(np.uint64)), start


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of each run of ``words`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    found = word_hashes(text or "")
    if not len(found):
        return found
    width = min(words, len(found))
    out = np.zeros(len(found) - width + 1, dtype=np.uint64)
    for i in range(width):
        out = mix(out + found[i:len(found) - width + 1 + i])
    return np.unique(out)
