"""64-bit hashes of words and of runs of words, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SEGMENT = 1 << 18  # bytes hashed at a time
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


KNOWN_POWERS: dict[int, np.ndarray] = {}  # the longest array of each base


def powers(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64."""
    if len(KNOWN_POWERS.get(base, ())) < length:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        KNOWN_POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return KNOWN_POWERS[base][:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray, base: int = WORD_BASE) -> np.ndarray:
    """Hashes of values[first:last], for arrays of bounds; equal runs have equal hashes wherever they lie.

    A run's hash is the difference of two prefix sums, brought to a common
    place by a power of the inverse of `base`.
    """
    size = 1 << max(4, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, size)[: len(values)], dtype=np.uint64, out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), size)
    return mix((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (with the end, one more than texts).

    Words are what lies between spaces, tabs and line ends.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = min(at + SEGMENT, len(joined))
        while not BLANK[joined[end - 1]]:  # a segment ends between words
            gap = np.flatnonzero(BLANK[joined[end : end + SEGMENT]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + SEGMENT, len(joined))
        part = joined[at:end]
        turns = np.flatnonzero(np.diff(BLANK[part], prepend=True, append=True))
        hashes.append(run_hashes(part.astype(np.uint64) + np.uint64(1), turns[::2], turns[1::2], BYTE_BASE))
        starts.append(turns[::2] + at)
        at = end
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)
