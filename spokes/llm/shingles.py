"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORD_BLANKS = np.array([0x20, *range(0x09, 0x0E)], np.uint8)
SIZE = 5
_random = np.random.Generator(np.random.PCG64(20240229))
#: One odd random number for each byte value, and one for each place in a shingle.
BYTE_KEYS = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_KEYS = _random.integers(1, 2**63, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_KEYS[0x41:0x5B] = BYTE_KEYS[0x61:0x7B]  # A to Z count as a to z
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit moves about half of the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and, for each text, the number of its first word (and the total)."""
    blank = np.zeros(256, bool)
    blank[WORD_BLANKS] = True
    inside = ~blank[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    first = np.searchsorted(np.flatnonzero(begins), offsets)
    letters = raw[inside]
    starts = np.flatnonzero(begins[inside])
    if not len(starts):
        return np.zeros(0, np.uint64), first
    sizes = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), STEP, np.uint64))
    return mixed(np.add.reduceat(BYTE_KEYS[letters] * powers[place], starts)), first


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of five words.

    Words are runs of anything but blanks, A to Z read as a to z.  A text of fewer words is one
    shingle as a whole; one without words has none.
    """
    words, first = word_hashes(raw, offsets)
    padded = np.concatenate([words, np.zeros(SIZE, np.uint64)])
    ends = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for i in range(SIZE):
        total += np.where(at + i < ends, mixed(padded[i:i + len(words)] * PLACE_KEYS[i]), np.uint64(0))
    total = mixed(total)
    counts = np.diff(first)
    counts = np.where(counts > 0, np.maximum(counts - SIZE + 1, 1), 0)
    return [np.unique(total[a:a + n]) for a, n in zip(first, counts)]
