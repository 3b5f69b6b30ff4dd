"""Hashes of words and word sequences for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes that separate words: space and tab to return.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: A-Z to a-z, all else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0 to base ** size, modulo 2 ** 64."""
    return _powers(base, 1 << max(10, size.bit_length()))[: size + 1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of the values, the same wherever the span lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers(BASE, len(values))[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values))[starts] + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in texts laid end to end, and each text's first word.

    The last array has one entry more than there are texts: text k has the words
    first[k] to first[k + 1] - 1.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(BLANK[data], out=inside[1:-1])
    edges = inside[1:] != inside[:-1]
    starts, ends = edges & inside[1:], edges & inside[:-1]
    # A text that ends in a word before one that starts with a word: no blank lies between.
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined = borders[inside[borders] & inside[borders + 1]]
    starts[joined] = ends[joined] = True
    first_byte = np.flatnonzero(starts)
    return first_byte, np.flatnonzero(ends), np.searchsorted(first_byte, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and each text's first word as in ``find_words``."""
    starts, ends, first = find_words(data, offsets)
    return spans(data.astype(np.uint64), starts, ends), first
