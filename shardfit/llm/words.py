"""Hashes of all words of a text, computed for the whole text at once."""

from __future__ import annotations

from functools import cache

import numpy as np

# Bytes hashed at a time, unless a single word is longer.
WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    powers = [np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    for factors in powers:
        factors[0] = 1
        np.cumprod(factors, out=factors)
    return tuple(powers)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all bits given."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between ASCII white space, in order, and the byte where it starts.

    A word's hash is a polynomial in its bytes. Running sums over the text give
    it as a difference, moved back by the power at the word's start.
    """
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + WINDOW, "right")))
        size = int(ends[last - 1] - begin)
        powers, back = _powers(max(WINDOW, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[codes[begin : begin + size]] * powers[:size], out=sums[1:])
        own = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[own]) * back[own]
        first = last
    return mixed(hashes), starts
