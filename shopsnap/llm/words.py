"""Splitting and hashing the words of many texts at once with numpy.

A word is a run of bytes other than space and tab to carriage return, with A-Z lower-cased. Texts stay
UTF-8 bytes throughout: no separator or capital letter is part of a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; only a single longer text makes a larger slice.
SLICE_BYTES = 1 << 21

IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FOLD = np.arange(256) + 32 * np.isin(np.arange(256), np.arange(65, 91))
_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLD]
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(
        np.concatenate(([np.uint64(1)], np.full((1 << bits) - 1, base, np.uint64))).cumprod(dtype=np.uint64)
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts (null: empty) into slices of whole texts.

    Yields the first row, the bytes, and where each text begins in them (with the end as last entry).
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in a slice, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    # A text's first byte begins a word even where the text before ends in one.
    joined = offsets[(offsets > 0) & (offsets < len(data))]
    joined = joined[inside[joined] & inside[joined + 1]]
    first[joined] = last[joined] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    ``first`` holds the number of words before each text. A text with fewer words has all of them as
    its one run; a text without words has no run.
    """
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs + words[k : k + len(runs)]) + np.uint64(k + 1)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            run = np.sort(runs[a : b - size + 1])
            new = np.ones(len(run), bool)
            np.not_equal(run[1:], run[:-1], out=new[1:])
            sets.append(run[new])
        else:
            short = np.zeros(min(1, b - a), np.uint64)
            for k in range(b - a):
                short = mix(short + words[a + k]) + np.uint64(k + 1)
            sets.append(short)
    return sets


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Join the runs of ``flat`` that begin at ``starts`` and are ``sizes`` long."""
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - (ends - sizes), sizes)
    return flat[shift + np.arange(len(shift))]


class HashTable:
    """A fixed map from 64-bit keys to numbers, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing):
        self.bits = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        self.mask = (1 << (64 - int(self.bits))) - 1
        self.keys = np.zeros(self.mask + 1, np.uint64)
        self.values = np.full(self.mask + 1, missing, np.asarray(values).dtype)
        used = np.zeros(self.mask + 1, bool)
        self.probes = 1
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            at = slots[left]
            free = left[~used[at]]
            taken, which = np.unique(slots[free], return_index=True)
            used[taken] = True
            self.keys[taken], self.values[taken] = keys[free[which]], values[free[which]]
            left = np.setdiff1d(left, free[which], assume_unique=True)
            slots[left] = (slots[left] + 1) & self.mask
            self.probes += bool(len(left))
        self.missing = missing

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], self.missing)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != 0))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & self.mask
            here = self.keys[slots[open_]]
            hit = here == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (here != 0)]
        return found
