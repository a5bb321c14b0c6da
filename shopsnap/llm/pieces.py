"""Turning texts into token ids piece by piece, with each distinct piece encoded once.

Byte-level vocabularies first split a text into words, numbers, runs of other signs and white space; a single
space belongs to what follows it, and English contractions stand apart. The split is made for many texts
at once, from the class of each character.
"""

from __future__ import annotations

from functools import cache
from hashlib import blake2b

import numpy as np
import regex

from shopsnap.llm.words import gather, mix, powers

#: Characters whose pieces are told apart at once, to save memory; only a single longer text makes it more.
PART = 1 << 18
#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Pieces of more characters are known by a digest: long ones can be made up to share a sum of powers.
SUMMED = 128
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, NUMBER, OTHER = range(4)
_CODE = np.random.default_rng(13).integers(1, 1 << 63, 1 << 16, dtype=np.uint64)


@cache
def _classes() -> np.ndarray:
    """The class of each character."""
    codes = np.arange(0x110000, dtype="<u4")
    codes[0xD800:0xE000] = ord("!")
    every = codes.tobytes().decode("utf-32-le")
    classes = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            classes[run.start() : run.end()] = kind
    return classes


def piece_starts(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin in the joined characters of some texts, which begin at ``offsets``."""
    kind = np.append(_classes()[chars], 255)
    text = np.zeros(len(chars) + 1, bool)
    text[offsets] = True
    starts = text.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last white space before something else stands alone, or with it if it is a plain space.
    last = np.flatnonzero((kind[:-2] == SPACE) & (kind[1:-1] != SPACE) & ~text[1:-1]) if len(chars) > 1 else np.zeros(0, int)
    starts[last] = True
    starts[last[chars[last] == 32] + 1] = False
    quote = np.flatnonzero((chars == 39) & starts[:-1])
    for tail in CONTRACTIONS:
        at = quote[quote + len(tail) < len(chars)]
        for k, letter in enumerate(tail, 1):
            at = at[(chars[at + k] == ord(letter)) & ~text[at + k]]
        starts[at + 1] = False
        starts[at + len(tail) + 1] = True
    return np.flatnonzero(starts[:-1])


def piece_keys(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin in the joined characters of some texts, and a number for each that tells it from others."""
    starts = piece_starts(chars, offsets)
    ends = np.append(starts[1:], len(chars))
    up, down = powers(len(chars).bit_length())
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((_CODE[chars & 0xFFFF] + (chars >> 16)) * up[: len(chars)], out=sums[1:])
    keys = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for k in np.flatnonzero(ends - starts > SUMMED):
        piece = chars[starts[k] : ends[k]].tobytes().decode("utf-32-le").encode()
        keys[k] = int.from_bytes(blake2b(piece, digest_size=8).digest(), "little")
    return starts, keys


class PieceEncoder:
    """Encodes texts from the ids of their pieces; subclasses say what the ids of a piece are."""

    def __init__(self):
        self._forget()

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces joined, and how many each piece has."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        return place, known

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and where each begins in them, with the end; texts are UTF-8 bytes."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self.keys) > REMEMBERED:
            self._forget()
        text = data.tobytes().decode()
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(chars) < len(data):
            offsets = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        starts, keys, row = [], [], 0
        while row < len(offsets) - 1:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART, "right")) - 1)
            first, found = piece_keys(chars[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            starts.append(first + offsets[row]), keys.append(found)
            row = end
        starts, keys = np.concatenate(starts), np.concatenate(keys)
        ends = np.append(starts[1:], len(chars))
        keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
        place, known = self._find(keys)
        if not known.all():
            at = at[~known]
            ids, count = self.encode_pieces([text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            first = np.cumsum(count) - count + len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            self.first, self.count = np.insert(self.first, place[~known], first), np.insert(self.count, place[~known], count)
            self.keys = np.insert(self.keys, place[~known], keys[~known])
            place = self._find(keys)[0]
        place = place[which]
        sizes = self.count[place]
        before = np.searchsorted(starts, offsets)
        return gather(self.ids, self.first[place], sizes), np.concatenate(([0], np.cumsum(sizes)))[before]
