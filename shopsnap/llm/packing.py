"""Packing examples of varied length into training sequences of fixed length, with hardly any padding.

A sequence has three limits at once: tokens, examples, and tokens that bear loss (those of an answer, not of
its prompt). Each waiting piece is a vector of what it takes of these, and a sequence a vector of what it has
left. Next in is the piece, of those that fit, with the largest dot product of the two: a large one that
takes most of what is plentiful. Where none fits, one is cut to fill the gap, unless only a few places are
left. Examples that exceed the limits alone are cut beforehand.

A sequence that can't be filled, as at the end of a task, is cut back to a power of two tokens, which needs no
padding; the rest waits for the next one. So each task ends in a few short sequences, however few rows it has.

Each Spark task packs the rows it reads, and holds little more than the pieces waiting. Every id lies in exactly one
piece. Null and empty texts have only the end id. Repeated rows and keys are packed like others.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, repeat
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import quoted
from shopsnap.llm.words import IS_SPACE, gather, slices, word_bounds

END = 2
#: Pieces among which a task chooses, and places that may stay empty at the end of a sequence.
WAITING, SPARE = 1024, 8
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 500_000
LETTER, MARK = 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = MARK
_KIND[97:123] = LETTER
_HIDDEN = dict(zip([*range(127, 161), 173], range(289, 324)))
#: Tokens handed on to Spark at once.
_CHUNK = 1 << 20


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 4096
    examples: int = 256
    loss: int = 4096


def written(word: str) -> str:
    """A word of letters as vocabularies of bytes spell it: bytes that aren't visible are letters from 256 on."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(_HIDDEN)


class WordEncoder:
    """The ids of a tokenizers file that ignores case and white space, with each distinct word encoded once.

    Signs after a plain letter always have their own ids, so they are split off first.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.model = self.library.model
        self._forget()

    @staticmethod
    def _is_plain(word: str) -> bool:
        """Whether the model can take a word as it is: small letters of Latin, Greek or Cyrillic, none of them composed."""
        return word.isalpha() and (
            word.isascii() or max(word) < "\u0500" and word == word.lower() and is_normalized("NFC", word)
        )

    def _forget(self) -> None:
        self.places, self.ids, self.ends = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and where each text begins in them, with the end."""
        starts, ends, first = word_bounds(data, offsets)
        cuts, signs = np.append(0, np.cumsum(ends - starts)), _LOWER[data[~IS_SPACE[data]]]
        first, kind = cuts[first], _KIND[signs]
        cut = np.zeros(len(signs) + 1, bool)
        cut[cuts] = True
        cut[1:-1] |= (kind[:-1] == LETTER) & (kind[1:] == MARK)
        cuts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(signs)]
        words = pa.Array.from_buffers(pa.string(), len(cuts) - 1, buffers).dictionary_encode()
        if len(self.places) > REMEMBERED:
            self._forget()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.places]
        if new:
            new.sort(key=self._is_plain)
            plain = bisect_left(new, True, key=self._is_plain)
            ids = [x.ids for x in self.library.encode_batch_fast(new[:plain], add_special_tokens=False)]
            ids += [[x.id for x in self.model.tokenize(written(word))] for word in new[plain:]]
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.uint32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([*map(len, ids)]))
        place = np.array([self.places[word] for word in distinct], np.int64)[words.indices.to_numpy()]
        sizes = self.ends[place + 1] - self.ends[place]
        return gather(self.ids, self.ends[place], sizes), np.append(0, np.cumsum(sizes))[np.searchsorted(cuts, first)]


@cache
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def _encoded(name: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text."""
    for _, data, offsets in slices(texts):
        ids, ends = _encoder(name).encode(data, offsets)
        yield from np.split(ids, ends[1:-1])


class Packer:
    """Fills sequences from waiting pieces, given as example, first token, number of tokens, and tokens without loss.

    ``sequences`` collects what is full: a list of (example, start, length) each.
    """

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.examples, limits.loss])
        self.pieces = np.zeros((2 * WAITING, 3), np.int64)
        self.takes = np.zeros((2 * WAITING, 3), np.int64)
        self.waiting = 0
        self.prompts: dict[int, int] = {}
        self.sequences: list[list[tuple[int, int, int]]] = []

    def _loss(self, example: int, start: int, length: int) -> int:
        return max(0, min(length, start + length - self.prompts.get(example, 0)))

    def _wait(self, example: int, start: int, length: int) -> None:
        if self.waiting == len(self.pieces):
            self.pieces, self.takes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.pieces, self.takes))
        self.pieces[self.waiting] = example, start, length
        self.takes[self.waiting] = length, 1, self._loss(example, start, length)
        self.waiting += 1

    def _leave(self, place: int) -> tuple[int, int, int]:
        piece = tuple(self.pieces[place].tolist())
        self.waiting -= 1
        self.pieces[place], self.takes[place] = self.pieces[self.waiting], self.takes[self.waiting]
        return piece

    def _most(self, example: int, start: int, length: int, room: np.ndarray) -> int:
        """How many tokens of a piece fit from its start."""
        free = max(0, self.prompts.get(example, 0) - start)
        return int(min(length, room[0], free + room[2]))

    def add(self, example: int, length: int, prompt: int = 0) -> None:
        """Take in an example; ``prompt`` counts the tokens at its start that bear no loss."""
        if prompt:
            self.prompts[example] = prompt
        start = 0
        while start < length:
            size = self._most(example, start, length - start, self.limits)
            self._wait(example, start, size)
            start += size
        while self.waiting > WAITING:
            self._fill()

    def finish(self) -> None:
        while self.waiting:
            self._fill()

    def _fill(self) -> None:
        room, packed = self.limits.copy(), []
        while self.waiting and room.min() > 0 and (not packed or room[0] > SPARE):
            takes = self.takes[: self.waiting]
            worth = takes @ (room / self.limits**2)
            fits = (takes <= room).all(1)
            # The last example to go in has to fill the rest.
            if fits.any() and (room[1] > 1 or takes[fits, 0].max() == room[0]):
                piece = self._leave(int(np.where(fits, worth, -1.0).argmax()))
            else:
                example, start, length = self._leave(int(worth.argmax()))
                size = self._most(example, start, length, room)
                if size < length:
                    self._wait(example, start + size, length - size)
                piece = example, start, size
            packed.append(piece)
            room -= piece[2], 1, self._loss(*piece)
        total = int(self.limits[0] - room[0])
        if room[0] > SPARE:
            self._cut_back(packed, total - (1 << total.bit_length() - 1))
        self.sequences.append(packed)

    def _cut_back(self, packed: list[tuple[int, int, int]], extra: int) -> None:
        while extra:
            example, start, length = packed.pop()
            left = max(0, length - extra)
            self._wait(example, start + left, length - left)
            if left:
                packed.append((example, start, left))
            extra -= length - left


def pack_examples(
    docs: DataFrame, tokenizer: str, limits: Limits = Limits(), key: str = "doc_id", text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """One row for each piece of a text: where it lies in its text and in which sequence, and its ids.

    ``ids`` holds little-endian unsigned 32-bit numbers, the end id after each text included. ``prompt`` names a
    column with text that comes first and bears no loss.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rpartition("/")[2]
    texts = [F.col(quoted(t)).alias(f"text{k}") for k, t in enumerate([text] if prompt is None else [text, prompt])]
    source = docs.select(F.col(quoted(key)).alias("key"), *texts)
    kind = dict(source.dtypes)["key"]

    def examples(batches) -> Iterator[tuple[pa.Scalar, np.ndarray, int]]:
        """Key, ids and length of the prompt of each row."""
        for batch in batches:
            free = _encoded(name, batch.column("text1")) if prompt is not None else repeat(np.zeros(0, np.uint32))
            for key, first, ids in zip(batch.column("key"), free, _encoded(name, batch.column("text0"))):
                yield key, np.concatenate([first, ids, [END]]).astype("<u4"), len(first)

    def run(batches):
        packer, held, number = Packer(limits), {}, TaskContext.get().partitionId() << 33

        def packed() -> Iterator[pa.RecordBatch]:
            """The pieces of all sequences that are full."""
            nonlocal number
            made = []
            for sequence in packer.sequences:
                offset = 0
                for example, start, length in sequence:
                    key, ids, left = held.pop(example)
                    made.append((key.as_py(), start, length, len(ids), number, offset, ids[start : start + length].tobytes()))
                    offset += length
                    if left > length:
                        held[example] = key, ids, left - length
                    else:
                        packer.prompts.pop(example, None)
                number += 1
            packer.sequences.clear()
            if made:
                types = [key.type, *[pa.int64()] * 5, pa.binary()]
                names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*made), types)], names=names)

        new = 0
        for example, (key, ids, free) in enumerate(examples(batches)):
            held[example] = key, ids, len(ids)
            packer.add(example, len(ids), free)
            new += len(ids)
            if new > _CHUNK:
                yield from packed()
                new = 0
        packer.finish()
        yield from packed()

    fields = f"key {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return source.mapInArrow(run, fields).withColumnRenamed("key", key)


def packing_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; tells per piece where it lies and a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_examples(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
