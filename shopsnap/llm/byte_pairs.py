"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split by a pattern and each distinct piece is encoded once. Pieces of similar length fill a
padded matrix, one a row. In every round each row merges its leftmost pair of lowest rank; ranks come
from a hashed table of id pairs, and the freed cell is closed up. A row is done when no pair has a rank.
Null and empty texts have no ids. Pieces of thousands of bytes, for which a round per merge would take too long, are merged
in the same order from a heap of their pairs.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import map_texts
from shopsnap.llm.pieces import PieceEncoder
from shopsnap.llm.words import HashTable, gather, slices

_NONE = np.int64(1 << 40)
_CELLS = 1 << 20
#: Bytes from which a piece is merged from a heap.
LONG = 4096


class BytePairs(PieceEncoder):
    """The vocabulary of a rank file: one token a line, as base64 bytes and rank."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines.splitlines() if x)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            (ranks[token[:k]] << 32) + ranks[token[k:]] + 1: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pair_ranks = pairs
        self.pairs = HashTable(np.array([*pairs], np.uint64), np.array([*pairs.values()], np.int64), _NONE)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([*map(len, tokens)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        super().__init__()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.pairs.get(((left << 32) + right + 1).astype(np.uint64).ravel()).reshape(left.shape)
        return np.where((left < 0) | (right < 0), _NONE, found)

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix of ids, padded with -1, to its final ids."""
        done = np.full_like(ids, -1)
        rows, ranks, cells = np.arange(len(ids)), self._rank(ids[:, :-1], ids[:, 1:]), np.arange(ids.shape[1])
        while ids.shape[1] > 1 and len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            over = best == _NONE
            if over.any():
                done[rows[over], : ids.shape[1]] = ids[over]
                ids, ranks, rows, at, best = ids[~over], ranks[~over], rows[~over], at[~over], best[~over]
            row = np.arange(len(rows))
            ids[row, at] = best
            move = cells[: ids.shape[1] - 1]
            ids = np.take_along_axis(ids, move + (move > at[:, None]), 1)
            move = move[:-1]
            ranks = np.take_along_axis(ranks, move + (move >= at[:, None]), 1)
            for k in (at - 1, at):  # the pairs on either side of the new id
                fits = (k >= 0) & (k < ranks.shape[1])
                r, k = row[fits], k[fits]
                ranks[r, k] = self._rank(ids[r, k], ids[r, k + 1])
        done[rows, : ids.shape[1]] = ids
        return done

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The final ids of one long piece: always the leftmost pair of lowest rank is merged next."""
        count, ranks = len(ids), self._rank(ids[:-1], ids[1:])
        at = np.flatnonzero(ranks != _NONE)
        heap = np.sort(ranks[at] * count + at).tolist()
        ids, before, after = ids.tolist(), [*range(-1, count - 1)], [*range(1, count + 1)]

        def rank(left: int) -> int | None:
            """The rank of the pair that begins in this cell, if it has one."""
            if left < 0 or ids[left] < 0 or after[left] == count:
                return None
            return self.pair_ranks.get((ids[left] << 32) + ids[after[left]] + 1)

        while heap:
            best, at = divmod(heappop(heap), count)
            if rank(at) != best:  # merged or changed since
                continue
            gone = after[at]
            ids[at], ids[gone], after[at] = best, -1, after[gone]
            if after[at] < count:
                before[after[at]] = at
            for left in (before[at], at):
                new = rank(left)
                if new is not None:
                    heappush(heap, new * count + left)
        ids = np.array(ids)
        return ids[ids >= 0]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [piece.encode() for piece in pieces]
        sizes = np.array([*map(len, pieces)])
        data = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        width = np.where(sizes <= 24, sizes + (-sizes) % 4, 1 << np.ceil(np.log2(sizes)).astype(int))
        counts, found = np.zeros(len(pieces), np.int64), []
        order = np.argsort(width, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(width[order])) + 1):
            if width[group[0]] > LONG:
                for piece in group:
                    ids = self.merge_long(data[starts[piece] : starts[piece] + sizes[piece]])
                    counts[piece] = len(ids)
                    found.append(ids.astype(np.int32))
                continue
            step = max(1, _CELLS // int(width[group[0]]))
            for rows in (group[k : k + step] for k in range(0, len(group), step)):
                cells = np.arange(sizes[rows].max())
                inside = cells < sizes[rows][:, None]
                ids = np.where(inside, data[np.minimum(starts[rows][:, None] + cells, len(data) - 1)], -1)
                ids = self.merge_rows(ids)
                counts[rows] = (ids >= 0).sum(1)
                found.append(ids[ids >= 0].astype(np.int32))
        first = np.empty(len(pieces), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        return gather(np.concatenate(found), first, counts), counts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids joined, and where each text begins in them, with the end."""
        sizes = self.sizes[ids]
        return gather(self.bytes, self.starts[ids], sizes), np.concatenate(([0], np.cumsum(sizes)))[offsets]


@cache
def _loaded(name: str) -> BytePairs:
    with open(SparkFiles.get(name), "rb") as file:
        return BytePairs(file.read())


def _shared(docs: DataFrame, ranks: str) -> str:
    """Send the rank file to all executors; returns the name under which they find it."""
    docs.sparkSession.sparkContext.addFile(ranks)
    return ranks.rpartition("/")[2]


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``ids``, the token ids of each whole text."""
    name = _shared(docs, ranks)

    def work(texts: pa.Array) -> list[pa.Array]:
        ((_, data, offsets),) = slices(texts)
        ids, offsets = _loaded(name).encode(data, offsets)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]

    return map_texts(docs, "ids array<int>", work, keep, text)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """All columns and ``decoded``, the bytes of each row's ids; null ids give no bytes."""
    name = _shared(encoded, ranks)
    schema = encoded.drop("decoded").withColumn("decoded", F.lit(None).cast("binary")).schema

    def run(batches):
        for batch in batches:
            for k in range(0, max(1, batch.num_rows), 500):
                part = batch.slice(k, 500)
                lists = part.column(ids).fill_null([])
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
                data, ends = _loaded(name).decode(flat.astype(np.int64), ends.astype(np.int64))
                decoded = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.names)

    return encoded.drop("decoded").mapInArrow(run, schema)


def encoding_report(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Per document, the number of its ids and digests of the ids and of the bytes they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
