"""Storing token ids compactly as grammars, for reading whole or in part.

Texts become ids by a byte-level vocabulary, with an end id after each, and are stored in ascending order
of their key. A shard holds the ids of some megabytes of text, compressed by Re-Pair: pairs of ids that are
frequent side by side are replaced by new symbols, again and again, until none is frequent enough.
Each new symbol is a rule for two older ones. A shard stores its rules, how many ids each symbol stands
for, and the remaining sequence. The lengths lead to any part of a shard without expanding the rest.

The files are Parquet tables with one row per shard. Null and empty texts have only the end id. Null
keys come first; rows with equal keys are ordered by a hash of their text.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import quoted
from shopsnap.llm.pieces import PieceEncoder
from shopsnap.llm.words import slices
from shopsnap.session import new_run_dir

END = 0
#: The first symbol that is a rule; ids are smaller.
RULES = 1 << 16
#: Most passes over a shard, most pairs replaced in one, and how often a pair must occur.
PASSES, PAIRS, FREQUENT = 3, 1 << 14, 32
_SLOTS = 18


class LibraryEncoder(PieceEncoder):
    """The ids that the model of a byte-level tokenizers file gives to each piece."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path).model
        # Byte-level vocabularies write visible bytes as themselves, and the others as letters from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: 256 + k for k, b in enumerate(hidden)}
        super().__init__()

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        written = (piece.encode().decode("latin-1").translate(self.letters) for piece in pieces)
        ids = [[token.id for token in self.model.tokenize(piece)] for piece in written]
        return np.array([x for piece in ids for x in piece], np.int32), np.array([*map(len, ids)], np.int64)


@cache
def _encoder(name: str) -> LibraryEncoder:
    return LibraryEncoder(SparkFiles.get(name))


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rules, as pairs of symbols, and the sequence that stand for ``ids``."""
    rules, sequence = [np.zeros((0, 2), np.int64)], ids.astype(np.int64)
    made = 0
    for _ in range(PASSES):
        pairs = (sequence[:-1] << 32) + sequence[1:]
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int32)
        often = np.bincount(slots, minlength=1 << _SLOTS)
        # Of each crowded slot, the last pair written is tried; a rarer one in its place costs little.
        table = np.zeros(1 << _SLOTS, np.int64)
        table[slots] = pairs
        best = np.argpartition(-often, PAIRS)[:PAIRS]
        best = best[often[best] >= FREQUENT]
        if not len(best):
            break
        symbol = np.zeros(1 << _SLOTS, np.int64)
        symbol[best] = RULES + made + np.arange(len(best))
        at = np.flatnonzero((symbol[slots] > 0) & (table[slots] == pairs))
        # Of pairs that overlap in a row, every other one is replaced.
        fresh = np.concatenate(([True], np.diff(at) > 1))
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
        rules.append(np.stack([table[best] >> 32, table[best] & 0xFFFFFFFF], 1))
        made += len(best)
        sequence[at] = symbol[slots[at]]
        left = np.ones(len(sequence), bool)
        left[at + 1] = False
        sequence = sequence[left]
    return np.concatenate(rules), sequence


def symbol_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    sizes = np.ones(RULES + len(rules), np.int64)
    todo = np.arange(len(rules))
    sizes[RULES:] = 0
    while len(todo):
        parts = sizes[rules[todo]]
        ready = parts.min(1) > 0
        sizes[RULES + todo[ready]] = parts[ready].sum(1)
        todo = todo[~ready]
    return sizes[RULES:]


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    flat = symbols.astype(np.int64)
    while len(rule := np.flatnonzero(flat >= RULES)):
        sizes = np.ones(len(flat), np.int64)
        sizes[rule] = 2
        first = (np.cumsum(sizes) - sizes)[rule]
        pairs = rules[flat[rule] - RULES]
        flat = np.repeat(flat, sizes)
        flat[first], flat[first + 1] = pairs[:, 0], pairs[:, 1]
    return flat


def read_ids(rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to before ``stop`` in a shard, expanding only the symbols that hold them."""
    sizes = np.where(sequence >= RULES, lengths[np.maximum(sequence - RULES, 0)] if len(lengths) else 1, 1)
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    begin = ends[a - 1] if a else 0
    return expand(sequence[a:b], rules)[start - begin : stop - begin]


def _blob(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write them, with their keys, as shards in ascending order of ``key``."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rpartition("/")[2]
    order = F.xxhash64(quoted(text)).alias("__order")
    ordered = docs.select(quoted(key), F.col(quoted(text)).alias("__text"), order)
    ordered = ordered.repartitionByRange(quoted(key), "__order").sortWithinPartitions(quoted(key), "__order")
    kind = dict(ordered.dtypes)[key]
    fields = {
        "part": "int", "start": "bigint", "keys": f"array<{kind}>", "sizes": "array<int>",
        "rules": "binary", "lengths": "binary", "sequence": "binary",
    }

    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("__text")
            for row, data, offsets in slices(texts):
                ids, ends = _encoder(name).encode(data, offsets)
                ids = np.insert(ids, ends[1:], END)
                rules, sequence = compress(ids)
                values = (
                    part, start, batch.column(0).slice(row, len(ends) - 1).to_pylist(), (np.diff(ends) + 1).tolist(),
                    _blob(rules), _blob(symbol_lengths(rules)), _blob(sequence),
                )
                start += len(ids)
                schema = batch.schema.field(0).type
                types = (pa.int32(), pa.int64(), pa.list_(schema), pa.list_(pa.int32()), *[pa.binary()] * 3)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=[*fields])

    shards = ordered.select(quoted(key), "__text").mapInArrow(run, ", ".join(f"{k} {v}" for k, v in fields.items()))
    shards.write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text: ``key``, ``start`` (ids of all texts before it) and ``ids``, the end id included."""
    shards = spark.read.parquet(path)
    last = shards.groupBy("part").agg(F.max(F.struct("start", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))).alias("last"))
    before, total = [], 0
    for row in last.orderBy("part").collect():  # one row for each task that wrote
        before.append((row.part, total))
        total += row.last.start + row.last.size
    begins = spark.createDataFrame(before, "part int, before bigint")
    shards = shards.join(F.broadcast(begins), "part").withColumn("start", F.col("start") + F.col("before"))
    kind = dict(shards.dtypes)["keys"][6:-1]

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                rules, sequence = (np.frombuffer(row[c][0].as_py(), "<u4").astype(np.int64) for c in ("rules", "sequence"))
                ids = expand(sequence, rules.reshape(-1, 2)).astype(np.int32)
                ends = np.concatenate(([0], np.cumsum(row["sizes"].flatten().to_numpy())))
                keys, start = row["keys"].flatten(), row["start"][0].as_py() + ends[:-1]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([keys, pa.array(start), lists], names=["key", "start", "ids"])

    return shards.select("start", "keys", "sizes", "rules", "sequence").mapInArrow(run, f"key {kind}, start bigint, ids array<int>")


def checksums(rows: DataFrame) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids_crc32``, over the ids as little-endian 32-bit numbers."""

    def run(batches):
        for batch in batches:
            lists = batch.column("ids")
            ids, sizes = lists.flatten().to_numpy().astype("<u4"), lists.value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("start"), pa.array(sizes), pa.array(crc, pa.int64())],
                names=["key", "start", "n_tokens", "ids_crc32"],
            )

    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, and tell per document what reading them back gives."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return checksums(read_token_files(spark, path)).withColumnRenamed("key", "doc_id")
