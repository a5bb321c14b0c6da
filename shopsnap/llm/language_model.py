"""Scoring texts with a language model over all segmentations into subwords.

The pieces of an existing subword vocabulary get probabilities: the ranks in their stored scores give a
first guess, and one expectation step over the words of the training documents replaces it. A word may be cut
into pieces in many ways; its probability is the sum over all of them, found by a forward recursion over
its bytes in log space. A document's probability is the product over its words and one end mark.

Beside it stands a plain unigram model of whole words with add-one smoothing.

Words are runs other than space and tab to carriage return, A-Z lower-cased. Null and empty texts hold only
the end mark. All counts cover all training documents. Frequent words, whose number is bounded, go to every executor;
the counts of all others are joined.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import map_texts, stored
from shopsnap.llm.words import HashTable, hash_words, mix, slices, word_bounds

#: Most words whose counts are sent to every executor.
FREQUENT = 1 << 19
_CELLS = 1 << 21
_LETTER = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256) + 32 * np.isin(np.arange(256), np.arange(65, 91))


def _extend(key: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """The key of a run of bytes that is one byte longer."""
    return mix(key * np.uint64(0x9E3779B97F4A7C15) + _LETTER[letter])


@dataclass
class Pieces:
    """Subword pieces and the logarithms of their probabilities; a space marks the start of a word."""

    pieces: list[bytes]
    logs: np.ndarray

    def __post_init__(self):
        keys = np.zeros(len(self.pieces), np.uint64)
        for k, piece in enumerate(self.pieces):
            key = np.zeros(1, np.uint64)
            for letter in piece:
                key = _extend(key, np.array([letter]))
            keys[k] = key[0]
        self.table = HashTable(keys, np.arange(len(keys), dtype=np.int32), np.int32(len(keys)))
        self.longest = max(map(len, self.pieces))

    def _runs(self, words: np.ndarray) -> np.ndarray:
        """For each word, end and size, the number of the piece that ends there; words is a byte matrix."""
        count, width = words.shape
        sizes = min(self.longest, width)
        found = np.full((count, width, sizes), len(self.pieces), np.int32)
        keys = np.zeros((count, width), np.uint64)
        for size in range(sizes):
            keys = _extend(keys[:, : width - size], words[:, size:])
            found[:, size:, size] = self.table.get(keys.ravel()).reshape(keys.shape)
        return found

    def forward(self, logs: np.ndarray) -> np.ndarray:
        """Log probability of the first k bytes of each word, for each k; logs by end and size."""
        count, width, sizes = logs.shape
        total = np.full((count, width + 1), -np.inf)
        total[:, 0] = 0
        for end in range(1, width + 1):
            k = min(end, sizes)
            ways = logs[:, end - 1, :k] + total[:, end - k : end][:, ::-1]
            best = ways.max(1)
            total[:, end] = best + np.log(np.exp(ways - best[:, None]).sum(1))
        return total

    def _blocks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Words of equal length as byte matrices with a leading space, and their numbers."""
        sizes = ends - starts
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
            size = int(sizes[group[0]])
            step = max(1, _CELLS // ((size + 1) * self.longest))
            for rows in (group[k : k + step] for k in range(0, len(group), step)):
                words = np.full((len(rows), size + 1), 32, np.uint8)
                words[:, 1:] = _LOWER[data[starts[rows][:, None] + np.arange(size)]]
                yield rows, words

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each word of a slice."""
        scores, logs = np.zeros(len(starts)), np.append(self.logs, -np.inf)
        for rows, words in self._blocks(data, starts, ends):
            scores[rows] = self.forward(logs[self._runs(words)])[:, -1]
        return scores

    def expected(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur so many times."""
        expected, logs = np.zeros(len(self.pieces) + 1), np.append(self.logs, -np.inf)
        for rows, words in self._blocks(data, starts, ends):
            runs = self._runs(words)
            ways = logs[runs]
            before = self.forward(ways)
            width, sizes = ways.shape[1:]
            back = np.full((len(rows), width, sizes), -np.inf)
            for size in range(sizes):  # read from the end, a piece ends where it began
                back[:, : width - size, size][:, ::-1] = 0
                back[:, size:, size] = ways[:, size:, size][:, ::-1]
            after = self.forward(back)[:, ::-1]
            for size in range(sizes):
                way = before[:, : width - size] + ways[:, size:, size] + after[:, size + 1 :] - before[:, -1:]
                expected += np.bincount(
                    runs[:, size:, size].ravel(), (np.exp(way) * times[rows][:, None]).ravel(), len(expected)
                )
        return expected[:-1]


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model that fit into a word, weighted by the rank that their scores give."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    weights: dict[bytes, float] = {}
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            weights.setdefault(bytes([int(piece[3:5], 16)]), 1e-6)
        elif not model.is_control(k) and not model.is_unknown(k):
            text = piece.replace("▁", " ").encode()
            if text and b" " not in text[1:]:
                weights[text] = 1 / (10 - model.get_score(k))
    pieces = sorted(weights)
    shares = np.array([weights[p] for p in pieces])
    return Pieces(pieces, np.log(shares / shares.sum()))


def _count_words(texts: pa.Array) -> list[pa.Array]:
    """The distinct words of all texts together, on the first row, and how often they occur."""
    counts: list[tuple[list[str], np.ndarray]] = []
    for _, data, offsets in slices(texts):
        starts, ends, _ = word_bounds(data, offsets)
        _, first, times = np.unique(hash_words(data, starts, ends), return_index=True, return_counts=True)
        raw = _LOWER.astype(np.uint8)[data].tobytes()
        counts += zip((raw[a:b].decode() for a, b in zip(starts[first], ends[first])), times.tolist())
    kind = pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))
    rows = [[{"word": w, "times": n} for w, n in counts]] + [None] * (len(texts) - 1)
    return [pa.array(rows[: len(texts)], kind)]


@dataclass
class LanguageModel:
    pieces: Pieces
    end_log: float
    words: DataFrame  # key, times: one row per distinct word of the training documents
    documents: int
    tokens: int
    distinct: int


def train_language_model(docs: DataFrame, model_file: str) -> LanguageModel:
    """Count the words of all ``docs`` and weigh the pieces of an existing vocabulary by them."""
    first = read_pieces(model_file)
    counted = map_texts(docs, "words array<struct<word: string, times: bigint>>", _count_words, ())
    words = counted.select(F.inline("words")).groupBy("word").agg(F.sum("times").alias("times"))
    words = stored(words, "word-counts")
    totals = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()

    def expect(batches):
        total = np.zeros(len(first.pieces))
        for batch in batches:
            times = batch.column("times").to_numpy(zero_copy_only=False)
            for row, data, offsets in slices(batch.column("word")):
                total += first.expected(data, offsets[:-1], offsets[1:], times[row : row + len(offsets) - 1])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "times"])

    expected = words.mapInArrow(expect, "piece bigint, times double").groupBy("piece").agg(F.sum("times")).collect()
    counts = np.full(len(first.pieces), 0.1)
    for piece, times in expected:
        counts[piece] += times
    documents = docs.count()
    total = counts.sum() + documents + 0.1

    def keys(texts: pa.Array) -> list[pa.Array]:
        found = [hash_words(data, offsets[:-1], offsets[1:]).view(np.int64) for _, data, offsets in slices(texts)]
        return [pa.array(np.concatenate(found))]

    return LanguageModel(
        Pieces(first.pieces, np.log(counts / total)),
        float(np.log((documents + 0.1) / total)),
        map_texts(words, "key bigint", keys, ("times",), "word"),
        documents,
        totals[0] + documents,
        totals[1] + bool(documents),
    )


def _frequent(words: DataFrame) -> tuple[int, DataFrame]:
    """The least power of two that no more than FREQUENT words reach, and those words."""
    by_power = words.groupBy(F.floor(F.log2("times")).cast("int").alias("power")).count().collect()
    power = 64
    while power > 0 and sum(n for p, n in by_power if p >= power - 1) <= FREQUENT:
        power -= 1
    return 1 << power, words.where(F.col("times") >= F.lit(float(1 << power)))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, base_score and score, both as log10 of the text's probability."""
    least, frequent = _frequent(model.words)
    table = frequent.select("key", "times").toArrow()
    order = np.argsort(table["key"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy()[order], table["times"].to_numpy()[order].astype(np.int64))
    )
    pieces, end_log = model.pieces, model.end_log
    end_base, end_known = np.log10(model.documents + 1), int(model.documents > 0)

    def work(texts: pa.Array) -> list[pa.Array]:
        keys, times = shared.value
        columns: list[list[np.ndarray]] = [[], [], [], [], [], [], []]
        for _, data, offsets in slices(texts):
            starts, ends, first = word_bounds(data, offsets)
            found, at, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
            found = found.view(np.int64)
            place = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
            hit = keys[place] == found if len(keys) else np.zeros(len(found), bool)
            base = np.where(hit, np.log10(1 + (times[place] if len(keys) else 0)), 0)
            size, count = len(offsets) - 1, np.diff(first)
            owner = np.repeat(np.arange(size), count)
            log = pieces.score(data, starts[at], ends[at])
            rare = np.flatnonzero(~hit[which])
            pair = np.stack([owner[rare], which[rare]]) if len(rare) else np.zeros((2, 0), np.int64)
            code, number = np.unique(pair[0] * (len(found) + 1) + pair[1], return_counts=True)
            for column, values in zip(columns, (
                count + 1,
                np.bincount(owner, hit[which], size) + end_known,
                np.bincount(owner, base[which], size) + end_base,
                (np.bincount(owner, log[which], size) + end_log) / np.log(10),
                np.bincount(code // (len(found) + 1), minlength=size),
                found[code % (len(found) + 1)],
                number,
            )):
                column.append(values)
        tokens, known, base, score, rare_count, rare_key, rare_times = map(np.concatenate, columns)
        ends = pa.array(np.concatenate(([0], np.cumsum(rare_count))), pa.int32())
        rare = pa.StructArray.from_arrays(
            [pa.array(rare_key, pa.int64()), pa.array(rare_times, pa.int64())], names=["key", "number"]
        )
        return [
            pa.array(tokens, pa.int64()), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score),
            pa.ListArray.from_arrays(ends, rare),
        ]

    outputs = "n_tokens bigint, n_known bigint, base double, score double, rare array<struct<key: bigint, number: bigint>>"
    rows = map_texts(docs.withColumn("__row", F.monotonically_increasing_id()), outputs, work, ("__row", "doc_id"))
    # One row per rare word; the first of each document carries what is known about the rest of it.
    own = lambda name: F.when(F.coalesce("pos", F.lit(0)) == 0, F.col(name)).alias(name)
    pairs = rows.select("*", F.posexplode_outer("rare")).select(
        "__row", *map(own, ("doc_id", "n_tokens", "n_known", "base", "score")),
        F.coalesce("col.key", "__row").alias("key"), "col.number",
    )
    rare = model.words.where(F.col("times") < F.lit(float(least)))
    totals = pairs.join(rare, "key", "left").groupBy("__row").agg(
        *(F.max(c).alias(c) for c in ("doc_id", "n_tokens", "score")),
        (F.max("n_known") + F.coalesce(F.sum(F.when(F.col("times") > 0, F.col("number"))), F.lit(0))).alias("n_known"),
        (F.max("base") + F.coalesce(F.sum(F.col("number") * F.log10(F.col("times") + 1)), F.lit(0.0))).alias("base"),
    )
    every = F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    return totals.select(
        "doc_id", "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * every).alias("base_score"), "score"
    )


def language_model_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Scores of all documents by a model of those outside a held-out seventh."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out), model_file)
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
