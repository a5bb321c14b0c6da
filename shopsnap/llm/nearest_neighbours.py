"""Approximate nearest neighbours by inner product with a forest of sorted hash strings.

Each tree turns the space its own way several times, and writes down which axis a vector lies closest to, and on
which side: the letters of its string. A tree is the sorted array of these strings. A query descends to the vectors that
share the longest prefix with its own string; then all trees ascend together, one letter at a time, until enough
candidates lie under the prefixes. Only their products are worked out, and the best are compared in double precision.

The vectors are searched in blocks, each with a forest of its own, and the best of all blocks are merged. Equal
vectors count once per block with their smallest ids, so any number of copies is found in order.

Vectors that are null, zero, of a length unlike most, or hold null or non-finite numbers take no part. Repeated
rows count once. With fewer candidates than wanted neighbours, all are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsnap.llm.frames import stored

TREES = 56
#: Letters in a string, and axes that a letter chooses from: twice as many letters fit in its bits.
LETTERS, AXES, BITS = 3, 64, 7
#: A query ascends until this share of a block is expected under its prefixes, and at least so many vectors.
SHARE, LEAST = 0.05, 2000
#: Vectors and queries in a block, on average.
BLOCK, QUERIES = 50_000, 2_000


class Forest:
    """Sorted hash strings of some vectors."""

    def __init__(self, vectors: np.ndarray):
        self.count = len(vectors)
        draw, size = np.random.default_rng(17), vectors.shape[1] + 1
        turns = [np.linalg.qr(draw.standard_normal((size, size)))[0][:, :AXES] for _ in range(TREES * LETTERS)]
        self.turns = np.stack(turns).astype(np.float32)
        # One more coordinate makes all vectors equally long, so that the nearest direction has the largest product.
        squares = (vectors**2).sum(1)
        strings = self.strings(np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]))
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash strings as numbers, a row for each tree."""
        vectors, strings = vectors.astype(np.float32), np.zeros((TREES, len(vectors)), np.uint32)
        for k, turn in enumerate(self.turns):
            places = vectors @ turn
            axis = np.abs(places).argmax(1)
            side = np.take_along_axis(places, axis[:, None], 1)[:, 0] > 0
            strings[k // LETTERS] = (strings[k // LETTERS] << BITS) + 2 * axis + side
        return strings

    def candidates(self, queries: np.ndarray):
        """For each query, which vectors lie under its prefixes."""
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        count, wanted = self.count, max(LEAST, SHARE * self.count)
        low, high = np.zeros(strings.shape, np.int64), np.full(strings.shape, count)
        open_ = np.ones(len(queries), bool)
        for free in range(0, LETTERS * BITS, BITS):
            rest = np.uint32((1 << free) - 1)
            a, b = (
                np.stack([np.searchsorted(tree, own, side) for tree, own in zip(self.sorted, edge)])
                for edge, side in ((strings & ~rest, "left"), (strings | rest, "right"))
            )
            expected = count * (1 - np.prod(1 - (b - a) / count, axis=0))
            reached = open_ & (expected >= min(wanted, count))
            low[:, reached], high[:, reached] = a[:, reached], b[:, reached]
            open_ &= ~reached
        for k in range(len(queries)):
            under = np.zeros(count, bool)
            for tree, a, b in zip(self.order, low[:, k], high[:, k]):
                under[tree[a:b]] = True
            yield under


def search_block(ids: list[np.ndarray], vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Rows (query id, id, score) with the ``k`` best of a block for each query; ``ids`` are those of each vector."""
    forest = Forest(vectors)
    lengths, short = np.linalg.norm(vectors, axis=1), vectors.astype(np.float32)
    for start in range(0, len(queries), 512):
        some = queries[start : start + 512]
        for row, under in enumerate(forest.candidates(some)):
            found = np.flatnonzero(under)
            scores = short[found] @ some[row].astype(np.float32)
            # Own copies may fill one place, and rounding may change the order near the last.
            last = np.partition(-scores, min(k, len(scores) - 1))[min(k, len(scores) - 1)]
            slack = 1e-5 * np.linalg.norm(some[row]) * lengths[found]
            found = found[-scores <= last + slack]
            exact = (vectors[found] * some[row]).sum(1)
            own = int(query_ids[start + row])
            best = sorted((-s, i) for s, at in zip(exact.tolist(), found) for i in ids[at].tolist() if i != own)[:k]
            yield from ((own, i, -s) for s, i in best)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, the ``key`` found and ``score`` for each row that is a query, against all other rows."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("query"))
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()).distinct()
    rows = stored(rows, "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.sum(F.col("query").cast("int")).alias("queries"))
    usual = sizes.orderBy(F.desc("rows"), "size").first()
    size, count, queries = usual or (0, 0, 0)
    rows = rows.where(F.size("vector") == size)
    blocks, parts = -(-max(1, count) // BLOCK), -(-max(1, queries or 0) // QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(int(n) - 1).cast("long")))
    # Of equal vectors only the smallest ids can be among the nearest.
    first = Window.partitionBy("vector").orderBy("id")
    distinct = rows.select("id", "vector").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    index = distinct.select(
        F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block"), every(parts).alias("part"), "id", "vector"
    )
    asked = rows.where("query").select(
        every(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", "vector"
    )

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not len(index) or not len(asked):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        index = index.sort_by("id")
        unique, which = np.unique(_matrix(index["vector"]), axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        ids = np.split(index["id"].to_numpy()[order], np.cumsum(np.bincount(which.ravel()))[:-1])
        found = search_block(ids, unique, asked["id"].to_numpy(), _matrix(asked["vector"]), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=names)

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
    found = found.applyInArrow(search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
