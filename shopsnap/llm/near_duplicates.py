"""Groups of near-duplicate texts by a chosen-path similarity join.

Texts are linked when the sets of their five-word runs overlap enough. Each of several independent trees
branches the texts by minwise tokens: a node holds those that agree on the tokens chosen. Two sets with
similarity s stay together with chance s at each choice. Small nodes are compared exhaustively on the full
sets, and further trees find what one of them has parted. With 12 trees of two choices, a pair at a threshold
of 0.80 or more is missed with a chance below one in a hundred thousand.

Texts with equal sets form a class, and one of each class stands for all. Later trees compare only
nodes that hold texts not yet linked with one another, so a group of thousands costs little more than its
size. A large node is first cut into blocks that share its first text, which links most near copies. An exact
join then finds all other links among the texts of large nodes. It sorts the runs of each text from rare to
common: two similar texts must share one of their first runs, and those of a common template come last.

Lower-cased words count. A text with fewer than five words has all of them as its one run; null and
empty texts have none and are linked with nothing. Repeated rows fall into one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import map_texts, quoted, stored
from shopsnap.llm.words import hash_words, mix, shingle_sets, slices, word_bounds
from shopsnap.session import new_run_dir
from shopsnap.sources.fs import delete_own

TREES = 12
FIRST_TREES = 2
#: Tokens that the texts of a node agree on.
CHOICES = 2
#: Most texts that are compared exhaustively.
NODE = 64
#: Most runs whose frequency is sent to every executor. It only sets the order in which runs are tried.
COMMON = 1 << 20
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (TREES, CHOICES), dtype=np.uint64)


def _sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    for _, data, offsets in slices(texts):
        starts, ends, first = word_bounds(data, offsets)
        yield shingle_sets(hash_words(data, starts, ends), first)


def _branch(texts: pa.Array) -> list[pa.Array]:
    """Per text: the size of its set, a code of the set, and its node in each tree."""
    sizes, codes, nodes = [], [], []
    for sets in _sets(texts):
        size = np.array([*map(len, sets)], np.int64)
        filled = np.flatnonzero(size)
        flat = np.concatenate(sets) if len(filled) else np.zeros(0, np.uint64)
        first = (np.cumsum(size) - size)[filled]
        code, node = np.zeros(len(sets), np.uint64), np.zeros((len(sets), TREES), np.uint64)
        if len(filled):
            code[filled] = mix(np.add.reduceat(mix(flat), first) + size[filled].astype(np.uint64))
            for tree in range(TREES):
                path = np.full(len(filled), tree, np.uint64)
                for seed in _SEEDS[tree]:
                    path = mix(path + np.minimum.reduceat(mix(flat ^ seed), first))
                node[filled, tree] = path
        sizes.append(size), codes.append(code), nodes.append(node.reshape(-1))
    flat = pa.array(np.concatenate(nodes).view(np.int64))
    return [
        pa.array(np.concatenate(sizes)),
        pa.array(np.concatenate(codes).view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, TREES), pa.int32()), flat),
    ]


def _node_groups(batches) -> Iterator[tuple[list, list, pa.Array]]:
    """Classes, components and texts of each node; rows of one node follow one another."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        node = held["node"].to_numpy()
        cuts = np.flatnonzero(np.diff(node)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield tuple(held[c][a:b] for c in ("code", "root", "text"))
        if len(cuts):
            held = held.slice(cuts[-1]).combine_chunks()
    if held is not None and len(held):
        yield tuple(held[c] for c in ("code", "root", "text"))


def _link(threshold: int):
    """Compare the texts of each node unless they are linked already; yields the links found."""

    def run(batches):
        for codes, roots, texts in _node_groups(batches):
            sets = [s for part in _sets(texts.combine_chunks()) for s in part]
            codes, roots = codes.to_pylist(), roots.to_numpy().copy()
            links = []
            for i in range(1, len(sets)):
                for j in range(i):
                    small, large = sorted((len(sets[i]), len(sets[j])))
                    if roots[i] == roots[j] or 100 * small < threshold * large:
                        continue
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= threshold * (small + large - both):
                        links.append((codes[i], codes[j]))
                        roots[roots == roots[i]] = roots[j]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    return run


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``code`` and ``root``, the smallest code that can be reached, for all codes in ``links`` (a, b).

    Every code repeatedly hangs its neighbours on the smallest of them, until all hang on their root.
    """
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours move to the smallest one; then each code keeps one way down and joins the others to it.
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = moved.groupBy("a").agg(F.min("b").alias("root"))
        kept = moved.join(down, "a").select(
            F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b")
        )
        links = stored(kept.where("a != b").distinct(), "links", folder)
        now = tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == before:
            return links.select(F.col("a").alias("code"), F.col("b").alias("root"))
        before = now


def _nodes(classes: DataFrame, trees: range, folder: str) -> tuple[DataFrame, DataFrame]:
    """All texts in nodes that may hold a new link, at most NODE in each, and those whose node was cut for that."""
    paths = classes.select("code", "root", F.explode(F.slice("nodes", trees.start + 1, len(trees))).alias("node"))
    sizes = paths.groupBy("node").agg(
        F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"), F.min("code").alias("first")
    )
    held = paths.join(sizes.where("low != high"), "node").select("code", "root", "node", "size", "first")
    held = stored(held, "nodes", folder)
    large = held.where(F.col("size") > NODE)
    blocks = F.ceil(F.col("size") / (NODE // 2)).cast("long")
    first = F.col("code") == F.col("first")
    block = F.when(first, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("code", "node"), blocks))
    )
    cut = large.select("code", "root", "node", F.explode(block).alias("block"))
    small = held.where(F.col("size") <= NODE).select("code", "root", "node")
    return small.union(cut.select("code", "root", F.xxhash64("node", "block").alias("node"))), large.select("code", "node", "size")


def _all_runs(batches):
    for batch in batches:
        for sets in _sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["run"])


def _first_runs(threshold: int, common):
    """The runs of each text, from rare to common, that may be the first it shares with a similar one.

    ``left`` counts the runs from there on: no more than these can be shared.
    """

    def run(batches):
        runs, times = common.value
        for batch in batches:
            row = 0
            for sets in _sets(batch.column("text")):
                found, left = [], []
                for s in sets:
                    place = np.minimum(np.searchsorted(runs, s), len(runs) - 1)
                    order = np.argsort(np.where(runs[place] == s, times[place], 0), kind="stable")
                    rest = np.arange(len(s), 0, -1)
                    rest = rest[100 * rest >= threshold * len(s)]
                    found.append(s[order[: len(rest)]]), left.append(rest)
                owner = np.repeat(np.arange(row, row + len(sets)), [*map(len, left)])
                size = np.repeat([*map(len, sets)], [*map(len, left)])
                kept = [batch.column(c).take(pa.array(owner)) for c in ("code", "root", "weight")]
                arrays = (np.concatenate(found).view(np.int64), np.concatenate(left), size)
                yield pa.RecordBatch.from_arrays(
                    [*kept, *map(pa.array, arrays)], names=["code", "root", "weight", "run", "left", "size"]
                )
                row += len(sets)

    return run


def _similar(threshold: int):
    """The pairs whose texts are similar enough."""

    def run(batches):
        for batch in batches:
            one, other = ([s for part in _sets(batch.column(c)) for s in part] for c in ("one", "other"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other)], np.int64)
            size = np.array([len(x) + len(y) for x, y in zip(one, other)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= threshold * (size - both)))

    return run


def _exact_links(open_: DataFrame, texts: DataFrame, threshold: int, folder: str) -> DataFrame:
    """All links between texts of ``open_`` (code, root, size of the largest node) that have different roots."""
    weights = open_.groupBy("root").agg(F.count("*").alias("weight"))
    held = open_.join(weights, "root").join(texts, "code")
    # Some texts of each node are enough to tell which runs are common there.
    some = held.where(F.pmod(F.xxhash64("code"), F.col("size")) < NODE).select("text").mapInArrow(_all_runs, "run bigint")
    counts = some.groupBy("run").count().orderBy(F.desc("count"), "run").limit(COMMON).toArrow()
    runs = np.append(counts["run"].to_numpy().view(np.uint64), np.uint64(0))
    order = np.argsort(runs)
    common = texts.sparkSession.sparkContext.broadcast((runs[order], np.append(counts["count"].to_numpy(), 0)[order]))
    schema = "code bigint, root bigint, weight bigint, run bigint, left bigint, size bigint"
    filed = stored(held.select("code", "root", "weight", "text").mapInArrow(_first_runs(threshold, common), schema), "first-runs", folder)
    # Members of a run's largest group are linked with one another, so they only have to meet the others.
    tops = filed.groupBy("run").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct("weight", "root")).alias("top")
    )
    filed = filed.join(tops.where("low != high"), "run")
    filed = stored(filed.select("run", "code", "root", "left", "size", (F.col("root") != F.col("top.root")).alias("apart")), "shared-runs", folder)
    # The shorter text of a pair shares an even earlier run.
    early = filed.where((100 + threshold) * F.col("left") >= 2 * threshold * F.col("size"))
    pairs = [
        x.alias("x").join(y.alias("y"), "run").where(
            (F.col("x.root") != F.col("y.root")) & (F.col("x.size") <= F.col("y.size"))
            & ((100 + threshold) * F.least("x.left", "y.left") >= threshold * (F.col("x.size") + F.col("y.size")))
        ).select(F.least("x.code", "y.code").alias("a"), F.greatest("x.code", "y.code").alias("b"))
        for x, y in ((early.where("apart"), filed), (early.where("not apart"), filed.where("apart")))
    ]
    pairs = pairs[0].union(pairs[1]).distinct()
    pairs = pairs.join(texts.select(F.col("code").alias("a"), F.col("text").alias("one")), "a")
    pairs = pairs.join(texts.select(F.col("code").alias("b"), F.col("text").alias("other")), "b")
    return pairs.mapInArrow(_similar(threshold), "a bigint, b bigint")


def _linked_rows(docs: DataFrame, threshold: int, text: str) -> tuple[DataFrame, DataFrame]:
    """All rows with ``__row``, ``__size`` and ``__code`` of their set, and the ``root`` of each ``code`` that is linked.

    Both are stored; what was needed to find them is deleted again.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicate-search")
    marked = docs.withColumn("__row", F.monotonically_increasing_id())
    marked = map_texts(marked, "__size bigint, __code bigint, __nodes array<bigint>", _branch, marked.columns, text)
    rows = stored(marked, "near-duplicates")
    filled = rows.where("__size > 0")
    classes = filled.groupBy(F.col("__code").alias("code")).agg(F.min("__row").alias("__row"))
    classes = filled.select("__row", F.col("__nodes").alias("nodes")).join(classes, "__row").select("code", "__row", "nodes")
    # Only texts that share a node with another class are needed again.
    paths = classes.select("code", F.explode("nodes").alias("node"))
    mixed = paths.groupBy("node").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low != high")
    shared = paths.join(mixed, "node", "left_semi").select("code").distinct()
    classes = stored(classes.join(shared, "code", "left_semi"), "classes", folder)
    # Texts get the nodes of the first trees as they are collected, so they aren't shipped once more for those.
    nodes, cut = _nodes(classes.select("code", "nodes", F.col("code").alias("root")), range(FIRST_TREES), folder)
    placed = classes.join(nodes.groupBy("code").agg(F.collect_list("node").alias("first")), "code", "left")
    classes = stored(rows.select("__row", F.col(quoted(text)).alias("__text")).join(placed, "__row"), "candidates", folder)
    bodies = classes.select("code", F.col("__text").alias("text"))
    links, large = None, [cut]

    def joined(new: DataFrame) -> tuple[DataFrame, DataFrame]:
        new = stored(new, "links", folder)
        both = components(new if links is None else links.select(F.col("code").alias("a"), F.col("root").alias("b")).union(new), folder)
        return both, classes.select("code").join(both, "code", "left").select("code", F.coalesce("root", "code").alias("root"))

    def linked(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        texts = texts.repartition("node").sortWithinPartitions("node").select("node", "code", "root", "text")
        return joined(texts.mapInArrow(_link(threshold), "a bigint, b bigint"))

    first = classes.select(F.explode("first").alias("node"), "code", F.col("code").alias("root"), F.col("__text").alias("text"))
    links, roots = linked(first)
    nodes, cut = _nodes(classes.select("code", "nodes").join(roots, "code"), range(FIRST_TREES, TREES), folder)
    large.append(cut)
    links, roots = linked(nodes.join(bodies, "code"))
    left = large[0].union(large[1]).join(roots, "code")
    mixed = left.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    left = left.join(mixed, "node", "left_semi").groupBy("code", "root").agg(F.max("size").alias("size"))
    left = stored(left, "large-nodes", folder)
    if not left.isEmpty():
        links, roots = joined(_exact_links(left, bodies, threshold, folder))
    links = stored(links, "near-duplicate-links")
    delete_own(spark, folder)
    return rows.drop("__nodes"), links


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with ``__group``: the root of their code, or null for texts without words."""
    named = links.select(F.col("code").alias("__code"), F.col("root").alias("__root"))
    group = F.when(F.col("__size") > 0, F.coalesce("__root", "__code"))
    return rows.join(named, "__code", "left").withColumn("__group", group)


def group_near_duplicates(docs: DataFrame, threshold: int = 85, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``n_shingles`` and ``group``, equal in rows that are linked.

    Texts are linked if 100 times their common runs reach ``threshold`` times all their runs, and groups are
    what links connect. ``group`` is null for texts without words. Columns of these two names are replaced.
    """
    columns = [quoted(c) for c in docs.columns if c not in ("n_shingles", "group")]
    rows = _grouped(*_linked_rows(docs.select(*columns), threshold, text))
    return rows.select(*columns, F.col("__size").alias("n_shingles"), F.col("__group").alias("group"))


def drop_near_duplicates(docs: DataFrame, threshold: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group, that with the smallest ``key``, and all rows whose text has no words.

    Texts are only carried to where they are compared; which rows go is decided on their numbers alone.
    """
    rows, links = _linked_rows(docs, threshold, text)
    place = F.struct(F.col(quoted(key)).isNull(), quoted(key), "__row").alias("__place")
    placed = _grouped(rows.where("__size > 0").select("__row", "__size", "__code", place), links)
    first = placed.groupBy("__group").agg(F.min("__place").alias("__first"), F.count("*").alias("__rows")).where("__rows > 1")
    # Once their numbers are stored, Spark knows when they are few enough to be sent to the texts, which then stay in place.
    spare = stored(placed.join(first, "__group").where("__place != __first").select("__row"), "spare-rows")
    return rows.join(spare, "__row", "left_anti").select(*map(quoted, docs.columns))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of its word runs, the smallest id in its group, and whether it is that one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    grouped = stored(group_near_duplicates(docs).drop("text"), "near-duplicate-groups")
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
