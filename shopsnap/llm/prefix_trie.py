"""What conversations have in common from their start: a trie of their turns, with sums over all subtrees.

A node stands for the first turns that some conversations share, role and text alike. Computing or storing
such a prefix once instead of once for each conversation saves its text again and again, and the sums tell where
in the trie the savings lie.

Sums over subtrees are found by centroid decomposition. The centroid of a component is its deepest node with more than half of the
weight. Its part of the component is added up and added to every node on the path from the centroid to the
top. Then the centroid goes, and each rest, half as heavy at most, is split in the same way. So long and
bushy tries alike take few rounds. Weights count the turns of all conversations at or below a node, which
one grouping gives for all nodes.

Spark first cuts the trie below its heavy nodes into components that fit a task. Their totals move up to the
heavy nodes, which form a much smaller trie for the next pass.

Turns are ordered by number (null first), then by role and text. Null roles and texts are empty. Repeated rows are turns of
their own. Rows without a conversation are left out; without conversations, there is no node at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.llm.frames import stored

#: Turns in a component that one task takes as a whole. It is raised to twice the longest conversation.
COMPONENT = 1 << 15
ROOT = bytes(16)


def centroid_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over the subtree of each node of a forest.

    ``parent`` is -1 at the tops. A node's ``weight`` has to exceed that of all its children together.
    """
    nodes = np.arange(len(parent))
    above, weight = np.where(parent < 0, nodes, parent), weight.copy()
    sums, left = np.zeros_like(values), nodes

    def tops(above: np.ndarray) -> np.ndarray:
        while (higher := above[above]).tolist() != above.tolist():
            above = higher
        return above

    while len(left):
        top = tops(above)
        path = left[2 * weight[left] > weight[top[left]]]
        # Weights fall on the way down, so the lightest node of a component's path is its centroid.
        path = path[np.lexsort((weight[path], top[path]))]
        fresh = np.append(True, top[path[1:]] != top[path[:-1]])
        centroids = path[fresh]
        centroid = centroids[np.cumsum(fresh) - 1]
        cut = above.copy()
        cut[centroids] = centroids
        part = np.zeros_like(values)
        np.add.at(part, tops(cut)[left], values[left])
        sums[path] += part[centroid]
        higher = path != centroid
        weight[path[higher]] -= weight[centroid[higher]]
        done = np.zeros(len(nodes), bool)
        done[centroids] = True
        above = np.where(done[cut], nodes, cut)
        left = left[~done[left]]
    return sums


def _components(batches) -> Iterator[pa.Table]:
    """Whole components; rows of one component follow one another."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        cut = pc.index(held["top"], held["top"][-1]).as_py() if len(held) else 0
        if cut:
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and len(held):
        yield held


def _sum_components(batches):
    for table in _components(batches):
        parent = pc.index_in(table["parent"], value_set=table["node"].combine_chunks())
        inner = pc.fill_null(parent, -1).to_numpy()
        values = np.stack([table["n_leaves"].to_numpy(), table["saved"].to_numpy()], 1)
        leaves, saved = centroid_sums(inner, table["weight"].to_numpy(), values).T
        arrays = [table["node"].combine_chunks(), table["parent"].combine_chunks(), pa.array(inner < 0), pa.array(leaves), pa.array(saved)]
        yield pa.RecordBatch.from_arrays(arrays, names=["node", "parent", "is_top", "n_leaves", "saved"])


def _subtree_sums(paths: DataFrame, values: DataFrame, component: int) -> DataFrame:
    """``n_leaves`` and ``saved`` of ``values`` (by node), summed over the subtree of each node.

    ``paths`` holds the nodes of each conversation by depth, with the number of turns ``left`` from there on.
    """
    done = None
    while True:
        longest = paths.agg(F.max("left")).first()[0] or 0
        size = max(component, 2 * longest)
        nodes = paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.sum("left").alias("weight")
        )
        nodes = stored(nodes.join(values, "node"), "trie-nodes")
        light, heavy = nodes.where(F.col("weight") <= size), nodes.where(F.col("weight") > size)
        # Below its first light node, all of a conversation lies in one component.
        tops = paths.join(light.select("node"), "node", "left_semi").groupBy("conv_id").agg(F.min_by("node", "depth").alias("top"))
        parts = light.join(tops, "conv_id").select("top", "node", "parent", "weight", "n_leaves", "saved")
        sums = parts.repartition("top").sortWithinPartitions("top").mapInArrow(
            _sum_components, "node binary, parent binary, is_top boolean, n_leaves bigint, saved bigint"
        )
        sums = stored(sums, "trie-sums")
        done = sums if done is None else done.union(sums)
        if heavy.isEmpty():
            return done.drop("parent", "is_top")
        moved = sums.where("is_top").select(F.col("parent").alias("node"), "n_leaves", "saved")
        values = heavy.select("node", "n_leaves", "saved").union(moved).groupBy("node").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
        )
        # One conversation leads to each heavy node that has no heavy one below.
        last = heavy.join(heavy.select(F.col("parent").alias("node")), "node", "left_anti").select("conv_id")
        paths = paths.join(last, "conv_id", "left_semi").join(heavy.select("node"), "node", "left_semi")
        deepest = F.max("depth").over(Window.partitionBy("conv_id"))
        paths = stored(paths.withColumn("left", deepest - F.col("depth") + 1), "trie-paths")


def _follow_paths(batches):
    """The node of each turn; turns of one conversation follow one another."""
    conversation, node, depth = None, ROOT, 0
    for batch in batches:
        rows = []
        for key, turns, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "role", "text"))):
            if key != conversation:
                conversation, node, depth = key, ROOT, 0
                rows.append((key, 0, ROOT, None, 0, turns + 1))
            role = role.encode()
            above, depth = node, depth + 1
            node = hashlib.blake2b(b"%b%d %b%b" % (above, len(role), role, text.encode()), digest_size=16).digest()
            rows.append((key, depth, node, above, len(text), turns - depth + 1))
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        names = ["conv_id", "depth", "node", "parent", "chars", "left"]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)


def _hash_lists(batches):
    """SHA-256 of the joined ``ids`` of each node; rows of one node follow one another in order."""
    node, state = None, None
    for batch in batches:
        rows = []
        for new, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if new == node:
                state.update(b"," + ids.encode())
            else:
                if node is not None:
                    rows.append((node, state.hexdigest()))
                node, state = new, hashlib.sha256(ids.encode())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*rows)], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, component: int = COMPONENT) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name further ``conv_id``
    that have no turn. A node is known by its smallest conversation and its depth: ``conv_id`` and ``depth``;
    ``parent_conv_id`` is that of its parent. ``n_convs`` conversations start with it, those that end there have their sorted ids
    hashed in ``ends_sha256``. ``n_children`` counts its children, ``n_leaves`` the childless nodes of its subtree, and
    ``saved_tokens`` the characters that storing each text of the subtree once would save.
    """
    ordered = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    ordered = ordered.withColumn("turns", F.count("*").over(Window.partitionBy("conv_id")))
    ordered = ordered.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    fields = "conv_id bigint, depth bigint, node binary, parent binary, chars bigint, left bigint"
    paths = ordered.select("conv_id", "turns", "role", "text").mapInArrow(_follow_paths, fields)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = silent.join(ordered.select("conv_id"), "conv_id", "left_anti")
        root = {"depth": F.lit(0), "node": F.lit(ROOT), "parent": F.lit(None), "chars": F.lit(0), "left": F.lit(1)}
        paths = paths.unionByName(silent.withColumns(root))
    paths = stored(paths, "trie-paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), ((F.count("*") - 1) * F.first("chars")).alias("saved"),
        F.min((F.col("left") == 1).cast("long")).alias("n_leaves"),
    )
    nodes = stored(nodes, "trie-nodes")
    sums = _subtree_sums(paths, nodes.select("node", "n_leaves", "saved"), component)
    # Ids of one stretch form a list of bounded size; lists of one node are hashed one after another.
    ends = paths.where("left = 1").groupBy("node", F.shiftright("conv_id", 16).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ends = ends.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
    ends = ends.mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = nodes.drop("n_leaves", "saved").join(sums, "node").join(children, "node", "left").join(ends, "node", "left")
    return rows.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
