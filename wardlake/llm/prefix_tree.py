"""Tree of the beginnings that conversations share.

Every distinct sequence of first turns is a node, and the node without its last
turn is the parent. The tree shows how much a model can save by keeping
what it has read: a node's text is read once instead of once per conversation.

Totals over subtrees come from a centroid decomposition. A component of the tree
is split at its centroid, the deepest node with more than half of the component's
weight below it. The total below the centroid is added to every node on the path
from there to the component's top, and what remains, above the centroid
and below each of its children, is split in turn. Each step halves the weights, so
even a path of a million turns needs about twenty. Components too large for one
task are split by joins over the whole cluster, smaller ones within a task.

A node's weight is the number of conversations through it. The weight of a whole subtree
is then the number of turns from the node to the ends of its conversations, which
grouping the turns yields, before any totals are known.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise

#: Nodes of components that are split within one task.
TASK_NODES = 20_000
_TEXT_BYTES = 1_000_000


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``position``: 1, 2, ... within each ``conv_id`` by ``turn``, null first, then role and text.

    Turns are dealt out by ranges, so one very long conversation spreads over many tasks.
    """
    def run(batches):
        conv, seen = None, 0
        for batch in batches:
            ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1)) if len(ids) else np.zeros(0, np.int64)
            place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids))) + 1
            if len(ids):
                if ids[0] == conv:
                    place[:starts[1] if len(starts) > 1 else None] += seen
                conv, seen = ids[-1], int(place[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], [*batch.schema.names, "position"])

    kept = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    dealt = kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    placed = materialise(dealt.mapInArrow(run, schema + ", position long"), "prefix-tree")
    # Only conversations that go on in another part need a shift; there are fewer than parts.
    spans = placed.groupBy("conv_id", "part").agg(F.max("position").alias("n"))
    several = spans.join(F.broadcast(_between_parts(placed)), "conv_id", "left_semi")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = several.select("conv_id", "part", F.sum("n").over(earlier).alias("shift")).where("shift is not null")
    return placed.join(F.broadcast(shifts), ["conv_id", "part"], "left").withColumn(
        "position", F.col("position") + F.coalesce("shift", F.lit(0))).drop("part", "shift")


def _between_parts(placed: DataFrame) -> DataFrame:
    """Conversations in more than one part: each is the last of a part and the first of a later one."""
    ends = placed.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    return ends.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("conv_id")).groupBy("conv_id").count().where(
        "count > 1").select("conv_id")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A null role or text counts as empty, and rows without ``conv_id`` are
    left out. ``number_turns`` says how turns are ordered; repeated rows are turns
    of their own. ``conversations`` may name further ``conv_id`` values that have no turns.

    A node is known by ``conv_id``, the smallest of the conversations that begin with
    it, and ``depth``, its number of turns. The root has depth 0. Further columns:
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin
    so), ``n_children``, ``n_leaves`` (childless nodes in the subtree, the node
    included), ``saved_bytes`` (over the subtree, bytes of each node's last text for every
    conversation but one) and ``ends_sha256``, a SHA-256 of the decimal ``conv_id``s that end
    here, ascending and joined by commas. Without any conversation there is no node.
    """
    steps = _steps(turns, conversations)
    grouped = steps.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"),
        F.first("own_a").alias("own_a"), F.first("own_b").alias("own_b"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"))
    found = materialise(grouped, "prefix-tree")
    parents = found.select(F.col("depth") + 1, "a", "b", "conv_id").toDF("up_depth", "up_a", "up_b", "parent_conv_id")
    # A prefix's hash is that of its turns together, so taking the last turn away gives the parent's.
    nodes = materialise(found.join(
        parents, (F.col("depth") == F.col("up_depth")) & (F.col("a").bitwiseXOR(F.col("own_a")) == F.col("up_a"))
        & (F.col("b").bitwiseXOR(F.col("own_b")) == F.col("up_b")), "left").drop("up_depth", "up_a", "up_b", "own_a", "own_b"), "prefix-tree")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = materialise(nodes.join(children, ["conv_id", "depth"], "left").na.fill(0, ["n_children"]), "prefix-tree")
    own = nodes.select("conv_id", "depth", "parent_conv_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    totals = subtree_totals(own, steps.join(nodes.select("depth", "a", "b", F.col("conv_id").alias("node")), ["depth", "a", "b"]).select(
        "conv_id", "depth", "node"), task_nodes)
    ends = _ends(steps.where("depth = turns").join(nodes.select("depth", "a", "b", F.col("conv_id").alias("node")), ["depth", "a", "b"]))
    return nodes.join(totals, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and beginning: depth, a hash (a, b) of all its turns, that of the last turn alone, and the length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    numbered = number_turns(turns.select("conv_id", "turn", role.alias("role"), text.alias("text")))
    part = F.floor(F.col("position") / 100_000)
    hashed = numbered.select(
        "conv_id", F.col("position").alias("depth"), F.xxhash64(F.lit(1), "position", "role", "text").alias("own_a"),
        F.xxhash64(F.lit(2), "position", "text", "role").alias("own_b"), F.octet_length("text").cast("long").alias("bytes"), part.alias("part"))
    hashed = materialise(hashed, "prefix-tree")
    # A long conversation is summed up in parts, each of which goes on from the ones before.
    parts = hashed.groupBy("conv_id", "part").agg(
        F.bit_xor("own_a").alias("sum_a"), F.bit_xor("own_b").alias("sum_b"), F.max("depth").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", F.coalesce(F.bit_xor("sum_a").over(earlier), F.lit(0)).alias("sum_a"),
                         F.coalesce(F.bit_xor("sum_b").over(earlier), F.lit(0)).alias("sum_b"),
                         F.max("n").over(Window.partitionBy("conv_id")).alias("turns"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth")
    steps = hashed.withColumn("a", F.bit_xor("own_a").over(so_far)).withColumn("b", F.bit_xor("own_b").over(so_far)).join(
        parts, ["conv_id", "part"]).select(
        "conv_id", "depth", F.col("a").bitwiseXOR(F.col("sum_a")).alias("a"), F.col("b").bitwiseXOR(F.col("sum_b")).alias("b"),
        "own_a", "own_b", "bytes", "turns")
    lengths = parts.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("turns")).where("conv_id is not null")
        lengths = lengths.unionByName(named).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    zero = F.lit(0).cast("long")
    roots = lengths.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("own_a"), zero.alias("own_b"),
                           zero.alias("bytes"), "turns")
    return materialise(steps.unionByName(roots), "prefix-tree")


def subtree_totals(nodes: DataFrame, paths: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of every node (``conv_id``, ``depth``).

    ``nodes`` also has ``parent_conv_id`` and ``weight``, the subtree's sum of positive node
    weights. ``paths`` tells which ``node`` each conversation passes at each depth.
    """
    gains = []
    top = [F.lit(None).cast("long").alias("top_conv"), F.lit(None).cast("long").alias("top_depth")]
    active = materialise(nodes.select("*", *top), "prefix-tree")
    component = ["top_conv", "top_depth"]
    while True:
        sizes = active.groupBy(*component).agg(F.count("*").alias("nodes"), F.max("weight").alias("whole"))
        # Fewer components than nodes / task_nodes are as large as that.
        large = materialise(sizes.where(F.col("nodes") > task_nodes), "prefix-tree")
        if large.isEmpty():
            break
        if not gains:
            paths = materialise(paths, "prefix-tree")
        split = _in_component(active, large, "left_semi").select(*active.columns)
        rest = _in_component(active, large, "left_anti").select(*active.columns)
        heavy = _in_component(active, large).where(F.col("weight") * 2 > F.col("whole"))
        centroids = materialise(heavy.groupBy(*component).agg(F.min_by(
            F.struct("conv_id", "depth", "weight"), "weight").alias("centroid")).select(
            *component, F.col("centroid.conv_id").alias("c_conv"), F.col("centroid.depth").alias("c_depth"),
            F.col("centroid.weight").alias("c_weight")), "prefix-tree")
        split = _in_component(split, centroids)
        at = paths.select(F.col("conv_id").alias("p_conv"), F.col("depth").alias("p_depth"), F.col("node").alias("p_node"))
        passes = (F.col("conv_id") == F.col("p_conv")) & (F.col("c_depth") == F.col("p_depth"))
        split = split.join(at, passes, "left").withColumn(
            "below", F.coalesce((F.col("depth") >= F.col("c_depth")) & (F.col("p_node") == F.col("c_conv")), F.lit(False))).drop(
            "p_conv", "p_depth", "p_node")
        split = materialise(split, "prefix-tree")
        totals = materialise(split.where("below").groupBy("c_conv", "c_depth").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "prefix-tree")
        way = at.join(F.broadcast(centroids), (F.col("p_conv") == F.col("c_conv")) & (F.col("p_depth") < F.col("c_depth"))
                      & (F.col("p_depth") >= F.coalesce("top_depth", F.lit(0))))
        way = materialise(way.join(F.broadcast(totals), ["c_conv", "c_depth"]).select(
            F.col("p_node").alias("conv_id"), F.col("p_depth").alias("depth"), "leaves", "saved", "c_weight"), "prefix-tree")
        gains += [way.drop("c_weight"), totals.withColumnsRenamed({"c_conv": "conv_id", "c_depth": "depth"})]
        above = split.where("not below").drop("c_weight").join(way.select("conv_id", "depth", "c_weight"), ["conv_id", "depth"], "left").withColumn(
            "weight", F.col("weight") - F.coalesce("c_weight", F.lit(0))).select(*active.columns)
        # What lies below the centroid falls apart into the subtrees of its children.
        under = split.where("below and depth > c_depth").withColumn("c_depth", F.col("c_depth") + 1).join(at, passes).withColumn(
            "top_conv", F.col("p_node")).withColumn("top_depth", F.col("c_depth")).select(*active.columns)
        active = materialise(rest.unionByName(above).unionByName(under), "prefix-tree")
    tasks = max(1, 2 * active.count() // task_nodes)
    within = active.withColumn("task", F.pmod(F.xxhash64(*component), F.lit(tasks))).groupBy("task").applyInArrow(
        _totals_within, "conv_id long, depth long, leaves long, saved long")
    for part in gains:
        within = within.unionByName(part)
    return within.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _in_component(nodes: DataFrame, few: DataFrame, how: str = "inner") -> DataFrame:
    """Join a short list of components by their top, which is null for the whole tree."""
    named = few.withColumnsRenamed({"top_conv": "in_conv", "top_depth": "in_depth"})
    same = nodes["top_conv"].eqNullSafe(named["in_conv"]) & nodes["top_depth"].eqNullSafe(named["in_depth"])
    return nodes.join(F.broadcast(named), same, how).drop("in_conv", "in_depth")


def _totals_within(table: pa.Table) -> pa.Table:
    """Subtree sums within components that are whole in ``table``."""
    conv, depth, up, weight, leaves, saved = (
        np.nan_to_num(table[c].to_numpy().astype(np.float64), nan=-1).astype(np.int64) if table[c].null_count else table[c].to_numpy()
        for c in ("conv_id", "depth", "parent_conv_id", "weight", "leaves", "saved"))
    tops = list(zip(table["top_conv"].to_pylist(), table["top_depth"].to_pylist()))
    place = {key: i for i, key in enumerate(zip(tops, conv.tolist(), depth.tolist()))}
    parent = np.array([place.get((t, u, d - 1), -1) for t, u, d in zip(tops, up.tolist(), depth.tolist())], np.int64)
    sums = centroid_totals(parent, weight, np.stack([leaves, saved], 1))
    return pa.table({"conv_id": conv, "depth": depth, "leaves": sums[:, 0], "saved": sums[:, 1]})


def centroid_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each node's subtree, for trees given by ``parent`` (-1: a top) and the ``weight`` of subtrees."""
    children: list[list[int]] = [[] for _ in parent]
    for node, up in enumerate(parent.tolist()):
        if up >= 0:
            children[up].append(node)
    weight, sums = weight.tolist(), np.zeros_like(values)
    cut = [False] * len(parent)
    waiting = np.flatnonzero(parent < 0).tolist()
    while waiting:
        top = waiting.pop()
        path = [top]
        while True:
            heavy = [c for c in children[path[-1]] if not cut[c] and 2 * weight[c] > weight[top]]
            if not heavy:
                break
            path += heavy
        centroid = path.pop()
        below = [centroid]
        for node in below:
            below += [c for c in children[node] if not cut[c]]
        total = values[below].sum(axis=0)
        sums[centroid] += total
        sums[path] += total
        for node in path:
            weight[node] -= weight[centroid]
        cut[centroid] = True
        for child in children[centroid]:
            if not cut[child]:
                waiting.append(child)
        if path:
            waiting.append(top)
    return sums


def _ends(ended: DataFrame) -> DataFrame:
    """SHA-256 per node of the conversations that end there.

    Ids are joined to texts in the tasks that hold them, so that a node where very many
    conversations end only brings these texts together, which are hashed one by one.
    """
    def joined(batches):
        node, ids, size = None, [], 0
        for batch in batches:
            rows = []
            for key in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (key[:2] != node or size > _TEXT_BYTES):
                    rows.append((*node, ids[0], ",".join(map(str, ids))))
                    ids, size = [], 0
                node = key[:2]
                ids.append(key[2])
                size += 8
            yield _rows(rows)
        yield _rows([(*node, ids[0], ",".join(map(str, ids)))] if ids else [])

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            rows = []
            for conv, depth, text in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (conv, depth) == node:
                    digest.update(b"," + text.encode())
                    continue
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(text.encode())
            yield _digests(rows)
        yield _digests([(*node, digest.hexdigest())] if node else [])

    def _rows(rows):
        a, b, c, d = zip(*rows) if rows else ((),) * 4
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.int64()), pa.array(d, pa.string())],
                               ["node", "depth", "first", "ids"])

    def _digests(rows):
        a, b, c = zip(*rows) if rows else ((),) * 3
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.string())], ["conv_id", "depth", "ends_sha256"])

    dealt = ended.select("node", "depth", "conv_id").repartitionByRange("node", "depth", "conv_id").sortWithinPartitions("node", "depth", "conv_id")
    texts = dealt.mapInArrow(joined, "node long, depth long, first long, ids string")
    return texts.repartition("node", "depth").sortWithinPartitions("node", "depth", "first").mapInArrow(
        hashed, "conv_id long, depth long, ends_sha256 string")
