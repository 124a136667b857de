"""Jaccard similarity join of documents by prefixes under several token orders.

Two sets that are similar enough lack few of each other's shingles. So whatever
order all shingles are put in, the first few of both sets have one in common:
one more than a set may lack. Sets therefore only need to be looked up by these
prefixes. One order lets many unlike pairs through, and each further order lets
other ones through, so only pairs that pass all of them are verified on full sets.

Every order puts rare shingles first, as far as it can be told cheaply: a
shingle's hash under the order's own seed decides whether it comes early, and
among the early ones the number of sets that hold it counts. Passages that many
documents share thus stay out of the prefixes, and only a part of all shingles
has to be counted. Prefixes are made for the whole corpus under the first order, and
under the others only within the groups that the orders before have left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.components import connected_components
from wardlake.llm.storage import materialise, small_side
from wardlake.llm.words import WordHashes, mixed, shingle_set, words_of

ORDERS = 3
#: Bytes of shingle sets that are compared within one task.
BLOCK_BYTES = 16_000_000
#: Tokens below this come early in an order; they are a quarter of all.
_EARLY = 1 << 62


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85, orders: int = ORDERS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``percent`` % or more, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` and ``component_id`` (smallest
    ``doc_id`` reachable by links). A text of fewer than ``width`` words is one
    shingle; a null, empty or blank text has none and is linked with nothing.
    Rows with the same ``doc_id`` count as one document. A row without ``doc_id``
    takes no part and has a null ``component_id``.
    """
    rows = materialise(_signatures(docs, width, percent), "similar-documents", "lz4")
    # Equal sets are one node from here on, however many documents hold them.
    held = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    copies = materialise(rows.where(held).groupBy("hash_a", "hash_b").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("held_by")).where("held_by > 1").drop("held_by"), "similar-documents")
    known = rows.join(small_side(copies, copies.count()), ["hash_a", "hash_b"], "left").withColumn(
        "node", F.when(held, F.coalesce("first_id", "doc_id")).otherwise(F.col("doc_id")))
    nodes = known.where(held & (F.col("node") == F.col("doc_id")))
    groups = _grouped(nodes.select("node", "n_shingles", "early", "pool"), percent)
    sets = materialise(_full_sets(docs, groups, width), "similar-documents", "lz4")
    for seed in range(1, orders):
        pools = sets.join(small_side(groups, groups.count()), "node").select("node", "bundle", "values").mapInArrow(
            _pools(seed, percent), "node long, n_shingles long, early long, pool array<long>")
        groups = _grouped(pools, percent)
    found = connected_components(_links(groups, sets, percent, orders, block_bytes))
    return known.select("doc_id", "n_shingles", "node").join(small_side(found, found.count()), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id"))


def _prefix(size, percent: int):
    """Shingles of a set of ``size`` among which one must belong to any similar set."""
    return size * (100 - percent) // 100 + 1


def _scrambled(values: np.ndarray, seed: int, bundle: int = 0) -> np.ndarray:
    """Tokens of one order: shingles renamed one-to-one, unlike those of other bundles."""
    return mixed(mixed(values ^ mixed(np.array([seed + 1], np.uint64))) ^ np.uint64(bundle % 2**64))


def _pool(values: np.ndarray, percent: int, seed: int = 0, bundle: int = 0) -> tuple[int, np.ndarray]:
    """Tokens from which a set's prefix is chosen: the early ones, or all where these are too few."""
    tokens = _scrambled(values, seed, bundle)
    early = tokens[tokens < _EARLY]
    return len(early), (early if len(early) >= _prefix(len(values), percent) else tokens).view(np.int64)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: number of shingles, identity of their set and its pool under the first order."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingle_set(hashes.of(words_of(text.as_py())), width)
                whole = xxhash.xxh3_128_intdigest(found.tobytes())
                rows.append((len(found), (whole >> 64) - 2**63, whole % 2**64 - 2**63, *_pool(found, percent)))
            sizes, a, b, early, pools = zip(*rows) if rows else [()] * 5
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, a, b, early)), _lists(pools)],
                ["doc_id", "n_shingles", "hash_a", "hash_b", "early", "pool"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, hash_a long, hash_b long, early long, pool array<long>")


def _lists(arrays) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _pools(seed: int, percent: int):
    def run(batches):
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(2)]
            early, pools = zip(*[_pool(x, percent, seed, b) for x, b in zip(sets, batch.column(1).to_pylist())]) if sets else ((), ())
            yield pa.record_batch(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(early, pa.int64()), _lists(pools)],
                ["node", "n_shingles", "early", "pool"])

    return run


def _grouped(pools: DataFrame, percent: int) -> DataFrame:
    """(node, bundle) where the nodes of a bundle are connected by shared prefix tokens; nodes that share none are left out."""
    entries = pools.select("node", F.explode("pool").alias("token"))
    common = materialise(entries.groupBy("token").agg(F.count("*").alias("held_by")).where("held_by > 1"), "similar-documents")
    # Both sides are dealt out by token at any size; only what is left of the entries meets the sizes of its sets.
    shared = entries.join(common.hint("shuffle_hash"), "token").join(pools.select("node", "n_shingles", "early"), "node")
    first = F.col("token").between(0, _EARLY - 1)
    shared = shared.withColumn("late", (~first).cast("int"))
    # Tokens that no other node holds come before the shared ones and are only counted.
    tier = Window.partitionBy("node").orderBy("late")
    place = Window.partitionBy("node").orderBy("late", "held_by", "token")
    alone = F.when(first, F.col("early")).otherwise(F.col("n_shingles")) - F.count("*").over(tier)
    prefixes = materialise(shared.withColumn("place", alone + F.row_number().over(place)).where(
        F.col("place") <= F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1).select("node", "token"), "similar-documents")
    lists = prefixes.groupBy("token").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most").drop("most")
    edges = prefixes.join(lists, "token").select(F.col("node").alias("a"), "b")
    return materialise(connected_components(edges).select("node", F.col("root").alias("bundle")), "similar-documents")


def _full_sets(docs: DataFrame, groups: DataFrame, width: int) -> DataFrame:
    """(node, size, values) with all shingles of the nodes in ``groups``."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(words_of(text.as_py())), width) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())],
                                  ["node", "size", "values"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return texts.join(small_side(groups.select("node"), groups.count()), "node", "left_semi").mapInArrow(
        run, "node long, size long, values binary").where("size > 0")


def _links(groups: DataFrame, sets: DataFrame, percent: int, orders: int, block_bytes: int) -> DataFrame:
    """Links (a, b) that connect all similar sets, found within the bundles.

    Small bundles share a task, and one larger than ``block_bytes`` is dealt over several
    blocks. These leave few nodes outside the bundle's main group. Only such nodes
    are then taken to all other blocks.
    """
    length = F.col("size") * 8 + 64
    members = materialise(groups.join(sets.select("node", "size"), "node"), "similar-documents")
    sizes = members.groupBy("bundle").agg(F.sum(length).alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    shared = max(1, 8 * total // block_bytes)
    dealt = members.join(sizes, "bundle").withColumn("blocks", F.ceil(F.col("bytes") / block_bytes)).select(
        "node", "bundle", "size", "blocks", F.lit(False).alias("probe"), F.lit(0).cast("long").alias("turn"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bundle"), F.lit(shared))).otherwise(F.col("bundle")).alias("part"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("block"))
    dealt = materialise(dealt, "similar-documents")
    inside = materialise(_compared(dealt, sets, percent, orders), "similar-documents")
    wide = dealt.where("blocks > 1")
    if wide.isEmpty():
        return inside
    placed = materialise(wide.join(connected_components(inside), "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "similar-documents")
    main = placed.groupBy("bundle", "root").count().groupBy("bundle").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    outside = placed.join(main, "bundle").where("root <> main").drop("root", "main")
    turns = outside.groupBy("bundle").agg(F.ceil(F.sum(length) / block_bytes).alias("turns"))
    everyone = wide.join(turns, "bundle").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))).drop("turns")
    sent = outside.join(turns, "bundle").withColumn("turn", F.pmod(F.xxhash64("node"), F.col("turns"))).drop("turns").withColumn(
        "own", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where(
        "block <> own").drop("own").withColumn("probe", F.lit(True))
    return materialise(inside.unionByName(_compared(everyone.unionByName(sent), sets, percent, orders)), "similar-documents")


def _compared(dealt: DataFrame, sets: DataFrame, percent: int, orders: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        nodes, bundles, probe = (table[c].to_numpy() for c in ("node", "bundle", "probe"))
        values = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["values"]]
        order = np.argsort(bundles, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(bundles[order])) + 1):
            links = similar_links([values[i] for i in part], percent, orders, probe[part])
            found += [(nodes[part[i]], nodes[part[j]]) for i, j in links]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ["part", "block", "turn"]
    return dealt.select("node", "bundle", "probe", *keys).join(sets.select("node", "values"), "node").groupBy(*keys).applyInArrow(
        run, "a long, b long")


def similar_links(sets: list[np.ndarray], percent: int, orders: int = ORDERS, probe: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all groups among ``sets``; with any ``probe``, only those are compared with the others."""
    sizes = np.array([len(x) for x in sets])
    if len(sets) < 2:
        return []
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, name, held_by = np.unique(flat, return_inverse=True, return_counts=True)
    common = np.flatnonzero(held_by[name] > 1)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    lookups = [_prefix_lists(flat, owner, name, held_by, begins, seed, percent) for seed in range(orders)]
    by_name = common[np.argsort(name[common], kind="stable")]
    starts = np.searchsorted(name[by_name], np.arange(len(held_by) + 1))
    group, links = np.arange(len(sets)), []
    waiting = np.flatnonzero(probe) if probe is not None and probe.any() else np.argsort(-sizes, kind="stable")
    for x in waiting.tolist():
        likely = (group != group[x]) & (sizes * 100 >= percent * sizes[x]) & (sizes[x] * 100 >= percent * sizes)
        if probe is not None and probe.any():
            likely &= ~probe
        for tokens, lists, owners in lookups:
            if not likely.any():
                break
            sharing = np.zeros(len(sets), bool)
            sharing[owners[_ranges(lists, tokens[x])]] = True
            likely &= sharing
        if not likely.any():
            continue
        both = np.bincount(owner[by_name[_ranges(starts, name[begins[x]:begins[x + 1]])]], minlength=len(sets))
        for y in np.flatnonzero(likely & (both * 100 >= percent * (sizes + sizes[x] - both))).tolist():
            if group[x] != group[y]:
                links.append((x, y))
                group[group == group[y]] = group[x]
    return links


def _prefix_lists(flat, owner, name, held_by, begins, seed: int, percent: int):
    """Under one order: the names of each set's prefix tokens, and for each name the sets whose prefix holds it."""
    order = np.lexsort((_scrambled(flat, seed), held_by[name], owner))
    needed = _prefix(np.diff(begins), percent)
    kept = order[np.arange(len(order)) - np.repeat(begins[:-1], np.diff(begins)) < np.repeat(needed, np.diff(begins))]
    tokens = np.split(name[kept], np.cumsum(needed)[:-1])
    by_name = kept[np.argsort(name[kept], kind="stable")]
    return tokens, np.searchsorted(name[by_name], np.arange(len(held_by) + 1)), owner[by_name]


def _ranges(starts: np.ndarray, names: np.ndarray) -> np.ndarray:
    """All places from ``starts[n]`` to ``starts[n + 1]`` for each of ``names``."""
    length = starts[names + 1] - starts[names]
    return np.repeat(starts[names] - np.cumsum(length) + length, length) + np.arange(length.sum())
