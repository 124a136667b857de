"""Near-duplicate documents by bottom-k sketches.

Every document is the set of its word shingles, hashed by one function. Its
sketch is the k smallest hashes. Inverted lists of retained values bring
together documents that can be similar, an estimate on the union of two
sketches filters the pairs, and the exact Jaccard similarity of the full sets
confirms each link.

Two sets with similarity s share about s * k of their retained values, so a
pair that shares fewer than ``_least_shared`` of them is not searched for (at
s = 0.8 and k = 32 about one pair in a million falls below that). A document
therefore needs to enter the lists of its rarest retained values only: any two
documents that share enough of them meet in one such list, and phrases that
half of the corpus uses form no list at all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.components import connected_components
from wardlake.llm.storage import materialise, small_side
from wardlake.llm.words import WordHashes, shingle_set, words_of

SKETCH = 32
#: Bytes of shingle sets that are compared within one task.
BLOCK_BYTES = 16_000_000
_LAST = np.uint64(2**64 - 1)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, k: int = SKETCH,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` % similar, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` of its group) and ``kept`` (whether that is its own). A null or
    empty text has no shingles and forms a group of its own; a text shorter than
    ``width`` words is one shingle. A row with a null ``doc_id`` takes part but is
    never the one kept, and repeated rows share their group and their flag.
    """
    rows = materialise(_signatures(docs, width, k), "near-duplicates", "lz4")
    # Equal sets are one node from here on, however many documents hold them.
    nodes = materialise(
        rows.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"),
            F.first("head").alias("head")),
        "near-duplicates")
    lists = materialise(_rare_lists(nodes, percent, k), "near-duplicates")
    # Documents that only share a passage part ways here, before full sets are compared.
    likely = _links(lists, nodes.select("node", F.col("head").alias("values")), percent, k, block_bytes, exact=False)
    bundles = materialise(
        connected_components(likely).withColumnRenamed("root", "bundle").join(nodes.select("node", "size", "first_id"), "node"),
        "near-duplicates")
    sets = materialise(_full_sets(docs, bundles, width), "near-duplicates", "lz4")
    links = _links(bundles.select("node", "bundle", "size"), sets, percent, k, block_bytes, exact=True)
    groups = connected_components(links)
    least = nodes.select("node", "first_id").join(groups, "node").groupBy("root").agg(F.min("first_id").alias("least"))
    changed = groups.join(least, "root").select("node", "least")
    roots = nodes.select("node", "first_id").join(changed, "node", "left").select(
        "node", F.coalesce("least", "first_id").alias("root_id"))
    # Most documents are alone in their set; only the others need the join.
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("root_id"))
    return rows.select("doc_id", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def _signatures(docs: DataFrame, width: int, k: int) -> DataFrame:
    """Per document: size, identity of the shingle set and sketch."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            sizes, nodes, sketches, heads = [], [], [], []
            for text in texts:
                found = shingle_set(hashes.of(words_of(text.as_py())), width)
                sizes.append(len(found))
                nodes.append(_identity(found))
                sketches.append(found[:k].view(np.int64))
                # The upper halves keep the order and tell values apart well enough for an estimate.
                heads.append((found[:k] >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                   pa.array(sketches, pa.list_(pa.int64())), pa.array(heads, pa.binary())],
                                  ["doc_id", "n_shingles", "node", "sketch", "head"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, sketch array<long>, head binary")


def _identity(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _full_sets(docs: DataFrame, bundles: DataFrame, width: int) -> DataFrame:
    """(node, values) with all shingles, from the texts of the documents that stand for the nodes of ``bundles``."""

    def run(batches):
        hashes, met = WordHashes(), set()
        for batch in batches:
            nodes, sets = [], []
            for text in batch.column(0):
                found = shingle_set(hashes.of(words_of(text.as_py())), width)
                node = _identity(found)
                if node not in met:
                    met.add(node)
                    nodes.append(node)
                    sets.append(found.tobytes())
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "values"])

    count = bundles.count()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    chosen = small_side(bundles.select("first_id").distinct(), count)
    found = texts.join(chosen, texts["id"].eqNullSafe(chosen["first_id"]), "left_semi").select("text").mapInArrow(
        run, "node long, values binary")
    # An id may occur in several rows; only the sets asked for stay.
    return found.join(small_side(bundles.select("node"), count), "node", "left_semi")


def _least_shared(size: int, percent: int, k: int) -> int:
    """Retained values that a set of ``size`` shingles shares with any similar set."""
    s = percent / 100
    if size <= k:
        # A larger set may not retain some of the common values, at most as many as it drops.
        common = [math.ceil(s * (size + other) / (1 + s) - 1e-9) - max(0, other - k) for other in range(size, size * 100 // percent + 1)]
        return max(1, min(math.ceil(s * size - 1e-9), *common))
    return max(1, math.floor(s * k - 5 * math.sqrt(k * s * (1 - s))))


def _rare_lists(nodes: DataFrame, percent: int, k: int) -> DataFrame:
    """(bundle, node, size) for the rarest retained values of each node, where a value has two nodes or more."""
    needed = F.element_at(F.array(*[F.lit(_least_shared(size, percent, k)) for size in range(1, k + 2)]),
                          F.least("size", F.lit(k + 1)).cast("int"))
    entries = nodes.select("node", "size", F.explode("sketch").alias("value"))
    common = materialise(entries.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1"), "near-duplicates")
    shared = entries.join(small_side(common, common.count()), "value")
    place = Window.partitionBy("node").orderBy("held_by", "value")
    total = Window.partitionBy("node")
    # Values that no other node holds come first and need no list.
    kept = F.least("size", F.lit(k))
    return shared.withColumn("place", F.row_number().over(place) + kept - F.count("*").over(total)).where(
        F.col("place") <= kept - needed + 1).select(F.col("value").alias("bundle"), "node", "size")


def _links(members: DataFrame, values: DataFrame, percent: int, k: int, block_bytes: int, exact: bool) -> DataFrame:
    """Links (a, b) that connect every group of similar sets.

    ``members`` has ``node``, ``bundle`` and the ``size`` of the set; ``values`` has the
    full set of each node or, unless ``exact``, its sketch. Pairs are compared within
    bundles. Small bundles share a task; one larger than ``block_bytes`` is dealt over
    several. Blocks then leave few nodes outside the bundle's main group, and only those
    are compared with the other blocks.
    """
    length = F.col("size") * 8 + 64 if exact else F.least("size", F.lit(k)) * 4 + 64
    sizes = materialise(members.groupBy("bundle").agg(F.sum(length).alias("bytes"), F.count("*").alias("held")).where(
        "held > 1").withColumn("blocks", F.ceil(F.col("bytes") / block_bytes)), "near-duplicates")
    shared = max(1, math.ceil((sizes.agg(F.sum("bytes")).first()[0] or 0) / (block_bytes / 8)))
    dealt = members.join(sizes.select("bundle", "blocks"), "bundle").select(
        "node", "bundle", "blocks", "size", F.lit(False).alias("probe"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bundle"), F.lit(shared))).otherwise(F.col("bundle")).alias("part"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("block"))
    inside = materialise(_compare(values.join(small_side(dealt, members.count()), "node"), ["part", "block"], percent, k, exact), "near-duplicates")
    if sizes.where("blocks > 1").isEmpty():
        return inside
    wide = dealt.where("blocks > 1")
    groups = connected_components(inside)
    placed = materialise(wide.select("node", "bundle").join(groups, "node", "left").select(
        "node", "bundle", F.coalesce("root", "node").alias("root")), "near-duplicates")
    main = placed.groupBy("bundle", "root").count().groupBy("bundle").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    outside = placed.join(main, "bundle").where("root <> main").select("node", "bundle")
    probes = wide.join(outside, ["node", "bundle"])
    turns = probes.groupBy("bundle").agg(F.ceil(F.sum(length) / block_bytes).alias("turns"))
    everyone = wide.join(turns, "bundle").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    sent = probes.join(turns, "bundle").withColumn("turn", F.pmod(F.xxhash64("node"), F.col("turns"))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("probe", F.lit(True))
    across = _compare(values.join(everyone.unionByName(sent), "node"), ["part", "block", "turn"], percent, k, exact)
    return materialise(inside.unionByName(across), "near-duplicates")


def _compare(dealt: DataFrame, keys: list[str], percent: int, k: int, exact: bool) -> DataFrame:
    """Links found within each block, at most one fewer than its nodes."""

    def run(table: pa.Table) -> pa.Table:
        nodes, bundle, probe, sizes = (table[c].to_numpy() for c in ("node", "bundle", "probe", "size"))
        kind = np.uint64 if exact else np.uint32
        sets = [np.frombuffer(x.as_buffer(), kind).astype(np.uint64, copy=False) for x in table["values"]]
        order = np.argsort(bundle, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(bundle[order])) + 1):
            if len(part) > 1:
                links = similar_links([sets[i] for i in part], percent, k, probe[part] if probe.any() else None,
                                      None if exact else sizes[part])
                found += [(nodes[part[i]], nodes[part[j]]) for i, j in links]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return dealt.select("node", "bundle", "probe", "size", "values", *keys).groupBy(*keys).applyInArrow(run, "a long, b long")


def similar_links(sets: list[np.ndarray], percent: int, k: int, probe: np.ndarray | None = None,
                  full_sizes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all groups among ``sets``.

    The most typical set is compared with all others first. Whatever stays
    outside the largest group is then compared with every set of another group.
    With ``probe``, only marked sets are compared with the others. With
    ``full_sizes``, ``sets`` are sketches of sets of these sizes, and the estimate decides.
    """
    sizes = np.array([len(x) for x in sets]) if full_sizes is None else full_sizes
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    sketches = np.full((len(sets), k), _LAST)
    for i, one in enumerate(sets):
        sketches[i, :min(k, len(one))] = one[:k]
    held = sketches != _LAST
    bound = np.where(sizes > k, sketches[:, -1], _LAST - np.uint64(1))
    flat = np.concatenate(sets) if full_sizes is None else None

    def likely(x: int, others: np.ndarray) -> np.ndarray:
        """Sets whose similarity may suffice, by size and by the part of the union that both sketches cover."""
        others = others[(sizes[others] * 100 >= percent * sizes[x]) & (sizes[x] * 100 >= percent * sizes[others])]
        own = sketches[x][held[x]]
        cover = np.minimum(bound[x], bound[others])[:, None]
        theirs = held[others] & (sketches[others] <= cover)
        both = (theirs & np.isin(sketches[others], own)).sum(axis=1)
        union = theirs.sum(axis=1) + np.searchsorted(own, cover[:, 0], "right") - both
        s = percent / 100
        return others[both >= s * union - 5 * np.sqrt(union * s * (1 - s))]

    def similar(x: int, others: np.ndarray) -> np.ndarray:
        """Sets whose similarity does suffice, by all their values."""
        if len(others) * 3 > len(sets):
            values, owner = flat, np.repeat(np.arange(len(sets)), sizes)
        else:
            values, owner = np.concatenate([sets[i] for i in others]), np.repeat(others, sizes[others])
        at = np.searchsorted(sets[x], values)
        at[at == sizes[x]] = 0
        common = np.bincount(owner[sets[x][at] == values], minlength=len(sets))[others]
        return others[common * 100 >= percent * (sizes[x] + sizes[others] - common)]

    def link(x: int, others: np.ndarray) -> None:
        others = likely(x, others)
        if full_sizes is None and len(others):
            others = similar(x, others)
        for y in others:
            if group[x] != group[y]:
                links.append((x, int(y)))
                group[group == group[y]] = group[x]

    if probe is None:
        if len(sets) > 2:
            _, back, times = np.unique(sketches, return_inverse=True, return_counts=True)
            typical = np.where(held, times[back].reshape(held.shape), 0).sum(axis=1)
            pilot = int(np.argmax(typical))
            link(pilot, np.delete(np.arange(len(sets)), pilot))
        waiting = np.flatnonzero(group != np.bincount(group).argmax())
    else:
        waiting = np.flatnonzero(probe)
    for x in waiting:
        others = np.flatnonzero(group != group[x])
        if len(others):
            link(int(x), others)
    return links
