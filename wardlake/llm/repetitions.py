"""Periodic runs in texts: stretches of words that repeat with one period.

Two suffixes of a text that begin ``q`` words apart and share at least ``q``
words lie in a run of period ``q``. Suffixes are united into classes by falling
length of the prefix that they share, as Kruskal's algorithm joins the edges of
a spanning tree. Each class keeps its positions in order. When two classes
meet, the positions that become neighbours are looked at: if their distance is
no more than the shared prefix, they seed a run. The smallest period shows up as
neighbours before any of its multiples could, so runs come out with their
smallest period.

A run of ``shortest`` words or more holds two suffixes that share half as many.
Only positions where that many words recur take part, and most texts have none.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.words import WordHashes, mixed

SHORTEST = 12


def collapse_repetitions(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find the periodic runs of every text and drop what they repeat.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A run is a
    stretch of at least ``shortest`` words and two periods that no neighbouring
    word continues. Returns one row per input row: ``doc_id``, ``runs`` (structs of
    ``start``, ``length`` and ``period`` in words, by start and then period) and
    ``collapsed``, the text's words joined by single blanks without those that a
    run holds after its first period. A null, empty or blank text has no runs and
    collapses to an empty one. Repeated rows give repeated results.
    """

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = periodic_runs(hashes.of(words), shortest)
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                texts.append(b" ".join(_kept(words, runs) if runs else words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.record_batch([batch.column(0), pa.array(found, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                  ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among ``words`` (one hash each), by start and then period."""
    width = -(-shortest // 2)
    count = len(words) - width + 1
    if count < 2:
        return []
    grams = np.zeros(count, np.uint64)
    for i in range(width):
        grams = mixed(grams + words[i:i + count])
    ordered = np.sort(grams)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    ends: dict[tuple[int, int], int] = {}
    for i, period, shared in _neighbours(*_shared_prefixes(grams), width - 1):
        # Suffixes of one run share their end; the first one met shares most and begins the run.
        ends.setdefault((i + period + shared, period), i)
    return sorted((start, end - start, period) for (end, period), start in ends.items()
                  if end - start >= max(shortest, 2 * period))


def _shared_prefixes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many grams each shares with the one before it."""
    count = len(grams)
    # Ranks of stretches of 1, 2, 4, ... grams; 0 stands for the end of the text.
    ranks = [np.unique(grams, return_inverse=True)[1].astype(np.int32) + 1]
    step = 1
    while ranks[-1].max() < count:
        later = np.zeros(count, np.int64)
        later[:max(0, count - step)] = ranks[-1][step:]
        ranks.append(np.unique(ranks[-1].astype(np.int64) * (count + 1) + later, return_inverse=True)[1].astype(np.int32) + 1)
        step *= 2
    order = np.argsort(ranks[-1])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(count - 1, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        inside = np.flatnonzero((a < count) & (b < count))
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        for x in (a, b, shared):
            x[same] += 1 << level
    return order, shared


def _neighbours(order: np.ndarray, shared: np.ndarray, extra: int):
    """Yield (position, distance, shared words) where positions become neighbours no farther apart than the words they share.

    ``extra`` is how many words more than grams two suffixes share.
    """
    edges = np.flatnonzero(shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    # Classes are stretches of the suffix order; each is known by the edge places at its two ends.
    position = order.tolist()
    first: dict[int, list[int]] = {}
    last: dict[int, list[int]] = {}
    bounds: dict[int, tuple[int, int]] = {}
    for edge, words in zip(edges.tolist(), (shared[edges] + extra).tolist()):
        left, right = last.pop(edge, None), first.pop(edge + 1, None)
        low = bounds.pop(id(left))[0] if left else edge
        high = bounds.pop(id(right))[1] if right else edge + 1
        left, right = left or [position[edge]], right or [position[edge + 1]]
        small, large = (left, right) if len(left) < len(right) else (right, left)
        places = [bisect_left(large, p) for p in small]
        for i, (p, at) in enumerate(zip(small, places)):
            # Two positions of the smaller class in one gap of the larger keep each other as neighbours.
            if at and p - large[at - 1] <= words and (i == 0 or places[i - 1] != at):
                yield large[at - 1], p - large[at - 1], words
            if at < len(large) and large[at] - p <= words and (i + 1 == len(small) or places[i + 1] != at):
                yield p, large[at] - p, words
        for p, at in zip(reversed(small), reversed(places)):
            large.insert(at, p)
        first[low] = last[high] = large
        bounds[id(large)] = low, high
