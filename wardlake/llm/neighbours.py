"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are grouped into lists around centres, and a query looks only into the
lists nearest to it. Within a list, vectors are turned by a random rotation, so
every column tells equally much about a distance. The scan reads the columns
block by block, and after each block a test on the partial distances drops the
candidates that are very unlikely to end among the nearest. What survives is
scored exactly on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise
from wardlake.llm.tokens import small_batches

#: Vectors that one task scans at once; a longer list is dealt over several.
BLOCK = 8192
#: Deviations allowed by the test that abandons a candidate.
CAUTION = 2.1
SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Index:
    """Centres of the lists, the rotation, and a sample that bounds how far the nearest can be."""

    centres: np.ndarray
    rotation: np.ndarray
    scale: float
    probes: int
    sample: np.ndarray

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more dimension, in which the largest inner product is the shortest distance."""
        scaled = vectors / self.scale
        rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
        return np.column_stack([scaled, rest]) @ self.rotation

    def asked(self, queries: np.ndarray) -> np.ndarray:
        """Queries in the same space, on the unit sphere."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return np.column_stack([unit, np.zeros(len(unit))]) @ self.rotation


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 16_384, recall: float = 0.98) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, as far as the probed lists hold them.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. A
    vector that is null, zero, of another length than most, or holds a null or a
    non-finite number takes no part. Every other vector is searched, except the
    query's own id. Returns ``query_id``, ``rank`` (from 1, ties to the smaller
    ``vec_id``), ``vec_id`` and ``score``. The index is fitted on ``sample``
    vectors, which also tell how many lists to probe for the wanted ``recall``.
    Repeated candidates are ranked one by one, repeated queries answered once.
    """
    usable = materialise(_usable(vectors), "neighbours")
    rows = usable.count()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(usable, rows, k, sample, recall)
    placed = materialise(usable.mapInArrow(_nearest_list(index), "list int, vec_id long, vector binary"), "neighbours")
    own = _usable(queries).where(F.length("vector") == 8 * index.sample.shape[1]).dropDuplicates(["vec_id"])
    own = materialise(own, "neighbours")
    found = materialise(_searched(placed, own, index, k, index.probes), "neighbours")
    # Where the probed lists hold fewer than k vectors in reach, all lists are searched,
    # and no candidate is given up early.
    full = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = own.join(full, "vec_id", "left_anti")
    again = _searched(placed, short, index, k, len(index.centres), caution=1e9)
    return found.join(full.select(F.col("vec_id").alias("query_id")), "query_id", "left_semi").unionByName(again)


def _searched(placed: DataFrame, queries: DataFrame, index: Index, k: int, probes: int,
              caution: float = CAUTION) -> DataFrame:
    """The ``k`` best of the ``probes`` lists nearest to each query."""
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    held = placed.join(sizes, "list").select(
        "list", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
    probed = queries.mapInArrow(_probed_lists(index, k, probes), "list int, vec_id long, vector binary, reach double")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    asked = probed.join(sizes.toDF("list", "parts"), "list").select("list", "vec_id", "vector", "reach", parts.alias("block"))
    found = asked.groupBy("list", "block").cogroup(held.groupBy("list", "block")).applyInArrow(_scan(index, k, caution), SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector as bytes, for vectors that can be compared."""

    def run(batches):
        for batch in batches:
            ids, kept = [], []
            for vec_id, vector in zip(batch.column(0), batch.column(1)):
                values = vector.values if vector.is_valid else None
                if vec_id.is_valid and values is not None and len(values) and not values.null_count:
                    values = values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(values).all() and values.any():
                        ids.append(vec_id.as_py())
                        kept.append(values.tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(kept, pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, vector binary")


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def fit_index(usable: DataFrame, rows: int, k: int, sample: int, recall: float, seed: int = 11) -> Index:
    """Fit centres on a sample and choose the number of probes that finds ``recall`` of the sample's own neighbours."""
    length = usable.groupBy(F.length("vector").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()["bytes"]
    drawn = usable.where(F.length("vector") == length).orderBy(F.xxhash64("vec_id", "vector")).limit(sample)
    vectors = _matrix(drawn.select("vector").toArrow()["vector"])
    random = np.random.default_rng(seed)
    scale = np.sqrt(usable.where(F.length("vector") == length).mapInArrow(_longest, "square double").agg(F.max("square")).first()[0])
    rotation = np.linalg.qr(random.normal(size=(vectors.shape[1] + 1,) * 2))[0]
    index = Index(np.empty((0, 0)), rotation, scale * (1 + 1e-9), 1, vectors)
    points = index.lifted(vectors)
    lists = max(1, min(len(points) // 8, round(np.sqrt(rows) / 2)))
    centres = points[random.choice(len(points), lists, replace=False)]
    for _ in range(8):
        nearest = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=lists)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    nearest = _distances(points, centres).argmin(axis=1)
    tried = index.asked(vectors[:300])
    closest = np.argsort(_distances(tried, points), axis=1)[:, 1:k + 1]
    order = np.argsort(np.argsort(_distances(tried, centres), axis=1), axis=1)
    depth = np.sort(np.take_along_axis(order, nearest[closest], axis=1).ravel())
    probes = int(depth[int(recall * (len(depth) - 1))]) + 1 if len(depth) else lists
    return Index(centres, rotation, index.scale, probes, vectors)


def _longest(batches):
    for batch in batches:
        if len(batch):
            squares = [float(np.square(np.frombuffer(v, np.float64)).sum()) for v in batch.column(1).to_pylist()]
            yield pa.record_batch([pa.array([max(squares)])], ["square"])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T)


def _nearest_list(index: Index):
    width = 8 * index.sample.shape[1]

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.binary_length(batch.column(1)), width))
            if len(batch):
                nearest = _distances(index.lifted(_matrix(batch.column(1))), index.centres).argmin(axis=1)
                yield pa.record_batch([pa.array(nearest, pa.int32()), batch.column(0), batch.column(1)], ["list", "vec_id", "vector"])

    return run


def _probed_lists(index: Index, k: int, probes: int):
    """The lists that each query looks into, and a distance within which its nearest must lie."""

    def run(batches):
        points = index.lifted(index.sample)
        places: dict[bytes, list[int]] = {}
        for place, vector in enumerate(index.sample):
            places.setdefault(vector.tobytes(), []).append(place)
        for batch in small_batches(batches):
            asked = index.asked(_matrix(batch.column(1)))
            lists = np.argsort(_distances(asked, index.centres), axis=1)[:, :probes]
            far = _distances(asked, points)
            # Equal vectors in the sample may be rows of the query itself, which don't count.
            for row, vector in enumerate(batch.column(1).to_pylist()):
                far[row, places.get(vector, [])] = np.inf
            reach = np.partition(far, k - 1, axis=1)[:, k - 1] if far.shape[1] >= k else np.full(len(asked), np.inf)
            who = np.repeat(np.arange(len(batch)), lists.shape[1])
            rows = batch.take(pa.array(who))
            yield pa.record_batch([pa.array(lists.ravel(), pa.int32()), rows.column(0), rows.column(1), pa.array(reach[who])],
                                  ["list", "vec_id", "vector", "reach"])

    return run


def _scan(index: Index, k: int, caution: float):
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(asked) and len(held):
            ids, vectors = held["vec_id"].to_numpy(), _matrix(held["vector"])
            columns = np.ascontiguousarray(index.lifted(vectors).T)
            queries = _matrix(asked["vector"])
            for own, query, point, reach in zip(asked["vec_id"].to_numpy(), queries, index.asked(queries), asked["reach"].to_numpy()):
                near = surviving(columns, point, reach, caution)
                near = near[ids[near] != own]
                scores = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), own), ids[near][best], scores[best]))
        own, near, scores = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(own, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    return run


def surviving(columns: np.ndarray, point: np.ndarray, reach: float, caution: float = CAUTION, step: int = 16) -> np.ndarray:
    """Positions of the candidates that no test on the first columns has ruled out."""
    dims = len(point)
    alive, partial = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for start in range(0, dims, step):
        block = columns[start:start + step]
        block = block if len(alive) == block.shape[1] else block[:, alive]
        partial = partial + np.square(block - point[start:start + step, None]).sum(axis=0)
        read = min(dims, start + step)
        slack = (1 + caution / np.sqrt(read)) ** 2 if read < dims else 1 + 1e-9
        keep = partial * (dims / read) <= reach * slack + 1e-9
        alive, partial = alive[keep], partial[keep]
    return alive
