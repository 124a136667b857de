"""Pack documents into sequences of a fixed number of tokens by bin completion.

A document longer than a sequence is cut into full pieces and a shorter first
one. How well pieces fit depends on their lengths alone, and there are no more
distinct lengths than tokens in a sequence. So the search runs on one count per
length, however large the corpus, and yields a short list of fillings, each
repeated as often as the counts allow. Every piece then finds its place by its
number among the pieces of its length.
"""

from __future__ import annotations

import logging
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise
from wardlake.llm.tokens import KNOWN_WORDS, encoder, small_batches

LOG = logging.getLogger(__name__)
END = 2
CAPACITY = 1024


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END,
                   with_ids: bool = False, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each text
    is encoded with the file ``tokenizer`` and closed by ``end``, so a null or
    empty text has one token. Returns one row per piece: ``doc_id``, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (place in the sequence, without
    gaps), and with ``with_ids`` the piece's ``ids`` as little-endian unsigned
    32-bit integers. Repeated rows are packed as often as they occur. ``known_words``
    bounds the memory that workers spend on words met before.
    """
    pieces = materialise(_pieces(docs, tokenizer, capacity, end, with_ids, known_words), "packing")
    found = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    found = materialise(found, "packing")
    counts = {r["length"]: r["n"] for r in found.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    fillings = fill_bins(counts, capacity)
    LOG.info("%d sequences, at least %d are needed", sum(times for _, times in fillings), fewest_bins(counts, capacity))
    places = docs.sparkSession.createDataFrame(_places(fillings))
    number = F.col("before") + F.col("nth")
    columns = ["doc_id", "piece", "start", pieces["length"], "ids_crc32",
               (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset"]
    return pieces.join(before, ["part", "length"]).join(
        F.broadcast(places), (pieces["length"] == places["size"]) & (number >= F.col("first")) & (number < F.col("stop")),
    ).select(*columns, *["ids"] * with_ids)


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, with_ids: bool, known_words: int) -> DataFrame:
    """Pieces of every document, numbered by length within each task."""
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("part", pa.int64()), ("nth", pa.int64())]
    fields += [("ids", pa.binary())] * with_ids

    def run(batches):
        from pyspark import TaskContext

        part, seen, closing = TaskContext.get().partitionId(), Counter(), end.to_bytes(4, "little")
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer, known_words).encode(_texts(batch.column(1)))):
                ids += closing
                first = (len(ids) // 4 - 1) % capacity + 1
                cuts = [0, *range(4 * first, len(ids) + 1, 4 * capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    length = (b - a) // 4
                    row = (doc_id, piece, a // 4, length, zlib.crc32(ids[a:b]), part, seen[length])
                    rows.append(row + (ids[a:b],) * with_ids)
                    seen[length] += 1
            columns = list(zip(*rows)) or [[]] * len(fields)
            yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema + ", ids binary" * with_ids)


def _texts(column: pa.Array) -> Iterator[str | None]:
    return (x.as_py() for x in column)


def _places(fillings: list[tuple[tuple[int, ...], int]]) -> pa.Table:
    """For each slot of each filling, the numbers of the pieces that it takes and where they go."""
    used, sequence, rows = Counter(), 0, []
    for sizes, times in fillings:
        offset = 0
        for size in sizes:
            rows.append((size, used[size], used[size] + times, sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    names = ["size", "first", "stop", "sequence", "offset"]
    return pa.table({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)})


def fill_bins(counts: dict[int, int], capacity: int, steps: int = 3_000) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (sizes, times) that hold every item in as few bins as the search finds.

    Depth first: the largest item left is joined by each undominated set of
    others, and that filling is repeated while its items last. A branch whose
    waste rules out fewer bins than the best result so far is left. The first
    descent takes the fullest set each time, which is best fit; the search ends
    at the lower bound or after ``steps`` fillings.
    """
    total = sum(size * n for size, n in counts.items())
    least = fewest_bins(counts, capacity)
    best, best_bins = [], sum(counts.values()) + 1
    chosen: list[tuple[tuple[int, ...], int]] = []
    bins, waste = 0, 0
    stack = [_choices(counts, capacity)] if total else []
    left = Counter({s: n for s, n in counts.items() if n})
    while stack and best_bins > least and (steps > 0 or not best):
        filling = next(stack[-1], None)
        if filling is None:
            stack.pop()
            if chosen:
                sizes, times = chosen.pop()
                bins, waste = bins - times, waste - times * (capacity - sum(sizes))
                left.update({s: n * times for s, n in Counter(sizes).items()})
            continue
        steps -= 1
        need = Counter(filling)
        times = min(left[s] // n for s, n in need.items())
        more = times * (capacity - sum(filling))
        # With this much waste, the whole takes at least this many bins.
        if -(-(total + waste + more) // capacity) >= best_bins:
            continue
        chosen.append((filling, times))
        bins, waste = bins + times, waste + more
        left.subtract({s: n * times for s, n in need.items()})
        left = +left
        if not left:
            if bins < best_bins:
                best, best_bins = list(chosen), bins
            stack.append(iter(()))
        else:
            stack.append(_choices(left, capacity))
    return best


def fewest_bins(counts: dict[int, int], capacity: int) -> int:
    """Bins needed at least: items over half a bin never meet, and the rest must fit beside those that leave room."""
    most = 0
    for small in range(1, capacity // 2 + 2):
        alone = sum(n for s, n in counts.items() if s > capacity - small)
        half = [(s, n) for s, n in counts.items() if capacity / 2 < s <= capacity - small]
        rest = sum(s * n for s, n in counts.items() if small <= s <= capacity / 2)
        bins = sum(n for _, n in half)
        room = bins * capacity - sum(s * n for s, n in half)
        most = max(most, alone + bins + max(0, -(-(rest - room) // capacity)))
    return most


def _choices(left: dict[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings around the largest item, the fullest first."""
    left = dict(left)
    largest = max(s for s, n in left.items() if n)
    left[largest] -= 1
    room = capacity - largest
    sizes = sorted((s for s, n in left.items() if n and s <= room), reverse=True)
    sums = _reachable(sizes, left, room)
    for total in range(room, -1, -1):
        if sums[0] >> total & 1:
            for others in _sets(sizes, sums, left, total):
                if not _dominated(others, room - total, sizes, left):
                    yield largest, *others


def _reachable(sizes: list[int], left: dict[int, int], room: int) -> list[int]:
    """For each position in ``sizes``, the sums up to ``room`` that items from there on can make, as bits."""
    sums, everything = [1], (1 << room + 1) - 1
    for size in reversed(sizes):
        made, copies, step = sums[-1], min(left[size], room // size), 1
        while copies:
            step = min(step, copies)
            made |= made << size * step & everything
            copies -= step
            step *= 2
        sums.append(made)
    return sums[::-1]


def _sets(sizes: list[int], sums: list[int], left: dict[int, int], total: int, start: int = 0) -> Iterator[tuple[int, ...]]:
    """Sets of items that add up to ``total``, larger items first."""
    if not total:
        yield ()
        return
    for i in range(start, len(sizes)):
        if not sums[i] >> total & 1:
            return
        size = sizes[i]
        for times in range(min(left[size], total // size), 0, -1):
            if sums[i + 1] >> total - times * size & 1:
                for rest in _sets(sizes, sums, left, total - times * size, i + 1):
                    yield (size,) * times + rest


def _dominated(others: tuple[int, ...], slack: int, sizes: list[int], left: dict[int, int]) -> bool:
    """Whether one unused item could take the place of some of ``others``, or of none, at least as full."""
    one, several = 0, 0
    for size in others:
        several |= (several | one) << size
        one |= 1 << size
    used = Counter(others)
    unused = sum(1 << size for size in sizes if left[size] > used[size])
    # An item takes the place of several that are as large together, but of a single one only if it is larger.
    larger = one | several | 1
    return bool(several & unused) or any(larger << more & unused for more in range(1, slack + 1))
