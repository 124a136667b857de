"""Token ids in files, compressed with one canonical Huffman code for the corpus.

Ids are counted over all documents, and a code of limited length is built from
the counts. Only the code's lengths are stored, since they define a canonical
code. Documents are written in ascending order as blocks of bits. Each block
can be read alone, and notes where every ``SPAN`` ids begin; a reader decodes all
these spans side by side with one look-up table.

A folder holds Parquet files: ``code`` with the length of every id, and ``blocks``
with one row per block: ``shard``, ``block``, ``doc_ids``, ``doc_tokens``, ``bits``
and ``checkpoints`` (bit offsets).
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise
from wardlake.llm.tokens import as_ids, encoder, small_batches

END = 2
LONGEST = 20
SPAN = 256
BLOCK_TOKENS = 1_000_000
_BLOCKS = "shard int, block int, doc_ids array<long>, doc_tokens array<long>, bits binary, checkpoints array<long>"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text, close it with ``end`` and write the ids to the new ``folder`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has the one id ``end``. Rows without a ``doc_id`` come first, and
    repeated rows are written as often as they occur. An empty table leaves a
    code without ids and no blocks.
    """
    encoded = materialise(_encoded(docs, tokenizer, end), "token-files")
    # One row per id of the vocabulary at most.
    counted = encoded.mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    held = np.flatnonzero(lengths)
    code = pa.table({"id": pa.array(held, pa.int64()), "length": pa.array(lengths[held], pa.int32())})
    docs.sparkSession.createDataFrame(code).coalesce(1).write.parquet(f"{folder}/code")
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_packed(lengths, block_tokens), _BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    code = spark.read.schema("id long, length int").parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 0, np.int64)
    lengths[code["id"].to_numpy(np.int64)] = code["length"].to_numpy(np.int64)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    held = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = materialise(blocks.select("shard", "block", held.alias("tokens")), "token-files")
    # Shards are counted first, so no window holds more than the blocks of one shard or a row per shard.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("tokens").alias("tokens")).select(
        "shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("block_start", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(shards, "shard")
    read = blocks.mapInArrow(_unpacked(lengths), "shard int, block int, doc_id long, before long, n_tokens long, ids binary")
    return read.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def _encoded(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    def run(batches):
        closing = end.to_bytes(4, "little")
        for batch in small_batches(batches):
            ids = [x + closing for x in encoder(tokenizer).encode(t.as_py() for t in batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array([_narrow(x) for x in ids], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def _narrow(raw: bytes) -> bytes:
    """Ids in two bytes each where all fit, after a byte that says so."""
    ids = as_ids(raw)
    return b"\2" + ids.astype("<u2").tobytes() if ids.max() < 65536 else b"\4" + raw


def _wide(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if raw[0] == 2 else "<u4", offset=1)


def _count_ids(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for raw in batch.column(1).to_pylist():
            found = np.bincount(_wide(raw))
            if len(found) > len(total):
                found[:len(total)] += total
                total = found
            else:
                total[:len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each id, at most ``longest``, that make the whole as short as such a code can be (0 for unused ids).

    Package-merge: ids are merged in pairs ``longest`` times, and an id's length is
    the number of the cheapest packages that hold it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order]
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < len(weights))
        merged = merged[place]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * (len(used) - 1)
    for single in reversed(levels):
        # The single ids among those taken are the rarest; the packages open up one level below.
        ids = int(single[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes counted upwards, by length and then by id."""
    codes, code, before = np.zeros(len(lengths), np.uint64), 0, 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        if lengths[i]:
            code <<= int(lengths[i]) - before
            codes[i], before = code, int(lengths[i])
            code += 1
    return codes


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Bits of ``ids`` and the bit offset of every ``SPAN``-th."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    word, room = starts >> 5, 64 - (starts & 31) - bits
    # A code lies within 64 bits from the start of its 32-bit word; no two overlap, so sums join them.
    placed = codes[ids] << room.astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(placed, first) if len(first) else placed
    out = np.zeros(int(ends[-1] if len(ends) else 0) // 32 + 3, np.uint64)
    out[word[first]] += sums >> np.uint64(32)
    out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), starts[::SPAN]


def decoding_table(lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For every value of the next ``LONGEST`` bits, the id that begins there and its length, as id * 32 + length."""
    table = np.zeros(1 << LONGEST, np.int64)
    held = np.flatnonzero(lengths)
    held = held[np.argsort(codes[held] << (LONGEST - lengths[held]).astype(np.uint64), kind="stable")]
    filled = np.repeat(held * 32 + lengths[held], 1 << (LONGEST - lengths[held]))
    table[:len(filled)] = filled
    return table


def decode_bits(bits: bytes, checkpoints: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block, one id of every span at a time."""
    words = np.frombuffer(bits, ">u4").astype(np.int64)
    at, out = checkpoints.copy(), np.zeros((SPAN, len(checkpoints)), np.uint32)
    last = count - (len(checkpoints) - 1) * SPAN
    for i in range(SPAN):
        if i == last:
            at = at[:-1]
        word = at >> 5
        window = (words[word] << 32 | words[word + 1]) >> (64 - LONGEST - (at & 31)) & ((1 << LONGEST) - 1)
        found = table[window]
        out[i, :len(at)] = found >> 5
        at = at + (found & 31)
    return out.T.reshape(-1)[:count]


def _packed(lengths: np.ndarray, block_tokens: int):
    def run(batches):
        from pyspark import TaskContext

        shard, block, codes = TaskContext.get().partitionId(), 0, canonical_codes(lengths)
        ids, docs, held = [], [], 0

        def row():
            bits, checkpoints = encode_bits(np.concatenate(ids), lengths, codes)
            return pa.record_batch([
                pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                pa.array([[len(x) for x in ids]], pa.list_(pa.int64())), pa.array([bits], pa.binary()),
                pa.array([checkpoints], pa.list_(pa.int64()))], ["shard", "block", "doc_ids", "doc_tokens", "bits", "checkpoints"])

        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc_id)
                ids.append(_wide(raw))
                held += len(ids[-1])
                if held >= block_tokens:
                    yield row()
                    ids, docs, held, block = [], [], 0, block + 1
        if docs:
            yield row()

    return run


def _unpacked(lengths: np.ndarray):
    def run(batches):
        table = decoding_table(lengths, canonical_codes(lengths))
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                ids = decode_bits(row["bits"], np.array(row["checkpoints"], np.int64), int(ends[-1]), table)
                raw = [ids[a:b].tobytes() for a, b in zip(ends - tokens, ends)]
                n = len(tokens)
                yield pa.record_batch([
                    pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends - tokens), pa.array(tokens), pa.array(raw, pa.binary())],
                    ["shard", "block", "doc_id", "before", "n_tokens", "ids"])

    return run
