"""Katz backoff language model of word pairs, trained and applied in one go.

Counts are discounted by Good-Turing's rule. What a history loses goes to the
words that never followed it, shared out by the next lower order, with a weight
that makes all probabilities sum to one.

Documents are read once into blocks of about ``BLOCK_TOKENS`` tokens. A block asks for
the corpus-wide totals of its own distinct words, pairs and histories: each key
goes to the shard that owns its hash, which adds up what all blocks report and
answers each of them. So a frequent word costs one entry per block, never one per
occurrence, and no task or broadcast holds the vocabulary.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise
from wardlake.llm.words import WordHashes, mixed, words_of

BLOCK_TOKENS = 1_200_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Hashes of the end of a text and of the history of its first word; they sort after all words.
_END, _START = np.uint64(2**64 - 2), np.uint64(2**64 - 1)
_ASKED = "block string, shard int, keys binary, sums binary"


def score_documents(docs: DataFrame, held_out: Column, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """log10 probability of every text under a model of the documents that are not held out.

    ``docs`` needs ``doc_id``, ``text`` and what ``held_out`` reads. Tokens are the
    words, with A-Z in lower case, and one end; a null or empty text has only the
    end. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (single
    words with one added to every count) and ``score``. Repeated rows count as
    often as they occur. Without training rows every token is unknown.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # Clustered by block, so that the blocks stay where they are when answers come back.
    name, buckets = f"language_model_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen.mapInArrow(_blocks(block_tokens), _BLOCK_SCHEMA).write.bucketBy(buckets, "block").option(
        "compression", "zstd").saveAsTable(name)
    blocks = spark.table(name)
    size = blocks.agg(F.count("*"), F.sum("train_docs")).first()
    shards, train_docs = max(4, 2 * size[0]), size[1] or 0
    words, word_totals = _totals(blocks.select("block", "words", "counts").mapInArrow(_ask_words(shards), _ASKED), np.uint32, 1)
    singles = Discounts(word_totals)
    known = blocks.select("block", "words", "ids", "starts", "held").join(words, "block")
    pairs, pair_totals = _totals(known.mapInArrow(_ask_pairs(shards), _ASKED), np.uint32, 1)
    doubles = Discounts(pair_totals)
    answered = blocks.select("block", "words", "ids", "starts", "held", "docs").join(words, "block").join(
        pairs.withColumnRenamed("answer", "pair_answer"), "block")
    state = materialise(answered.mapInArrow(_ask_histories(shards, singles, doubles, train_docs), _STATE_SCHEMA), "language-model")
    histories, _ = _totals(state.where("keys is not null").select("block", "shard", "keys", "sums"), np.float32, 2)
    scored = state.where("keys is null").drop("shard", "keys", "sums").join(histories, "block", "left")
    result = materialise(scored.mapInArrow(_final(singles), _RESULT_SCHEMA), "language-model")
    spark.sql(f"DROP TABLE {name}")
    return result


_BLOCK_SCHEMA = ("block string, docs array<long>, held array<boolean>, starts array<long>, ids binary, words binary, counts binary, "
                 "train_docs long")
_STATE_SCHEMA = _ASKED + (", docs array<long>, held array<boolean>, tokens array<long>, known array<long>, base array<double>, "
                          "score array<double>, open_docs binary, open_histories binary")
_RESULT_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


class Discounts:
    """Good-Turing factors for small counts, from how many keys occur 1, 2, ... times."""

    def __init__(self, totals: np.ndarray):
        self.occurrences, self.distinct = int(totals[0]), int(totals[1])
        times = totals[2:].astype(float)
        common = (DISCOUNTED + 1) * times[DISCOUNTED] / times[0] if times[0] else 0.0
        self.factors = np.ones(DISCOUNTED + 1)
        for r in range(1, DISCOUNTED + 1):
            ratio = (r + 1) * times[r] / times[r - 1] / r if times[r - 1] else 0.0
            factor = (ratio - common) / (1 - common) if common < 1 else 0.0
            # Where the counts are too few for the rule, half an occurrence is taken off.
            self.factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
        lost = (times[:DISCOUNTED] * np.arange(1, DISCOUNTED + 1) * (1 - self.factors[1:])).sum()
        #: Probability of all words that training has not seen.
        self.unseen = (lost + 1) / (self.occurrences + 1)

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Counts after the discount."""
        return counts * self.factors[np.where(counts > DISCOUNTED, 0, counts).astype(np.int64)]

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their count."""
        return np.where(counts > 0, self.kept(counts) / (self.occurrences + 1), self.unseen)


def _totals(asked: DataFrame, kind: type, width: int) -> tuple[DataFrame, np.ndarray]:
    """Corpus-wide sums for the keys of each block, and how many keys have each small total.

    Sums of the first shards come first in ``answer``, as the keys are sorted by
    hash. One block per key gets the mark of its owner, in a list of its own.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
        sums = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table["sums"]]).reshape(-1, width)
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.column_stack([np.bincount(place, sums[:, i]) for i in range(width)]).astype(kind)
        owner = np.zeros(len(place), np.uint8)
        owner[first] = 1
        ends = np.cumsum([len(k) for k in keys])
        answers = [total[place[a:b]].tobytes() for a, b in zip([0, *ends], ends)]
        owners = [owner[a:b].tobytes() for a, b in zip([0, *ends], ends)]
        counts = np.round(total[:, 0]).astype(np.int64)
        small = np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:]
        totals = np.concatenate([[counts.sum(), (counts > 0).sum()], small]).astype(np.int64)
        shard = table["shard"][0].as_py()
        return pa.table({"block": [*table["block"].to_pylist(), None], "shard": pa.array([shard] * (len(keys) + 1), pa.int32()),
                         "answer": pa.array([*answers, totals.tobytes()], pa.binary()), "owner": pa.array([*owners, b""], pa.binary())})

    merged = materialise(asked.groupBy("shard").applyInArrow(run, "block string, shard int, answer binary, owner binary"), "language-model")
    rows = merged.where("block is null").mapInArrow(_added, "totals binary").toPandas()["totals"]
    total = sum((np.frombuffer(x, np.int64) for x in rows), np.zeros(DISCOUNTED + 3, np.int64))
    parts = F.array_sort(F.collect_list(F.struct("shard", "answer", "owner"))).alias("answer")
    return merged.where("block is not null").groupBy("block").agg(parts), total


def _added(batches):
    total = np.zeros(DISCOUNTED + 3, np.int64)
    for batch in batches:
        for raw in batch.column(2).to_pylist():
            total += np.frombuffer(raw, np.int64)
    yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["totals"])


def _joined(parts: list[dict] | None, field: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(part[field] for part in parts or []), kind)


def _requests(block: str, keys: np.ndarray, sums: np.ndarray, shards: int) -> list[dict]:
    """Rows that bring sorted ``keys`` and what the block knows of them to the shards."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
    return [{"block": block, "shard": i, "keys": keys[a:b].tobytes(), "sums": sums[a:b].tobytes()}
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def _blocks(block_tokens: int):
    def run(batches):
        hashes = WordHashes()
        docs, held, texts, tokens = [], [], [], 0

        def row():
            ids = np.concatenate(texts)
            words, places = np.unique(np.append(ids, _END), return_inverse=True)
            lengths = np.array([len(t) for t in texts])
            train = np.repeat(~np.array(held), lengths)
            counts = np.bincount(places[:-1][train], minlength=len(words)).astype(np.uint32)
            return pa.RecordBatch.from_pylist([{
                "block": uuid.uuid4().hex, "docs": docs, "held": held, "starts": [0, *np.cumsum(lengths).tolist()],
                "ids": places[:-1].astype(np.uint32).tobytes(), "words": words.tobytes(), "counts": counts.tobytes(),
                "train_docs": int((~np.array(held)).sum())}], schema)

        schema = pa.schema([("block", pa.string()), ("docs", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                            ("starts", pa.list_(pa.int64())), ("ids", pa.binary()), ("words", pa.binary()), ("counts", pa.binary()),
                            ("train_docs", pa.int64())])
        for batch in batches:
            for doc_id, text, out in zip(*(batch.column(i) for i in range(3))):
                docs.append(doc_id.as_py())
                held.append(out.as_py())
                texts.append(np.append(hashes.of(words_of(text.as_py())), _END))
                tokens += len(texts[-1])
                if tokens >= block_tokens:
                    yield row()
                    docs, held, texts, tokens = [], [], [], 0
        if docs:
            yield row()

    return run


_REQUEST = pa.schema([("block", pa.string()), ("shard", pa.int32()), ("keys", pa.binary()), ("sums", pa.binary())])


def _rows(batches):
    for batch in batches:
        for i in range(len(batch)):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def _ask_words(shards: int):
    def run(batches):
        for row in _rows(batches):
            keys, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.uint32)
            yield pa.RecordBatch.from_pylist(_requests(row["block"], keys, counts, shards), _REQUEST)

    return run


class _Pairs:
    """Distinct pairs of a block, in the order of their keys."""

    def __init__(self, row: dict):
        words, ids = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["ids"], np.uint32).astype(np.uint64)
        self.starts = np.array(row["starts"])
        self.train = np.repeat(~np.array(row["held"]), np.diff(self.starts))
        # The end is never a history, so its place stands for the start of a text.
        before = np.roll(ids, 1)
        before[self.starts[:-1]] = len(words) - 1
        self.histories = np.append(words[:-1], _START)
        distinct, place = np.unique(before << np.uint64(32) | ids, return_inverse=True)
        keys = mixed(mixed(self.histories[distinct >> np.uint64(32)]) + words[distinct & np.uint64(0xFFFFFFFF)])
        order = np.argsort(keys)
        self.keys, distinct = keys[order], distinct[order]
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        self.place = back[place]
        self.history = (distinct >> np.uint64(32)).astype(np.int64)
        self.word = (distinct & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _ask_pairs(shards: int):
    def run(batches):
        for row in _rows(batches):
            pairs = _Pairs(row)
            counts = np.bincount(pairs.place[pairs.train], minlength=len(pairs.keys)).astype(np.uint32)
            yield pa.RecordBatch.from_pylist(_requests(row["block"], pairs.keys, counts, shards), _REQUEST)

    return run


def _ask_histories(shards: int, singles: Discounts, doubles: Discounts, train_docs: int):
    """Score what is known so far, and report the probability that each history has given to the words seen after it."""
    schema = pa.schema([*_REQUEST, ("docs", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("tokens", pa.list_(pa.int64())),
                        ("known", pa.list_(pa.int64())), ("base", pa.list_(pa.float64())), ("score", pa.list_(pa.float64())),
                        ("open_docs", pa.binary()), ("open_histories", pa.binary())])

    def run(batches):
        for row in _rows(batches):
            pairs = _Pairs(row)
            word_counts = _joined(row["answer"], "answer", np.uint32).astype(np.int64)
            counts = _joined(row["pair_answer"], "answer", np.uint32).astype(np.int64)
            owner = _joined(row["pair_answer"], "owner", np.uint8) > 0
            history_counts = np.append(word_counts[:-1], train_docs)
            lower = singles.single(word_counts)[pairs.word]
            upper = doubles.kept(counts) / (history_counts[pairs.history] + 1)
            seen = counts > 0
            logs = np.log10(np.where(seen, upper, lower))
            first, docs = pairs.starts[:-1], np.repeat(np.arange(len(row["docs"])), np.diff(pairs.starts))
            tokens = word_counts[pairs.word][pairs.place]
            base = np.log10((tokens + 1) / (singles.occurrences + singles.distinct + 1))
            open_tokens = ~seen[pairs.place]
            mine = seen & owner
            given = np.column_stack([np.bincount(pairs.history[mine], p[mine], minlength=len(pairs.histories)) for p in (upper, lower)])
            asked = np.zeros(len(pairs.histories), bool)
            asked[pairs.history[mine]] = True
            asked[pairs.history[pairs.place[open_tokens]]] = True
            number = np.cumsum(asked) - 1
            state = {"block": row["block"], "docs": row["docs"], "held": row["held"], "tokens": np.diff(pairs.starts),
                     "known": np.add.reduceat((tokens > 0).astype(np.int64), first), "base": np.add.reduceat(base, first),
                     "score": np.add.reduceat(logs[pairs.place], first), "open_docs": docs[open_tokens].astype(np.uint32).tobytes(),
                     "open_histories": number[pairs.history[pairs.place[open_tokens]]].astype(np.uint32).tobytes()}
            requests = _requests(row["block"], pairs.histories[asked], given[asked].astype(np.float32), shards)
            yield pa.RecordBatch.from_pylist([state, *requests], schema)

    return run


def _final(singles: Discounts):
    """Add the backoff weight of every pair that training has not seen."""
    fields = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(batches):
        for row in _rows(batches):
            given = _joined(row["answer"], "answer", np.float32).astype(float).reshape(-1, 2)
            weights = np.log10(np.maximum(1 - given[:, 0], 1e-9) / np.maximum(1 - given[:, 1], 1e-9))
            where, history = (np.frombuffer(row[x], np.uint32) for x in ("open_docs", "open_histories"))
            score = np.array(row["score"]) + np.bincount(where, weights[history], minlength=len(row["docs"]))
            columns = [pa.array(row["docs"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(row["tokens"], pa.int64()),
                       pa.array(row["known"], pa.int64()), pa.array([singles.occurrences] * len(score), pa.int64()),
                       pa.array(row["base"], pa.float64()), pa.array(score, pa.float64())]
            yield pa.record_batch(columns, fields)

    return run
