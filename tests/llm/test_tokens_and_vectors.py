"""Packing, token files, chat examples and vector search: exact round trips and recall."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlake.llm.chat import format_conversations, read_examples
from wardlake.llm.neighbours import nearest_neighbours
from wardlake.llm.packing import fill_bins, pack_documents
from wardlake.llm.token_files import code_lengths, read_token_files, write_token_files

# Blanks of all kinds, control strings and one long word, made up to be hard to cut.
TEXTS = [None, "", " ", "  a", "a  b", "a \n b", "a\n b ", "x　y", "a\x85 b", "<|endoftext|> a", "x<|endoftext|>y z  <|endoftext|>",
         "a <|endoftext|>\n b <|startoftext|> c<|ENDOFTEXT|>", "don't 's", "a\x1c b", "É ́a",
         "ΣΑΣ ΑΣ", "naïve ÀÉß.\nÿ Ünder,%%% it's( don't'. b_c __ x<| endoftext|> 3rd) E\u0301. ªº µ, ĳ İx.", "a. a.. a a, A A, ,a , . ..", "a" * 3000, " lead", "trail ", "one two. " * 900, "one two. " * 900]


def tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(path, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int, part int").repartition(3)


def test_packing_places_every_token_once(docs):
    path = tokenizer("byte_bpe_50k.json")
    rows = pack_documents(docs, path, capacity=64).collect()
    for i, text in enumerate(TEXTS):
        ids, pieces = plain_ids(path, text), sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.length for r in pieces[1:]] == [64] * (len(pieces) - 1) and sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == checksum(ids[r.start:r.start + r.length]) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert pack_documents(docs.where("doc_id < 0"), path).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_bins_hold_all_items_and_few_are_wasted(seed):
    sizes = random.Random(seed).choices(range(1, 101), k=500)
    fillings, held = fill_bins(Counter(sizes), 100), Counter()
    for filling, times in fillings:
        assert sum(filling) <= 100
        held.update({s: n * times for s, n in Counter(filling).items()})
    assert held == Counter(sizes)
    assert sum(times for _, times in fillings) <= -(-sum(sizes) // 100) * 1.05 + 1
    assert fill_bins({60: 2, 40: 2, 30: 1, 50: 1, 20: 1}, 100) and sum(t for _, t in fill_bins({60: 2, 40: 2, 50: 1, 30: 1, 20: 1}, 100)) == 3


def test_token_files_give_back_every_id(spark, docs, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    write_token_files(docs, path, f"{tmp_path}/ids", block_tokens=700)
    start = 0
    for r in sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.doc_id):
        ids = plain_ids(path, TEXTS[r.doc_id])
        assert (r.start, r.n_tokens, list(np.frombuffer(r.ids, "<u4"))) == (start, len(ids), ids)
        start += len(ids)
    write_token_files(docs.where("doc_id < 0"), path, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_code_lengths_are_limited_and_use_all_codes():
    counts = np.array([2**i for i in range(40)] + [0, 1])
    lengths = code_lengths(counts, 12)
    assert lengths.max() == 12 and lengths[40] == 0 and sum(2.0**-n for n in lengths if n) == 1
    assert (np.diff(lengths[:40]) <= 0).all()


def test_conversations_can_be_read_back(spark):
    """Made-up turns that hold the template's own marks, escaped marks, nulls and repeated rows."""
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s>\n<|user|>\n"), (1, 2, "user", None),
             (2, 0, "a|>\n<|b", "<"), (2, 0, "a|>\n<|b", "<"), (3, 5, None, "x"), (3, 7, "assistant", ""), (3, 9, "assistant", "\\<\\\\|é😀")]
    read = {r.conv_id: r for r in read_examples(format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [(t.role, t.text) for t in read[conv].turns] == own
        assert read[conv].learned == "".join(text for role, text in own if role == "assistant")
    assert format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).count() == 5


def test_neighbours_are_found_and_scored_exactly(spark):
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.normal(size=(3000, 24)) + 2 * random_numbers.normal(size=(12, 24))[random_numbers.integers(0, 12, 3000)]
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [None] * 24), (9004, [float("nan")] * 24), (9005, [1.0]), (9006, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id > 9000"), k=10).toPandas()
    assert sorted(got["query_id"].unique()) == list(range(0, 3000, 50)) and (got.groupby("query_id").size() == 10).all()
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query]
        assert np.allclose(found["score"], scores[found["vec_id"]]) and found["score"].is_monotonic_decreasing
        scores[query] = -np.inf
        hits += len(set(found["vec_id"]) & set(np.lexsort((np.arange(3000), -scores.round(9)))[:10]))
    assert hits >= 0.9 * len(got)
    # A query's own repeated rows are no neighbours, and cost it none.
    small = table.where("vec_id < 200")
    repeated = small.unionByName(table.where("vec_id = 50")).unionByName(table.where("vec_id = 50")).unionByName(table.where("vec_id = 50"))
    found = nearest_neighbours(repeated.withColumn("list", F.lit("clash")), table.where("vec_id = 50"), k=20).orderBy("rank").collect()
    scores = vectors[:200] @ vectors[50]
    scores[50] = -np.inf
    assert np.allclose([r.score for r in found], np.sort(scores)[::-1][:20])
    few = nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id = 0"), k=10).collect()
    assert len(few) == 3
    assert nearest_neighbours(table.where("vec_id > 9000"), table, k=10).count() == 0
