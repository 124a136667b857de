"""Jaccard join, shared beginnings and periodic runs against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from wardlake.llm.jaccard_join import similar_documents
from wardlake.llm.jobs import repetition_digests
from wardlake.llm.prefix_tree import number_turns, prefix_tree
from wardlake.llm.repetitions import collapse_repetitions

#: Columns besides those needed bear names that the operators use themselves.
DOCS = "doc_id long, text string, node string, runs string, early string"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("width", "percent", "block_bytes"), [(4, 85, 16_000_000), (2, 80, 3_000)])
def test_jaccard_join_matches_all_pairs(spark, width, percent, block_bytes):
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    exact = [f"x{i}" for i in range(40)]
    texts = [None, "", " \n\t", "One", "one", "a b", "A  B", "a b c", "word " * 20_000, " ".join(exact), " ".join(exact[:33]), " ".join(exact[:32])]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(1, 250)) + passage * rng.randint(0, 1)
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 8])):
            changed = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(3, "One", "", "", ""), (None, "one", "", "", "")], DOCS)
    got = sorted(map(tuple, similar_documents(docs.repartition(3), width, percent, block_bytes=block_bytes).collect()), key=str)
    assert got == sorted([(i, len(sets[i]), root[i]) for i in [*range(len(texts)), 3]] + [(None, 1, None)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def tree(conversations):
    """All nodes by definition: (conv_id, depth, parent, members, children, leaves, saved, ends)."""
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                     *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("task_nodes", [4, 20_000])
def test_prefix_tree_matches_its_definition(spark, task_nodes):
    rng = random.Random(9)
    conversations = {c: [(rng.choice(["u", ""]), rng.choice(["x", "yy", "é", ""])) for _ in range(rng.choice([0, 1, 2, 5]))] for c in range(-3, 40)}
    conversations |= {70: [("u", "z")] * 30, 71: [("u", "z")] * 20, 72: [("u", "long " * 50_000)]}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, weight string").repartition(5)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, named, task_nodes).collect()), key=str) == tree(conversations)
    assert prefix_tree(turns.limit(0)).count() == 0


def test_turns_of_a_long_conversation_are_numbered_across_parts(spark):
    turns = spark.range(3_000).selectExpr("if(id < 2500, 1L, id) conv_id", "id turn", "'u' role", "'t' text")
    wrong = number_turns(turns).where("position != if(conv_id = 1, turn + 1, 1)")
    assert wrong.isEmpty()


def test_runs_match_a_search_over_all_periods(spark):
    rng = random.Random(10)
    texts = [None, "", " \n", "a", "word " * 3_000, "é\x1cx " * 12]
    for _ in range(150):
        words = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 70))]
        period, start = rng.randint(1, 12), rng.randrange(len(words))
        period = min(period, len(words) - start)
        texts.append(rng.choice([" ", "\n\t"]).join(w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)))
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(4, texts[4], "", "", "")], DOCS)
    got = {r.doc_id: r for r in collapse_repetitions(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [] if i != 4 else [(0, 3_000, 1)]
        for period in range(1, len(words) // 2 + 1) if i != 4 else ():
            start = 0
            while start + period < len(words):
                end = start + period
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                if end - start >= max(12, 2 * period) and not any(r[0] <= start and end <= r[0] + r[1] for r in runs if period % r[2] == 0):
                    runs.append((start, end - start, period))
                start = end - period + 1
        kept = [w for j, w in enumerate(words) if not any(s + q <= j < s + n for s, n, q in runs)]
        assert [tuple(r) for r in got[i].runs] == sorted(runs) and got[i].collapsed == " ".join(kept)
    digest = {r.doc_id: r for r in repetition_digests(docs).collect()}[4]
    assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (1, 0, 3_000, 1, 3_000_000)
    assert digest.runs_sha256 == hashlib.sha256(b"0,3000,1\n").hexdigest() and digest.collapsed_sha256 == hashlib.sha256(b"word").hexdigest()
