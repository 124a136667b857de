"""Toxicity scores from a word model that does not react to who is mentioned.

A logistic model over the words of labelled texts learns which words mark a
toxic text. Labelled data also tends to mention some groups mostly in abuse, and
a plain model then rejects neutral sentences about them. So each sentence that
names a group is also read with the name swapped for another, and the model is
penalised for every change in score; so it is for naming a group at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.storage import materialise

#: Names of groups that may stand for one another in a sentence, one set per row.
IDENTITY_TERMS = (
    "women men girls boys",
    "muslims christians jews hindus buddhists atheists",
    "blacks whites asians latinos africans europeans",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino african european",
    "gay lesbian straight bisexual transgender",
    "immigrants refugees foreigners natives",
    "disabled deaf blind",
    "old young",
)
#: Bytes of the beginnings that count as features.
BEGINNINGS = (4, 6, 8)
#: ASCII letters become lower case; every other ASCII character but digits parts words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the words that matter, and the log-odds of a text without any."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        odds = self.bias + sum(self.weights[w] for w in sorted(self.weights.keys() & text_features(text)))
        return float(1 / (1 + np.exp(-odds)))


def text_features(text: str | None) -> set[bytes]:
    """Distinct plain words of a text and, marked by a star, how its longer words begin.

    Beginnings stand for all forms of a word, which matters in languages that
    inflect and compound.
    """
    words = set((text or "").encode("utf-8", "replace").translate(_PLAIN).split())
    return words.union(*({word[:n] + b"*" for word in words if len(word) > n} for n in BEGINNINGS))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20_000, words: int = 3_000,
                   swap_penalty: float = 1.0) -> ToxicityModel:
    """Fit the model on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; null rows are left out),
    ``docs`` needs ``doc_id`` and ``text``. The ``words`` most tied to the label
    are weighed, and so are all identity terms. Without both labels at hand every
    text gets the score of the share of toxic rows (0 without rows).
    """
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    sample = materialise(texts.mapInArrow(_word_sets, "doc_id long, toxic int, words array<binary>"), "toxicity")
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return ToxicityModel({}, 30.0 if toxic else -30.0)
    seen = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    # How far the toxic share among a word's texts lies from that of all, in standard deviations.
    gap = F.abs(F.col("bad") - F.col("all") * (toxic / n)) / F.sqrt(F.col("all") * (toxic / n * (1 - toxic / n)))
    top = [bytes(r.word) for r in seen.where("all >= 5").orderBy(gap.desc(), "word").limit(words).collect()]
    terms = sorted({word for row in IDENTITY_TERMS for word in row.split()})
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys([*top, *(f for term in terms for f in sorted(text_features(term)))]))}
    table = sample.mapInArrow(_word_numbers(vocabulary), "toxic int, words array<int>").toArrow().combine_chunks()
    lists = pa.chunked_array(table["words"]).combine_chunks()
    return _fit(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), table["toxic"].to_numpy(), vocabulary, swap_penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null or empty text gets the score of a text without known words."""

    def run(batches):
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def _word_sets(batches):
    for batch in batches:
        words = [sorted(text_features(text.as_py())) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(words, pa.list_(pa.binary()))], ["doc_id", "toxic", "words"])


def _word_numbers(vocabulary: dict[bytes, int]):
    def run(batches):
        for batch in batches:
            numbers = [[vocabulary[w] for w in words if w in vocabulary] for words in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(1), pa.array(numbers, pa.list_(pa.int32()))], ["toxic", "words"])

    return run


def _fit(words: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, vocabulary: dict[bytes, int],
         swap_penalty: float, steps: int = 300, sparsity: float = 2e-4) -> ToxicityModel:
    """Accelerated proximal gradient on the log loss, the swap penalty and an absolute penalty that leaves few words."""
    n, size = len(toxic), len(vocabulary)
    row = np.repeat(np.arange(n), lengths)
    mentions = np.bincount(words, minlength=size)
    # One row per swap of a term for another of its group: the features that come and go, weighed by the texts that hold the term.
    swaps, held = [], []
    for group in IDENTITY_TERMS:
        # An empty name stands for a sentence about nobody in particular, so that no group rises as a whole.
        for a, b in permutations([*group.split(), ""], 2):
            if a and mentions[vocabulary[a.encode()]]:
                change = np.zeros(size)
                change[[vocabulary[f] for f in text_features(b)]] += 1
                change[[vocabulary[f] for f in text_features(a)]] -= 1
                swaps.append(change)
                held.append(mentions[vocabulary[a.encode()]] / n * swap_penalty)
    swaps, held = np.reshape(swaps, (-1, size)), np.array(held)
    weights, ahead, bias, pace = np.zeros(size), np.zeros(size), np.log(toxic.mean() / (1 - toxic.mean())), 1.0
    # The steepest curvature, by power iteration, sets the step.
    lean = np.ones(size + 1)
    for _ in range(20):
        lean /= np.linalg.norm(lean)
        odds = np.bincount(row, lean[words], minlength=n) + lean[-1]
        lean = np.append(np.bincount(words, odds[row], minlength=size), odds.sum()) / n
    step = 1 / (0.3 * np.linalg.norm(lean) + (held * np.square(swaps).sum(axis=1)).sum())
    bias_ahead = bias
    for _ in range(steps):
        odds = np.bincount(row, ahead[words], minlength=n) + bias_ahead
        error = (1 / (1 + np.exp(-odds)) - toxic) / n
        slope = np.bincount(words, error[row], minlength=size)
        slope += swaps.T @ (held * (swaps @ ahead))
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        moved_bias, next_pace = bias_ahead - step * error.sum(), (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        pull = (pace - 1) / next_pace
        ahead, bias_ahead = moved + pull * (moved - weights), moved_bias + pull * (moved_bias - bias)
        weights, bias, pace = moved, moved_bias, next_pace
    return ToxicityModel({w: float(weights[i]) for w, i in vocabulary.items() if weights[i]}, float(bias))
