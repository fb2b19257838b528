"""Toxicity scores by a factorization machine over hashed terms.

The machine gives each term a weight and a short vector; two terms of one text add the product of their vectors. So it
learns pairs, such as an insult beside the mention of a group, that say more together than each does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformant.llm.arrays import MARKS, slices, texts_of, word_hashes

TERM_BITS = 20
MAX_TRAINING_TEXTS = 20_000
MAX_FEATURES = 4096
LEAST_TEXTS = 3
LEAST_EVIDENCE = 10.8  # chi-square of one chance in 1,000
PAIRED_TERMS = 2048
LEAST_PAIR_EVIDENCE = 100  # ten standard deviations: there are some million pairs, and copies of a text repeat its pairs
FACTORS = 8
STEPS = 150


def text_terms(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's distinct hashed terms: runs of letters and digits, lower-cased."""
    words, counts = word_hashes(texts, MARKS)
    terms = (words >> np.uint64(64 - TERM_BITS)).astype(np.int32)
    for own in np.split(terms, np.cumsum(counts)[:-1]):
        yield np.unique(own)


@dataclass
class FactorizationMachine:
    """``places`` gives each term's row in ``weights`` and ``vectors``, or -1. Row 0 belongs to every text."""

    places: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def rows(self, terms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all texts in order, and where each text's begin."""
        own = [np.append(0, r[r >= 0]) for r in (self.places[t] for t in terms)]
        sizes = np.array([len(r) for r in own], np.int64)
        return np.concatenate(own), np.cumsum(sizes) - sizes

    def logits(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logit and the sum of its vectors."""
        v = self.vectors[rows]
        total = np.add.reduceat(v, starts)
        pairs = (total**2).sum(axis=1) - np.add.reduceat((v**2).sum(axis=1), starts)
        return np.add.reduceat(self.weights[rows], starts) + pairs / 2, total

    def scores(self, terms: list[np.ndarray]) -> np.ndarray:
        """Each text's probability to be toxic."""
        return 1 / (1 + np.exp(-np.clip(self.logits(*self.rows(terms))[0], -40, 40)))


def _informative(terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms whose texts differ most from the others in how many are toxic."""
    flat, label = np.concatenate(terms), np.repeat(toxic, [len(t) for t in terms])
    seen = np.bincount(flat, minlength=1 << TERM_BITS).astype(float)
    bad = np.bincount(flat, label, 1 << TERM_BITS)
    n, rate = len(toxic), toxic.mean()
    evidence = np.where((seen >= LEAST_TEXTS) & (seen < n), (bad - seen * rate) ** 2 / np.maximum(seen * rate * (1 - rate) * (1 - seen / n), 1e-9), 0)
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    return best[evidence[best] >= LEAST_EVIDENCE]


def _telling_pairs(terms: list[np.ndarray], toxic: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Terms that tell something beside another one, such as the mention of a group beside an insult, though perhaps nothing alone.

    Looks at all pairs of the terms in ``alone`` and the most frequent others. A pair counts if how many of its texts are toxic differs
    from what either term lets expect.
    """
    seen = np.bincount(np.concatenate(terms), minlength=1 << TERM_BITS)
    others = np.argsort(-np.where(np.isin(np.arange(len(seen)), alone), 0, seen), kind="stable")[: max(PAIRED_TERMS - len(alone), PAIRED_TERMS // 2)]
    pool = np.concatenate([alone[: PAIRED_TERMS // 2], others[seen[others] >= LEAST_TEXTS]])
    places = np.full(1 << TERM_BITS, -1, np.int32)
    places[pool] = np.arange(len(pool))
    both, bad = np.zeros((2, len(pool), len(pool)), np.float32)
    for a in range(0, len(terms), 2000):
        holds = np.zeros((len(terms[a : a + 2000]), len(pool)), np.float32)
        for row, own in zip(holds, terms[a : a + 2000], strict=True):
            row[(at := places[own])[at >= 0]] = 1
        both += holds.T @ holds
        bad += holds.T @ (holds * toxic[a : a + 2000, None].astype(np.float32))
    n = np.diag(both)[:, None]
    rate = (np.diag(bad)[:, None] + 0.5) / (n + 1)
    spread = both * rate * (1 - rate) * (1 - both / n)
    evidence = np.where(spread >= 1, (bad - both * rate) ** 2 / np.maximum(spread, 1), 0)
    return pool[(np.minimum(evidence, evidence.T) >= LEAST_PAIR_EVIDENCE).any(axis=1)]


def train(terms: list[np.ndarray], toxic: np.ndarray) -> FactorizationMachine:
    """Fit a machine to texts and their labels (0 or 1) by gradient steps over all of them.

    With no text, or only one label, it gives every text the same score.
    """
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    places = np.full(1 << TERM_BITS, -1, np.int32)
    features = np.empty(0, np.int64)
    if 0 < toxic.sum() < len(toxic):
        alone = _informative(terms, toxic)
        features = np.append(alone, np.setdiff1d(_telling_pairs(terms, toxic, alone), alone))
    places[features] = np.arange(1, len(features) + 1)
    machine = FactorizationMachine(places, np.zeros(len(features) + 1), np.random.default_rng(5).normal(0, 0.01, (len(features) + 1, FACTORS)))
    machine.weights[0] = np.log(rate / (1 - rate))
    if not len(features):
        machine.vectors[:] = 0
        return machine
    rows, starts = machine.rows(terms)
    sizes = np.diff(np.append(starts, len(rows)))
    by_row = np.argsort(rows, kind="stable")
    used, firsts = np.unique(rows[by_row], return_index=True)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in (("weights", machine.weights), ("vectors", machine.vectors))}
    for step in range(1, STEPS + 1):
        logit, total = machine.logits(rows, starts)
        error = np.repeat((1 / (1 + np.exp(-np.clip(logit, -40, 40))) - toxic), sizes)
        slopes = {"weights": np.zeros_like(machine.weights), "vectors": np.zeros_like(machine.vectors)}
        slopes["weights"][used] = np.add.reduceat(error[by_row], firsts)
        slopes["vectors"][used] = np.add.reduceat((error[:, None] * (np.repeat(total, sizes, axis=0) - machine.vectors[rows]))[by_row], firsts)
        for name, slope in slopes.items():  # Adam
            value, (mean, square) = getattr(machine, name), moments[name]
            slope = slope / len(toxic) + 1e-4 * value
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Train on labelled documents.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic`` (0 or 1). Of repeated ids the highest label counts; null ids and labels don't. With more than
            ``MAX_TRAINING_TEXTS`` ids, those with the smallest hashes are used.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_TEXTS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms = pa.array([t.tobytes() for t in text_terms(texts_of(batch.column("text")))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), terms], names=["doc_id", "toxic", "terms"])

    # at most MAX_TRAINING_TEXTS rows of two numbers are broadcast, and their distinct terms come back
    found = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(extract, "doc_id long, toxic double, terms binary")
    rows = sorted(tuple(r) for r in found.collect())
    return train([np.frombuffer(r[2], np.int32) for r in rows], np.array([r[1] for r in rows], float))


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """The rows of ``docs`` with ``score``, their texts' probability to be toxic.

    A null text is scored as an empty one. A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = machine.scores(list(text_terms(texts_of(batch.column(at)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.select("*").schema.add("score", "double"))
