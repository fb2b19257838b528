"""Finding records of the same thing in two lists that share no key.

Pairs are only considered if they agree on a blocking key. How much an agreement or a disagreement in a field says is learned from these
pairs by expectation-maximisation, without any known matches, and from random pairs, which agree by chance only.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.sources.sinks import stored

ROUNDS = 50
RANDOM_PAIRS = 1_000_000  # from which the model learns how often values agree by chance
LEAST_PROBABILITY = 0.5


@dataclass(frozen=True)
class LinkageModel:
    """For each field and level of agreement its share among matches and among others, and the share of pairs that match."""

    matches: tuple[tuple[float, ...], ...]
    others: tuple[tuple[float, ...], ...]
    share: float

    def odds(self, levels: Sequence[int]) -> float:
        """The logarithm of the odds that a pair with these levels is a match. A level of -1 (a missing value) says nothing."""
        known = [(m[v], u[v]) for m, u, v in zip(self.matches, self.others, levels, strict=True) if v >= 0]
        return math.log(self.share / (1 - self.share)) + sum(math.log(m / u) for m, u in known)


Patterns = Sequence[tuple[tuple[int, ...], float]]


def _shares(patterns: Patterns, n_levels: Sequence[int]) -> tuple[tuple[float, ...], ...]:
    """For each field the share of every level among the pairs in which it is known."""
    counts = [[0.5] * n for n in n_levels]  # no level is impossible
    for levels, n in patterns:
        for own, level in zip(counts, levels, strict=True):
            if level >= 0:
                own[level] += n
    return tuple(tuple(c / sum(own) for c in own) for own in counts)


def fit_linkage(compared: Patterns, chance: Patterns, n_levels: Sequence[int], share: float) -> LinkageModel:
    """Learn a model from how often each pattern of levels occurs; a higher level is a closer agreement.

    Args:
        compared: Patterns of pairs that may match. There are few patterns, whatever the number of pairs.
        chance: Patterns of random pairs, which show how often values agree by chance.
        share: The share of all pairs that match.
    """
    close = tuple(tuple(2.0**i / (2**n - 1) for i in range(n)) for n in n_levels)
    model = LinkageModel(close, _shares(chance, n_levels), share)
    for _ in range(ROUNDS):
        matched = [(levels, n / (1 + math.exp(-max(-500.0, min(500.0, model.odds(levels)))))) for levels, n in compared]
        model = LinkageModel(_shares(matched, n_levels), model.others, share)
    return model


def linked_records(left: DataFrame, right: DataFrame, blocks: Sequence[Column], levels: Mapping[str, tuple[Column, int]]) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` record that are probably the same.

    Args:
        left, right: Records with a unique ``id``. ``levels`` sees their columns as fields of the structs ``a`` and ``b``.
        blocks: Text keys of a record; a pair is compared if any is equal and not null. A key that very many records share makes very many pairs, so keys
            should combine details until few records agree by chance.
        levels: For each field how closely ``a`` and ``b`` agree, from 0 for not at all, -1 if either is missing, and the number of levels.

    Returns:
        ``left_id``, ``right_id`` and ``match_probability``, which is at least 0.5.
    """
    n_left, n_right = left.count(), right.count()
    # records that share a random number make random pairs; it comes from all details, so that copies with errors seldom share it
    salted = F.pmod(F.xxhash64(F.lit("chance"), *left.columns), F.lit(max(1, n_left * n_right // RANDOM_PAIRS))).cast("string")

    def compared(keys: Column) -> DataFrame:
        keyed = lambda df, name: df.select(F.struct(*df.columns).alias(name), F.posexplode(keys).alias("block", "value")).where(F.col("value").isNotNull())
        met = keyed(left, "a").join(keyed(right, "b"), ["block", "value"])
        return met.select(F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"), *[level.cast("int").alias(name) for name, (level, _) in levels.items()])

    names, sizes = list(levels), [n for _, n in levels.values()]
    patterns = lambda pairs: [(tuple(r[n] for n in names), r["count"]) for r in pairs.groupBy(*names).count().collect()]  # as many as levels combine
    pairs = stored(compared(F.array(*blocks)).distinct(), "compared-pairs")
    model = fit_linkage(patterns(pairs), patterns(compared(F.array(salted))), sizes, min(0.5, 1 / max(n_right, 1)))
    odds = F.lit(math.log(model.share / (1 - model.share)))
    for name, m, u in zip(names, model.matches, model.others, strict=True):
        weights = F.array(*[F.lit(math.log(x / y)) for x, y in zip(m, u, strict=True)])
        odds = odds + F.when(F.col(name) >= 0, F.get(weights, F.col(name))).otherwise(0.0)
    probability = (1 / (1 + F.exp(-odds))).alias("match_probability")
    return pairs.select("left_id", "right_id", probability).where(F.col("match_probability") >= LEAST_PROBABILITY)
