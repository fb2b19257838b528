"""Language-model scores by deleted interpolation.

The probability of a word after its context is a mixture: the share that the word has among
what followed the context in training, and the same estimate for the context without its first
word, down to a smoothed share of all tokens. How much the longer context counts depends on how
often it was seen. These weights are learned by expectation-maximisation: a tenth of the training
texts is deleted from the counts, and the weights are those that make the deleted texts likeliest.
The scores then use the counts of all training texts.

N-gram tables grow with the corpus, so no task and no driver holds one. Texts are packed into
blocks of tokens. Each block asks for the counts of its distinct n-grams; the requests of all blocks
meet by range of the n-gram's hash, are summed there, and the sums return to the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.llm.arrays import mix, pack_numbers, pack_sorted, pack_totals, slices, texts_of, unpack_numbers, unpack_sorted, unpack_totals, word_hashes
from conformant.sources.sinks import stored

BLOCK_TOKENS = 2_000_000
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
SMOOTHING = 0.1
SCORED, TRAINED, DELETED = 0, 1, 2
_RATIO_STEPS, _RATIO_RANGE = 16, 1024

_BLOCKS = "block long, kind int, ids array<long>, lengths array<int>, n_words long, vocabulary binary, words binary"
_REQUESTS = "part long, block long, kind int, level int, keys binary, counts binary"
_ANSWERS = "block long, kind int, part long, level int, totals binary, without_deleted binary, n_types long, n_tokens long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(like.names, r, strict=True)) for r in rows], schema=like)


_BLOCK_ARROW = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("n_words", pa.int64()), ("vocabulary", pa.binary()), ("words", pa.binary())])
_REQUEST_ARROW = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("kind", pa.int32()), ("level", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWER_ARROW = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int64()), ("level", pa.int32()), ("totals", pa.binary()), ("without_deleted", pa.binary()), ("n_types", pa.int64()), ("n_tokens", pa.int64())])


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    waiting: dict[int, list] = {}

    def block(kind: int) -> pa.RecordBatch:
        nonlocal number
        ids, lengths, hashes = zip(*waiting.pop(kind), strict=True)
        vocabulary, places = np.unique(np.concatenate(hashes), return_inverse=True)
        number += 1
        row = (number, kind, np.concatenate(ids).tolist(), np.concatenate(lengths).tolist(), len(places), pack_sorted(vocabulary), pack_numbers(places))
        return _batch([row], _BLOCK_ARROW)

    for batch in slices(batches):
        hashes, lengths = word_hashes(texts_of(batch.column("text")))
        ids, kinds = np.array(batch.column("doc_id").to_pylist(), object), np.array(batch.column("kind").to_pylist(), np.int64)
        of_word = np.repeat(kinds, lengths)
        for kind in np.unique(kinds).tolist():
            own = waiting.setdefault(kind, [])
            own.append((ids[kinds == kind], lengths[kinds == kind], hashes[of_word == kind]))
            if sum(len(x[2]) + len(x[1]) for x in own) >= BLOCK_TOKENS:
                yield block(kind)
    for kind in sorted(waiting):
        yield block(kind)


def _ngrams(row: dict, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each level the hash of the n-gram that ends at each place; which places are tokens; their texts' first places.

    Before each text stand ``order - 1`` start marks, and after it one end mark.
    """
    lengths, pads = np.array(row["lengths"], np.int64), order - 1
    sizes = lengths + pads + 1
    firsts = np.cumsum(sizes) - sizes
    stream, token = np.full(sizes.sum(), END), np.ones(sizes.sum(), bool)
    for i in range(pads):
        stream[firsts + i], token[firsts + i] = START, False
    word = token.copy()
    word[firsts + sizes - 1] = False
    stream[word] = unpack_sorted(row["vocabulary"])[unpack_numbers(row["words"])] if row["n_words"] else np.empty(0, np.uint64)
    levels = [stream]
    for _ in range(pads):
        levels.append(mix(np.concatenate([levels[-1][:1], levels[-1][:-1]]) * np.uint64(0xD6E8FEB86659FD93) + stream))
    return levels, token, firsts


def _counted(token: np.ndarray, firsts: np.ndarray, level: int, order: int) -> np.ndarray:
    """Places whose n-gram is counted: tokens, and for shorter n-grams also the context of start marks."""
    if level == order:
        return token
    counted = token.copy()
    counted[firsts + order - 2] = True
    return counted


def _ask(order: int, parts: int) -> Callable:
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels, token, firsts = _ngrams(row, order)
                for level, grams in enumerate(levels, 1):
                    keys, counts = np.unique(grams[_counted(token, firsts, level, order)], return_counts=True)
                    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                    rows = [(p, row["block"], row["kind"], level, pack_sorted(keys[a:b]), pack_numbers(counts[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
                    yield _batch(rows, _REQUEST_ARROW)

    return ask


def _answer(table: pa.Table) -> pa.Table:
    rows, out = table.to_pylist(), []
    for level in sorted({r["level"] for r in rows}):
        own = [r for r in rows if r["level"] == level]
        keys = [unpack_sorted(r["keys"]) for r in own]
        known, places = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpack_numbers(r["counts"]) for r in own])
        kinds = np.repeat([r["kind"] for r in own], [len(x) for x in keys])
        deleted = np.bincount(places, counts * (kinds == DELETED), len(known)).astype(np.int64)
        total = deleted + np.bincount(places, counts * (kinds == TRAINED), len(known)).astype(np.int64)
        if level == 1:
            real = known != START
            out.append((None, None, own[0]["part"], 1, None, None, int((total[real] > 0).sum()), int(total[real].sum())))
        at = 0
        for r, k in zip(own, keys, strict=True):
            mine = places[at : at + len(k)]
            at += len(k)
            out.append((r["block"], r["kind"], r["part"], level, pack_totals(total[mine]), pack_totals((total - deleted)[mine]) if r["kind"] == DELETED else None, None, None))
    return pa.Table.from_batches([_batch(out, _ANSWER_ARROW)])


def _estimates(block: dict, answers: list[dict], order: int, column: str, tokens: int, types: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Each token's smoothed share of all tokens; for each longer level its context's count and its share after that context; counts; texts' first tokens."""
    levels, token, firsts = _ngrams(block, order)
    seen = []
    for level, grams in enumerate(levels, 1):
        counted = _counted(token, firsts, level, order)
        _, places = np.unique(grams[counted], return_inverse=True)
        own = sorted((a for a in answers if a["level"] == level), key=lambda a: a["part"])
        at = np.zeros(len(grams), np.int64)
        at[counted] = np.concatenate([unpack_totals(a[column]) for a in own])[places]
        seen.append(at)
    count = seen[0][token]
    base = (count + SMOOTHING) / (tokens + SMOOTHING * (types + 1))
    before = np.flatnonzero(token) - 1
    longer = []
    for level in range(2, order + 1):
        context = seen[level - 2][before]
        longer.append((context, seen[level - 1][token] / np.maximum(context, 1)))
    lengths = np.array(block["lengths"], np.int64) + 1
    return base, longer, count, np.cumsum(lengths) - lengths


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts by how often they were seen: 0 for never, then one bucket for each doubling."""
    return np.frexp(context.astype(np.float64))[1]


def _mixed(base: np.ndarray, longer: list[tuple[np.ndarray, np.ndarray]], weights: list[np.ndarray]) -> np.ndarray:
    p = base
    for (context, share), weight in zip(longer, weights, strict=False):
        w = np.where(context > 0, weight[_bucket(context)], 0.0)
        p = w * share + (1 - w) * p
    return p


def _learn(histogram: list[tuple[int, int | None, int]]) -> np.ndarray:
    """Weights by bucket, from how many deleted tokens had which ratio of the longer to the shorter context's estimate."""
    weights = np.full(65, np.nan)
    for bucket in sorted({h[0] for h in histogram if h[0]}):
        own = [h for h in histogram if h[0] == bucket]
        n = np.array([h[2] for h in own], float)
        ratio = np.array([0.0 if h[1] is None else 2.0 ** (h[1] / _RATIO_STEPS) for h in own])
        w = 0.5
        for _ in range(500):
            new = float((n * w * ratio / (w * ratio + 1 - w)).sum() / n.sum())
            new, old = min(max(new, 1e-4), 1 - 1e-4), w
            w = new
            if abs(new - old) < 1e-7:
                break
        weights[bucket] = w
    last = 0.5
    for i in range(65):  # a bucket without deleted tokens takes the weight of the next rarer contexts
        last = weights[i] = last if np.isnan(weights[i]) else weights[i]
    return weights


def interpolated_scores(docs: DataFrame, held_out: Column, tuning: Column, order: int = 2) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by an n-gram model of the texts not held out.

    Args:
        docs: Any further columns are ignored. A null text is empty. Rows with the same or a null
            ``doc_id`` are texts of their own, each with its own result row. Without rows, there is no result.
        held_out: True for texts that the model must not learn from; null counts as false.
        tuning: True for the texts whose counts are deleted while the mixture weights are learned.
        order: Length of the longest n-gram, at least 2.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (log10 probability by smoothed shares of single tokens) and
        ``score`` (by the mixture).
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    kind = F.when(F.coalesce(held_out, F.lit(False)), SCORED).when(F.coalesce(tuning, F.lit(False)), DELETED).otherwise(TRAINED)
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text", kind.alias("kind")).mapInArrow(_to_blocks, _BLOCKS), "lm-blocks")
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    requests = blocks.mapInArrow(_ask(order, 8 + n_words // BLOCK_TOKENS), _REQUESTS)
    answers = stored(requests.groupBy("part").applyInArrow(_answer, _ANSWERS), "lm-counts")
    totals = answers.agg(F.sum("n_types"), F.sum("n_tokens")).first()
    types, tokens = totals[0] or 0, totals[1] or 0

    def with_answers(kinds: list[int], use: Callable[[dict, list[dict]], pa.Table], schema: str) -> DataFrame:
        own = F.col("kind").isin(kinds)
        return blocks.filter(own).groupBy("block").cogroup(answers.filter(own).groupBy("block")).applyInArrow(lambda a, b: use(a.to_pylist()[0], b.to_pylist()), schema)

    weights: list[np.ndarray] = []
    for level in range(2, order + 1):
        def ratios(block: dict, own: list[dict], level: int = level, weights: tuple = tuple(weights)) -> pa.Table:
            # the deleted texts' own tokens are not in these counts; the totals differ by their share alone
            base, longer, _, _ = _estimates(block, own, order, "without_deleted", tokens, types)
            context, share = longer[level - 2]
            ratio = share / _mixed(base, longer[: level - 2], weights)
            step = np.full(len(ratio), -_RATIO_RANGE - 1, np.int64)
            some = ratio > 0
            step[some] = np.clip(np.rint(np.log2(ratio[some]) * _RATIO_STEPS), -_RATIO_RANGE, _RATIO_RANGE)
            keys, n = np.unique(_bucket(context) * 2**20 + step + 2**19, return_counts=True)
            step = keys % 2**20 - 2**19
            return pa.table({"bucket": pa.array(keys >> 20, pa.int64()), "step": pa.array(step, pa.int64(), mask=step < -_RATIO_RANGE), "n": pa.array(n, pa.int64())})

        histogram = with_answers([DELETED], ratios, "bucket long, step long, n long").groupBy("bucket", "step").agg(F.sum("n"))
        weights.append(_learn([tuple(r) for r in histogram.collect()]))  # at most 65 buckets of 2,050 ratios

    def score(block: dict, own: list[dict]) -> pa.Table:
        base, longer, count, firsts = _estimates(block, own, order, "totals", tokens, types)
        lengths = np.array(block["lengths"], np.int64) + 1
        total = lambda x: np.add.reduceat(x, firsts)
        n = len(lengths)
        return pa.table({
            "doc_id": pa.array(block["ids"], pa.int64()), "held_out": pa.array(np.full(n, block["kind"] == SCORED)), "n_tokens": lengths,
            "n_known": total((count > 0).astype(np.int64)), "train_tokens": np.full(n, tokens, np.int64),
            "base_score": total(np.log10(base)), "score": total(np.log10(_mixed(base, longer, weights))),
        })

    return with_answers([SCORED, TRAINED, DELETED], score, _SCORES)
