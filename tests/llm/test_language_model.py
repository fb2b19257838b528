import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conformant.llm.arrays import pack_numbers, pack_sorted, unpack_totals
from conformant.llm.language_model import TRAINED, _answer, interpolated_scores
from tests.llm.rows import ODD, documents


def test_smoothed_shares_match_a_plain_count(spark):
    texts = [(i, f"the cat {w} the mat {w}") for i, w in enumerate(["sat", "lay", "Sat", "ran", "sat"])] + ODD
    held_out = F.col("doc_id") % 5 == 0
    rows = interpolated_scores(documents(spark, texts), held_out, F.col("doc_id") == 1).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    trained = Counter(w for i, t in texts if i is None or i % 5 for w in tokens(t))
    n, v = trained.total(), len(trained)
    base = lambda t: sum(math.log10((trained[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t))
    want = sorted((i or -1, i is not None and i % 5 == 0, len(tokens(t)), sum(trained[w] > 0 for w in tokens(t)), n, round(base(t), 6)) for i, t in texts)
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want


@pytest.mark.parametrize("order", [2, 3])
def test_contexts_make_held_out_texts_likelier(spark, order):
    texts = [(i, " ".join(["red fox", "blue whale", "green frog"][(i + j) % 3] for j in range(20))) for i in range(60)]
    rows = interpolated_scores(documents(spark, texts), F.col("doc_id") % 10 == 0, F.col("doc_id") % 10 == 1, order).filter("held_out").collect()
    assert len(rows) == 6 and all(r.score > 0.7 * r.base_score for r in rows)


def test_no_documents_and_no_training_documents(spark):
    none = documents(spark, ODD).limit(0)
    assert interpolated_scores(none, F.lit(False), F.lit(False)).count() == 0
    rows = interpolated_scores(documents(spark, [(1, "a b")]), F.lit(True), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0)]


def test_counts_beyond_32_bits_add_up():
    key, count = np.array([12345], np.uint64), np.array([4_000_000_000])
    rows = [{"part": 0, "block": b, "kind": TRAINED, "level": 2, "keys": pack_sorted(key), "counts": pack_numbers(count)} for b in (1, 2)]
    answers = _answer(pa.Table.from_pylist(rows)).to_pylist()
    totals = [unpack_totals(x).tolist() for a in answers for x in a.values() if isinstance(x, bytes)]
    assert totals == [[8_000_000_000]] * 2
