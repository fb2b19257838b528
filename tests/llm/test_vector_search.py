import numpy as np

from conformant.llm.vector_search import build_index, nearest, usable_vectors


def _search(spark, rows, k, **options):
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    return nearest(build_index(vectors, **options), vectors.filter("vec_id % 10 = 0"), k).collect()


def test_finds_nearly_all_of_the_nearest(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32)
    vectors[500:1500] = vectors[500]  # a crowd of copies
    rows = _search(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], 10, shard_vectors=800)
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 10):
        scores = (exact * exact[q]).sum(axis=1)
        order = np.lexsort((np.arange(3000), -scores))
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        hits += len({r.vec_id for r in own} & set(order[order != q][:10].tolist()))
        assert [r.score for r in own] == [scores[r.vec_id] for r in own] and [r.rank for r in own] == list(range(1, 11))
    assert hits / 3000 >= 0.95


def test_one_very_long_vector_spoils_no_others(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 24)).astype(np.float32)
    vectors[7] *= 100_000
    rows = _search(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], 10)
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 10):
        order = np.argsort(-(exact * exact[q]).sum(axis=1))
        hits += len({r.vec_id for r in rows if r.query_id == q} & set(order[order != q][:10].tolist()))
    assert hits / 3000 >= 0.9


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [-1.0, 0.0]), (10, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (11, [])]
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in _search(spark, rows, 5)] == [(0, 1, 1, 1.0), (0, 2, 7, -1.0)]
    assert _search(spark, rows[2:5], 5) == []
