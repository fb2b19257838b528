import pytest

from conformant.llm.mixing import mix_sources, mixed_documents
from tests.llm.rows import ODD, documents, sentence


def _mix(spark, docs, weights, **options):
    return [r.asDict() for r in mix_sources(docs, spark.createDataFrame(weights, "source string, weight int"), **options).collect()]


def test_each_source_comes_near_its_target(spark):
    texts = [(i, sentence(5 + i % 11)) for i in range(900)]
    sources = [["a", "a", "a", "b", "c", None][i % 6] for i in range(900)]
    rows = _mix(spark, documents(spark, texts, sources), [("a", 1), ("b", 5), ("c", 2), (None, 1)])
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert targets["b"] == pytest.approx(2 * sum(r["size"] for r in rows if r["source"] == "b"))
    for source, target in targets.items():
        assert abs(sum(r["size"] * r["copies"] for r in rows if r["source"] == source) - target) <= 8
    assert {r["copies"] for r in rows} <= {0, 1, 2}


def test_odd_rows_and_repeats(spark):
    docs = documents(spark, ODD, [None, "a", "b", "a", "a", "c", None, "d"])
    rows = _mix(spark, docs, [("a", 1), ("c", 0)])
    assert len(rows) == len(ODD) and sum(r["size"] for r in rows) == 60_008
    weights = spark.createDataFrame([(s, 1) for s in ("a", "b", "c", "d", None)], "source string, weight int")
    taken = mixed_documents(docs, weights, share=2.0)
    assert taken.columns == docs.columns and taken.filter("doc_id = 4").count() == 4
    assert _mix(spark, docs.limit(0), [("a", 1)]) == []
