import os

import pytest

import corpus_pipeline
from tests.llm.rows import ODD, documents, sentence

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


@needs_tokenizer
def test_every_stage_decides_and_keeps_the_columns(spark, tmp_path):
    # made up: "slur" marks toxic texts
    clean = [(i, f"{sentence(30, i)} fine") for i in range(100, 160)]
    toxic = [(i, f"{sentence(30, i)} slur") for i in range(200, 260)]
    copies = [(i, f"{sentence(60, 7)} {i}") for i in (300, 301, 302)]
    lines = [(i, f"{sentence(20, 9)}\n{sentence(20, i)}") for i in range(400, 406)]
    documents(spark, clean + toxic + copies + lines + ODD).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i >= 200)) for i, _ in clean + toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, folder = spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)
    left = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        left.append([r.doc_id for r in docs.collect()])
    assert set(left[0]) == {i for i, _ in clean + copies + lines + ODD}
    assert set(left[1]) == set(left[0])
    assert {300, 301, 302} & set(left[2]) == {300} and left[2].count(4) == 1 and {i for i, _ in clean} <= set(left[2])
    assert corpus_pipeline.run(spark, folder).filter("piece = 0").count() == len(left[3])


def test_different_texts_with_one_id_are_not_lost(spark):
    texts = [(5, f"{sentence(60, 1)} end"), (5, sentence(60, 2)), (1, sentence(60, 1)), (9, sentence(60, 3)), (9, sentence(60, 4))]
    left = corpus_pipeline.drop_near_copies(spark, documents(spark, texts), "").collect()
    assert {(r.doc_id, r.text) for r in left} == set(texts[1:]) and len(left) == 4
