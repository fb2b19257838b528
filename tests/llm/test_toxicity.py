import numpy as np

from conformant.llm.toxicity import fit_toxicity, text_terms, toxicity_scores, train
from tests.llm.rows import ODD, documents, sentence


def test_a_pair_of_terms_says_more_than_either():
    # made up: "slur" and "group" are harmless alone and toxic together
    draw = np.random.default_rng(1)
    texts, toxic = [], []
    for _ in range(3000):
        slur, group = draw.random(2) < 0.4
        texts.append(f"{sentence(5, draw.integers(50))} {'slur' if slur else ''} {'group' if group else ''}".encode())
        toxic.append(float(slur and group))
    machine = train(list(text_terms(texts[:2000])), np.array(toxic[:2000]))
    wrong = (machine.scores(list(text_terms(texts[2000:]))) > 0.5) != np.array(toxic[2000:])
    assert wrong.mean() < 0.01


def test_pairs_of_terms_that_say_nothing_alone():
    # made up: texts are toxic with both terms or neither, so each term is as frequent in toxic texts as in others
    draw = np.random.default_rng(2)
    one, other = draw.random((2, 3000)) < 0.5
    texts = [f"{sentence(5, draw.integers(50))} {'slur' if a else ''} {'group' if b else ''}".encode() for a, b in zip(one, other, strict=True)]
    machine = train(list(text_terms(texts[:2000])), (one == other)[:2000].astype(float))
    assert ((machine.scores(list(text_terms(texts[2000:]))) > 0.5) == (one == other)[2000:]).mean() > 0.99


def test_a_group_mention_counts_only_beside_an_insult():
    # made up: half of the texts with an insult are toxic, namely those that mention a group
    draw = np.random.default_rng(3)
    insult, group = draw.random((2, 4000)) < [[0.2], [0.5]]
    texts = [f"{sentence(5, draw.integers(50))} {'insult' if a else ''} {'group' if b else ''}".encode() for a, b in zip(insult, group, strict=True)]
    machine = train(list(text_terms(texts[:3000])), (insult & group)[:3000].astype(float))
    assert ((machine.scores(list(text_terms(texts[3000:]))) > 0.5) == (insult & group)[3000:]).mean() > 0.99


def test_labels_reach_the_scores_of_other_documents(spark):
    texts = [(i, f"{sentence(6, i)} {'Badword!' if i % 3 == 0 else 'fine'}") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity_scores(documents(spark, texts + ODD), fit_toxicity(documents(spark, texts), labels))
    rows = scored.collect()
    assert len(rows) == 300 + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.7) == ("Badword" in (r.text or "")) for r in rows)


def test_without_labels_every_text_scores_alike(spark):
    docs = documents(spark, ODD)
    scores = {r.score for r in toxicity_scores(docs, fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))).collect()}
    assert len(scores) == 1
