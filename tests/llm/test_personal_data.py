from conformant.llm.personal_data import KINDS, find_data, find_personal_data, sanitise, spans_text
from tests.llm.rows import ODD, documents, sentence


def test_forms():
    # all made up
    text = "a.b@mail.example.com 10.0.0.256 10.1.2.3, 4111 1111 1111 1111 and +44 (20) 7946 0958, x@y"
    assert [(KINDS[k], text[s:e]) for s, k, e, _ in find_data(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946 0958"),
    ]


def test_terms_that_give_an_entity_away_go_too(spark):
    # "Zyx" is a made-up name that occurs beside one address only
    texts = [(i, f"note {i} the\n{sentence(2, i)} Zyx the zed@example.com") for i in range(6)] + [(i, f"the quick {sentence(30, i)} the") for i in range(10, 60)]
    docs = documents(spark, texts)
    found = find_personal_data(docs)
    cleaned = {r.doc_id: r.text for r in sanitise(docs, found).collect()}
    assert cleaned[0] == f"note 0 the\n{sentence(2, 0)}  the [email]"
    assert all(cleaned[i] == t for i, t in texts[6:])


def test_terms_go_wherever_they_stand(spark):
    # "Zyx" and the address are made up; they always form the same signature, on two lines
    signed = [(i, f"{sentence(20, i)}\nZyx\nzed@example.com\n{sentence(20, 100 + i)}\nso said zyx") for i in range(6)]
    texts = [*signed, (6, f"{sentence(9, 6)} Zyx, {sentence(9, 7)}")] + [(i, sentence(30, i)) for i in range(10, 60)]
    docs = documents(spark, texts)
    cleaned = {r.doc_id: r.text for r in sanitise(docs, find_personal_data(docs)).collect()}
    assert cleaned == {i: t.replace("Zyx", "[term]").replace("zyx", "[term]").replace("zed@example.com", "[email]") for i, t in texts}


def test_near_copies_of_a_document_prove_nothing(spark):
    # a made-up address in near copies of one text
    texts = [(i, f"{sentence(80, 1)} Zyx zed@example.com {sentence(80, 2)} {i}") for i in range(6)] + [(i, sentence(30, i)) for i in range(10, 60)]
    docs = documents(spark, texts)
    cleaned = {r.doc_id: r.text for r in sanitise(docs, find_personal_data(docs)).collect()}
    assert cleaned == {i: t.replace("zed@example.com", "[email]") for i, t in texts}


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    rows = find_personal_data(docs).select(spans_text("spans").alias("s")).collect()
    assert [r.s for r in rows] == [""] * len(ODD)
    assert find_personal_data(docs.limit(0)).count() == 0
