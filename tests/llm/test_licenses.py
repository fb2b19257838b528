import re

from conformant.llm.licenses import NOTICES, Notice, find_licenses, phrase
from tests.llm.rows import ODD, documents

PHRASES = (phrase("mit", "under the mit license"), phrase("cc-by-nc", "cc by nc"))


def _found(spark, texts, notices):
    return {r.doc_id: (r.n_words, sorted((f.label, f.start) for f in r.found)) for r in find_licenses(documents(spark, list(enumerate(texts))), notices).collect()}


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    texts = [
        "Under the MIT license; under the (MIT) License! under the mit", "cc cc by nc nc by cc by-nc", "the mit license under", "", "ÉCC BY NC", "cc\x00by\nnc 漢字 cc by nc",
        "under the mit license " * 300, "mit " * 500 + "under the mit license", "a cc by nc",
    ]
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[a-z0-9\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(n.label, k) for n in PHRASES for k in range(len(words)) if words[k : k + len(n.text.split())] == n.text.split()]
        expected[i] = (len(words), sorted(places))
    assert _found(spark, texts, PHRASES) == expected


def test_altered_notices_need_their_key_phrase(spark):
    notice = Notice("mine", "this made up license lets you copy the work as you like", "license lets you copy", 0.6)
    texts = ["x This made-up license lets you copy this work as you like.", "this made up license lets us copy the work as you like", "license lets you copy", "work as license lets"]
    assert {i: places for i, (_, places) in _found(spark, texts, (notice,)).items()} == {0: [("mine", 1)], 1: [], 2: [], 3: []}


def test_every_known_notice_finds_itself(spark):
    found = _found(spark, [n.text for n in NOTICES], NOTICES)
    assert all((n.label, 0) in found[i][1] for i, n in enumerate(NOTICES))


def test_odd_rows(spark):
    rows = find_licenses(documents(spark, ODD), PHRASES).collect()
    assert len(rows) == len(ODD) and not any(r.found for r in rows)
    assert find_licenses(documents(spark, []), PHRASES).count() == 0
