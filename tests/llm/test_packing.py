import os
import random

import pytest

from conformant.llm.packing import best_fit, pack_documents, packed_sequences
from conformant.llm.tokens import Encoder
from tests.llm.rows import ODD, documents, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")


@needs_tokenizer
def test_ids_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    letters, draw = " '\n\tasdmtrelvS1²!é́\xa0漢😀\x00", random.Random(4)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 25))) for _ in range(2000)] + ["a<|endoftext|>b", "", "we'll 've"]
    ids, counts = Encoder(TOKENIZER).encode(texts)
    own = Tokenizer.from_file(TOKENIZER)
    want = [own.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_best_fit_uses_the_fullest_bin_with_room():
    assert sorted(map(sorted, best_fit([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]


@needs_tokenizer
def test_documents_come_back_whole_from_their_sequences(spark):
    from tokenizers import Tokenizer

    texts = [(i, sentence(i % 40)) for i in range(10, 150)] + [(i, t) for i, t in dict(ODD).items() if i]
    docs = documents(spark, texts).repartition(5)
    placed = pack_documents(docs, TOKENIZER, most=256)
    rows = sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece))
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, placed, TOKENIZER).collect()}
    assert max(map(len, sequences.values())) <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1
    own = Tokenizer.from_file(TOKENIZER)
    found = {i: [] for i, _ in texts}
    for r in rows:
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert found == {i: [*own.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}


@needs_tokenizer
def test_odd_rows_and_no_rows(spark):
    assert pack_documents(documents(spark, ODD), TOKENIZER).filter("piece = 0").count() == len(ODD)
    assert pack_documents(documents(spark, ODD).limit(0), TOKENIZER).count() == 0
