import hashlib
import random

import numpy as np

from conformant.llm.cuckoo import CuckooFilter
from conformant.llm.line_dedup import add_documents, drop_repeated_lines, index_lines, remove_documents
from conformant.llm.queries import repeated_lines_dropped
from tests.llm.rows import ODD, documents, sentence

LINE = sentence(12)


def _texts(spark, docs, index):
    return sorted((r.doc_id or 0, r.text, r["n_lines"], r.n_dropped) for r in drop_repeated_lines(docs, index).collect())


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = np.arange(5000, dtype=np.int64) * 7919
    own = CuckooFilter(len(keys))
    assert own.add(keys) and own.contains(keys).all()
    assert own.contains(keys + 1).mean() < 0.01
    own.remove(keys[:2500])
    again = CuckooFilter(data=own.to_bytes())
    assert again.contains(keys[2500:]).all() and again.contains(keys[:2500]).mean() < 0.01
    assert not CuckooFilter().add(np.arange(10_000))


def test_repeated_lines_stay_in_the_last_document(spark):
    texts = [(i, f"own {i}\n  {LINE.upper()}\t\nshort") for i in range(1, 6)] + [(7, f"{LINE}\n{LINE}"), (8, "short"), (9, "short")]
    docs = documents(spark, texts)
    want = [(i, f"own {i}\nshort", 3, 1) for i in range(1, 6)] + [(7, f"{LINE}\n{LINE}", 2, 0), (8, "short", 1, 0), (9, "short", 1, 0)]
    assert _texts(spark, docs, index_lines(docs)) == want


def test_removed_documents_leave_no_trace(spark):
    first, more = documents(spark, [(i, LINE) for i in range(4)]), documents(spark, [(i, f"{LINE}\n{sentence(9, i)}") for i in range(4, 8)])
    alone = index_lines(first)
    both = add_documents(add_documents(alone, more), more)
    assert [t[3] for t in _texts(spark, first.union(more), both)] == [1] * 7 + [0]
    back = remove_documents(both, more)
    assert sorted(back.counts.collect()) == sorted(alone.counts.collect())
    assert sorted(back.filters.collect()) == sorted(alone.filters.collect())
    assert [t[3] for t in _texts(spark, first, back)] == [0] * 4


def test_odd_rows_keep_their_lines(spark):
    docs = documents(spark, ODD)
    rows = _texts(spark, docs, index_lines(docs))
    assert rows == sorted((i or 0, t or "", (t or "").count("\n") + 1, 0) for i, t in ODD)
    assert _texts(spark, docs.limit(0), index_lines(docs.limit(0))) == []


def test_lines_are_counted_alike_over_many_filters(spark):
    texts = [(i, "\n".join(sentence(9, line) for line in range(i, i + 100))) for i in range(8)]
    docs = documents(spark, texts)
    index = index_lines(docs, shard_lines=1)
    assert index.shards > 100 and _texts(spark, docs, index) == _texts(spark, docs, index_lines(docs))


def test_query_against_plain_counting(spark, tmp_out):
    draw = random.Random(4)
    spaces = " \t\r\x0b\x0c"
    pool = ["", "short", "é" * 39, "é" * 40, "\u00a0" + "x" * 39, *[sentence(8, i) for i in range(12)]]
    # made up: lines that differ in case and outer spaces, and null, empty and repeated texts
    vary = lambda line: draw.choice(spaces) + (line.upper() if draw.random() < 0.3 else line) + draw.choice(spaces)
    texts = [(i, "\n".join(vary(draw.choice(pool)) for _ in range(draw.randint(1, 6)))) for i in range(60)] + [(60, None), (61, ""), (62, "\n\n")]
    documents(spark, texts).write.parquet(f"{tmp_out}/documents.parquet")

    lower = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(spaces + "\n"))
    lines = {i: (text or "").split("\n") for i, text in texts}
    holders = {}
    for i, own in lines.items():
        for key in {lower(line) for line in own}:
            holders.setdefault(key, []).append(i)
    want = []
    for i, own in lines.items():
        kept = [x for x in own if len(lower(x)) < 40 or len(holders[lower(x)]) < 5 or i == max(holders[lower(x)])]
        want.append((i, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sorted(map(tuple, repeated_lines_dropped(spark, tmp_out).collect())) == want
    assert sum(n for _, _, n, _ in want) > 20
