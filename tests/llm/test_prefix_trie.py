from hashlib import sha256

import pytest

from conformant.llm.prefix_trie import prefix_trie, subtree_totals

TURNS = "conv_id long, turn long, role string, text string, depth int"


def _expected(conversations):
    """Every node of the tree, from whole lists of turns."""
    through, totals = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            through.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node in sorted(through, key=len, reverse=True):
        children = [n for n in through if n and n[:-1] == node]
        words = len(node[-1][1].split()) if node else 0
        totals[node] = (sum(totals[c][0] for c in children) or 1, (len(through[node]) - 1) * words + sum(totals[c][1] for c in children))
        ends = ",".join(str(c) for c in sorted(through[node]) if len(conversations[c]) == len(node))
        parent = min(through[node[:-1]]) if node else None
        out.append((min(through[node]), len(node), parent, len(through[node]), len(children), *totals[node], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows(conversations):
    return [(c, i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def _trie(spark, conversations):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(_rows(conversations), TURNS), ids).collect()), key=str)


@pytest.mark.parametrize("band", [2, 8])
def test_equals_a_tree_built_from_whole_conversations(spark, monkeypatch, band):
    monkeypatch.setattr("conformant.llm.prefix_trie.BLOCK", 4)
    monkeypatch.setattr(subtree_totals, "__defaults__", (band,))
    # made-up chats: common openings, one very long, equal ones with ids far apart, and one without turns
    talk = [("user", "one two"), ("assistant", "three"), ("user", "")] + [("user", f"turn {i} again") for i in range(30)]
    chats = {10 + i: talk[: 3 * i] + [("user", f"own {i}")] * (i % 3) for i in range(11)}
    chats |= {10**7: talk[:4], 3: talk[:4], -5: talk[:4], 99_999: []}
    assert _trie(spark, chats) == _expected(chats)


def test_odd_turns(spark):
    rows = [(1, 5, "user", "b", 0), (1, None, None, None, 0), (2, 0, "", "", 0), (2, 1, "user", "b", 0), (None, 0, "user", "lost", 0), (3, 1, "user", "b", 0), (3, 1, "user", "b", 0)]
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(1, 0): (3, 2), (1, 1): (2, 1), (1, 2): (2, 0), (3, 1): (1, 1), (3, 2): (1, 0)}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
