from conformant.operators.components import connected_components
from conformant.llm.near_duplicates import near_duplicates, shingle_sets
from tests.llm.rows import ODD, documents, sentence


def _components(sets, ids, share, of):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, sets, strict=True):
            for j, b in zip(ids, sets, strict=True):
                if a and b and of * len(a & b) >= share * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_chains_of_near_copies_match_a_comparison_of_all_pairs(spark):
    texts = []
    for group in range(4):
        words = sentence(120, group).split()
        for i in range(12):
            words[(i * 7) % 120] = f"edit{group}x{i}"  # each copy differs a little from the one before
            texts.append((100 * group + i + 10, " ".join(words)))
    texts += [(900, texts[0][1]), (901, "one two"), (902, "ONE  two"), (903, "two one")]
    ids = [i for i, _ in texts]
    sets = [set(s.tolist()) for s in shingle_sets([t.encode() for _, t in texts], 5)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components(sets, ids, 4, 5)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in zip(ids, sets, strict=True)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_crowd_of_near_copies_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("conformant.llm.near_duplicates.BLOCK_NODES", 7)
    words = sentence(200).split()
    texts = [(i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]])) for i in range(40)]
    assert {r.component_id for r in near_duplicates(documents(spark, texts)).collect()} == {0}


def test_odd_rows_stand_alone(spark):
    rows = near_duplicates(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD) and all(r.kept and r.component_id == r.doc_id for r in rows)
    assert near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (10, 11), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}
