from hashlib import sha256

from pyspark.sql import functions as F

from conformant.llm.dataset_manifest import dataset_manifest, folded, proof_digest, row_digest
from tests.llm.rows import ODD, documents


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _row(*values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root of a hash tree, and each leaf's siblings level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(places):
            run = nodes[i // 3 * 3 : i // 3 * 3 + 3]
            paths[k] += run[: i % 3] + run[i % 3 + 1 :]
            places[k] = i // 3
        nodes = [_digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows):
    trees, groups = {}, {}
    for key, text, group in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, _row(key, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort()
        trees[name] = _tree([leaf for *_, leaf in groups[name]])
    root, above = _tree([trees[name][0] for name in names])
    out = []
    for name, upper in zip(names, above, strict=True):
        subroot, paths = trees[name]
        out += [(key if known else None, leaf, subroot, root, _digest(*path, *upper)) for (known, key, leaf), path in zip(groups[name], paths, strict=True)]
    return sorted(out, key=str)


def _manifest(spark, rows):
    docs = documents(spark, [r[:2] for r in rows], [r[2] for r in rows])
    digest = row_digest(F.col("doc_id"), F.col("text"))
    return dataset_manifest(docs, "doc_id", "source", digest, row_digest(F.col("doc_id"), F.concat("text", F.lit("!"))))


def test_equals_a_tree_built_row_by_row(spark):
    rows = [(i * 7 % 41, f"text {i}\nä", "big") for i in range(41)] + [(i, t, s) for (i, t), s in zip(ODD, [None, "", "é", "lone", "z", "z", "big", None], strict=True)]
    found = _manifest(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof"))
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


def test_changed_rows_show(spark):
    rows = [(i, f"text {i}", "ab"[i % 2]) for i in range(9)] + [(9, None, "a")]
    found = _manifest(spark, rows).select("doc_id", "root", folded(F.col("leaf"), F.col("path")).alias("same"), folded(F.col("other"), F.col("path")).alias("changed"))
    assert all(r.same == r.root and (r.changed == r.root) == (r.doc_id == 9) for r in found.collect())


def test_one_row_and_none(spark):
    (row,) = _manifest(spark, [(1, "a", None)]).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert _manifest(spark, []).count() == 0
