"""Skew-safe line numbering against a brute-force numbering."""

import random

import pytest

from conformant.operators.sequencing import number_all_within_group, number_hot_groups


def brute_force(rows):
    """Number rows per group by (position, content); null groups get None."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, members in groups.items():
        if g is None:
            out += [r + (None,) for r in members]
            continue
        ordered = sorted(members, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, repr(r[2:])))
        out += [r + (i + 1,) for i, r in enumerate(ordered)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("hot_rows", [0, 10, 10**9])
def test_numbering_with_hot_groups_copies_and_small_blocks(spark, hot_rows):
    rnd = random.Random(7)
    rows = []
    # One hot order holding most rows, with many copies of one line; small orders; null order ids.
    for i in range(400):
        rows.append(("hot", rnd.randint(-50, 300), f"p{rnd.randint(1, 3)}"))
    rows += [("hot", 42, "copy")] * 150
    for g in range(30):
        for _ in range(rnd.randint(1, 5)):
            rows.append((f"o{g}", rnd.randint(0, 20), "x"))
    rows += [(None, 5, "n"), (None, 5, "n"), ("o1", None, "np")]
    df = spark.createDataFrame(rows, "g string, pos long, v string")
    numbered = number_all_within_group(df, "g", "pos", "n", hot_rows=hot_rows, block=7)
    got = sorted((tuple(r) for r in numbered.collect()), key=repr)
    assert got == brute_force(rows)
    heavy, ungrouped = number_hot_groups(df, "g", "pos", "n", block=7)
    got_heavy = sorted((tuple(r) for r in heavy.unionByName(ungrouped).collect()), key=repr)
    assert got_heavy == brute_force(rows)


def test_history_hot_path_equals_window_path(spark, data_dir):
    from conformant.plans import queries
    from conformant.streaming.history import versions

    customers = queries.open_silver(spark, f"{data_dir}/odd").customers
    attrs = [c for c in customers.columns if c != "loaded_at"]
    plain = versions(customers, "global_customer_id", "loaded_at", attrs)
    split = versions(customers, "global_customer_id", "loaded_at", attrs, hot_rows=1)
    rows = sorted((tuple(r) for r in plain.collect()), key=repr)
    assert rows == sorted((tuple(r) for r in split.collect()), key=repr)
    assert any(not r[-1] for r in rows)  # some customers do change
