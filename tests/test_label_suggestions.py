"""Proposed aliases, against a comparison of every label with every alias (all labels are made up)."""

from conformant.plans.label_suggestions import known_aliases, unmapped_label_suggestions
from conformant.plans.silver import SilverLayer
from tests.feeds_builder import T0, make_feeds


def _runs(text):
    padded = f" {text} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def _nearest(label, aliases):
    if label is None:
        return None, None, None
    near = [(-len(_runs(label) & _runs(a)) / len(_runs(label) | _runs(a)), a.encode(), code) for a, code in aliases]
    far, alias, code = min(near)
    return (alias.decode(), code, -far) if -far >= 0.3 else (None, None, None)


def test_nearest_alias_of_every_label(spark):
    labels = ["Tarjeta de crédito", "vale", "", " ", None, "transferencias", "card", "cards", "enviad0", "pendient", "estándar", "pick up", "standard delivery", "expres", "é", "contra rembolso " * 50]
    order = lambda i, label: (i, 1, None, None, label, label, label, T0)
    rows = [order(i, label) for i, label in enumerate(labels)]
    silver = SilverLayer(make_feeds(spark, {("orders", "ES"): rows, ("orders", "UK"): rows[::-1]}))
    aliases = {}
    for r in known_aliases(spark).collect():
        aliases.setdefault((r.source_system, r.kind), []).append((r.alias, r.code))
    found = unmapped_label_suggestions(silver).collect()
    for r in found:
        assert (r.suggested_alias, r.suggested_code, r.similarity) == _nearest(r.label, aliases[r.source_system, r.kind])
    assert ("tarjeta de credito", "CC") in {(r.suggested_alias, r.suggested_code) for r in found if r.label == "tarjeta de crédito"}
    assert sum(r.n_orders for r in found if r.label == "" and r.kind == "payment") == 4
