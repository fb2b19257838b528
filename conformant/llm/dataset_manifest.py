"""A manifest of a data set as a hash tree, which proves each row's part in the whole.

Every row is a leaf. Leaves of one group form a tree, in which runs of ``FAN`` neighbours become one parent until a single node is
left; these roots form a last tree of the same kind. A row and the siblings on its way up give the root again, so a
changed, missing or moved row shows without reading any other row.

Each level is one round: its nodes are joined with themselves on the computed places of their siblings, and the nodes in slot 0 hash
themselves and what they found into the parents. All groups rise together, and a group of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.operators.ordering import placed_in_order
from conformant.sources.sinks import stored

FAN = 3
_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts in a row, in lower-case hexadecimal digits; null parts are skipped."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows run together; null is a dash."""
    plain = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in plain])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a leaf's way up."""
    return digest(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Each node with the digests of the others in its run: those ``before`` it and those ``after`` it."""
    slot = F.col("place") % FAN
    found = nodes
    for shift in range(1, FAN):
        others = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_shift{shift}"))
        sibling = F.col("place") - slot + (slot + shift) % FAN
        found = found.join(others, (F.col("tree") == F.col("_tree")) & (sibling == F.col("_place")), "left").drop("_tree", "_place")
    beside = lambda wraps: F.concat_ws("", *[F.when((slot + shift >= FAN) == wraps, F.col(f"_shift{shift}")) for shift in range(1, FAN)])
    return found.select(*nodes.columns, beside(True).alias("before"), beside(False).alias("after"))


def _parents(level: DataFrame) -> DataFrame:
    """The level above; a tree that has come down to one node keeps it."""
    joined = F.when(F.col("size") > 1, digest(F.col("digest"), F.col("after"))).otherwise(F.col("digest"))
    first = level.filter(F.col("place") % FAN == 0)
    return first.select("tree", F.floor(F.col("place") / FAN).alias("place"), F.ceil(F.col("size") / FAN).alias("size"), joined.alias("digest"))


def _risen(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of all trees, and the levels below them from the leaves up."""
    width, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while width > 1:
        levels.append(stored(_with_siblings(nodes), "tree-level"))
        nodes, width = _parents(levels[-1]), -(-width // FAN)
    return nodes, levels


def _paths(tops: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The leaves with their ``path``, given that of each tree's root in ``tops`` (``tree``, ``path``, further columns)."""
    others = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels):
        up = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_up"), F.col("path").alias("_path"), *others)
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(_STEPS))
        joined = level.join(up, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / FAN) == F.col("_up")))
        above = joined.select(*[c for c in level.columns if c not in ("before", "after", "size", *others)], *others, F.concat(step, "_path").alias("path"))
    return above


def dataset_manifest(rows: DataFrame, key: str, group: str, leaf: Column, other: Column | None = None) -> DataFrame:
    """Prove every row's part in the data set.

    Args:
        rows: Leaves ascend by ``key`` (null first), then by digest, so repeated rows are leaves side by side. Rows without a ``group`` form a group of their
            own, which comes first; the others follow in the order of their bytes. Further columns are ignored.
        leaf: The digest of a row, as ``row_digest`` makes it.
        other: Any value to carry along, such as the digest of another version of the row.

    Returns:
        ``key`` (under its own name), ``leaf``, ``other``, ``subroot`` (of the group's tree), ``root`` (of all groups') and ``path``: for each level from the leaf up,
        the digests ``before`` and ``after`` it in its run. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    other = F.lit(None).cast("string") if other is None else other
    slim = stored(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), other.alias("other")), "leaves")  # whole rows are read once, not again to find ranges
    leaves = stored(placed_in_order(slim, "tree", ["key", "digest"]), "placed-leaves")
    subroots, levels = _risen(leaves)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    roots, upper = _risen(stored(placed_in_order(groups, "tree", ["member"]), "subroots"))
    top = roots.select("tree", F.array().cast(_STEPS).alias("path"), F.col("digest").alias("root"))
    members = _paths(top, upper) if upper else groups.join(top, "tree")
    tops = stored(members.select(F.col("member").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "group-paths")
    found = _paths(tops, levels) if levels else leaves.join(tops, "tree")
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "other", "subroot", "root", "path")
