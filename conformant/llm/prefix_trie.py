"""The tree of beginnings that conversations share, with totals over every subtree.

Each different sequence of first turns is a node, so conversations that begin alike share nodes, which a cache of computed prefixes can
use. A total over a subtree needs every node's ancestors, of which a long conversation has very many. So nodes send their values
only to the ancestors in their own band of ``BAND`` depths. What reaches the topmost nodes of the bands makes a tree of its own, ``BAND``
times lower, whose totals are found in the same way and then sent to the ancestors in the band above. That bounds the rows
that a node sends as well as the rounds, which grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformant.operators.ordering import placed_in_order
from conformant.sources.sinks import stored

BAND = 8
BLOCK = 1024
ID_BITS = 12  # ids that agree but for so many last bits are listed together
LOW = (1 << 32) - 1
KEY = ["key_a", "key_b"]
_HALVES = ["half0", "half1", "half2", "half3"]


def _name(depth: Column, halves: list[Column]) -> list[Column]:
    """Two independent hashes that name a sequence of turns."""
    return [F.xxhash64(F.lit(i), depth, *halves) for i in range(2)]


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every conversation's beginnings of at least one turn: ``conv_id``, ``depth``, names of it and of the one before, ``words``, ``ends``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    slim = turns.filter("conv_id is not null").select("conv_id", "turn", F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), words)
    placed = placed_in_order(slim, "conv_id", ["turn", "a", "b"])

    # a beginning is named by its sum of hashes of (place, turn); sums run within blocks, then over blocks, so that no conversation is too long
    hashes = [F.xxhash64(F.lit(i), "place", "a", "b") for i in range(2)]
    halves = [half.alias(name) for name, half in zip(_HALVES, [h for x in hashes for h in (x.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(x, 32))], strict=True)]
    parts = placed.select("conv_id", "place", "size", "words", F.floor(F.col("place") / BLOCK).alias("block"), *halves)
    long = parts.filter(F.col("size") > BLOCK).groupBy("conv_id", "block").agg(*[F.sum(h).alias(h) for h in _HALVES])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each BLOCK turns
    offsets = long.select("conv_id", "block", *[F.sum(h).over(earlier).alias(f"{h}_before") for h in _HALVES])
    own = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = parts.select("conv_id", "block", "place", "size", "words", *_HALVES, *[F.sum(h).over(own).alias(f"{h}_own") for h in _HALVES])
    found = running.join(offsets, ["conv_id", "block"], "left")
    after = [F.col(f"{h}_own") + F.coalesce(f"{h}_before", F.lit(0)) for h in _HALVES]
    key, parent = _name(F.col("place") + 1, after), _name(F.col("place"), [x - F.col(h) for x, h in zip(after, _HALVES, strict=True)])
    names = [c.alias(n) for c, n in zip(key + parent, [*KEY, "parent_a", "parent_b"], strict=True)]
    return found.select("conv_id", (F.col("place") + 1).alias("depth"), *names, "words", (F.col("place") + 1 == F.col("size")).alias("ends"))


def _sent_up(values: DataFrame, members: DataFrame, top: Column, sums: list[str]) -> DataFrame:
    """The sums that nodes' ancestors get from them, by ``KEY``: those from depth ``top`` up to the node's parent."""
    ancestors = F.explode(F.sequence(top, F.col("depth") - 1)).alias("depth")
    sent = values.filter(F.col("depth") > 0).select("conv_id", ancestors, *sums).groupBy("conv_id", "depth").agg(*[F.sum(s).alias(s) for s in sums])
    return sent.join(members, ["conv_id", "depth"]).groupBy(*KEY).agg(*[F.sum(s).alias(s) for s in sums])


def _added(nodes: DataFrame, more: DataFrame, sums: list[str]) -> DataFrame:
    found = nodes.join(more.select(*KEY, *[F.col(s).alias(f"{s}_more") for s in sums]), KEY, "left")
    return found.select(*[(F.col(c) + F.coalesce(f"{c}_more", F.lit(0))).alias(c) if c in sums else F.col(c) for c in nodes.columns])


def subtree_totals(nodes: DataFrame, members: DataFrame, sums: list[str], band: int = BAND) -> DataFrame:
    """Replace each node's ``sums`` by their totals over its subtree.

    Args:
        nodes: ``KEY``, ``depth``, ``conv_id`` (any conversation through the node) and ``sums``.
        members: ``conv_id``, ``depth`` and ``KEY`` of every conversation's nodes, the root included.
    """
    depth = F.col("depth")
    inside = nodes.filter(depth % band != 0)
    own = stored(_added(nodes, _sent_up(inside, members, depth - depth % band, sums), sums), "band-totals")
    if own.filter(depth >= band).isEmpty():
        return own
    tops = own.filter(depth % band == 0).withColumn("depth", (depth / band).cast("long"))
    above = members.filter(depth % band == 0).withColumn("depth", (depth / band).cast("long"))
    whole = subtree_totals(tops, above, sums, band).withColumn("depth", depth * band)
    return stored(_added(own, _sent_up(whole, members, depth - band, sums), sums), "subtree-totals")


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's lists of ids, joined by commas. Lists of one node follow each other, and none is held after its turn."""
    node, running = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*[batch.column(name).to_pylist() for name in (*KEY, "ids")], strict=True):
            if (a, b) == node:
                running.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, running.hexdigest()))
            node, running = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, running.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*KEY, "ends_sha256"])


def _ends(members: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids."""
    chunk = F.shiftright("conv_id", ID_BITS).alias("chunk")
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")))
    lists = members.filter("ends").groupBy(*KEY, chunk).agg(ids.alias("ids"))
    return lists.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").select(*KEY, "ids").mapInArrow(_joined_digests, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree of beginnings.

    Args:
        turns: ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; further columns are ignored. Turns ascend, null first; turns with one number
            follow each other in a fixed order, repeated ones included. A null role or text is empty. Turns without ``conv_id`` belong to no conversation.
        conversations: ``conv_id`` of all conversations, if some have no turns.

    Returns:
        ``conv_id`` (the smallest conversation through the node), ``depth`` (number of turns), ``parent_conv_id`` (the parent's ``conv_id``; null for the root),
        ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (words that the subtree's conversations share,
        each counted once less than it occurs) and ``ends_sha256`` (of the ids of the conversations that end here, ascending, joined by commas). Without any
        conversation there is no node.
    """
    begun = stored(_beginnings(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")), "beginnings")
    with_turns = begun.filter("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        turnless = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct().join(with_turns, "conv_id", "left_anti")
        with_turns = with_turns.unionByName(turnless.withColumn("ends", F.lit(True)))
    nothing = F.lit(0).cast("long")
    root = [c.alias(n) for c, n in zip(_name(nothing, [nothing] * 4), KEY, strict=True)]
    none = F.lit(None).cast("long")
    roots = with_turns.select("conv_id", nothing.alias("depth"), *root, none.alias("parent_a"), none.alias("parent_b"), nothing.alias("words"), "ends")
    members = begun.unionByName(roots)

    sizes = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), F.min("words").alias("words")]
    nodes = stored(members.groupBy("depth", *KEY, "parent_a", "parent_b").agg(*sizes), "nodes")
    values = nodes.select(*KEY, "depth", "conv_id", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(values, members.select("conv_id", "depth", *KEY), ["n_leaves", "saved_tokens"])

    children = nodes.groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals.drop("depth", "conv_id"), KEY).join(children, KEY, "left").join(_ends(members), KEY, "left").join(parents, ["parent_a", "parent_b"], "left")
    counts = ["n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"]
    return found.select("conv_id", "depth", "parent_conv_id", *counts, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
