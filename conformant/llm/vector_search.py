"""Nearest neighbours by largest inner product, over a hierarchical small-world graph for each shard.

Vectors are dealt to shards of bounded size. In a shard, every vector is linked to near ones in different directions. A small random
part of the vectors forms a sparser graph above, a part of those the next, up to a handful. A search enters at the top, walks
towards the query and goes down a level when it gets no nearer. Graphs are flat arrays of neighbours, one row
for each shard. Each query searches every shard, and the best of all shards' answers remain.

Equal vectors are one node with many ids, so a crowd of copies can't trap a walk. An extra dimension gives all vectors of a shard
equal length; then the largest inner product and the smallest distance are the same thing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conformant.sources.sinks import stored

SHARD_VECTORS = 8192
QUERIES_AT_ONCE = 256
LINKS = 16
CANDIDATES = 48
BEAM = 144
STEP = 4

_INDEX = "size int, shard int, levels array<binary>, members array<binary>, vectors binary, ids binary, ends binary"


def _link(vectors: np.ndarray, extra: np.ndarray, links: int) -> np.ndarray:
    """Flat array of ``2 * links`` neighbours for each vector, -1 where there are fewer.

    ``extra`` is each vector's place in the extra dimension. Distances are taken from differences in double precision: one very long vector
    makes these places huge, and products of them would drown the differences between all other vectors.
    """
    n, want = len(vectors), min(CANDIDATES, len(vectors) - 1)
    chosen = np.full((n, 2 * links), -1, np.int32)
    if not want:
        return chosen
    square = (vectors**2).sum(axis=1)
    for a in range(0, n, 512):
        own = vectors[a : a + 512]
        near = own @ vectors.T - (square[a : a + 512, None] + square + (extra[a : a + 512, None] - extra) ** 2) / 2
        near[np.arange(len(own)), np.arange(a, a + len(own))] = -np.inf
        best = np.argpartition(-near, want - 1, axis=1)[:, :want]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)
        score = np.take_along_axis(near, best, 1)
        high, long = extra[best], square[best]
        among = vectors[best] @ vectors[best].transpose(0, 2, 1) - (long[:, :, None] + long[:, None] + (high[:, :, None] - high[:, None]) ** 2) / 2
        kept = np.zeros(best.shape, bool)
        for j in range(want):  # keep a candidate unless a kept one is nearer to it than this vector
            kept[:, j] = ((among[:, j, :j] < score[:, j, None]) | ~kept[:, :j]).all(axis=1) & (kept.sum(axis=1) < links)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :links]  # the rest are the nearest others
        chosen[a : a + 512, : order.shape[1]] = np.take_along_axis(best, order, 1)
    to, rank = chosen[:, :links].ravel(), np.tile(np.arange(links), n)
    back = np.repeat(np.arange(n, dtype=np.int32), links)
    order = np.lexsort((rank, to))
    to, back = to[order], back[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    fits = (to >= 0) & (place < links)
    chosen[to[fits], links + place[fits]] = back[fits]
    return chosen


def _build(table: pa.Table) -> pa.Table:
    size, shard = table.column("size")[0].as_py(), table.column("shard")[0].as_py()
    raw = np.array(table.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, size)
    ids = table.column("vec_id").to_numpy()
    order = np.lexsort((ids, *raw.T))
    raw, ids = raw[order], ids[order]
    first = np.append(True, (raw[1:] != raw[:-1]).any(axis=1))
    starts = np.flatnonzero(first)
    vectors, ends = raw[starts], np.append(starts[1:], len(ids))

    square = (vectors**2).sum(axis=1)
    extra = np.sqrt(square.max() - square)
    random, members = np.random.default_rng(shard), np.arange(len(vectors), dtype=np.int32)
    levels, parts = [], []
    while True:
        levels.append(_link(vectors[members], extra[members], LINKS).tobytes())
        parts.append(members.tobytes())
        if len(members) <= LINKS:
            break
        members = np.sort(random.choice(members, -(-len(members) // LINKS), replace=False))
    row = {"size": size, "shard": shard, "levels": levels, "members": parts, "vectors": vectors.tobytes(), "ids": ids.astype(np.int64).tobytes(), "ends": ends.astype(np.int64).tobytes()}
    schema = pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("levels", pa.list_(pa.binary())), ("members", pa.list_(pa.binary())), ("vectors", pa.binary()), ("ids", pa.binary()), ("ends", pa.binary())])
    return pa.Table.from_pylist([row], schema=schema)


def _walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` nearest places that a walk from ``entry`` finds, nearest first, then -1."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    near = lambda places: np.where(places >= 0, np.einsum("qmd,qd->qm", vectors[places], queries), -np.inf)
    seen = np.zeros((len(queries), n + 1), bool)  # the last place stands for none
    seen[:, n] = True
    seen[rows, entry] = True
    seen[:, n] = True
    places, scores = entry, near(entry)
    fresh = places >= 0
    while fresh.any():
        pick = np.argsort(-np.where(fresh, scores, -np.inf), axis=1, kind="stable")[:, :STEP]
        live = np.take_along_axis(fresh, pick, 1)
        np.put_along_axis(fresh, pick, False, 1)
        found = np.where(live[:, :, None], links[np.take_along_axis(places, pick, 1)], -1).reshape(len(queries), -1)
        found = np.where(seen[rows, found], -1, found)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[rows, found] = True
        places, scores = np.hstack([places, found]), np.hstack([scores, near(found)])
        fresh = np.hstack([fresh, found >= 0])
        best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        places, scores, fresh = (np.take_along_axis(x, best, 1) for x in (places, scores, fresh))
    return places


def _search(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not index.num_rows or not queries.num_rows:
            return none
        row = index.to_pylist()[0]
        size = row["size"]
        exact = np.frombuffer(row["vectors"], np.float64).reshape(-1, size)
        ids, ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64)
        vectors = exact.astype(np.float32)
        members = [np.frombuffer(m, np.int32) for m in row["members"]]
        graphs = [np.frombuffer(g, np.int32).reshape(len(m), -1) for g, m in zip(row["levels"], members, strict=True)]
        asked, query_ids = np.array(queries.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, size), queries.column("vec_id").to_numpy()
        out = [none]
        for a in range(0, len(asked), QUERIES_AT_ONCE):
            own = asked[a : a + QUERIES_AT_ONCE]
            entry = np.tile(np.arange(len(members[-1]), dtype=np.int32), (len(own), 1))
            for level in range(len(graphs) - 1, -1, -1):
                places = _walk(own.astype(np.float32), vectors[members[level]], graphs[level], entry, max(BEAM, k + 1) if level == 0 else LINKS)
                if level:  # the same vectors' places in the level below
                    entry = np.where(places >= 0, np.searchsorted(members[level - 1], members[level][places]), -1).astype(np.int32)
            for q, found, query_id in zip(own, places, query_ids[a : a + QUERIES_AT_ONCE].tolist(), strict=True):
                found = found[found >= 0]
                scores = (exact[found] * q).sum(axis=1)
                begins = np.where(found > 0, ends[found - 1], 0)
                hits = [(-s, i) for s, b, e in zip(scores.tolist(), begins.tolist(), ends[found].tolist(), strict=True) for i in ids[b : min(e, b + k + 1)].tolist() if i != query_id]
                hits = sorted(hits)[:k]
                out.append(pa.table({"query_id": pa.array([query_id] * len(hits), pa.int64()), "vec_id": pa.array([i for _, i in hits], pa.int64()), "score": pa.array([-s for s, _ in hits], pa.float64())}))
        return pa.concat_tables(out)

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``size`` of the rows with an id and a finite vector other than zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col("embedding").cast("array<double>")
    table = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.size("embedding").alias("size"))
    return table.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Index the rows of ``usable_vectors``: one row for each shard. Vectors of different sizes are in different shards."""
    shards = max(1, -(-vectors.count() // shard_vectors))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("size", "shard").applyInArrow(_build, _INDEX), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, part_queries: int = 4096) -> DataFrame:
    """The ``k`` vectors found with the largest inner product with each query, in double precision.

    Args:
        index: From ``build_index``.
        queries: From ``usable_vectors``. A query doesn't find its own ``vec_id``, nor vectors of another size.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    """
    parts = max(1, -(-queries.count() // part_queries))
    shards = index.select(F.col("size"), F.col("shard").alias("asks"))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")).join(shards, "size")
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = spread.groupBy("size", "shard", "part").cogroup(asked.groupBy("size", "asks", "part")).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
