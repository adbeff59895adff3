"""Approximate nearest neighbours by cosine, from navigable small-world graphs.

Vectors are dealt into shards of some ten thousand.  Each shard holds a
hierarchical graph as flat neighbour arrays: every node links to near nodes in
different directions, and each higher layer keeps about one node in sixteen.
A search walks the layers from the top with a beam of candidates, and the
shards' results are merged.  Shards are small, so a graph is built in bulk from
exact neighbours within the shard instead of one insertion at a time.

Equal vectors are one node, which stands for the smallest of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from cardsentry.session import materialize

SHARD_ROWS = 32_768
GROUP_ROWS = 16_384  # queries that one task takes to a shard
BLOCK_ROWS = 512
LINKS = 16
CANDIDATES = 48
BEAM = 96

# A vector divided by its largest component, in steps of 2 ** -40, so that rounding does not tell parallel vectors apart.
DIRECTION = "transform(vector, x -> cast(floor(x / array_max(transform(vector, y -> abs(y))) * 1099511627776 + 0.5) as bigint))"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, first by their largest component, so that none over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour array of one layer: near nodes first that are nearer to the node than to each other."""
    n, width = len(vectors), min(CANDIDATES, len(vectors) - 1)
    out = np.full((n, links), -1, np.int32)
    for start in range(0, n if width else 0, 256):
        near = vectors[start : start + 256] @ vectors.T
        rows = np.arange(len(near))
        near[rows, rows + start] = -np.inf
        items = np.argpartition(-near, width - 1, axis=1)[:, :width]
        closeness = np.take_along_axis(near, items, 1)
        by = np.argsort(-closeness, axis=1)
        items, closeness = np.take_along_axis(items, by, 1), np.take_along_axis(closeness, by, 1)
        between = np.einsum("nad,nbd->nab", vectors[items], vectors[items])
        covered, kept = np.full(closeness.shape, -np.inf, np.float32), np.zeros(closeness.shape, bool)
        for c in range(width):
            kept[:, c] = covered[:, c] < closeness[:, c]
            covered = np.where(kept[:, c, None], np.maximum(covered, between[:, c]), covered)
        by = np.argsort(~kept, axis=1, kind="stable")[:, :links]
        out[start : start + 256, : by.shape[1]] = np.take_along_axis(items, by, 1)
    return out


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flat neighbour array of all layers, one row per node and layer, and the layers' sizes.

    Nodes are in order of their top layer, highest first, so layer ``l`` holds
    the first ``sizes[l]`` nodes.  The order of the vectors must be random.
    """
    vectors, sizes = unit(vectors).astype(np.float32), [len(vectors)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers = [_layer(vectors[:n], 2 * LINKS) for n in sizes]
    for links in layers:  # links lead both ways, as far as there is room
        back = [[] for _ in links]
        for a, b in zip(*np.nonzero(links[:, : LINKS] >= 0), strict=True):
            back[links[a, b]].append(a)
        for node, sources in enumerate(back):
            new = [x for x in sources if x not in links[node]][:LINKS]
            if new:
                links[node, -len(new) :] = new
    return np.concatenate(layers), np.array(sizes)


def search_graph(vectors: np.ndarray, links: np.ndarray, sizes: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For every query about ``k`` nearest nodes, nearest first; -1 fills up."""
    vectors, queries = unit(vectors).astype(np.float32), unit(queries).astype(np.float32)
    rows, beam = np.arange(len(queries))[:, None], max(BEAM, 2 * k)
    items = np.tile(np.arange(sizes[-1]), (len(queries), 1))
    starts = np.cumsum(sizes) - sizes
    for layer in range(len(sizes) - 1, -1, -1):
        graph = links[starts[layer] : starts[layer] + sizes[layer]]
        seen = np.zeros((len(queries), sizes[layer] + 1), bool)  # the last column is for -1
        seen[:, -1] = True
        np.put_along_axis(seen, items, True, 1)
        near = np.where(items >= 0, np.einsum("qbd,qd->qb", vectors[items], queries), -np.inf)
        done = items < 0
        while not done.all():
            # The four best candidates not yet looked at show their neighbours.
            pick = np.argsort(np.where(done, np.inf, -near), axis=1)[:, :4]
            fresh = ~np.take_along_axis(done, pick, 1)
            np.put_along_axis(done, pick, True, 1)
            new = np.where(fresh[:, :, None], graph[np.take_along_axis(items, pick, 1)], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new = np.where(seen[rows, new], -1, new)
            seen[rows, new] = True
            found = np.where(new >= 0, np.einsum("qbd,qd->qb", vectors[new], queries), -np.inf)
            items, near, done = np.hstack([items, new]), np.hstack([near, found]), np.hstack([done, new < 0])
            if items.shape[1] > beam:
                by = np.argsort(-near, axis=1)[:, :beam]
                items, near, done = (np.take_along_axis(x, by, 1) for x in (items, near, done))
            items = np.where(np.isneginf(near), -1, items)
        by = np.argsort(-near, axis=1)
        items = np.take_along_axis(items, by, 1)
    return items[:, :k]


def valid_vectors(table: DataFrame, id: str, vector: str) -> DataFrame:
    """``id, vector`` without vectors that are null, zero or hold a null or non-finite component."""
    cast = table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    return cast.filter(f"id is not null and {finite} and exists(vector, x -> x <> 0)")


def build_index(vectors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """One row per shard of ``(id, vector)``: its vectors, ids and graph; and the number of shards.

    Vectors of one direction are equally near to everything and share a node.
    It keeps their ``k + 1`` smallest ids: no search for ``k`` neighbours can
    return more.
    """
    order = Window.partitionBy("direction").orderBy("id")
    distinct = vectors.withColumn("direction", F.expr(DIRECTION)).distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
    shards = max(1, round(vectors.count() / SHARD_ROWS))
    dealt = distinct.select("id", "vector", "direction", "n", F.size("vector").alias("dim"), F.pmod(F.xxhash64("direction"), F.lit(shards)).cast("int").alias("shard"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.array(rows["vector"].tolist(), np.float64)
        _, first, node = np.unique(np.array(rows["direction"].tolist()), axis=0, return_index=True, return_inverse=True)
        nodes = matrix[first]
        place = np.random.default_rng(len(nodes)).permutation(len(nodes))
        ids = np.full((len(nodes), k + 1), -1, np.int64)
        has = np.zeros((len(nodes), k + 1), bool)
        ids[place[node], rows["n"] - 1], has[place[node], rows["n"] - 1] = rows["id"], True
        nodes = nodes[np.argsort(place)]
        links, sizes = build_graph(nodes)
        parts = {"nodes": nodes, "ids": ids, "has": has, "links": links, "sizes": sizes}
        return pd.DataFrame([{"shard": rows["shard"][0], "dim": rows["dim"][0]} | {name: x.tobytes() for name, x in parts.items()}])

    schema = "shard int, dim int, nodes binary, ids binary, has binary, links binary, sizes binary"
    return materialize(dealt.groupBy("dim", "shard").applyInPandas(build, schema), "graphs"), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``, its own id left out.

    Returns ``query_id, rank, vec_id, score``: the cosine of the original
    vectors in double precision, ties to the smaller id.  Vectors that are
    null, zero or hold null or non-finite components take no part, and vectors
    are only compared with those of their own length.
    """
    index, shards = build_index(valid_vectors(vectors, id, vector), k)
    wanted = valid_vectors(queries, id, vector).distinct()
    groups = max(1, round(wanted.count() / GROUP_ROWS))
    spread = wanted.select("*", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))
    visits = spread.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(asked_rows: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], np.float64)})]
        for row in graph.itertuples() if len(asked_rows) else ():
            nodes = np.frombuffer(row.nodes).reshape(-1, row.dim)
            ids, has = np.frombuffer(row.ids, np.int64).reshape(-1, k + 1), np.frombuffer(row.has, bool).reshape(-1, k + 1)
            links, sizes = np.frombuffer(row.links, np.int32).reshape(-1, 2 * LINKS), np.frombuffer(row.sizes, np.int64)
            units = unit(nodes)
            for start in range(0, len(asked_rows), BLOCK_ROWS):
                block = asked_rows.iloc[start : start + BLOCK_ROWS]
                own, asked = block["id"].to_numpy(np.int64), np.array(block["vector"].tolist(), np.float64)
                found = search_graph(nodes, links, sizes, asked, k + 1)
                score = np.einsum("qbd,qd->qb", units[found], unit(asked))
                keep = (found >= 0)[:, :, None] & has[found] & (ids[found] != own[:, None, None])
                q, at, _ = np.nonzero(keep)
                rows = pd.DataFrame({"query_id": own[q], "vec_id": ids[found][keep], "score": np.clip(score[q, at], -1, 1)})
                parts.append(rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(parts)

    # Each shard meets its queries in a grouped task: a join could send the queries, once for every shard, to all machines.
    keys = ["dim", "shard", "part"]
    found = visits.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
