"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size that few
edges cross, and a small softmax classifier learns to tell a vector's part from
the vector. It then routes every row to its most probable part, and every query to
several, where all rows are compared exactly. Nearness is the largest inner
product.

Parts are searched in blocks of bounded size, so a part that holds a third of all
rows (many copies of one vector, say) spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of each vector's ``k`` nearest others in the sample."""
    out = np.empty((len(vectors), k), np.int64)
    for a in range(0, len(vectors), 1024):
        near = vectors[a : a + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a : a + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 30, seed: int = 1) -> np.ndarray:
    """A part for each vertex: equal sizes (within 5 %), with neighbours kept together.

    Parts first grow along edges from one vertex each; then vertices move, in random
    order, to the part that holds most of their neighbours and still has room.
    """
    n, rng = len(graph), np.random.default_rng(seed)
    room = int(np.ceil(1.05 * n / parts))
    links: list[list[int]] = [row.tolist() for row in graph]
    for v, row in enumerate(graph.tolist()):
        for u in row:
            links[u].append(v)
    part, size = np.full(n, -1), np.zeros(parts, np.int64)
    waiting = rng.permutation(n).tolist()
    for p in range(parts):
        goal, queue = -(-n // parts), []
        while size[p] < goal and (queue or waiting):
            v = queue.pop(0) if queue else waiting.pop()
            if part[v] < 0:
                part[v] = p
                size[p] += 1
                queue.extend(u for u in links[v] if part[u] < 0)
    for _ in range(rounds):
        moved = 0
        for v in rng.permutation(n).tolist():
            votes = np.bincount(part[links[v]], minlength=parts)
            votes[(size >= room) & (np.arange(parts) != part[v])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[v]]:
                size[part[v]] -= 1
                size[best] += 1
                part[v] = best
                moved += 1
        if moved < n // 200:
            break
    return part


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 400) -> np.ndarray:
    """Softmax weights (one row per dimension, and one for the constant) that predict the part."""
    x = np.c_[vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12), np.ones(len(vectors))]
    y = np.eye(parts)[part]
    w, m, v = np.zeros((x.shape[1], parts)), 0.0, 0.0
    for t in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(1, keepdims=True))
        slope = x.T @ (p / p.sum(1, keepdims=True) - y) / len(x) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.3 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9)
    return w


def _parts_by_chance(vectors: np.ndarray, router: np.ndarray) -> np.ndarray:
    """Each vector's parts, most probable first."""
    x = np.c_[vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12), np.ones(len(vectors))]
    return np.argsort(-(x @ router), axis=1, kind="stable")


def probes_for(recall: float, vectors: np.ndarray, graph: np.ndarray, router: np.ndarray) -> int:
    """How many parts a query must visit to meet the share ``recall`` of its neighbours in the sample."""
    order = _parts_by_chance(vectors, router)
    rank = np.argsort(order, axis=1)  # of each part for each vector
    at = np.take_along_axis(rank, order[graph, 0], axis=1)
    met = np.cumsum(np.bincount(at.ravel(), minlength=router.shape[1])) / at.size
    return int(np.searchsorted(met, recall)) + 1


def _usable(vector: str) -> Column:
    """False for null or zero vectors and for null or non-finite components."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda c: c != 0), F.lit(False))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows other than itself, exactly, ties to smaller ids."""
    x, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["id"].to_numpy()
    out = []
    for a in range(0, len(queries), 256):
        part = queries.iloc[a : a + 256]
        q = np.stack(part["vector"].to_numpy()).astype(np.float64)
        rough = q @ x.T
        own = part["id"].to_numpy()[:, None] == ids[None, :]
        rough[own] = -np.inf
        edge = np.partition(rough, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
        for i, query in enumerate(part["id"]):
            # Matrix products round differently by place; all that could tie are summed anew.
            near = np.flatnonzero((rough[i] >= edge[i] - 1e-9 * (1 + abs(edge[i]))) & ~own[i]) if edge[i] > -np.inf else (
                np.flatnonzero(~own[i])
            )
            exact = np.ascontiguousarray(x[near] * q[i]).sum(axis=1)
            first = np.lexsort((ids[near], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][first], "score": exact[first]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
    parts: int = 16, recall: float = 0.96, fit_rows: int = 8192, block_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds, nearest first.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product
    in double precision; ties go to the smaller id. Every row is indexed; the parts
    are learned from at most ``fit_rows`` rows, chosen by hash. Queries visit as many
    parts as the sample needs to meet the share ``recall`` of its neighbours. Null or
    zero vectors, those with null or non-finite components, and rows without an id take
    no part; a query without candidates gives no rows. All vectors must have one length.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(vector_column) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(fit_rows).select("vector").toArrow().to_pandas()["vector"]
    router, probes = np.zeros((1, 1)), 1
    if len(sample) >= 20 * parts:
        known = np.stack(sample.to_numpy())
        graph = neighbour_graph(known, 10)
        router = fit_router(known, balanced_parts(graph, parts), parts)
        probes = probes_for(recall, known, graph, router)
    many = router.shape[1]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            order = np.zeros((len(batch), 1), np.int64)
            if many > 1:
                order = _parts_by_chance(np.stack(batch["vector"].to_numpy()), router)
            batch["part"] = order[:, 0]
            batch["ask"] = [list(o) if asks else [] for o, asks in zip(order[:, :probes], batch["asks"], strict=True)]
            yield batch[["id", "vector", "part", "ask"]]

    stored = scratch_path(spark, "routed")
    rows.mapInPandas(route, "id long, vector array<double>, part int, ask array<int>").write.parquet(stored)
    routed = spark.read.parquet(stored)
    asked = spark.read.parquet(stored).select("id", "vector", F.explode("ask").alias("part"))
    # Both counts have one row per part.
    blocks = {r["part"]: -(-r["count"] // block_rows) for r in routed.groupBy("part").count().collect()}
    groups = {r["part"]: -(-r["count"] // block_rows) for r in asked.groupBy("part").count().collect()}
    sizes = F.broadcast(spark.createDataFrame(
        [(p, blocks.get(p, 0), groups.get(p, 0)) for p in range(many)], "part int, blocks int, groups int"
    ))
    spread = lambda df, own, other, mine, theirs: (
        df.join(sizes, "part").where(f"{other} > 0")
        .withColumn(mine, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        .withColumn(theirs, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .select("id", "vector", "part", "block", "group")
    )
    candidates = spread(routed, "blocks", "groups", "block", "group")
    queries = spread(asked, "groups", "blocks", "group", "block")

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(x):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(q, x, k)

    keys = ["part", "block", "group"]
    found = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    by = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
