"""Nearest vectors by inner product with vantage-point trees.

Vectors are dealt to shards, and each shard builds a vantage-point tree: a node
splits its vectors at the median distance from one of them. A search skips a
half that the triangle inequality shows to be too far. The bound is multiplied
by ``factor``: 1 keeps the search exact, more skips halves that are only
probably too far.

Inner products become distances by one more coordinate, which gives all vectors
the same length: then the nearest point has the largest inner product.

Queries come in blocks, and each task searches one shard for one block, so no
task's memory grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
SLACK = 1e-9  # relative room for rounding when bounds are compared


class VantageTree:
    """Points of equal length; rows are found again by their index."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.nodes: list[tuple] = []
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> int:
        # The first row is the vantage point: rows come in the order of a hash.
        distance = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
        middle = np.median(distance)
        inner = distance <= middle
        if len(rows) <= LEAF or inner.all():  # also where all points are alike
            self.nodes.append((None, rows))
        else:
            near, far = self._build(rows[inner]), self._build(rows[~inner])
            self.nodes.append((rows[0], middle, near, far))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> list[np.ndarray]:
        """Per query the rows that may be among its k nearest, ``own`` left out."""
        bound = np.full(len(queries), np.inf)      # distance of the k-th nearest so far
        nearest = np.full((len(queries), k), np.inf)
        found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in queries]

        def visit(node: int, who: np.ndarray) -> None:
            if not len(who):
                return
            if self.nodes[node][0] is None:
                rows = self.nodes[node][1]
                inner = queries[who] @ self.points[rows].T
                square = (queries[who] ** 2).sum(1)[:, None] + (self.points[rows] ** 2).sum(1) - 2 * inner
                distance = np.sqrt(np.maximum(square, 0))
                distance[rows == own[who][:, None]] = np.inf
                merged = np.concatenate([nearest[who], distance], axis=1)
                nearest[who] = np.partition(merged, k - 1, axis=1)[:, :k]
                bound[who] = nearest[who].max(axis=1)
                close = distance <= (bound[who] * (1 + SLACK) + SLACK)[:, None]
                close &= np.isfinite(distance)
                for i, q in enumerate(who):
                    if close[i].any():
                        found[q].append((rows[close[i]], distance[i, close[i]]))
                return
            vantage, middle, near, far = self.nodes[node]
            distance = np.linalg.norm(queries[who] - self.points[vantage], axis=1)
            inside = distance <= middle
            # Everyone goes to the own half first, then to the other if it may help.
            visit(near, who[inside])
            visit(far, who[~inside])
            gap = np.abs(distance - middle) * factor
            again = gap <= bound[who] * (1 + SLACK) + SLACK
            visit(far, who[inside & again])
            visit(near, who[~inside & again])

        visit(self.root, np.arange(len(queries)))
        kept = []
        for q, parts in enumerate(found):
            rows = np.concatenate([r for r, _ in parts]) if parts else np.zeros(0, np.int64)
            distance = np.concatenate([d for _, d in parts]) if parts else np.zeros(0)
            kept.append(rows[distance <= bound[q] * (1 + SLACK) + SLACK])
        return kept


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, embedding) without vectors that are NULL, zero or not finite throughout."""
    values = F.col(embedding).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(vec_id).alias("vec_id"), values.alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.15,
                    shard_rows: int = 20_000, query_rows: int = 5_000) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest other vectors.

    Both tables are (vec_id, embedding) as from ``usable_vectors``, with one
    length of vector. The score is the inner product in double precision; equal
    scores rank by vec_id. A query never finds rows with its own id. Where fewer
    than k candidates exist, all are returned. Empty tables give no rows.
    """
    size = vectors.agg(F.count(F.lit(1)), F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda s, x: s + x * x))).first()
    shards = max(1, -(-size[0] // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    longest = size[1] or 0.0

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))))

    candidates = dealt(vectors, "shard", shards, "block", blocks)
    asked = dealt(queries, "block", blocks, "shard", shards)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (left, right))
        # A hash order makes trees independent of how rows arrive.
        order = np.lexsort((ids, ids * np.int64(0x9E3779B97F4A7C1 % 2**62)))
        ids, points = ids[order], _matrix(left.column("embedding"))[order]
        asking = _matrix(right.column("embedding"))
        extra = np.sqrt(np.maximum(longest - (points ** 2).sum(1), 0))
        tree = VantageTree(np.column_stack([points, extra]))
        by_id = np.argsort(ids, kind="stable")
        at = np.minimum(np.searchsorted(ids[by_id], query_ids), len(ids) - 1)
        own = np.where(ids[by_id][at] == query_ids, by_id[at], -1)
        near = tree.search(np.column_stack([asking, np.zeros(len(asking))]), own, k, factor)
        out = ([], [], [])
        for query_id, vector, rows in zip(query_ids, asking, near):
            rows = rows[ids[rows] != query_id]
            score = (points[rows] * vector).sum(axis=1)
            best = np.lexsort((ids[rows], -score))[:k]
            for column, values in zip(out, (np.full(len(best), query_id), ids[rows][best], score[best])):
                column.append(values)
        return pa.table([np.concatenate(c) for c in out], schema=schema)

    found = candidates.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")) \
        .applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
