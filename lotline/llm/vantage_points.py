"""Nearest neighbours by inner product, with a vantage-point tree for each shard of vectors.

A node of the tree splits its vectors at the median of their distance to a vantage point. A
search goes down the nearer side first. By the triangle inequality it may leave out a side
whose distances cannot come within that of the worst neighbour found so far. A factor below one
shrinks that reach and so leaves out more; factor one gives the exact result.

Inner products become distances by one more component, which gives all vectors of a shard the
same length. The nearest vector is then the one with the largest inner product.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.llm.storage import stored
from lotline.llm.vector_blocks import is_whole, longs, one_per_id, packed, paired, same_width, vectors

# Numbers in the vectors of a shard, 8 bytes each, and vectors in a leaf of its tree.
SHARD_VALUES = 1 << 19
LEAF = 64

# Share of the exact reach within which a search looks for neighbours. Vectors of one length
# lose almost none; very tight clusters of unequal lengths need more.
REACH = 0.7


class VantageTree:
    """The different vectors of a shard, with the ids that share each, and their tree.

    Nodes are numbered as in a heap. The vectors of a node lie together in ``order``.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        ids, rows = ids[by_id], np.ascontiguousarray(rows[by_id] + 0.0)
        _, first, group = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
        # Vectors are numbered by their least id, so that of equal scores the smaller number comes first.
        number = np.empty(len(first), np.int64)
        number[np.argsort(first)] = np.arange(len(first))
        group = number[group]
        self.ids = ids[np.argsort(group, kind="stable")]
        self.starts = np.searchsorted(np.sort(group), np.arange(len(first) + 1))
        self.rows = rows[np.sort(first)]
        squares = (self.rows**2).sum(1)
        self.length = float(np.sqrt(squares.max(initial=0)))
        self.points = np.column_stack([self.rows, np.sqrt(np.maximum(0, self.length**2 - squares))])
        self.order = np.arange(len(self.rows))
        self.vantage: dict[int, int] = {}
        self.bounds: dict[int, tuple[float, float, float, float]] = {}
        self._split(0, 0, len(self.rows))

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self), 5)

    @classmethod
    def from_bytes(cls, state) -> VantageTree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(state))
        return tree

    def _split(self, node: int, low: int, high: int) -> None:
        if high - low <= LEAF:
            return
        members = self.order[low:high]
        around = ((self.points[members] - self.points[members].mean(0)) ** 2).sum(1)
        vantage = members[around.argmax()]
        away = np.sqrt(((self.points[members] - self.points[vantage]) ** 2).sum(1))
        middle = (high - low) // 2
        halves = np.argpartition(away, middle)
        self.order[low:high], away = members[halves], away[halves]
        self.vantage[node] = int(vantage)
        self.bounds[node] = (away[:middle].min(), away[:middle].max(), away[middle:].min(), away[middle:].max())
        self._split(2 * node + 1, low, low + middle)
        self._split(2 * node + 2, low + middle, high)


class _Search:
    """The ``size`` best vectors of a tree for each query of a block."""

    def __init__(self, tree: VantageTree, queries: np.ndarray, size: int, reach: float):
        self.tree, self.reach, self.queries = tree, reach, queries
        lengths = np.sqrt((queries**2).sum(1))
        self.scale = tree.length / np.where(lengths > 0, lengths, 1)
        self.scores = np.full((len(queries), size), -np.inf)
        self.found = np.full((len(queries), size), len(tree.rows))
        # Rounding must not leave out a vector that lies right at the limit.
        self.slack = 1e-6 * tree.length
        self._visit(0, 0, len(tree.rows), np.arange(len(queries)))

    def _distance(self, active: np.ndarray, product: np.ndarray) -> np.ndarray:
        """Distance between queries, brought to the length of the vectors, and what they have the product with."""
        return np.sqrt(np.maximum(0, 2 * self.tree.length**2 - 2 * self.scale[active] * product))

    def _visit(self, node: int, low: int, high: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if node not in self.tree.vantage:
            return self._compare(self.tree.order[low:high], active)
        inner_least, inner_most, outer_least, outer_most = self.tree.bounds[node]
        away = self._distance(active, self.queries[active] @ self.tree.rows[self.tree.vantage[node]])
        middle = low + (high - low) // 2
        inner = (2 * node + 1, low, middle, np.maximum(away - inner_most, inner_least - away))
        outer = (2 * node + 2, middle, high, np.maximum(away - outer_most, outer_least - away))
        near_inner = inner[3] <= outer[3]
        for sides in ((near_inner, inner), (~near_inner, outer)), ((near_inner, outer), (~near_inner, inner)):
            for which, (child, begin, end, gap) in sides:
                limit = self.reach * self._distance(active, self.scores[active, -1]) + self.slack
                self._visit(child, begin, end, active[which & (gap <= limit)])

    def _compare(self, members: np.ndarray, active: np.ndarray) -> None:
        scores = self.queries[active] @ self.tree.rows[members].T
        better = scores.max(1) >= self.scores[active, -1]
        active, scores = active[better], scores[better]
        scores = np.concatenate([self.scores[active], scores], 1)
        found = np.concatenate([self.found[active], np.broadcast_to(members, (len(active), len(members)))], 1)
        best = np.lexsort((found, -scores))[:, : self.scores.shape[1]]
        self.scores[active], self.found[active] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)


def nearest_in_shard(tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, id and score of the ``k`` nearest rows of a shard for each query but the query itself."""
    found = _Search(tree, queries, k + 1, reach).found
    query, column = np.nonzero(found < len(tree.rows))
    vector = found[query, column]
    # Summed in order of the components, so that a pair has one score wherever it is computed.
    scores = np.zeros(len(query))
    for own, other in zip(queries.T, tree.rows.T):
        scores += own[query] * other[vector]
    # Of rows that share a vector, the first few by id can be among the nearest.
    n = np.minimum(tree.starts[vector + 1] - tree.starts[vector], k + 1)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    ids = tree.ids[np.repeat(tree.starts[vector], n) + place]
    query, scores = np.repeat(query, n), np.repeat(scores, n)
    others = ids != query_ids[query]
    query, ids, scores = query[others], ids[others], scores[others]
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[rank < k]], ids[rank < k], scores[rank < k]


def _usable(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    return rows.where(is_whole(vector) & F.exists(vector, lambda x: x != 0)).withColumns(
        {"vec_id": F.col("vec_id").cast("long"), "embedding": vector.cast("array<double>")}
    )


def vantage_index(rows: DataFrame) -> DataFrame:
    """The vectors of ``rows`` (``vec_id``, ``embedding``) in shards, each with its tree, on shared storage."""

    def run(batches):
        for batch in batches:
            for ids, vector in zip(batch.column("vec_id"), batch.column("embedding")):
                ids = longs(ids)
                yield pa.RecordBatch.from_arrays([pa.array([VantageTree(ids, vectors(vector, len(ids))).to_bytes()], pa.binary())], ["tree"])

    return stored(packed(rows, "embedding", SHARD_VALUES).mapInArrow(run, "tree binary"), "vantage-index")


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, reach: float = REACH) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the queries. The nearest
    comes first, with rank 1, and of equal scores the smaller id. Every other row is a
    candidate; a query with fewer gets them all. ``reach`` 1 gives the exact result; smaller
    ones search less of each tree and may miss neighbours.

    Rows without an id and vectors that are NULL, empty, zero or not finite throughout take no
    part. Of rows with equal ids, the one with the least vector counts. A shorter vector counts
    as ending in zeros.
    """
    kept = one_per_id(_usable(rows).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")))
    index = vantage_index(kept.select("vec_id", "embedding"))
    queries = packed(kept.where("is_query").select("vec_id", "embedding"), "embedding")

    def run(batches):
        for batch in batches:
            for ids, vector, tree in zip(*(batch.column(c) for c in ("query_vec_id", "query_embedding", "tree"))):
                ids, tree = longs(ids), VantageTree.from_bytes(tree.as_buffer())
                own, tree.rows = same_width(vectors(vector, len(ids)), tree.rows)
                columns = nearest_in_shard(tree, ids, own, k, reach)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = paired(queries, index).mapInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
