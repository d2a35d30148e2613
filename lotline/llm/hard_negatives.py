"""Hard negatives for contrastive training, by a secondary sort.

For an anchor, rows of its own label are positives and all others negatives. A negative is
hard for a positive if it scores nearly as high. Scored rows are shuffled by anchor and sorted
within partitions by anchor, descending score and id, so a task reads the rows of an anchor in
one pass: each positive opens a window, and the negatives after it fall into the open windows.
Only the open windows are held in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.llm.storage import stored
from lotline.llm.vector_blocks import MISSING, is_whole, longs, one_per_id, packed, paired, same_width, vectors

# A component x counts as the whole number floor(SCALE * x).
SCALE = 256

_LONG = np.iinfo(np.int64)


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers, as longs.

    Products beyond 64 bits count as the nearest long.
    """
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), -_LONG.max, _LONG.max).astype(np.int64)


def _scored(pair: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and labels of both blocks of a pair, candidates by ascending id, and their scores."""
    anchors, ids = longs(pair["query_vec_id"]), longs(pair["vec_id"])
    a, b = same_width(vectors(pair["query_embedding"], len(anchors)), vectors(pair["embedding"], len(ids)))
    order = np.argsort(ids)
    scores = integer_products(np.floor(SCALE * a), np.floor(SCALE * b)[order])
    return anchors, longs(pair["query_label"]), ids[order], longs(pair["label"])[order], scores


def _pairs(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _rows(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*parts)] or [np.empty(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _best_positives(n_positives: int):
    """The first positives of each anchor within each block."""

    def run(batches):
        for pair in _pairs(batches):
            anchors, own, ids, labels, scores = _scored(pair)
            parts = []
            for anchor, label, score in zip(anchors, own, scores):
                same = np.flatnonzero((labels == label) & (ids != anchor))
                first = same[np.argsort(-score[same], kind="stable")[:n_positives]]
                parts.append((np.full(len(first), anchor), score[first], ids[first]))
            yield _rows(parts, ["anchor_id", "score", "vec_id"])

    return run


def _near_negatives(n_negatives: int, least_percent: int):
    """What each block adds to the windows of each anchor: the first negatives of each window."""

    def run(batches):
        for pair in _pairs(batches):
            anchors, own, ids, labels, scores = _scored(pair)
            opened = longs(pair["query_opened"]).reshape(len(anchors), -1)
            parts = []
            for anchor, label, score, tops in zip(anchors, own, scores, opened):
                other = np.flatnonzero(labels != label)
                other = other[np.argsort(-score[other], kind="stable")]
                falling = -score[other]
                taken = [other[:0]]
                for top in tops[tops != MISSING].tolist():
                    begin = np.searchsorted(falling, -top)
                    window = other[begin : begin + n_negatives]
                    taken.append(window[[100 * s >= least_percent * top for s in score[window].tolist()]])
                taken = np.unique(np.concatenate(taken))
                parts.append((np.full(len(taken), anchor), score[taken], ids[taken]))
            yield _rows(parts, ["anchor_id", "score", "vec_id"])

    return run


def _emitted(n_negatives: int, least_percent: int):
    """Reads sorted rows, opens a window at each positive, and emits the negatives of each window."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def run(batches):
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, score, negative, vec_id in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "vec_id"))):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive, top, n = window
                    if n < n_negatives and 100 * score >= least_percent * top:
                        window[2] += 1
                        found.append((anchor, positive, n + 1, vec_id, top, score))
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names)

    return run


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The first hard negatives for the first positives of each anchor.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses the anchors. A
    score is the inner product of two vectors in whole numbers, each component ``x`` taken as
    ``floor(256 * x)``. Higher scores come first, and of equal ones the smaller id. A negative
    is hard if it scores no more than the positive and at least ``least_percent`` of it.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; rank
    counts from 1. Rows without an id or a label, and vectors that are NULL, empty or not
    finite throughout, take no part. Of rows with equal ids, the one with the least label and
    vector counts. A shorter vector counts as ending in zeros.

    The positives are found first. From each block of rows an anchor then takes only the
    negatives that could be the first of a window, so no anchor ever gathers all its pairs.
    """
    whole = rows.where(is_whole(F.col("embedding")) & F.col("label").isNotNull())
    kept = one_per_id(
        whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    )
    candidates = packed(kept.select("vec_id", "label", "embedding"), "embedding")
    anchors = kept.where("is_anchor").select("vec_id", "label", "embedding")
    scored = "anchor_id long, score long, vec_id long"
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = paired(packed(anchors, "embedding"), candidates).mapInArrow(_best_positives(n_positives), scored)
    positives = stored(positives.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n_positives).drop("place"), "positives")
    opened = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("opened"))
    negatives = paired(packed(anchors.join(opened, "vec_id"), "embedding"), candidates).mapInArrow(_near_negatives(n_negatives, least_percent), scored)
    # At equal scores the positive comes first, as its window takes in negatives that score the same.
    keyed = positives.withColumn("negative", F.lit(False)).union(negatives.withColumn("negative", F.lit(True)))
    ordered = keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return ordered.mapInArrow(
        _emitted(n_negatives, least_percent),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
