"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.storage import stored, together


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour of a node (only the larger ones, or only the smaller ones and
    the node itself) to the node's smallest neighbour."""
    around = _both_ways(links)
    if not larger:
        around = around.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    # For a broadcast, Spark's driver would build a table in its own memory in every round.
    moved = around.join(least.hint("merge"), "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        # The node itself comes along with its smallest neighbour.
        own = F.when(F.col("b") == F.col("least"), F.struct("a", F.col("least").alias("b")))
        moved = moved.select(F.inline(F.array_compact(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), own))))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``, in any order and with repeats. Rounds of
    alternating star contractions turn every component into a star around its smallest
    node; their number grows with the logarithm of the longest path, and each round is
    stored, so the plan does not grow. Nodes without links do not appear.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # Every node hangs on one smaller node, and no such node hangs on another: stars.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        links = stored(_star(_star(together(links, now[0]), larger=True), larger=False), "links")
