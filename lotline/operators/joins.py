"""Join helpers: a size-checked broadcast and NULL-safe equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def broadcast_checked(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows.

    The side is counted first, so the broadcast is decided on its real size, not on an
    estimate. Beyond the bound it is returned unmarked and the join shuffles; adaptive
    execution then splits skewed partitions of the other side. Counting evaluates the
    side once more, so a side that is costly to compute should be materialised first
    (:func:`lotline.operators.materialize.checkpointed`).
    """
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])
