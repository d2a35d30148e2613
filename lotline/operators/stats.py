"""Exact order statistics that never funnel a group through one task.

``exact_quantiles`` computes linearly interpolated quantiles (the rule of ``describe``
and ``median``): for sorted values x[0..n-1] and fraction q, h = (n - 1) q and the
result is x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]).

Spark's ``percentile`` merges one map of distinct values per group in a single task.
Here the work is spread out instead:

1. values are counted per (group, value), with map-side partial aggregation;
2. each distinct value gets an order-preserving bucket derived from the value alone
   (sign, then ``floor(log2 |v| * levels)``), so a hot group is cut into many buckets;
3. bucket totals (a table of at most one row per occupied bucket) give each bucket's
   offset within its group, and a running count inside each bucket gives each
   distinct value its interval of ranks;
4. only the values whose interval holds a wanted rank survive, and a final
   aggregation per group interpolates.

NULL and NaN values are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.joins import join_null_safe
from lotline.operators.materialize import checkpointed

# Buckets per doubling of magnitude: each bucket spans about 1.1 % of its values' size.
LEVELS_PER_OCTAVE = 64


def _bucket_columns(v: F.Column, levels: int) -> tuple[F.Column, F.Column]:
    sign = F.when(v > 0, 1).when(v < 0, -1).otherwise(0)
    mag = F.least(F.greatest(F.log2(F.abs(v)), F.lit(-1100.0)), F.lit(1100.0))
    level = F.when(v == 0, F.lit(0)).otherwise(F.floor(mag * levels))
    return sign, F.when(v < 0, -level).otherwise(level)


def value_counts_by(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, ``_v``, ``_c``): rows per distinct non-null, non-NaN value of each group.

    This is the only pass over the rows that the exact statistics need; with map-side
    partial aggregation a hot group or value costs one row per task.
    """
    v = F.col(value).cast("double")
    base = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    return base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict[str, float],
    levels_per_octave: int = LEVELS_PER_OCTAVE,
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null, non-NaN values) and one double column per fraction.

    ``fractions`` maps output column names to fractions in [0, 1]. Groups with no
    value are absent; join to the group list to keep them.
    """
    return quantiles_from_counts(value_counts_by(df, keys, value), keys, fractions, levels_per_octave)


def quantiles_from_counts(
    counts: DataFrame,
    keys: list[str],
    fractions: dict[str, float],
    levels_per_octave: int = LEVELS_PER_OCTAVE,
) -> DataFrame:
    """:func:`exact_quantiles` from the output of :func:`value_counts_by`."""
    counts = counts.withColumn("_v", F.col("_v").cast("double"))
    sign, level = _bucket_columns(F.col("_v"), levels_per_octave)
    counts = counts.withColumn("_s", sign).withColumn("_l", level)

    in_bucket = (
        Window.partitionBy(*keys, "_s", "_l").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counts.withColumn("_cum", F.sum("_c").over(in_bucket))
    # Bucket totals reuse the running counts' partitioning: no further shuffle of values.
    bucket_tot = ranked.groupBy(*keys, "_s", "_l").agg(F.max("_cum").alias("_bc"))
    in_group = Window.partitionBy(*keys).orderBy("_s", "_l").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_off = bucket_tot.select(
        *keys,
        "_s",
        "_l",
        (F.sum("_bc").over(in_group) - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    ranked = join_null_safe(ranked, bucket_off, [*keys, "_s", "_l"])
    start = F.col("_off") + F.col("_cum") - F.col("_c")
    end = F.col("_off") + F.col("_cum") - 1

    hits = []
    wanted = []
    for name, q in fractions.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("_n") - 1)
        lo_hit = (start <= lo) & (lo <= end)
        hi_hit = (start <= hi) & (hi <= end)
        hits += [lo_hit, hi_hit]
        wanted += [
            F.max(F.when(lo_hit, F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when(hi_hit, F.col("_v"))).alias(f"_{name}_hi"),
            F.max(h - lo).alias(f"_{name}_t"),
        ]
    any_hit = hits[0]
    for hit in hits[1:]:
        any_hit = any_hit | hit
    picked = ranked.where(any_hit).groupBy(*keys).agg(F.max("_n").alias("n"), *wanted)
    out = [*keys, "n"]
    for name in fractions:
        lo_v, hi_v, t = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_t")
        out.append(F.when(t == 0, lo_v).otherwise(lo_v + t * (hi_v - lo_v)).alias(name))
    return picked.select(*out)


def summary_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max per group from value counts.

    The deviation uses two passes over the (small) distinct-value table: the mean
    first, then the weighted sum of squared differences from it, which keeps full
    precision when the spread is small next to the mean. NULL with fewer than two
    values.
    """
    counts = counts.withColumn("_v", F.col("_v").cast("double"))
    first = counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    with_mean = join_null_safe(counts, first.select(*keys, F.col("mean").alias("_mean")), keys)
    spread = with_mean.groupBy(*keys).agg(F.sum(F.col("_c") * (F.col("_v") - F.col("_mean")) ** 2).alias("_m2"))
    out = join_null_safe(first, spread, keys)
    stddev = F.when(F.col("n") >= 2, F.sqrt(F.col("_m2") / (F.col("n") - 1)))
    return out.select(*keys, "n", "mean", stddev.alias("stddev"), "min", "max")


def ordinal_within(df: DataFrame, group_cols: list[str], order_col: str, name: str = "ordinal") -> DataFrame:
    """Adds the 1-based position of each row by ``order_col`` within ``group_cols``.

    Rows are range-partitioned and sorted once and checkpointed to the session's
    checkpoint folder, so partition numbers stay fixed. Per (partition, group) row
    counts - at most one row per partition boundary and group - give each partition's
    starting offset; positions then follow from each row's place in its partition.
    ``order_col`` must not tie within a group.
    """
    ordered = (
        df.repartitionByRange(*group_cols, order_col)
        .sortWithinPartitions(*group_cols, order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ordered = checkpointed(ordered)
    per_part = ordered.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_pc"), F.min("_row").alias("_first_row")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *group_cols, "_part", "_first_row", F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off")
    )
    joined = join_null_safe(ordered, offsets, [*group_cols, "_part"])
    position = (F.col("_off") + (F.col("_row") - F.col("_first_row")) + 1).cast("int")
    return joined.withColumn(name, position).drop("_part", "_row", "_first_row", "_off")


def numeric_summary(long_df: DataFrame, keys: list[str], value: str = "v") -> DataFrame:
    """count, mean, sample standard deviation, min and max of ``value`` per group, as doubles.

    NULL and NaN are skipped; the standard deviation is NULL with fewer than two values.
    """
    v = F.col(value).cast("double")
    clean = long_df.select(*keys, F.when(~F.isnan(v), v).alias("_v"))
    return clean.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
