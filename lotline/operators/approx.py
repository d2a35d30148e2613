"""Approximate summaries for inputs too large for exact answers.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile sketch per group) and
distinct counts use HyperLogLog++; both have bounded state per group whatever the
group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.stats import numeric_summary

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 1000


def approx_quantiles_by(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Exact row count ``n`` and approximate quantiles (values that occur) per group."""
    names = list(fractions)
    qs = F.percentile_approx(value, [fractions[n] for n in names], QUANTILE_ACCURACY)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct ``value`` per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.col(value), rsd).alias("approx_models"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counting per key with map-side partial aggregation is exact and as cheap as a
    sketch: each task sends one row per key it saw, and only keys above the share
    survive. The total adds up the same counts, so the rows are scanned once.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_n"))
    total = counts.agg(F.sum("approx_n")).scalar()
    return counts.where(F.col("approx_n") >= F.lit(min_share) * total)


def approx_describe(long_df: DataFrame, names: list[str]) -> DataFrame:
    """Exact count, mean, stddev, min and max with approximate quartiles per column."""
    stats = numeric_summary(long_df, ["column_name"])
    clean = long_df.where(F.col("v").isNotNull() & ~F.isnan("v"))
    q = clean.groupBy("column_name").agg(F.percentile_approx("v", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"))
    spark = long_df.sparkSession
    # One row per listed column: the size is fixed by the column list.
    cols = F.broadcast(spark.createDataFrame([(c,) for c in names], "column_name string"))
    return (
        cols.join(stats, "column_name", "left")
        .join(q, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
            "mean",
            "stddev",
            "min",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            "max",
        )
    )
