"""Reports over loaded listings: price statistics, bonus exposure, rankings, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import as_bigint, whole_total
from lotline.operators.joins import join_null_safe
from lotline.operators.materialize import checkpointed
from lotline.operators.stats import exact_quantiles, quantiles_from_counts


def price_stats_by_make(enriched: DataFrame) -> DataFrame:
    """Per make: rows, min / max / mean / median price and mean bonus.

    One aggregation per (make, price) carries everything; the rows are read once.
    """
    per_price = checkpointed(
        enriched.groupBy("make", F.col("price").alias("_v")).agg(
            F.count(F.lit(1)).alias("_c"), F.sum("bonus_price").alias("_bonus"), F.count("bonus_price").alias("_nb")
        )
    )
    base = per_price.groupBy("make").agg(
        F.sum("_c").alias("n"),
        F.min("_v").alias("min_price"),
        F.max("_v").alias("max_price"),
        (F.sum(F.col("_v").cast("double") * F.col("_c")) / F.sum("_c")).alias("avg_price"),
        (F.sum("_bonus") / F.sum("_nb")).alias("avg_bonus"),
    )
    med = quantiles_from_counts(per_price.where(F.col("_v").isNotNull()), ["make"], {"median_price": 0.5}).drop("n")
    return join_null_safe(base, med, ["make"], "left").select(
        "make", "n", "min_price", "max_price", "avg_price", "median_price", "avg_bonus"
    )


def price_stats_by_make_year(enriched: DataFrame) -> DataFrame:
    """Per (make, year): rows, mean and median price, mean finite mileage, rows missing volume.

    One aggregation per (make, year, price) carries everything; the rows are read once.
    """
    mileage = F.col("mileage")
    finite = F.when(~F.isnan(mileage) & (F.abs(mileage) != F.lit(float("inf"))), mileage)
    per_price = checkpointed(
        enriched.groupBy("make", "year", F.col("price").alias("_v")).agg(
            F.count(F.lit(1)).alias("_c"),
            F.sum(finite).alias("_mileage"),
            F.count(finite).alias("_nm"),
            F.count_if(F.col("volume").isNull() | F.isnan("volume")).alias("_missing_volume"),
        )
    )
    base = per_price.groupBy("make", "year").agg(
        F.sum("_c").alias("n"),
        (F.sum(F.col("_v").cast("double") * F.col("_c")) / F.sum("_c")).alias("avg_price"),
        (F.sum("_mileage") / F.sum("_nm")).alias("avg_mileage"),
        F.sum("_missing_volume").alias("n_missing_volume"),
    )
    med = quantiles_from_counts(per_price.where(F.col("_v").isNotNull()), ["make", "year"], {"median_price": 0.5}).drop("n")
    return join_null_safe(base, med, ["make", "year"], "left").select(
        "make", "year", "n", "avg_price", "median_price", "avg_mileage", "n_missing_volume"
    )


def bonus_totals_by_drive_unit(enriched: DataFrame) -> DataFrame:
    """Per drive unit: rows, its bonus, total price, total bonus and bonus share of price."""
    return enriched.groupBy("drive_unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("bonus_price").alias("bonus_price"),
        as_bigint(whole_total(F.col("price"))).alias("sum_price"),
        as_bigint(whole_total(F.col("bonus_price"))).alias("sum_bonus"),
        F.try_divide(whole_total(F.col("bonus_price")).cast("double"), whole_total(F.col("price")).cast("double")).alias("bonus_share"),
    )


def top_per_group(counts: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """The ``k`` items with the highest ``n`` in each group, ties by item ascending, ranked 1..k.

    The rank filter lets Spark keep only the top ``k`` rows per group on the map side
    before the shuffle, so a group with many items stays cheap.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_models_per_make(valid: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-listed models of each make, ranked 1..k, ties by model ascending."""
    counts = valid.groupBy("make", "model").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, "make", "model", k).select("make", "rank", "model", "n")


def top_makes(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` makes with most rows, with their share of all rows.

    The ordering and limit run as a distributed top-k; only ``k`` rows are ranked.
    """
    counts = valid.groupBy("make").agg(F.count(F.lit(1)).alias("n"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("make").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("make").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "make", "n", (F.col("n") / total).alias("share")
    )


def invalid_share_by_make(priced: DataFrame) -> DataFrame:
    """Per make: priced rows, rows with an empty drive unit, and their share."""
    return priced.groupBy("make").agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.count_if(F.col("drive_unit") == "").alias("n_invalid"),
    ).withColumn("invalid_share", F.col("n_invalid") / F.col("n_priced"))


# Width of a mileage band in kilometres.
MILEAGE_BAND_KM = 50000


def price_by_year_and_mileage(enriched: DataFrame, band_km: int = MILEAGE_BAND_KM) -> DataFrame:
    """Exact price quartiles per (model year, mileage band) of loaded listings.

    The band is the lower bound of ``band_km``-wide mileage ranges; NaN, infinite or
    negative mileage has no band (NULL), so such rows form their own group per year.
    """
    mileage = F.col("mileage")
    usable = ~F.isnan(mileage) & (mileage >= 0) & (mileage != F.lit(float("inf")))
    band = F.when(usable, (F.floor(mileage / band_km) * band_km).cast("bigint"))
    rows = enriched.select("year", band.alias("mileage_band"), "price")
    return exact_quantiles(rows, ["year", "mileage_band"], "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
