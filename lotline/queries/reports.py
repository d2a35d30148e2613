"""Reports over loaded listings and approximate summaries of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import listing as L
from lotline.operators import approx
from lotline.operators import reports as ops
from lotline.operators.lines import drop_header_lines
from lotline.plans.etl import EtlFrames
from lotline.queries.common import etl, lines

# Share of all data lines a make needs to be reported as a heavy hitter.
HEAVY_MAKE_SHARE = 0.02
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def _enriched(staged: EtlFrames) -> DataFrame:
    return staged.warehouse


def price_stats_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, price range, mean and median price and mean bonus per make of the loaded listings."""
    return ops.price_stats_by_make(_enriched(etl(spark, data_dir)))


def price_stats_by_make_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and median price, mean finite mileage and missing volumes per make and year."""
    return ops.price_stats_by_make_year(_enriched(etl(spark, data_dir)))


def bonus_totals_by_drive_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bonus, price and bonus totals and bonus share per drive unit of the loaded listings."""
    return ops.bonus_totals_by_drive_unit(_enriched(etl(spark, data_dir)))


def top_models_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-listed models of each make among valid listings."""
    return ops.top_models_per_make(etl(spark, data_dir).valid)


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten makes with most valid listings and their share of them."""
    return ops.top_makes(etl(spark, data_dir).valid)


def invalid_share_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make, the share of listings priced at least 7000 that have no drive unit."""
    return ops.invalid_share_by_make(etl(spark, data_dir).priced)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and sketch-based price quartiles and 90th percentile per make."""
    return approx.approx_quantiles_by(_enriched(etl(spark, data_dir)), ["make"], "price", PRICE_QUANTILES)


def approx_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and HyperLogLog estimate of distinct models per make."""
    return approx.approx_distinct_by(etl(spark, data_dir).rows, ["make"], "model")


def approx_heavy_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes holding at least 2 percent of all data lines, with their line counts."""
    data = drop_header_lines(lines(spark, data_dir))
    make = F.substring_index(F.col("value"), L.FIELD_SEPARATOR, 1).alias("make")
    return approx.heavy_hitters(data.select(make), "make", HEAVY_MAKE_SHARE)


def price_by_year_and_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles of loaded listings per model year and 50,000 km mileage band."""
    return ops.price_by_year_and_mileage(_enriched(etl(spark, data_dir)))
