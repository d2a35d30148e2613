"""Exploration jobs over the raw listing files (the profile view)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import listing as L
from lotline.listing import (
    DUPLICATE_REVIEW_MAKE,
    HISTOGRAM_BINS,
    PREVIEW_ROWS,
    PRICE_LIMIT,
    PRICE_RANGE,
    PRICE_RANGE_WITH_DRIVE_UNIT,
)
from lotline.operators import approx
from lotline.operators import profiling as ops
from lotline.queries.common import profile


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw files as a typed table with missing values."""
    return profile(spark, data_dir)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five profile rows in file order (a distributed top-k by line id)."""
    return profile(spark, data_dir).orderBy("line_id").limit(PREVIEW_ROWS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each numeric profile column."""
    return ops.describe_numeric(profile(spark, data_dir))


def _with_drive_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).where(F.col("drive_unit").isNotNull())


def describe_price_with_drive_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price summary of profile rows whose drive unit is known."""
    return ops.describe_column(_with_drive_unit(spark, data_dir), "price_usd")


def count_price_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many profile rows are priced strictly above 100000."""
    return ops.count_above(profile(spark, data_dir), "price_usd", PRICE_LIMIT)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per profile column, with the column's position."""
    return ops.null_counts(profile(spark, data_dir))


def distinct_values_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct make, color and drive_unit values (missing included) in order of first appearance."""
    return ops.distinct_values_first_seen(profile(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal price bins over 1000 to 120000, empty bins included."""
    lo, hi = PRICE_RANGE
    return ops.histogram(profile(spark, data_dir), "price_usd", lo, hi, HISTOGRAM_BINS)


def price_histogram_with_drive_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal price bins over 7000 to 78000 for rows with a known drive unit."""
    lo, hi = PRICE_RANGE_WITH_DRIVE_UNIT
    return ops.histogram(_with_drive_unit(spark, data_dir), "price_usd", lo, hi, HISTOGRAM_BINS)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of each profile row whose twelve values occur more than once."""
    return ops.duplicate_rows(profile(spark, data_dir))


def duplicate_rows_audi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicated profile rows of the make 'audi'."""
    return ops.duplicate_rows(profile(spark, data_dir).where(F.col("make") == DUPLICATE_REVIEW_MAKE))


def rows_missing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows without an engine volume."""
    return profile(spark, data_dir).where(F.col("volume_cm3").isNull())


def rows_with_drive_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows with a known drive unit."""
    return _with_drive_unit(spark, data_dir)


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per profile column: missing, distinct, numeric statistics, duplicate rows."""
    return ops.profile_listings(profile(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the categorical profile columns, and their share of all rows."""
    return ops.value_counts(profile(spark, data_dir))


def null_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per file and profile column."""
    return ops.null_counts_by_file(profile(spark, data_dir, with_file=True))


def fuel_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per model year by fuel type, with other, missing and total."""
    return ops.fuel_mix_by_year(profile(spark, data_dir))


def price_outliers_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows priced outside their make's interquartile fences."""
    return ops.price_outliers_by_make(profile(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles from a quantile sketch."""
    rows = profile(spark, data_dir)
    return approx.approx_describe(ops.numeric_long(rows), L.PROFILE_NUMERIC_COLUMNS)
