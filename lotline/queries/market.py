"""Listings over time, and repairs of those without a drive unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import market
from lotline.operators.materialize import materialized
from lotline.operators.schemas import infer_file_schemas as _infer_file_schemas
from lotline.queries.common import etl, events, lines


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and inferred types of every uploaded file."""
    return _infer_file_schemas(lines(spark, data_dir))


def listing_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each listing was first and last offered, and in how many files."""
    return market.time_on_market(lines(spark, data_dir), events(spark, data_dir))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices from month to month at an unchanged mix of makes, models and years."""
    return market.monthly_price_index(lines(spark, data_dir), events(spark, data_dir))


def invalid_listing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested drive unit for each listing that lacks one."""
    return market.suggested_drive_units(materialized(etl(spark, data_dir).classified, "repair-texts", "outcome"))
