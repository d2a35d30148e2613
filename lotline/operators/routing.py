"""Routing parsed listings: the price floor and the valid / invalid split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.listing import MIN_PRICE


def filter_min_price(rows: DataFrame, floor: int = MIN_PRICE) -> DataFrame:
    """Keeps rows priced at least ``floor``; cheaper rows reach no output."""
    return rows.where(F.col("price") >= floor)


def route_valid(rows: DataFrame) -> DataFrame:
    """Rows with a drive unit: any text but exactly '' (no trimming)."""
    return rows.where(F.col("drive_unit") != "")


def route_invalid(rows: DataFrame) -> DataFrame:
    """Rows whose drive unit is exactly ''."""
    return rows.where(F.col("drive_unit") == "")
