"""Input loading shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.profiling import profile_rows as _profile_rows
from lotline.plans.etl import EtlFrames, etl_frames
from lotline.sources import read_bonus_prices, read_listing_lines, read_upload_events, table_path


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed line table of ``data_dir``."""
    return read_listing_lines(spark, data_dir)


def bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bonus documents of ``data_dir``, read with their declared schema."""
    return read_bonus_prices(spark, table_path(data_dir, "bonus_prices"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload notifications of ``data_dir``."""
    return read_upload_events(spark, data_dir)


def etl(spark: SparkSession, data_dir: str) -> EtlFrames:
    """The lazy stages of the batch ETL over ``data_dir``."""
    return etl_frames(lines(spark, data_dir), bonuses(spark, data_dir))


def profile(spark: SparkSession, data_dir: str, with_file: bool = False) -> DataFrame:
    """The typed profile view of ``data_dir``'s lines (with ``file_name`` when asked)."""
    keep = ("line_id", "file_name") if with_file else ("line_id",)
    return _profile_rows(lines(spark, data_dir), keep=keep)
