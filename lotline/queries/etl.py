"""The batch ETL as named jobs: the full load, each document load, reconciliation, quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotline import listing as L
from lotline.plans.etl import run_listings_etl, stage_counts
from lotline.queries.common import bonuses, etl, lines
from lotline.session import run_folder
from lotline.sources.sinks import read_documents, write_documents


def listings_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the batch ETL into a new output folder and returns the warehouse rows it appended."""
    out = run_listings_etl(lines(spark, data_dir), bonuses(spark, data_dir), run_folder(spark, "listings-etl"))
    return spark.read.parquet(out.car_pricing).select(*L.WAREHOUSE_COLUMNS)


def _document_load(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    staged = etl(spark, data_dir)
    rows = staged.valid if which == "valid_cars" else staged.invalid
    path = os.path.join(run_folder(spark, which), which)
    write_documents(staged.documents(rows), path)
    return read_documents(spark, path)


def valid_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the valid listing documents and returns them, read back."""
    return _document_load(spark, data_dir, "valid_cars")


def invalid_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the invalid listing documents (empty drive unit) and returns them, read back."""
    return _document_load(spark, data_dir, "invalid_cars")


def etl_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each ETL stage and the loaded totals, in one row."""
    return stage_counts(lines(spark, data_dir), bonuses(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ETL quarantine (bad texts, valid rows without a usable bonus) and returns it."""
    path = os.path.join(run_folder(spark, "quarantine"), "quarantine")
    etl(spark, data_dir).quarantine.write.parquet(path)
    return spark.read.parquet(path).select("value", "reason", "drive_unit", "first_line_id")
