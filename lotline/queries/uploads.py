"""Jobs on upload notifications and the per-file ingestion they trigger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotline import listing as L
from lotline.operators import uploads as ops
from lotline.plans import per_file
from lotline.queries.common import bonuses, events, lines
from lotline.session import run_folder

# Notifications published more than this many seconds after the write count as late.
LATENESS_LIMIT_SECONDS = 3600.0


def accepted_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose name contains 'in/', with their lines and bytes."""
    return ops.accepted_files(lines(spark, data_dir))


def late_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct notifications published more than an hour after their object was written."""
    return ops.late_events(events(spark, data_dir), LATENESS_LIMIT_SECONDS)


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that no notification names."""
    return ops.orphan_files(lines(spark, data_dir), events(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted notifications whose object has no landed lines."""
    return ops.orphan_events(lines(spark, data_dir), events(spark, data_dir))


def reprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted objects notified under two or more event ids, with their line counts."""
    return ops.reprocessed_files(lines(spark, data_dir), events(spark, data_dir))


def daily_upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: notifications, accepted ones, names, bytes and landed lines of accepted names."""
    return ops.daily_upload_summary(lines(spark, data_dir), events(spark, data_dir))


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, accepted or not: rows after each stage of the per-file ETL."""
    return per_file.file_ingest_summary(lines(spark, data_dir), bonuses(spark, data_dir))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the per-file quarantine of accepted files, keyed by file, and returns it."""
    path = os.path.join(run_folder(spark, "quarantine-by-file"), "quarantine")
    rows = per_file.quarantine_by_file(lines(spark, data_dir), bonuses(spark, data_dir))
    rows.sortWithinPartitions("file_name", "first_line_no").write.parquet(path)
    return spark.read.parquet(path)


def event_driven_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the per-file ETL once per accepted notification and returns the rows it loaded."""
    out = run_folder(spark, "event-ingest")
    paths = per_file.run_event_driven_ingest(
        lines(spark, data_dir), events(spark, data_dir), bonuses(spark, data_dir), out
    )
    return spark.read.parquet(paths["car_pricing"]).select("event_id", "file_name", *L.WAREHOUSE_COLUMNS)


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, how many lines are headers, repeats, unparseable, cheap, invalid, unmatched or loaded."""
    return per_file.feed_quality_by_file(lines(spark, data_dir), bonuses(spark, data_dir))
