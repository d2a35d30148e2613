"""Streaming jobs run to completion over the notification table.

Each run streams the table with an available-now trigger into a new folder under the
session's checkpoint folder and returns the sink's content, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotline.session import run_folder
from lotline.sources.tables import UPLOAD_EVENTS_SCHEMA, table_path
from lotline.streaming import events as ev


def _events_path(data_dir: str) -> str:
    """A pattern that streams the notification table, be it one file or a folder of files."""
    return table_path(data_dir, "upload_events")[:-1] + "[t]"


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams notifications, keeps each event_id once, returns what the sink holds."""
    root = run_folder(spark, "event-dedup")
    sink = os.path.join(root, "events")
    query = ev.start_event_dedup(spark, _events_path(data_dir), sink, os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return spark.read.schema(UPLOAD_EVENTS_SCHEMA).parquet(sink)


def stream_uploads_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams notifications into hourly counts of distinct events, accepted events and bytes."""
    root = run_folder(spark, "uploads-per-hour")
    sink = os.path.join(root, "hourly")
    query = ev.start_uploads_per_hour(spark, _events_path(data_dir), sink, os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return ev.read_hourly_totals(spark, sink)
