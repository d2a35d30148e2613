"""Upload notifications: redelivery, lateness, and reconciliation with landed files.

Notifications are deduplicated by ``event_id`` (a redelivered notification repeats the
whole row). Joins with the landed lines always go through per-file aggregates, never
through the lines themselves, so a file with many lines is one row on the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import contains_marker
from lotline.listing import ARRIVAL_MARKER


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; copies are identical, so any copy stands for all."""
    return events.dropDuplicates(["event_id"])


def accepted(name_col: str = "name", marker: str = ARRIVAL_MARKER) -> F.Column:
    """True when the object name contains the arrival marker (case-sensitive, anywhere)."""
    return contains_marker(F.col(name_col), marker)


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def late_events(events: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Notifications published more than ``limit_seconds`` after their object was written."""
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = distinct_events(events.where(lag > limit_seconds))
    return late.select("event_id", "name", "event_time", "publish_time", lag.alias("lag_seconds"))


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per landed file."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))


def accepted_files(lines: DataFrame, marker: str = ARRIVAL_MARKER) -> DataFrame:
    """Files whose bucket-relative name contains the marker, with lines and bytes (newline included)."""
    return (
        lines.where(contains_marker(F.col("file_name"), marker))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("value") + 1).alias("n_bytes"))
    )


def orphan_files(lines: DataFrame, events: DataFrame, marker: str = ARRIVAL_MARKER) -> DataFrame:
    """Landed files no notification names (bucket ignored)."""
    names = events.select(F.col("name").alias("file_name")).distinct()
    return (
        file_line_counts(lines)
        .join(names, "file_name", "left_anti")
        .select("file_name", "n_lines", contains_marker(F.col("file_name"), marker).alias("accepted"))
    )


def orphan_events(lines: DataFrame, events: DataFrame, marker: str = ARRIVAL_MARKER) -> DataFrame:
    """Accepted notifications whose object has no landed lines."""
    files = lines.select(F.col("file_name").alias("name")).distinct()
    return (
        distinct_events(events.where(accepted("name", marker)))
        .join(files, "name", "left_anti")
        .select("event_id", "bucket", "name", "event_time")
    )


def reprocessed_files(lines: DataFrame, events: DataFrame, marker: str = ARRIVAL_MARKER) -> DataFrame:
    """Accepted objects notified under two or more event ids, with their landed line count."""
    per_name = (
        distinct_events(events.where(accepted("name", marker)))
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .where(F.col("n_events") >= 2)
    )
    counts = file_line_counts(lines).withColumnRenamed("file_name", "name")
    return per_name.join(counts, "name", "left").select(
        "name", "n_events", "first_event_time", "last_event_time", F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines")
    )


def daily_upload_summary(lines: DataFrame, events: DataFrame, marker: str = ARRIVAL_MARKER) -> DataFrame:
    """Per UTC day of event time: events, accepted events, names, bytes and landed lines."""
    ev = distinct_events(events).withColumn("day", utc_date("event_time")).withColumn("_acc", accepted("name", marker))
    per_day = ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if("_acc").alias("n_accepted"),
        F.count_distinct("name").alias("n_names"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    day_names = ev.where("_acc").select("day", "name").distinct()
    counts = file_line_counts(lines).withColumnRenamed("file_name", "name")
    lines_per_day = day_names.join(counts, "name").groupBy("day").agg(F.sum("n_lines").alias("n_lines"))
    return per_day.join(lines_per_day, "day", "left").select(
        "day", "n_events", "n_accepted", "n_names", "total_bytes", F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines")
    )
