"""Streaming jobs over upload notifications.

Files of notifications can land in any order, and a redelivered notification repeats the
whole row. Deduplication remembers each ``event_id`` for as long as copies may be redelivered,
counted from when it was read. The watermark follows that reading time and not the times inside
the notification, so none is dropped for being late, and the state stops growing.

Hourly intake counts are a streaming aggregation per hour of event time: a late
notification updates its hour. Each micro-batch writes the current totals (one row per
hour, a small table) as a new version, and readers take the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.listing import ARRIVAL_MARKER
from lotline.functions import contains_marker
from lotline.sources.tables import UPLOAD_EVENTS_SCHEMA


def notification_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Notifications landing as Parquet files in ``source``, with their schema.

    ``source`` is a folder, or a pattern that matches files or folders.
    """
    reader = spark.readStream.schema(UPLOAD_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# How long after a notification was read a copy of it may still come. Queues keep
# unacknowledged messages for a week as a rule.
REDELIVERY_WINDOW = "14 days"


def dedup_notifications(stream: DataFrame, window: str = REDELIVERY_WINDOW) -> DataFrame:
    """Each event_id once, in whatever order notifications come.

    Ids are forgotten ``window`` after their notification was read.
    """
    read = stream.withColumn("_read_time", F.current_timestamp()).withWatermark("_read_time", window)
    return read.dropDuplicatesWithinWatermark(["event_id"]).select(*stream.columns)


def start_event_dedup(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends each distinct notification once to Parquet files under ``sink``."""
    deduped = dedup_notifications(notification_stream(spark, source, max_files_per_trigger))
    writer = deduped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def hourly_totals(deduped: DataFrame, marker: str = ARRIVAL_MARKER) -> DataFrame:
    """Running totals per UTC hour of event time over a stream of distinct notifications.

    There is no watermark on event time, so a late notification updates its hour
    instead of being dropped; the state is one row per hour.
    """
    return deduped.groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(contains_marker(F.col("name"), marker)).alias("n_accepted"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def start_uploads_per_hour(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Writes one row per hour with the hour's current totals, a new version each batch.

    The aggregation state is one row per hour of the covered time range, so each
    micro-batch emits the complete table (complete mode), a single small file. A replayed
    batch writes its version again, and the versions before it stay readable meanwhile.
    """
    deduped = dedup_notifications(notification_stream(spark, source, max_files_per_trigger))
    totals = hourly_totals(deduped)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A shuffle, so that one task does not hold the state of all partitions.
        batch.repartition(1).write.mode("overwrite").parquet(f"{sink}/version={batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The current totals of every hour that has a notification."""
    versions = spark.read.parquet(sink)
    last = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == last).select("window_start", "n_events", "n_accepted", "total_bytes")
