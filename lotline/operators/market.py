"""Listings followed through time: offers, a price index at a fixed mix, and repairs by peers.

The time of an upload belongs to its file. Times are reduced to one row per file before they
meet the listings, so neither repeated notifications nor long files multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline import listing as L
from lotline.functions import field_at, integer_field, split_fields
from lotline.functions.numbers import whole_total
from lotline.operators.joins import broadcast_checked
from lotline.operators.lines import drop_header_lines
from lotline.operators.lookup import OUTCOME_INVALID, OUTCOME_LOADED
from lotline.operators.parsing import listing_columns, listing_text, parse_listing_text
from lotline.operators.routing import filter_min_price


def upload_times(events: DataFrame) -> DataFrame:
    """First and last upload time of each object name."""
    return events.groupBy(F.col("name").alias("file_name")).agg(
        F.min("event_time").alias("first_upload"), F.max("event_time").alias("last_upload")
    )


def time_on_market(lines: DataFrame, events: DataFrame) -> DataFrame:
    """One row per listing: its columns, the files that hold it, and when it was first and last offered.

    Lines equal in all parsed columns are one listing; NULL equals NULL and NaN equals NaN.
    """
    # Listings are shuffled and grouped as lines, which take less room than twelve columns.
    parsed = parse_listing_text(drop_header_lines(lines).select("file_name", "value")).where(F.col("reason").isNull())
    offers = parsed.select("file_name", listing_text().alias("value")).distinct()
    timed = offers.join(broadcast_checked(upload_times(events)), "file_name", "left")
    listings = timed.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("first_upload").alias("first_seen"), F.max("last_upload").alias("last_seen")
    )
    split = listings.withColumn("fields", split_fields(F.col("value")))
    return split.select(*listing_columns(F.col("fields")), "n_files", "first_seen", "last_seen")


def monthly_price_index(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Prices from month to month at an unchanged mix of makes, models and years.

    A listing counts in the UTC month in which it was first uploaded. ``price_change`` values the
    previous month's listings at this month's mean prices, over the segments that both have.
    """
    times = broadcast_checked(upload_times(events).select("file_name", "first_upload").where(F.col("first_upload").isNotNull()))
    # The price alone rules out cheap listings before their texts are shuffled and parsed in full.
    price = integer_field(field_at(split_fields(F.col("value")), L.LISTING_COLUMNS.index("price")))
    priced = filter_min_price(drop_header_lines(lines).withColumn("price", price)).select("file_name", "value")
    # The earliest time is the same however often a file repeats a line.
    texts = priced.join(times, "file_name").groupBy("value").agg(F.min("first_upload").alias("first_upload"))
    rows = parse_listing_text(texts).where(F.col("reason").isNull())
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("first_upload") / 86_400_000_000).cast("int"))
    segments = rows.groupBy(F.trunc(utc_day, "month").alias("month"), "make", "model", "year").agg(
        F.count(F.lit(1)).alias("n"), whole_total(F.col("price")).cast("double").alias("total")
    )
    over_time = Window.partitionBy("make", "model", "year").orderBy("month")
    before = F.lag(F.struct("month", "n", "total")).over(over_time)
    # One row for each month and the month in which its segments were seen last.
    followed = segments.withColumn("before", before).groupBy("month", F.col("before.month").alias("last_month")).agg(
        F.sum("n").alias("n_listings"),
        F.count(F.lit(1)).alias("n_segments"),
        (F.sum(F.col("before.n") * F.col("total") / F.col("n")) / F.sum("before.total")).alias("price_change"),
    )
    # One row for each month from here on, so the windows need no partition.
    by_month = followed.groupBy("month").agg(
        F.sum("n_listings").alias("n_listings"), F.max(F.struct("last_month", "n_segments", "price_change")).alias("latest")
    )
    both = F.col("latest.last_month") == F.lag("month").over(Window.orderBy("month"))
    changes = by_month.select(
        "month",
        "n_listings",
        F.when(both, F.col("latest.n_segments")).otherwise(0).alias("n_segments"),
        F.when(both, F.col("latest.price_change")).alias("price_change"),
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    index = F.lit(100.0) * F.product(F.coalesce("price_change", F.lit(1.0))).over(so_far)
    return changes.select("*", index.alias("price_index"))


def suggested_drive_units(classified: DataFrame) -> DataFrame:
    """A drive unit for each listing without one, from loaded listings of the same make and model.

    The most frequent drive unit among these peers wins, of equally frequent ones the smallest.
    ``classified`` holds classified texts (:func:`lotline.operators.lookup.classify_texts`); it
    is read twice.
    """
    model = ["make", "model"]
    units = (
        classified.where(F.col("outcome") == OUTCOME_LOADED)
        .groupBy(*model, "drive_unit")
        .agg(F.count(F.lit(1)).alias("n"), F.min("bonus_price").alias("bonus_price"))
    )
    peers = units.groupBy(*model).agg(
        F.sum("n").alias("n_peers"), F.min(F.struct((-F.col("n")).alias("fewest"), "drive_unit", "n", "bonus_price")).alias("best")
    )
    zero = F.lit(0).cast("bigint")
    return classified.where(F.col("outcome") == OUTCOME_INVALID).select("value", *model).join(peers, model, "left").select(
        "value",
        *model,
        F.col("best.drive_unit").alias("suggested_drive_unit"),
        F.col("best.bonus_price").alias("bonus_price"),
        F.coalesce("n_peers", zero).alias("n_peers"),
        F.coalesce("best.n", zero).alias("n_agree"),
    )
