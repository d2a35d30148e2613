"""Loads that add to the document and warehouse stores, run by run.

A run applies the batch ETL to its own lines: texts are deduplicated within the run. Runs that
are due together are loaded in one pass, with the run's name as part of every key. Stores are
given as format, options and table name, and a run that broke off can be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lotline import listing as L
from lotline.functions import contains_marker
from lotline.operators.joins import broadcast_checked
from lotline.operators.lines import drop_header_lines
from lotline.operators.lookup import OUTCOME_CHEAP, bonus_lookup, bonus_side, classify_texts, sink_rows
from lotline.operators.materialize import staged
from lotline.operators.parsing import parse_listing_text
from lotline.operators.uploads import utc_date
from lotline.plans.etl import check_required
from lotline.sources.stores import Store

# Stores in the order a run writes them, and those that a report counts.
TARGETS = ["valid_cars", "car_pricing", "invalid_cars"]
STORES = [*TARGETS, "quarantine"]

# Which runs are complete, with the lines each read.
FINISHED = "finished_runs"

_RUN = T.StructType([T.StructField("_id", T.StringType()), T.StructField("run_name", T.StringType()), T.StructField("n_lines", T.LongType())])


def load_runs(lines: DataFrame, bonuses: DataFrame, stores: dict[str, Store]) -> None:
    """Adds the valid, invalid, enriched and rejected rows of each run to ``stores``.

    ``lines`` has ``run_name``, ``line_id`` and ``value``. The required warehouse columns are
    checked before anything is written.
    """
    texts = drop_header_lines(lines).groupBy("run_name", "value").agg(F.min("line_id").alias("first_line_id"))
    classified = classify_texts(parse_listing_text(texts), bonus_side(bonus_lookup(bonuses)))
    # No store takes cheap listings, so they are not written to the staged copy either.
    with staged(classified.where(F.col("outcome") != OUTCOME_CHEAP), "run-texts", "outcome") as found:
        rows = sink_rows(found, ["run_name"], ["first_line_id"], with_ids=True)
        check_required(rows["car_pricing"])
        # One name for each run that has rows to store.
        runs = [r.run_name for r in found.select("run_name").distinct().collect()]
        for name in STORES:
            stores[name].add(rows[name], runs)


def stored_totals(spark: SparkSession, stores: dict[str, Store]) -> DataFrame:
    """``run_name``, ``target``, ``n_rows`` and ``avg_price`` of what each store holds of each run."""
    schema = T.StructType([T.StructField("run_name", T.StringType()), T.StructField("price", T.LongType())])
    held = None
    for target in TARGETS:
        rows = stores[target].rows(spark, schema).select("run_name", F.lit(target).alias("target"), "price")
        held = rows if held is None else held.union(rows)
    return held.groupBy("run_name", "target").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("avg_price"))


def run_scheduled_loads(
    lines: DataFrame,
    events: DataFrame,
    bonuses: DataFrame,
    stores: dict[str, Store],
    last_date: dt.date | None = None,
    marker: str = L.ARRIVAL_MARKER,
) -> None:
    """One run for each UTC date of publication, up to ``last_date``, that is not finished yet.

    A run reads every accepted file that a notification of its date names, once. Daily use
    loads one date; after an outage all missed dates load in one pass.
    """
    spark = lines.sparkSession
    due = events.where(contains_marker(F.col("name"), marker)).select(
        F.col("name").alias("file_name"), utc_date("publish_time").cast("string").alias("run_name")
    )
    if last_date is not None:
        due = due.where(F.col("run_name") <= last_date.isoformat())
    due = due.distinct().join(stores[FINISHED].rows(spark, _RUN).select("run_name"), "run_name", "left_anti")
    with staged(due, "due-files") as files:
        read = lines.join(broadcast_checked(files), "file_name").select("run_name", "line_id", "value")
        load_runs(read, bonuses, stores)
        finished = read.groupBy("run_name").agg(F.count(F.lit(1)).alias("n_lines"))
        with staged(finished.select(F.col("run_name").alias("_id"), "run_name", "n_lines"), "finished-runs") as runs:
            stores[FINISHED].add(runs, [r.run_name for r in runs.select("run_name").collect()])


def scheduled_load_report(spark: SparkSession, stores: dict[str, Store]) -> DataFrame:
    """Rows that each finished run added to each target, and the rows there after it."""
    runs = stores[FINISHED].rows(spark, _RUN).select("run_name", F.explode(F.array(*map(F.lit, TARGETS))).alias("target"))
    counts = runs.join(stored_totals(spark, stores), ["run_name", "target"], "left")
    added = counts.select(F.to_date("run_name").alias("run_date"), "target", F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_added"))
    # One row for each day and target.
    so_far = Window.partitionBy("target").orderBy("run_date")
    return added.withColumn("n_total", F.sum("n_added").over(so_far))
