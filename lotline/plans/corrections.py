"""Corrections of the stores after loading: files withdrawn, missed or loaded repeatedly.

All four tables of a store keep the text of each row. They are partitioned by what a correction
goes by, so that it rewrites only the partitions of the files or texts it concerns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline import listing as L
from lotline.functions import contains_marker
from lotline.operators.joins import broadcast_checked
from lotline.operators.lookup import bonus_lookup, bonus_side, classify_texts, sink_rows
from lotline.operators.materialize import materialized, staged
from lotline.operators.parsing import parse_listing_text
from lotline.operators.uploads import distinct_events
from lotline.plans.etl import check_required, distinct_texts
from lotline.plans.per_file import accepted_lines, file_outcomes
from lotline.sources.stores import PartitionedStore

TARGETS = ["valid_cars", "invalid_cars", "car_pricing"]


def _schemas(keys: list[str]) -> dict[str, T.StructType]:
    own = [T.StructField(name, T.StringType()) for name in [*keys, "value"]]
    documents = T.StructType([*own, *(T.StructField(name, kind) for name, kind in L.LISTING_FIELDS)])
    warehouse = T.StructType([*own, *(T.StructField(name, kind) for name, kind, _ in L.WAREHOUSE_FIELDS)])
    rejected = T.StructType([*own, T.StructField("reason", T.StringType())])
    return {"valid_cars": documents, "invalid_cars": documents, "car_pricing": warehouse, "quarantine": rejected}


def _tables(classified: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """The rows of each table with the text that they came from."""
    rows = sink_rows(classified, [*keys, "value"], [])
    check_required(rows["car_pricing"])
    rows["quarantine"] = classified.where(F.col("reject_reason").isNotNull()).select(*keys, "value", F.col("reject_reason").alias("reason"))
    return rows


def text_store(spark: SparkSession, path: str) -> PartitionedStore:
    """Stores whose rows are found by the text that they came from."""
    return PartitionedStore(spark, path, "value", _schemas([]))


def load_texts(store: PartitionedStore, lines: DataFrame, bonuses: DataFrame) -> None:
    """Makes the store hold what the batch ETL loads from ``lines``."""
    classified = classify_texts(parse_listing_text(distinct_texts(lines)), bonus_side(bonus_lookup(bonuses)))
    with staged(classified, "loaded-texts", "outcome") as texts:
        store.replace(_tables(texts, []))


def withdraw_files(store: PartitionedStore, lines: DataFrame, withdrawn: Column) -> DataFrame:
    """Removes the rows that only withdrawn files contributed: ``target, value, n_files``.

    ``withdrawn`` chooses the files by a condition on ``lines``. A text that a remaining file
    also holds stays. Afterwards the store equals a load of the remaining files alone, and a
    second run removes nothing. Quarantined texts go too, but are not reported.
    """
    gone = (
        lines.groupBy("value", "file_name").agg(F.max(withdrawn).alias("withdrawn"))
        .groupBy("value").agg(F.bool_and("withdrawn").alias("gone"), F.count(F.lit(1)).alias("n_files"))
        .where("gone").drop("gone")
    )
    removed = None
    for table in store.schemas:
        rows = store.rows(table).select(F.lit(table).alias("target"), "value")
        removed = rows if removed is None else removed.union(rows)
    removed = materialized(removed.join(gone, "value").select("target", "value", "n_files"), "withdrawn-rows")
    # At most one number for each partition.
    parts = sorted(r.part for r in removed.select(store.part().alias("part")).distinct().collect())
    if parts:
        texts = removed.select("value").distinct()
        store.replace({table: store.rows(table, parts).join(texts, "value", "left_anti") for table in store.schemas}, parts)
    return removed.where(F.col("target").isin(TARGETS))


def event_store(spark: SparkSession, path: str) -> PartitionedStore:
    """Stores whose rows are found by file, with the notification that loaded them."""
    return PartitionedStore(spark, path, "file_name", _schemas(["event_id", "file_name"]))


def load_notified(store: PartitionedStore, lines: DataFrame, events: DataFrame, bonuses: DataFrame, marker: str = L.ARRIVAL_MARKER) -> None:
    """Makes the store hold each accepted file once for each notification that names it."""
    notified = distinct_events(events).where(contains_marker(F.col("name"), marker)).select("event_id", F.col("name").alias("file_name"))
    outcomes = file_outcomes(accepted_lines(lines, marker), bonuses)
    with staged(outcomes.join(broadcast_checked(notified), "file_name"), "notified-texts", "outcome") as texts:
        store.replace(_tables(texts, ["event_id", "file_name"]))


def repair_event_loads(store: PartitionedStore, lines: DataFrame, bonuses: DataFrame, marker: str = L.ARRIVAL_MARKER) -> DataFrame:
    """Leaves every accepted file loaded exactly once: ``file_name, target, n_added, n_removed``.

    Files of which the store holds nothing are loaded, and of several loads of a file the one
    with the smallest ``event_id`` stays. One row per file and target that changed. A second run
    changes nothing.
    """
    held = None
    for table in store.schemas:
        rows = store.rows(table).select("file_name", "event_id")
        held = rows if held is None else held.union(rows)
    # One row for each file, however many rows it has.
    held = held.groupBy("file_name").agg(F.min("event_id").alias("kept_event"), (F.min("event_id") < F.max("event_id")).alias("repeated"))
    with staged(held, "loaded-files") as files:
        missing = accepted_lines(lines, marker).join(files.select("file_name"), "file_name", "left_anti")
        new = file_outcomes(missing, bonuses).withColumn("event_id", F.lit(None).cast("string"))
        repeated = files.where("repeated").select("file_name", "kept_event")
        with staged(new, "missed-texts", "outcome") as texts:
            added = _tables(texts, ["event_id", "file_name"])
            touched = texts.where("outcome <> 'cheap'").select("file_name").union(repeated.select("file_name"))
            # At most one number for each partition.
            parts = sorted(r.part for r in touched.select(store.part().alias("part")).distinct().collect())
            changes, tables = None, {}
            for table in store.schemas:
                rows = store.rows(table, parts).join(broadcast_checked(repeated), "file_name", "left")
                stays = F.col("kept_event").isNull() | F.col("event_id").eqNullSafe(F.col("kept_event"))
                own = added[table].select("file_name", F.lit(1).alias("n_added"), F.lit(0).alias("n_removed"))
                own = own.union(rows.where(~stays).select("file_name", F.lit(0), F.lit(1)))
                own = own.select("file_name", F.lit(table).alias("target"), "n_added", "n_removed")
                changes = own if changes is None else changes.union(own)
                columns = store.schemas[table].names
                tables[table] = rows.where(stays).select(*columns).union(added[table].select(*columns))
            changes = changes.where(F.col("target").isin(TARGETS)).groupBy("file_name", "target")
            changes = materialized(changes.agg(F.sum("n_added").alias("n_added"), F.sum("n_removed").alias("n_removed")), "load-repairs")
            if parts:
                store.replace(tables, parts)
    return changes
