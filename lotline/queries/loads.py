"""Loads on top of earlier ones, and a warehouse that follows its lookup."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import listing as L
from lotline.functions import contains_marker
from lotline.operators import lookup as ops
from lotline.operators.materialize import staged
from lotline.plans import corrections, loads, restatement
from lotline.plans.etl import check_required
from lotline.queries.common import bonuses, etl, events, lines
from lotline.session import run_folder
from lotline.sources import read_bonus_prices, table_path
from lotline.sources.sinks import write_part
from lotline.sources.stores import file_stores


def _later_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bonus_prices(spark, table_path(data_dir, "bonus_prices_later"))


def lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive units whose bonus differs between two loads of the lookup, with the rows affected."""
    earlier, later = ops.bonus_lookup(bonuses(spark, data_dir)), ops.bonus_lookup(_later_bonuses(spark, data_dir))
    return ops.lookup_drift(etl(spark, data_dir).valid, earlier, later)


def warehouse_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the warehouse, corrects it with the later lookup, and returns the changed rows."""
    store = restatement.warehouse_store(spark, run_folder(spark, "warehouse"))
    restatement.load_warehouse(store, lines(spark, data_dir), bonuses(spark, data_dir))
    return restatement.restate_warehouse(store, _later_bonuses(spark, data_dir))


def scheduled_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the files notified on each day and returns what each day added."""
    folder = os.path.join(run_folder(spark, "scheduled-load"), "stores")
    stores = file_stores(folder, [*loads.STORES, loads.FINISHED])
    loads.run_scheduled_loads(lines(spark, data_dir), events(spark, data_dir), bonuses(spark, data_dir), stores)
    return loads.scheduled_load_report(spark, stores)


def file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all files, then withdraws those outside the arrival folders; returns the removed rows."""
    landed = lines(spark, data_dir)
    store = corrections.text_store(spark, run_folder(spark, "withdrawal"))
    corrections.load_texts(store, landed, bonuses(spark, data_dir))
    return corrections.withdraw_files(store, landed, ~contains_marker(F.col("file_name"), L.ARRIVAL_MARKER))


def event_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads a file for each notification, then leaves every accepted file loaded exactly once."""
    store = corrections.event_store(spark, run_folder(spark, "event-repair"))
    corrections.load_notified(store, lines(spark, data_dir), events(spark, data_dir), bonuses(spark, data_dir))
    return corrections.repair_event_loads(store, lines(spark, data_dir), bonuses(spark, data_dir))


def bonus_enrichment_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes valid listings with every bonus that applies to them to a table and returns it."""
    with staged(ops.enrich_by_type(etl(spark, data_dir).valid, bonuses(spark, data_dir)), "bonuses-by-type") as rows:
        check_required(rows)
        path = os.path.join(run_folder(spark, "car-bonuses"), "car_bonuses")
        write_part(rows, path, "run_id=load")
    return spark.read.parquet(path).select(*L.WAREHOUSE_COLUMNS)
