"""A warehouse that follows its lookup: loaded once, then corrected when bonuses change.

The store keeps each loaded row with the text it came from, and the quarantine with the rows
that lack a usable bonus, both partitioned by drive unit. A later load of the lookup changes
whole keys, so a correction reads and rewrites the partitions of those keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline import listing as L
from lotline.operators.lookup import OUTCOME_LOADED, bonus_lookup, bonus_side, classify_texts
from lotline.operators.materialize import materialized, staged
from lotline.operators.parsing import parse_listing_text
from lotline.plans.etl import check_required, distinct_texts
from lotline.sources.stores import PartitionedStore

_SOURCE = [T.StructField("value", T.StringType()), T.StructField("first_line_id", T.LongType())]

SCHEMAS = {
    "car_pricing": T.StructType([*_SOURCE, *(T.StructField(name, kind) for name, kind, _ in L.WAREHOUSE_FIELDS)]),
    "quarantine": T.StructType([*_SOURCE, T.StructField("drive_unit", T.StringType()), T.StructField("reason", T.StringType())]),
}

CHANGE_COLUMNS = [c for c in L.WAREHOUSE_COLUMNS if not c.startswith("bonus_")]


def warehouse_store(spark: SparkSession, path: str) -> PartitionedStore:
    """The warehouse table ``car_pricing`` and its ``quarantine`` under ``path``."""
    return PartitionedStore(spark, path, "drive_unit", SCHEMAS)


def _tables(classified: DataFrame) -> dict[str, DataFrame]:
    """Rows of both tables; only a text that parsed has a drive unit in the quarantine."""
    loaded = classified.where(F.col("outcome") == OUTCOME_LOADED).withColumn("bonus_type", F.lit(L.BONUS_TYPE))
    check_required(loaded)
    drive_unit = F.when(F.col("outcome") == "unmatched", F.col("drive_unit")).alias("drive_unit")
    rejected = classified.where(F.col("reject_reason").isNotNull())
    return {"car_pricing": loaded, "quarantine": rejected.select("value", "first_line_id", drive_unit, F.col("reject_reason").alias("reason"))}


def load_warehouse(store: PartitionedStore, lines: DataFrame, bonuses: DataFrame) -> None:
    """Makes the store hold what the batch ETL loads from ``lines``."""
    classified = classify_texts(parse_listing_text(distinct_texts(lines)), bonus_side(bonus_lookup(bonuses)))
    with staged(classified, "warehouse-texts", "outcome") as texts:
        store.replace(_tables(texts))


def _stale_keys(store: PartitionedStore, lookup: DataFrame) -> DataFrame:
    """Drive units whose stored rows are not as a load with ``lookup`` would leave them."""
    held = store.rows("car_pricing").select("drive_unit", F.col("bonus_price").alias("held"), F.lit(None).cast("string").alias("held_reason"))
    rejected = store.rows("quarantine").where("drive_unit is not null")
    held = held.union(rejected.select("drive_unit", F.lit(None).cast("bigint"), "reason")).distinct()
    reason = F.when(F.col("value").isNull(), L.REASON_NO_BONUS).when(F.col("price").isNull(), L.REASON_NULL_BONUS_PRICE)
    now = held.join(lookup.select("value", "price"), held["drive_unit"] == F.col("value"), "left")
    return now.where(~(F.col("held").eqNullSafe(F.col("price")) & F.col("held_reason").eqNullSafe(reason))).select("drive_unit").distinct()


def restate_warehouse(store: PartitionedStore, bonuses: DataFrame) -> DataFrame:
    """Brings the store up to date with a later load of the lookup and returns what changed.

    One row per listing whose bonus changed: ``action`` (``update``, ``insert`` for a row that
    leaves the quarantine, ``delete`` for one that goes there), the listing, and its old and new
    bonus. Afterwards the store equals a fresh load with ``bonuses``; a second run changes
    nothing and returns no rows.
    """
    lookup = bonus_lookup(bonuses)
    # At most one number for each partition.
    parts = sorted(r.part for r in _stale_keys(store, lookup).select(store.part().alias("part")).distinct().collect())
    loaded, rejected = store.rows("car_pricing", parts), store.rows("quarantine", parts)
    texts = loaded.select("value", "first_line_id", F.col("bonus_price").alias("old_bonus_price"))
    texts = texts.union(rejected.select("value", "first_line_id", F.lit(None).cast("bigint")))
    classified = classify_texts(parse_listing_text(texts), bonus_side(lookup))
    with staged(classified, "restated-texts", "outcome") as now:
        old, new = F.col("old_bonus_price"), F.col("bonus_price")
        action = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update").alias("action")
        changes = now.where(~old.eqNullSafe(new)).select(action, *CHANGE_COLUMNS, "old_bonus_price", new.alias("new_bonus_price"))
        changes = materialized(changes, "warehouse-changes")
        if parts:
            store.replace(_tables(now), parts)
    return changes
