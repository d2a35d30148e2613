"""Jobs on the bonus lookup and the enrichment of valid listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline import listing as L
from lotline.operators import lookup as ops
from lotline.plans.etl import warehouse_schema_check
from lotline.queries.common import bonuses, etl


def bonus_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One drive-unit bonus per key (smallest document id wins), with documents per key."""
    return ops.bonus_lookup(bonuses(spark, data_dir))


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-unit keys with more than one bonus document."""
    return ops.lookup_conflicts(bonuses(spark, data_dir))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl(spark, data_dir).valid.select(*L.LISTING_COLUMNS)


def unmatched_drive_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive units of valid listings that match no bonus key."""
    return ops.unmatched_drive_units(_valid(spark, data_dir), ops.bonus_lookup(bonuses(spark, data_dir)))


def cogroup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings and bonus documents co-grouped by drive-unit key."""
    return ops.cogroup_by_key(_valid(spark, data_dir), bonuses(spark, data_dir))


def unnest_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings whose key has a bonus, with the first bonus attached."""
    return ops.unnest_first_match(_valid(spark, data_dir), ops.bonus_lookup(bonuses(spark, data_dir)))


def output_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows bound for the warehouse checked against its declared schema."""
    return warehouse_schema_check(unnest_first_match(spark, data_dir))
