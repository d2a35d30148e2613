"""The bonus lookup and the enrichment of valid listings with it.

The lookup is reduced to one document per key before it meets the listings, so a
repeated key can never multiply listings. The reduced lookup has one row per distinct
key, so it is broadcast after a size check; listings are never shuffled by drive unit,
whose values are few and heavily skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import as_bigint, whole_total
from lotline import listing as L
from lotline.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, broadcast_checked


def bonus_documents(bonuses: DataFrame, bonus_type: str = L.BONUS_TYPE) -> DataFrame:
    """Documents of exactly ``bonus_type`` (case-sensitive) with a non-null key."""
    return bonuses.where((F.col("type") == bonus_type) & F.col("value").isNotNull()).select("_id", "value", "price")


def bonus_lookup(bonuses: DataFrame, bonus_type: str = L.BONUS_TYPE) -> DataFrame:
    """One row per key: the document with the smallest ``_id`` wins; ``n_docs`` per key."""
    return (
        bonus_documents(bonuses, bonus_type)
        .groupBy("value")
        .agg(F.min(F.struct("_id", "price")).alias("_w"), F.count(F.lit(1)).alias("n_docs"))
        .select("value", F.col("_w._id").alias("_id"), F.col("_w.price").alias("price"), "n_docs")
    )


def lookup_conflicts(bonuses: DataFrame, bonus_type: str = L.BONUS_TYPE) -> DataFrame:
    """Keys with two or more documents: their ids (ascending), prices in id order, distinct prices."""
    docs = bonus_documents(bonuses, bonus_type)
    return (
        docs.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.array_sort(F.collect_list(F.struct("_id", "price"))).alias("_docs"),
            F.count_distinct("price").alias("distinct_prices"),
        )
        .where(F.col("n_docs") >= 2)
        .select(
            "value",
            "n_docs",
            F.transform("_docs", lambda d: d["_id"]).alias("ids"),
            F.transform("_docs", lambda d: d["price"]).alias("prices"),
            "distinct_prices",
        )
    )


def bonus_side(lookup: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """The reduced lookup as a join side (``_key``, ``_bonus_price``, ``_matched``), size-checked once."""
    return broadcast_checked(
        lookup.select(F.col("value").alias("_key"), F.col("price").alias("_bonus_price"), F.lit(True).alias("_matched")),
        max_broadcast_rows,
    )


def attach_bonus(
    valid: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    side: DataFrame | None = None,
) -> DataFrame:
    """Valid rows with ``bonus_type``, ``bonus_price`` and ``_matched`` from the reduced lookup.

    The key is compared exactly: case and white space count. ``side`` is a prepared
    :func:`bonus_side`, so jobs that enrich several times check the lookup once.
    """
    side = side if side is not None else bonus_side(lookup, max_broadcast_rows)
    joined = valid.join(side, valid["drive_unit"] == side["_key"], how)
    return joined.select(
        *valid.columns,
        F.lit(L.BONUS_TYPE).alias("bonus_type"),
        F.col("_bonus_price").alias("bonus_price"),
        F.coalesce(F.col("_matched"), F.lit(False)).alias("_matched"),
    )


def warehouse_rows(enriched: DataFrame) -> DataFrame:
    """The warehouse columns, in order: the listing without color and segment, plus the bonus."""
    return enriched.select(*L.WAREHOUSE_COLUMNS)


def unnest_first_match(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each valid row whose key has a bonus document, with the first document's price.

    The price may be NULL; such rows stay visible here and are quarantined by the ETL.
    """
    return warehouse_rows(attach_bonus(valid, lookup, how="inner"))


def unmatched_drive_units(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drive units of valid rows that equal no lookup key, with the rows each affects."""
    enriched = attach_bonus(valid.select("drive_unit"), lookup, how="left")
    return (
        enriched.where(~F.col("_matched"))
        .groupBy("drive_unit")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def cogroup_by_key(valid: DataFrame, bonuses: DataFrame, bonus_type: str = L.BONUS_TYPE) -> DataFrame:
    """One row per key on either side: listing count and price total, and the key's documents.

    Listings are aggregated per key rather than collected, so a hot key costs one
    partial row per task; documents are collected, sorted by id.
    """
    left = valid.groupBy(F.col("drive_unit").alias("key")).agg(
        F.count(F.lit(1)).alias("n_listings"), whole_total(F.col("price")).alias("sum_price")
    )
    right = (
        bonus_documents(bonuses, bonus_type)
        .groupBy(F.col("value").alias("key"))
        .agg(F.array_sort(F.collect_list(F.struct("_id", "price"))).alias("_docs"))
    )
    joined = left.join(right, "key", "full")
    return joined.select(
        "key",
        F.coalesce("n_listings", F.lit(0).cast("bigint")).alias("n_listings"),
        as_bigint(F.coalesce("sum_price", F.lit(0))).alias("sum_price"),
        F.coalesce(F.transform("_docs", lambda d: d["_id"]), F.array().cast("array<string>")).alias("bonus_ids"),
        F.coalesce(F.transform("_docs", lambda d: d["price"]), F.array().cast("array<bigint>")).alias(
            "bonus_price_list"
        ),
    )


# Outcome of a parsed text in the ETL, in the order the stages decide it.
OUTCOME_UNPARSEABLE = "unparseable"
OUTCOME_CHEAP = "cheap"
OUTCOME_INVALID = "invalid"
OUTCOME_UNMATCHED = "unmatched"
OUTCOME_LOADED = "loaded"


def classify_texts(parsed: DataFrame, side: DataFrame) -> DataFrame:
    """Parsed texts with their bonus (``bonus_price``), ``outcome`` and ``reject_reason``.

    One broadcast left join against the prepared lookup side serves every row, so a
    report that needs both parse and enrichment counts reads the parsed texts once.
    ``reject_reason`` is the parse reason, or ``no_bonus`` / ``null_bonus_price`` for a
    valid row without a usable bonus, else NULL.
    """
    joined = parsed.join(side, parsed["drive_unit"] == side["_key"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    bonus_reason = F.when(~matched, F.lit(L.REASON_NO_BONUS)).when(
        F.col("_bonus_price").isNull(), F.lit(L.REASON_NULL_BONUS_PRICE)
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit(OUTCOME_UNPARSEABLE))
        .when(F.col("price") < L.MIN_PRICE, F.lit(OUTCOME_CHEAP))
        .when(F.col("drive_unit") == "", F.lit(OUTCOME_INVALID))
        .when(bonus_reason.isNotNull(), F.lit(OUTCOME_UNMATCHED))
        .otherwise(F.lit(OUTCOME_LOADED))
    )
    reject = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        outcome == OUTCOME_UNMATCHED, bonus_reason
    )
    return joined.select(
        *parsed.columns,
        F.col("_bonus_price").alias("bonus_price"),
        outcome.alias("outcome"),
        reject.alias("reject_reason"),
    )


def lookup_drift(valid: DataFrame, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Keys whose bonus differs between two loads of the lookup, with the valid rows each affects.

    ``earlier`` and ``later`` are reduced lookups (:func:`bonus_lookup`). A key that a load
    lacks has the same bonus there as one with a NULL price: none.
    """
    old = earlier.select(F.col("value").alias("drive_unit"), F.col("price").alias("old_price"))
    new = later.select(F.col("value").alias("drive_unit"), F.col("price").alias("new_price"))
    changed = old.join(new, "drive_unit", "full").where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    counts = valid.groupBy("drive_unit").agg(F.count(F.lit(1)).alias("n_rows"))
    return changed.join(counts, "drive_unit", "left").select(
        "drive_unit", "old_price", "new_price", F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")
    )


def sink_rows(classified: DataFrame, keys: list[str], rejected: list, with_ids: bool = False) -> dict[str, DataFrame]:
    """What each sink takes of classified texts: documents, warehouse rows, quarantine.

    ``keys``, such as the file name, come first in every sink and, with the text, give a
    document its ``_id``, which stays the same when the text is loaded again. ``rejected``
    are the columns that the quarantine keeps besides the text and the reason. ``with_ids``
    gives warehouse and quarantine rows the ``_id`` as well.
    """
    doc_id = F.sha2(F.concat_ws("\u0000", *keys, "value"), 256).alias("_id")

    own_id = [doc_id] if with_ids else []

    def having(*outcomes: str) -> DataFrame:
        return classified.where(F.col("outcome").isin(*outcomes))

    return {
        "valid_cars": having(OUTCOME_UNMATCHED, OUTCOME_LOADED).select(doc_id, *keys, *L.LISTING_COLUMNS),
        "invalid_cars": having(OUTCOME_INVALID).select(doc_id, *keys, *L.LISTING_COLUMNS),
        "car_pricing": having(OUTCOME_LOADED)
        .withColumn("bonus_type", F.lit(L.BONUS_TYPE))
        .select(*own_id, *keys, *L.WAREHOUSE_COLUMNS),
        "quarantine": having(OUTCOME_UNPARSEABLE, OUTCOME_UNMATCHED).select(
            *own_id, *keys, "value", F.col("reject_reason").alias("reason"), *rejected
        ),
    }


# Parsed text columns that a bonus may apply to.
BONUS_COLUMNS = ["make", "model", "condition", "fuel_type", "color", "transmission", "drive_unit", "segment"]


def enrich_by_type(valid: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Valid rows with every bonus that applies to them, as warehouse rows.

    A bonus applies where the column that its type names equals its value exactly. Of documents
    with equal type and value the one with the smallest ``_id`` counts; without a price it gives
    no row. Each listing has at most one row for each type.
    """
    lookup = (
        bonuses.where(F.col("type").isin(BONUS_COLUMNS) & F.col("value").isNotNull())
        .groupBy(F.col("type").alias("bonus_type"), F.col("value").alias("_key"))
        .agg(F.min(F.struct("_id", "price")).getField("price").alias("bonus_price"))
        .where(F.col("bonus_price").isNotNull())
    )
    keys = F.inline(F.array(*[F.struct(F.lit(c).alias("bonus_type"), F.col(c).alias("_key")) for c in BONUS_COLUMNS]))
    return warehouse_rows(valid.select("*", keys).join(broadcast_checked(lookup), ["bonus_type", "_key"]))
