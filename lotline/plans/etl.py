"""The batch listings ETL.

    lines -> drop header lines -> distinct texts -> parse -> price floor
                                                     |-> invalid (drive_unit '') -> invalid_cars
                                                     '-> valid -> valid_cars
                               bonus lookup ---------------'-> enrich -> warehouse (car_pricing)

Deduplication is by exact text over the whole input, before parsing, so two texts that
parse to equal rows both load. Unparseable texts and valid rows without a usable bonus
are quarantined with a reason instead of stopping the run. The distinct texts are parsed
and classified once and staged by outcome; each of the four outputs reads its own part.
The required warehouse columns are checked for NULL before anything is written.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import as_bigint, whole_total
from lotline import listing as L
from lotline.operators.joins import DEFAULT_BROADCAST_MAX_ROWS
from lotline.operators.lines import drop_header_lines
from lotline.operators.materialize import staged
from lotline.operators.lookup import (
    OUTCOME_INVALID,
    OUTCOME_LOADED,
    OUTCOME_UNMATCHED,
    OUTCOME_UNPARSEABLE,
    bonus_lookup,
    bonus_side,
    classify_texts,
    sink_rows,
)
from lotline.operators.parsing import parse_listing_text
from lotline.operators.routing import filter_min_price, route_invalid, route_valid
from lotline.sources.sinks import FILE_FORMATS, with_document_id, write_part


class SchemaViolation(ValueError):
    """Rows bound for the warehouse hold NULL in a required column, or a column has another type."""


def distinct_texts(lines: DataFrame) -> DataFrame:
    """Non-header texts, once each, with the smallest line id holding them."""
    return drop_header_lines(lines).groupBy("value").agg(F.min("line_id").alias("first_line_id"))


@dataclass
class EtlFrames:
    """The stages of the ETL as lazy DataFrames over one parsed set of distinct texts."""

    parsed: DataFrame
    lookup: DataFrame
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS

    @property
    def rows(self) -> DataFrame:
        """Parsed rows with their source text and first line id."""
        return self.parsed.where(F.col("reason").isNull()).select("value", "first_line_id", *L.LISTING_COLUMNS)

    @property
    def priced(self) -> DataFrame:
        return filter_min_price(self.rows)

    @property
    def valid(self) -> DataFrame:
        return route_valid(self.priced)

    @property
    def invalid(self) -> DataFrame:
        return route_invalid(self.priced)

    @cached_property
    def lookup_side(self) -> DataFrame:
        """The size-checked join side of the lookup, prepared once per run."""
        return bonus_side(self.lookup, self.max_broadcast_rows)

    @property
    def classified(self) -> DataFrame:
        """Every distinct text with its bonus (if any), its outcome and why it is rejected."""
        return classify_texts(self.parsed, self.lookup_side)

    @property
    def sinks(self) -> dict[str, DataFrame]:
        """The rows of each sink."""
        return etl_sinks(self.classified)

    @property
    def warehouse(self) -> DataFrame:
        return self.sinks["car_pricing"]

    @property
    def quarantine(self) -> DataFrame:
        """Rejected texts: parse failures (no drive unit) and valid rows with no usable bonus."""
        return self.sinks["quarantine"]

    def documents(self, rows: DataFrame) -> DataFrame:
        """Document form of valid or invalid rows: a stable ``_id`` and the twelve fields."""
        return with_document_id(rows, "value").select("_id", *L.LISTING_COLUMNS)


def etl_sinks(classified: DataFrame) -> dict[str, DataFrame]:
    """The rows of each sink; the quarantine names the drive unit that has no usable bonus."""
    drive_unit = F.when(F.col("outcome") == OUTCOME_UNMATCHED, F.col("drive_unit")).alias("drive_unit")
    return sink_rows(classified, [], [drive_unit, "first_line_id"])


def etl_frames(lines: DataFrame, bonuses: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> EtlFrames:
    """Lazy stages of the ETL; nothing runs until a stage is used."""
    parsed = parse_listing_text(distinct_texts(lines))
    return EtlFrames(parsed, bonus_lookup(bonuses), max_broadcast_rows)


def required_null_counts(rows: DataFrame) -> DataFrame:
    """One row: NULL count of every required warehouse column."""
    required = [name for name, _, req in L.WAREHOUSE_FIELDS if req]
    return rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])


def other_types(rows: DataFrame) -> dict[str, str]:
    """Warehouse columns whose type in ``rows`` is not the declared one, with the type they have."""
    found = dict(rows.dtypes)
    return {name: found.get(name, "missing") for name, kind, _ in L.WAREHOUSE_FIELDS if found.get(name) != kind.simpleString()}


def check_required(rows: DataFrame) -> None:
    """Raises :class:`SchemaViolation` when a warehouse column has another type than declared,
    or a required one holds NULL."""
    if wrong := other_types(rows):
        raise SchemaViolation(f"warehouse columns have other types than declared: {wrong}")
    counts = required_null_counts(rows).first().asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise SchemaViolation(f"required warehouse columns hold NULL: {bad}")


@dataclass
class EtlOutputs:
    """Sink folders of the ETL; each run writes under ``run_id=<id>`` inside them. None
    stands for a sink that goes to a connector or a catalog table."""

    valid_cars: str | None
    invalid_cars: str | None
    car_pricing: str | None
    quarantine: str


def run_listings_etl(
    lines: DataFrame,
    bonuses: DataFrame,
    output_dir: str,
    warehouse_table: str | None = None,
    document_format: str = "json",
    warehouse_format: str = "parquet",
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    run_id: str | None = None,
    document_options: dict | None = None,
    warehouse_options: dict | None = None,
) -> EtlOutputs:
    """Runs the batch ETL and adds its three outputs and its quarantine.

    ``lines`` needs ``line_id`` and ``value`` (see :mod:`lotline.sources`). The warehouse
    rows are checked before anything is written. Files go to ``<sink>/run_id=<run_id>``
    with overwrite: a new run adds to what earlier runs wrote, while a retried run (same
    ``run_id``) replaces its own partial output. Connectors, chosen by format and set up by
    the options (see :func:`lotline.sources.sinks.write_part`), and a catalog table given
    as ``warehouse_table`` are appended to.
    """
    part = f"run_id={run_id or uuid.uuid4().hex}"
    folders = {sink: os.path.join(output_dir, sink) for sink in ("valid_cars", "invalid_cars", "car_pricing", "quarantine")}
    with staged(etl_frames(lines, bonuses, max_broadcast_rows).classified, "classified-texts", "outcome") as texts:
        rows = etl_sinks(texts)
        check_required(rows["car_pricing"])
        for sink in ("valid_cars", "invalid_cars"):
            write_part(rows[sink], folders[sink], part, document_format, document_options)
        if warehouse_table:
            rows["car_pricing"].write.mode("append").format(warehouse_format).saveAsTable(warehouse_table)
        else:
            write_part(rows["car_pricing"], folders["car_pricing"], part, warehouse_format, warehouse_options)
        write_part(rows["quarantine"], folders["quarantine"], part)
    if document_format not in FILE_FORMATS:
        folders |= {"valid_cars": None, "invalid_cars": None}
    if warehouse_table or warehouse_format not in FILE_FORMATS:
        folders["car_pricing"] = None
    return EtlOutputs(**folders)


def stage_counts(lines: DataFrame, bonuses: DataFrame) -> DataFrame:
    """One row reconciling the ETL: rows after each stage and the loaded totals.

    Line counts take one pass over the lines; every other figure comes from one pass
    over the classified distinct texts.
    """
    staged = etl_frames(lines, bonuses)
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("value").startswith(L.HEADER_PREFIX)).alias("n_after_header"),
    )
    outcome = F.col("outcome")
    loaded = outcome == OUTCOME_LOADED
    priced = outcome.isin(OUTCOME_INVALID, OUTCOME_UNMATCHED, OUTCOME_LOADED)
    valid = outcome.isin(OUTCOME_UNMATCHED, OUTCOME_LOADED)
    zero = F.lit(0).cast("bigint")
    text_counts = classify_texts(staged.parsed, staged.lookup_side).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(outcome == OUTCOME_UNPARSEABLE).alias("n_unparseable"),
        F.count_if(outcome != OUTCOME_UNPARSEABLE).alias("n_parsed"),
        F.count_if(priced).alias("n_priced"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(outcome == OUTCOME_INVALID).alias("n_invalid"),
        F.count_if(outcome == OUTCOME_UNMATCHED).alias("n_unmatched"),
        F.count_if(loaded).alias("n_enriched"),
        as_bigint(F.coalesce(whole_total(F.when(loaded, F.col("price"))), zero)).alias("sum_price"),
        as_bigint(F.coalesce(whole_total(F.when(loaded, F.col("bonus_price"))), zero)).alias("sum_bonus_price"),
    )
    texts = text_counts.select(F.struct(*text_counts.columns)).scalar()
    return line_counts.select("n_lines", "n_after_header", *[texts[c].alias(c) for c in text_counts.columns])


def warehouse_schema_check(rows: DataFrame) -> DataFrame:
    """One row per warehouse column: its type in ``rows``, required flag, NULL and empty-string counts.

    ``violates`` marks required columns that hold NULL and columns of another type than declared.
    """
    found, wrong = dict(rows.dtypes), other_types(rows)
    aggs = []
    for name, dtype, _ in L.WAREHOUSE_FIELDS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n_{name}"))
        if dtype.simpleString() == "string":
            aggs.append(F.count_if(F.col(name) == "").alias(f"e_{name}"))
    counts = rows.agg(*aggs)
    entries = []
    for pos, (name, dtype, required) in enumerate(L.WAREHOUSE_FIELDS):
        n_null = F.col(f"n_{name}")
        n_empty = F.col(f"e_{name}") if dtype.simpleString() == "string" else F.lit(0).cast("bigint")
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(pos).alias("position"),
                F.lit(found[name]).alias("spark_type"),
                F.lit(required).alias("required"),
                n_null.alias("n_null"),
                n_empty.alias("n_empty"),
                (F.lit(name in wrong) | (F.lit(required) & (n_null > 0))).alias("violates"),
            )
        )
    return counts.select(F.inline(F.array(*entries)))
