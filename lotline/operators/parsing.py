"""Parsing listing texts into typed listings, and the audits of that parsing.

Parsing is one projection of column expressions: split at every comma, take fields by
position, convert numbers with strict patterns. Instead of failing the job on the first
bad line, every row carries ``reason``: NULL when the text parsed, else the first
failure in the order field count, price, year, mileage, volume. Callers filter on it
and quarantine the rest, and because the reason is materialised together with the
values, a lazily pruned column can never hide a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline import listing as L
from lotline.functions import (
    canonical_make,
    evaluate_once,
    field_at,
    float_field,
    integer_field,
    normalize_make,
    nullable_float_field,
    split_fields,
)

_POS = {name: i for i, name in enumerate(L.LISTING_COLUMNS)}


def parse_listing_text(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds the twelve typed listing columns, ``n_fields`` and ``reason`` to ``df``.

    make has each '-' replaced by ' '; price and year are 64-bit integers; mileage is a
    float where ``nan`` gives NaN; volume is NULL for exactly '' or 'nan', else a float.
    Text fields are kept exactly. Fields after the twelfth are ignored.
    """
    fields = split_fields(F.col(value))
    with_fields = df.withColumn("_fields", fields)
    f = F.col("_fields")

    def raw(name: str):
        return field_at(f, _POS[name])

    price = integer_field(raw("price"))
    year = integer_field(raw("year"))
    mileage = float_field(raw("mileage"))
    volume, volume_ok = nullable_float_field(raw("volume"), L.VOLUME_NULL_TEXTS)
    nf = F.size(f)
    reason = (
        F.when(nf < L.N_LISTING_FIELDS, F.lit(L.REASON_TOO_FEW_FIELDS))
        .when(price.isNull(), F.lit(L.REASON_BAD_PRICE))
        .when(year.isNull(), F.lit(L.REASON_BAD_YEAR))
        .when(mileage.isNull(), F.lit(L.REASON_BAD_MILEAGE))
        .when(~volume_ok, F.lit(L.REASON_BAD_VOLUME))
    )
    typed = {
        "make": normalize_make(raw("make")),
        "model": raw("model"),
        "price": price,
        "year": year,
        "condition": raw("condition"),
        "mileage": mileage,
        "fuel_type": raw("fuel_type"),
        "volume": volume,
        "color": raw("color"),
        "transmission": raw("transmission"),
        "drive_unit": raw("drive_unit"),
        "segment": raw("segment"),
    }
    others = [c for c in df.columns if c not in typed]
    return evaluate_once(
        with_fields,
        [
            *[F.col(c) for c in others],
            *[typed[name].alias(name) for name in L.LISTING_COLUMNS],
            nf.alias("n_fields"),
            reason.alias("reason"),
        ],
    )


def listing_text() -> Column:
    """The twelve columns of a parsed listing as one line, the same line for equal listings.

    As in grouping, NULL equals NULL, NaN equals NaN and negative zero equals zero.
    """
    numbers = {name: F.col(name) + F.lit(0.0) for name in ("mileage", "volume")}
    texts = [F.coalesce(numbers.get(name, F.col(name)).cast("string"), F.lit("")) for name in L.LISTING_COLUMNS]
    return F.concat_ws(L.FIELD_SEPARATOR, *texts)


def listing_columns(fields: Column) -> list[Column]:
    """The twelve columns from the fields of a :func:`listing_text`, which needs none of a feed line's checks."""
    texts = {name: field_at(fields, position) for name, position in _POS.items()}
    texts["volume"] = F.nullif(texts["volume"], F.lit(""))
    return [texts[name].cast(kind).alias(name) for name, kind in L.LISTING_FIELDS]


def parsed_rows(parsed: DataFrame) -> DataFrame:
    """The rows of a :func:`parse_listing_text` result that parsed, as the twelve columns."""
    return parsed.where(F.col("reason").isNull()).select(*L.LISTING_COLUMNS)


def parse_errors(texts: DataFrame) -> DataFrame:
    """Distinct texts (with ``copies`` and ``n_files``) that fail parsing, with the first reason."""
    return (
        parse_listing_text(texts.select("value", "copies", "n_files"))
        .where(F.col("reason").isNotNull())
        .select("value", "reason", "n_fields", "copies", "n_files")
    )


def numeric_field_values(lines: DataFrame) -> DataFrame:
    """Every distinct raw text of the numeric positions, with its conversion.

    Texts are counted first and converted afterwards, so each distinct text is
    converted once however often it occurs.
    """
    f = split_fields(F.col("value"))
    positions = [("price", _POS["price"]), ("year", _POS["year"]), ("mileage", _POS["mileage"]), ("volume", _POS["volume"])]
    pairs = F.array(*[F.struct(F.lit(name).alias("field_name"), field_at(f, pos).alias("raw")) for name, pos in positions])
    counted = (
        lines.where(F.size(f) >= L.N_LISTING_FIELDS)
        .select(F.inline(pairs))
        .groupBy("field_name", "raw")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    raw = F.col("raw")
    name = F.col("field_name")
    volume, volume_ok = nullable_float_field(raw, L.VOLUME_NULL_TEXTS)
    as_double = (
        F.when(name.isin("price", "year"), integer_field(raw).cast("double"))
        .when(name == "mileage", float_field(raw))
        .otherwise(volume)
    )
    ok = F.when(name == "volume", volume_ok).otherwise(as_double.isNotNull())
    return counted.select("field_name", "raw", ok.alias("ok"), as_double.alias("as_double"), "n_lines")


def make_spelling_variants(lines: DataFrame) -> DataFrame:
    """Raw make spellings grouped by a case-, hyphen- and space-insensitive form.

    Lines are first counted per raw make, so the grouping by canonical form only sees
    one row per distinct spelling.
    """
    f = split_fields(F.col("value"))
    per_spelling = (
        lines.where(F.size(f) >= L.N_LISTING_FIELDS)
        .select(field_at(f, 0).alias("raw_make"))
        .groupBy("raw_make")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy(canonical_make(F.col("raw_make")).alias("canonical"))
        .agg(F.array_sort(F.collect_list("raw_make")).alias("spellings"), F.sum("n").alias("n_lines"))
        .where(F.size("spellings") >= 2)
    )


def near_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Groups of parsed rows (one per distinct text) equal in all twelve columns.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return (
        rows.groupBy(*L.LISTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_texts"))
        .where(F.col("n_texts") >= 2)
    )
