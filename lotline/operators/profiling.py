"""The exploration ("profile") view of the raw listing files and its summaries.

The profile view reads the raw lines the way a headed CSV reader sees them: header
lines are dropped, repeats are kept, an empty or ``nan`` field is missing in every
column, and numeric columns hold numbers only. Rows keep ``line_id`` (file order)
and ``file_name`` so order-dependent questions have an explicit order column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline import listing as L
from lotline.functions import evaluate_once, field_at, integer_field, split_fields, starts_with
from lotline.functions.numbers import decimal_field
from lotline.operators.joins import broadcast_checked, join_null_safe
from lotline.operators.materialize import checkpointed
from lotline.operators.stats import (
    exact_quantiles,
    ordinal_within,
    quantiles_from_counts,
    summary_from_counts,
    value_counts_by,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_rows(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed profile rows of all non-header lines with at least twelve fields.

    A line whose numeric field is present but not a number is left out. ``keep``
    names input columns carried along (``line_id`` first, for order).
    """
    data = lines.where(~starts_with(F.col("value"), L.HEADER_PREFIX)).select(
        *keep, split_fields(F.col("value")).alias("_f")
    )
    texts = []
    for i, (name, _) in enumerate(L.PROFILE_FIELDS):
        text = field_at(F.col("_f"), i)
        missing = (text == "") | ((F.length(text) == 3) & (F.lower(text) == "nan"))
        texts.append(F.when(~missing, text).alias(name))
    nulled = evaluate_once(
        data, [*[F.col(k) for k in keep], (F.size("_f") >= L.N_LISTING_FIELDS).alias("_wide"), *texts]
    ).where("_wide")
    converted = []
    ok = F.lit(True)
    for name, dtype in L.PROFILE_FIELDS:
        text = F.col(name)
        if isinstance(dtype, T.LongType):
            conv = integer_field(text)
        elif isinstance(dtype, T.DoubleType):
            conv = decimal_field(text)
        else:
            conv = text
        if name in L.PROFILE_NUMERIC_COLUMNS:
            ok = ok & (text.isNull() | conv.isNotNull())
        converted.append(conv.alias(name))
    typed = evaluate_once(nulled, [*[F.col(k) for k in keep], *converted, ok.alias("_ok")])
    return typed.where("_ok").drop("_ok")


def numeric_long(rows: DataFrame, columns: list[str] = L.PROFILE_NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, v) pairs of the numeric columns, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    return rows.select(F.inline(pairs))


def _column_list(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, position int")


def describe_numeric(rows: DataFrame, columns: list[str] = L.PROFILE_NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, stddev, min, interpolated quartiles and max per numeric column.

    All statistics derive from one count of rows per (column, value), so the rows are
    read once; columns without values still get a row, with n = 0.
    """
    counts = checkpointed(value_counts_by(numeric_long(rows, columns), ["column_name"], "v"))
    summary = summary_from_counts(counts, ["column_name"])
    quart = quantiles_from_counts(counts, ["column_name"], QUARTILES).drop("n")
    # One row per listed column: the size is fixed by the column list.
    names = F.broadcast(_column_list(rows.sparkSession, columns))
    out = names.join(summary, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        "mean",
        "stddev",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def describe_column(rows: DataFrame, column: str) -> DataFrame:
    """The numeric summary of one column, as a single row without a name."""
    return describe_numeric(rows, [column]).drop("column_name")


def count_above(rows: DataFrame, column: str, limit: float) -> DataFrame:
    """Rows whose ``column`` is strictly above ``limit``; NULL is not counted."""
    return rows.agg(F.count_if(F.col(column) > limit).alias("n"))


def null_counts(rows: DataFrame, columns: list[str] = L.PROFILE_COLUMNS) -> DataFrame:
    """Missing values per column, with the column's position; one pass over the rows."""
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(c).alias("n_null"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(pairs))


def null_counts_by_file(rows: DataFrame, columns: list[str] = L.PROFILE_COLUMNS) -> DataFrame:
    """Rows and missing values per (file, column) for every file with a profile row."""
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns])
    return per_file.select("file_name", "n_rows", F.inline(pairs)).select(
        "file_name", "column_name", "n_rows", "n_null"
    )


def _stack_text_columns(rows: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return rows.select(*extra, F.inline(pairs))


def distinct_values_first_seen(rows: DataFrame, columns: list[str] = ("make", "color", "drive_unit")) -> DataFrame:
    """Distinct values (NULL included) per column in order of first appearance."""
    per_value = (
        _stack_text_columns(rows, list(columns), ["line_id"])
        .groupBy("column_name", "value")
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("n_rows"))
    )
    ranked = ordinal_within(per_value, ["column_name"], "first_line_id")
    return ranked.select("column_name", "value", "first_line_id", "ordinal", "n_rows")


def value_counts(
    rows: DataFrame,
    columns: list[str] = ("condition", "fuel_type", "color", "transmission", "drive_unit", "segment"),
) -> DataFrame:
    """Rows per value (NULL included) of each categorical column, and their share of all rows."""
    counted = (
        _stack_text_columns(rows, list(columns), [])
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Every column counts all rows. A filter here would be pushed down to a second scan.
    total = counted.agg(F.sum(F.when(F.col("column_name") == columns[0], F.col("n")))).scalar()
    return counted.select("column_name", "value", "n", (F.col("n") / total).alias("share"))


def histogram(rows: DataFrame, column: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins over [lo, hi]; the last bin is closed, outside values ignored.

    All bins are returned, empty ones with 0.
    """
    v = F.col(column)
    width = (hi - lo) / bins
    idx = F.least(F.floor((v.cast("double") - F.lit(float(lo))) * F.lit(float(bins)) / F.lit(float(hi - lo))) + 1, F.lit(bins))
    counted = (
        rows.where(v.isNotNull() & (v >= lo) & (v <= hi))
        .groupBy(idx.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = rows.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counted, "bin", "left")
        .select(
            "bin",
            (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(float(width))).alias("lower"),
            (F.lit(float(lo)) + F.col("bin") * F.lit(float(width))).alias("upper"),
            F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        )
    )


def duplicate_rows(rows: DataFrame, columns: list[str] = L.PROFILE_COLUMNS) -> DataFrame:
    """Every row whose data tuple occurs more than once (NULL equals NULL), with ``n_copies``.

    Tuples are counted with a partial aggregation; only repeated tuples are joined back,
    so a tuple holding many rows never sits in one window partition.
    """
    repeated = (
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)
    )
    return join_null_safe(rows, repeated, list(columns)).select(*rows.columns, "n_copies")


def duplicate_row_count(rows: DataFrame, columns: list[str] = L.PROFILE_COLUMNS) -> DataFrame:
    """One row: how many rows have a data tuple that occurs more than once."""
    return (
        rows.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.when(F.col("_c") >= 2, F.col("_c"))), F.lit(0).cast("bigint")).alias("n_duplicate_rows"))
    )


def fuel_mix_by_year(rows: DataFrame, fuels: list[str] = ("petrol", "diesel", "electric", "hybrid", "lpg")) -> DataFrame:
    """Rows per year by fuel type, with other and missing fuel types and the total."""
    fuel = F.col("fuel_type")
    known = [F.count_if(fuel == f).alias(f) for f in fuels]
    other = F.count_if(fuel.isNotNull() & ~fuel.isin(*fuels)).alias("other")
    missing = F.count_if(fuel.isNull()).alias("missing")
    return rows.where(F.col("year").isNotNull()).groupBy("year").agg(*known, other, missing, F.count(F.lit(1)).alias("total"))


def price_outliers_by_make(rows: DataFrame, value: str = "price_usd", key: str = "make", k: float = 1.5) -> DataFrame:
    """Rows outside their make's interquartile fences [q1 - k iqr, q3 + k iqr]."""
    priced = rows.where(F.col(value).isNotNull())
    quart = exact_quantiles(priced, [key], value, {"q1": 0.25, "q3": 0.75}).drop("n")
    fences = broadcast_checked(checkpointed(quart))
    joined = join_null_safe(priced.select("line_id", key, value), fences, [key])
    iqr = F.col("q3") - F.col("q1")
    side = F.when(F.col(value) < F.col("q1") - k * iqr, F.lit("low")).when(F.col(value) > F.col("q3") + k * iqr, F.lit("high"))
    return joined.select("line_id", key, value, "q1", "q3", side.alias("side")).where(F.col("side").isNotNull())


def profile_listings(rows: DataFrame, columns: list[str] = L.PROFILE_COLUMNS) -> DataFrame:
    """One summary row per column: missing, distinct, numeric statistics and duplicate rows.

    Every column of every row is counted once per (column, value) in a single
    aggregation; missing and distinct counts, moments and exact quartiles all derive
    from that table. Duplicate rows take a second aggregation over whole tuples.
    """
    spark = rows.sparkSession
    numeric = [c for c in columns if c in L.PROFILE_NUMERIC_COLUMNS]
    entries = []
    for c in columns:
        if c in numeric:
            d = F.col(c).cast("double")
            text, num = F.lit(None).cast("string"), F.when(d == 0, F.lit(0.0)).otherwise(d)
        else:
            text, num = F.col(c), F.lit(None).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), text.alias("s"), num.alias("d")))
    per_value = checkpointed(
        rows.select(F.inline(F.array(*entries))).groupBy("column_name", "s", "d").agg(F.count(F.lit(1)).alias("_c"))
    )
    present = F.col("s").isNotNull() | F.col("d").isNotNull()
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_c").alias("n_rows"),
        F.coalesce(F.sum(F.when(~present, F.col("_c"))), F.lit(0).cast("bigint")).alias("n_missing"),
        F.count_if(present).alias("n_distinct"),
    )
    counts = per_value.where(F.col("d").isNotNull()).select("column_name", F.col("d").alias("_v"), "_c")
    stats = summary_from_counts(counts, ["column_name"]).drop("n")
    quart = quantiles_from_counts(counts, ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    dups = duplicate_row_count(rows, columns).scalar()
    # One row per listed column: the size is fixed by the column list.
    names = F.broadcast(_column_list(spark, list(columns)))
    zero = F.lit(0).cast("bigint")
    return (
        names.join(per_column, "column_name", "left")
        .join(stats, "column_name", "left")
        .join(quart, "column_name", "left")
        .select(
            "column_name",
            "position",
            F.coalesce("n_rows", zero).alias("n_rows"),
            F.coalesce("n_missing", zero).alias("n_missing"),
            F.coalesce("n_distinct", zero).alias("n_distinct"),
            "mean",
            "stddev",
            "min",
            "q1",
            "median",
            "q3",
            "max",
            dups.alias("n_duplicate_rows"),
        )
    )
