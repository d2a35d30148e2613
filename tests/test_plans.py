"""Physical plans: what the jobs promise about pushdown, broadcast and Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lotline.operators.lookup import attach_bonus, bonus_lookup
from lotline.plans.etl import SchemaViolation, check_required, etl_frames, warehouse_schema_check
from lotline.queries import cleaning, enrichment, profiling, reports, uploads
from lotline.queries.common import bonuses, etl, lines

LAZY_MODULES = (cleaning, enrichment, profiling, reports, uploads)
LAZY_JOBS = {
    name: fn
    for m in LAZY_MODULES
    for name, fn in vars(m).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
    and name not in ("event_driven_ingest", "quarantine_by_file")
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(LAZY_JOBS[name](spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_lookup_join_is_broadcast(spark, small_dir):
    text = plan_text(etl(spark, small_dir).warehouse)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_scan_prunes_columns_and_pushes_the_header_filter(spark, small_dir):
    text = plan_text(cleaning.parse_listing_lines(spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in text
    assert "Not(StringStartsWith(value,make))" in text


def test_arrival_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(uploads.accepted_upload_files(spark, small_dir))
    assert "StringContains(file_name,in/)" in text


def test_lookup_above_the_bound_is_joined_without_broadcast(spark, small_dir):
    staged = etl(spark, small_dir)
    lookup = bonus_lookup(bonuses(spark, small_dir))
    capped = attach_bonus(staged.valid, lookup, how="left", max_broadcast_rows=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(capped)
        got = sorted((r.drive_unit, r.bonus_price) for r in capped.select("drive_unit", "bonus_price").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    want = sorted(
        (r.drive_unit, r.bonus_price)
        for r in attach_bonus(staged.valid, lookup, how="left").select("drive_unit", "bonus_price").collect()
    )
    assert got == want


def test_required_columns_are_checked(spark):
    # A made-up warehouse row whose model is missing.
    rows = spark.createDataFrame(
        [("audi", None, 7000, 2008, "used", 1.0, "petrol", None, "manual", "front", "drive_unit", 100)],
        "make string, model string, price bigint, year bigint, condition string, mileage double, fuel_type string, "
        "volume double, transmission string, drive_unit string, bonus_type string, bonus_price bigint",
    )
    with pytest.raises(SchemaViolation, match="model"):
        check_required(rows)
    filled = rows.withColumn("model", F.lit("a4"))
    check_required(filled)
    with pytest.raises(SchemaViolation, match="price.*int"):
        check_required(filled.withColumn("price", F.col("price").cast("int")))
    violations = warehouse_schema_check(filled.withColumn("price", F.col("price").cast("int"))).where("violates").collect()
    assert [(r.column_name, r.spark_type) for r in violations] == [("price", "int")]


def test_parse_runs_after_dedup(spark, small_dir):
    staged = etl_frames(lines(spark, small_dir), bonuses(spark, small_dir))
    text = plan_text(staged.rows)
    # The parse generator sits above the dedup aggregation, so each text is parsed once.
    assert text.index("Generate") < text.index("HashAggregate")


def test_totals_share_the_scan_of_the_counts(spark, small_dir):
    from lotline.queries import profiling, reports

    for job in (profiling.value_counts, reports.approx_heavy_makes):
        result = job(spark, small_dir)
        result.collect()
        text = plan_text(result)
        assert "ReusedExchange" in text or text.count("Scan parquet") <= 1, text
