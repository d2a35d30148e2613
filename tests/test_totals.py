"""Totals of dirty prices near the 64-bit limit."""

from pyspark.sql import functions as F

from lotline.functions.numbers import as_bigint, whole_total


def test_totals_beyond_64_bits_are_null(spark):
    # Two made-up prices at the largest value that the parser accepts.
    rows = spark.createDataFrame([("front", 2**63 - 1), ("front", 2**63 - 1), ("rear", 5)], "drive_unit string, price long")
    totals = rows.groupBy("drive_unit").agg(as_bigint(whole_total(F.col("price"))).alias("total"))
    assert dict(totals.collect()) == {"front": None, "rear": 5}
