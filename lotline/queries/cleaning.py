"""Jobs on raw lines and their parsing: header filter, dedup, shape and conversion audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline import listing as L
from lotline.operators import lines as ops
from lotline.operators import parsing
from lotline.operators.routing import filter_min_price as _min_price
from lotline.queries.common import etl, lines


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that does not start with the header prefix 'make'."""
    return ops.drop_header_lines(lines(spark, data_dir)).select("line_id", "file_name", "line_no", "value")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-header texts with copies, files and first line id."""
    return ops.distinct_lines(ops.drop_header_lines(lines(spark, data_dir)))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split at each comma, with its field count."""
    return ops.split_lines(lines(spark, data_dir))


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct texts and files per field count."""
    return ops.field_count_profile(lines(spark, data_dir))


def header_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-like lines and whether the header filter drops them."""
    return ops.header_line_audit(lines(spark, data_dir))


def cross_file_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header texts present in more than one file."""
    return ops.cross_file_duplicate_lines(ops.drop_header_lines(lines(spark, data_dir)))


def parse_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings: one row per distinct non-header text that parses."""
    return etl(spark, data_dir).rows.select(*L.LISTING_COLUMNS)


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-header texts that fail parsing, with the first reason."""
    texts = ops.distinct_lines(ops.drop_header_lines(lines(spark, data_dir)))
    return parsing.parse_errors(texts)


def numeric_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw texts of the numeric fields with their conversion."""
    return parsing.numeric_field_values(ops.drop_header_lines(lines(spark, data_dir)))


def make_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw make spellings that differ only in case, hyphen or surrounding space."""
    return parsing.make_spelling_variants(ops.drop_header_lines(lines(spark, data_dir)))


def near_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows equal in all columns that come from different texts."""
    return parsing.near_duplicate_rows(etl(spark, data_dir).rows.select(*L.LISTING_COLUMNS))


def filter_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed listings priced at least 7000."""
    return _min_price(etl(spark, data_dir).rows.select(*L.LISTING_COLUMNS))
