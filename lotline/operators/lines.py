"""Operators on raw listing lines, before any parsing.

All of them are narrow filters or hash aggregations keyed by the line text or file
name; Spark aggregates partially on the map side, so a text or file holding a large
share of all lines still reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import n_fields, split_fields, starts_with
from lotline.listing import HEADER_LINE, HEADER_PREFIX


def drop_header_lines(lines: DataFrame, prefix: str = HEADER_PREFIX, value: str = "value") -> DataFrame:
    """Drops every line starting with ``prefix`` (case-sensitive, untrimmed), anywhere in a file.

    A data line whose make begins with the prefix is dropped too; that is the rule.
    """
    return lines.where(~starts_with(F.col(value), prefix))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per exact text: copies, number of files and the first line id holding it."""
    return lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("line_id").alias("first_line_id"),
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Each line's fields (empty and trailing empty fields kept) and their count."""
    fields = split_fields(F.col("value"))
    return lines.select("line_id", fields.alias("fields"), F.size(fields).alias("n_fields"))


def field_count_profile(lines: DataFrame) -> DataFrame:
    """Lines, distinct texts and files per field count."""
    return (
        lines.select(n_fields(F.col("value")).alias("n_fields"), "value", "file_name")
        .groupBy("n_fields")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("value").alias("n_distinct"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def header_line_audit(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Lines starting with the header prefix in any letter case, and what the filter does to them."""
    head = F.substring(F.col("value"), 1, len(prefix))
    return lines.where(F.lower(head) == prefix.lower()).select(
        "line_id",
        "file_name",
        "line_no",
        "value",
        starts_with(F.col("value"), prefix).alias("dropped"),
        (F.col("value") == F.lit(HEADER_LINE)).alias("exact_header"),
        (F.col("line_no") == 0).alias("first_line"),
    )


def cross_file_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Texts present in two or more files; per-file ingestion loads each once per file."""
    return (
        lines.groupBy("value")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count(F.lit(1)).alias("n_lines"),
            F.min("file_name").alias("first_file"),
        )
        .where(F.col("n_files") >= 2)
    )
