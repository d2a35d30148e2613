"""Readers for the three inputs of the listing service.

* listing lines: one row per physical line of an uploaded file, either from a landed
  line table (Parquet) or straight from a folder of text files;
* bonus documents: a schemaless document collection read with a declared schema,
  so absent fields become NULL;
* upload notifications: one row per delivered bucket notification.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

BONUS_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("price", T.LongType()),
    ]
)

UPLOAD_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed line table: line_id, file_name, line_no, value."""
    return read_table(spark, data_dir, "listing_lines", LISTING_LINES_SCHEMA)


def read_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload notifications, one row per delivered notification."""
    return read_table(spark, data_dir, "upload_events", UPLOAD_EVENTS_SCHEMA)


def read_bonus_prices(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Bonus documents with a declared schema; a missing field reads as NULL.

    ``fmt`` and ``options`` select the connector (``json`` for exported documents, a
    document-store connector on a cluster that has one, which may need no ``path``).
    """
    reader = spark.read.format(fmt).schema(BONUS_SCHEMA)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_text_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of every text file under ``path``, with the file's name relative to ``root``.

    Only ``\\n`` ends a line, so a lone carriage return stays inside its line. The
    relative name is decoded from the scan's percent-encoded file path; ``line_pos``
    orders lines within a file (block start, then position in the split).
    """
    root = root if root is not None else path
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_file_path"),
            F.col("_metadata.file_block_start").alias("_block_start"),
        )
    )
    return with_relative_name(df, "_file_path", root).select(
        "file_name",
        "value",
        F.col("_block_start"),
        F.monotonically_increasing_id().alias("_scan_pos"),
    )


def decode_file_path(path_col) -> F.Column:
    """Percent-decoding of a scan path that keeps a literal ``+`` as ``+``."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


_URI = r"^[a-zA-Z][a-zA-Z0-9+.-]*://"


def root_prefix(root: str) -> str:
    """The landing root as it prefixes scan paths: URIs as given, local paths made absolute."""
    if re.match(_URI, root) and not root.startswith("file:"):
        return root.rstrip("/") + "/"
    local = re.sub(r"^file:(//)?", "", root)
    return os.path.abspath(local).rstrip("/") + "/"


def with_relative_name(df: DataFrame, path_col: str, root: str) -> DataFrame:
    """Adds ``file_name``: the decoded path with the landing root removed."""
    prefix = root_prefix(root)
    decoded = decode_file_path(F.col(path_col))
    path = decoded if re.match(_URI, prefix) else F.regexp_replace(decoded, r"^file:(//)?", "")
    rel = F.when(path.startswith(F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return df.withColumn("file_name", rel)


def read_csv_inferred(spark: SparkSession, path: str, null_value: str = "nan") -> DataFrame:
    """Well-formed headed CSV files with column names from the header and inferred types.

    Empty fields and ``null_value`` read as NULL; numeric columns are inferred as
    integers or doubles. Type inference reads the input once more before the scan, so
    for large or dirty feeds prefer the explicit typing rules of the profile view
    (:func:`lotline.operators.profiling.profile_rows`). File order is kept in
    ``_file_name`` and ``_row`` for order-dependent questions.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("nullValue", null_value)
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_name"),
        F.monotonically_increasing_id().alias("_row"),
    )
