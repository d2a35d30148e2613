"""Uploaded files as headed CSV tables: column names and types of every file in one pass.

A CSV reader infers types file by file. Here all files are aggregated together by file and field
position, so thousands of small files cost one scan, and a large one is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import field_at, integer_field, split_fields
from lotline.functions.numbers import decimal_field
from lotline.operators.joins import broadcast_checked


def _filled(lines: DataFrame) -> DataFrame:
    """Lines that hold more than white space."""
    return lines.where(F.col("value").rlike(r"\S"))


def _present(text):
    """A field's text, NULL where it is empty or ``nan`` in any letter case."""
    return F.when(~F.lower(text).isin("", "nan"), text)


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name``, ``header_no`` and ``names``: the first line of each file that is not blank."""
    first = _filled(lines).groupBy("file_name").agg(F.min(F.struct("line_no", "value")).alias("first"))
    return first.select("file_name", F.col("first.line_no").alias("header_no"), split_fields(F.col("first.value")).alias("names"))


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """One row per file and header field: name, inferred type, data rows and missing fields.

    The first line that is not blank is the header, whatever it holds; all later ones are data.
    A column is ``bigint`` if all its filled fields are whole numbers within 64 bits, else
    ``double`` if all are decimal numbers, else ``string``, and NULL without filled fields.
    """
    headers = file_headers(lines)
    sizes = broadcast_checked(headers.select("file_name", "header_no", F.size("names").alias("width")))
    data = _filled(lines).join(sizes, "file_name").where(F.col("line_no") > F.col("header_no"))
    # Position -1 stands for the line itself, so that one aggregation counts lines and fields.
    fields = F.slice(split_fields(F.col("value")), 1, F.col("width"))
    cells = data.select("file_name", F.posexplode(F.concat(F.array(F.lit("line")), fields)).alias("place", "text"))
    cells = cells.select("file_name", (F.col("place") - 1).alias("position"), _present(F.col("text")).alias("text")).where("text is not null")
    found = cells.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("n_filled"),
        F.count(integer_field(F.col("text"))).alias("n_whole"),
        F.count(decimal_field(F.col("text"))).alias("n_decimal"),
    )
    n_rows = found.where("position = -1").select("file_name", F.col("n_filled").alias("n_rows"))
    columns = headers.select("file_name", F.posexplode("names").alias("position", "column_name"))
    n_filled = F.coalesce("n_filled", F.lit(0).cast("bigint"))
    kind = (
        F.when(n_filled == 0, F.lit(None).cast("string"))
        .when(F.col("n_whole") == n_filled, "bigint")
        .when(F.col("n_decimal") == n_filled, "double")
        .otherwise("string")
    )
    rows = F.coalesce("n_rows", F.lit(0).cast("bigint"))
    return (
        columns.join(n_rows, "file_name", "left")
        .join(found, ["file_name", "position"], "left")
        .select("file_name", "position", "column_name", kind.alias("inferred_type"), rows.alias("n_rows"), (rows - n_filled).alias("n_missing"))
    )


def file_table(lines: DataFrame, file_name: str) -> DataFrame:
    """One uploaded file as a table with the names of its header and the inferred types.

    Columns without a filled field are text. Rows keep the order of the file in the table's
    partitions; a header that repeats a name gives columns of equal names.
    """
    own = lines.where(F.col("file_name") == file_name)
    # One row for each field of one header.
    columns = infer_file_schemas(own).orderBy("position").collect()
    header = file_headers(own).select("header_no").first()
    data = _filled(own).where(F.col("line_no") > (header.header_no if header else 0)).orderBy("line_no")
    texts = data.select(split_fields(F.col("value")).alias("fields"))
    convert = {"bigint": integer_field, "double": decimal_field}
    return texts.select(
        *[convert.get(c.inferred_type, lambda text: text)(_present(field_at(F.col("fields"), c.position))).alias(c.column_name) for c in columns]
    )
