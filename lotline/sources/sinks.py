"""Writers for the three outputs of the ETL and its quarantine.

Documents go out as JSON lines with explicit nulls (a document store's bulk-import
form, or a connector chosen by ``fmt``); the warehouse goes out as Parquet files, through
a connector or to a catalog table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline import listing as L


def with_document_id(rows: DataFrame, *id_columns: str) -> DataFrame:
    """Prefixes ``_id``: a SHA-256 of the identifying columns, stable across reloads."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in id_columns]
    return rows.select(F.sha2(F.concat_ws("\u0000", *parts), 256).alias("_id"), *rows.columns)


def write_documents(docs: DataFrame, path: str, fmt: str = "json", mode: str = "append", options: dict | None = None) -> None:
    """Writes documents with ``fmt`` (JSON lines by default, NULL fields kept explicit)."""
    writer = docs.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    if options:
        writer = writer.options(**options)
    writer.save(path)


# Formats that write files; any other one names a connector.
FILE_FORMATS = ("json", "parquet", "orc", "csv", "avro")


def write_part(rows: DataFrame, sink: str, part: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Adds one run's rows to the folder ``sink``, or to the store behind a connector.

    Files go to ``<sink>/<part>`` with overwrite, so a retried run replaces what it left
    there and touches no other run. A connector appends to the collection or table that
    its ``options`` name; ``{sink}`` in a value stands for the last part of ``sink``.
    """
    name = sink.rstrip("/").rsplit("/", 1)[-1]
    filled = {key: str(value).replace("{sink}", name) for key, value in (options or {}).items()}
    if fmt in FILE_FORMATS:
        write_documents(rows, f"{sink}/{part}", fmt, "overwrite", filled)
    else:
        rows.write.format(fmt).options(**filled).mode("append").save()


def document_schema_ddl() -> str:
    """DDL of a listing document: ``_id`` and the twelve parsed fields."""
    cols = ["_id string"] + [f"{name} {dtype.simpleString()}" for name, dtype in L.LISTING_FIELDS]
    return ", ".join(cols)


def read_documents(spark, path: str) -> DataFrame:
    """Listing documents under ``path`` (all runs), as ``_id`` and the twelve fields."""
    cols = ["_id", *L.LISTING_COLUMNS]
    return spark.read.schema(document_schema_ddl()).json(path).select(*cols)
