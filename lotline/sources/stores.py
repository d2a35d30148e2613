"""Stores that loads add to run by run, and tables whose partitions can be replaced."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.sources.tables import read_if_present


@dataclass(frozen=True)
class Store:
    """A catalog table, or whatever a format and its options name: files or a connector.

    Its rows carry ``run_name`` and ``_id``, which tell what a broken-off run already added.
    """

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    table: str | None = None

    def rows(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The columns of ``schema``, or no rows where nothing was written yet."""
        try:
            if self.table:
                found = spark.read.table(self.table)
            else:
                found = spark.read.format(self.format).schema(schema).options(**self.options).load()
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
            return spark.createDataFrame([], schema)
        return found.select(*schema.names)

    def add(self, rows: DataFrame, runs: list[str]) -> None:
        """Appends the rows of ``runs`` that the store does not hold yet; other runs keep theirs.

        A run that broke off part-way can so be started again, whether the store's writes are
        atomic or not. Only the ids of these runs are read back, and only where some of the rows
        are there and others are not does a join tell them apart.
        """
        ids = T.StructType([rows.schema["run_name"], rows.schema["_id"]])
        held = self.rows(rows.sparkSession, ids).where(F.col("run_name").isin(runs))
        if not held.isEmpty():
            if _digest(held) == _digest(rows):
                return
            rows = rows.join(held, ["run_name", "_id"], "left_anti").select(*rows.columns)
        writer = rows.write.mode("append").format(self.format)
        if self.table:
            writer.options(**self.options).saveAsTable(self.table)
        else:
            writer.options(**self.options).save()


def _digest(rows: DataFrame) -> tuple:
    """A fingerprint of the runs and ids of ``rows``, whatever their order."""
    key = F.xxhash64("run_name", "_id")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(key.cast("decimal(38,0)")), F.bit_xor(F.xxhash64("_id", "run_name"))).first())


def file_stores(folder: str, names: list[str]) -> dict[str, Store]:
    """A store of Parquet files under ``folder`` for each name.

    The files are compressed with Zstandard, which halves their hexadecimal ids.
    """
    return {name: Store(options={"path": os.path.join(folder, name), "compression": "zstd"}) for name in names}


class PartitionedStore:
    """Several tables of files that share a partition key and change together.

    Rows lie in ``<table>/change=<id>/part=<n>``; ``part`` is a bucket of the key, and rows
    without a key have one of their own. A change writes the whole new content of the parts it
    touches and then notes them in ``changes``, for all tables at once. A part's rows are those
    of the last change noted for it. So other parts are never rewritten, a change that breaks
    off leaves everything as it was, and nothing is overwritten under a running reader. Changes
    must follow one another.
    """

    NO_KEY = -1

    def __init__(self, spark: SparkSession, path: str, key: str, schemas: dict[str, T.StructType], n_parts: int = 64):
        self.spark, self.path, self.key, self.schemas, self.n_parts = spark, path, key, schemas, n_parts

    def part(self, key: Column | None = None) -> Column:
        """The part that holds a key."""
        key = F.col(self.key) if key is None else key
        return F.when(key.isNull(), self.NO_KEY).otherwise(F.pmod(F.xxhash64(key), F.lit(self.n_parts))).cast("int")

    def _changes(self) -> DataFrame:
        return read_if_present(self.spark, os.path.join(self.path, "changes"), "part int, change string, number long")

    def rows(self, table: str, parts: list[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its parts."""
        latest = self._changes().groupBy("part").agg(F.max(F.struct("number", "change")).alias("latest"))
        current = [(r.part, r.change) for r in latest.select("part", "latest.change").collect() if parts is None or r.part in parts]
        schema = T.StructType([*self.schemas[table], T.StructField("change", T.StringType()), T.StructField("part", T.IntegerType())])
        found = read_if_present(self.spark, os.path.join(self.path, table), schema)
        by_change: dict[str, list[int]] = {}
        for part, change in current:
            by_change.setdefault(change, []).append(part)
        wanted = F.lit(False)
        for change, own in by_change.items():
            wanted = wanted | ((F.col("change") == change) & F.col("part").isin(own))
        return found.where(wanted).select(*self.schemas[table].names)

    def replace(self, tables: dict[str, DataFrame], parts: list[int] | None = None) -> None:
        """Makes ``tables`` the whole content of ``parts``, or of all parts."""
        change = uuid.uuid4().hex
        number = self._changes().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        for table, rows in tables.items():
            placed = rows.select(*self.schemas[table].names, self.part().alias("part"))
            # Few files for each part, while a large part is still written by several tasks.
            placed = placed.hint("rebalance", F.col("part"))
            placed.write.partitionBy("part").parquet(os.path.join(self.path, table, f"change={change}"))
        touched = [self.NO_KEY, *range(self.n_parts)] if parts is None else parts
        noted = self.spark.createDataFrame([(p, number) for p in touched], "part int, number long").coalesce(1)
        noted.write.parquet(os.path.join(self.path, "changes", f"change={change}"))
