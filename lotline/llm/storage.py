"""Reading documents and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.operators.joins import broadcast_checked
from lotline.session import ensure_checkpoint_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every document; a missing text reads as empty."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def one_for_each_id(documents: DataFrame) -> DataFrame:
    """:func:`whole_texts` with one row for each id; rows without an id all stay.

    Where rows repeat an id, the greatest of their texts stands for it.
    """
    texts = whole_texts(documents)
    again = texts.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    again = stored(again, "repeated-ids")
    if again.isEmpty():
        return texts
    again = broadcast_checked(again)
    merged = texts.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))
    return texts.join(again, "doc_id", "left_anti").union(merged)


def mapped_frames(df: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], ddl: str) -> DataFrame:
    """``df.mapInPandas(run, ddl)`` with whole numbers that stay exact beside missing ones.

    pandas otherwise turns a column of longs that holds a NULL, such as that of ids, into floats.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in run(b.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for b in batches):
            yield pa.RecordBatch.from_pandas(frame, schema=schema, preserve_index=False)

    return df.mapInArrow(frames, ddl)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back.

    Several later steps can then read it without computing it again, and a lost executor
    costs a new read instead of a new computation. The folder is on storage that all
    executors share.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/lotline/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows up to which a table is kept in one partition.
FEW_ROWS = 20_000


def together(df: DataFrame, n_rows: int) -> DataFrame:
    """``df``, which has ``n_rows`` rows, in one partition when these are few, otherwise as it is.

    Grouping and windows on such a table then need no shuffle. In a long series of them, each
    shuffle would otherwise take a thread and a stage in Spark's driver.
    """
    return df.coalesce(1) if n_rows <= FEW_ROWS else df
