"""Materialising an intermediate result that several branches of a job read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lotline.session import run_folder


def _written(df: DataFrame, purpose: str, partition_by: tuple[str, ...]) -> tuple[DataFrame, str]:
    path = run_folder(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialized(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the checkpoint folder and read back.

    Spark does not share a subplan between branches whose pushed-down filters differ, so
    an aggregate read by several branches would be recomputed by each. Each branch reads
    only the columns and the ``partition_by`` values it needs, and a lost executor costs a
    new read instead of a new computation. The copy stays, as the result may be read at any
    later time; use :func:`staged` where the reads end within the job.
    """
    return _written(df, purpose, partition_by)[0]


@contextmanager
def staged(df: DataFrame, purpose: str, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`materialized`, for the length of a ``with`` block: its copy is deleted after it."""
    frame, path = _written(df, purpose, partition_by)
    try:
        yield frame
    finally:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, with its lineage cut at the session's checkpoint folder.

    For small results, such as counts; larger ones that are read in part are better off
    with :func:`materialized`. The frame is persisted meanwhile, because writing a
    checkpoint otherwise computes it a second time.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
