"""Vectors packed into blocks, so that a task compares matrices instead of single rows.

A block is one row of a table: each column of its rows as bytes of a matrix. Queries and
candidates are blocked separately, and every block of queries meets every block of candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.storage import stored

# Numbers in the vectors of a block, 8 bytes each.
BLOCK_VALUES = 1 << 18

# Stands for a missing entry where lists of integers differ in length.
MISSING = np.iinfo(np.int64).min


def is_whole(vector: Column) -> Column:
    """Whether a vector exists, is not empty, and holds neither NULL, NaN nor infinity."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def one_per_id(rows: DataFrame, id_column: str = "vec_id") -> DataFrame:
    """One row per id, kept on shared storage; of several the least, column by column.

    Rows without an id are left out.
    """
    others = [c for c in rows.columns if c != id_column]
    least = rows.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(F.struct(*others)).alias("least"))
    return stored(least.select(id_column, "least.*"), "vectors")


def _matrix(column: pa.Array) -> np.ndarray:
    """Numbers as a column, lists as rows; shorter lists end in zeros or ``MISSING``."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    filled = np.full((len(column), sizes.max(initial=0)), 0.0 if values.dtype.kind == "f" else MISSING, values.dtype)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = values
    return filled


def packed(rows: DataFrame, vector: str, block_values: int = BLOCK_VALUES) -> DataFrame:
    """``rows`` in blocks: a binary column for each column, which holds longs or lists.

    Rows are dealt out evenly. A block holds about ``block_values`` numbers of its vectors,
    whatever the size of the table or the length of its vectors.
    """
    n_rows, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(1))).first()
    size = max(1, block_values // width)
    names = rows.columns

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(c).tobytes()], pa.binary()) for c in part.columns], names)

    blocks = rows.repartition(-(-n_rows // size) or 1).mapInArrow(run, ", ".join(f"{c} binary" for c in names))
    return stored(blocks, "vector-blocks")


def paired(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of ``queries`` with every block of ``candidates``: columns ``query_*`` and the others."""
    return queries.select(*[F.col(c).alias(f"query_{c}") for c in queries.columns]).crossJoin(candidates)


def longs(value: pa.BinaryScalar) -> np.ndarray:
    """A packed column of integers."""
    return np.frombuffer(value.as_buffer(), np.int64)


def vectors(value: pa.BinaryScalar, n_rows: int, width: int = 0) -> np.ndarray:
    """A packed column of vectors as a matrix of at least ``width`` columns, filled up with zeros."""
    found = np.frombuffer(value.as_buffer(), np.float64).reshape(n_rows, -1)
    return np.pad(found, ((0, 0), (0, max(0, width - found.shape[1]))))


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(x if x.shape[1] == width else np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
