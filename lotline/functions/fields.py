"""Splitting a delimited line into positional fields.

Quotes are ordinary characters and every empty field is kept, including trailing ones,
so joining the fields with the separator gives the line back exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.listing import FIELD_SEPARATOR


def split_fields(line: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Array of the substrings between separators; the empty line gives ``['']``."""
    return F.split(line, re.escape(sep), -1)


def n_fields(line: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Number of fields: one more than the number of separators."""
    return F.size(split_fields(line, sep))


def field_at(fields: Column, position: int) -> Column:
    """Field by 0-based position; NULL when the line is too short."""
    return F.get(fields, F.lit(position))


def evaluate_once(df, columns: list) -> DataFrame:
    """``df.select(*columns)`` evaluated exactly once per row.

    A later filter on these columns would otherwise be pushed below the projection
    with every expression inlined into it, so costly expressions (splits, patterns)
    would run once in the filter and again in the projection. Producing the columns
    through a one-element ``inline`` generator keeps them computed once: filters on a
    generator's output stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
