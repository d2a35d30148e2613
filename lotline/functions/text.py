"""Text predicates and normalisations used by the cleaning rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def starts_with(text: Column, prefix: str) -> Column:
    """Case-sensitive prefix test on the raw text, no trimming."""
    return text.startswith(F.lit(prefix))


def contains_marker(name: Column, marker: str) -> Column:
    """Case-sensitive substring test anywhere in the name."""
    return name.contains(F.lit(marker))


def normalize_make(make: Column) -> Column:
    """The ETL's make: every hyphen becomes a space."""
    return F.replace(make, F.lit("-"), F.lit(" "))


def canonical_make(make: Column) -> Column:
    """Spelling-insensitive form of a make: trimmed, lower-cased, hyphens as spaces."""
    trimmed = F.regexp_replace(make, r"(?U)^\s+|\s+$", "")
    return F.replace(F.lower(trimmed), F.lit("-"), F.lit(" "))
