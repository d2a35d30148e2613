"""Strict text-to-number conversion as column expressions.

Spark's own casts accept forms a listing feed must reject (``1d``, ``0x1p3``) and raise
in ANSI mode, so each conversion first checks the text against a pattern and then uses
``try_cast``, which also trims the surrounding white space the patterns allow. A failed
conversion gives NULL; callers test that to report the failure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding white space, optional sign, ASCII digits.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# Float text: optional surrounding white space and sign, then a decimal number with
# optional fraction and exponent, or inf, infinity or nan in any letter case.
FLOAT_PATTERN = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$"

# Plain decimal or exponent notation, without inf or nan words.
DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

# A float text that means NaN: nan in any case with an optional sign.
_NAN_PATTERN = r"^\s*[+-]?(?i:nan)\s*$"


def is_integer_text(text: Column) -> Column:
    """True for an integer text: optional surrounding white space and sign, ASCII digits."""
    return text.rlike(INTEGER_PATTERN)


def is_float_text(text: Column) -> Column:
    """True for a float text: decimal or exponent notation, or inf, infinity or nan in any case."""
    return text.rlike(FLOAT_PATTERN)


def integer_field(text: Column) -> Column:
    """bigint of an integer text within 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def float_field(text: Column) -> Column:
    """double of a float text (``nan`` in any case and sign gives NaN), else NULL."""
    return F.when(
        text.rlike(FLOAT_PATTERN),
        F.when(text.rlike(_NAN_PATTERN), F.lit(float("nan"))).otherwise(text.try_cast("double")),
    )


def decimal_field(text: Column) -> Column:
    """double of a plain decimal or exponent text, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def nullable_float_field(text: Column, null_texts: list[str]) -> tuple[Column, Column]:
    """(value, ok) of a float field whose listed texts mean NULL.

    ``ok`` is false only when the text is neither a null text nor a float.
    """
    is_null = text.isin(*null_texts)
    value = F.when(~is_null, float_field(text))
    ok = is_null | value.isNotNull()
    return value, ok


def whole_total(value: Column) -> Column:
    """Sum of an integer column that cannot overflow on the way; see :func:`as_bigint`."""
    return F.sum(value.cast("decimal(38,0)"))


def as_bigint(total: Column) -> Column:
    """A total as a 64-bit integer, NULL where it does not fit."""
    return total.try_cast("bigint")
