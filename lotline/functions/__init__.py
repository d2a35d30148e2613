"""Column expressions: splitting lines into fields and strict number syntax."""

from lotline.functions.fields import evaluate_once, field_at, n_fields, split_fields
from lotline.functions.numbers import (
    float_field,
    integer_field,
    is_float_text,
    is_integer_text,
    nullable_float_field,
)
from lotline.functions.text import canonical_make, contains_marker, normalize_make, starts_with

__all__ = [
    "canonical_make",
    "contains_marker",
    "evaluate_once",
    "field_at",
    "float_field",
    "integer_field",
    "is_float_text",
    "is_integer_text",
    "n_fields",
    "normalize_make",
    "nullable_float_field",
    "split_fields",
    "starts_with",
]
