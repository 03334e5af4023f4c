"""Column expressions shared by the operators.  All are built from Spark's own
functions, so they stay inside whole-stage code generation."""

from parcelflow.functions.columns import (
    clean_zipcode,
    decimal_degrees,
    first_non_null,
    haversine_m,
    iso_date,
    match_flag,
    month_index,
    normalize_address,
    ordered_concat,
    price,
    to_decimal,
)

__all__ = [
    "clean_zipcode", "decimal_degrees", "first_non_null", "haversine_m", "iso_date", "match_flag",
    "month_index", "normalize_address", "ordered_concat", "price", "to_decimal",
]
