"""Column expressions: scalar functions that stay inside whole-stage codegen."""

from keelson.functions.columns import (
    full_name,
    iso_date,
    line_net_price,
    numeric_bucket,
    safe_hypot,
    safe_ln,
    safe_log10,
    safe_sqrt,
    squared_error,
)
from keelson.functions.lines import parse_movie_line, parse_rating_line, split_fields

__all__ = [
    "full_name",
    "iso_date",
    "line_net_price",
    "numeric_bucket",
    "parse_movie_line",
    "parse_rating_line",
    "safe_hypot",
    "safe_ln",
    "safe_log10",
    "safe_sqrt",
    "split_fields",
    "squared_error",
]
