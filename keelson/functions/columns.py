"""Scalar column functions used by the reports.

All are built from ``pyspark.sql.functions`` so Catalyst can fold, push down
and code-generate them; none raises under ANSI mode on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written YYYY-MM-DD, optionally followed by a time of day
# (separated by a space or a T). Anything else is not a date.
ISO_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_net_price(price: str | Column = "UnitPrice", qty: str | Column = "Qty",
                   discount: str | Column = "Discount") -> Column:
    """Price times quantity less the fractional discount on that amount; null if any input is null."""
    gross = _col(price) * _col(qty)
    return gross - gross * _col(discount)


def iso_date(text: str | Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time of day into a date.

    Other forms (``7/2/23``), impossible dates and nulls give null; the job
    never fails on a malformed value.
    """
    day = F.regexp_extract(_col(text), ISO_DATE_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def numeric_bucket(value: str | Column, width: float = 10) -> Column:
    """Fixed-width bracket truncated toward zero: ``value - value % width`` as an int.

    ``%`` keeps the sign of ``value`` so -17.5 gives -10. NaN, null and values
    outside the int range give null instead of an error.
    """
    v = _col(value).cast("double")
    bracket = v - v % F.lit(float(width))
    in_range = (~F.isnan(bracket)) & (bracket >= F.lit(-2147483648.0)) & (bracket <= F.lit(2147483647.0))
    return F.when(in_range, bracket.cast("int"))


def full_name(first: str | Column = "FirstName", last: str | Column = "LastName") -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def safe_ln(x: str | Column) -> Column:
    """Natural logarithm; null for x <= 0."""
    return F.ln(_col(x))


def safe_log10(x: str | Column) -> Column:
    """Base-10 logarithm; null for x <= 0."""
    return F.log10(_col(x))


def safe_sqrt(x: str | Column) -> Column:
    """Square root; NaN for negative x."""
    return F.sqrt(_col(x))


def safe_hypot(x: str | Column, y: str | Column) -> Column:
    """Length of (x, y) without intermediate overflow; null if either is null."""
    return F.hypot(_col(x), _col(y))


def squared_error(label: str | Column, prediction: str | Column) -> Column:
    """(label - prediction)^2 with the prediction widened to double."""
    d = _col(label).cast("double") - _col(prediction).cast("double")
    return d * d
