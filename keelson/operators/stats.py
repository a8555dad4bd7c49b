"""Descriptive statistics, correlation, contingency tables and missing-value handling.

Every statistic is a single aggregation pass whose partial state is a few
numbers per task, so it scales with the data and never gathers rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(df: DataFrame, column: str) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN) in ``subset`` (default: every column)."""
    cols = list(subset) if subset is not None else df.columns
    return df.where(~_any_missing(df, cols))


def _any_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_missing(df, c)
    return cond


def missing_row_audit(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row: ``n_before``, ``n_after`` (rows without a gap) and ``n_dropped``, in one pass."""
    cols = list(subset) if subset is not None else df.columns
    gap = _any_missing(df, cols)
    return df.agg(F.count("*").alias("n_before"), F.count_if(~gap).alias("n_after")).select(
        "n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_dropped"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null count ``n``, ``mean``, sample ``stddev``, ``min`` and ``max`` as doubles."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns])
    return wide.select(F.inline(rows))


def _zero_filled(c: str, nulls: str) -> Column:
    x = F.col(c).cast("double")
    if nulls == "zero":
        return F.coalesce(x, F.lit(0.0))
    if nulls == "skip":
        return x
    raise ValueError("nulls must be 'zero' or 'skip'")


def pearson_correlation(df: DataFrame, a: str, b: str, nulls: str = "zero") -> DataFrame:
    """One row ``correlation``: covariance over the product of standard deviations.

    ``nulls="zero"`` counts a missing value as 0 over every row; ``"skip"``
    uses only rows where both are present. A constant column or fewer than two
    rows give null, never an error.
    """
    x, y = _zero_filled(a, nulls), _zero_filled(b, nulls)
    if nulls == "skip":
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    r = F.when(~constant, r)
    clamped = F.when(F.col("r").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))))
    return df.agg(r.alias("r")).select(clamped.alias("correlation"))


def sample_covariance(df: DataFrame, a: str, b: str, nulls: str = "zero") -> DataFrame:
    """One row ``covariance`` with divisor n - 1; null when fewer than two rows."""
    x, y = _zero_filled(a, nulls), _zero_filled(b, nulls)
    if nulls == "skip":
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, x), F.when(both, y)
    return df.agg(F.covar_samp(x, y).alias("covariance"))


def crosstab_long(df: DataFrame, a: str, b: str, count_name: str = "n") -> DataFrame:
    """Contingency table of ``a`` against ``b`` in long form over the full grid.

    One row per pair of a distinct ``a`` value and a distinct ``b`` value (null
    is a value of each), with the number of rows, 0 for empty cells. The grid
    is the product of the two tables of distinct values, because that is what
    the result holds; no values pass through the driver. For columns with very
    many values, ``pair_counts`` returns the occurring pairs alone.
    """
    counts = df.groupBy(a, b).agg(F.count("*").alias(count_name))
    grid = counts.select(F.col(a).alias("_grid_a")).distinct().crossJoin(counts.select(F.col(b).alias("_grid_b")).distinct())
    cond = grid["_grid_a"].eqNullSafe(counts[a]) & grid["_grid_b"].eqNullSafe(counts[b])
    joined = grid.join(counts, cond, "left")
    return joined.select(F.col("_grid_a").alias(a), F.col("_grid_b").alias(b),
                         F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def pair_counts(df: DataFrame, a: str, b: str, count_name: str = "n") -> DataFrame:
    """Occurring (a, b) pairs with their row counts; a missing pair is a zero cell."""
    return df.groupBy(a, b).agg(F.count("*").alias(count_name))
