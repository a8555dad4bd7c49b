"""Rows that pass through Python whole, as one struct column beside what is computed from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def packed_row(columns: list[str]) -> Column:
    """The named columns as one struct, ``row``; never empty, whatever the names are."""
    return F.struct(*[F.col(f"`{c}`") for c in columns], F.lit(0).alias("_")).alias("row")


def schema_beside_row(rows: DataFrame, added: str) -> StructType:
    """The schema of ``row`` followed by the ``added`` columns."""
    return StructType([rows.schema["row"], *StructType.fromDDL(added).fields])
