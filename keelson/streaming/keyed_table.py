"""A keyed Parquet table: batches are appended as they come, and readers pick one row for each key.

Which row counts is a deterministic choice (the greatest by a preference order), so batches may arrive
in any order, and a batch that is written again after a stop changes nothing. Nothing is rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve(rows: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``prefer`` values (compared in order).

    A partial aggregation of ``max(struct(prefer..., rest...))``, so a hot key
    is combined map-side instead of being gathered in one task.
    """
    rest = [c for c in rows.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in [*prefer, *rest]])).alias("_best")
    picked = rows.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*prefer, *rest]])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``; other errors are raised."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" or "Unable to infer schema" in str(error):
            return False
        raise
    return True


def merge(batch: DataFrame, path: str, keys: Sequence[str], prefer: Sequence[str]) -> None:
    """Add ``batch`` to the keyed table at ``path`` (created on first use), one row per key."""
    resolve(batch, keys, prefer).write.mode("append").parquet(path)


def read(spark: SparkSession, path: str, keys: Sequence[str], prefer: Sequence[str], schema: str) -> DataFrame:
    """The current rows, one per key; empty with ``schema`` if nothing was merged yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return resolve(spark.read.schema(schema).parquet(path), keys, prefer)
