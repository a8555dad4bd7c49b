"""Small relational helpers shared by the reports."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import reliable_checkpoint


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with distinct columns into one row, without a join.

    The rows are unioned (each fills its own columns) and folded by one
    global aggregate, so no cartesian product appears in the plan.
    """
    columns = [c for df in single_rows for c in df.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), single_rows)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add 1-based positions in a total order without sending all rows through one task.

    The sorted rows are numbered once, partition by partition, and written as
    a reliable checkpoint. Partition sizes and positions both come from that
    table, so they always belong to the same partitioning.
    """
    from pyspark.sql import Window

    numbered = reliable_checkpoint(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    # The id holds the partition in its upper bits and the row within it in the lower 33.
    part, local = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_part", "_row", "_offset"))


def split_hot_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   hot_share: float = 0.01, total_rows: int | None = None) -> DataFrame:
    """Inner-join a large table to a table with unique keys, routing hot keys through a broadcast.

    A key is hot when it holds at least ``hot_share`` of the facts' rows, so
    at most ``1 / hot_share`` keys can be hot and the broadcast side (the
    dimension rows of hot keys) has at most that many rows. Facts with hot
    keys join that small table where they sit, without a shuffle; the other
    facts take the ordinary shuffle join, whose partitions no longer hold a
    key with a large share of the rows. Keys of ``dim`` must be unique.
    """
    if not 0 < hot_share <= 1:
        raise ValueError("hot_share must be in (0, 1]")
    total = facts.count() if total_rows is None else total_rows
    threshold = max(1, math.ceil(total * hot_share))
    hot = (facts.groupBy(F.col(fact_key).alias("_hot_key")).agg(F.count("*").alias("_n"))
           .where((F.col("_n") >= threshold) & F.col("_hot_key").isNotNull()).select("_hot_key"))
    hot = F.broadcast(hot)
    is_hot = facts[fact_key] == hot["_hot_key"]
    hot_facts = facts.join(hot, is_hot, "left_semi")
    cold_facts = facts.join(hot, is_hot, "left_anti")
    hot_dim = F.broadcast(dim.join(hot, dim[dim_key] == hot["_hot_key"], "left_semi"))
    if fact_key == dim_key:
        hot_part = hot_facts.join(hot_dim, fact_key, "inner")
        cold_part = cold_facts.join(dim, fact_key, "inner")
    else:
        hot_part = hot_facts.join(hot_dim, hot_facts[fact_key] == hot_dim[dim_key], "inner")
        cold_part = cold_facts.join(dim, cold_facts[fact_key] == dim[dim_key], "inner")
    return hot_part.unionByName(cold_part)


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """``column, n_below``: for every value, how many rows have a smaller one; null is the smallest."""
    placed = positions(df.select(column), [F.asc_nulls_first(column)], "_place")
    return placed.groupBy(column).agg((F.min("_place") - 1).alias("n_below"))
