"""Totals over reporting lines and other tables in which each row names at most one parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import reliable_checkpoint


def roll_up(rows: DataFrame, key: str, parent: str, values: list[str]) -> DataFrame:
    """``key`` and, per column of ``values``, its total over the row and everything below it.

    A row lies below another if its chain of parents holds that other. Keys are unique; a parent that
    is null or no key means none. Rows whose parents form a circle lie below each other, and each
    counts once. Nulls in ``values`` count as 0.

    Every round doubles the distance covered, so the number of rounds grows with the logarithm of the
    longest chain, and no round holds more than one row per key.
    """
    known = rows.select(F.col(key).alias("_known"))
    nodes = reliable_checkpoint(
        rows.join(known, F.col(parent) == F.col("_known"), "left")
        .select(F.col(key).alias("id"), F.col("_known").alias("up"),
                *[F.coalesce(F.col(v), F.lit(0)).alias(v) for v in values]))
    circles = _circles(nodes.select("id", "up"))
    if circles is None:
        return _totals_below(nodes, values).withColumnRenamed("id", key)
    # Without the arcs of circles only trees are left; the members of a circle share their trees' totals.
    trees = nodes.join(circles, "id", "left").withColumn("up", F.when(F.col("circle").isNull(), F.col("up")))
    totals = _totals_below(trees.drop("circle"), values).join(circles, "id", "left")
    shared = (totals.where("circle IS NOT NULL").groupBy("circle")
              .agg(*[F.sum(v).alias(f"_all_{v}") for v in values]))
    return totals.join(shared, "circle", "left").select(
        F.col("id").alias(key), *[F.coalesce(f"_all_{v}", v).alias(v) for v in values])


def _with_next(nodes: DataFrame, *carried: str) -> DataFrame:
    """Each node with ``next``, the ``up`` of its ``up``, and ``next_*`` for the columns ``carried``."""
    above = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"),
                         *[F.col(c).alias(f"next_{c}") for c in carried])
    return nodes.join(above, "up", "left")


def _totals_below(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and totals of trees: after k rounds a node holds everything less than 2**k levels below."""
    while nodes.where("up IS NOT NULL").take(1):
        below = (nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("id"))
                 .agg(*[F.sum(v).alias(f"_below_{v}") for v in values]))
        nodes = reliable_checkpoint(
            _with_next(nodes).join(below, "id", "left")
            .select("id", F.col("next").alias("up"),
                    *[(F.col(v) + F.coalesce(f"_below_{v}", F.lit(0))).alias(v) for v in values]))
    return nodes.select("id", *values)


def _circles(arcs: DataFrame) -> DataFrame | None:
    """``id, circle`` of every node on a circle, named by the circle's smallest id; None without circles."""
    jumps, reached = arcs, None
    while (count := jumps.agg(F.count_distinct("up")).first()[0]) != reached:
        if count == 0:
            return None
        reached = count
        jumps = reliable_checkpoint(_with_next(jumps).select("id", F.col("next").alias("up")))
    # Jumps twice as long reach the same nodes, so these lie on circles, and all such nodes are reached.
    members = jumps.where("up IS NOT NULL").select(F.col("up").alias("id")).distinct()
    named = reliable_checkpoint(arcs.join(members, "id", "left_semi").withColumn("circle", F.col("id")))
    changed = True
    while changed:
        step = reliable_checkpoint(_with_next(named, "circle").select(
            "id", F.col("next").alias("up"), F.least("circle", "next_circle").alias("circle"),
            (F.col("next_circle") < F.col("circle")).alias("changed")))
        changed = bool(step.where("changed").take(1))
        named = step.drop("changed")
    return named.select("id", "circle")
