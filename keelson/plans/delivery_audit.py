"""Audit of a delivery: gaps, distinct values and broken references in every column of its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import read_table, scratch_folder, stored_table
from keelson.sources.files import write_parquet

SOURCES = ("staff", "order_headers", "order_details", "cars", "car_mileage", "passengers", "movie_lines", "user_lines",
           "rating_lines", "xy_points", "people", "follows")
# Text tables are audited by their :: fields.
LINE_FIELDS = {"rating_lines": ("user", "movie", "rating", "ts"), "movie_lines": ("movie", "title", "genres"),
               "user_lines": ("user", "gender", "age_group", "occupation", "zip")}
REFERENCES = {("order_headers", "EmployeeID"): ("staff", "EmployeeID"), ("staff", "ReportsTo"): ("staff", "EmployeeID"),
              ("order_details", "OrderID"): ("order_headers", "OrderID"), ("rating_lines", "user"): ("user_lines", "user"),
              ("rating_lines", "movie"): ("movie_lines", "movie"), ("follows", "src"): ("people", "id"),
              ("follows", "dst"): ("people", "id")}


def _as_text(table: DataFrame, column: str) -> Column:
    """A value's text; -0 is written as 0."""
    value = F.col(f"`{column}`")
    if table.schema[column].dataType.typeName() in ("double", "float"):
        value = F.when(value == 0, 0.0).otherwise(value)
    return value.cast("string").alias(column)


def value_counts(table: DataFrame, source: str) -> DataFrame:
    """``source, column_name, value, n`` of every column; a column without rows has one value, null, with n = 0."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(table, c).alias("value"), F.lit(1).alias("n")) for c in table.columns])
    columns = table.sparkSession.createDataFrame([(c, None, 0) for c in table.columns], "column_name string, value string, n int")
    return (table.select(F.explode(values).alias("of")).select("of.*").unionByName(columns)
            .groupBy(F.lit(source).alias("source"), "column_name", "value").agg(F.sum("n").alias("n")))


def audit_of(tables: dict[str, DataFrame], references: dict[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """``source, column_name, n_rows, n_null, n_distinct, n_unmatched`` for every column of ``tables``.

    ``references`` names columns whose values should occur in another one. The values of all columns are
    counted map-side and stored once; references are then checked value by value, not row by row.
    """
    counts = stored_table(reduce(DataFrame.unionByName, [value_counts(t, name) for name, t in tables.items()]), "value-counts")
    spark = counts.sparkSession
    links = F.broadcast(spark.createDataFrame([(*a, *b) for a, b in references.items()],
                                              "source string, column_name string, to_source string, to_column string"))
    targets = counts.where("value is not null").select(F.col("source").alias("to_source"), F.col("column_name").alias("to_column"),
                                                       "value", F.lit(True).alias("matched"))
    checked = counts.join(links, ["source", "column_name"], "left").join(targets, ["to_source", "to_column", "value"], "left")
    present = F.col("value").isNotNull()
    unmatched = F.when(F.col("to_source").isNotNull(), F.when(present & F.col("matched").isNull(), F.col("n")).otherwise(0))
    return checked.groupBy("source", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"), F.sum(unmatched).alias("n_unmatched"))


def input_audit_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the audit of a delivery's twelve tables to ``<output>/audit`` and return it."""
    output = output or scratch_folder(spark, "input-audit")
    tables = {}
    for source in SOURCES:
        table = read_table(spark, folder, source)
        if source in LINE_FIELDS:
            parts = F.split("value", "::")
            table = table.select(*[F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(LINE_FIELDS[source])])
        tables[source] = table
    write_parquet(audit_of(tables, REFERENCES), f"{output}/audit")
    return spark.read.parquet(f"{output}/audit")
