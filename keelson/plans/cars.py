"""The car catalogue export: count it, rewrite it as headed CSV and as Parquet partitioned by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.files import read_csv_inferred, write_csv, write_parquet
from keelson.sources.records import CAR


def cars_export_job(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Read the headed car CSV, write ``<output>/count``, ``<output>/csv`` and ``<output>/parquet``.

    The Parquet copy has one folder per year (a null year gets a folder of
    its own) and replaces earlier output as a whole. Returns the Parquet copy
    read back, with the catalogue's column order and types.
    """
    cars = read_csv_inferred(spark, csv_path, schema=CAR, line_breaks=True)
    write_parquet(cars.agg(F.count("*").alias("n_cars")), f"{output}/count")
    write_csv(cars, f"{output}/csv")
    write_parquet(cars, f"{output}/parquet", partition_by=["year"])
    back = spark.read.schema(CAR).parquet(f"{output}/parquet")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in CAR.fields])
