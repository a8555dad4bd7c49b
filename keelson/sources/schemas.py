"""Column types of headed CSV files, found from all their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.sources.files import read_csv_inferred, read_csv_text, write_parquet

# The CSV files that jobs read with inferred types.
CSV_SOURCES = ("order_details", "cars", "car_mileage", "staff", "passengers", "xy_points")

_WHOLE = r"^[+-]?\d+\z"
_DECIMAL = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\z"
_DAY = r"^\d{4}-\d{2}-\d{2}\z"
# From the narrowest to the widest number type; a column needs the widest of its values.
_NUMBERS = ("int", "bigint", "double")


def _width(text: Column) -> Column:
    """Position in ``_NUMBERS`` of the narrowest type that holds a value; 3 if none does."""
    whole = text.rlike(_WHOLE)
    return (F.when(whole & text.try_cast("int").isNotNull(), 0).when(whole & text.try_cast("bigint").isNotNull(), 1)
            .when(text.rlike(_DECIMAL), 2).otherwise(3))


def column_types(rows: DataFrame) -> DataFrame:
    """``position, column_name, type`` of every column of a table of text.

    The type is the first of int, bigint, double, date that fits every value, else string; so is that of a
    column without values. Zip codes with one hyphen among them stay text. One aggregation reads all columns.
    """
    found = []
    for position, name in enumerate(rows.columns, start=1):
        text = F.nullif(F.col(f"`{name}`"), F.lit(""))
        width = F.max(F.when(text.isNotNull(), _width(text)))
        is_day = F.min(F.when(text.isNotNull(), text.rlike(_DAY) & text.try_cast("date").isNotNull()))
        kind = F.when(is_day, "date")
        for i, number in enumerate(_NUMBERS):
            kind = kind.when(width == i, number)
        found.append(F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"),
                              kind.otherwise("string").alias("type")))
    return rows.agg(F.array(*found).alias("found")).select(F.inline("found"))


def read_csv_by_values(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Headed CSV read with the types of ``column_types``; costs a scan more than a declared schema."""
    found = column_types(read_csv_text(spark, path, line_breaks)).orderBy("position").collect()
    schema = StructType.fromDDL(", ".join(f"`{r.column_name}` {r.type}" for r in found))
    return read_csv_inferred(spark, path, schema=schema, line_breaks=line_breaks)


def csv_schema_report_job(spark: SparkSession, folder: str, output: str,
                          sources: Sequence[str] = CSV_SOURCES) -> DataFrame:
    """Read the CSV files ``<folder>/<source>`` with inferred types and report ``source, position, column_name, type``.

    Each source is written as a typed Parquet table to ``<output>/<source>``. Text may hold line breaks, so a
    file is read by one task; deliver large sources as several files.
    """
    rows = []
    for source in sources:
        table = read_csv_by_values(spark, f"{folder}/{source}", line_breaks=True)
        write_parquet(table, f"{output}/{source}")
        rows += [(source, i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields, start=1)]
    return spark.createDataFrame(rows, "source string, position int, column_name string, type string")
