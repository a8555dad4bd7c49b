"""File sources and sinks.

CSV is read and written with RFC 4180 quoting (a quote inside a value is
doubled), so commas, quotes and long text survive a round trip; an empty
field reads as null, and so does an empty string, which CSV cannot tell
from a missing value. Writes replace earlier output as a whole
(``partitionOverwriteMode=static`` whatever the session says), so a rerun
never leaves a mix of two runs.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Columns are found by position, so every file's header is checked against the first one's.
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "enforceSchema": "false"}
# Leading and trailing spaces are data (a country name may end in a space).
CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Headed CSV with every column as a string, named from the header; ``line_breaks`` as below."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=str(line_breaks).lower()).csv(path)


def read_csv_inferred(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
                      hints: StructType | None = None, line_breaks: bool = False) -> DataFrame:
    """Headed CSV with column types inferred from the data, or read with ``schema`` when given.

    ``hints`` fixes the type of the columns it names (matched without regard
    to case): text that looks numeric, such as a zip code with a leading
    zero, stays text, and ids get their declared width. The other columns
    keep their inferred types. Inference costs a full extra scan of the
    input; pass ``schema`` for large inputs whose layout is known. Text that
    may hold line breaks needs ``line_breaks``; each file is then read by one task.
    """
    def options():
        return spark.read.options(**_CSV_OPTIONS).option("multiLine", str(line_breaks).lower())
    reader = options()
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", "true").csv(path)
    if hints is None:
        return inferred
    declared = {f.name.lower(): f.dataType for f in hints.fields}
    fields = [StructField(f.name, declared.get(f.name.lower(), f.dataType), True) for f in inferred.schema.fields]
    return options().schema(StructType(fields)).csv(path)


def _headers(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The headers that occur in a folder's CSV files, each with its files."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(folder).select(F.col("_metadata.file_path").alias("path"), "value", place.alias("place"))
    files: dict[tuple[str, ...], list[str]] = {}
    for path, first in lines.groupBy("path").agg(F.min_by("value", "place")).collect():
        files.setdefault(tuple(next(csv.reader([first.removeprefix("\ufeff")]), ())), []).append(unquote(path))
    return files


def read_csv_folder(spark: SparkSession, folder: str, record: StructType, line_breaks: bool = False) -> DataFrame:
    """All headed CSV files of a folder as one table of a declared record type.

    Every file is bound by its own header, whatever the order of its columns. Names are matched without
    regard to case; columns that a file lacks are null, and those that the record lacks are dropped.
    Files with the same header are read together, after one scan that finds the headers. A name that
    stands twice in a header, or a folder without any declared column, raises ``ValueError``.
    """
    types = {f.name.lower(): f for f in record.fields}
    tables = []
    for header, paths in sorted(_headers(spark, folder).items()):
        names = [name.lower() for name in header]
        if len(set(names)) < len(names):
            raise ValueError(f"a column name is repeated in the header {', '.join(header)}")
        schema = StructType([StructField(h, types[n].dataType if n in types else StringType()) for h, n in zip(header, names)])
        rows = read_csv_inferred(spark, sorted(paths), schema=schema, line_breaks=line_breaks)
        found = dict(zip(names, header))
        if found.keys() & types.keys():
            tables.append(rows.select(*[(F.col(f"`{found[n]}`") if n in found else F.lit(None).cast(f.dataType)).alias(f.name)
                                        for n, f in types.items()]))
    if not tables:
        raise ValueError(f"no CSV file in {folder} has a declared column")
    return reduce(DataFrame.unionByName, tables)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder as one row per line, in column ``value``."""
    return spark.read.text(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its stored schema."""
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Parquet, replacing earlier output at ``path`` entirely; optionally one folder per value."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _resolve(df: DataFrame, name: str) -> str | None:
    wanted = name.lower()
    for c in df.columns:
        if c.lower() == wanted:
            return c
    return None


def bind_record(df: DataFrame, record: StructType) -> DataFrame:
    """Bind columns by name (ignoring case) to a declared record type.

    The result has exactly the record's fields, in its order, cast to its
    types; extra columns are dropped. A declared field missing from ``df``
    raises ``ValueError`` naming it before any data is read.
    """
    resolved = {f.name: _resolve(df, f.name) for f in record.fields}
    missing = [name for name, actual in resolved.items() if actual is None]
    if missing:
        raise ValueError(f"record fields missing from input: {', '.join(missing)}")
    return df.select(*[F.col(f"`{resolved[f.name]}`").cast(f.dataType).alias(f.name) for f in record.fields])
