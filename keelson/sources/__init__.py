"""Readers, writers and record binding for CSV, text and Parquet tables."""

from keelson.sources.files import (
    bind_record,
    read_csv_folder,
    read_csv_inferred,
    read_csv_text,
    read_lines,
    read_parquet,
    write_csv,
    write_parquet,
)

__all__ = [
    "bind_record",
    "read_csv_folder",
    "read_csv_inferred",
    "read_csv_text",
    "read_lines",
    "read_parquet",
    "write_csv",
    "write_parquet",
]
