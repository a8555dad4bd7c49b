"""Parsing of ``::`` separated text lines into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"


def split_fields(value: str | Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Split a line on a literal separator, keeping trailing empty fields."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, _regex_literal(separator), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def parse_rating_line(value: str | Column = "value", with_ts: bool = False) -> list[Column]:
    """Columns ``user int, product int, rating double`` (and ``ts bigint``) of a rating line.

    Strict whatever the session's ANSI setting: a line with too few fields or a
    non-numeric field raises an error naming the line when the job runs. A bad
    line is never skipped silently. Fields after the last one used are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    parts = split_fields(v)
    needed = 4 if with_ts else 3
    typed = [
        ("user", F.get(parts, 0).try_cast("int")),
        ("product", F.get(parts, 1).try_cast("int")),
        ("rating", F.get(parts, 2).try_cast("double")),
    ]
    if with_ts:
        typed.append(("ts", F.get(parts, 3).try_cast("bigint")))
    bad = (F.size(parts) < needed) | v.isNull()
    for _, c in typed:
        bad = bad | c.isNull()
    failure = F.raise_error(F.concat(F.lit("malformed rating line: "), F.coalesce(v, F.lit("NULL"))))
    return [F.when(bad, failure).otherwise(c).alias(name) for name, c in typed]


# The catalogue title field ends with a space and the release year in parentheses.
TITLE_YEAR_PATTERN = r"^(.*) \((\d{4})\)$"


def parse_movie_line(value: str | Column = "value") -> list[Column]:
    """Columns ``movie_id int, title string, year int, genres array<string>`` of a catalogue line."""
    parts = split_fields(value)
    title_field = parts[1]
    return [
        parts[0].cast("int").alias("movie_id"),
        F.regexp_extract(title_field, TITLE_YEAR_PATTERN, 1).alias("title"),
        F.regexp_extract(title_field, TITLE_YEAR_PATTERN, 2).cast("int").alias("year"),
        F.split(parts[2], r"\|", -1).alias("genres"),
    ]
