"""Parsing of headerless, unquoted CSV lines, mapped to declared fields by position.

Spark's CSV reader does not report why it rejected a line, and it accepts a plus sign, empty fields and overlong
strings. Lines are therefore split and validated with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import parse_int32
from tallyhouse.operators.constraints import any_null, any_exceeds_width


@dataclass(frozen=True)
class Field:
    """A required field: a string of at most ``width`` code points, or a 32-bit integer if ``width`` is not set."""

    name: str
    width: int | None = None


def get_field_widths(fields: Sequence[Field]) -> dict[str, int]:
    return {field.name: field.width for field in fields if field.width}


def parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``line_text`` into one typed column per field and add a rejection ``reason``, null for valid lines.

    Strips a trailing carriage return and each field's trailing spaces. The reason is the first failed check among
    ``field_count``, ``empty_field``, ``bad_number`` and ``too_wide``.
    """
    line = F.col("line_text")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    # The generator blocks predicate pushdown, so the line is split once instead of once per condition.
    split_df = lines.withColumn(
        "_fields", F.explode(F.array(F.split(stripped_line, ",")))
    )

    values = [F.rtrim(F.get("_fields", index)) for index in range(len(fields))]
    typed_df = split_df.withColumns(
        {
            field.name: value if field.width else parse_int32(value)
            for field, value in zip(fields, values, strict=True)
        }
    )
    reason = (
        F.when(F.size("_fields") != len(fields), "field_count")
        .when(reduce(or_, (value == "" for value in values)), "empty_field")
        .when(any_null([field.name for field in fields]), "bad_number")
        .when(any_exceeds_width(get_field_widths(fields)), "too_wide")
    )
    return typed_df.withColumn("reason", reason).drop("_fields")


def parse_lines_strict(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one typed column per field. Any action on the result, even a count, fails on the first invalid line."""
    error_msg = F.concat_ws(": ", "reason", *lines.columns)
    return (
        parse_lines(lines, fields)
        .filter(F.assert_true(F.col("reason").isNull(), error_msg).isNull())
        .drop("reason")
    )


def format_line(fields: Sequence[Field]) -> Column:
    """Format a row's fields as a comma-separated line."""
    return F.concat_ws(",", *(field.name for field in fields))
