"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, returning a 64-bit integer. ``/`` would convert to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, min_value: Column | int, max_value: Column | int) -> Column:
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))


def id_block(id_column: str) -> Column:
    """Return the id's block index, where each block covers 64 consecutive ids."""
    return F.shiftright(id_column, 6)


def id_bitmap_agg(id_column: str) -> Column:
    """Aggregate the ids of one ``id_block`` into a 64-bit bitmap."""
    return F.bit_or(F.expr(f"shiftleft(1L, CAST(`{id_column}` & 63 AS int))"))


def fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return two sort keys that order fractions between 0 and 1 exactly: decimal places 1-18 and 19-36.

    Distinct fractions with denominators under 10^18 differ within 36 decimal places, whereas doubles may tie.
    """
    keys, remainder = [], numerator
    for _ in range(2):
        scaled = remainder.cast("decimal(18,0)") * F.lit(10**18).cast("decimal(19,0)")
        keys.append(integer_divide(scaled, denominator))
        remainder = scaled % denominator
    return keys
