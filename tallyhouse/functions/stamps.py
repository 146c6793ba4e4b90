"""Arithmetic on TIMESTAMP_NTZ columns.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid those functions.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide

# Minutes between consecutive synthetic births expanded from the same count.
BIRTH_STEP_MINUTES = Fraction("5.1")


def year_start(year: Column) -> Column:
    """Return midnight on 1 January of ``year``."""
    return F.make_date(year, F.lit(1), F.lit(1)).cast("timestamp_ntz")


def minute_offset(num_steps: Column, step: Fraction = BIRTH_STEP_MINUTES) -> Column:
    """Convert ``num_steps`` to whole minutes. Uses integer arithmetic because 50 * 5.1 is below 255 as a double."""
    return integer_divide(num_steps.cast("long") * step.numerator, step.denominator)


def birth_stamp(
    year: Column, sequence_number: Column, step: Fraction = BIRTH_STEP_MINUTES
) -> Column:
    """Return a birth's synthetic timestamp from its ``sequence_number`` within a count.

    Sequence numbers above about 103,000 roll over into later years.
    """
    return F.timestamp_add(
        "MINUTE", minute_offset(sequence_number, step), year_start(year)
    )


def births_within_year(year: Column, step: Fraction = BIRTH_STEP_MINUTES) -> Column:
    """Return the highest sequence number whose ``birth_stamp`` falls within ``year``."""
    return births_before_year(year, year + 1, step)


def births_before_year(
    year: Column, cutoff_year: Column, step: Fraction = BIRTH_STEP_MINUTES
) -> Column:
    """Return the highest sequence number whose ``birth_stamp`` for ``year`` is before ``cutoff_year`` starts."""
    minutes = integer_divide(
        seconds_between(year_start(year), year_start(cutoff_year)), 60
    )
    return integer_divide(minutes * step.denominator - 1, step.numerator)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def format_timestamp_tenths(timestamp: Column) -> Column:
    """The 21 characters ``2020-03-08 02:31:07.0``, with the fraction cut and not rounded."""
    return F.substring(F.concat(timestamp.cast("string"), F.lit(".0")), 1, 21)


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))
