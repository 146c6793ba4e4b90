"""String expressions for name normalization, text length and integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Normalize a name for comparison: lowercase it and trim trailing spaces, preserving accents and leading spaces."""
    return F.lower(F.rtrim(name))


def text_length(text: Column | str) -> Column:
    """Return the number of code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def parse_int32(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 32-bit integer, returning null for anything else.

    A plain cast is too lenient: it accepts a plus sign and surrounding whitespace.
    """
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))
