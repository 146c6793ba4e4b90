"""File naming, schemas and validation rules for the national and state name count feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.model import FIRST_YEAR, LAST_YEAR
from tallyhouse.operators.constraints import any_null, any_exceeds_width
from tallyhouse.sources.delimited import (
    Field,
    parse_lines,
    parse_lines_strict,
    get_field_widths,
)
from tallyhouse.sources.lines import list_files, read_lines
from tallyhouse.sources.states import collect_state_codes

YEAR_FILE_FORMAT = "yob%04d.txt"


@dataclass(frozen=True)
class Feed:
    """A feed of name counts, delivered as raw text lines or as typed but unvalidated rows.

    Attributes:
        name: Prefix of the feed's staging, quarantine and report tables.
        file_kind: Granularity of the source files (year or state).
        fields: The fields of a line, in order.
        key: Natural key columns; ``name_key`` is the normalized name used for matching.
        year: The year column. Derived from the file name if it is not in ``fields``.
    """

    name: str
    file_kind: str
    fields: Sequence[Field]
    key: Sequence[str]
    year: str

    @property
    def required(self) -> list[str]:
        return list(dict.fromkeys([*(field.name for field in self.fields), self.year]))

    @property
    def widths(self) -> dict[str, int]:
        return get_field_widths(self.fields)

    def judge_lines(self, lines: DataFrame) -> DataFrame:
        """Parse lines into typed columns and add a rejection ``reason``, null for valid lines."""
        return self._with_year(parse_lines(lines, self.fields))

    def read_strictly(
        self, spark: SparkSession, source_dir: str, file_names: Sequence[str]
    ) -> DataFrame:
        """Read the given files as typed rows. Missing files raise immediately; invalid lines fail at execution time."""
        missing_files = sorted(
            set(file_names).difference(list_files(spark, source_dir))
        )
        if missing_files:
            raise FileNotFoundError(f"{source_dir} lacks {', '.join(missing_files)}")
        parsed_df = parse_lines_strict(
            read_lines(spark, source_dir, file_names), self.fields
        )
        return self._with_year(parsed_df).select(*self.required)

    def judge_rows(self, df: DataFrame) -> DataFrame:
        """Validate typed rows and add a rejection ``reason``, null for valid rows."""
        reason = F.when(any_null(self.required), "null_value").when(
            any_exceeds_width(self.widths), "too_wide"
        )
        return df.withColumn("reason", reason)

    def counts(self, validated_df: DataFrame) -> DataFrame:
        """Deduplicate valid rows by key, keeping the max count, the min spelling and the row count as ``copies``.

        The result is deterministic regardless of row order.
        """
        # min() on strings uses sort-based aggregation, which is only fast with a high-cardinality leading key.
        group_cols = dict.fromkeys(["name_key", *self.key])
        return (
            validated_df.filter(F.col("reason").isNull())
            .withColumn("name_key", name_key("first_name"))
            .groupBy(*group_cols)
            .agg(
                F.min(F.rtrim("first_name")).alias("first_name"),
                F.max("name_count").alias("name_count"),
                F.count("*").alias("copies"),
            )
            .select(*self.key, "first_name", "name_count", "copies")
        )

    def _with_year(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.year in df.columns
            else df.withColumn(self.year, extract_file_year("file_name"))
        )


NATIONAL = Feed(
    name="national",
    file_kind="year",
    fields=(Field("first_name", 255), Field("gender", 1), Field("name_count")),
    key=("report_year", "name_key", "gender"),
    year="report_year",
)

STATE = Feed(
    name="state",
    file_kind="state",
    fields=(
        Field("state_code", 2),
        Field("gender", 1),
        Field("birth_year"),
        Field("first_name", 15),
        Field("name_count"),
    ),
    key=("state_code", "birth_year", "name_key", "gender"),
    year="birth_year",
)


def year_file_names(
    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> list[str]:
    """Return the national file names for an inclusive range of years, oldest first."""
    return [YEAR_FILE_FORMAT % year for year in range(first_year, last_year + 1)]


def state_file_names(states: DataFrame) -> list[str]:
    """Return the file names for the given states, sorted by state code."""
    return [f"{code}.TXT" for code in collect_state_codes(states)]


def extract_file_year(file_name: Column | str) -> Column:
    """Extract the year from a national file name, or return null if the name does not fully match ``yobYYYY.txt``."""
    return F.regexp_extract(file_name, r"\Ayob([0-9]{4})\.txt\z", 1).try_cast("int")
