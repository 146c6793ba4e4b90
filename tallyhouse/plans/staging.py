"""Stage source files or unvalidated rows as cleaned counts with one row per key.

No data is dropped silently: invalid records go to ``quarantine/<feed>_lines`` or ``quarantine/<feed>_rows``,
duplicate keys go to ``reports/<feed>_repeated_keys``, and every expected file, present or not, is listed
in ``reports/<feed>_files``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import FIRST_YEAR, LAST_YEAR
from tallyhouse.plans.publishing import quarantine, write_report
from tallyhouse.session import create_local_dataframe, run_concurrently
from tallyhouse.sources.feeds import (
    NATIONAL,
    STATE,
    Feed,
    extract_file_year,
    state_file_names,
    year_file_names,
)
from tallyhouse.sources.lines import read_lines
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

NATIONAL_STAGING = Table(
    "staging/national",
    {
        "report_year": "int",
        "name_key": "string",
        "gender": "string",
        "first_name": "string",
        "name_count": "int",
    },
    key=NATIONAL.key,
    slice_by="report_year",
)

STATE_STAGING = Table(
    "staging/state",
    {
        "state_code": "string",
        "birth_year": "int",
        "name_key": "string",
        "gender": "string",
        "first_name": "string",
        "name_count": "int",
    },
    key=STATE.key,
)


def get_staging_output_tables(feed: Feed) -> list[str]:
    """Return the names of the tables written when staging a feed's files."""
    return [
        f"quarantine/{feed.name}_lines",
        f"reports/{feed.name}_files",
        f"reports/{feed.name}_repeated_keys",
    ]


def stage_files(
    warehouse: Warehouse,
    scratch: ScratchDir,
    feed: Feed,
    source_dir: str,
    file_names: Sequence[str],
) -> DataFrame:
    """Return cleaned counts from the given files, materialized in ``scratch``. Each file is read and parsed once."""
    validated = feed.judge_lines(read_lines(warehouse.spark, source_dir, file_names))
    is_invalid = F.col("reason").isNotNull()
    validated = scratch.save(
        validated.withColumn("line_text", F.when(is_invalid, F.col("line_text")))
    )
    bad_lines = validated.filter(is_invalid).select("file_name", "line_text", "reason")
    counts, _, _ = run_concurrently(
        warehouse.spark,
        lambda: _save_counts(warehouse, scratch, feed, validated),
        lambda: quarantine(warehouse, f"{feed.name}_lines", bad_lines),
        lambda: write_report(
            warehouse, f"{feed.name}_files", build_file_report(validated, file_names)
        ),
    )
    return counts


def stage_rows(
    warehouse: Warehouse, scratch: ScratchDir, feed: Feed, rows: DataFrame
) -> DataFrame:
    """Return cleaned counts from typed but unvalidated rows, materialized in ``scratch``."""
    validated = feed.judge_rows(rows)
    counts, _ = run_concurrently(
        warehouse.spark,
        lambda: _save_counts(warehouse, scratch, feed, validated),
        lambda: quarantine(
            warehouse,
            f"{feed.name}_rows",
            validated.filter(F.col("reason").isNotNull()),
        ),
    )
    return counts


def build_file_report(validated: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Return the total and bad line counts for each expected file. Files with no lines are flagged as missing."""
    expected = create_local_dataframe(
        validated.sparkSession, [[name] for name in file_names], "file_name string"
    )
    stats = validated.groupBy("file_name").agg(
        F.count("*").alias("line_count"), F.count("reason").alias("bad_lines")
    )
    return (
        expected.join(stats, "file_name", "left")
        .fillna(0)
        .withColumn("is_missing", F.col("line_count") == 0)
    )


def load_year_files(
    warehouse: Warehouse,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    view: str = "national_staging",
) -> DataFrame:
    """Overwrite the national staging table, partitioned by year, and register it as the temp view ``view``."""
    with ScratchDir(warehouse.spark) as scratch:
        counts = stage_files(
            warehouse,
            scratch,
            NATIONAL,
            source_dir,
            year_file_names(first_year, last_year),
        )
        warehouse.write(NATIONAL_STAGING, counts)
    all_years = warehouse.read(NATIONAL_STAGING.name)
    all_years.createOrReplaceTempView(view)
    return all_years


def load_state_files(
    warehouse: Warehouse, source_dir: str, states: DataFrame
) -> DataFrame:
    """Overwrite the state staging table from the files for ``states``. State codes come from lines, not file names."""
    with ScratchDir(warehouse.spark) as scratch:
        warehouse.write(
            STATE_STAGING,
            stage_files(
                warehouse, scratch, STATE, source_dir, state_file_names(states)
            ),
        )
    return warehouse.read(STATE_STAGING.name)


def backfill_report_year(warehouse: Warehouse, national_df: DataFrame) -> DataFrame:
    """Write national rows with null years backfilled from ``source_file``; quarantine rows that still have no year."""
    filled = national_df.withColumns(
        {
            "was_filled": F.col("report_year").isNull(),
            "report_year": F.coalesce("report_year", extract_file_year("source_file")),
        }
    )
    table = Table.like("staging/national_filled", filled)
    has_year = F.col("report_year").isNotNull()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(table, filled.filter(has_year)),
        lambda: quarantine(
            warehouse,
            "national_without_year",
            filled.filter(~has_year).drop("was_filled"),
        ),
    )
    return warehouse.read(table.name)


def _save_counts(
    warehouse: Warehouse, scratch: ScratchDir, feed: Feed, validated: DataFrame
) -> DataFrame:
    counts = scratch.save(feed.counts(validated))
    write_report(warehouse, f"{feed.name}_repeated_keys", counts.filter("copies > 1"))
    return counts.drop("copies")
