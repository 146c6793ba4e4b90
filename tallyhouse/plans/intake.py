"""Pre-load validation of a source file delivery: per-file status, bad line quarantine and an audit log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.model import FIRST_YEAR, LAST_YEAR
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.publishing import quarantine, write_report
from tallyhouse.plans.run_log import LOAD_VERSION, current_log_time, version_prefix
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.feeds import (
    NATIONAL,
    STATE,
    Feed,
    state_file_names,
    year_file_names,
)
from tallyhouse.sources.lines import read_lines, filter_by_file_names
from tallyhouse.storage.warehouse import Warehouse

MAX_BAD_LINES = 10

ExpectedFiles = Mapping[Feed, Sequence[str]]


@dataclass(frozen=True)
class ValidationResult:
    """Whether all files passed validation for a strict load, along with the status of each file."""

    passed: bool
    verdicts: DataFrame


class DeliveryErrorCounts(NamedTuple):
    """Counts of missing or empty files, files over the bad line threshold, and duplicate keys."""

    missing_files: int
    failed_files: int
    repeated_keys: int


class DeliveryRefused(ValueError):
    """Raised when a strict build fails validation. The report and quarantine tables list the individual errors."""

    def __init__(self, errors: DeliveryErrorCounts):
        reasons = [
            f"{count} {error.replace('_', ' ')}"
            for error, count in errors._asdict().items()
            if count
        ]
        super().__init__(f"delivery refused: {', '.join(reasons)}")
        self.faults = errors


@dataclass(frozen=True)
class Strictness:
    """Validation rules for a delivery in a strict build. Duplicate keys are never allowed."""

    max_bad_lines: int = MAX_BAD_LINES
    allow_missing_files: bool = False

    def faults(self, warehouse: Warehouse) -> DeliveryErrorCounts:
        """Count the errors in the most recently staged delivery, using its staging reports."""
        files, duplicates = (
            union_all(
                warehouse.read(f"reports/{feed.name}_{report}")
                for feed in (NATIONAL, STATE)
            )
            for report in ("files", "repeated_keys")
        )
        has_failed = F.col("bad_lines") > self.max_bad_lines
        missing, failed = files.agg(
            F.count_if("is_missing"), F.count_if(has_failed)
        ).first()
        return DeliveryErrorCounts(
            0 if self.allow_missing_files else missing, failed, duplicates.count()
        )


def get_expected_files(
    states: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> ExpectedFiles:
    """Return the file names of a complete delivery for each feed, in load order."""
    return {
        NATIONAL: year_file_names(first_year, last_year),
        STATE: state_file_names(states),
    }


def validate_source_files(
    warehouse: Warehouse,
    source_dir: str,
    expected: ExpectedFiles,
    max_bad_lines: int = MAX_BAD_LINES,
) -> ValidationResult:
    """Classify each expected file as ``missing``, ``too_many_bad``, ``repeated_key`` or ``ok`` in a single scan."""
    spark = warehouse.spark
    stats = union_all(
        _compute_file_stats(feed, read_lines(spark, source_dir, names))
        for feed, names in expected.items()
    )
    files = create_local_dataframe(
        spark,
        [[name] for names in expected.values() for name in names],
        "file_name string",
    )
    status = (
        F.when(F.col("line_count") == 0, "missing")
        .when(F.col("bad_lines") > max_bad_lines, "too_many_bad")
        .when(F.col("repeated_keys") > 0, "repeated_key")
        .otherwise("ok")
    )
    validated = (
        files.join(stats, "file_name", "left").fillna(0).withColumn("verdict", status)
    )
    report = write_report(warehouse, "import_gate", validated)
    return ValidationResult(
        passed=report.filter("verdict != 'ok'").isEmpty(), verdicts=report
    )


def quarantine_bad_lines(
    warehouse: Warehouse, archives: Mapping[Feed, DataFrame], expected: ExpectedFiles
) -> DataFrame:
    """Overwrite the quarantine table of invalid archived lines, recording each line's location and rejection reason."""
    rejected = union_all(
        feed.judge_lines(filter_by_file_names(archives[feed], names))
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit(feed.file_kind).alias("file_kind"),
            "line_id",
            "file_name",
            "line_text",
            "reason",
        )
        for feed, names in expected.items()
    )
    quarantine(warehouse, "rejected_lines", rejected)
    return warehouse.read("quarantine/rejected_lines")


def write_audit_log(
    warehouse: Warehouse,
    archives: Mapping[Feed, DataFrame],
    expected: ExpectedFiles,
    version: str = LOAD_VERSION,
) -> DataFrame:
    """Overwrite the audit log with a sequential id, timestamp and line count for each expected file."""
    now = current_log_time()
    file_names = [name for names in expected.values() for name in names]
    entries = create_local_dataframe(
        warehouse.spark,
        [
            (name, log_id, now, version_prefix(version) + name)
            for log_id, name in enumerate(file_names, start=1)
        ],
        "file_name string, log_id bigint, log_date timestamp_ntz, log_entry string",
    )
    lines = union_all(
        filter_by_file_names(archives[feed], names) for feed, names in expected.items()
    )
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    return write_report(
        warehouse,
        "load_audit",
        entries.join(line_counts, "file_name", "left").fillna(0),
    )


def _compute_file_stats(feed: Feed, lines: DataFrame) -> DataFrame:
    keyed = feed.judge_lines(lines).withColumn("name_key", name_key("first_name"))
    key_counts = keyed.groupBy("file_name", *feed.key).agg(
        F.count("*").alias("lines"), F.count("reason").alias("bad")
    )
    return key_counts.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum("bad").alias("bad_lines"),
        F.count_if(F.col("lines") - F.col("bad") > 1).alias("repeated_keys"),
    )
