"""Reports on the progress log, which has one entry at the start of each step of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.stamps import format_timestamp_tenths, seconds_between
from tallyhouse.operators.ordering import add_global_row_number, add_row_number_and_lag
from tallyhouse.operators.ranking import build_count_histogram
from tallyhouse.plans.run_log import RUN_CLOSED, RUN_FAILED, RUN_OPENED

# Matches an optional "(ver <version>) " prefix, then the step name up to the first colon.
_ENTRY_PATTERN = r"(?s)\A(?:\(ver (.*?)\) )?([^:]*)"


def render_log(log: DataFrame) -> DataFrame:
    """Format each entry as a timestamped log line. A null message produces a null line."""
    log_time = format_timestamp_tenths(F.col("log_date"))
    log_line = F.concat(log_time, F.lit(": "), "log_entry")
    return log.select(
        "log_id", "run_id", log_time.alias("log_time"), log_line.alias("log_line")
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Return each run's start and end times, completion status, and last message, which shows where it stopped."""
    return log.groupBy("run_id").agg(
        F.count("*").alias("entries"),
        F.min_by("log_date", "log_id").alias("started_at"),
        F.max_by("log_date", "log_id").alias("ended_at"),
        (F.count_if(F.col("log_entry").endswith(RUN_CLOSED)) > 0).alias("is_finished"),
        F.max_by(
            "log_entry", F.when(F.col("log_entry").isNotNull(), F.col("log_id"))
        ).alias("last_entry"),
    )


def parse_step_entries(log: DataFrame) -> DataFrame:
    """Return a warehouse log's step and completion entries with ``row_count`` and sequential entry and run numbers.

    A run with no completion entry stopped during its last logged step.
    """
    step = F.regexp_extract("log_entry", _ENTRY_PATTERN, 2)
    entries = add_global_row_number(
        log.filter(~step.isin(RUN_OPENED, RUN_FAILED)), ["log_id"], "entry_no"
    )
    runs = add_global_row_number(log.select("run_id").distinct(), ["run_id"], "run_no")
    numbered_entries = entries.join(runs, "run_id")
    return numbered_entries.select(
        "entry_no", F.col("run_no").cast("int"), "log_date", "log_entry", "row_count"
    )


def step_durations(log: DataFrame) -> DataFrame:
    """Compute the total, maximum and median duration in seconds per version and step.

    A step lasts until the run's next entry. Negative durations caused by clock adjustments are excluded.
    """
    steps = log.select(
        "run_id",
        "log_id",
        "log_date",
        F.regexp_extract("log_entry", _ENTRY_PATTERN, 1).alias("version"),
        F.regexp_extract("log_entry", _ENTRY_PATTERN, 2).alias("step"),
    )
    # In descending order, lag returns the run's next entry, which marks the end of the step.
    with_end_time = add_row_number_and_lag(
        steps, [F.desc("log_id")], group=["run_id"], previous=["log_date"]
    )
    durations = with_end_time.withColumn(
        "seconds", seconds_between(F.col("log_date"), F.col("previous_log_date"))
    )

    group_cols = ["version", "step"]
    seconds = F.col("seconds")
    histogram = build_count_histogram(
        durations.filter((seconds >= 0) & F.col("step").isNotNull()),
        group_cols,
        "seconds",
    )
    return histogram.groupBy(*group_cols).agg(
        F.max("group_rows").alias("entries"),
        F.max("group_total").alias("total_seconds"),
        F.max(seconds).alias("max_seconds"),
        F.min(F.when(2 * F.col("rows_above") <= F.col("group_rows"), seconds)).alias(
            "median_seconds"
        ),
    )
