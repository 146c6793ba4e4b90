"""Export the national fact table in its source file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.names import with_name_key
from tallyhouse.plans.publishing import quarantine
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import format_line
from tallyhouse.sources.feeds import NATIONAL, YEAR_FILE_FORMAT
from tallyhouse.sources.lines import write_lines
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.warehouse import Warehouse


def export_year_files(
    warehouse: Warehouse, year_facts: DataFrame, names: DataFrame, output_dir: str
) -> None:
    """Write one national source file per year to a new ``output_dir``, for example to share a sampled dataset.

    Each line is first validated with the loader's own parser. Rows whose id has no name, or that could not be reloaded
    (such as a name with a comma), go to ``quarantine/unexported_facts`` instead. Ids whose names normalize to the same
    key are summed into one line, and quarantined if the sum overflows a 32-bit integer. Every birth is therefore either
    exported or quarantined, and no file contains duplicate keys.
    """
    lines_df = year_facts.join(names, "first_name_id", "left").select(
        F.struct(*year_facts.columns).alias("fact"),
        F.col("first_name").isNotNull().alias("has_name"),
        F.format_string(YEAR_FILE_FORMAT, "report_year").alias("file_name"),
        format_line(NATIONAL.fields).alias("line_text"),
    )
    reason = (
        F.when(~F.col("has_name"), "unknown_name")
        .when(F.col("report_year").isNull(), "bad_year")
        .when(F.col("line_text").contains("\n"), "line_break")
        .otherwise(F.col("reason"))
    )
    validated_df = with_name_key(NATIONAL.judge_lines(lines_df)).withColumn(
        "reason", reason
    )
    is_valid = F.col("reason").isNull()
    # Also partition rejected rows by id to avoid skew from sending all rows without a name to one task.
    key_window = Window.partitionBy(
        *NATIONAL.key, F.when(~is_valid, F.col("fact.first_name_id"))
    )
    summed_df = validated_df.withColumns(
        {
            "first_name": F.min("first_name").over(key_window),
            "name_count": F.sum("name_count").over(key_window),
        }
    )
    overflow_reason = F.when(
        F.col("name_count").try_cast("int").isNull(), "sum_too_large"
    )
    with ScratchDir(warehouse.spark) as scratch:
        line, reason = format_line(NATIONAL.fields).alias("line_text"), F.coalesce(
            "reason", overflow_reason
        ).alias("reason")
        summed_df = scratch.save(summed_df.select("fact", "file_name", line, reason))
        run_concurrently(
            warehouse.spark,
            lambda: write_lines(
                summed_df.filter(is_valid).drop("fact").distinct(),
                output_dir,
                ["line_text"],
            ),
            lambda: quarantine(
                warehouse,
                "unexported_facts",
                summed_df.filter(~is_valid).select("fact.*", "reason"),
            ),
        )
