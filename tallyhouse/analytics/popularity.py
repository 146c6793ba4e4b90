"""Name popularity reports based on the national fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts, with_first_name
from tallyhouse.functions.text import name_key, text_length
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import build_count_histogram, add_report_row_number
from tallyhouse.storage.scratch import materialize

_YEAR_AND_GENDER = ["report_year", "gender"]


def top_names_all_time(
    year_facts: DataFrame, names: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` names by total births across all years and genders, breaking ties by ascending id."""
    totals = (
        filter_positive_counts(year_facts)
        .groupBy("first_name_id")
        .agg(
            F.sum("name_count").alias("total_name_count"),
            F.min("report_year").alias("first_report_year"),
            F.max("report_year").alias("last_report_year"),
        )
    )
    sort_keys = [-F.col("total_name_count"), F.col("first_name_id")]
    top_names = add_report_row_number(
        totals.orderBy(*sort_keys).limit(limit), sort_keys, "name_rank"
    )
    return with_first_name(top_names.select("name_rank", *totals.columns), names)


def top_names_by_year(
    year_facts: DataFrame, names: DataFrame, limit: int = 10
) -> DataFrame:
    """Return names ranked ``limit`` or better per year and gender, with their share of births. Ties share a rank."""
    facts = filter_positive_counts(year_facts)
    top_counts = materialize(
        build_count_histogram(facts, _YEAR_AND_GENDER, "name_count").filter(
            F.col("rows_above") < limit
        )
    )
    top_names = lookup_join(
        facts, top_counts, [*_YEAR_AND_GENDER, "name_count"]
    ).select(
        *_YEAR_AND_GENDER,
        "first_name_id",
        "name_count",
        (F.col("rows_above") + 1).cast("int").alias("name_rank"),
        (F.col("name_count") / F.col("group_total")).alias("birth_share"),
    )
    return with_first_name(top_names, names)


def name_rank_history(year_facts: DataFrame) -> DataFrame:
    """Compute each name's yearly rank, year-over-year rank gain, five-year moving average and running total.

    Ranks are looked up in a histogram of the counts to avoid sorting a whole year in a single task.
    """
    facts = filter_positive_counts(year_facts)
    ranks = build_count_histogram(facts, _YEAR_AND_GENDER, "name_count").select(
        *_YEAR_AND_GENDER, "name_count", (F.col("rows_above") + 1).alias("name_rank")
    )
    name_window = Window.partitionBy("first_name_id", "gender").orderBy("report_year")
    has_previous_year = F.lag("report_year").over(name_window) + 1 == F.col(
        "report_year"
    )
    return lookup_join(
        facts, materialize(ranks), [*_YEAR_AND_GENDER, "name_count"]
    ).select(
        "report_year",
        "first_name_id",
        "gender",
        "name_count",
        "name_rank",
        F.when(
            has_previous_year, F.lag("name_rank").over(name_window) - F.col("name_rank")
        ).alias("rank_gain"),
        (F.sum("name_count").over(name_window.rangeBetween(-4, 0)) / 5).alias(
            "five_year_mean"
        ),
        F.sum("name_count").over(name_window).alias("running_total"),
    )


def name_length_trend(year_facts: DataFrame, names: DataFrame) -> DataFrame:
    """Compute the mean and maximum name length and the most common last letter across births, per year and gender."""
    name_features = names.select(
        "first_name_id",
        text_length("first_name").alias("length"),
        F.right(name_key("first_name"), F.lit(1)).alias("ending"),
    )
    ending_stats = (
        filter_positive_counts(year_facts)
        .join(name_features.filter("length > 0"), "first_name_id")
        .groupBy(*_YEAR_AND_GENDER, "ending")
        .agg(
            F.sum("name_count").alias("ending_births"),
            F.sum(F.col("name_count").cast("long") * F.col("length")).alias("letters"),
            F.max("length").alias("max_length"),
        )
    )
    return ending_stats.groupBy(*_YEAR_AND_GENDER).agg(
        F.sum("ending_births").alias("births"),
        (F.sum("letters") / F.sum("ending_births")).alias("mean_length"),
        F.max("max_length").alias("max_length"),
        F.min_by("ending", F.struct(-F.col("ending_births"), "ending")).alias(
            "top_ending"
        ),
        F.max("ending_births").alias("top_ending_births"),
    )
