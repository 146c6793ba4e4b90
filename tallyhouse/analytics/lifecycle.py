"""Name lifecycle reports: life spans, spikes, gender shifts and turnover.

The national fact table has one row per year, name and gender, so per-name window partitions are bounded by the
number of years, regardless of the name's popularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts, with_first_name
from tallyhouse.model import FIRST_YEAR

_NAME_AND_GENDER = ["first_name_id", "gender"]


def name_life_span(year_facts: DataFrame) -> DataFrame:
    """Compute the peak, median birth year, longest run of consecutive years and longest gap per name and gender."""
    year = F.col("report_year")
    name_window = Window.partitionBy(*_NAME_AND_GENDER).orderBy(year)
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    yearly_stats = filter_positive_counts(year_facts).withColumns(
        {
            "absence": year - F.lag(year).over(name_window) - 1,
            "past_half": 2 * F.sum("name_count").over(name_window)
            >= F.sum("name_count").over(full_window),
        }
    )
    run_start = F.max(F.when(~F.col("absence").eqNullSafe(0), year)).over(name_window)
    return (
        yearly_stats.withColumn("run", year - run_start + 1)
        .groupBy(*_NAME_AND_GENDER)
        .agg(
            F.count("*").cast("int").alias("years_reported"),
            F.min_by(year, F.struct(-F.col("name_count"), year)).alias("peak_year"),
            F.max("name_count").alias("peak_count"),
            F.min(F.when(F.col("past_half"), year)).alias("median_year"),
            F.max("run").alias("longest_run"),
            F.coalesce(F.max("absence"), F.lit(0)).alias("longest_absence"),
        )
    )


def name_spikes(
    year_facts: DataFrame,
    names: DataFrame,
    years: int = 5,
    factor: int = 3,
    min_count: int = 20,
) -> DataFrame:
    """Find counts of at least ``min_count`` and at least ``factor`` times the name's mean over the prior ``years``.

    ``total_after`` shows whether the spike was sustained. The earliest years lack a full lookback and are excluded.
    """
    name_window = Window.partitionBy(*_NAME_AND_GENDER).orderBy("report_year")

    def sum_over_range(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("name_count").over(name_window.rangeBetween(start, end)), F.lit(0)
        )

    count = F.col("name_count").cast("long")
    spikes = (
        filter_positive_counts(year_facts)
        .withColumns(
            {
                "total_before": sum_over_range(-years, -1),
                "total_after": sum_over_range(1, years),
            }
        )
        .filter(
            (count >= min_count) & (years * count >= factor * F.col("total_before"))
        )
        .filter(F.col("report_year") >= FIRST_YEAR + years)
    )
    return with_first_name(spikes, names).select(
        "report_year",
        *_NAME_AND_GENDER,
        "first_name",
        "name_count",
        "total_before",
        "total_after",
    )


def unisex_names(year_facts: DataFrame, names: DataFrame) -> DataFrame:
    """Return names given to both F and M, with their gender split and how often the yearly majority changed."""
    female, male = (
        F.sum(F.when(F.col("gender") == gender, F.col("name_count")).otherwise(0))
        for gender in "FM"
    )
    yearly_counts = (
        _repartition_by_name(year_facts.filter(F.col("gender").isin("F", "M")))
        .groupBy("first_name_id", "report_year")
        .agg(female.alias("female"), male.alias("male"))
        .withColumn(
            "female_leads",
            F.when(F.col("female") != F.col("male"), F.col("female") > F.col("male")),
        )
    )
    prior_window = (
        Window.partitionBy("first_name_id")
        .orderBy("report_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    majority_changed = F.col("female_leads") != F.last(
        "female_leads", ignorenulls=True
    ).over(prior_window)
    totals = (
        yearly_counts.withColumn(
            "change_year", F.when(majority_changed, F.col("report_year"))
        )
        .groupBy("first_name_id")
        .agg(
            F.sum("female").alias("female_total"),
            F.sum("male").alias("male_total"),
            (F.sum("female") / (F.sum("female") + F.sum("male"))).alias("female_share"),
            F.count("change_year").cast("int").alias("majority_changes"),
            F.max("change_year").alias("last_change_year"),
        )
    )
    return with_first_name(totals.filter("female_total > 0 AND male_total > 0"), names)


def name_turnover(year_facts: DataFrame) -> DataFrame:
    """Count new, continuing, returning and last-seen names for each year."""
    name_window = Window.partitionBy("first_name_id").orderBy("report_year")
    active_names = (
        _repartition_by_name(year_facts)
        .groupBy("first_name_id", "report_year")
        .agg(F.sum("name_count").alias("births"))
        .withColumns(
            {
                "years_since": F.col("report_year")
                - F.lag("report_year").over(name_window),
                "is_last": F.lead("report_year").over(name_window).isNull(),
            }
        )
    )
    years_since = F.col("years_since")
    return active_names.groupBy("report_year").agg(
        F.count("*").alias("active_names"),
        F.count_if(years_since.isNull()).alias("debuts"),
        F.count_if(years_since == 1).alias("continued"),
        F.count_if(years_since > 1).alias("returned"),
        F.count_if("is_last").alias("last_seen"),
        F.sum(F.when(years_since.isNull(), F.col("births")).otherwise(0)).alias(
            "debut_births"
        ),
    )


def _repartition_by_name(year_facts: DataFrame) -> DataFrame:
    """Keep positive counts and repartition by name so downstream aggregations and windows share one shuffle."""
    return filter_positive_counts(year_facts).repartition("first_name_id")
