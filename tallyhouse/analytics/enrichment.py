"""Infer gender and birth year from first names, for imputing missing values and flagging suspect ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize


def enrich_births(births: DataFrame, year_facts: DataFrame) -> DataFrame:
    """Infer ``female_share``, ``likely_gender`` and ``likely_year`` per ``birth_id``; null if the name has no counts.

    The share is the name's female share in the birth year, falling back to all years; exactly 0.5 gives a null gender.
    The year is the median for the name and gender, falling back to the name's overall median. Neither estimate
    therefore depends on the field it may be used to validate.

    Statistics are pre-aggregated to one row per name, so the births need only a single skew-aware join.
    """
    records = births.select(
        "birth_id", "first_name_id", "gender", F.year("birth_stamp").alias("year")
    )
    joined = lookup_join(
        records, materialize(name_profiles(year_facts)), ["first_name_id"], how="left"
    )
    female_share = F.coalesce(
        F.try_element_at("share_by_year", "year"), "overall_share"
    )
    median_year = F.when(F.col("gender") == "F", F.col("female_year")).when(
        F.col("gender") == "M", F.col("male_year")
    )
    return joined.select(
        "birth_id",
        female_share.alias("female_share"),
        F.when(female_share > 0.5, "F")
        .when(female_share < 0.5, "M")
        .alias("likely_gender"),
        F.coalesce(median_year, "overall_year").alias("likely_year"),
    )


def name_profiles(year_facts: DataFrame) -> DataFrame:
    """Compute each name's female share (yearly and overall) and median birth year (female, male and overall)."""

    def sum_births(gender: str) -> Column:
        return F.sum(
            F.when(F.col("gender") == gender, F.col("name_count")).otherwise(0)
        )

    yearly_counts = (
        filter_positive_counts(year_facts)
        .filter(F.col("gender").isin("F", "M"))
        .repartition("first_name_id")
        .groupBy("first_name_id", "report_year")
        .agg(
            sum_births("F").alias("female"),
            sum_births("M").alias("male"),
            F.sum("name_count").alias("overall"),
        )
    )
    running_window = Window.partitionBy("first_name_id").orderBy("report_year")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_median_candidate(count_col: str) -> Column:
        running_total = F.sum(count_col).over(running_window)
        total = F.sum(count_col).over(full_window)
        return F.when((total > 0) & (2 * running_total >= total), F.col("report_year"))

    median_candidates = {
        f"{column}_year": get_median_candidate(column)
        for column in ("female", "male", "overall")
    }
    yearly_shares = F.collect_list(
        F.struct("report_year", F.col("female") / F.col("overall"))
    )
    return (
        yearly_counts.withColumns(median_candidates)
        .groupBy("first_name_id")
        .agg(
            F.map_from_entries(yearly_shares).alias("share_by_year"),
            (F.sum("female") / F.sum("overall")).alias("overall_share"),
            *[F.min(column).alias(column) for column in median_candidates],
        )
    )
