"""Data quality reports for staging data and warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.functions.numbers import clamp
from tallyhouse.functions.stamps import birth_stamp, births_before_year
from tallyhouse.model import FIRST_DETAIL_YEAR, LAST_DETAIL_YEAR, MAX_BIRTHS_PER_COUNT
from tallyhouse.operators import constraints
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.names import with_name_key
from tallyhouse.sources.feeds import NATIONAL, STATE, Feed, extract_file_year


def find_null_rows(national_rows: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Find staging rows with nulls in required columns, and list the affected columns."""
    violations = _check_feeds(
        national_rows,
        state_rows,
        lambda feed, df: constraints.null_violations(df, feed.required),
    )
    return violations.select(
        "table_name",
        "state_code",
        "report_year",
        "first_name",
        "gender",
        "name_count",
        "null_columns",
    )


def find_duplicate_staging_keys(
    national_rows: DataFrame, state_rows: DataFrame
) -> DataFrame:
    """Find duplicate staging keys, with their minimum and maximum counts. Keys containing nulls are ignored."""

    def find_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
        keyed_rows = with_name_key(df).dropna(subset=list(feed.key))
        min_max_aggs = [
            F.min("name_count").alias("min_count"),
            F.max("name_count").alias("max_count"),
        ]
        return constraints.duplicate_key_violations(keyed_rows, feed.key, *min_max_aggs)

    violations = _check_feeds(national_rows, state_rows, find_duplicates).fillna(
        {"state_code": ""}
    )
    key_cols = ["table_name", "state_code", "report_year", "name_key", "gender"]
    return violations.select(*key_cols, "row_count", "min_count", "max_count")


def find_overlong_values(national_rows: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Find distinct staging strings that exceed their column width, with their row counts."""
    return _check_feeds(
        national_rows,
        state_rows,
        lambda feed, df: constraints.width_violations(df, feed.widths),
    )


def find_file_year_mismatches(national_rows: DataFrame) -> DataFrame:
    """Count national rows whose year differs from the year of their ``source_file``, where both are non-null."""
    file_year_counts = national_rows.groupBy("source_file", "report_year").agg(
        extract_file_year("source_file").alias("file_year"),
        F.count("*").alias("row_count"),
    )
    return constraints.predicate_violations(
        file_year_counts, F.col("report_year") == F.col("file_year")
    )


def find_orphan_keys(
    child_tables: Mapping[str, DataFrame], names: DataFrame, states: DataFrame
) -> DataFrame:
    """Find name ids and state codes in ``child_tables`` that are missing from their dimensions, with row counts."""
    return union_all(
        constraints.orphans(child, parent, column).select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
            "orphan_rows",
        )
        for table_name, child in child_tables.items()
        for column, parent in (("first_name_id", names), ("state_code", states))
        if column in child.columns
    )


def find_dropped_state_names(
    national_rows: DataFrame, state_rows: DataFrame
) -> DataFrame:
    """Find names that a state load drops for having no national match, with the affected row and birth counts."""
    stats_by_state = (
        with_name_key(state_rows.filter(F.col("first_name").isNotNull()))
        .groupBy("name_key", "state_code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("birth_year").alias("first_year"),
            F.max("birth_year").alias("last_year"),
            F.sum("name_count").alias("total_count"),
        )
    )
    national_names = with_name_key(national_rows).select("name_key").distinct()
    stats_by_name = stats_by_state.groupBy("name_key").agg(
        F.sum("row_count").alias("row_count"),
        F.count("state_code").alias("state_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.coalesce(F.sum("total_count"), F.lit(0)).alias("total_count"),
    )
    return stats_by_name.join(national_names, "name_key", "left_anti")


def truncated_state_names(national_rows: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Find dropped state names that match a longer national name truncated to the state feed's column width.

    ``candidates`` is the number of matching national names; ``full_name_key`` is set only when the match is unique.
    """
    width = STATE.widths["first_name"]
    national_names = with_name_key(national_rows).select("name_key").distinct()
    national_prefixes = national_names.groupBy(
        F.rtrim(F.left("name_key", F.lit(width))).alias("name_key")
    ).agg(F.count("*").alias("candidates"), F.min("name_key").alias("full_key"))
    state_name_counts = (
        with_name_key(state_rows)
        .groupBy("name_key")
        .agg(F.count("*").alias("row_count"), F.sum("name_count").alias("total_count"))
    )
    # An exact national match sorts first and becomes full_key. Exclude those names, since the load keeps them.
    truncated_names = state_name_counts.join(national_prefixes, "name_key").filter(
        "full_key != name_key"
    )
    full_name_key = F.when(F.col("candidates") == 1, F.col("full_key")).alias(
        "full_name_key"
    )
    return truncated_names.select(
        *state_name_counts.columns, "candidates", full_name_key
    )


def reconcile_detail_with_facts(
    births: DataFrame,
    state_facts: DataFrame,
    first_year: int = FIRST_DETAIL_YEAR,
    last_year: int = LAST_DETAIL_YEAR,
    max_per_count: int = MAX_BIRTHS_PER_COUNT,
) -> DataFrame:
    """Reconcile birth detail rows against the state facts in the given year range, by ``birth_year`` and state.

    Counts are capped at ``max_per_count``. Each birth is expected in the year of its timestamp, so a very large count
    can extend into later years. Births are compared per name and gender so that missing and surplus rows for
    different keys do not cancel out. Births with a null timestamp count as surplus under a null year.
    """
    year = F.col("report_year")
    capped_count = F.least("name_count", F.lit(max_per_count))
    timestamp_years = F.sequence(year, F.year(birth_stamp(year, capped_count)))
    facts = filter_positive_counts(state_facts).filter(
        year.between(first_year, last_year)
    )

    def count_births_before(cutoff_year: Column) -> Column:
        return clamp(births_before_year(year, cutoff_year), 0, capped_count)

    key_cols = ["birth_year", "state_code", "first_name_id", "gender"]
    year_total = count_births_before(F.col("birth_year") + 1) - count_births_before(
        F.col("birth_year")
    )
    expected = facts.withColumn("birth_year", F.explode(timestamp_years)).select(
        *key_cols, year_total.alias("counted")
    )
    actual = births.withColumn("birth_year", F.year("birth_stamp")).select(*key_cols)
    counts_by_key = (
        union_all([expected, actual])
        .groupBy(*key_cols)
        .agg(
            F.coalesce(F.sum("counted"), F.lit(0)).alias("counted"),
            F.count_if(F.col("counted").isNull()).alias("found"),
        )
    )
    count_diff = F.col("found") - F.col("counted")
    return counts_by_key.groupBy("birth_year", "state_code").agg(
        F.sum("counted").alias("counted_births"),
        F.sum("found").alias("detail_births"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_births"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus_births"),
        F.count_if(count_diff != 0).alias("differing_keys"),
    )


def _check_feeds(
    national_rows: DataFrame,
    state_rows: DataFrame,
    check: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``check`` on both feeds and union the violations, tagged with their ``table_name``."""
    return union_all(
        check(feed, df)
        .withColumnRenamed(feed.year, "report_year")
        .select(F.lit(f"{feed.name}_counts").alias("table_name"), "*")
        for feed, df in ((NATIONAL, national_rows), (STATE, state_rows))
    )
