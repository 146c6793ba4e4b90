"""Reconcile national and state counts, and resolve the difference by raking or imputation.

State files suppress counts under 5, so a name's state counts usually sum to less than its national count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.model import YEAR_FACTS
from tallyhouse.operators.sets import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.states import collect_state_codes
from tallyhouse.storage.layout import estimate_grouping_task_count, estimate_task_count
from tallyhouse.storage.scratch import cached, materialize

MAX_WITHHELD_COUNT = 4

# Pseudocount added to a name's observed and expected births in every state, smoothing its affinity toward 1.
AFFINITY_PRIOR = 20.0

_NATIONAL_KEY = list(YEAR_FACTS.key)


def reconcile(year_facts: DataFrame, state_facts: DataFrame) -> DataFrame:
    """Compare each national count with the sum of its state counts, for the years in the state fact table."""
    national = year_facts.join(
        state_facts.select("report_year").distinct(), "report_year", "left_semi"
    )
    totals = (
        union_all(
            [national.withColumnRenamed("name_count", "national_count"), state_facts]
        )
        .groupBy(*_NATIONAL_KEY)
        .agg(
            F.max("national_count").alias("national_count"),
            F.coalesce(F.sum("name_count"), F.lit(0)).alias("state_total"),
            F.count("name_count").alias("state_rows"),
        )
        .withColumn("remainder", F.col("national_count") - F.col("state_total"))
    )
    status = (
        F.when(F.col("national_count").isNull(), "state_only")
        .when(F.col("state_rows") == 0, "national_only")
        .when(F.col("remainder") < 0, "exceeds")
        .when(F.col("remainder") == 0, "equal")
        .otherwise("withheld")
    )
    return totals.withColumn("status", status)


def rake_state_counts(
    year_facts: DataFrame, state_facts: DataFrame, sweeps: int = 10
) -> DataFrame:
    """Scale the published state counts to sum to the national counts while preserving each state's share.

    Runs ``sweeps`` iterations of iterative proportional fitting within each year, scaling first to the state targets
    and then to the name targets. A fitted count is the published count times a state factor and a name factor, and
    the name factor is derived from the state factors. The cells therefore stay partitioned by name, and each
    iteration scans them and shuffles only the small table of state factors.
    """
    if sweeps < 1:
        raise ValueError("raking needs at least one sweep")
    name_cols = ["first_name_id", "report_year"]
    state_cols = ["report_year", "state_code"]
    # Adaptive query execution does not resize the partitions of cached data.
    num_partitions = estimate_grouping_task_count(
        state_facts.sparkSession, state_facts.count() + year_facts.count()
    )
    national, by_state = (
        filter_positive_counts(facts).repartition(num_partitions, *name_cols)
        for facts in (year_facts, state_facts)
    )
    cells = (
        by_state.groupBy(*name_cols, "state_code")
        .agg(F.sum("name_count").alias("published_count"))
        .join(
            national.groupBy(*name_cols).agg(
                F.sum("name_count").alias("national_count")
            ),
            name_cols,
        )
        .sortWithinPartitions(*name_cols)
    )
    scaled_count = F.col("published_count") * F.col("factor")
    fitted_count = (
        scaled_count
        * F.col("national_count")
        / F.sum(scaled_count).over(Window.partitionBy(*name_cols))
    )

    # A state's target is its published total times a per-year constant, which cancels out when scaling by name. The
    # published totals can therefore serve as targets, and the first iteration leaves all state factors at 1.
    next_factor = F.max("factor") * F.sum("published_count") / F.sum("fitted_count")
    with cached(cells):
        fitted = cells.withColumn("factor", F.lit(1.0)).withColumn(
            "fitted_count", fitted_count
        )
        for _ in range(sweeps - 1):
            factors = materialize(
                fitted.groupBy(*state_cols).agg(next_factor.alias("factor"))
            )
            fitted = cells.join(factors, state_cols, "left").withColumn(
                "fitted_count", fitted_count
            )
    return fitted.select(
        *state_cols, "first_name_id", "published_count", "fitted_count"
    )


def estimate_withheld_counts(
    year_facts: DataFrame,
    state_facts: DataFrame,
    states: DataFrame,
    max_withheld: int = MAX_WITHHELD_COUNT,
) -> DataFrame:
    """Allocate each national ``remainder`` across the ``states`` that published no count for that name and gender.

    A state's weight is its size in that year times its affinity for the name, both estimated from published counts.
    ``estimated_count`` is an expected value, so it can be fractional. It is capped at ``max_withheld`` because a
    larger count would have been published, and the excess is redistributed to the other states. Any amount beyond
    their combined cap, and the whole remainder in a year without state counts, is assigned to a null state, so the
    estimates always sum to the remainder.
    """
    spark = states.sparkSession
    state_codes = collect_state_codes(states)
    state_codes_col = F.lit(state_codes).cast("array<string>")
    counts = materialize(_with_remainders(year_facts, state_facts))
    cells = counts.select("report_year", "first_name_id", F.inline("cells"))
    shortfalls = counts.filter("remainder > 0")
    sizes, affinities, shortfall_count = run_concurrently(
        spark,
        lambda: materialize(_state_sizes(cells, state_codes_col)),
        lambda: materialize(_affinities(cells, state_codes_col)),
        shortfalls.count,
    )

    def compute_weight(state_code: Column, index: Column) -> Column:
        expected = F.get("sizes", index) * F.coalesce(
            F.get("affinities", index), F.lit(1.0)
        )
        return F.when(F.array_contains("publishers", state_code), 0.0).otherwise(
            F.coalesce(expected, F.lit(0.0))
        )

    # Each row is later exploded into one row per state, so partitions are sized for the output. The single-element
    # explodes prevent Spark from recomputing the weights and the scale at every reference.
    weighted = (
        shortfalls.select(
            *_NATIONAL_KEY, "remainder", F.col("cells.state_code").alias("publishers")
        )
        .repartition(
            estimate_task_count(spark, shortfall_count * len(state_codes)),
            "first_name_id",
        )
        .join(affinities, "first_name_id", "left")
        .join(sizes, "report_year", "left")
        .select(
            *_NATIONAL_KEY,
            "remainder",
            F.explode(F.array(F.transform(state_codes_col, compute_weight))).alias(
                "weights"
            ),
        )
        .withColumn(
            "scale",
            F.explode(
                F.array(
                    _capped_scale(F.col("weights"), F.col("remainder"), max_withheld)
                )
            ),
        )
    )
    allocations = F.transform(
        "weights",
        lambda weight: F.least(F.col("scale") * weight, F.lit(float(max_withheld))),
    )
    unallocated = F.col("remainder") - max_withheld * F.size(
        F.array_remove("weights", 0.0)
    )
    estimates = F.posexplode(
        F.array_append(allocations, unallocated.cast("double"))
    ).alias("slot", "estimated_count")
    return (
        weighted.select(*_NATIONAL_KEY, "remainder", estimates)
        .filter("estimated_count > 0")
        .withColumn("state_code", F.get(state_codes_col, "slot"))
        .select(
            "report_year",
            "state_code",
            "first_name_id",
            "gender",
            "remainder",
            "estimated_count",
        )
    )


def _with_remainders(year_facts: DataFrame, state_facts: DataFrame) -> DataFrame:
    """Return each national count's published ``cells`` (at most one per state) and its unpublished ``remainder``.

    Rows whose state total exceeds the national count are data entry errors. They would distort the weights, so they
    are dropped.
    """
    published = (
        filter_positive_counts(state_facts)
        .groupBy(*_NATIONAL_KEY)
        .agg(
            F.sum("name_count").alias("total"),
            F.collect_list(F.struct("state_code", "name_count")).alias("cells"),
        )
    )
    remainder = (F.col("name_count") - F.coalesce("total", F.lit(0))).alias("remainder")
    counts = filter_positive_counts(year_facts).join(published, _NATIONAL_KEY, "left")
    return counts.select(*_NATIONAL_KEY, "cells", remainder).filter("remainder >= 0")


def _state_sizes(cells: DataFrame, state_codes_col: Column) -> DataFrame:
    """Return each state's published births per year, with add-one smoothing to avoid zero weights."""
    by_year = _births_by_state(cells, state_codes_col, "report_year")
    return by_year.select(
        "report_year", F.transform("births", lambda births: births + 1).alias("sizes")
    )


def _affinities(cells: DataFrame, state_codes_col: Column) -> DataFrame:
    """Return, per name and state, the smoothed ratio of observed births to those expected from the state's size."""
    shares = F.transform("births", lambda births: births / F.col("total"))
    state_shares = _births_by_state(cells, state_codes_col).select(shares).scalar()

    def compute_affinity(births: Column, state_share: Column) -> Column:
        return (births + AFFINITY_PRIOR) / (
            F.col("total") * state_share + AFFINITY_PRIOR
        )

    by_name = _births_by_state(cells, state_codes_col, "first_name_id").withColumn(
        "state_shares", state_shares
    )
    return by_name.select(
        "first_name_id",
        F.zip_with("births", "state_shares", compute_affinity).alias("affinities"),
    )


def _births_by_state(
    cells: DataFrame, state_codes_col: Column, *group_cols: str
) -> DataFrame:
    """Return each group's ``total`` and a ``births`` array aligned with ``state_codes_col``."""
    births_map = F.map_from_entries(F.collect_list(F.struct("state_code", "births")))
    return (
        cells.groupBy(*group_cols, "state_code")
        .agg(F.sum("name_count").alias("births"))
        .groupBy(*group_cols)
        .agg(F.sum("births").alias("total"), births_map.alias("by_state"))
        .withColumn(
            "births",
            F.transform(
                state_codes_col,
                lambda code: F.coalesce(F.col("by_state")[code], F.lit(0)),
            ),
        )
    )


def _capped_scale(weights: Column, total: Column, cap: int) -> Column:
    """Find the factor t at which the allocations min(t x weight, cap) sum to ``total``, or else all reach the cap.

    Assuming that the k smallest allocations are below the cap and the rest are capped gives a lower bound for t. The
    bound is exact for the correct k, so t is the maximum over all k. In the common case no allocation reaches the
    cap and the sort is skipped.
    """

    def update_bound(acc: Column, weight: Column) -> Column:
        weight_sum = acc["weight_sum"] + weight
        remaining = acc["left"] + cap
        max_bound = F.greatest(acc["best"], F.try_divide(remaining, weight_sum))
        return F.struct(
            weight_sum.alias("weight_sum"),
            remaining.alias("left"),
            max_bound.alias("best"),
        )

    initial_remaining = (total - cap * F.size(weights)).cast("double")
    initial_acc = F.struct(
        F.lit(0.0).alias("weight_sum"),
        initial_remaining.alias("left"),
        F.lit(0.0).alias("best"),
    )
    capped_scale = F.aggregate(
        F.sort_array(weights), initial_acc, update_bound, lambda acc: acc["best"]
    )

    def select_scale(weight_sum: Column) -> Column:
        return F.when(
            total * F.array_max(weights) < cap * weight_sum, total / weight_sum
        ).otherwise(capped_scale)

    return F.aggregate(
        weights, F.lit(0.0), lambda acc, weight: acc + weight, select_scale
    )
