"""Regional naming analytics computed from the state fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts, with_first_name
from tallyhouse.functions.numbers import clamp, integer_divide, fraction_sort_keys
from tallyhouse.functions.stamps import decade
from tallyhouse.operators.gram import compute_dot_products
from tallyhouse.operators.ranking import build_count_histogram, top_n_per_group
from tallyhouse.storage.layout import repartition_by_group


def top_names_by_state_decade(
    state_facts: DataFrame, names: DataFrame, states: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` names by births per state in ``states``, decade and gender. Ties go to the lower id."""
    group_cols = ["state_code", "decade", "gender"]
    totals = (
        _with_decade(state_facts)
        .groupBy(*group_cols, "first_name_id")
        .agg(F.sum("name_count").alias("births"))
    )
    top_names = top_n_per_group(
        totals, group_cols, [F.desc("births"), "first_name_id"], limit, "name_rank"
    )
    joined = top_names.join(states, "state_code").select(
        *group_cols, "name_rank", "state_name", "first_name_id", "births"
    )
    return with_first_name(joined, names)


def births_cube(state_facts: DataFrame) -> DataFrame:
    """Aggregate births, fact rows and distinct names by state, decade and gender, including all subtotals.

    ``cube`` with a distinct count would shuffle every name eight times. Instead, rows are shuffled once by name and
    each name's subtotals are computed within its partition, which reduces the distinct count to a row count.
    """
    dimensions = ["state_code", "decade", "gender"]
    sum_aggs = [F.sum("births").alias("births"), F.sum("fact_rows").alias("fact_rows")]
    by_name = (
        _with_decade(state_facts)
        .repartition("first_name_id")
        .groupBy("first_name_id", *dimensions)
        .agg(F.sum("name_count").alias("births"), F.count("*").alias("fact_rows"))
    )
    for dimension in dimensions:
        by_name = by_name.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    subtotals = by_name.groupBy("first_name_id", *dimensions).agg(*sum_aggs)
    return subtotals.groupBy(*dimensions).agg(
        *sum_aggs, F.count("*").alias("distinct_names")
    )


def name_diversity(state_facts: DataFrame) -> DataFrame:
    """Compute name diversity metrics per state and year.

    ``effective_names`` is the exponential of the entropy, ``top10_share`` is the top ten names' share of births, and
    ``names_for_half`` is the minimum number of names that cover half the births. All three are derived from a
    histogram of per-name totals.
    """
    group_cols = ["state_code", "report_year"]
    totals = (
        filter_positive_counts(state_facts)
        .groupBy(*group_cols, "first_name_id")
        .agg(F.sum("name_count").alias("total"))
    )
    total = F.col("total")
    tied_rows = F.col("tied_rows")
    births = F.col("group_total")
    share = total / births
    top_ten_count = clamp(10 - F.col("rows_above"), 0, tied_rows)
    doubled_shortfall = births - 2 * F.col("total_above")
    needed_for_half = clamp(
        integer_divide(doubled_shortfall + 2 * total - 1, 2 * total), 0, tied_rows
    )
    return (
        build_count_histogram(totals, group_cols, "total")
        .groupBy(*group_cols)
        .agg(
            F.max(births).alias("births"),
            F.sum(tied_rows).alias("distinct_names"),
            F.exp(-F.sum(tied_rows * share * F.log(share))).alias("effective_names"),
            (F.sum(top_ten_count * total) / F.max(births)).alias("top10_share"),
            F.sum(needed_for_half).alias("names_for_half"),
        )
    )


def state_signature_names(
    state_facts: DataFrame, names: DataFrame, limit: int = 5, min_births: int = 50
) -> DataFrame:
    """Return each state's top ``limit`` names by ``lift``: share in the state divided by share across all states."""
    facts = filter_positive_counts(state_facts)
    state_totals = facts.groupBy("state_code").agg(
        F.sum("name_count").alias("state_births")
    )
    total_births = state_totals.agg(F.sum("state_births")).scalar()
    candidates = (
        facts.groupBy("state_code", "first_name_id")
        .agg(F.sum("name_count").alias("births"))
        .withColumn(
            "name_births", F.sum("births").over(Window.partitionBy("first_name_id"))
        )
        .filter(F.col("births") >= min_births)
    )
    # Within one state, lift is proportional to the state's fraction of the name's births.
    lift_order = [
        sort_key.desc()
        for sort_key in fraction_sort_keys(F.col("births"), F.col("name_births"))
    ]
    order_by = [*lift_order, F.desc("births"), "first_name_id"]
    top_names = top_n_per_group(
        candidates, ["state_code"], order_by, limit, "name_rank"
    ).join(state_totals, "state_code")
    lift = (
        F.col("births") / F.col("state_births") / (F.col("name_births") / total_births)
    )
    signatures = top_names.select(
        "state_code", "name_rank", "first_name_id", "births", lift.alias("lift")
    )
    return with_first_name(signatures, names)


def state_similarity(state_facts: DataFrame) -> DataFrame:
    """Compute the cosine similarity of name counts per decade for each pair of states with a name in common."""
    dot_products = compute_dot_products(
        _with_decade(state_facts), "decade", "state_code", "first_name_id", "name_count"
    )
    squared_norm = F.max(F.when(F.col("vector_a") == F.col("vector_b"), F.col("dot")))
    norm_a = F.sqrt(squared_norm.over(Window.partitionBy("decade", "vector_a")))
    norm_b = F.sqrt(squared_norm.over(Window.partitionBy("decade", "vector_b")))
    return dot_products.select(
        "decade",
        F.col("vector_a").alias("state_a"),
        F.col("vector_b").alias("state_b"),
        F.col("shared").alias("shared_names"),
        F.least(F.col("dot") / (norm_a * norm_b), F.lit(1.0)).alias("similarity"),
    ).filter("state_a < state_b")


def name_spread(state_facts: DataFrame) -> DataFrame:
    """Report where each name first appeared, when it reached five states, and when it was most widespread."""
    year = F.col("report_year")
    # The fact table's key limits each name to years x states x genders rows. All steps below reuse this one shuffle.
    by_state = (
        repartition_by_group(filter_positive_counts(state_facts), ["first_name_id"])
        .groupBy("first_name_id", "state_code", year)
        .agg(F.sum("name_count").alias("births"))
        .withColumn(
            "arrives",
            year == F.min(year).over(Window.partitionBy("first_name_id", "state_code")),
        )
    )
    by_year = (
        by_state.groupBy("first_name_id", year)
        .agg(
            F.count("*").cast("int").alias("states"),
            F.count_if("arrives").alias("arrivals"),
            F.min_by("state_code", F.struct(-F.col("births"), "state_code")).alias(
                "leading_state"
            ),
        )
        .withColumn(
            "reached",
            F.sum("arrivals").over(Window.partitionBy("first_name_id").orderBy(year)),
        )
    )
    return by_year.groupBy("first_name_id").agg(
        F.min(year).alias("first_year"),
        F.min_by("leading_state", year).alias("origin_state"),
        F.max("reached").cast("int").alias("states_reached"),
        F.min(F.when(F.col("reached") >= 5, year)).alias("year_five_states"),
        F.min_by(year, F.struct(-F.col("states"), year)).alias("widest_year"),
        F.max("states").alias("widest_states"),
    )


def _with_decade(state_facts: DataFrame) -> DataFrame:
    return filter_positive_counts(state_facts).withColumn(
        "decade", decade(F.col("report_year"))
    )
