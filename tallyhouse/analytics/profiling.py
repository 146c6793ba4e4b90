"""Low-cost approximate profiling of large tables using mergeable sketches."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.births import filter_timestamped_births
from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.functions.ranges import range_number
from tallyhouse.session import create_local_dataframe

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def distinct_names(births: DataFrame) -> DataFrame:
    """Compute exact birth counts and approximate distinct names by state and year, with subtotals and a grand total.

    One HyperLogLog sketch is built per state and year; the subtotals merge those sketches.
    """
    sketches = (
        filter_timestamped_births(births)
        .groupBy("state_code", F.year("birth_stamp").alias("birth_year"))
        .agg(
            F.count("*").alias("births"),
            F.hll_sketch_agg("first_name_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches.cube("state_code", "birth_year").agg(
        F.sum("births").alias("births"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_names"),
    )


def count_quantiles(state_facts: DataFrame) -> DataFrame:
    """Summarize ``name_count`` by year: row count, sum, maximum, and approximate p50, p90 and p99."""
    quantiles = F.percentile_approx("name_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        filter_positive_counts(state_facts)
        .groupBy("report_year")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("name_count").alias("total_count"),
            F.max("name_count").alias("max_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def frequent_names(births: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find names that account for at least ``min_share`` of all births.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates with no false negatives. Counting only those
    removes the false positives without shuffling the long tail of names.
    """
    candidates = births.freqItems(["first_name_id"], min_share / 2).first()[0]
    grouped_candidates = births.filter(F.col("first_name_id").isin(candidates)).groupBy(
        "first_name_id"
    )
    min_births = ceil(Fraction(str(min_share)) * births.count())
    return grouped_candidates.agg(F.count("*").alias("approx_births")).filter(
        F.col("approx_births") >= min_births
    )


def balanced_boundaries(births: DataFrame, ranges: int = 56) -> DataFrame:
    """Find timestamps that split births into roughly equal ``ranges``, with the exact row count before each."""
    timestamped = filter_timestamped_births(births)
    probabilities = [number / ranges for number in range(1, ranges)]
    boundaries = (
        timestamped.agg(
            F.percentile_approx("birth_stamp", probabilities, QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    range_sizes = dict(
        timestamped.groupBy(range_number("birth_stamp", boundaries).alias("range"))
        .count()
        .collect()
    )
    boundary_numbers = range(1, len(boundaries) + 1)
    rows_before = accumulate(range_sizes.get(number, 0) for number in boundary_numbers)
    return create_local_dataframe(
        births.sparkSession,
        list(zip(boundary_numbers, boundaries, rows_before, strict=True)),
        "boundary_no int, boundary_stamp timestamp_ntz, rows_before bigint",
    )
