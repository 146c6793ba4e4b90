"""Forecast national name counts one year ahead."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.model import LAST_YEAR
from tallyhouse.storage.scratch import materialize

YEARS_OF_HISTORY = 4

# Ridge penalty strength, in equivalent training rows: it dominates on small training sets and weakens as they grow.
REGULARIZATION_ROWS = 20

# Counts under 5 are suppressed, so rare names often drop to zero. These knots let the slope change at low counts.
SPLINE_KNOTS = (7, 10, 15, 30)


def forecast_name_counts(
    year_facts: DataFrame, target_year: int = LAST_YEAR
) -> DataFrame:
    """Return predicted and actual ``target_year`` counts for each name and gender present in the previous year.

    A single linear model, trained on all earlier year-over-year changes across names, predicts the change in
    ln(1 + count) from the name's recent counts. With no training data, the forecast falls back to the last count.
    """
    name_window = Window.partitionBy("first_name_id", "gender").orderBy("report_year")

    def get_count_at(offset: int) -> Column:
        return F.coalesce(
            F.max("name_count").over(name_window.rangeBetween(offset, offset)), F.lit(0)
        )

    examples = materialize(
        filter_positive_counts(year_facts)
        .filter(F.col("report_year") <= target_year)
        .select(
            "first_name_id",
            "gender",
            "report_year",
            F.col("name_count").alias("last_count"),
            get_count_at(1).alias("actual_count"),
            F.array(
                *(get_count_at(-lag) for lag in range(1, YEARS_OF_HISTORY + 1))
            ).alias("earlier_counts"),
        )
    )
    examples = examples.withColumn("features", array_to_vector(F.array(*_features())))
    past_examples = examples.filter(F.col("report_year") < target_year - 1)
    latest_examples = examples.filter(F.col("report_year") == target_year - 1)

    if num_training_rows := past_examples.count():
        training_data = past_examples.withColumn(
            "label", F.log1p("actual_count") - F.log1p("last_count")
        )
        model = LinearRegression(
            regParam=REGULARIZATION_ROWS / num_training_rows, solver="normal"
        ).fit(training_data)
        scored = model.transform(latest_examples)
    else:
        scored = latest_examples.withColumn("prediction", F.lit(0.0))
    predicted = F.greatest(
        F.expm1(F.log1p("last_count") + F.col("prediction")), F.lit(0.0)
    )
    return scored.select(
        "first_name_id",
        "gender",
        "last_count",
        "actual_count",
        predicted.alias("predicted_count"),
    )


def _features() -> list[Column]:
    """Build log ratios of lagged counts to the last count, missing-year indicators, and hinge terms for low counts."""
    log_last = F.log1p("last_count")
    lagged_counts = [
        F.col("earlier_counts")[index] for index in range(YEARS_OF_HISTORY)
    ]
    log_ratios = [
        F.when(count > 0, F.log1p(count) - log_last).otherwise(0.0)
        for count in lagged_counts
    ]
    missing_indicators = [(count == 0).cast("double") for count in lagged_counts]
    log_smoothed = log_last + (log_ratios[0] + log_ratios[1]) / 3
    hinges = [
        F.greatest(F.log1p(F.lit(knot)) - x, F.lit(0.0))
        for knot in SPLINE_KNOTS
        for x in (log_last, log_smoothed)
    ]
    return [*log_ratios, *missing_indicators, *hinges]
