"""Predict a name's majority gender from its spelling."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.plans.names import with_name_key
from tallyhouse.storage.scratch import materialize

# Feature hashing keeps the number of model weights fixed regardless of the number of names.
NUM_FEATURES = 2**14


def predict_name_gender(
    year_facts: DataFrame, names: DataFrame, train_before: int = 1970
) -> DataFrame:
    """Train on names first seen before ``train_before`` and predict ``female_probability`` for every name.

    The model is a logistic regression on character bigrams and suffixes. The label, ``main_gender``, is whichever of
    F and M has more births; names with tied totals are excluded.
    """
    labeled = materialize(_majority_genders(year_facts, names, train_before))
    hasher = HashingTF(inputCol="parts", outputCol="features", numFeatures=NUM_FEATURES)
    examples = hasher.transform(
        labeled.withColumn("parts", _name_ngrams(F.col("name_key")))
    )

    training_data = examples.filter("is_training").withColumn(
        "label", (F.col("main_gender") == "F").cast("double")
    )
    if training_data.isEmpty():
        scored = labeled.withColumn("female_probability", F.lit(0.5))
    else:
        # Disable standardization so that regularization prevents overfitting to rare suffixes.
        estimator = LogisticRegression(
            family="binomial",
            regParam=0.002,
            standardization=False,
            maxIter=25,
            tol=1e-3,
        )
        female_probability = vector_to_array(F.col("probability"))[1].alias(
            "female_probability"
        )
        scored = (
            estimator.fit(training_data)
            .transform(examples)
            .select(*labeled.columns, female_probability)
        )
    return scored.withColumn(
        "predicted_gender",
        F.when(F.col("female_probability") >= 0.5, "F").otherwise("M"),
    )


def _name_ngrams(name: Column) -> Column:
    """Extract character bigrams and the two- and three-character suffixes, using ^ and $ as boundary markers."""
    padded = F.concat(F.lit("^"), name, F.lit("$"))
    bigrams = F.transform(
        F.sequence(F.lit(1), F.length(name) + 1),
        lambda start: F.substring(padded, start, 2),
    )
    return F.concat(
        bigrams, F.array(F.right(padded, F.lit(3)), F.right(padded, F.lit(4)))
    )


def _majority_genders(
    year_facts: DataFrame, names: DataFrame, train_before: int
) -> DataFrame:
    signed_count = F.when(F.col("gender") == "F", F.col("name_count")).otherwise(
        -F.col("name_count")
    )
    name_stats = (
        filter_positive_counts(year_facts)
        .filter(F.col("gender").isin("F", "M"))
        .groupBy("first_name_id")
        .agg(
            F.sum(signed_count).alias("female_lead"),
            F.min("report_year").alias("first_year"),
        )
        .join(with_name_key(names), "first_name_id")
        .groupBy("name_key")
        .agg(
            F.sum("female_lead").alias("female_lead"),
            F.min("first_year").alias("first_year"),
        )
    )
    return name_stats.filter("female_lead != 0").select(
        "name_key",
        F.when(F.col("female_lead") > 0, "F").otherwise("M").alias("main_gender"),
        (F.col("first_year") < train_before).alias("is_training"),
    )
