"""Similarity search and clustering on name popularity curves."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.facts import filter_positive_counts
from tallyhouse.functions.stamps import decade
from tallyhouse.operators.neighbors import find_nearest_neighbors
from tallyhouse.operators.sets import collect_distinct_values
from tallyhouse.storage.scratch import materialize


def similar_name_curves(
    year_facts: DataFrame, tolerance: float = 0.05, **search_options: float
) -> DataFrame:
    """Find each name's approximate nearest neighbor by cosine similarity of yearly counts.

    ``search_options`` are passed to ``find_nearest_neighbors``.
    """
    curves = (
        filter_positive_counts(year_facts)
        .repartition("first_name_id")
        .groupBy("first_name_id", "report_year")
        .agg(F.sum("name_count").alias("births"))
        .groupBy(F.col("first_name_id").alias("id"))
        .agg(F.collect_list(F.struct("report_year", "births")).alias("points"))
        .select(
            "id",
            F.col("points.report_year").alias("indices"),
            F.col("points.births").alias("values"),
        )
    )
    return find_nearest_neighbors(
        curves, tolerance, **search_options
    ).withColumnRenamed("id", "first_name_id")


def cluster_name_curves(
    year_facts: DataFrame, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster names into generations using k-means on each name's share of births per decade."""
    name_stats = materialize(
        filter_positive_counts(year_facts)
        .groupBy("first_name_id", decade(F.col("report_year")).alias("decade"))
        .agg(F.sum("name_count").alias("births"))
        .groupBy("first_name_id")
        .agg(
            F.sum("births").alias("total_count"),
            F.min_by("decade", F.struct(-F.col("births"), "decade")).alias(
                "peak_decade"
            ),
            F.map_from_entries(F.collect_list(F.struct("decade", "births"))).alias(
                "by_decade"
            ),
        )
    )
    output_cols = ["first_name_id", "total_count", "peak_decade"]
    decades = collect_distinct_values(
        name_stats.select(F.explode(F.map_keys("by_decade")).alias("decade")), "decade"
    )
    if not decades:
        return name_stats.select(*output_cols, F.lit(1).alias("cluster_no"))

    shares = [
        F.coalesce(F.col("by_decade")[value], F.lit(0)) / F.col("total_count")
        for value in decades
    ]
    features = name_stats.select(
        *output_cols, array_to_vector(F.array(*shares)).alias("features")
    )
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=0.005).fit(features)
    return model.transform(features).select(
        *output_cols, (F.col("prediction") + 1).alias("cluster_no")
    )
