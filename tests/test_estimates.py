"""Validate approximate and nondeterministic queries against brute-force results, error bounds or held-out data."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import curves, forecast, gender, withheld
from tallyhouse.model import STATE_FACTS
from tallyhouse.plans.inventory import storage_report
from tallyhouse.plans.run_log import current_log_time
from tallyhouse.queries import loading, maintenance, models
from tallyhouse.queries.plain_sql import statement
from tallyhouse.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, data_dir, nulls_first, rows_of, run_sql

POSITIVE_COUNTS = "SELECT * FROM stored_year_facts WHERE name_count >= 1"


@pytest.fixture(params=["larger", "awkward", "empty"])
def folder(request, data_folders):
    """Return the data folder. "larger" uses sf0.01 because the smallest dataset is too small for accuracy checks."""
    return data_folders.get(request.param, data_dir("sf0.01"))


def query_to_pandas(sql, folder):
    return run_sql(sql, folder).to_pandas()


def pivot_births_by(column, folder):
    sql = f"SELECT first_name_id, {column} AS period, name_count::DOUBLE AS births FROM ({POSITIVE_COUNTS})"
    return query_to_pandas(sql, folder).pivot_table(
        "births", "first_name_id", "period", aggfunc="sum", fill_value=0.0
    )


def test_distinct_name_estimates_are_within_five_percent(spark, folder):
    sql = statement("parts/exact_distinct_names")
    exact_rows = sorted(
        (tuple(row.values()) for row in run_sql(sql, folder).to_pylist()),
        key=nulls_first,
    )
    for estimated, exact in zip(
        rows_of(models.approx_distinct_names(spark, folder)), exact_rows, strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_count_quantile_rank_error_is_within_half_a_percent(spark, folder):
    by_year = (
        query_to_pandas(
            "SELECT * FROM stored_state_facts WHERE name_count >= 1", folder
        )
        .groupby("report_year")
        .name_count
    )
    profiles = models.approx_count_quantiles(spark, folder).collect()
    assert len(profiles) == by_year.ngroups
    for profile in profiles:
        counts = sorted(by_year.get_group(profile.report_year))
        assert (profile.fact_rows, profile.total_count, profile.max_count) == (
            len(counts),
            sum(counts),
            counts[-1],
        )
        for quantile, value in (
            (0.5, profile.p50),
            (0.9, profile.p90),
            (0.99, profile.p99),
        ):
            assert value in counts
            assert bisect_left(counts, value) / len(counts) <= quantile + 0.005
            assert bisect_right(counts, value) / len(counts) >= quantile - 0.005


def test_frequent_names_match_exact_counts(spark, folder):
    counts = query_to_pandas(
        "SELECT first_name_id FROM stored_births", folder
    ).first_name_id.value_counts()
    result = dict(models.approx_frequent_names(spark, folder).collect())
    assert result == counts[500 * counts >= counts.sum()].to_dict()


def test_balanced_partition_bounds_split_rows_evenly(spark, folder):
    timestamps = sorted(
        run_sql("SELECT birth_stamp FROM stored_births", folder)[0]
        .drop_null()
        .to_pylist()
    )
    boundaries = rows_of(models.balanced_partition_bounds(spark, folder))
    assert [boundary_no for boundary_no, _, _ in boundaries] == (
        list(range(1, 56)) if timestamps else []
    )
    for boundary_no, timestamp, rows_before in boundaries:
        assert rows_before == timestamps.index(timestamp)
        assert rows_before / len(timestamps) <= boundary_no / 56 + 0.002
        assert (
            bisect_right(timestamps, timestamp) / len(timestamps)
            >= boundary_no / 56 - 0.002
        )


def test_similar_curves_approximate_exact_nearest_neighbors(spark, folder):
    by_year = pivot_births_by("report_year", folder)
    result = (
        models.similar_name_curves(spark, folder)
        .toPandas()
        .sort_values("first_name_id")
    )
    assert list(result.first_name_id) == list(by_year.index)
    if len(result):
        unit_vectors = by_year.values / np.linalg.norm(
            by_year.values, axis=1, keepdims=True
        )
        similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
        neighbors = by_year.index.get_indexer(result.neighbor_id)
        np.testing.assert_allclose(
            result.similarity, similarities[range(len(unit_vectors)), neighbors]
        )
        assert (result.similarity >= similarities.max(axis=1) - 0.05).mean() >= 0.9


def test_single_name_has_no_neighbor_and_its_own_cluster(table):
    facts = table("stored_year_facts", (2000, 1, "F", 5), (2001, 1, "M", 5))
    assert curves.similar_name_curves(facts).isEmpty()
    assert rows_of(curves.cluster_name_curves(facts)) == [(1, 10, 2000, 1)]


def test_clusters_converge_and_explain_half_the_variance(spark, folder):
    by_decade = pivot_births_by("report_year // 10 * 10", folder)
    result = (
        models.cluster_name_curves(spark, folder)
        .toPandas()
        .sort_values("first_name_id")
    )
    assert list(result.first_name_id) == list(by_decade.index)
    if len(result):
        assert list(result.total_count) == list(by_decade.sum(axis=1))
        assert list(result.peak_decade) == list(by_decade.idxmax(axis=1))
        assert result.cluster_no.between(1, 8).all()
        profiles = by_decade.values / by_decade.values.sum(axis=1, keepdims=True)
        centers = pd.DataFrame(profiles).groupby(result.cluster_no.values).mean()
        distances = ((profiles[:, None] - centers.values) ** 2).sum(axis=2)
        assigned_distances = distances[
            range(len(profiles)), centers.index.get_indexer(result.cluster_no)
        ]
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
        assert (
            assigned_distances.sum()
            <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
        )


def test_gender_labels_and_probabilities(spark, folder):
    sql = statement("parts/main_genders")
    predictions = models.predict_name_gender(spark, folder)
    assert_matches_sql(
        predictions.select("name_key", "main_gender", "is_training"), sql, folder
    )
    for row in predictions.collect():
        assert 0 <= row.female_probability <= 1
        assert row.predicted_gender == ("F" if row.female_probability >= 0.5 else "M")


def test_gender_model_predicts_held_out_names_without_label_leakage(spark):
    facts, names = read_tables(
        spark, data_dir("sf0.01"), "stored_year_facts", "stored_names"
    )
    held_out = (
        gender.predict_name_gender(facts, names)
        .where("NOT is_training")
        .toPandas()
        .sort_values("name_key")
    )
    assert len(held_out) >= 200
    assert (held_out.predicted_gender == held_out.main_gender).mean() >= 0.75

    is_held_out = F.lower(F.rtrim("first_name")).isin(list(held_out.name_key))
    masked_gender = F.when(is_held_out, "M").otherwise(F.col("gender"))
    masked_facts = facts.join(names, "first_name_id").withColumn(
        "gender", masked_gender
    )
    rerun = (
        gender.predict_name_gender(masked_facts, names)
        .where("NOT is_training")
        .toPandas()
        .sort_values("name_key")
    )
    np.testing.assert_allclose(
        rerun.female_probability, held_out.female_probability, atol=1e-6
    )


def test_gender_model_trains_on_single_name(table):
    facts = table("stored_year_facts", (1900, 1, "F", 5), (2000, 2, "M", 5))
    predictions = gender.predict_name_gender(
        facts, table("stored_names", (1, ""), (2, "Bo"))
    )
    assert [row.predicted_gender for row in predictions.collect()] == ["F", "F"]


def test_forecast_returns_expected_rows_with_finite_non_negative_predictions(
    spark, folder
):
    sql = statement("parts/last_and_actual_counts")
    result = models.forecast_name_counts(spark, folder)
    assert_matches_sql(result.drop("predicted_count"), sql, folder)
    assert all(0 <= row.predicted_count < np.inf for row in result.collect())


def test_forecast_beats_naive_baseline_without_target_leakage(spark):
    facts = read_table(spark, data_dir("sf0.1"), "stored_year_facts")
    key = ["first_name_id", "gender"]
    result = forecast.forecast_name_counts(facts).toPandas().sort_values(key)

    def rmsle(predicted):
        return np.sqrt(
            ((np.log1p(predicted) - np.log1p(result.actual_count)) ** 2).mean()
        )

    assert rmsle(result.predicted_count) < rmsle(result.last_count)
    without_target = (
        forecast.forecast_name_counts(facts.where("report_year <= 2016"))
        .toPandas()
        .sort_values(key)
    )
    np.testing.assert_allclose(
        without_target.predicted_count, result.predicted_count, rtol=1e-6
    )


def test_forecast_trains_on_one_example_and_falls_back_to_last_count_with_none(table):
    facts = table("stored_year_facts", (2015, 1, "F", 9), (2016, 1, "F", 19))
    assert forecast.forecast_name_counts(
        facts
    ).first().predicted_count == pytest.approx(39)
    assert forecast.forecast_name_counts(
        facts.where("report_year = 2016")
    ).first().predicted_count == pytest.approx(19)


def test_withheld_estimates_allocate_remainder_to_states_without_published_counts(
    spark, folder
):
    sql = statement("parts/withheld_totals")
    estimates = models.estimate_withheld_counts(spark, folder)
    totals = estimates.groupBy("report_year", "first_name_id", "gender", "remainder")
    allocated = F.sum(F.nvl2("state_code", "estimated_count", F.lit(0.0))).alias(
        "placed"
    )
    totals = totals.agg(
        F.count("state_code").alias("silent"),
        F.sum("estimated_count").alias("total"),
        allocated,
    )
    assert_matches_sql(totals, sql, folder)
    assert estimates.where(
        "estimated_count <= 0 OR estimated_count > 4 AND state_code IS NOT NULL"
    ).isEmpty()
    published = read_table(spark, folder, STATE_FACTS.name).where("name_count >= 1")
    assert estimates.join(published, list(STATE_FACTS.key)).isEmpty()


def test_withheld_estimates_beat_even_split_on_suppressed_counts(spark, table):
    rng = np.random.default_rng(5)
    state_sizes = {"AA": 8.0, "BB": 3.0, "CC": 1.0, "DD": 0.7, "EE": 0.3}
    ground_truth = pd.DataFrame(
        [
            (2000, code, name_id, "F", int(rng.poisson(size * popularity)))
            for name_id, popularity in enumerate(rng.lognormal(0, 1.2, 300))
            for code, size in state_sizes.items()
        ],
        columns=list(STATE_FACTS.columns),
    )
    all_facts = table("stored_state_facts", *ground_truth.values.tolist())
    national = all_facts.groupBy("report_year", "first_name_id", "gender").agg(
        F.sum("name_count").alias("name_count")
    )
    states = table("state_list", *((code, code) for code in state_sizes))
    estimates = withheld.estimate_withheld_counts(
        national, all_facts.where("name_count >= 5"), states
    )
    result = estimates.toPandas().merge(ground_truth)
    even_split = result.remainder / result.groupby("first_name_id").remainder.transform(
        "size"
    )
    mse, baseline_mse = (
        ((pred - result.name_count) ** 2).mean()
        for pred in (result.estimated_count, even_split)
    )
    assert mse < 0.7 * baseline_mse


def test_audit_log_has_timestamped_entry_per_expected_file(spark, folder):
    sql = statement("parts/audit_entries")
    started_at = current_log_time()
    audit = loading.load_audit(spark, folder)
    assert_matches_sql(audit.drop("log_date"), sql, folder)
    assert all(
        started_at <= entry.log_date <= current_log_time() for entry in audit.collect()
    )


def test_clustered_files_have_ascending_key_ranges(spark, folder):
    written = maintenance.clustered_write(spark, folder)
    sql = "SELECT state_code, birth_year, first_name, gender, name_count FROM state_counts"
    assert_matches_sql(written.drop("file_no"), sql, folder)
    file_numbers = [row[-1] for row in rows_of(written.drop("name_count"))]
    assert file_numbers == sorted(file_numbers)
    assert set(file_numbers) == set(range(1, max(file_numbers, default=0) + 1))


def test_storage_report_counts_rows_and_ranks_sizes(spark, folder):
    sql = statement("parts/partition_row_counts")
    report = maintenance.storage_report(spark, folder)
    assert_matches_sql(report.drop("size_mb", "size_rank"), sql, folder)
    ranked = rows_of(report.select("size_rank", "size_mb"))
    assert ranked == list(
        enumerate(
            sorted((size for _, size in ranked if size > 0), reverse=True), start=1
        )
    )


def test_storage_report_matches_file_sizes_on_disk(warehouse, table):
    warehouse.write(
        STATE_FACTS.sliced_by("report_year"),
        table("stored_state_facts", (2000, "AK", 1, "F", 5)),
    )
    size_bytes = sum(
        file.stat().st_size
        for file in Path(warehouse.path(STATE_FACTS.name)).rglob("part-*")
    )
    partition = storage_report(warehouse).first()
    assert (partition.partition_id, float(partition.size_mb)) == (
        2000,
        round(size_bytes / 2**20, 6),
    )


def test_sampled_names_retain_all_their_facts(spark, folder):
    sample = maintenance.sample_warehouse(spark, folder).toArrow().to_pylist()
    population = run_sql(statement("parts/facts_per_name"), folder).to_pylist()
    assert all(row in population for row in sample)
    assert len({row["first_name_id"] for row in sample}) == len(sample)
    assert abs(len(sample) - len(population) / 10) <= 1.5 * len(population) ** 0.5
