from argparse import Namespace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.analytics.load_log import run_summary
from tallyhouse.analytics.quality import reconcile_detail_with_facts
from tallyhouse.model import NAME_IDS, TIMESTAMPED_BIRTHS, STATE_FACTS, detail_table
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.plans import detail
from tallyhouse.plans.detail_revisions import revise_births
from tallyhouse.plans.detail_slices import (
    import_existing_births,
    load_detail_years,
    invalidate_years,
)
from tallyhouse.plans.end_to_end import restore_expand_partition
from tallyhouse.queries.checks import reconcile_detail_facts
from tallyhouse.storage.snapshots import write_snapshot
from tallyhouse.storage.warehouse import Warehouse
from tests.support import get_data_file_mtimes, plans_written, rows_of, stopped_at

DETAIL = detail_table(1966, 1969)


@pytest.fixture
def facts(table):
    counts = {1966: [3, 1], 1967: [2, 0], 1968: [4, 4], 1969: [-1, 2]}
    rows = [
        (year, "AK", name_id, "F", count)
        for year in counts
        for name_id, count in enumerate(counts[year])
    ]
    return table("stored_state_facts", *rows)


def test_aggregating_detail_reproduces_positive_counts(warehouse, facts):
    births = detail.load_birth_detail(warehouse, facts, 1966, 1969, namespace="mine")
    assert warehouse.has("mine/births_1966_1969")
    assert rows_of(detail.rebuild_state_facts(warehouse, births)) == rows_of(
        facts.filter("name_count > 0")
    )
    assert (
        reconcile_detail_with_facts(births, facts)
        .filter("differing_keys > 0")
        .isEmpty()
    )
    assert (
        warehouse.read("load_log")
        .filter(F.col("log_entry").contains("year loaded"))
        .count()
        == 4
    )


def test_empty_year_range_returns_empty_table_with_all_columns(warehouse, facts):
    births = detail.load_birth_detail(warehouse, facts, 1969, 1966)
    assert (births.count(), births.columns) == (0, list(DETAIL.columns))


def test_expansion_is_capped_at_max_per_count(scratch, facts):
    expansion = detail.expand_births(scratch, facts, first_id=10, max_per_count=2)
    assert expansion.births_by_year == {1966: 3, 1967: 2, 1968: 4, 1969: 2}
    assert sorted(row.birth_id for row in expansion.births.collect()) == list(
        range(10, expansion.next_id)
    )
    truncated_counts = detail.preview_expansion(facts, max_per_count=2).select(
        "report_year", "births_cut_off"
    )
    assert dict(truncated_counts.collect()) == {1966: 1, 1967: 0, 1968: 4, 1969: 0}


def test_resumed_load_matches_uninterrupted_load(spark, warehouse, facts, tmp_path):
    expected = rows_of(
        detail.load_birth_detail(
            Warehouse(spark, str(tmp_path / "other")), facts, 1966, 1969
        )
    )
    with stopped_at(
        Warehouse, "install", lambda staged, partitions=None: partitions == [1968]
    ):
        load_detail_years(warehouse, DETAIL, facts, 1966, 1969)
    assert warehouse.table(DETAIL.name).properties["complete_years"] == [
        [1966, 4],
        [1967, 2],
    ]
    assert (
        run_summary(warehouse.read("load_log"))
        .first()
        .last_entry.endswith("(at expand year: 1968)")
    )
    mtimes_after_crash = get_data_file_mtimes(warehouse.path(DETAIL.name))
    assert mtimes_after_crash

    assert load_detail_years(warehouse, DETAIL, facts, 1966, 1969) == [1968, 1969]
    assert rows_of(warehouse.read(DETAIL.name)) == expected
    mtimes_after_resume = get_data_file_mtimes(warehouse.path(DETAIL.name))
    assert mtimes_after_crash.items() <= mtimes_after_resume.items()

    assert load_detail_years(warehouse, DETAIL, facts, 1966, 1969) == []
    assert get_data_file_mtimes(warehouse.path(DETAIL.name)) == mtimes_after_resume


def test_next_run_completes_interrupted_partition_commit(warehouse, facts):
    with stopped_at(
        Warehouse,
        "record",
        lambda table: 1967 in dict(table.properties.get("complete_years", [])),
    ):
        load_detail_years(warehouse, DETAIL, facts, 1966, 1968)
    assert load_detail_years(warehouse, DETAIL, facts, 1966, 1968) == [1968]
    assert rows_of(warehouse.read(DETAIL.name).select("birth_id")) == [
        (birth_id,) for birth_id in range(1, 15)
    ]


def test_incomplete_year_is_dropped_even_when_loading_other_years(
    warehouse, scratch, facts
):
    load_detail_years(warehouse, DETAIL, facts, 1966, 1965)
    warehouse.replace_slices(
        warehouse.table(DETAIL.name),
        detail.expand_births(scratch, facts).of_year(1966).births,
    )
    load_detail_years(warehouse, DETAIL, facts, 1967, 1967)
    assert rows_of(warehouse.read(DETAIL.name).select("report_year", "birth_id")) == [
        (1967, 1),
        (1967, 2),
    ]


def test_invalidated_years_reload_corrected_counts_with_contiguous_ids(
    warehouse, facts
):
    load_detail_years(warehouse, DETAIL, facts, 1966, 1969)
    mtimes_before = get_data_file_mtimes(
        warehouse.path(DETAIL.name) + "/report_year=1967"
    )
    corrected = facts.filter("report_year != 1968")
    invalidate_years(warehouse, DETAIL.name, 1968)
    assert load_detail_years(warehouse, DETAIL, corrected, 1966, 1969) == [1968, 1969]
    rebuilt = detail.load_birth_detail(
        warehouse, corrected, 1966, 1969, namespace="rebuilt"
    )
    assert rows_of(warehouse.read(DETAIL.name)) == rows_of(rebuilt)
    assert (
        get_data_file_mtimes(warehouse.path(DETAIL.name) + "/report_year=1967")
        == mtimes_before
    )


def test_appended_years_continue_id_sequence_and_preserve_imported_births(
    warehouse, table, facts
):
    existing_births = table(
        "stored_births",
        (2**33, datetime(1967, 5, 5), "AK", 1, "F"),
        (4, None, "AK", 1, "F"),
    )
    import_existing_births(warehouse, DETAIL, existing_births)
    for _ in range(2):
        load_detail_years(warehouse, DETAIL, facts, 1967, 1967)
    ids = warehouse.read(DETAIL.name).select("birth_id", "report_year")
    assert rows_of(ids) == [
        (4, None),
        (2**33, None),
        (2**33 + 1, 1967),
        (2**33 + 2, 1967),
    ]


def test_partitioning_quarantines_null_timestamps_and_rejects_duplicates(
    warehouse, table
):
    births = table(
        "stored_births",
        (7, datetime(1967, 5, 5), "AK", 1, "F"),
        (4, None, "AK", 1, "F"),
    )
    detail.partition_births(warehouse, births)
    assert rows_of(warehouse.read("quarantine/unstamped_births")) == [
        (4, None, "AK", 1, "F")
    ]
    with pytest.raises(ConstraintError):
        detail.partition_births(warehouse, births.union(births))
    assert [
        birth.birth_id for birth in warehouse.read(TIMESTAMPED_BIRTHS.name).collect()
    ] == [7]


def test_partitioning_without_shuffle_matches_shuffled_output(
    spark, warehouse, table, facts
):
    year_overflow_facts = table("stored_state_facts", (1967, "AL", 1, "F", 103_400))
    load_detail_years(warehouse, DETAIL, facts.union(year_overflow_facts), 1966, 1969)
    detail.partition_births(warehouse, warehouse.read(DETAIL.name))
    shuffled = warehouse.read(TIMESTAMPED_BIRTHS.name).toArrow().sort_by("birth_id")

    with plans_written() as plans:
        cli.partition(
            spark, Namespace(warehouse=warehouse.folder.path, detail_years=(1966, 1969))
        )
    [copy_plan] = [plan for plan in plans if "Sort [range_start" in plan]
    assert "Exchange" not in copy_plan
    assert (
        warehouse.read(TIMESTAMPED_BIRTHS.name)
        .toArrow()
        .sort_by("birth_id")
        .equals(shuffled)
    )
    for file in Path(warehouse.path(TIMESTAMPED_BIRTHS.name)).rglob("part-*.parquet"):
        ids = pq.ParquetFile(file).read(["birth_id"])["birth_id"].to_pylist()
        assert ids == sorted(ids)


def test_partitioning_without_shuffle_handles_nulls_duplicate_ids_and_empty_input(
    warehouse, table
):
    early = datetime(1950, 5, 5)
    late = datetime(2031, 5, 5)
    births = table(
        "stored_births",
        (7, late, None, None, None),
        (7, early, "AK", 1, "F"),
        (4, None, "AK", 1, "F"),
    )
    detail.partition_births(warehouse, births, shuffle=False)
    assert rows_of(warehouse.read("quarantine/unstamped_births")) == [
        (4, None, "AK", 1, "F")
    ]
    with pytest.raises(ConstraintError):
        detail.partition_births(warehouse, births.union(births), shuffle=False)
    assert rows_of(warehouse.read(TIMESTAMPED_BIRTHS.name)) == [
        (7, early, "AK", 1, "F", 1950, 0),
        (7, late, None, None, None, 2031, 20200101000000),
    ]
    detail.partition_births(warehouse, births.limit(0), shuffle=False)
    assert warehouse.read(TIMESTAMPED_BIRTHS.name).isEmpty()


def test_reconciliation_passes_valid_data_and_detects_missing_and_extra_births(
    spark, table, tmp_path
):
    facts = table(
        "stored_state_facts",
        (1965, "AK", 1, "F", 9),
        (1968, "AK", 1, "F", 103_400),
        (1969, "AK", 1, "F", 2),
    )
    write_snapshot(spark, [(STATE_FACTS, facts)], str(tmp_path / "saved"))
    warehouse = restore_expand_partition(
        spark, str(tmp_path / "saved"), str(tmp_path / "built")
    )
    assert rows_of(reconcile_detail_facts(spark, warehouse.folder.path)) == [
        (1968, "AK", 103_341, 103_341, 0, 0, 0),
        (1969, "AK", 61, 61, 0, 0, 0),
    ]
    births = warehouse.read(TIMESTAMPED_BIRTHS.name)
    null_timestamp_df = births.filter("birth_id = 2").withColumn(
        "birth_stamp", F.lit(None)
    )
    corrupted = (
        births.filter("birth_id != 1")
        .union(births.filter("birth_id = 103400"))
        .union(null_timestamp_df)
    )
    mismatches = reconcile_detail_with_facts(corrupted, facts).select(
        "birth_year", "missing_births", "surplus_births"
    )
    assert rows_of(mismatches) == [(None, 0, 1), (1968, 1, 0), (1969, 0, 1)]


def test_revisions_insert_and_delete_only_affected_births(warehouse, table, facts):
    warehouse.write(NAME_IDS, table("stored_names", (0, "Ann"), (1, "Bo")))
    rows_before = set(
        rows_of(
            detail.load_birth_detail(warehouse, facts, 1966, 1969, slice_by_year=True)
        )
    )
    mtimes_before = get_data_file_mtimes(
        warehouse.path(DETAIL.name) + "/report_year=1968"
    )
    issued_at = datetime(2020, 1, 1)
    changes = [
        ("set", 1966, "ann", 2),
        ("set", 1966, "Bo", 2),
        ("withdraw", 1967, "Ann", None),
        ("set", 1968, "Bo", 4),
    ]
    feed = table(
        "count_revisions",
        *(
            (n, issued_at, op, "AK", "F", *rest)
            for n, (op, *rest) in enumerate(changes)
        ),
    )

    assert rows_of(
        revise_births(warehouse, feed, 1966, 1969).select(
            "status", "birth_id", "birth_stamp"
        )
    ) == [
        ("added", 17, datetime(1966, 1, 1, 0, 10)),
        ("removed", 4, datetime(1966, 1, 1, 0, 15)),
        ("removed", 5, datetime(1967, 1, 1, 0, 5)),
        ("removed", 6, datetime(1967, 1, 1, 0, 10)),
    ]
    assert sorted(
        birth[0] for birth in rows_before ^ set(rows_of(warehouse.read(DETAIL.name)))
    ) == [4, 5, 6, 17]
    assert (
        get_data_file_mtimes(warehouse.path(DETAIL.name) + "/report_year=1968")
        == mtimes_before
    )

    mtimes_before_rerun = get_data_file_mtimes(warehouse.path(DETAIL.name))
    assert revise_births(warehouse, feed, 1966, 1969).isEmpty()
    assert get_data_file_mtimes(warehouse.path(DETAIL.name)) == mtimes_before_rerun
