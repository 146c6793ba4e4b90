"""Test that the number of rows sorted or aggregated per task stays bounded as tables grow."""

import re
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.births import monthly_births
from tallyhouse.analytics.regions import name_spread
from tallyhouse.analytics.withheld import rake_state_counts
from tallyhouse.model import NAME_IDS, STATE_FACTS, detail_table
from tallyhouse.plans import detail
from tallyhouse.plans.detail_revisions import revise_births
from tallyhouse.queries import streams
from tallyhouse.sources.feeds import STATE
from tallyhouse.storage import layout
from tallyhouse.storage.snapshots import restore_snapshot, write_snapshot
from tallyhouse.storage.warehouse import Warehouse
from tests.support import executed_plan, rows_of, write_data_folder

DETAIL = detail_table(1966, 1967)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 100)


@pytest.fixture
def facts(spark):
    columns = [
        "1966 report_year",
        "'AK' state_code",
        "id first_name_id",
        "'F' gender",
        "1 name_count",
    ]
    return spark.range(0, 1200, numPartitions=12).selectExpr(*columns)


def rows_per_task(df):
    return [
        task["count"] for task in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def values_per_file(warehouse, table_name, column):
    files = Path(warehouse.path(table_name)).rglob("part-*.parquet")
    return sorted(
        pq.ParquetFile(file).read([column])[column].to_pylist() for file in files
    )


def test_task_estimate_for_one_billion_rows_allows_at_most_two_million_per_task(spark):
    assert layout.estimate_task_count(spark, 10**9) >= 500


def test_births_are_counted_and_revised_in_bounded_tasks(
    warehouse, table, facts, small_tasks
):
    warehouse.write(NAME_IDS, table("stored_names", (0, "Ann"), (1, "Bo")))
    detail.load_birth_detail(warehouse, facts, 1966, 1967, slice_by_year=True)
    births_df = warehouse.sized_for(DETAIL.name).read(DETAIL.name)
    assert max(rows_per_task(births_df.groupBy("first_name_id").count())) <= 150

    changes = [("withdraw", 1966, "Ann", None), ("set", 1967, "Bo", 300)]
    revision_rows = [
        (n, datetime(2020, 1, 1), operation, "AK", "F", *rest)
        for n, (operation, *rest) in enumerate(changes)
    ]
    report_df = revise_births(
        warehouse, table("count_revisions", *revision_rows), 1966, 1967
    )
    assert report_df.count() == 301 and report_df.sparkSession is warehouse.spark
    ids_per_file = values_per_file(warehouse, DETAIL.name, "birth_id")
    assert max(map(len, ids_per_file)) == 100
    assert [birth_id for ids in ids_per_file for birth_id in ids] == list(
        range(2, 1501)
    )


def test_shuffle_partitions_are_recomputed_after_another_job_modifies_table(
    spark, warehouse, facts, small_tasks
):
    def get_shuffle_partitions():
        return int(
            warehouse.sized_for(STATE_FACTS.name).spark.conf.get(
                "spark.sql.shuffle.partitions"
            )
        )

    other_warehouse = Warehouse(spark, warehouse.folder.path)
    other_warehouse.write(STATE_FACTS, facts)
    assert get_shuffle_partitions() == 12
    other_warehouse.append(
        STATE_FACTS, facts.union(facts.withColumn("first_name_id", F.lit(None)))
    )
    assert get_shuffle_partitions() == 36
    other_warehouse.create(STATE_FACTS)
    assert warehouse.sized_for(STATE_FACTS.name).spark is spark


def test_snapshot_is_restored_in_bounded_tasks(
    spark, warehouse, facts, small_tasks, tmp_path
):
    write_snapshot(spark, [(STATE_FACTS, facts)], str(tmp_path / "saved"))
    restore_snapshot(str(tmp_path / "saved"), warehouse)
    ids_per_file = values_per_file(warehouse, STATE_FACTS.name, "first_name_id")
    assert max(map(len, ids_per_file)) <= 150
    assert [name_id for ids in ids_per_file for name_id in ids] == list(range(1200))


def test_counts_are_ranked_and_expanded_in_bounded_tasks(scratch, facts, small_tasks):
    expansion = detail.expand_births(scratch, facts)
    rows_per_file_df = expansion.counts.ranked.groupBy(F.input_file_name()).count()
    assert max(row["count"] for row in rows_per_file_df.collect()) <= 150
    assert rows_per_task(expansion.births) == [100] * 12
    assert dict(expansion.births.select("first_name_id", "birth_id").collect()) == {
        n: n + 1 for n in range(1200)
    }


def test_highly_compressed_files_are_not_packed_into_one_task(
    spark, warehouse, small_tasks
):
    first_name_expr = "if(id < 600, sha2(string(id), 512), '') first_name"
    names_df = spark.range(0, 1200, numPartitions=12).selectExpr(
        "id first_name_id", first_name_expr
    )
    warehouse.write(NAME_IDS, names_df, shuffle=False)
    session = layout.create_row_sized_session(warehouse.read(NAME_IDS.name), 1200)
    assert (
        rows_per_task(Warehouse(session, warehouse.folder.path).read(NAME_IDS.name))
        == [100] * 12
    )


def test_name_spread_is_computed_in_bounded_tasks(facts, small_tasks):
    names_per_task = rows_per_task(name_spread(facts))
    assert max(names_per_task) <= 50 and sum(names_per_task) == 1200


def test_monthly_births_are_repartitioned_into_bounded_tasks_before_aggregation(
    scratch, table, facts, small_tasks
):
    births_df = scratch.save(
        facts.withColumn("birth_stamp", F.expr("TIMESTAMP_NTZ '1966-03-01 00:00:00'"))
    )
    report_df = monthly_births(
        births_df,
        table("stored_names", (0, "Ann")),
        table("state_list", ("AK", "Alaska")),
    )
    exchange_match = re.search(
        r"Exchange hashpartitioning\(.*first_name_id#\w+, (\d+)\).*\n(.*)",
        executed_plan(report_df),
    )
    assert int(exchange_match[1]) >= 12 and "Aggregate" not in exchange_match[2]
    assert rows_of(report_df) == [("AK", 1966, 3, "Alaska", 1200, 1200, 1200, 0, "Ann")]


def test_raking_tasks_are_sized_for_both_fact_tables(scratch, facts, small_tasks):
    subset_df = scratch.save(facts.filter("first_name_id < 300"))
    fitted_df = rake_state_counts(
        subset_df.drop("state_code").withColumn("name_count", F.lit(2)),
        subset_df,
        sweeps=2,
    )
    cells_per_task = (
        fitted_df.groupBy(F.spark_partition_id())
        .agg(F.collect_list("fitted_count"))
        .collect()
    )
    assert max(len(cells) for _, cells in cells_per_task) <= 30
    assert [cell for _, cells in cells_per_task for cell in cells] == [2.0] * 300


def test_streamed_births_are_aggregated_in_bounded_tasks(spark, small_tasks, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"stored_state_facts": [(1966, "AK", n, "F", 400) for n in range(3)]}
    )
    with mock.patch.object(
        streams, "births_per_group", wraps=streams.births_per_group
    ) as aggregate_spy:
        totals_df = streams.stream_expand_counts(spark, data_dir)
    assert rows_per_task(aggregate_spy.call_args.args[0]) == [100] * 12
    assert rows_of(totals_df) == [
        (1966, "AK", "F", 1200, 1200, 3, datetime(1966, 1, 2, 10))
    ]


def test_staged_counts_are_sorted_by_highest_cardinality_key_first(table):
    raw_df = table(
        "state_counts", ("AK", "F", 1966, "ann", 7), ("AK", "F", 1966, "Ann ", 5)
    )
    counts_df = STATE.counts(STATE.judge_rows(raw_df))
    assert set(re.findall(r"Sort \[(\w+)#", executed_plan(counts_df))) == {"name_key"}
    assert rows_of(counts_df) == [("AK", 1966, "ann", "F", "Ann", 7, 2)]
