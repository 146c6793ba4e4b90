"""Test that each stream matches its batch SQL equivalent after crashing mid-commit and restarting."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.queries.plain_sql import statement
from tallyhouse.sources.lines import stream_lines
from tallyhouse.sources.tables import TABLES, read_table, read_tables
from tallyhouse.storage.snapshots import restore_snapshot, save_snapshot
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import StagedWrite, Warehouse
from tallyhouse.streaming import births, files, revisions, sinks
from tallyhouse.streaming.inbox import replay_table
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    rows_of,
    stopped_at,
    write_files,
)


@pytest.fixture
def awkward(data_folders):
    return data_folders["awkward"]


@pytest.fixture
def shuffled(spark, awkward, tmp_path):
    """Replay an edge-case table in random order so that duplicate keys land in different micro-batches."""

    def create_stream(table_name):
        input_dir = str(tmp_path / "inbox")
        read_table(spark, awkward, table_name).repartition(3, F.rand(1)).write.parquet(
            input_dir
        )
        return replay_table(spark, input_dir, TABLES[table_name].schema)

    return create_stream


def run_with_crashes(start_query, *crash_points):
    """Crash a stream at each (warehouse method, table, batch ID) crash point, then run it to completion."""
    for method, target_table, batch_id in crash_points:

        def should_crash(table, *args, name=target_table.name, batch_id=batch_id):
            table = table.table if isinstance(table, StagedWrite) else table
            return table.name == name and table.properties.get("last_batch") == batch_id

        with stopped_at(Warehouse, method, should_crash):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_year_files_stream_recovers_from_crashes(warehouse, shuffled, awkward):
    lines_df = shuffled("year_file_lines")
    run_with_crashes(
        lambda: files.start_year_files_stream(warehouse, lines_df),
        ("record", files.LIVE_NAMES, 0),
        ("install", files.LIVE_NATIONAL_COUNTS, 1),
        ("record", files.LIVE_NAMES, 2),
    )
    assert_matches_sql(
        warehouse.read(files.LIVE_NAMES.name).drop("batch_id"),
        statement("stream_year_files"),
        awkward,
    )
    invalid_lines_sql = f"SELECT line_id, reason FROM ({statement('parts/judged_year_lines')}) WHERE reason IS NOT NULL"
    assert_matches_sql(
        warehouse.read("quarantine/live_national_lines").select("line_id", "reason"),
        invalid_lines_sql,
        awkward,
    )


def test_state_files_stream_recovers_from_crash(spark, warehouse, shuffled, awkward):
    lines_df = shuffled("state_file_lines")
    dimension_dfs = read_tables(spark, awkward, "state_list", "stored_names")
    crash_point = ("record", files.LIVE_STATE_FACTS, 1)
    run_with_crashes(
        lambda: files.start_state_files_stream(warehouse, lines_df, *dimension_dfs),
        crash_point,
    )
    facts_df = warehouse.read(files.LIVE_STATE_FACTS.name).drop("batch_id")
    assert_matches_sql(facts_df, statement("stream_state_files"), awkward)
    quarantined_rows = warehouse.read("quarantine/live_state_lines").collect()
    assert len({row.line_id for row in quarantined_rows}) == len(quarantined_rows)
    assert {"unknown_name", "bad_number"} <= {row.reason for row in quarantined_rows}


def test_revisions_stream_recovers_from_crashes(warehouse, shuffled, awkward):
    revisions_df = shuffled("count_revisions")
    run_with_crashes(
        lambda: revisions.start_revisions_stream(warehouse, revisions_df),
        ("install", revisions.LIVE_REVISIONS, 1),
        ("record", revisions.LIVE_REVISIONS, 2),
    )
    latest_revisions_df = warehouse.read(revisions.LIVE_REVISIONS.name).drop("batch_id")
    assert_matches_sql(
        latest_revisions_df, statement("stream_count_revisions"), awkward
    )


def test_state_counts_stream_recovers_from_crashes(warehouse, shuffled, awkward):
    counts_df = shuffled("stored_state_facts")
    crash_points = [("record", births.LIVE_BIRTHS, batch_id) for batch_id in (0, 1)]
    run_with_crashes(
        lambda: births.start_state_counts_stream(warehouse, counts_df), *crash_points
    )
    births_df = warehouse.read(births.LIVE_BIRTHS.name)
    for columns in (
        ["birth_id"],
        ["report_year", "state_code", "first_name_id", "gender", "birth_stamp"],
    ):
        expected_sql = (
            f"SELECT {', '.join(columns)} FROM ({statement('load_birth_detail')})"
        )
        assert_matches_sql(births_df.select(*columns), expected_sql, awkward)


def test_daily_births_stream_recovers_from_crash(warehouse, shuffled, awkward):
    births_df = shuffled("stored_births")
    run_with_crashes(
        lambda: births.start_daily_births_stream(warehouse, births_df),
        ("record", births.DAILY_BIRTHS, 1),
    )
    daily_births_df = warehouse.read(births.DAILY_BIRTHS.name).drop("batch_id")
    assert_matches_sql(daily_births_df, statement("stream_daily_births"), awkward)


def test_upsert_compacts_small_batches_without_rewriting_large_partition(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "SLICES_PER_MERGE", 3)
    sums_table = sinks.as_upsert_table(
        Table("sums", {"key": "bigint", "total": "bigint"}, key=["key"]),
        total="sum(total)",
    )
    warehouse.create(sums_table.with_properties(last_batch=-1))
    sinks.upsert_batch(
        warehouse,
        "sums",
        0,
        spark.range(20_000).selectExpr("xxhash64(id) key", "1L total"),
    )
    mtimes_before = get_data_file_mtimes(warehouse.path("sums"))
    for batch_id in (1, 2, 3, 3, 4):
        sinks.upsert_batch(
            warehouse,
            "sums",
            batch_id,
            spark.range(1).selectExpr("xxhash64(id) key", "1L total"),
        )

    mtimes_after = get_data_file_mtimes(warehouse.path("sums"))
    assert mtimes_before.items() <= mtimes_after.items()
    assert {file.partition("/")[0] for file in mtimes_after} == {
        "batch_id=0",
        "batch_id=3",
        "batch_id=4",
    }
    assert rows_of(warehouse.read("sums").groupBy("total").count()) == [
        (1, 19_999),
        (5, 1),
    ]


def test_text_files_are_ingested_incrementally(spark, warehouse, tmp_path):
    def ingest_files(lines_by_file, target=warehouse):
        source_dir = write_files(tmp_path / "source", lines_by_file)
        files.start_year_files_stream(
            target, stream_lines(spark, source_dir)
        ).awaitTermination()
        return rows_of(target.read(files.LIVE_NAMES.name).drop("batch_id"))

    assert ingest_files({"yob2017.txt": ["Ann,F,3"], "note.txt": ["Bo,M,1"]}) == [
        ("ann", 2017, 2017, 1, 3)
    ]
    assert ingest_files({"yob2031.txt": ["ANN,F,4"]}) == [("ann", 2017, 2031, 2, 7)]

    # A table restored to an earlier batch must not silently skip the later batches.
    save_snapshot(warehouse, str(tmp_path / "saved"))
    ingest_files({"yob2032.txt": ["Ann,F,5"]})
    restore_snapshot(str(tmp_path / "saved"), warehouse)
    with pytest.raises(Exception, match="is at batch 1, but its stream is at batch 3"):
        ingest_files({"yob2033.txt": ["Ann,F,6"]})

    warehouse.drop(files.LIVE_NAMES.name)
    assert ingest_files({}) == [("ann", 2017, 2033, 4, 18)]

    with pytest.raises(RuntimeError, match="checkpoint of live/names is gone"):
        ingest_files({}, target=Warehouse(spark, str(tmp_path / "saved")))
