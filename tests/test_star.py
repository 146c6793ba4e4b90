"""Test the pipeline from source files to partitioned births on hand-verified data. Malformed lines are synthetic."""

import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.load_log import run_summary
from tallyhouse.model import NAMES, TIMESTAMPED_BIRTHS, STATE_FACTS, YEAR_FACTS
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.plans import intake, run_log, star
from tallyhouse.plans.end_to_end import files_to_partitions, restore_expand_partition
from tallyhouse.plans.export import export_year_files
from tallyhouse.plans.inventory import storage_report, year_coverage
from tallyhouse.plans.names import to_facts
from tallyhouse.plans.staging import NATIONAL_STAGING, load_year_files
from tallyhouse.queries.reports import detail_star_report
from tallyhouse.sources.feeds import NATIONAL
from tallyhouse.sources.lines import list_files, stream_lines
from tallyhouse.sources.tables import read_tables
from tallyhouse.storage import layout
from tallyhouse.storage.ranges import read_range_partitions
from tallyhouse.storage.snapshots import save_snapshot
from tallyhouse.storage.warehouse import TableNotReadyError, Warehouse
from tallyhouse.streaming.files import LIVE_NAMES, start_year_files_stream
from tests.support import plans_written, rows_of, stopped_at, spy_on_count, write_files

FILES = {
    "yob1966.txt": ["Ann,F,3", "Lee,F,1", "Lee,M,2"],
    "yob1967.txt": ["Ann,F,2", "Bo,M,10"],
    "yob1968.txt": ["Lee,M,4"],
    "AK.TXT": ["AK,F,1966,Ann,2", "AK,M,1967,Bo,10"],
    "AL.TXT": [
        "AL,F,1966,Ann,1",
        "AL,M,1966,Lee,2",
        "AL,F,1966,Zed,5",
        "AL,M,1968,Lee,4",
    ],
}
EXPECTED_DIMENSION = [
    (1, "Ann", 3, 1966, 1967, 5),
    (2, "Bo", 2, 1967, 1967, 10),
    (3, "Lee", 3, 1966, 1968, 7),
]
EXPECTED_BIRTHS = [
    (1, datetime(1966, 1, 1, 0, 5), "AK", 1, "F", 1966, 2),
    (2, datetime(1966, 1, 1, 0, 5), "AL", 3, "M", 1966, 2),
    (3, datetime(1966, 1, 1, 0, 5), "AL", 1, "F", 1966, 2),
    (4, datetime(1966, 1, 1, 0, 10), "AK", 1, "F", 1966, 2),
    (5, datetime(1966, 1, 1, 0, 10), "AL", 3, "M", 1966, 2),
    *(
        (5 + n, datetime(1967, 1, 1, 0, 5 * n), "AK", 2, "M", 1967, 3)
        for n in range(1, 10)
    ),
    (15, datetime(1967, 1, 1, 0, 51), "AK", 2, "M", 1967, 3),
]


@pytest.fixture
def states(table):
    return table("state_list", ("AK", "Alaska"), ("AL", "Alabama"))


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "source", FILES)


@pytest.fixture
def build(spark, source, warehouse, states):
    def run_build(last_year=1968):
        root = warehouse.folder.path
        star.build_warehouse(
            spark, source, root, last_year, first_year=1966, states=states, version="7"
        )

    return run_build


def test_build_writes_star_schema_reports_and_log(build, warehouse):
    build()
    assert rows_of(warehouse.read(NAMES.name)) == EXPECTED_DIMENSION
    row_counts = dict(
        warehouse.read("reports/storage").select("table_name", "row_count").collect()
    )
    assert row_counts == {
        "state_list": 2,
        NAMES.name: 3,
        YEAR_FACTS.name: 6,
        STATE_FACTS.name: 5,
    }
    entries = [
        row.log_entry for row in warehouse.read("load_log").orderBy("log_id").collect()
    ]
    assert (entries[0], entries[-1]) == ("(ver 7) run opened", "(ver 7) run closed")
    assert "(ver 7) read file: AL.TXT, 4 lines, 0 bad" in entries
    assert "(ver 7) years covered: stored_state_facts: 1966 to 1968" in entries


@pytest.mark.parametrize(
    ("slice_by_year", "state_lines"),
    [
        (
            False,
            ["AK,F,1966,Ann,2", "AK,F,1966,ANN,3", "AK,M,-7,Bo,1", "AK,M,,Bo,1", ""],
        ),
        (True, []),
    ],
)
def test_reports_and_row_counts_share_one_scan_per_fact_table(
    spark, states, tmp_path, slice_by_year, state_lines
):
    source = write_files(
        tmp_path / "odd", {**FILES, "AK.TXT": state_lines, "AL.TXT": []}
    )
    with plans_written() as plans:
        warehouse = star.build_warehouse(
            spark,
            source,
            str(tmp_path / "built"),
            states=states,
            slice_by_year=slice_by_year,
        )
    report_plans = [plan for plan in plans if re.search("size_rank|year_count", plan)]
    assert (
        sum(plan.count("FileScan parquet") for plan in report_plans) == 2
    ), "only the two dimensions are scanned"

    fact_dfs = {
        table.name: warehouse.read(table.name) for table in (YEAR_FACTS, STATE_FACTS)
    }
    assert rows_of(warehouse.read("reports/year_coverage")) == rows_of(
        year_coverage(fact_dfs)
    )
    assert rows_of(warehouse.read("reports/storage")) == rows_of(
        storage_report(warehouse, ["state_list", NAMES.name, *fact_dfs])
    )
    with spy_on_count(spark) as count_spy:
        row_counts = [warehouse.row_count(name) for name in fact_dfs]
    count_spy.assert_not_called()
    assert row_counts == [df.count() for df in fact_dfs.values()]


def test_build_reports_malformed_lines_duplicate_keys_and_missing_files(
    build, warehouse, tmp_path
):
    dirty_files = {
        "yob1968.txt": ["Lee,M,2147483647", "LEE,M,4", "Lee;M;1"],
        "yob1970.txt": ["Late,F,1"],
    }
    write_files(tmp_path / "source", dirty_files)
    build(last_year=1969)
    assert rows_of(warehouse.read(NAMES.name)) == [
        *EXPECTED_DIMENSION[:2],
        (3, "LEE", 3, 1966, 1968, 2**31 + 2),
    ]
    assert rows_of(warehouse.read("quarantine/national_lines")) == [
        ("yob1968.txt", "Lee;M;1", "field_count")
    ]
    assert rows_of(warehouse.read("reports/national_repeated_keys")) == [
        (1968, "lee", "M", "LEE", 2**31 - 1, 2)
    ]
    assert rows_of(warehouse.read("reports/national_files").filter("is_missing")) == [
        ("yob1969.txt", 0, 0, True)
    ]


def test_foreign_key_violation_preserves_existing_star_schema_and_is_logged(
    build, warehouse
):
    build()
    with mock.patch.object(
        star,
        "to_facts",
        lambda *args: to_facts(*args).withColumn("first_name_id", F.lit(99)),
    ):
        with pytest.raises(ConstraintError, match="stored_year_facts.first_name_id"):
            build(last_year=1966)
    assert rows_of(warehouse.read(NAMES.name)) == EXPECTED_DIMENSION
    runs = run_summary(warehouse.read("load_log")).orderBy("run_id").collect()
    assert [run.is_finished for run in runs] == [True, False]
    assert "ConstraintError" in runs[1].last_entry


def test_log_entries_are_written_before_run_ends(warehouse):
    with run_log.RunLog(warehouse, "7") as log:
        log.step("fill", "facts")
        summary = run_summary(warehouse.read("load_log")).first()
        assert (summary.is_finished, summary.last_entry) == (
            False,
            "(ver 7) fill: facts",
        )
    assert warehouse.read("load_log").count() == 3


def test_missing_source_directory_does_not_truncate_warehouse(
    spark, build, source, warehouse
):
    build()
    with pytest.raises(FileNotFoundError):
        star.build_warehouse(spark, source + "s", warehouse.folder.path)
    assert rows_of(warehouse.read(NAMES.name)) == EXPECTED_DIMENSION


def test_rerun_after_interruption_replaces_all_tables(spark, source, warehouse, states):
    def run_pipeline(**year_ranges):
        files_to_partitions(
            spark, source, warehouse.folder.path, states=states, **year_ranges
        )

    run_pipeline(file_years=(1967, 1968), detail_years=(1968, 1968))
    with stopped_at(
        Warehouse, "install", lambda staged: staged.table.name == STATE_FACTS.name
    ):
        run_pipeline(file_years=(1966, 1968), detail_years=(1966, 1967))
    assert not warehouse.has(
        STATE_FACTS.name
    ), "the old fact has ids that the new dimension gives to other names"

    run_pipeline(file_years=(1966, 1968), detail_years=(1966, 1967))
    assert (
        rows_of(read_range_partitions(warehouse, TIMESTAMPED_BIRTHS.name))
        == EXPECTED_BIRTHS
    )
    assert not warehouse.has("detail/births_1968_1968")
    assert spark.read.parquet(warehouse.path("detail/births_1968_1968")).isEmpty()

    star.build_warehouse(spark, source, warehouse.folder.path, states=states)
    with pytest.raises(TableNotReadyError):
        detail_star_report(spark, warehouse.folder.path)


def test_shuffle_partition_sizing_does_not_recount_validated_births(
    spark, source, tmp_path, states, monkeypatch
):
    year_ranges = {"file_years": (1966, 1968), "detail_years": (1966, 1967)}
    warehouse = files_to_partitions(
        spark, source, str(tmp_path / "built"), states=states, **year_ranges
    )
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 1)
    with spy_on_count(spark) as count_spy:
        tuned_warehouse = warehouse.sized_for(TIMESTAMPED_BIRTHS.name)
    count_spy.assert_not_called()
    assert int(tuned_warehouse.spark.conf.get("spark.sql.shuffle.partitions")) == len(
        EXPECTED_BIRTHS
    )
    assert (
        rows_of(read_range_partitions(tuned_warehouse, TIMESTAMPED_BIRTHS.name))
        == EXPECTED_BIRTHS
    )


def test_strict_build_rejects_invalid_delivery_and_preserves_tables(
    spark, source, warehouse, states, tmp_path
):
    def run_strict_build(source_dir):
        root = warehouse.folder.path
        star.build_warehouse(
            spark,
            source_dir,
            root,
            1968,
            first_year=1966,
            states=states,
            strict=intake.Strictness(),
        )

    run_strict_build(source)
    invalid_files = {
        **FILES,
        "yob1967.txt": ["bad"] * 11,
        "AL.TXT": ["AK,F,1966,ANN,1"],
    }
    for name, files, expected_error_counts in (
        ("empty", {}, (5, 0, 0)),
        ("faulty", invalid_files, (0, 1, 1)),
    ):
        with pytest.raises(intake.DeliveryRefused) as exc_info:
            run_strict_build(write_files(tmp_path / name, files))
        assert exc_info.value.faults == expected_error_counts
        assert rows_of(warehouse.read(NAMES.name)) == EXPECTED_DIMENSION
        assert warehouse.read(STATE_FACTS.name).count() == 5
    assert warehouse.read("quarantine/national_lines").count() == 11


def test_expansion_uses_snapshot_instead_of_working_tables(
    spark, build, warehouse, tmp_path
):
    build()
    save_snapshot(warehouse, str(tmp_path / "saved"))
    warehouse.create(STATE_FACTS)
    restore_expand_partition(
        spark, str(tmp_path / "saved"), warehouse.folder.path, detail_years=(1966, 1967)
    )
    assert (
        rows_of(read_range_partitions(warehouse, TIMESTAMPED_BIRTHS.name))
        == EXPECTED_BIRTHS
    )


def test_year_files_are_staged_by_year_and_registered_as_one_view(
    spark, source, warehouse
):
    load_year_files(warehouse, source, 1966, 1968)
    load_year_files(warehouse, source, 1967, 1968, view="all_years")
    assert warehouse.slices(NATIONAL_STAGING) == [1967, 1968]
    assert spark.sql("SELECT sum(name_count) FROM all_years").first()[0] == 16


def test_invalid_rows_are_quarantined_and_dimension_reload_drops_stale_facts(
    warehouse, table
):
    df = table(
        "national_counts",
        ("Ann", "F", 1, 1966, "f"),
        ("Bo", "Male", 1, 1966, "f"),
        ("Cy", "M", 1, None, "f"),
    )
    star.load_star_from_rows(warehouse, df)
    quarantined_df = warehouse.read("quarantine/national_rows").select(
        "first_name", "reason"
    )
    assert rows_of(quarantined_df) == [("Bo", "too_wide"), ("Cy", "null_value")]
    assert warehouse.has(YEAR_FACTS.name)
    star.load_name_dimension(warehouse, df)
    assert not warehouse.has(YEAR_FACTS.name)


def test_source_validation_passes_only_if_every_file_is_ok(
    source, warehouse, states, tmp_path
):
    write_files(tmp_path / "source", {"yob1968.txt": ["bad"] * 10})
    assert intake.validate_source_files(
        warehouse, source, intake.get_expected_files(states, 1966, 1968)
    ).passed

    write_files(
        tmp_path / "source",
        {"yob1967.txt": ["Bo,M,1", "BO,M,2"], "yob1968.txt": ["bad"] * 11},
    )
    result = intake.validate_source_files(
        warehouse, source, intake.get_expected_files(states, 1966, 1969)
    )
    assert not result.passed
    failed_files = dict(
        result.verdicts.filter("verdict != 'ok'")
        .select("file_name", "verdict")
        .collect()
    )
    assert failed_files == {
        "yob1967.txt": "repeated_key",
        "yob1968.txt": "too_many_bad",
        "yob1969.txt": "missing",
    }


def test_export_round_trips_valid_rows_and_quarantines_invalid_rows(
    warehouse, table, tmp_path
):
    names_df = table("stored_names", (1, "Ann"), (2, "Bo, Jr"), (3, "Two\nlines"))
    facts_df = table(
        "stored_year_facts",
        *((1966, name_id, "F", 5) for name_id in (1, 2, 3, 4)),
        (12345, 1, "F", 5)
    )
    export_year_files(warehouse, facts_df, names_df, str(tmp_path / "out"))
    assert rows_of(load_year_files(warehouse, str(tmp_path / "out"))) == [
        (1966, "ann", "F", "Ann", 5)
    ]
    rejection_reasons = dict(
        warehouse.read("quarantine/unexported_facts")
        .select("first_name_id", "reason")
        .collect()
    )
    assert rejection_reasons == {
        1: "bad_year",
        2: "field_count",
        3: "line_break",
        4: "unknown_name",
    }


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
def test_export_passes_validation_and_birth_totals_reconcile(
    spark, warehouse, data_folders, tables, tmp_path
):
    facts_df, names_df = read_tables(
        spark, data_folders[tables], "stored_year_facts", "stored_names"
    )
    export_dir = str(tmp_path / "the export")
    export_year_files(warehouse, facts_df, names_df, export_dir)
    assert intake.validate_source_files(
        warehouse, export_dir, {NATIONAL: list(list_files(spark, export_dir))}
    ).passed

    def sum_column(df, column="name_count"):
        return df.agg(F.sum(column)).first()[0] or 0

    start_year_files_stream(
        warehouse, stream_lines(spark, export_dir)
    ).awaitTermination()
    reloaded_total = sum_column(warehouse.read(LIVE_NAMES.name), "total_name_count")
    assert reloaded_total + sum_column(
        warehouse.read("quarantine/unexported_facts")
    ) == sum_column(facts_df)
