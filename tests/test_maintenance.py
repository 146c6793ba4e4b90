from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.model import NAME_IDS, NAMES, STATE_FACTS, YEAR_FACTS
from tallyhouse.plans import derived, editions, history, star
from tallyhouse.plans.revisions import apply_revisions
from tallyhouse.storage.warehouse import Warehouse
from tests.support import get_data_file_mtimes, rows_of, stopped_at

EARLY = datetime(2020, 1, 1)
LATE = datetime(2020, 2, 1)


@pytest.fixture(params=["report_year", None], ids=["sliced", "flat"])
def stored(request, warehouse, table):
    warehouse.write(NAME_IDS, table("stored_names", (5, "Ann"), (3, "ANN "), (9, "Bo")))
    facts = [
        (2014, "AK", 9, "M", 1),
        (2015, "AK", 9, "M", 2),
        (2015, "AK", 5, "F", 3),
        (2016, "AK", 9, "M", 4),
    ]
    warehouse.write(
        STATE_FACTS.sliced_by(request.param), table("stored_state_facts", *facts)
    )
    return warehouse


def get_year_file_mtimes(warehouse, fact_table, year):
    return get_data_file_mtimes(f"{warehouse.path(fact_table.name)}/report_year={year}")


def test_merge_names_is_idempotent(warehouse, table):
    warehouse.write(NAME_IDS, table("stored_names", (5, "Ann"), (9, "Bo")))
    incoming = table("first_name string", ["ann "], ["cy"], ["Cy "], [None])
    assert rows_of(editions.merge_names(warehouse, incoming)) == [
        ("Ann", 5, 5, "matched"),
        ("Bo", 9, 9, "absent"),
        ("Cy", 10, None, "new"),
    ]
    mtimes_before_rerun = get_data_file_mtimes(warehouse.path(NAMES.name))
    assert rows_of(editions.merge_names(warehouse, incoming))[-1] == (
        "Cy",
        10,
        10,
        "matched",
    )
    assert get_data_file_mtimes(warehouse.path(NAMES.name)) == mtimes_before_rerun


def test_incremental_load_preserves_ids_and_files_and_is_idempotent_after_crash(
    warehouse, table
):
    df = table(
        "national_counts",
        ("Bo", "M", 2, 2017, "f"),
        ("BO", "M", 3, 2018, "f"),
        ("Al", "M", 7, 2019, "f"),
    )
    star.load_star_from_rows(
        warehouse, df.filter("report_year = 2017"), slice_by_year=True
    )
    mtimes_before = get_year_file_mtimes(warehouse, YEAR_FACTS, 2017)

    with stopped_at(
        Warehouse, "update", lambda table, updates: table.name == YEAR_FACTS.name
    ):
        editions.ingest_missing_years(warehouse, df, 2019)
    for _ in range(2):
        editions.ingest_missing_years(warehouse, df, 2019)
        assert rows_of(warehouse.read(NAMES.name)) == [
            (1, "Bo", 2, 2017, 2018, 5),
            (2, "Al", 2, 2019, 2019, 7),
        ]
        assert rows_of(warehouse.read(YEAR_FACTS.name)) == [
            (2017, 1, "M", 2),
            (2018, 1, "M", 3),
            (2019, 2, "M", 7),
        ]
    assert (
        mtimes_before
        and get_year_file_mtimes(warehouse, YEAR_FACTS, 2017) == mtimes_before
    )


def test_late_arriving_year_is_ingested_and_quarantined_rows_are_preserved(
    warehouse, table
):
    valid = [
        ("Bo", "M", 2, 2017, "f"),
        ("Bo", "M", 3, 2018, "f"),
        ("Cy", "M", 1, 2018, "f"),
        ("Cy", "M", 7, 2019, "f"),
    ]
    df = table(
        "national_counts",
        *valid,
        *((None, "M", 1, year, "f") for year in (2017, 2018, 2019)),
    )
    star.load_star_from_rows(
        warehouse, df.filter("report_year = 2017"), slice_by_year=True
    )
    assert editions.ingest_missing_years(
        warehouse, df.filter("report_year = 2019"), 2019
    ) == [2019]
    assert editions.ingest_missing_years(warehouse, df, 2019) == [2018]
    assert rows_of(
        warehouse.read("quarantine/national_rows").select("report_year")
    ) == [(2017,)]
    assert rows_of(warehouse.read("quarantine/added_years").select("report_year")) == [
        (2018,),
        (2019,),
    ]

    incremental_rows = [
        rows_of(warehouse.read(table_def.name)) for table_def in (NAMES, YEAR_FACTS)
    ]
    star.load_star_from_rows(warehouse, df)
    assert incremental_rows == [
        rows_of(warehouse.read(table_def.name)) for table_def in (NAMES, YEAR_FACTS)
    ]


def test_reload_overwrites_only_years_with_valid_rows(stored, table):
    counts = [(2015, "ann", 8), (2015, "Ann", 6), (2016, "Zed", 8), (2014, "Ann", 8)]
    rows = [("AK", "F", *count) for count in counts]
    mtimes_before = get_year_file_mtimes(stored, STATE_FACTS, 2016)
    for _ in range(2):
        assert editions.reload_state_years(
            stored, table("state_counts", *rows), 2015, 2019
        ) == [2015]
    expected = [
        (2014, "AK", 9, "M", 1),
        (2015, "AK", 3, "F", 8),
        (2016, "AK", 9, "M", 4),
    ]
    assert rows_of(stored.read(STATE_FACTS.name)) == expected
    assert get_year_file_mtimes(stored, STATE_FACTS, 2016) == mtimes_before
    assert rows_of(stored.read("quarantine/reloaded_state_rows")) == [
        ("AK", "F", 2016, "Zed", 8, "unknown_name")
    ]


def test_revisions_upsert_and_delete_idempotently(stored, table):
    feed = table(
        "count_revisions",
        (1, LATE, "set", "AK", "M", 2015, "bo", 20),
        (2, EARLY, "withdraw", "AK", "M", 2015, "Bo", None),
        (3, EARLY, "withdraw", "AK", "M", 2016, "Bo", 99),
        (4, EARLY, "set", "AL", "F", 2017, "Ann", 1),
        (5, EARLY, "set", "AL", "F", 2017, "Ann", 2),
        (6, LATE, "set", "AL", "F", 2017, "Ann", None),
        (7, LATE, "set", "AK", "F", 2014, "Zed", 1),
    )
    mtimes_before = get_year_file_mtimes(stored, STATE_FACTS, 2014)
    run_mtimes = []
    for _ in range(2):
        apply_revisions(stored, feed)
        run_mtimes.append(
            [
                get_data_file_mtimes(stored.path(name))
                for name in (STATE_FACTS.name, "applied_revisions")
            ]
        )
        assert rows_of(stored.read(STATE_FACTS.name)) == [
            (2014, "AK", 9, "M", 1, None),
            (2015, "AK", 5, "F", 3, None),
            (2015, "AK", 9, "M", 20, 1),
            (2017, "AL", 3, "F", 2, 5),
        ]
    assert get_year_file_mtimes(stored, STATE_FACTS, 2014) == mtimes_before
    assert run_mtimes[0] == run_mtimes[1]
    rejected = stored.read("quarantine/revisions").select("revision_id", "reason")
    assert rows_of(rejected) == [(6, "null_value"), (7, "unknown_name")]


def test_out_of_order_revision_does_not_restore_deleted_row(stored, table):
    def apply_and_get_counts(revision_id, issued_at, op):
        apply_revisions(
            stored,
            table(
                "count_revisions",
                (revision_id, issued_at, op, "AK", "M", 2016, "Bo", 7),
            ),
        )
        return [
            row.name_count
            for row in stored.read(STATE_FACTS.name)
            .filter("report_year = 2016")
            .collect()
        ]

    with stopped_at(
        Warehouse, "update", lambda table, updates: table.name == STATE_FACTS.name
    ):
        apply_and_get_counts(1, LATE, "withdraw")
    assert apply_and_get_counts(1, LATE, "withdraw") == []
    assert apply_and_get_counts(2, EARLY, "set") == []
    assert apply_and_get_counts(3, LATE, "set") == [7]


def test_scd2_history_has_one_row_per_version_and_supports_as_of_queries(
    warehouse, table
):
    changes = [
        (1, "set", 4),
        (2, "set", 9),
        (2, "set", 5),
        (3, "withdraw", None),
        (4, "set", 5),
        (5, "set", 5),
    ]
    key = ("AK", "M", 2016, "bo")
    feed = [
        (n, datetime(2020, month, 1), op, *key, count)
        for n, (month, op, count) in enumerate(changes)
    ]
    facts = table(
        "stored_state_facts", (2016, "AK", 9, "M", 4), (2015, "AK", 9, "M", -1)
    )
    names = table("stored_names", (9, "Bo"))
    duplicated_feed = table("count_revisions", *feed, *feed)
    versions = history.write_history(warehouse, facts, names, duplicated_feed)
    assert rows_of(versions.drop("state_code", "first_name_id", "gender")) == [
        (2015, 1, -1, None, None, None),
        (2016, 1, 4, None, datetime(2020, 2, 1), None),
        (2016, 2, 5, datetime(2020, 2, 1), datetime(2020, 3, 1), 2),
        (2016, 3, 5, datetime(2020, 4, 1), None, 4),
    ]
    for month, counts in {1: [-1, 4], 2: [-1, 5], 3: [-1], 9: [-1, 5]}.items():
        assert [
            row[-1]
            for row in rows_of(
                history.state_facts_as_of(warehouse, datetime(2020, month, 1))
            )
        ] == counts


def test_rekey_writes_id_map_and_national_facts_and_quarantines_orphans(
    warehouse, table
):
    names = table("stored_names", (5, "Bo"), (3, "BO "), (9, "Al"))
    facts = table(
        "stored_year_facts",
        (2000, 5, "M", 2**31 - 1),
        (2000, 3, "M", 1),
        (2000, 4, "M", 1),
    )
    derived.rekey_warehouse(warehouse, names, facts, table("stored_state_facts"))
    assert rows_of(warehouse.read("name_id_map")) == [(3, 2), (5, 2), (9, 1)]
    assert rows_of(warehouse.read(YEAR_FACTS.name)) == [(2000, 2, "M", 2**31)]
    assert [
        row.old_id for row in warehouse.read("quarantine/stored_year_facts").collect()
    ] == [4]


def test_rekey_rejects_source_warehouse_as_target(stored, table):
    with pytest.raises(ValueError, match="other than"):
        names = stored.read(NAMES.name)
        state_facts = stored.read(STATE_FACTS.name)
        derived.rekey_warehouse(stored, names, table("stored_year_facts"), state_facts)


def test_sample_is_deterministic_per_seed_and_preserves_referential_integrity(
    spark, warehouse, table
):
    names = spark.range(0, 40_000, 10).select(
        F.col("id").alias("first_name_id"), F.lit("x").alias("first_name")
    )
    facts = spark.range(0, 40_000, 5).selectExpr(
        "2000 report_year", "id first_name_id", "'F' gender", "1 name_count"
    )

    def sample_name_ids(df, seed):
        derived.sample_warehouse(
            warehouse,
            table("state_list"),
            df,
            facts,
            table("stored_state_facts"),
            0.1,
            seed,
        )
        sampled_ids = rows_of(warehouse.read(NAMES.name).select("first_name_id"))
        assert (
            rows_of(warehouse.read(YEAR_FACTS.name).select("first_name_id"))
            == sampled_ids
        )
        return sampled_ids

    sampled_ids = sample_name_ids(names, seed=1)
    assert abs(len(sampled_ids) - 400) <= 1.5 * 4000**0.5
    assert sample_name_ids(names.repartition(3), seed=1) == sampled_ids
    assert len(set(sample_name_ids(names, seed=2)) & set(sampled_ids)) < 100
