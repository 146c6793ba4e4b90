from datetime import datetime

from tallyhouse.cli import main
from tallyhouse.model import NAMES, STATE_FACTS
from tests.support import rows_of, write_files


def test_cli_builds_maintains_and_queries_warehouse(
    spark, warehouse, table, tmp_path, capsys
):
    source = write_files(
        tmp_path / "source",
        {"yob1966.txt": ["Ann,F,3", "Bo,M,4"], "AK.TXT": ["AK,F,1966,Ann,2"]},
    )
    root = warehouse.folder.path
    snapshot_dir = str(tmp_path / "saved")
    output_dir = str(tmp_path / "result")

    def write_input(name, *rows):
        table(name, *rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    assert main(["gate", source, root, "--file-years", "1966", "1966"]) == 1
    assert "WY.TXT" in capsys.readouterr().out
    assert (
        main(["build", source, root, "--file-years", "1966", "1966", "--strict"]) == 1
    )
    assert "50 missing files" in capsys.readouterr().out

    revisions_path = write_input(
        "count_revisions", (1, datetime(2020, 1, 1), "set", "AK", "F", 1966, "Ann", 1)
    )
    commands = [
        [
            "gate",
            source,
            root,
            "--file-years",
            "1966",
            "1966",
            "--states",
            write_input("state_list", ("AK", "Alaska")),
        ],
        ["build", source, root],
        ["expand", root, "--detail-years", "1966", "1967"],
        ["partition", root, "--detail-years", "1966", "1967"],
        ["query", "detail_star_report", root, "--output", output_dir],
        ["slide", root, "1970", "2021"],
        ["snapshot", root, snapshot_dir],
        [
            "add-years",
            write_input("national_counts", ("Al", "M", 9, 1967, "yob1967.txt")),
            root,
            "1967",
        ],
        [
            "reload-years",
            write_input("state_counts", ("AK", "M", 1967, "Al", 6)),
            root,
            "1967",
            "1967",
        ],
        ["keep-history", revisions_path, root],
        ["revise", revisions_path, root],
        ["revise-births", revisions_path, root, "--detail-years", "1966", "1967"],
        ["as-of", root, "2019-12-31", "--output", str(tmp_path / "then")],
        ["expand", root, "--detail-years", "1966", "1967", "--reload-from", "1966"],
        ["follow", "state", source, root],
        ["sizes", root],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert "archive/births_before_1970" in capsys.readouterr().out
    assert rows_of(spark.read.parquet(output_dir)) == [
        ("AK", 1966, 1, "Alaska", 2, 2, 1, 1, "Ann")
    ]
    assert rows_of(warehouse.read(STATE_FACTS.name)) == [
        (1966, "AK", 1, "F", 1, 1),
        (1967, "AK", 3, "M", 6, None),
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "then"))) == [
        (1966, "AK", 1, "F", 2),
        (1967, "AK", 3, "M", 6),
    ]
    assert (
        warehouse.read("detail/births_1966_1967").select("birth_id").distinct().count()
        == 7
    )
    assert warehouse.read("detail/births_1966_1967").count() == 7

    assert main(["restore", snapshot_dir, root]) == 0
    assert warehouse.read(NAMES.name).count() == 2
    log_messages = {
        entry.log_entry.removeprefix("(ver 1_300) ")
        for entry in warehouse.read("load_log").collect()
    }
    assert {"expand year: 1967", "copy into ranges", "restore"} <= log_messages


def test_sql_command_queries_tables_built_by_run_all(spark, warehouse, tmp_path):
    source = write_files(
        tmp_path / "source", {"yob1966.txt": ["Ann,F,3"], "AK.TXT": ["AK,F,1966,Ann,2"]}
    )
    root = warehouse.folder.path
    output_dir = str(tmp_path / "result")
    statement = """
        SELECT (SELECT count(*) FROM detail_births_1966_2015) AS expanded, count(*) AS joined
        FROM stored_state_facts JOIN numbers ON num <= name_count
    """
    for command in (
        ["run-all", source, root],
        ["numbers", root],
        ["sql", root, statement, "--output", output_dir],
    ):
        assert main(command) == 0
    assert rows_of(spark.read.parquet(output_dir)) == [(2, 2)]
