"""Test reading source files. The malformed lines are synthetic test data."""

import pytest

from tallyhouse.sources.feeds import NATIONAL, STATE, state_file_names
from tallyhouse.sources.lines import list_files, read_lines, write_lines
from tallyhouse.sources.states import us_states
from tests.support import rows_of, write_files


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_strict_read_casts_fields_and_extracts_year_from_file_name(
    spark, tmp_path, line_end
):
    files = {
        "yob1966.txt": ["Ann ,F,3", '"Lee",M,-2'],
        "yob1967.txt": ["Bo,M,10"],
        "yob1968.txt": ["unread"],
    }
    df = NATIONAL.read_strictly(
        spark, write_files(tmp_path, files, line_end), ["yob1966.txt", "yob1967.txt"]
    )
    assert rows_of(df) == [
        ('"Lee"', "M", -2, 1966),
        ("Ann", "F", 3, 1966),
        ("Bo", "M", 10, 1967),
    ]


@pytest.mark.parametrize(
    ("line", "reason"),
    [("Ann,F,x", "bad_number"), ("Ann,F", "field_count"), (",M,5", "empty_field")],
)
def test_strict_read_fails_on_malformed_line_even_for_count_action(
    spark, tmp_path, line, reason
):
    df = NATIONAL.read_strictly(
        spark, write_files(tmp_path, {"yob1966.txt": ["Bo,M,1", line]}), ["yob1966.txt"]
    )
    with pytest.raises(Exception, match=f"{reason}: yob1966.txt: {line}"):
        df.count()


def test_strict_read_fails_on_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="AL.TXT"):
        STATE.read_strictly(
            spark,
            write_files(tmp_path, {"AK.TXT": [], "AL.txt": []}),
            ["AK.TXT", "AL.TXT"],
        )


def test_line_validation_reports_first_matching_rejection_reason(table):
    expected = {
        "": "field_count",
        "AK,F,1966,Ann,5,": "field_count",
        "ALA, ,x,Ann,5": "empty_field",
        "ALA,F,1966,Ann,+5": "bad_number",
        "AK,F,1966,Ann,5\r\r": "bad_number",
        "AK,F,1966,Sixteen-letters!,5": "too_wide",
        "AK,F,1966,Пятнадцать-букв  ,5 \r": None,
    }
    validated_df = STATE.judge_lines(
        table("line_text string", *([line] for line in expected))
    )
    assert dict(validated_df.select("line_text", "reason").collect()) == expected


def test_deduplication_keeps_max_count_and_min_spelling(table):
    duplicates = [
        ("Ann", "F", 9, 1966, "f"),
        ("ANN ", "F", 2, 1966, "f"),
        ("ANN", "F", None, 1966, "f"),
    ]
    df = table("national_counts", *duplicates)
    assert rows_of(NATIONAL.counts(NATIONAL.judge_rows(df))) == [
        (1966, "ann", "F", "ANN", 9, 2)
    ]


def test_lines_round_trip_and_large_file_is_split_into_part_files(
    spark, table, tmp_path
):
    lines = [("big", f"line {number}") for number in range(500)]
    lines += [("odd: 5%*", text) for text in ["", "a\r", "b\rc", "", '"é']]
    source_dir = tmp_path / "source"
    write_lines(
        table("year_file_lines", *((n, *line) for n, line in enumerate(lines))),
        str(source_dir),
        ["line_id"],
    )
    write_files(source_dir, {"plain": ["x"]})

    assert sorted(list_files(spark, str(source_dir))) == ["big", "odd: 5%*", "plain"]
    assert len(list((source_dir / "file_name=big").glob("part-*"))) > 1
    actual_df = read_lines(
        spark, str(source_dir), ["big", "odd: 5%*", "plain", "absent"]
    )
    assert rows_of(actual_df) == sorted([*lines, ("plain", "x")])


def test_default_state_list_has_fifty_states_and_dc(spark):
    file_names = state_file_names(us_states(spark))
    assert (len(file_names), file_names[0], file_names[-1], "DC.TXT" in file_names) == (
        51,
        "AK.TXT",
        "WY.TXT",
        True,
    )
