"""Test each report against hand-computed results on a small synthetic dataset with ties, gaps, unknown ids and nulls."""

from datetime import datetime
from itertools import product

import pytest

from tallyhouse.cli import QUERIES
from tests.support import rows_of, write_data_folder

LARGE_ID = 2**33
# New York has a one-hour DST gap between the first two timestamps, and another starting at the second log date.
BEFORE_GAP = datetime(2000, 4, 2, 1)
AFTER_GAP = datetime(2000, 4, 2, 3)
NEW_YEAR = datetime(2001, 1, 1)
LOG_DATES = [
    datetime(2020, 3, 8, 1, 59, 50),
    datetime(2020, 3, 8, 2),
    datetime(2020, 3, 8, 2, 0, 30),
]

TABLES = {
    "state_list": [("AK", "Alaska"), ("AL", "Alabama")],
    "stored_names": [(1, "Ann"), (2, "Bo "), (3, "Zoë")],
    "stored_year_facts": [
        *[(2000, 1, "F", 10), (2001, 1, "F", 30), (2003, 1, "F", 30)],
        *[(2000, 2, "F", 10), (2001, 2, "F", 5)],
        *[(2000, 2, "M", 5), (2001, 2, "M", 5), (2003, 2, "M", 10)],
        *[(2002, 3, "F", 0), (2001, 9, "F", 35)],
    ],
    "stored_state_facts": [
        *[(2000, "AK", 1, "F", 60), (2000, "AK", 2, "F", 60), (2001, "AK", 3, "F", 0)],
        *[(2000, "AL", 1, "F", 60), (2001, "AL", 1, "F", 30), (2001, "QQ", 9, "F", 30)],
    ],
    "stored_births": [
        (1, AFTER_GAP, "AK", 2, "F"),
        (2, BEFORE_GAP, "AK", 2, "M"),
        (5, None, "AK", 2, "U"),
        (6, NEW_YEAR, "QQ", 2, "F"),
        (LARGE_ID, NEW_YEAR, "QQ", 3, "M"),
    ],
    "load_log": [
        (1, 1, LOG_DATES[0], "(ver 1) load: a"),
        (2, 1, LOG_DATES[1], "(ver 1) load: b"),
        (3, 1, LOG_DATES[2], "(ver 1) run closed"),
        (4, 2, LOG_DATES[2], "check"),
        (5, 2, LOG_DATES[1], None),
    ],
    "year_file_lines": [(1, "yob2000.txt", "Maximilianopolis,M,5")],
    "state_file_lines": [
        (1, "AK.TXT", "AK,M,2000,Maximilianopoli,7"),
        (2, "AK.TXT", "AK,M,2000,Max,7"),
    ],
}

STATE_TOTALS = {
    None: (240, 5, 3),
    "AK": (120, 2, 2),
    "AL": (90, 2, 1),
    "QQ": (30, 1, 1),
}

EXPECTED = {
    "top_names_all_time": [
        (1, 1, "Ann", 70, 2000, 2003),
        (2, 2, "Bo ", 35, 2000, 2003),
        (3, 9, None, 35, 2001, 2001),
    ],
    "top_names_by_year": [
        (2000, "F", 1, "Ann", 10, 1, 0.5),
        (2000, "F", 2, "Bo ", 10, 1, 0.5),
        (2000, "M", 2, "Bo ", 5, 1, 1.0),
        (2001, "F", 1, "Ann", 30, 2, 3 / 7),
        (2001, "F", 2, "Bo ", 5, 3, 1 / 14),
        (2001, "F", 9, None, 35, 1, 0.5),
        (2001, "M", 2, "Bo ", 5, 1, 1.0),
        (2003, "F", 1, "Ann", 30, 1, 1.0),
        (2003, "M", 2, "Bo ", 10, 1, 1.0),
    ],
    "name_rank_history": [
        (2000, 1, "F", 10, 1, None, 2.0, 10),
        (2000, 2, "F", 10, 1, None, 2.0, 10),
        (2000, 2, "M", 5, 1, None, 1.0, 5),
        (2001, 1, "F", 30, 2, -1, 8.0, 40),
        (2001, 2, "F", 5, 3, -2, 3.0, 15),
        (2001, 2, "M", 5, 1, 0, 2.0, 10),
        (2001, 9, "F", 35, 1, None, 7.0, 35),
        (2003, 1, "F", 30, 1, None, 14.0, 70),
        (2003, 2, "M", 10, 1, None, 4.0, 20),
    ],
    "name_length_trend": [
        (2000, "F", 20, 2.5, 3, "n", 10),
        (2000, "M", 5, 2.0, 2, "o", 5),
        (2001, "F", 35, 100 / 35, 3, "n", 30),
        (2001, "M", 5, 2.0, 2, "o", 5),
        (2003, "F", 30, 3.0, 3, "n", 30),
        (2003, "M", 10, 2.0, 2, "o", 10),
    ],
    "name_life_span": [
        (1, "F", 3, 2001, 30, 2001, 2, 1),
        (2, "F", 2, 2000, 10, 2000, 2, 0),
        (2, "M", 3, 2003, 10, 2001, 2, 1),
        (9, "F", 1, 2001, 35, 2001, 1, 0),
    ],
    "name_spikes": [
        (2001, 1, "F", "Ann", 30, 10, 30),
        (2001, 9, "F", None, 35, 0, 0),
        (2003, 1, "F", "Ann", 30, 40, 0),
    ],
    "unisex_names": [(2, "Bo ", 15, 20, 3 / 7, 1, 2003)],
    "name_turnover": [
        (2000, 2, 2, 0, 0, 0, 25),
        (2001, 3, 1, 2, 0, 1, 35),
        (2003, 2, 0, 0, 2, 2, 0),
    ],
    "top_names_by_state_decade": [
        ("AK", 2000, "F", 1, "Alaska", 1, "Ann", 60),
        ("AK", 2000, "F", 2, "Alaska", 2, "Bo ", 60),
        ("AL", 2000, "F", 1, "Alabama", 1, "Ann", 90),
    ],
    "births_cube": [
        (*group, *STATE_TOTALS[group[0]])
        for group in product(STATE_TOTALS, [None, 2000], [None, "F"])
    ],
    "name_diversity": [
        ("AK", 2000, 120, 2, 2.0, 1.0, 1),
        ("AL", 2000, 60, 1, 1.0, 1.0, 1),
        ("AL", 2001, 30, 1, 1.0, 1.0, 1),
        ("QQ", 2001, 30, 1, 1.0, 1.0, 1),
    ],
    "state_signature_names": [
        ("AK", 1, 2, "Bo ", 60, 2.0),
        ("AK", 2, 1, "Ann", 60, 0.8),
        ("AL", 1, 1, "Ann", 90, 1.6),
    ],
    "state_similarity": [(2000, "AK", "AL", 1, 0.5**0.5)],
    "name_spread": [
        (1, 2000, "AK", 2, None, 2000, 2),
        (2, 2000, "AK", 1, None, 2000, 1),
        (9, 2001, "QQ", 1, None, 2001, 1),
    ],
    "reconcile_state_national": [
        (2000, 1, "F", 10, 120, 2, -110, "exceeds"),
        (2000, 2, "F", 10, 60, 1, -50, "exceeds"),
        (2000, 2, "M", 5, 0, 0, 5, "national_only"),
        (2001, 1, "F", 30, 30, 1, 0, "equal"),
        (2001, 2, "F", 5, 0, 0, 5, "national_only"),
        (2001, 2, "M", 5, 0, 0, 5, "national_only"),
        (2001, 3, "F", None, 0, 1, None, "state_only"),
        (2001, 9, "F", 35, 30, 1, 5, "withheld"),
    ],
    "preview_detail_load": [
        (2000, 3, 180, 0, 0, datetime(2000, 1, 1, 5, 6)),
        (2001, 2, 60, 0, 0, datetime(2001, 1, 1, 2, 33)),
    ],
    "truncated_state_names": [("maximilianopoli", 1, 7, 1, "maximilianopolis")],
    "detail_star_report": [
        ("AK", 2000, 4, "Alaska", 2, 1, 1, 2, "Bo "),
        ("QQ", 2001, 1, None, 2, 1, 2, 2, "Bo "),
    ],
    "renumber_births": [
        (1, AFTER_GAP, 2),
        (2, BEFORE_GAP, 1),
        (5, None, 5),
        (6, NEW_YEAR, 3),
        (LARGE_ID, NEW_YEAR, 4),
    ],
    "name_birth_sequence": [
        (1, 2, 2, 7200),
        (2, 2, 1, None),
        (6, 2, 3, (274 * 24 - 3) * 3600),
        (LARGE_ID, 3, 1, None),
    ],
    "detail_id_gaps": [(3, 4, 2), (7, LARGE_ID - 1, LARGE_ID - 7)],
    "enrich_births_by_name": [
        (1, 2 / 3, "F", 2000),
        (2, 2 / 3, "F", 2001),
        (5, 3 / 7, "M", 2001),
        (6, 0.5, None, 2000),
        (LARGE_ID, None, None, None),
    ],
    "render_log": [
        (1, 1, "2020-03-08 01:59:50.0", "2020-03-08 01:59:50.0: (ver 1) load: a"),
        (2, 1, "2020-03-08 02:00:00.0", "2020-03-08 02:00:00.0: (ver 1) load: b"),
        (3, 1, "2020-03-08 02:00:30.0", "2020-03-08 02:00:30.0: (ver 1) run closed"),
        (4, 2, "2020-03-08 02:00:30.0", "2020-03-08 02:00:30.0: check"),
        (5, 2, "2020-03-08 02:00:00.0", None),
    ],
    "load_step_durations": [("1", "load", 2, 40, 30, 10)],
    "load_run_summary": [
        (1, 3, LOG_DATES[0], LOG_DATES[2], True, "(ver 1) run closed"),
        (2, 2, LOG_DATES[2], LOG_DATES[1], False, "check"),
    ],
}


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("few"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, few_rows, name):
    def to_approx_row(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert rows_of(QUERIES[name](spark, few_rows)) == list(
        map(to_approx_row, EXPECTED[name])
    )
