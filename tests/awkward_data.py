"""A small dataset of edge cases. All of it, including the deliberately malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

INT_MAX = 2**31 - 1

NAMES = [
    *["Ann", "ANN", "ann  ", " Ann", "Anna", "Anne", "An", "A", "Änn", "Ann\t"],
    *[
        "Bo",
        "Bob",
        "Rob",
        "Zoë",
        "ZOË",
        "Лена",
        "ЛЕНА",
        "Лена ",
        "𝒜da",
        "Ada",
        "O'Neil",
        '"Lee"',
        "Mary Ann",
    ],
    *[
        "Maximilianopoli",
        "Maximilianopolis",
        "Bartholomew-Lee",
        "Christopherjohns",
        "Christopherjohnny",
    ],
    *["x" * 255, "y" * 256, "z" * 15 + "   ", "", "  "],
]
STATE_ONLY_NAMES = ["Zed", "Christopherjohn", "ZED "]
STATES = ["AK", "AL", "CA", "DC", "NY", "TX"]
YEARS = [
    1879,
    1880,
    1884,
    1885,
    1886,
    1965,
    1966,
    1967,
    1968,
    1990,
    1991,
    1992,
    *range(2013, 2021),
]
COUNTS = [-3, 0, 1, 2, 5, 5, 5, 7, 20, 50, 60]

NUMBER_TEXTS = [
    "5",
    "5",
    "7",
    "12",
    "0",
    "-4",
    "-0",
    "007",
    "9  ",
    "+5",
    " 5",
    "5.0",
    "1e2",
    "٥",
    "x",
    "",
    "5\t",
]
EXTREME_NUMBER_TEXTS = [
    str(INT_MAX),
    str(INT_MAX + 1),
    str(-INT_MAX - 1),
    str(-INT_MAX - 2),
    "0" * 30 + "6",
    "9" * 30,
]
BROKEN_LINES = [
    "",
    "\r",
    " ",
    ",",
    ",,",
    ",,,,",
    "Ann;F;5",
    "Ann,F",
    "Ann,F,5,",
    "Ann,F,5\r\r",
    "An\rn,F,5",
]

TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(1965, 12, 31, 23, 59, 59),
    datetime(1966, 1, 1),
    datetime(1975, 12, 31, 23, 59, 59),
    datetime(1976, 1, 1),
    datetime(1987, 6, 30, 23, 59, 59),
    datetime(1987, 7, 1),
    datetime(1990, 12, 31, 23, 59, 59),
    datetime(1991, 1, 1),
    # New York DST transitions: before, during and after the skipped hour, and during the repeated hour.
    datetime(2015, 3, 8, 1, 59),
    datetime(2015, 3, 8, 2, 31),
    datetime(2015, 3, 8, 3, 1),
    datetime(2015, 11, 1, 1, 30),
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2022, 2, 2),
    datetime(2030, 1, 1),
    datetime(2062, 1, 1),
]

LOG_ENTRIES = [
    *[
        "(ver 1) load: a",
        "(ver 1) load: b: c",
        "(ver 1) load",
        "(ver 2) (x) load",
        "(ver ) load",
        "(ver 1:2) load",
    ],
    *[
        "(ver 1)load",
        " (ver 1) load",
        "(ver 1) two\nlines: x",
        "load",
        ":",
        "",
        None,
        "é" * 5000,
    ],
    *["(ver 1) run closed", "run closed ", "RUN CLOSED"],
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    pick = rng.choice

    def pick_weighted(common, rare):
        return pick(rare) if rng.random() < 0.15 else pick(common)

    def generate_lines(file_names, make_line):
        lines = [
            pick(BROKEN_LINES) if rng.random() < 0.1 else make_line() + pick(["", "\r"])
            for _ in range(900)
        ]
        return [(2**33 + 3 * i, pick(file_names), line) for i, line in enumerate(lines)]

    def random_gender():
        return pick_weighted("FM", ["U", "f", "F ", "Female", ""])

    def random_state():
        return pick_weighted(STATES, ["QQ", "ak", "AK ", "ALA", "Ж", "a/"])

    def inject_nulls(*values):
        return tuple(None if rng.random() < 0.04 else value for value in values)

    name_ids = [pick([1, -1, 2**33]) * (3 * i + 1) for i in range(len(NAMES))]
    fact_ids = [*name_ids[:-4], *name_ids[-2:], 2, 5]
    year_keys = sorted(
        {(pick(YEARS), pick(fact_ids), pick_weighted("FM", "U")) for _ in range(900)}
    )
    state_keys = sorted(
        {
            (
                pick(YEARS[4:]),
                pick_weighted(STATES, ["QQ"]),
                pick(fact_ids),
                pick("FMU"),
            )
            for _ in range(1500)
        }
    )
    birth_ids = [
        -(2**40),
        -65,
        -64,
        -1,
        0,
        *range(60, 330),
        *rng.sample(range(400, 900), 250),
        2**62,
    ]
    source_files = [
        "yob1966.txt",
        "yob2018.txt",
        "YOB1966.txt",
        "yob1966.txt\n",
        "yob66.txt",
        "yob١٩٦٦.txt",
    ]
    year_files = [f"yob{year}.txt" for year in YEARS] + [
        "yob1966.txt.bak",
        "YOB1966.TXT",
        "yob1966.txt\n",
        "AK.TXT",
    ]
    state_files = [f"{code}.TXT" for code in STATES[:-1]] + [
        "QQ.TXT",
        "AK.txt",
        "yob1966.txt",
    ]
    state_names = NAMES + STATE_ONLY_NAMES

    national_counts = [
        (
            *inject_nulls(
                pick(NAMES),
                random_gender(),
                pick_weighted(COUNTS, [INT_MAX]),
                pick(YEARS),
            ),
            pick(source_files),
        )
        for _ in range(700)
    ]
    national_counts += [
        ("Newcomer", "F", 5, 2019, "yob2019.txt"),
        ("Bygone", "M", 5, 1900, "yob1900.txt"),
    ]
    state_counts = [
        inject_nulls(
            random_state(),
            random_gender(),
            pick(YEARS),
            pick(state_names),
            pick(COUNTS),
        )
        for _ in range(1500)
    ]
    revisions = [
        (
            2**32 + i,
            *inject_nulls(
                pick(TIMESTAMPS[9:12]),
                pick_weighted(["set", "set", "withdraw"], ["SET", "review"]),
                pick(STATES[:2]),
            ),
            *inject_nulls(
                "F", pick([1966, 1991, 2025]), pick(state_names), pick(COUNTS)
            ),
        )
        for i in range(400)
    ]
    return {
        "state_list": [(code, f"State of {code}") for code in STATES],
        "year_file_lines": generate_lines(
            year_files,
            lambda: f"{pick(NAMES)},{random_gender()},{pick_weighted(NUMBER_TEXTS, EXTREME_NUMBER_TEXTS)}",
        ),
        "state_file_lines": generate_lines(
            state_files,
            lambda: f"{random_state()},{random_gender()},{pick_weighted(YEARS, EXTREME_NUMBER_TEXTS)},"
            f"{pick(state_names)},{pick(NUMBER_TEXTS)}",
        ),
        "national_counts": national_counts + national_counts[:40],
        "state_counts": state_counts + state_counts[:40],
        "count_revisions": revisions + revisions[::3],
        "stored_names": list(zip(name_ids, NAMES, strict=True)),
        "stored_year_facts": [
            (*key, pick_weighted(COUNTS, [150, 400, INT_MAX])) for key in year_keys
        ],
        "stored_state_facts": [(*key, pick(COUNTS)) for key in state_keys]
        + [
            (1968, "AK", 8, "F", 103_350),
            (1968, "AL", 8, "F", 1_025),
            (1991, "AL", 8, "F", 1_024),
        ]
        + [(1950, "AK", name_id, "F", INT_MAX) for name_id in name_ids[:3]],
        "stored_births": [
            (
                birth_id,
                pick_weighted(TIMESTAMPS, [None]),
                pick_weighted(STATES, ["QQ"]),
                pick([2, pick(fact_ids)]),
                pick("FMU"),
            )
            for birth_id in birth_ids
        ],
        "load_log": [
            (
                5 * i - 99,
                pick([1, 1, rng.randrange(60)]),
                _random_log_date(rng),
                pick(LOG_ENTRIES),
            )
            for i in range(400)
        ],
    }


def _random_log_date(rng: random.Random) -> datetime:
    return datetime(2020, 3, 8, 1) + timedelta(minutes=17 * rng.randrange(10))
