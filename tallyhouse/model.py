"""Warehouse table definitions and the default year ranges for a load."""

from tallyhouse.functions.ranges import yearly_boundaries
from tallyhouse.storage.table import Table

# Year range of the national files to load.
FIRST_YEAR = 1880
LAST_YEAR = 2017

# Year range to expand into birth records, and the maximum number of records per count.
FIRST_DETAIL_YEAR = 1966
LAST_DETAIL_YEAR = 2015
MAX_BIRTHS_PER_COUNT = 10_000_000

# 55 boundaries that split the detail table into 56 range partitions.
BIRTH_PARTITION_BOUNDARIES = tuple(yearly_boundaries(1966, 2020))

STATES = Table(
    "state_list", {"state_code": "string", "state_name": "string"}, key=["state_code"]
)

NAME_IDS = Table(
    "stored_names",
    {"first_name_id": "bigint", "first_name": "string"},
    key=["first_name_id"],
)

# The full name dimension: ids plus per-name statistics derived from the national counts.
NAMES = Table(
    NAME_IDS.name,
    {
        **NAME_IDS.columns,
        "name_length": "int",
        "first_report_year": "int",
        "last_report_year": "int",
        "total_name_count": "bigint",
    },
    key=NAME_IDS.key,
    computed={"name_length": "length(rtrim(first_name))"},
)

YEAR_FACTS = Table(
    "stored_year_facts",
    {
        "report_year": "int",
        "first_name_id": "bigint",
        "gender": "string",
        "name_count": "int",
    },
    key=["report_year", "first_name_id", "gender"],
    parents={"first_name_id": NAMES.name},
)

# state_code is intentionally not a foreign key, so counts for unlisted territories are retained.
STATE_FACTS = Table(
    "stored_state_facts",
    {
        "report_year": "int",
        "state_code": "string",
        "first_name_id": "bigint",
        "gender": "string",
        "name_count": "int",
    },
    key=["report_year", "state_code", "first_name_id", "gender"],
    parents={"first_name_id": NAMES.name},
)

BIRTHS = Table(
    "stored_births",
    {
        "birth_id": "bigint",
        "birth_stamp": "timestamp_ntz",
        "state_code": "string",
        "first_name_id": "bigint",
        "gender": "string",
    },
    key=["birth_id"],
    parents={"first_name_id": NAMES.name},
)

# Births with a non-null timestamp, as stored when range-partitioned by timestamp.
TIMESTAMPED_BIRTHS = Table(
    BIRTHS.name,
    {**BIRTHS.columns, "birth_year": "int"},
    key=["birth_id", "birth_stamp"],
    order=["birth_id"],
    computed={"birth_year": "year(birth_stamp)"},
    parents=BIRTHS.parents,
)

NUMBERS = Table("numbers", {"num": "int"}, key=["num"])

LOAD_LOG = Table(
    "load_log",
    {
        "log_id": "bigint",
        "run_id": "bigint",
        "log_date": "timestamp_ntz",
        "log_entry": "string",
    },
    key=["log_id"],
)


def detail_table(first_year: int, last_year: int, namespace: str = "detail") -> Table:
    """Return the birth detail table for a year range. ``birth_year`` exceeds ``report_year`` for very large counts."""
    return TIMESTAMPED_BIRTHS.with_columns(report_year="int").named(
        f"{namespace}/births_{first_year}_{last_year}"
    )
