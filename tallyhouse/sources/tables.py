"""Read Parquet tables from a data folder using explicit schemas.

A data folder stores each table as ``<name>.parquet``. A warehouse built by this library is also a valid data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import BIRTHS, LOAD_LOG, NAME_IDS, STATE_FACTS, STATES, YEAR_FACTS
from tallyhouse.storage.layout import get_read_session
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import TableNotReadyError, Warehouse

# Schema for archived source files, with one row per line.
_LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

_STATE_COUNT_COLUMNS = {
    "state_code": "string",
    "gender": "string",
    "birth_year": "int",
    "first_name": "string",
    "name_count": "int",
}

_INPUT_TABLES = [
    Table("year_file_lines", _LINE_COLUMNS),
    Table("state_file_lines", _LINE_COLUMNS),
    Table(
        "national_counts",
        {
            "first_name": "string",
            "gender": "string",
            "name_count": "int",
            "report_year": "int",
            "source_file": "string",
        },
    ),
    Table("state_counts", _STATE_COUNT_COLUMNS),
    Table(
        "count_revisions",
        {
            "revision_id": "bigint",
            "issued_at": "timestamp_ntz",
            "change_kind": "string",
            **_STATE_COUNT_COLUMNS,
        },
    ),
]

TABLES = {
    table.name: table
    for table in [
        *_INPUT_TABLES,
        STATES,
        NAME_IDS,
        YEAR_FACTS,
        STATE_FACTS,
        BIRTHS,
        LOAD_LOG,
    ]
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table registered in ``TABLES``, selecting only its declared columns.

    If the folder is a warehouse, raises ``TableNotReadyError`` for a table that was dropped or is being replaced.
    """
    table = TABLES[table_name]
    warehouse = Warehouse(spark, data_dir)
    if warehouse.knows(table_name) and not warehouse.has(table_name):
        raise TableNotReadyError(
            f"table {table_name} in {data_dir} was dropped, or a write to it has not finished"
        )
    return (
        spark.read.schema(table.schema)
        .parquet(table_path(data_dir, table_name))
        .select(*table.columns)
    )


def read_table_sized_by_rows(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table like ``read_table``, in a session whose parallelism is tuned to the table's row count."""
    return read_table(
        get_read_session(read_table(spark, data_dir, table_name)), data_dir, table_name
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
