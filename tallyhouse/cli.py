"""Build, maintain and query a warehouse of first-name counts."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import model
from tallyhouse.plans import (
    detail,
    detail_revisions,
    detail_slices,
    editions,
    end_to_end,
    history,
    intake,
    inventory,
    revisions,
    star,
)
from tallyhouse.queries import checks, loading, maintenance, models, reports, streams
from tallyhouse.queries import detail as detail_queries
from tallyhouse.session import start_session
from tallyhouse.sources.lines import stream_lines
from tallyhouse.sources.states import us_states
from tallyhouse.storage import snapshots
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.files import start_state_files_stream, start_year_files_stream

QUERIES = {
    name: function
    for module in (
        loading,
        detail_queries,
        maintenance,
        checks,
        reports,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

MAX_DISPLAY_ROWS = 200


def gate(spark: SparkSession, args: Namespace) -> int:
    """Validate a delivery of source files, and exit with 1 unless all pass the checks for a strict load."""
    expected_files = intake.get_expected_files(
        _load_states(spark, args), *args.file_years
    )
    result = intake.validate_source_files(
        Warehouse(spark, args.warehouse), args.source, expected_files
    )
    if not result.passed:
        result.verdicts.filter("verdict != 'ok'").orderBy("file_name").show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    return 0 if result.passed else 1


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from source files, with the fact tables partitioned by year."""
    first_year, last_year = args.file_years
    options = _build_options(spark, args)
    star.build_warehouse(
        spark, args.source, args.warehouse, last_year, first_year=first_year, **options
    )


def expand(spark: SparkSession, args: Namespace) -> None:
    """Expand the state fact table into one row per birth. Rerun to resume after an interruption."""
    warehouse = Warehouse(spark, args.warehouse)
    table = model.detail_table(*args.detail_years)
    if args.reload_from:
        detail_slices.invalidate_years(warehouse, table.name, args.reload_from)
    detail_slices.load_detail_years(
        warehouse, table, warehouse.read(model.STATE_FACTS.name), *args.detail_years
    )


def partition(spark: SparkSession, args: Namespace) -> None:
    """Copy the expanded births into yearly timestamp range partitions."""
    warehouse = Warehouse(spark, args.warehouse)
    table_name = model.detail_table(*args.detail_years).name
    detail.partition_births(
        warehouse, warehouse.sized_for(table_name).read(table_name), shuffle=False
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Build, expand and partition in one run."""
    year_ranges = {"file_years": args.file_years, "detail_years": args.detail_years}
    end_to_end.files_to_partitions(
        spark, args.source, args.warehouse, **year_ranges, **_build_options(spark, args)
    )


def numbers(spark: SparkSession, args: Namespace) -> None:
    """Write the numbers table, which holds the integers from 1 to ten million."""
    detail.write_numbers_table(Warehouse(spark, args.warehouse))


def add_years(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly published years from Parquet national staging rows, preserving existing ids."""
    editions.ingest_missing_years(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.rows), args.last_year
    )


def reload_years(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a range of years in the state fact table from Parquet state staging rows."""
    warehouse = Warehouse(spark, args.warehouse)
    staging_rows = spark.read.parquet(args.rows)
    editions.reload_state_years(
        warehouse, staging_rows, args.first_year, args.last_year
    )


def revise(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet feed of corrections into the state fact table."""
    revisions.apply_revisions(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.rows)
    )


def revise_births(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet feed of corrections to the expanded births, preserving the ids of unaffected rows."""
    detail_revisions.revise_births(
        Warehouse(spark, args.warehouse),
        spark.read.parquet(args.rows),
        *args.detail_years,
    )


def keep_history(spark: SparkSession, args: Namespace) -> None:
    """Write each state count's version history from the unrevised fact table and the full Parquet corrections feed."""
    warehouse = Warehouse(spark, args.warehouse)
    base_tables = [
        warehouse.read(table.name) for table in (model.STATE_FACTS, model.NAMES)
    ]
    history.write_history(warehouse, *base_tables, spark.read.parquet(args.rows))


def as_of(spark: SparkSession, args: Namespace) -> None:
    """Read the state facts as of a point in time from the history table."""
    _write_or_show(
        history.state_facts_as_of(Warehouse(spark, args.warehouse), args.moment), args
    )


def slide(spark: SparkSession, args: Namespace) -> None:
    """Archive the birth partitions before the first year and add partitions up to the last year."""
    detail.slide_birth_window(
        Warehouse(spark, args.warehouse), args.first_year, args.last_year
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the national or state files that have arrived since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = stream_lines(spark, args.source)
    if args.feed == "national":
        stream = start_year_files_stream(warehouse, lines, args.interval)
    else:
        names = warehouse.read(model.NAMES.name)
        stream = start_state_files_stream(
            warehouse, lines, _load_states(spark, args), names, args.interval
        )
    stream.awaitTermination()


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save a snapshot of every table."""
    snapshots.save_snapshot(Warehouse(spark, args.warehouse), args.snapshot)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the warehouse's tables from a snapshot. The log is not rolled back."""
    end_to_end.restore_warehouse(Warehouse(spark, args.warehouse), args.snapshot)


def sizes(spark: SparkSession, args: Namespace) -> None:
    """Show the largest partitions."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.names():
        inventory.storage_report(warehouse).orderBy("size_rank").show(
            MAX_DISPLAY_ROWS, truncate=False
        )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder or a built warehouse."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    Warehouse(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.statement), args)


def _year_range_argument(description: str, first_year: int, last_year: int) -> dict:
    help_text = f"{description} (default: {first_year} {last_year})"
    return {
        "nargs": 2,
        "type": int,
        "metavar": ("FIRST", "LAST"),
        "default": (first_year, last_year),
        "help": help_text,
    }


_ARGUMENTS = {
    "source": {"help": "folder with the source files"},
    "warehouse": {"help": "folder of the warehouse"},
    "snapshot": {"help": "folder of the snapshot"},
    "rows": {"help": "Parquet table with the incoming rows"},
    "first_year": {"type": int},
    "last_year": {"type": int},
    "feed": {"choices": ["national", "state"]},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder with the tables to read"},
    "statement": {"help": "as in 'SELECT count(*) FROM detail_births_1966_2015'"},
    "moment": {"type": datetime.fromisoformat, "help": "as in 2020-06-30T12:00:00"},
    "--strict": {
        "action": "store_true",
        "help": "replace nothing if files are missing or faulty, or keys repeat",
    },
    "--states": {
        "help": "Parquet table of state_code and state_name (default: the US states)"
    },
    "--file-years": _year_range_argument(
        "national files to load", model.FIRST_YEAR, model.LAST_YEAR
    ),
    "--detail-years": _year_range_argument(
        "years to expand", model.FIRST_DETAIL_YEAR, model.LAST_DETAIL_YEAR
    ),
    "--reload-from": {
        "type": int,
        "metavar": "YEAR",
        "help": "expand this and the later years again",
    },
    "--interval": {
        "help": "keep running and look for files this often, as in '5 minutes'"
    },
    "--output": {
        "help": "write the result to this new Parquet folder in place of showing it"
    },
}

_COMMANDS: dict[Callable[[SparkSession, Namespace], int | None], list[str]] = {
    gate: ["source", "warehouse", "--states", "--file-years"],
    build: ["source", "warehouse", "--states", "--file-years", "--strict"],
    expand: ["warehouse", "--detail-years", "--reload-from"],
    partition: ["warehouse", "--detail-years"],
    run_all: [
        "source",
        "warehouse",
        "--states",
        "--file-years",
        "--detail-years",
        "--strict",
    ],
    numbers: ["warehouse"],
    add_years: ["rows", "warehouse", "last_year"],
    reload_years: ["rows", "warehouse", "first_year", "last_year"],
    revise: ["rows", "warehouse"],
    revise_births: ["rows", "warehouse", "--detail-years"],
    keep_history: ["rows", "warehouse"],
    as_of: ["warehouse", "moment", "--output"],
    slide: ["warehouse", "first_year", "last_year"],
    follow: ["feed", "source", "warehouse", "--states", "--interval"],
    snapshot: ["warehouse", "snapshot"],
    restore: ["snapshot", "warehouse"],
    sizes: ["warehouse"],
    query: ["name", "data", "--output"],
    sql: ["warehouse", "statement", "--output"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on spark-submit's master",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.command(start_session(args.local), args) or 0
    except intake.DeliveryRefused as error:
        print(error)
        return 1


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_options(spark: SparkSession, args: Namespace) -> dict:
    validation_policy = intake.Strictness() if args.strict else None
    return {
        "states": _load_states(spark, args),
        "slice_by_year": True,
        "strict": validation_policy,
    }


def _load_states(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.states) if args.states else us_states(spark)
