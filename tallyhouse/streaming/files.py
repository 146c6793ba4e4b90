"""Streaming ingestion of national and state files.

Lines are accepted however late they arrive, so nothing could ever be evicted from a state store. Running aggregates
are therefore kept in tables that each batch updates incrementally. Each batch is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import STATE_FACTS
from tallyhouse.operators.sets import collect_distinct_values
from tallyhouse.plans.names import build_id_lookup, get_rejected_rows, to_facts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import (
    NATIONAL,
    STATE,
    Feed,
    extract_file_year,
    state_file_names,
)
from tallyhouse.sources.lines import filter_by_file_names
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.sinks import (
    append_batch,
    as_batch_table,
    start_stream,
    upsert_batch,
    as_upsert_table,
)

LIVE_NAMES = as_upsert_table(
    Table(
        "live/names",
        {
            "name_key": "string",
            "first_report_year": "int",
            "last_report_year": "int",
            "fact_rows": "bigint",
            "total_name_count": "bigint",
        },
        key=["name_key"],
    ),
    first_report_year="min(first_report_year)",
    last_report_year="max(last_report_year)",
    fact_rows="sum(fact_rows)",
    total_name_count="sum(total_name_count)",
)

LIVE_NATIONAL_COUNTS = as_upsert_table(
    Table(
        "live/national_counts",
        {
            "report_year": "int",
            "name_key": "string",
            "gender": "string",
            "name_count": "int",
        },
        key=NATIONAL.key,
    ),
    name_count="max(name_count)",
)

LIVE_STATE_FACTS = as_upsert_table(
    STATE_FACTS.named("live/state_facts"), name_count="max(name_count)"
)

LIVE_NAME_IDS = Table(
    "live/name_ids", {"name_key": "string", "first_name_id": "bigint"}
)


def start_year_files_stream(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live/names`` and ``live/national_counts`` from a stream of lines, with no upper bound on the year."""
    quarantine = _quarantine_table(NATIONAL, lines)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            validated = scratch.save(NATIONAL.judge_lines(batch_df))
            run_concurrently(
                warehouse.spark,
                lambda: _upsert_national_counts(
                    warehouse, scratch.save(NATIONAL.counts(validated)), batch_id
                ),
                lambda: append_batch(
                    warehouse,
                    quarantine,
                    batch_id,
                    validated.filter(F.col("reason").isNotNull()),
                ),
            )

    year_lines = lines.filter(extract_file_year("file_name").isNotNull())
    return start_stream(
        year_lines,
        warehouse,
        [LIVE_NAMES, LIVE_NATIONAL_COUNTS, quarantine],
        process_batch,
        interval,
    )


def start_state_files_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    states: DataFrame,
    names: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the listed states' lines into ``live/state_facts``; quarantine invalid lines and names without an id.

    The ``names`` dimension is read once, when the stream starts.
    """
    quarantine = _quarantine_table(STATE, lines)
    warehouse.write(LIVE_NAME_IDS, build_id_lookup(names))
    id_lookup = warehouse.read(LIVE_NAME_IDS.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            validated = scratch.save(STATE.judge_lines(batch_df))
            run_concurrently(
                warehouse.spark,
                lambda: upsert_batch(
                    warehouse,
                    LIVE_STATE_FACTS.name,
                    batch_id,
                    to_facts(STATE.counts(validated), id_lookup),
                ),
                lambda: append_batch(
                    warehouse,
                    quarantine,
                    batch_id,
                    get_rejected_rows(scratch, validated, id_lookup),
                ),
            )

    state_lines = filter_by_file_names(lines, state_file_names(states))
    return start_stream(
        state_lines, warehouse, [LIVE_STATE_FACTS, quarantine], process_batch, interval
    )


def _quarantine_table(feed: Feed, lines: DataFrame) -> Table:
    return as_batch_table(
        Table.like(f"quarantine/live_{feed.name}_lines", lines).with_columns(
            reason="string"
        )
    )


def _upsert_national_counts(
    warehouse: Warehouse, counts: DataFrame, batch_id: int
) -> None:
    """Update each name's totals with the batch's delta against the stored counts, then upsert the batch's counts.

    The order matters: a batch retried before the name totals were committed must still see the previous counts.
    """
    existing = warehouse.read(LIVE_NATIONAL_COUNTS.name).withColumnRenamed(
        "name_count", "kept"
    )
    existing = existing.filter(
        F.col("report_year").isin(collect_distinct_values(counts, "report_year"))
    )
    deltas = counts.join(existing, list(NATIONAL.key), "left").select(
        "name_key",
        F.col("report_year").alias("first_report_year"),
        F.col("report_year").alias("last_report_year"),
        F.col("kept").isNull().cast("long").alias("fact_rows"),
        (
            F.greatest("name_count", "kept").cast("long") - F.coalesce("kept", F.lit(0))
        ).alias("total_name_count"),
    )
    upsert_batch(warehouse, LIVE_NAMES.name, batch_id, deltas)
    upsert_batch(warehouse, LIVE_NATIONAL_COUNTS.name, batch_id, counts)
