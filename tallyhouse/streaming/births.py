"""Streaming jobs that populate and aggregate the birth detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import FIRST_DETAIL_YEAR, LAST_DETAIL_YEAR, detail_table
from tallyhouse.plans.detail import expand_births
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.sinks import (
    append_batch,
    as_batch_table,
    start_stream,
    prepare_table_for_batch,
    upsert_batch,
    as_upsert_table,
)

LIVE_BIRTHS = as_batch_table(
    detail_table(FIRST_DETAIL_YEAR, LAST_DETAIL_YEAR).named("live/births")
)

DAILY_BIRTHS = as_upsert_table(
    Table(
        "live/daily_births",
        {
            "birth_date": "date",
            "gender": "string",
            "births": "bigint",
            "first_stamp": "timestamp_ntz",
            "last_stamp": "timestamp_ntz",
        },
        key=["birth_date", "gender"],
    ),
    births="sum(births)",
    first_stamp="min(first_stamp)",
    last_stamp="max(last_stamp)",
)


def start_state_counts_stream(
    warehouse: Warehouse,
    state_facts: DataFrame,
    first_year: int = FIRST_DETAIL_YEAR,
    last_year: int = LAST_DETAIL_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Expand incoming state counts into birth records and append them to ``live/births`` with consecutive ids."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = prepare_table_for_batch(warehouse, LIVE_BIRTHS.name, batch_id)
        if table is None:
            return
        with ScratchDir(warehouse.spark) as scratch:
            expansion = expand_births(
                scratch, batch_df, first_id=table.properties["next_id"]
            )
            append_batch(warehouse, table, batch_id, expansion.births)
        warehouse.record(table.with_properties(next_id=expansion.next_id))

    facts_in_range = state_facts.filter(
        F.col("report_year").between(first_year, last_year)
    )
    return start_stream(
        facts_in_range,
        warehouse,
        [LIVE_BIRTHS.with_properties(next_id=1)],
        process_batch,
        interval,
    )


def start_daily_births_stream(
    warehouse: Warehouse, births: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain birth counts by day and gender in ``live/daily_births``.

    Rows arrive years late, so no watermark could ever finalize a day. Instead, each batch is aggregated by day and
    upserted into the table, whose size is bounded by the number of calendar days.
    """
    timestamp = F.col("birth_stamp")
    increments = births.filter(timestamp.isNotNull()).select(
        timestamp.cast("date").alias("birth_date"),
        "gender",
        F.lit(1).alias("births"),
        timestamp.alias("first_stamp"),
        timestamp.alias("last_stamp"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(warehouse, DAILY_BIRTHS.name, batch_id, batch_df)

    return start_stream(increments, warehouse, [DAILY_BIRTHS], process_batch, interval)
