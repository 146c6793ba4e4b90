"""Streaming ingestion of revisions to state counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.revisions import validate_revisions, get_valid_revisions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import STATE
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.sinks import (
    BATCH_ID,
    append_batch,
    as_batch_table,
    start_stream,
    upsert_batch,
    as_upsert_table,
)

_LATEST_REVISION_COLUMNS = {
    "revision_id": "bigint",
    "issued_at": "timestamp_ntz",
    "is_withdrawn": "boolean",
    "name_count": "int",
}
_KEY_COLUMNS = {
    "state_code": "string",
    "birth_year": "int",
    "name_key": "string",
    "gender": "string",
}

LIVE_REVISIONS = as_upsert_table(
    Table(
        "live/latest_revisions",
        {**_KEY_COLUMNS, **_LATEST_REVISION_COLUMNS, "revisions": "bigint"},
        key=STATE.key,
    ),
    **{
        column: f"max(struct(issued_at, revision_id, is_withdrawn, name_count)).{column}"
        for column in _LATEST_REVISION_COLUMNS
    },
    revisions="sum(revisions)",
)

SEEN_REVISIONS = as_batch_table(
    Table("live/seen_revisions", {"revision_id": "bigint"}, key=["revision_id"])
)


def start_revisions_stream(
    warehouse: Warehouse, revisions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest revision and the number of revisions for each count in ``live/latest_revisions``.

    A revision can be redelivered at any time, so processed ids are tracked in a table rather than in a state store
    that would grow without bound.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            new_revisions = scratch.save(
                _deduplicate_revisions(
                    warehouse,
                    get_valid_revisions(validate_revisions(batch_df)),
                    batch_id,
                )
            )
            run_concurrently(
                warehouse.spark,
                lambda: upsert_batch(
                    warehouse, LIVE_REVISIONS.name, batch_id, new_revisions
                ),
                lambda: append_batch(
                    warehouse, SEEN_REVISIONS, batch_id, new_revisions
                ),
            )

    return start_stream(
        revisions, warehouse, [LIVE_REVISIONS, SEEN_REVISIONS], process_batch, interval
    )


def _deduplicate_revisions(
    warehouse: Warehouse, revisions: DataFrame, batch_id: int
) -> DataFrame:
    """Return the distinct revisions that did not appear in an earlier batch."""
    # Ids mostly increase, so file statistics let the scan skip most earlier batches.
    min_id = revisions.agg(F.min("revision_id")).first()[0]
    seen_ids = warehouse.read(SEEN_REVISIONS.name).filter(
        (F.col(BATCH_ID) < batch_id) & (F.col("revision_id") >= min_id)
    )
    # Force a sort-merge join: sorted ids compress so well that Spark, estimating from file size, would try to
    # broadcast any number of them.
    return revisions.distinct().join(seen_ids.hint("merge"), "revision_id", "left_anti")
