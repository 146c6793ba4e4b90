"""Type 2 (SCD2) history of the state counts, with validity intervals for point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.ranges import timestamp_literal
from tallyhouse.model import STATE_FACTS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_row_number_and_lag
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.names import build_id_lookup
from tallyhouse.plans.revisions import validate_revisions, get_valid_revisions
from tallyhouse.sources.feeds import STATE
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

_KEY = list(STATE_FACTS.key)

COUNT_HISTORY = Table(
    "count_history",
    {
        **{column: STATE_FACTS.columns[column] for column in _KEY},
        "version_no": "int",
        "name_count": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "revision_id": "bigint",
    },
    key=[*_KEY, "version_no"],
    parents=STATE_FACTS.parents,
)


def write_history(
    warehouse: Warehouse, state_facts: DataFrame, names: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Overwrite ``count_history`` with one row per key and interval during which its count was unchanged.

    ``state_facts`` holds the baseline counts before any revision; their ``valid_from`` is null. A revision takes effect
    when it is issued, with ties resolved by the highest id. ``valid_to`` is exclusive, and null for the current
    version. A withdrawn key has no row until it is set again.

    Only revised keys are sequenced, and skewed keys are split into chunks for that step.
    """
    baseline = state_facts.select(*STATE_FACTS.columns)
    with ScratchDir(warehouse.spark) as scratch:
        revised = scratch.save(_get_effective_revisions(scratch, revisions, names))
        revised_keys = revised.select(*_KEY).distinct()
        events = scratch.save(
            union_all([revised, baseline.join(revised_keys, _KEY, "left_semi")])
        )

        events = add_row_number_and_lag(
            events, ["valid_from"], group=_KEY, previous=["name_count"]
        )
        changes = scratch.save(
            events.filter("NOT name_count <=> previous_name_count").drop(
                "previous_name_count"
            )
        )
        changes_desc = add_row_number_and_lag(
            changes, [F.desc("valid_from")], group=_KEY, previous=["valid_from"]
        )
        intervals = changes_desc.withColumnRenamed("previous_valid_from", "valid_to")
        intervals = scratch.save(intervals.filter("name_count IS NOT NULL"))
        versions = add_row_number_and_lag(
            intervals, ["valid_from"], group=_KEY, position="version_no"
        )

        unrevised = baseline.join(revised_keys, _KEY, "left_anti").withColumn(
            "version_no", F.lit(1)
        )
        warehouse.write(COUNT_HISTORY, union_all([versions, unrevised]))
    return warehouse.read(COUNT_HISTORY.name)


def state_facts_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return a snapshot of the state fact table at ``as_of``, a timezone-naive datetime."""
    as_of_ts = timestamp_literal(as_of)
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    not_expired = F.col("valid_to").isNull() | (as_of_ts < F.col("valid_to"))
    return (
        warehouse.read(COUNT_HISTORY.name)
        .filter(has_started & not_expired)
        .select(*STATE_FACTS.columns)
    )


def _get_effective_revisions(
    scratch: ScratchDir, revisions: DataFrame, names: DataFrame
) -> DataFrame:
    """Deduplicate valid revisions to one row per key and issue time. Withdrawals have a null count."""
    latest = F.max(F.struct("revision_id", "name_count")).alias("winner")
    deduplicated = (
        get_valid_revisions(validate_revisions(revisions))
        .groupBy(*STATE.key, "issued_at")
        .agg(latest)
    )
    matched = lookup_join(
        scratch.save(deduplicated), scratch.save(build_id_lookup(names)), ["name_key"]
    )
    renamed = matched.withColumnsRenamed(
        {"birth_year": "report_year", "issued_at": "valid_from"}
    )
    return renamed.select(*_KEY, "valid_from", "winner.*")
