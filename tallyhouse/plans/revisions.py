"""Apply corrections to individual state counts, handling late, out-of-order and duplicate revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import NAMES, STATE_FACTS
from tallyhouse.operators.constraints import any_null
from tallyhouse.operators.sets import collect_distinct_values
from tallyhouse.plans.editions import replace_years
from tallyhouse.plans.names import (
    build_id_lookup,
    get_rejected_rows,
    to_facts,
    with_name_key,
)
from tallyhouse.plans.publishing import quarantine
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import STATE
from tallyhouse.storage.scratch import ScratchDir, cached
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

_FACT_KEY = list(STATE_FACTS.key)

APPLIED_REVISIONS = Table(
    "applied_revisions",
    {
        **{column: STATE_FACTS.columns[column] for column in _FACT_KEY},
        "issued_at": "timestamp_ntz",
        "revision_id": "bigint",
    },
    key=_FACT_KEY,
    parents=STATE_FACTS.parents,
)

_REQUIRED_COLUMNS = [
    "revision_id",
    "issued_at",
    "change_kind",
    "state_code",
    "gender",
    "birth_year",
    "first_name",
]


def validate_revisions(revisions: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid revisions. Only withdrawals may have a null count."""
    kind = F.col("change_kind")
    reason = (
        F.when(any_null(_REQUIRED_COLUMNS), "null_value")
        .when(~kind.isin("set", "withdraw"), "unknown_kind")
        .when((kind == "set") & F.col("name_count").isNull(), "null_value")
    )
    return revisions.withColumn("reason", reason)


def get_valid_revisions(validated: DataFrame) -> DataFrame:
    """Return valid revisions with their state count key and a ``revisions`` counter of 1 for later aggregation."""
    is_withdrawn = F.col("change_kind") == "withdraw"
    return with_name_key(validated.filter(F.col("reason").isNull())).select(
        *STATE.key,
        "revision_id",
        "issued_at",
        is_withdrawn.alias("is_withdrawn"),
        F.when(~is_withdrawn, F.col("name_count")).alias("name_count"),
        F.lit(1).cast("long").alias("revisions"),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key by ``issued_at``, breaking ties by highest id.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    latest = F.max(
        F.struct("issued_at", "revision_id", "is_withdrawn", "name_count")
    ).alias("winner")
    by_key = revisions.groupBy(*STATE.key).agg(
        latest, F.sum("revisions").alias("revisions")
    )
    return by_key.select(*STATE.key, "winner.*", "revisions")


def apply_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Merge a revision feed into the state fact table. Each key's latest revision upserts or deletes its row.

    Adds a ``revision_id`` column to the table. Only years with changed rows are rewritten, so reapplying a feed is
    idempotent and touches no files.
    """
    warehouse.recover(STATE_FACTS.name)
    table = warehouse.table(STATE_FACTS.name).with_columns(revision_id="bigint")
    warehouse.record(table)
    facts = warehouse.read(table.name)
    with ScratchDir(warehouse.spark) as scratch:
        latest = get_revisions_to_apply(
            warehouse, scratch, revisions, APPLIED_REVISIONS
        )
        changed_years = _find_changed_years(facts, latest)
        upserts = table.conform(latest.filter("NOT is_withdrawn"))
        merged = facts.join(latest, _FACT_KEY, "left_anti").unionByName(upserts)
        # Cache because the write first counts and samples its input, which would otherwise recompute the join.
        with cached(merged.filter(F.col("report_year").isin(changed_years))) as df:
            replace_years(warehouse, table, df, changed_years)


def get_revisions_to_apply(
    warehouse: Warehouse, scratch: ScratchDir, revisions: DataFrame, log_table: Table
) -> DataFrame:
    """Return each key's latest revision in a feed, keyed by name id, unless a previous feed had a newer one.

    Invalid revisions and those with unknown names are quarantined. Newly selected revisions are appended to
    ``log_table``. Those already logged are still returned, with ``is_new`` false, so a rerun can complete an
    interrupted run.
    """
    warehouse.recover(log_table.name)
    validated = validate_revisions(revisions)
    id_lookup = build_id_lookup(warehouse.read(NAMES.name))
    latest, version = to_facts(
        get_latest_revisions(get_valid_revisions(validated)), id_lookup
    ), F.struct("issued_at", "revision_id")
    logged = (
        warehouse.read(log_table.name)
        if warehouse.has(log_table.name)
        else latest.limit(0)
    )
    latest = latest.join(
        logged.groupBy(*_FACT_KEY).agg(F.max(version).alias("known")), _FACT_KEY, "left"
    )
    is_new = F.col("known").isNull() | (F.col("known") < version)

    def save_and_log_revisions() -> DataFrame:
        current = latest.filter(is_new | (F.col("known") == version)).withColumn(
            "is_new", is_new
        )
        current = scratch.save(current.drop("known"))
        if not current.filter("is_new").isEmpty():
            warehouse.append(log_table, current.filter("is_new"))
        return current

    current, _ = run_concurrently(
        warehouse.spark,
        save_and_log_revisions,
        lambda: quarantine(
            warehouse, "revisions", get_rejected_rows(scratch, validated, id_lookup)
        ),
    )
    return current


def _find_changed_years(facts: DataFrame, revisions: DataFrame) -> list[int]:
    """Return the years that change. A new upsert always changes its year, so facts are read only for other years."""
    year = F.col("report_year")
    has_new_count = dict(
        revisions.groupBy(year)
        .agg(F.expr("any(is_new AND NOT is_withdrawn)"))
        .collect()
    )
    needs_check = year.isin(
        [value for value, has_upsert in has_new_count.items() if not has_upsert]
    )
    existing = facts.filter(needs_check).select(
        *_FACT_KEY, F.struct("revision_id").alias("held")
    )
    is_change = "CASE WHEN is_withdrawn THEN held IS NOT NULL ELSE held.revision_id IS DISTINCT FROM revision_id END"
    changes = (
        revisions.filter(needs_check)
        .join(existing, _FACT_KEY, "left")
        .filter(is_change)
    )
    return sorted(
        [
            *filter(has_new_count.get, has_new_count),
            *collect_distinct_values(changes, "report_year"),
        ]
    )
