"""Derive a rekeyed or sampled warehouse from the tables of an existing one."""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import NAME_IDS, STATE_FACTS, STATES, YEAR_FACTS
from tallyhouse.plans.names import assign_ids, with_name_key
from tallyhouse.plans.publishing import publish_tables, quarantine
from tallyhouse.session import run_concurrently
from tallyhouse.storage.filesystem import Folder
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

NAME_ID_MAP = Table(
    "name_id_map",
    {"old_id": "bigint", "first_name_id": "bigint"},
    key=["old_id"],
    parents={"first_name_id": NAME_IDS.name},
)

_HASH_BUCKETS = 2**32


def rekey_warehouse(
    target: Warehouse, names: DataFrame, year_facts: DataFrame, state_facts: DataFrame
) -> None:
    """Deduplicate names, assign ids from 1 in name order, and write both fact tables with the new ids.

    Fact rows that end up with the same key are summed, so counts widen to 64 bits. Rows whose id is missing from
    ``names`` are quarantined.
    """
    _require_separate_target(target, names)
    with ScratchDir(target.spark) as scratch:
        old_names = with_name_key(names).withColumnRenamed("first_name_id", "old_id")
        deduplicated_names = old_names.groupBy("name_key").agg(
            F.min(F.rtrim("first_name")).alias("first_name")
        )
        new_names = assign_ids(scratch, deduplicated_names)
        id_map = scratch.save(
            old_names.join(new_names, "name_key").select(*NAME_ID_MAP.columns)
        )

        def rekey_facts(table: Table, facts: DataFrame) -> tuple[Table, DataFrame]:
            old_facts = facts.withColumnRenamed("first_name_id", "old_id")
            merged_df = (
                old_facts.join(id_map, "old_id")
                .groupBy(*table.key)
                .agg(F.sum("name_count").alias("name_count"))
            )
            materialized_df, _ = run_concurrently(
                target.spark,
                partial(scratch.save, merged_df),
                partial(
                    quarantine,
                    target,
                    table.name,
                    old_facts.join(id_map, "old_id", "left_anti"),
                ),
            )
            return table.with_columns(name_count="bigint"), materialized_df

        rekeyed_facts = run_concurrently(
            target.spark,
            partial(rekey_facts, YEAR_FACTS, year_facts),
            partial(rekey_facts, STATE_FACTS, state_facts),
        )
        publish_tables(
            target, [(NAME_IDS, new_names), (NAME_ID_MAP, id_map), *rekeyed_facts]
        )


def sample_warehouse(
    target: Warehouse,
    states: DataFrame,
    names: DataFrame,
    year_facts: DataFrame,
    state_facts: DataFrame,
    share: float = 0.1,
    seed: int = 0,
) -> None:
    """Sample names with probability ``share``, and write them with all their facts and every state.

    Sampling uses a hash of the seed and the id. It does not depend on row order or partitioning, and the facts of
    unsampled names are filtered out during the scan, before any join.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    _require_separate_target(target, names)
    is_sampled = F.pmod(
        F.xxhash64(F.lit(seed), "first_name_id"), F.lit(_HASH_BUCKETS)
    ) < round(share * _HASH_BUCKETS)
    sampled_names = names.filter(is_sampled)
    outputs = [(STATES, states), (NAME_IDS, sampled_names)]
    for table, facts in ((YEAR_FACTS, year_facts), (STATE_FACTS, state_facts)):
        outputs.append(
            (
                table,
                facts.filter(is_sampled).join(
                    sampled_names, "first_name_id", "left_semi"
                ),
            )
        )
    publish_tables(target, outputs)


def _require_separate_target(target: Warehouse, names: DataFrame) -> None:
    """Raise if writing to ``target`` would overwrite the source tables."""
    source_uris = [
        Folder(target.spark, unquote(file)).uri for file in names.inputFiles()[:1]
    ]
    if any(uri.startswith(f"{target.folder.uri}/") for uri in source_uris):
        raise ValueError(
            "the new warehouse needs a folder other than the one it is made from"
        )
