"""Expand state counts into one row per birth, and aggregate births back into counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.ranges import yearly_boundaries
from tallyhouse.functions.stamps import birth_stamp, births_within_year
from tallyhouse.model import (
    BIRTH_PARTITION_BOUNDARIES,
    FIRST_DETAIL_YEAR,
    LAST_DETAIL_YEAR,
    MAX_BIRTHS_PER_COUNT,
    NUMBERS,
    TIMESTAMPED_BIRTHS,
    STATE_FACTS,
    detail_table,
)
from tallyhouse.operators.constraints import require_unique_ids
from tallyhouse.operators.expansion import RankedCounts, rank_counts
from tallyhouse.plans.publishing import quarantine
from tallyhouse.plans.run_log import LOAD_VERSION, RunLog
from tallyhouse.session import run_concurrently
from tallyhouse.storage.layout import repartition_by_dense_id, estimate_task_count
from tallyhouse.storage.ranges import (
    archive_range_partitions,
    split_range_partitions,
    write_range_partitions,
)
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

COPY_STEP = "copy into ranges"


@dataclass(frozen=True)
class ExpandedBirths:
    """Births expanded from counts, with ids starting at ``first_id``. They can be written without another shuffle."""

    counts: RankedCounts
    first_id: int

    @property
    def births(self) -> DataFrame:
        timestamp = birth_stamp(F.col("report_year"), F.col("number")).alias(
            "birth_stamp"
        )
        birth_id = (
            F.col("position") + (self.first_id - self.counts.first_position)
        ).alias("birth_id")
        births = self.counts.expand().select(*STATE_FACTS.key, timestamp, birth_id)
        return repartition_by_dense_id(
            births, "birth_id", self.first_id, self.counts.total
        )

    @property
    def births_by_year(self) -> dict[int, int]:
        return {size.period: size.total for size in self.counts.sizes}

    @property
    def next_id(self) -> int:
        return self.first_id + self.counts.total

    def of_year(self, year: int) -> ExpandedBirths:
        """Return one report year's births, preserving their ids from the full expansion."""
        counts = self.counts.only(year)
        return ExpandedBirths(
            counts, self.first_id + counts.first_position - self.counts.first_position
        )


def expand_births(
    scratch: ScratchDir,
    state_facts: DataFrame,
    first_id: int = 1,
    max_per_count: int = MAX_BIRTHS_PER_COUNT,
) -> ExpandedBirths:
    """Expand each count c into c births (none if c < 1), with dense ids ordered by report year and timestamp.

    The n-th birth of a count is timestamped 5.1 * n minutes into its year. Counts above ``max_per_count`` are treated
    as data entry errors and capped at that value. The result is readable as long as ``scratch`` exists.
    """
    counts = state_facts.filter("name_count >= 1").select(
        *STATE_FACTS.key,
        F.least("name_count", F.lit(max_per_count)).cast("int").alias("name_count"),
    )
    tiebreaker_cols = ["state_code", "first_name_id", "gender"]
    return ExpandedBirths(
        rank_counts(scratch, counts, "report_year", "name_count", tiebreaker_cols),
        first_id,
    )


def preview_expansion(
    state_facts: DataFrame, max_per_count: int = MAX_BIRTHS_PER_COUNT
) -> DataFrame:
    """Compute expansion statistics per report year without expanding the counts.

    ``spilled_births`` would be timestamped in a later year and ``births_cut_off`` exceed ``max_per_count``. Both
    suggest data entry errors, which are cheaper to correct before the expansion than after it.
    """
    year = F.col("report_year")
    capped_count = F.least("name_count", F.lit(max_per_count))
    return (
        state_facts.filter("name_count >= 1")
        .groupBy(year)
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum(capped_count).alias("births"),
            F.sum(F.greatest(capped_count - births_within_year(year), F.lit(0))).alias(
                "spilled_births"
            ),
            F.sum(F.col("name_count") - capped_count).alias("births_cut_off"),
            birth_stamp(year, F.max(capped_count)).alias("last_stamp"),
        )
    )


def check_birth_key(births: DataFrame) -> int:
    """Raise unless the composite key of id and timestamp is unique. Returns the number of births."""
    return require_unique_ids(births, *TIMESTAMPED_BIRTHS.key)


def load_birth_detail(
    warehouse: Warehouse,
    state_facts: DataFrame,
    first_year: int = FIRST_DETAIL_YEAR,
    last_year: int = LAST_DETAIL_YEAR,
    namespace: str = "detail",
    version: str = LOAD_VERSION,
    slice_by_year: bool = False,
) -> DataFrame:
    """Overwrite the table ``<namespace>/births_<first_year>_<last_year>`` with those years' births, in id order.

    With ``slice_by_year`` it is partitioned by report year, so individual years can be revised or reloaded later.
    """
    with RunLog(warehouse, version) as log:
        write_detail(
            warehouse, log, state_facts, first_year, last_year, namespace, slice_by_year
        )
    return warehouse.read(detail_table(first_year, last_year, namespace).name)


def write_detail(
    warehouse: Warehouse,
    log: RunLog,
    state_facts: DataFrame,
    first_year: int,
    last_year: int,
    namespace: str = "detail",
    slice_by_year: bool = False,
) -> int:
    """Run the steps of ``load_birth_detail`` using the caller's run log. Returns the number of births.

    All years are expanded in a single query plan.
    """
    table = detail_table(first_year, last_year, namespace)
    log.step("expand counts", table.name)
    with ScratchDir(warehouse.spark) as scratch:
        expansion = expand_births(
            scratch,
            state_facts.filter(F.col("report_year").between(first_year, last_year)),
        )
        births_by_year = (
            dict.fromkeys(range(first_year, last_year + 1), 0)
            | expansion.births_by_year
        )
        if slice_by_year:
            table = with_load_progress(table, births_by_year, expansion.next_id)
        warehouse.write(table, expansion.births, shuffle=False, check=check_birth_key)
    log.wrote(expansion.counts.total)
    for year, birth_count in births_by_year.items():
        log.remark("year loaded", f"{year}, {birth_count} births")
    return expansion.counts.total


def with_load_progress(
    table: Table, births_by_year: Mapping[int, int], next_id: int
) -> Table:
    """Return ``table`` partitioned by year, with its completed years (in load order) and next id as properties."""
    partitioned_table = table.sliced_by("report_year")
    return partitioned_table.with_properties(
        complete_years=list(births_by_year.items()), next_birth_id=next_id
    )


def partition_births(
    warehouse: Warehouse,
    births: DataFrame,
    boundaries: Sequence[datetime] = BIRTH_PARTITION_BOUNDARIES,
    version: str = LOAD_VERSION,
    *,
    shuffle: bool = True,
) -> None:
    """Overwrite the range-partitioned table with ``births``, preserving ids; quarantine rows with null timestamps.

    If the new data has a duplicate key, the existing table is kept. Pass ``shuffle=False`` for an expanded detail
    table: each file holds a bounded id range, which is roughly a time range and so maps to few partitions.
    """
    has_timestamp = F.col("birth_stamp").isNotNull()
    with RunLog(warehouse, version) as log:
        log.step(COPY_STEP)
        run_concurrently(
            warehouse.spark,
            lambda: write_partitioned_births(
                warehouse, log, births.filter(has_timestamp), boundaries, shuffle
            ),
            lambda: quarantine(
                warehouse, "unstamped_births", births.filter(~has_timestamp)
            ),
        )


def write_partitioned_births(
    warehouse: Warehouse,
    log: RunLog,
    births: DataFrame,
    boundaries: Sequence[datetime],
    shuffle: bool = True,
) -> None:
    """Write and validate the range-partitioned births, and record the row count on the log's last step."""
    row_counts = []

    def validate(written_df: DataFrame) -> None:
        row_counts.append(check_birth_key(written_df))
        warehouse.remember_row_count(TIMESTAMPED_BIRTHS.name, written_df, *row_counts)

    write_range_partitions(
        warehouse,
        TIMESTAMPED_BIRTHS,
        births,
        "birth_stamp",
        boundaries,
        shuffle=shuffle,
        check=validate,
    )
    log.wrote(*row_counts)


def slide_birth_window(warehouse: Warehouse, first_year: int, last_year: int) -> str:
    """Archive the birth partitions before ``first_year``, and give each year up to ``last_year`` its own partition.

    Only the partition being split is rewritten. Returns the name of the archive table.
    """
    archive_name = f"archive/births_before_{first_year}"
    archive_range_partitions(
        warehouse, TIMESTAMPED_BIRTHS.name, datetime(first_year, 1, 1), archive_name
    )
    split_range_partitions(
        warehouse, TIMESTAMPED_BIRTHS.name, yearly_boundaries(first_year, last_year)
    )
    return archive_name


def rebuild_state_facts(warehouse: Warehouse, births: DataFrame) -> DataFrame:
    """Overwrite the state fact table with birth counts by timestamp year; quarantine rows with null timestamps."""
    has_timestamp = F.col("birth_stamp").isNotNull()
    table = STATE_FACTS.with_columns(name_count="bigint")
    valid_df = births.filter(has_timestamp).withColumn(
        "report_year", F.year("birth_stamp")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            table, valid_df.groupBy(*table.key).agg(F.count("*").alias("name_count"))
        ),
        lambda: quarantine(
            warehouse, "unstamped_births", births.filter(~has_timestamp)
        ),
    )
    return warehouse.read(table.name)


def write_numbers_table(
    warehouse: Warehouse, size: int = MAX_BIRTHS_PER_COUNT, version: str = LOAD_VERSION
) -> DataFrame:
    """Overwrite the numbers table with the integers 1 to ``size``, for SQL users. The expansion does not need it."""
    spark = warehouse.spark
    numbers_df = spark.range(
        1, size + 1, numPartitions=estimate_task_count(spark, size)
    ).toDF("num")
    with RunLog(warehouse, version) as log:
        log.step("numbers")
        warehouse.write(
            NUMBERS,
            numbers_df,
            shuffle=False,
            check=lambda df: require_unique_ids(df, "num"),
        )
        log.wrote(size)
    return warehouse.read(NUMBERS.name)


def get_numbers_table_size(year_facts: DataFrame) -> int:
    """Return the national fact row count squared, capped at ``MAX_BIRTHS_PER_COUNT``, without running a cross join."""
    return min(year_facts.count() ** 2, MAX_BIRTHS_PER_COUNT)
