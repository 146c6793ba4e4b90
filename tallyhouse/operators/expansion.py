"""Explode counts into rows and assign row numbers without sorting the expanded rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.operators.ranking import build_count_histogram
from tallyhouse.session import create_local_dataframe, run_concurrently
from tallyhouse.storage.layout import estimate_task_count
from tallyhouse.storage.scratch import ScratchDir

# Maximum number of rows generated from one chunk of an input row.
CHUNK_SIZE = 1024


class PeriodStats(NamedTuple):
    """The number of count records in a period and the sum of their counts."""

    period: int
    counts: int
    total: int


def expand_range(
    df: DataFrame, first: Column, last: Column, output_column: str, tasks: int
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive. Empty or null ranges produce no rows.

    Ranges are split into chunks and repartitioned across ``tasks`` before being exploded, so a large range is
    distributed over all tasks and never materialized as a single array.
    """
    chunks = _explode_range(df, first, last, "_chunk", step=CHUNK_SIZE).repartition(
        tasks, *df.columns, "_chunk"
    )
    chunk_end = F.col("_chunk") + F.least(last - F.col("_chunk"), F.lit(CHUNK_SIZE - 1))
    return _explode_range(chunks, F.col("_chunk"), chunk_end, output_column).drop(
        "_chunk"
    )


@dataclass(frozen=True)
class RankedCounts:
    """Counts prepared for expansion into consecutively numbered rows, all at once or one period at a time.

    Positions are ordered by period, then by sequence number within a count, and are computed without a sort: with a
    period's counts ranked in descending order, the counts >= n form a prefix of the ranking. A row's position is
    therefore its count's rank plus an offset that depends only on the period and its sequence number n.
    """

    ranked: DataFrame
    bands: DataFrame
    period: str
    count: str
    sizes: Sequence[PeriodStats]
    first_position: int = 1

    @property
    def total(self) -> int:
        return sum(stats.total for stats in self.sizes)

    def only(self, period: int) -> RankedCounts:
        """Filter to a single period, preserving the global positions of its rows."""
        return replace(
            self,
            ranked=self.ranked.filter(F.col(self.period) == period),
            bands=self.bands.filter(F.col(self.period) == period),
            sizes=[stats for stats in self.sizes if stats.period == period],
            first_position=self.first_position
            + sum(stats.total for stats in self.sizes if stats.period < period),
        )

    def expand(self) -> DataFrame:
        """Explode each count c into rows with ``number`` 1 to c and a 1-based global ``position``.

        Count chunks are joined to their offset bands before the final explode, so expanded rows are not shuffled here.
        """
        tasks = estimate_task_count(self.ranked.sparkSession, self.total)
        count = F.col(self.count)
        # Adjacent ranks get adjacent positions. Colocating them in buckets of at most 1/8 of a task's rows lets a
        # downstream shuffle by position move a few large blocks instead of a tiny block between every pair of tasks.
        ranks_per_bucket = max(1, self.total // (8 * tasks * CHUNK_SIZE))

        def get_chunk_index(number: Column) -> Column:
            return integer_divide(number - 1, CHUNK_SIZE)

        def get_rank_bucket(rank: Column) -> Column:
            return integer_divide(rank, ranks_per_bucket)

        chunks = self.ranked.withColumn("_run", get_rank_bucket(F.col("_rank")))
        chunks = _explode_range(chunks, F.lit(0), get_chunk_index(count), "_chunk")
        bands = _explode_range(
            self.bands,
            get_chunk_index(F.col("_first")),
            get_chunk_index(F.col("_last")),
            "_chunk",
        )
        last_rank = F.col("_first_rank") + F.col("_reaching") - 1
        bands = _explode_range(
            bands,
            get_rank_bucket(F.col("_first_rank")),
            get_rank_bucket(last_rank),
            "_run",
        )
        join_keys = [self.period, "_chunk", "_run"]
        joined = chunks.repartition(tasks, *join_keys).join(
            bands.repartition(tasks, *join_keys).hint("merge"), join_keys
        )

        first = F.greatest("_first", F.col("_chunk") * CHUNK_SIZE + 1).cast("int")
        last = F.least("_last", (F.col("_chunk") + 1) * CHUNK_SIZE).cast("int")
        position = (
            F.col("_base") + (F.col("number") - 1) * F.col("_reaching") + F.col("_rank")
        )
        expanded = _explode_range(
            joined.filter(F.col("_last") <= count), first, last, "number"
        )
        return expanded.select(
            *self.ranked.drop("_rank").columns, "number", position.alias("position")
        )


def rank_counts(
    scratch: ScratchDir,
    counts: DataFrame,
    period: str,
    count: str,
    tiebreakers: Sequence[str],
) -> RankedCounts:
    """Rank counts and compute the offsets needed to expand them.

    Args:
        scratch: Scratch directory that stores the ranked counts while the result is in use.
        counts: Rows with a ``count`` of at least 1.
        period: A low-cardinality integer column, such as a year.
        count: The column holding the number of rows to generate.
        tiebreakers: Columns that uniquely identify a row within a period.
    """
    period_stats = sorted(
        PeriodStats(*row)
        for row in counts.groupBy(period).agg(F.count("*"), F.sum(count)).collect()
    )
    tasks = estimate_task_count(
        counts.sparkSession, sum(stats.counts for stats in period_stats)
    )
    ranked, bands = run_concurrently(
        counts.sparkSession,
        lambda: add_global_row_number(
            counts,
            [period, F.desc(count), *tiebreakers],
            "_rank",
            scratch=scratch,
            tasks=tasks,
        ),
        lambda: scratch.save(_build_count_bands(counts, period, count, period_stats)),
    )
    return RankedCounts(ranked, bands, period, count, period_stats)


def _explode_range(
    df: DataFrame, first: Column, last: Column, output_column: str, step: int = 1
) -> DataFrame:
    return df.filter(first <= last).withColumn(
        output_column, F.explode(F.sequence(first, last, F.lit(step)))
    )


def _build_count_bands(
    counts: DataFrame, period: str, count: str, period_stats: Sequence[PeriodStats]
) -> DataFrame:
    """Build one band per period and distinct count, covering sequence numbers ``_first`` to ``_last`` (that count).

    ``_reaching`` is the number of counts >= ``_last`` in the period; their ranks start at ``_first_rank``. ``_base`` is
    the sum of the period's smaller counts and all earlier periods' counts, minus the number of ranks in earlier periods.
    """
    period_offsets = []
    cumulative_rows = 0
    cumulative_ranks = 0
    for stats in period_stats:
        cumulative_rows += stats.total
        period_offsets.append(
            (stats.period, cumulative_rows - cumulative_ranks, cumulative_ranks + 1)
        )
        cumulative_ranks += stats.counts
    next_smaller = F.lead(count, 1, 0).over(
        Window.partitionBy(period).orderBy(F.desc(count))
    )
    histogram = build_count_histogram(counts, [period], count).withColumn(
        "_first", next_smaller + 1
    )
    offsets = create_local_dataframe(
        counts.sparkSession,
        period_offsets,
        f"`{period}` int, _end bigint, _first_rank bigint",
    )
    return histogram.join(offsets, period).select(
        period,
        "_first",
        F.col(count).alias("_last"),
        "_first_rank",
        (F.col("rows_above") + F.col("tied_rows")).alias("_reaching"),
        (
            F.col("_end") - F.col("total_above") - F.col("tied_rows") * F.col(count)
        ).alias("_base"),
    )
