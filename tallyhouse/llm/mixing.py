"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé 1998; Srinivasan 2001).

A source with a sampling rate of 1.4 contributes each document once, and a second time with probability 0.4.
Independent Bernoulli sampling would miss the target by about the square root of the source's size. Instead, two
documents with fractional copy counts randomly exchange probability until one count is an integer, preserving their
combined expected word count and each document's expectation. This leaves at most one fractional document per group.
These are regrouped at the next level of a reduction tree, whose root leaves at most one per source.

Group assignments and random draws are derived from document hashes, so the mix does not depend on partitioning or
task retries, and a source that dominates the corpus simply gets more groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    document_key,
    null_safe_key,
    with_document_key,
    text_or_empty,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.operators.sets import union_all
from tallyhouse.session import pickle_module_by_value
from tallyhouse.storage.scratch import ScratchDir

pickle_module_by_value(__name__)

GROUP_ROWS = 4096

# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name. The ``None`` key matches rows with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
        numbered = add_global_row_number(with_null_flag, ["unnamed", "source"], "place")
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Compute how many ``copies`` of each row to sample, given its ``doc_id``, ``text`` and ``source``.

    A budget of ``share`` times the corpus word count is allocated to the sources by weight. Each ``target`` is capped
    at ``max_repeats`` times its ``source_size``, and the excess is redistributed to the other sources by weight. A
    row's ``size`` is its word count, and ``taken`` is size times copies. Each source's last fractional copy count is
    rounded to the nearest integer, so its sampled word count is within half a document of the target.

    Returns one row per input row, with its ``document`` key. Null sources are treated as one source, and null ids are
    allowed. Rows with the same id, text and source are all counted, but are rounded as one document. Rows with no
    words are rounded by independent random draws. A source with no words or no positive weight contributes nothing.
    """
    if group_rows < 2:
        raise ValueError("a group needs at least two rows")
    scratch = ScratchDir(docs.sparkSession)
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_id = F.col("doc_id").cast("long")
    source_key = null_safe_key("source").alias("origin")
    doc_sizes = docs.select(
        doc_id, document_key().alias("document"), source_key, word_count
    )
    distinct_docs = scratch.save(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    source_totals = distinct_docs.groupBy(F.col("origin.name").alias("source")).agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
        F.ceil(F.count("*") / group_rows).alias("groups"),
    )
    sources = allocate_source_targets(
        scratch.save(weighting(scratch.save(source_totals))), share, max_repeats
    )
    sources = scratch.save(
        sources.select(
            null_safe_key("source").alias("origin"), "source_size", "target", "groups"
        )
    )

    sampling_rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    doc_hash = F.xxhash64("document", "origin", F.lit(seed))
    leaves = lookup_join(distinct_docs, sources, ["origin"]).withColumns(
        {"copies": sampling_rate, "lot": doc_hash, "node": F.pmod(doc_hash, "groups")}
    )
    rounded = _round_hierarchically(
        leaves, sources.agg(F.max("groups")).first()[0] or 1, group_rows, scratch
    )
    copies = F.round("copies").cast("long")
    return rounded.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        F.col("origin.name").alias("source"),
        "document",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, the number of times specified by ``plan_mix``."""
    join_keys = ["document", "origin"]
    copy_counts = plan.filter("copies > 0").select(
        "document", null_safe_key("source").alias("origin"), "copies"
    )
    keyed_docs = with_document_key(docs, null_safe_key("source").alias("origin"))
    sampled_docs = keyed_docs.join(
        copy_counts.groupBy(*join_keys).agg(F.max("copies").alias("copies")), join_keys
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def allocate_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` word count, proportional to ``weight`` and capped at ``max_repeats`` times its size.

    Uses water-filling: each pass redistributes the excess from capped sources, until no more sources reach their cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _round_hierarchically(
    rows: DataFrame, width: int, fan_in: int, scratch: ScratchDir
) -> DataFrame:
    """Round ``copies`` with a tree reduction, merging at most ``width`` groups per source down to one."""
    is_fractional = F.col("copies") != F.floor("copies")
    rounded_dfs = []
    while True:
        groups = rows.groupBy(F.col("origin.name"), "node")
        rows = scratch.save(
            groups.applyInArrow(
                lambda group: _round_group(group), rows.schema.toNullable()
            )
        )
        if width == 1:
            return union_all([*rounded_dfs, rows])
        rounded_dfs.append(rows.filter(~is_fractional))
        rows = rows.filter(is_fractional).withColumns(
            {"node": F.expr(f"node div {fan_in}"), "lot": F.xxhash64("lot")}
        )
        width = -(-width // fan_in)


def _round_group(group: pa.Table) -> pa.Table:
    group = group.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    fractional_parts, integer_parts = np.modf(group["copies"].to_numpy())
    word_counts = group["size"].to_numpy() * group["repeats"].to_numpy()
    random_draws = np.random.default_rng(group["lot"][0].as_py() % 2**64).random(
        len(group)
    )
    copies = integer_parts + pivotal_round(
        fractional_parts.tolist(), word_counts.tolist(), random_draws.tolist()
    )
    return group.set_column(
        group.column_names.index("copies"), "copies", pa.array(copies)
    )


def pivotal_round(
    probs: Sequence[float], weights: Sequence[float], random_draws: Sequence[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving the weighted sum and each item's expectation."""
    probs, pivot = list(probs), None
    for i, draw in enumerate(random_draws):
        if not weights[i]:
            probs[i] = float(draw < probs[i])
        if not 0 < probs[i] < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        # Maximum mass that can move to or from the pivot. The direction is drawn with odds that preserve expectations.
        max_gain = min((1 - probs[pivot]) * weights[pivot], probs[i] * weights[i])
        max_loss = min(probs[pivot] * weights[pivot], (1 - probs[i]) * weights[i])
        receiver, donor = (
            (pivot, i) if draw * (max_gain + max_loss) < max_loss else (i, pivot)
        )
        total_mass = probs[receiver] * weights[receiver] + probs[donor] * weights[donor]
        probs[receiver] = min(total_mass / weights[receiver], 1.0)
        probs[donor] = max(total_mass - weights[receiver], 0.0) / weights[donor]
        pivot = next((j for j in (receiver, donor) if 0 < probs[j] < 1), None)
    return probs
