"""PII detection by weak supervision, using only DataFrame functions to process the corpus.

1. The patterns in ``pii_kinds`` extract candidate spans.
2. Regex, gazetteer and context labelers vote on each candidate, or abstain.
3. Spark counts the candidates by their votes and features. From that small table, expectation-maximisation estimates
   each labeler's reliability, and from that the probability that each candidate is PII.
4. A logistic span classifier is trained on those probabilities and applied as a column expression.

The texts are scanned once. Only ids and candidates are shuffled, partitioned by document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import label_model
from tallyhouse.llm.columns import document_key, let, select_texts
from tallyhouse.llm.pii_kinds import (
    NEGATIVE_CUES,
    KINDS,
    NON_PERSON_WORDS,
    PiiKind,
    any_of,
)
from tallyhouse.storage.scratch import ScratchDir

HIGH_CONFIDENCE_KINDS = tuple(kind.name for kind in KINDS if kind.certain)
LABELERS = (
    "regex_form",
    "regex_check",
    "regex_filler",
    "gazetteer_listed",
    "gazetteer_thing",
    "context_cue",
    "context_counter_cue",
    "context_unsupported",
)
# Classifier features other than kind and votes. Each is a regex on the span's value or its preceding context.
FEATURE_PATTERNS = {
    "has_letter": ("value", r"\p{L}"),
    "has_space": ("value", " "),
    "is_long": ("value", ".{24}"),
    "is_assigned": ("before", """[:=] ?["']?$"""),
}

_CONTEXT_CHARACTERS = 40
_PLACEHOLDER_PATTERN = r"([0-9Xx])(?:[ -]?\1){7}|12345678|^(\p{L}+) \2\b"
# The classifier also trains on copies of each candidate with one vote masked, so that it uses the other features too.
_MASKED_VOTE_WEIGHT = 0.05


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated reliability, and the classifier's weight for each labeler, feature and kind."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from ``label_candidates`` is PII."""
        kind_weight = F.get(F.lit([self.weights[kind.name] for kind in KINDS]), "kind")
        logit = reduce(
            add,
            [
                F.col(name) * self.weights[name]
                for name in (*LABELERS, *FEATURE_PATTERNS)
            ],
            kind_weight,
        )
        return 1 / (1 + F.exp(-logit))


def detect_pii(
    docs: DataFrame, *, min_probability: float = 0.6, model: SpanModel | None = None
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``, ``probability``) of each ``text``.

    Offsets are 0-based code points, and the end is exclusive. Spans are sorted by kind, in ``KINDS`` order, and then by
    start. Matches of ``HIGH_CONFIDENCE_KINDS`` that pass validation are always reported. Other candidates are reported
    if they pass validation, overlap no high-confidence span and reach ``min_probability``. If no ``model`` is given,
    one is fitted on all candidates in ``docs``.

    Returns one row per input row, including null ids and duplicate rows; rows are deduplicated by id and text for
    fitting. A null or empty text has no spans.
    """
    candidates = ScratchDir(docs.sparkSession).save(label_candidates(docs))
    scored = candidates.withColumn(
        "probability", (model or fit_span_model(candidates)).probability()
    )
    is_likely_pii = (
        F.col("valid") & ~F.col("covered") & (F.col("probability") >= min_probability)
    )
    detected = F.collect_list(
        F.when(
            F.col("certain") | is_likely_pii,
            F.struct("kind", "start", "end", "probability"),
        )
    )
    kind_names = F.lit([kind.name for kind in KINDS])
    spans = F.transform(
        F.sort_array(detected),
        lambda span: span.withField("kind", kind_names[span["kind"]]),
    )
    by_document = scored.groupBy("document", "doc_id", "repeats").agg(
        spans.alias("spans")
    )
    return by_document.select(
        "doc_id", "spans", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select("doc_id", "spans")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in angle brackets. Overlapping spans take the first one's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["done"] + 1, span["start"] - acc["done"])
        segment = F.when(
            span["start"] >= acc["done"],
            F.concat(gap, F.lit("<"), span["kind"], F.lit(">")),
        )
        redacted = F.concat_ws("", acc["kept"], segment)
        offset = F.greatest(acc["done"], span["end"])
        return F.struct(redacted.alias("kept"), offset.alias("done"))

    def to_sortable_span(span: Column) -> Column:
        return F.struct(
            *[span[field].cast("int").alias(field) for field in ("start", "end")],
            span["kind"].alias("kind"),
        )

    return F.aggregate(
        F.sort_array(F.transform(spans, to_sortable_span)),
        F.struct(F.lit("").alias("kept"), F.lit(0).alias("done")),
        redact_span,
        lambda acc: F.concat(acc["kept"], F.substr(text, acc["done"] + 1)),
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span, with its offsets, votes and features.

    A document with no candidates gets a single row with a null ``kind``.
    """
    extracted = select_texts(docs).select(
        "doc_id",
        document_key().alias("document"),
        _extract_matches(F.col("text")).alias("matches"),
    )
    deduplicated = extracted.groupBy("document", "doc_id").agg(
        F.first("matches").alias("matches"), F.count("*").alias("repeats")
    )
    matches = deduplicated.withColumn("match", F.explode_outer("matches")).select(
        "document", "doc_id", "repeats", "match.*"
    )

    document_window = Window.partitionBy("document", "doc_id")
    kind_window = Window.partitionBy("document", "doc_id", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(kind_window)
    candidates = matches.withColumns(
        {
            "end": end,
            "checked": _by_kind(lambda kind: kind.check and kind.check(F.col("value"))),
        }
    )
    candidates = candidates.withColumns(
        {
            "start": F.col("end") - F.length("value"),
            "valid": F.expr("checked IS NOT FALSE"),
        }
    )
    candidates = candidates.withColumn(
        "certain", F.col("valid") & _by_kind(lambda kind: F.lit(kind.certain))
    )
    # Take the high-confidence spans that start before this span ends: one overlaps it if their max end is past its start.
    sweep_window = document_window.orderBy(
        F.when(F.col("certain"), F.col("start")).otherwise(F.col("end") - 1)
    )
    has_overlap = F.max(F.when(F.col("certain"), F.col("end")).otherwise(0)).over(
        sweep_window
    ) > F.col("start")
    return candidates.select(
        *("document", "doc_id", "repeats", "kind", "start", "end", "valid", "certain"),
        has_overlap.alias("covered"),
        *[
            F.coalesce(vote, F.lit(0)).alias(name)
            for name, vote in _labeler_votes().items()
        ],
        *[
            F.col(column).rlike(pattern).cast("int").alias(name)
            for name, (column, pattern) in FEATURE_PATTERNS.items()
        ],
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit a model on the output of ``label_candidates``, aggregated to counts by kind, votes and features.

    The number of groups collected to the driver is bounded regardless of corpus size.
    """
    feature_columns = [*LABELERS, *FEATURE_PATTERNS]
    table = (
        candidates.filter("kind IS NOT NULL")
        .groupBy(*feature_columns, "kind")
        .count()
        .collect()
    )
    table = np.array(sorted(table), float).reshape(-1, len(feature_columns) + 2)
    votes = table[:, : len(LABELERS)]
    counts = table[:, -1]
    reliabilities = label_model.estimate_reliabilities(votes, counts)
    targets = label_model.posterior(votes, reliabilities)

    features = np.hstack(
        [table[:, : len(feature_columns)], np.eye(len(KINDS))[table[:, -2].astype(int)]]
    )
    rows, labelers = np.nonzero(votes)
    masked_features = features[rows]
    masked_features[np.arange(len(rows)), labelers] = 0
    weights = label_model.fit_logistic(
        np.vstack([features, masked_features]),
        np.append(targets, targets[rows]),
        np.append(counts, _MASKED_VOTE_WEIGHT * counts[rows]),
    )
    feature_names = feature_columns + [kind.name for kind in KINDS]
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def _extract_matches(text: Column) -> Column:
    """Extract every kind's regex matches, each with the length and suffix of the gap since the previous match."""
    hints = sorted({kind.hint for kind in KINDS if kind.hint})

    def extract_kind(index: int, kind: PiiKind, hint_flags: Column) -> Column:
        def build_match_structs(values: Column, gaps: Column) -> Column:
            return F.transform(
                values,
                lambda value, match_index: F.struct(
                    F.lit(index).alias("kind"),
                    match_index.alias("number"),
                    F.length(gaps[match_index]).alias("gap"),
                    F.right(gaps[match_index], F.lit(_CONTEXT_CHARACTERS)).alias(
                        "before"
                    ),
                    value.alias("value"),
                ),
            )

        def with_gaps(values: Column) -> Column:
            return F.when(
                F.size(values) > 0,
                let(
                    F.split(text, kind.pattern),
                    lambda gaps: build_match_structs(values, gaps),
                ),
            )

        passes_prefilter = (
            hint_flags[hints.index(kind.hint)] if kind.hint else F.lit(True)
        )
        return F.when(
            passes_prefilter,
            let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), with_gaps),
        )

    def extract_all_kinds(hint_flags: Column) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(
                    *[
                        extract_kind(index, kind, hint_flags)
                        for index, kind in enumerate(KINDS)
                    ]
                )
            )
        )

    return let(F.array(*[text.rlike(hint) for hint in hints]), extract_all_kinds)


def _by_kind(build_expr) -> Column:
    """Evaluate ``build_expr(kind)`` for each row's kind, giving null where it returns None."""
    cases = ((index, build_expr(kind)) for index, kind in enumerate(KINDS))
    return F.coalesce(
        *[
            F.when(F.col("kind") == index, value)
            for index, value in cases
            if value is not None
        ]
    )


def _labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression: 1 for PII, -1 for not PII, null to abstain."""
    value = F.col("value")

    def is_preceded_by(cues: str) -> Column:
        return F.col("before").rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?: \p{{L}}+){{0,2}}[^\p{{L}}\p{{N}}\n]{{1,5}}$"
        )

    def to_vote(condition: Column) -> Column:
        return 2 * condition.cast("int") - 1

    in_gazetteer = _by_kind(
        lambda kind: reduce(or_, map(value.rlike, kind.listed), F.lit(False))
    )
    has_cue = _by_kind(
        lambda kind: is_preceded_by(kind.cues) if kind.cues else F.lit(False)
    )
    votes = (
        to_vote(
            _by_kind(lambda kind: kind.usual_form and value.rlike(kind.usual_form))
        ),
        to_vote(F.col("checked")),
        F.when(value.rlike(_PLACEHOLDER_PATTERN), -1),
        F.when(in_gazetteer, 1),
        F.when(value.rlike(rf"\b{any_of(NON_PERSON_WORDS)}\b"), -1),
        F.when(has_cue, 1),
        F.when(is_preceded_by(any_of(NEGATIVE_CUES)), -1),
        F.when(
            _by_kind(lambda kind: F.lit(kind.needs_support)) & ~in_gazetteer & ~has_cue,
            -1,
        ),
    )
    return dict(zip(LABELERS, votes, strict=True))
