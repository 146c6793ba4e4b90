"""Document quality rules based on distribution divergence, using only built-in DataFrame functions.

Prose in a given language has a stable distribution of character classes and common words; menus, all-caps text, symbol
noise and word lists do not. Each document's two histograms are compared with its language's reference histograms by
Jensen-Shannon distance. The references are estimated from the corpus itself, so no per-language word list is needed.

The texts are never shuffled. They are scanned once to count words, and once to compute a compact profile of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    array_sum,
    null_safe_key,
    let,
    select_texts,
    extract_words,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import ScratchDir

SYMBOLS = "#*$%&|<>"
# Lowercase and caseless letters, uppercase letters, digits, sentence punctuation and other punctuation. Whitespace is
# excluded, and an implicit final class covers all other characters.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    ".,",
    r"""!?:;'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}""",
)
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``. Distances range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    # Number of most frequent words to track per language.
    common_words: int = 24
    # The corresponding distance check is skipped for documents with fewer characters or words than this.
    min_judged_characters: int = 200
    min_judged_words: int = 100
    # Minimum number of passing documents needed to build a language's reference profile.
    min_reference_documents: int = 10
    # Short texts diverge through sampling noise. This multiple of the expected divergence is added as a tolerance.
    noise_allowance: float = 2.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute base counts, two distances and a ``kept`` flag from each row's ``doc_id``, ``text`` and ``lang``.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in repeated trigrams.
    ``base_failed`` flags documents that are too short or too repetitive. All others are kept unless a distance exceeds
    its threshold. A distance is null, and its check is skipped, if the text is too short or the language has no
    reference profile.

    Every input row produces one output row and can contribute to the references, including duplicates and null ids.
    Null or empty texts have no words and fail. Null languages form one group. Word frequency ties break by code point.
    """
    scratch = ScratchDir(docs.sparkSession)
    texts = select_texts(docs, null_safe_key("lang").alias("language"))
    top_words = scratch.save(common_words(texts, rules.common_words))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    profiles = scratch.save(
        _compute_profiles(lookup_join(texts, top_words, ["language"], "left"))
    )
    profiles = profiles.withColumn("base_failed", base_failed)
    # Low-quality documents bias the initial references, so rebuild them from the documents kept by the first pass.
    evaluated = profiles.withColumn("kept", ~F.col("base_failed"))
    for _ in range(2):
        evaluated = _compare_to_references(
            profiles,
            scratch.save(_build_reference_profiles(evaluated.filter("kept"), rules)),
            rules,
        )
    return evaluated.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent words per ``language`` in the array column ``common``."""
    words = texts.select(
        "language.name", F.explode(extract_words(F.col("text"))).alias("word")
    )
    counts = words.groupBy("name", "word").count()
    rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy(null_safe_key("name").alias("language")).agg(
        sorted_words.alias("common")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.sqrt(
        F.abs(
            array_sum(
                F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2
        )
    )


def _compute_profiles(texts: DataFrame) -> DataFrame:
    """Compute the base counts and both histograms for each ``text``, using its language's ``common`` words."""
    words = F.col("words")
    remaining_chars = F.col("rest")
    word_chars = F.col("word_chars")
    # Most characters are whitespace or in the first class. Strip them so the other classes scan a much shorter string.
    prefiltered_text = F.regexp_replace("text", "[a-z ]+", "")
    stripped_text = F.regexp_replace(
        prefiltered_text, rf"[\s{CHARACTER_CLASSES[0]}]+", ""
    )
    tokenized = texts.withColumns(
        {"words": extract_words(F.col("text")), "rest": stripped_text}
    )
    features = tokenized.withColumns(
        {
            "word_chars": F.length(F.array_join(words, "")),
            "windows": _sorted_windows(words),
        }
    )

    counts = (
        F.size(words),
        word_chars,
        F.regexp_count(remaining_chars, F.lit(f"[{SYMBOLS}]")),
        let(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
            _count_duplicates,
        ),
        _words_in_repeated_windows(words, F.col("windows")),
    )
    other_class_counts = [
        F.regexp_count(remaining_chars, F.lit(f"[{char_class}]"))
        for char_class in CHARACTER_CLASSES[1:]
    ]
    return features.select(
        "doc_id",
        "language",
        *[
            count.cast("long").alias(name)
            for name, count in zip(BASE_COUNTS, counts, strict=True)
        ],
        _normalize_counts(
            F.array(word_chars - F.length(remaining_chars), *other_class_counts),
            word_chars,
        ).alias("characters"),
        _normalize_counts(
            _count_occurrences(words, F.coalesce("common", F.array())), F.size(words)
        ).alias("words"),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _sorted_windows(words: Column) -> Column:
    """Pack each trigram into a long (hash in the high bits, start index in the low) and sort to group equal hashes.

    This keeps duplicate detection near linear, even for the longest text.
    """

    def pack_trigram(word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, F.get(words, start + 1), F.get(words, start + 2)), 32
        ).bitwiseOR(start)

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
        )
    )


def _words_in_repeated_windows(words: Column, packed_trigrams: Column) -> Column:
    """Count the words in repeated trigrams. Only trigrams with a duplicate hash are re-sorted and compared by text."""

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(
                F.array(*[F.get(words, start + offset) for offset in range(3)]), " "
            ),
            start,
        )

    candidates = _filter_duplicate_prefixes(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    trigrams = F.sort_array(
        F.transform(candidates, unpack_trigram).cast(
            "array<struct<words: string, start: int>>"
        )
    )
    starts = let(
        trigrams,
        lambda ordered: _filter_duplicate_prefixes(
            ordered, lambda trigram: trigram["words"]
        ),
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def _filter_duplicate_prefixes(
    sorted_values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array whose prefix, as returned by ``get_prefix``, occurs more than once."""

    def has_duplicate(value: Column, index: Column) -> Column:
        return get_prefix(value).isin(
            *[get_prefix(F.get(sorted_values, index + offset)) for offset in (-1, 1)]
        )

    return F.filter(sorted_values, has_duplicate)


def _count_occurrences(words: Column, vocabulary: Column) -> Column:
    """Count occurrences of each ``vocabulary`` entry in ``words``. A length prefilter drops most other words."""

    def lookup_positions(max_bytes: Column) -> Column:
        candidates = F.filter(words, lambda word: F.octet_length(word) <= max_bytes)
        return F.array_remove(
            F.transform(candidates, lambda word: F.array_position(vocabulary, word)), 0
        )

    def count_positions(positions: Column) -> Column:
        return F.transform(
            vocabulary,
            lambda _, i: F.size(positions) - F.size(F.array_remove(positions, i + 1)),
        )

    return let(
        let(
            F.array_max(F.transform(vocabulary, lambda word: F.octet_length(word))),
            lookup_positions,
        ),
        count_positions,
    )


def _normalize_counts(counts: Column, total: Column) -> Column:
    """Convert counts to fractions of ``total`` and append a bin for the remainder. Return null if the total is 0."""

    def normalize(counts: Column, total: Column) -> Column:
        all_counts = F.array_append(
            counts.cast("array<double>"), total - array_sum(counts)
        )
        return F.when(total > 0, F.transform(all_counts, lambda count: count / total))

    return let(
        counts, lambda counts: let(total, lambda total: normalize(counts, total))
    )


def _build_reference_profiles(
    valid_profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Average the histograms per language, weighting documents equally regardless of length."""

    def mean_histogram(histogram_col: str, n_bins: int) -> Column:
        return F.array_compact(
            F.array(*[F.avg(F.get(histogram_col, i)) for i in range(n_bins)])
        )

    means = valid_profiles.groupBy("language").agg(
        F.count("words").alias("documents"),
        mean_histogram("characters", len(CHARACTER_CLASSES) + 1).alias(
            "usual_characters"
        ),
        mean_histogram("words", rules.common_words + 1).alias("usual_words"),
    )
    return means.filter(
        F.col("documents") >= max(rules.min_reference_documents, 1)
    ).drop("documents")


def _compare_to_references(
    profiles: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    def compute_distance(
        histogram_col: str, length_col: str, min_length: int
    ) -> Column:
        distance = jensen_shannon_distance(
            F.col(histogram_col), F.col(f"usual_{histogram_col}")
        )
        return F.when(F.col(length_col) >= min_length, F.round(distance, 6))

    def is_within_threshold(
        distance_col: str, threshold: float, histogram_col: str, length_col: str
    ) -> Column:
        expected_noise = F.try_divide(
            F.size(histogram_col) - 1, 8 * math.log(2) * F.col(length_col)
        )
        return F.coalesce(
            F.col(distance_col)
            <= F.sqrt(threshold**2 + rules.noise_allowance * expected_noise),
            F.lit(True),
        )

    with_distances = lookup_join(
        profiles, references, ["language"], "left"
    ).withColumns(
        {
            "character_distance": compute_distance(
                "characters", "word_chars", rules.min_judged_characters
            ),
            "word_distance": compute_distance(
                "words", "n_words", rules.min_judged_words
            ),
        }
    )
    return with_distances.withColumn(
        "kept",
        ~F.col("base_failed")
        & is_within_threshold(
            "character_distance",
            rules.max_character_distance,
            "characters",
            "word_chars",
        )
        & is_within_threshold(
            "word_distance", rules.max_word_distance, "words", "n_words"
        ),
    )
