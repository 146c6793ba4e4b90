"""Allow or block pages by URL, using explicit rules first and then a weighted vocabulary.

The vocabulary is matched with one Aho-Corasick automaton per task, so its size has little effect on the time per URL.
There is no shuffle, so skew across hosts does not affect performance.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Terms that are sufficient on their own to flag an adult, gambling, drug or piracy site.
STRICT_TERMS = """
camgirl camgirls cialis hentai keygen levitra onlinecasino porn porno pornography sexcam sportsbook viagra warez xxx
""".split()
# Terms that are much more common on those sites, ad sites and link farms than elsewhere.
STRONG_TERMS = (
    "ads adult bet bets betting casino casinos crack erotic escort escorts gambling jackpot lottery nude nudes payday "
    "pharma pills poker replica roulette sex sexy slots spam torrent"
).split()
# Common words that only matter in combination with other terms.
WEAK_TERMS = "bonus cash cheap click dating discount farm free hot loans prize promo track tracker webcam win x".split()


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for pages on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it matches any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_weight: float = 1.4


DEFAULT_VOCABULARY = Vocabulary(
    STRICT_TERMS, dict.fromkeys(STRONG_TERMS, 1.0) | dict.fromkeys(WEAK_TERMS, 0.4)
)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule``, ``verdict`` and matched terms for each row of ``page_id`` and ``url``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    continues to the next ``?`` or ``#``. The longest matching rule applies; ties go to the longer host, then to
    ``block``. If no rule matches, the vocabulary determines the verdict. Terms are matched case-insensitively against
    the full percent-decoded URL and must not be adjacent to a letter, so "sex" does not match "essex".

    Each input row produces one output row, including duplicates and rows with null ids. A URL that is null or lacks
    ``://`` has an empty host and path. Null URLs are allowed.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        F.col("page_id").cast("long"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        url.alias("url"),
    )
    matched = parsed_urls.mapInArrow(
        partial(_match_terms, vocabulary=vocabulary),
        "page_id long, host string, path string, n_strict int, n_soft int, soft_weight double, terms array<string>",
    )
    meets_threshold = (F.col("n_soft") >= vocabulary.min_soft_terms) & (
        F.col("soft_weight") >= vocabulary.min_weight
    )
    vocabulary_verdict = F.when(
        (F.col("n_strict") > 0) | meets_threshold, "block"
    ).otherwise("allow")
    return matched.withColumn("best", _best_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", vocabulary_verdict).alias("verdict"),
        "n_strict",
        "n_soft",
        "soft_weight",
        "terms",
    )


def _best_rule(rules: Sequence[Rule]) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = F.array(
        *[
            F.struct(F.lit(rule.verdict), F.lit(rule.host.lower()), F.lit(rule.path))
            for rule in ranked
        ]
    )

    def matches_url(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.col("path").startswith(rule["path"])

    return F.get(
        F.filter(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def _match_terms(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {
        term.lower(): weight
        for term, weight in vocabulary.soft.items()
        if term.lower() not in strict_terms
    }
    automaton = ahocorasick.Automaton()
    for term in strict_terms | soft_weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()
    for batch in batches:
        matched_terms = [
            _find_terms(url, automaton) for url in batch["url"].to_pylist()
        ]
        matched_weights = [
            [soft_weights[term] for term in terms if term in soft_weights]
            for terms in matched_terms
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("page_id", "host", "path")},
                "n_strict": pa.array(
                    [len(strict_terms.intersection(terms)) for terms in matched_terms],
                    pa.int32(),
                ),
                "n_soft": pa.array(
                    [len(weights) for weights in matched_weights], pa.int32()
                ),
                "soft_weight": pa.array(
                    [round(sum(weights), 9) for weights in matched_weights],
                    pa.float64(),
                ),
                "terms": pa.array(matched_terms, pa.list_(pa.string())),
            }
        )


def _find_terms(url: str, automaton: ahocorasick.Automaton) -> list[str]:
    """Return the distinct terms that occur in a URL with no adjacent letter on either side."""
    padded = f" {unquote(url).lower()} "
    hits = automaton.iter(padded) if len(automaton) else ()
    return sorted(
        {
            term
            for end, term in hits
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
    )
