"""All URLs in these tests are synthetic."""

from tallyhouse.llm.plain_sql import URL_RULE_MATCHES_SQL
from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.url_filter import Rule, Vocabulary, filter_urls
from tests.llm.support import fetch_sql_rows
from tests.support import rows_of

PAGES_SCHEMA = "page_id bigint, url string"

RULE_CASES = {
    "http://A.COM/": ("a.com", "/", "com/", "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://porn.a.com/x": ("porn.a.com", "/x", "com/", "allow"),
    "https://example.com/en/1?x=/#y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "https://É.net/ES/": ("É.net", "/ES/", None, "allow"),
    "https://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "x://net/fr/\n://b.com/": ("net", "/fr/\n://b.com/", "net/fr/", "block"),
    "a://b?c://d.net/es/": ("b", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

TERM_CASES = {
    "http://a.org/XXX": "block",
    "http://a.org/%70orn2": "block",
    "http://free-bets.example.org/": "block",
    "http://a.org/" + "a/" * 200_000 + "?cheap=pills": "block",
    "http://a.org/free/cash/bonus/promo": "block",
    "http://a.org/free-track": "allow",
    "http://casino.example.org/casino/casino": "allow",
    "http://essex.example.org/specialist/alphabets": "allow",
}


def test_longest_matching_rule_takes_precedence(cluttered):
    result = filter_urls(cluttered(PAGES_SCHEMA, *enumerate(RULE_CASES)), URL_RULES)
    assert [row[1:5] for row in rows_of(result)] == list(RULE_CASES.values())


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(cluttered):
    result = filter_urls(cluttered(PAGES_SCHEMA, *enumerate(TERM_CASES)))
    assert rows_of(result.select("page_id", "verdict")) == list(
        enumerate(TERM_CASES.values())
    )


def test_handles_tied_rules_duplicate_rows_and_empty_inputs(cluttered):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "A.org", "/")]
    result = filter_urls(
        cluttered(PAGES_SCHEMA, *[(None, "http://a.org/")] * 2),
        rules,
        Vocabulary([], {}),
    )
    assert rows_of(result.select("page_id", "verdict")) == [(None, "block")] * 2
    assert filter_urls(cluttered(PAGES_SCHEMA), rules).isEmpty()


def test_supplied_pages_match_reference_sql(spark, supplied):
    result = url_verdicts(spark, supplied).select("page_id", "host", "path", "rule")
    assert rows_of(result) == fetch_sql_rows(URL_RULE_MATCHES_SQL, supplied)
