"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import label_model, pii
from tallyhouse.llm.queries import personal_data
from tests.llm.support import EDGE_CASE_DOCUMENTS, sort_rows, prose, read_input_rows
from tests.support import executed_plan


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}

EDGE_CASE_TEXTS = [
    "🙂é a@b.c_d@e.f a@b@c.d x@y. .@-.- a@b.c..d",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000000001.2.3.4 99999999999999999999.1.1.1 ١.2.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 1 4111111111111111, 4111  1111 1111 1111",
    "+1 (202) 555-0143. +12345678 +1234567890123456 +4222222222222 +1.2.3.44.555.6@a.b",
]

PII_EXAMPLES = {
    "Write to jo.x [at] example [dot] org today": (
        "spelled_email",
        "jo.x [at] example [dot] org",
    ),
    "Please call (202) 555-0143 soon": ("local_phone", "(202) 555-0143"),
    "from host 2001:db8::8a2e:370:7334 again": ("ipv6", "2001:db8::8a2e:370:7334"),
    "SSN: 219-09-9999": ("ssn", "219-09-9999"),
    "IBAN DE89 3704 0044 0532 0130 00 please": ("iban", "DE89 3704 0044 0532 0130 00"),
    'token = "9f86d081884c7d659a2feaa0c55ad015"': (
        "secret",
        "9f86d081884c7d659a2feaa0c55ad015",
    ),
    "log in with password=hunter22 now": ("password", "hunter22"),
    "was born on 1984-02-29 in town": ("birth_date", "1984-02-29"),
    "lives at 12 Maple Street now": ("street_address", "12 Maple Street"),
    "ask Dr. Mary Smith about it": ("name", "Mary Smith"),
    "Dear Zorblat Quuxly, hello": ("name", "Zorblat Quuxly"),
}

NON_PII_TEXTS = [
    "released on 2020-01-31 under the General Public License",
    "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b fixes it at 12:30:45",
    "order 202-555-0143 for Blue Widgets, 1990-1995, or part 000-12-3456",
    "IBAN DE00 3704 0044 0532 0130 00",
]


def find_reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in matches
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_high_confidence_spans_match_reference_rules(documents):
    rows = [
        (doc_id, f"{text} z@example.org")
        for doc_id, text in EDGE_CASE_DOCUMENTS[:-1]
        if text
    ]
    rows += [(3, None), (4, ""), *enumerate(EDGE_CASE_TEXTS, start=100)]
    results = pii.detect_pii(documents(*rows)).collect()
    actual = [
        (
            row.doc_id,
            [span[:3] for span in row.spans if span.kind in pii.HIGH_CONFIDENCE_KINDS],
        )
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_reference_spans(text or "")) for doc_id, text in rows
    )


def test_handles_long_character_runs_and_many_matches(documents):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "+" + "1 " * 100_000,
        "a@" + "b." * 100_000,
        "a@b.c " * 20_000,
    ]
    results = pii.detect_pii(documents(*enumerate(texts))).orderBy("doc_id").collect()
    assert [len(row.spans) for row in results] == [0, 0, 0, 1, 20_000]
    assert results[-1].spans[-1][:3] == ("email", 119_994, 119_999)


def test_classifier_detects_pii_without_false_positives(documents):
    texts = [*PII_EXAMPLES, *NON_PII_TEXTS, prose(1)]
    results = pii.detect_pii(documents(*enumerate(texts))).orderBy("doc_id").collect()
    spans = [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, results)
    ]
    assert spans == [
        [PII_EXAMPLES[text]] if text in PII_EXAMPLES else [] for text in texts
    ]


def test_label_model_estimates_reliabilities_from_vote_agreement():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.7, 0.55])
    labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    estimated = label_model.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.02)


def test_redaction_merges_overlapping_spans(table):
    spans = [
        {"kind": kind, "start": start, "end": end}
        for kind, start, end in [("b", 7, 8), ("a", 1, 4), ("c", 3, 6)]
    ]
    df = table(
        "text string, spans array<struct<kind: string, start: long, end: long>>",
        ("é12345 7 z", spans),
    )
    assert (
        df.select(pii.redact(F.col("text"), F.col("spans"))).first()[0] == "é<a> <b> z"
    )


def test_supplied_documents_match_reference_rules(spark, supplied):
    texts = dict(read_input_rows(supplied, "documents", "doc_id", "text"))
    results = personal_data(spark, supplied).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        spans = find_reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_labeling_uses_no_python_udfs_and_empty_input_returns_no_rows(documents):
    assert not re.search(
        "Python|Pandas|Arrow",
        executed_plan(pii.label_candidates(documents((1, "a")).repartition(2))),
    )
    assert pii.detect_pii(documents()).isEmpty()
