"""All addresses, numbers and credentials in these tests are synthetic or published example values."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from demandcast.llm import jobs
from demandcast.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    assert_keeps_other_columns,
    count_by_value,
    documents,
    sha256,
    table,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    doubled = [
        (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in extract_digits(text)[-2::-2]
    ]
    return (
        14 <= len(extract_digits(text)) <= 19
        and (sum(doubled) + sum(extract_digits(text)[::-2])) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans(spark, texts):
    return [
        row.personal_data
        for row in find_personal_data(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_personal_data_report_matches_reference(spark, small_data):
    expected = Counter()
    for doc_id, text in table(small_data, "documents", "doc_id", "text"):
        spans = plain_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected[
            doc_id,
            *counts,
            sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
        ] += 1
    assert (
        count_by_value(jobs.personal_data_report(spark, small_data).drop("spans"))
        == expected
    )


def test_dense_and_adjacent_spans_match_reference_in_any_context(spark):
    rng = Random(0)
    fragments = [*"0123459..--++@@  _a🙂(", "a@b.c", "1.2.3.4", "0007", "256"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010", " version "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    detected = [
        [tuple(span[:3]) for span in spans if span.kind in REFERENCE_DETECTORS]
        for spans in find_spans(spark, texts)
    ]
    assert detected == list(map(plain_spans, texts))
    assert {span[0] for spans in detected for span in spans} == set(REFERENCE_DETECTORS)


def test_validates_matches_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay GB83 WEST 1234 5698 7654 32": [],
        "4111111111111111 12 2030": [("issuer_card", "4111111111111111")],
        "4111111111111112": [],
        "call 202-555-0143": [("local_phone", "202-555-0143")],
        "item 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "mine is 078-05-1120": [("ssn", "078-05-1120")],
        "order 078-05-1120": [],
        "ssn 666-05-1120": [],
        "routing 123456780": [("routing_number", "123456780")],
        "routing 123456781": [],
        "at 2001:db8::8a2e:370:7334.": [("ipv6", "2001:db8::8a2e:370:7334")],
        "token = 9f8e7d6c5b4a39281706abcd": [("secret", "9f8e7d6c5b4a39281706abcd")],
        "see 9f8e7d6c5b4a39281706abcd": [],
    }
    detected = zip(cases, find_spans(spark, cases))
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in detected
    } == cases


def test_context_adjusts_confidence_score(spark):
    scores = [
        spans[0].score
        for spans in find_spans(
            spark, ["version 10.0.0.1", "10.0.0.1", "server 10.0.0.1"]
        )
    ]
    assert 0.5 <= scores[0] < scores[1] < scores[2] <= 1


def test_scans_long_repetitive_input_in_linear_time(spark):
    texts = [
        f"{fragment * 300_000} @ a@b.cd 1.2.3.4"
        for fragment in ("a", "1", "1 ", "+1", "1.", "a@", "AB12")
    ]
    assert all(
        [span.kind for span in spans[-2:]] == ["email", "ip"]
        for spans in find_spans(spark, texts)
    )


def test_redaction(spark):
    docs = documents(spark, ["🙂 ann@10.0.0.1 or +1 202 555 0143.", "nothing", None])
    assert count_by_value(redact_personal_data(docs), "text") == Counter(
        zip(["🙂 <EMAIL> or <PHONE>.", "nothing", None])
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = find_personal_data(odd_docs)
    assert [row.personal_data for row in result.collect()] == [[]] * odd_docs.count()
    assert_keeps_other_columns(result)
    assert count_by_value(redact_personal_data(odd_docs)) == count_by_value(odd_docs)
    assert find_personal_data(no_docs).isEmpty()
