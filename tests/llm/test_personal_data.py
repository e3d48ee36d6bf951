"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellframe.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tests.llm.samples import edge_case_rows, collect_row_counts


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


CORE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@..+- ()a_10é😀٣",
    "255",
    "256",
    "1.2",
    "0007",
    "4111 1111",
    "11111111",
    "b.c",
    "@x.y",
    "+1 23",
]


def find_core_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in CORE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


@settings(max_examples=4000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_core_pii_spans_match_reference_regexes(text):
    assert [
        span for span in find_spans(text) if span[0] in CORE_PII_PATTERNS
    ] == find_core_pii_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("see ftp://anna:pw12@host/x", [("credentials", "anna:pw12")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("SSN 123-45-6789, ssn 000-45-6789", [("ssn", "123-45-6789")]),
        ("Account number: 12-345678.", [("account", "12-345678")]),
        ('token = "a1b2c3d4e5" is a token 1234abcd', [("secret", "a1b2c3d4e5")]),
        ("password=Tr0ub4dor&3xyz! next", [("secret", "Tr0ub4dor&3xyz!")]),
        (
            "password: p@ssw0rd123\napiKey: abcd1234efgh",
            [("secret", "p@ssw0rd123"), ("secret", "abcd1234efgh")],
        ),
        ("accessToken=#aaa1.bbb2.ccc3", [("secret", "#aaa1.bbb2.ccc3")]),
        (r'{"SeCrEt": "two \"2\" words", "n": 1}', [("secret", r"two \"2\" words")]),
        (
            "X-Api-Key: 'never4closed and more, subtoken=abcd1234",
            [("secret", "never4closed")],
        ),
        ("Tel. (020) 555-0100, hotel 5550100", [("local_phone", "(020) 555-0100")]),
        ("She lives at 12 Old Mill Road now", [("address", "12 Old Mill Road")]),
        ("http://example.org:80/a, version 1.2.3, the account of 1999", []),
    ],
)
def test_detects_additional_pii_types_from_context(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit, ending",
    [("1", ".1.1.1"), ("a@", ""), ("+1", ""), ("a", "@"), ("999.", ""), ("token=", "")],
)
def test_long_runs_of_anchors_produce_no_spans(unit, ending):
    assert find_spans(unit * 100_000 + ending) == []


def test_detects_pii_in_edge_case_rows_and_at_end_of_long_text(documents):
    rows = [(i, text and text + " 😀 a@b.co") for i, text in edge_case_rows()]
    actual = Counter(
        (row.doc_id, *map(tuple, row.spans))
        for row in find_personal_data(documents(rows)).collect()
    )
    assert actual == Counter((i, *find_core_pii_spans(text or "")) for i, text in rows)
    assert find_personal_data(documents([])).count() == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(documents):
    corpus_df = documents(
        [
            (1, "é 1.2.3.4@b.co or +1 (555) 555-0100."),
            (2, None),
            (3, ""),
            (4, "Clean, 42."),
        ]
    )
    redacted_df = redact_personal_data(corpus_df)
    assert redacted_df.columns == corpus_df.columns
    expected = [(1, "é <EMAIL> or <PHONE>."), (2, None), (3, ""), (4, "Clean, 42.")]
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(expected)
