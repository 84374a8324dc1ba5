"""Tests for PII detection against reference regexes. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from tests.compare import rows_of
from tests.llm.samples import (
    read_column_by_id,
    get_corpus_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tilth.llm import queries
from tilth.llm.pii import PiiScanner, find_pii, redact_pii


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_regex_matches(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_scanner_matches_reference_regexes_on_fuzzed_text():
    rng = random.Random(1)
    scanner = PiiScanner(PATTERNS)
    match_counts = Counter()
    fragments = [
        *"@@..  --+(é٣\n🌱",
        "a",
        "b.C",
        "1",
        "1.2",
        "00255",
        "256.",
        "4111 1111",
        "11111111",
        "+49 ",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert scanner.spans(text.encode()) == find_regex_matches(text), text
        match_counts.update(kind for kind, _, _ in find_regex_matches(text))
    assert min(match_counts[kind] for kind in PATTERNS) > 20


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("see ftp://anna:pa55@host/x", [("login", "anna:pa55")]),
        ("mailto:a@b.org.", [("email", "a@b.org")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 AND more",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("Social Security number is 078-05-1120.", [("ssn", "078-05-1120")]),
        ("Account no. 12345678", [("account", "12345678")]),
        ("Telephone: (555) 010-9999, later", [("local_phone", "(555) 010-9999")]),
        (
            "lives at 221B Old Baker Street, London",
            [("address", "221B Old Baker Street")],
        ),
        ('authToken = "ab12cd34ef"', [("secret", "ab12cd34ef")]),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        ("ssn 666-05-1120, account 2024, saxophone 5550109999", []),
        ("a token ab12cd34ef and password: required", []),
        ("https://example.org:8080/a and 3 cars on the road, 12 Main Streets", []),
    ],
)
def test_detects_pii_from_context_keywords_and_uri_schemes(text, found):
    assert [
        (kind, text[start:end])
        for kind, start, end in PiiScanner().spans(text.encode())
    ] == found


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "@", "+1", "token=", "://", "iban ", " Road", "ssn-"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    start_time = time.process_time()
    PiiScanner().spans(unit.encode() * 50_000)
    assert time.process_time() - start_time < 10


def test_preserves_edge_case_rows_and_scans_long_text_without_truncation(spark):
    long_text = generate_text(1, 100_000)
    pii_rows = [
        (20, f"{long_text} é +1 555 010 9999"),
        (20, "\U0001f331 10.0.0.1@b.org, 10.0.0.2"),
    ]
    redacted_rows = [(20, f"{long_text} é [PHONE]"), (20, "\U0001f331 [EMAIL], [IP]")]
    docs, expected_df = (
        with_conflicting_columns(documents(spark, make_edge_case_rows() + rows))
        for rows in (pii_rows, redacted_rows)
    )
    assert rows_of(redact_pii(docs)) == rows_of(expected_df)
    actual_spans = [
        list(map(tuple, row.spans)) for row in find_pii(docs).select("spans").collect()
    ]
    assert actual_spans == [[]] * len(make_edge_case_rows()) + [
        find_regex_matches(text) for _, text in pii_rows
    ]


def test_empty_table(spark):
    assert (
        find_pii(documents(spark, [])).collect()
        == redact_pii(documents(spark, [])).collect()
        == []
    )


def test_personal_data_query_matches_reference_regexes(spark):
    texts = read_column_by_id(get_corpus_dir(), "documents", "text")
    rows = queries.personal_data(spark, get_corpus_dir()).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = find_regex_matches(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)
