"""Test the PII parsers against reference regular expressions. All identifiers are synthetic."""

import random
import re

from tableferry.llm import jobs
from tableferry.llm.personal_data import find_personal_data
from tests.llm.support import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, sha256
from tests.support import assert_rows, get_physical_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(n) <= 255 for n in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@...--  ++()aZ_%é😀٣\n0011259",
    "255",
    "256",
    "4111",
    "1111 ",
    "1.2.",
    "a.b",
    "x@y",
]


def find_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_span_boundaries_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(8000)]
    expected = [(doc_id, find_pii_spans(text)) for doc_id, text in enumerate(texts)]
    assert {span[0] for _, spans in expected for span in spans} == set(PII_RULES)
    result = find_personal_data(documents(spark, enumerate(texts)))
    regex_spans_expr = f"filter(spans, span -> span.kind IN {tuple(PII_RULES)})"
    assert_rows(result.selectExpr("doc_id", regex_spans_expr), expected)


def test_detects_additional_pii_from_prefixes_and_context_keywords(spark):
    cases = {
        "IBAN: GB82 WEST 1234 5698 7654 32 is mine": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "IBAN GB83WEST12345698765432": [],
        "😀 Account no. 12-345678.": [("account", "12-345678")],
        "on account of 2 hotel 5550100 accountants": [],
        "tel:555-0100, SSN 000-12-3456": [("tel", "555-0100"), ("ssn", "000-12-3456")],
        'auth_token = "made-up-0123"; the password is long': [
            ("secret", "made-up-0123")
        ],
        "ask @some_one, not @2030": [("handle", "@some_one")],
        "https://a.example/docs or https://a.example/~kim.": [
            ("url", "https://a.example/~kim")
        ],
        "ftp://k:pw@a.example": [
            ("url", "ftp://k:pw@a.example"),
            ("email", "pw@a.example"),
        ],
    }
    texts = list(cases)
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    actual = {
        texts[n]: [(s.kind, texts[n][s.start : s.end]) for s in spans]
        for n, spans in rows
    }
    assert actual == cases


def test_handles_edge_case_rows_and_adversarial_texts(spark):
    adversarial_texts = [
        "1" * 100_000,
        "a" * 100_000 + "@",
        "@" * 50_000,
        "token." * 20_000,
        "+1 " * 30_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(adversarial_texts, 10)]
    email_row = (8, f"{VERY_LONG_TEXT} kim@example.org")
    expected = [
        (8, [("email", len(VERY_LONG_TEXT) + 1, len(email_row[1]))]),
        *((i, []) for i, _ in rows),
    ]
    assert_rows(find_personal_data(documents(spark, [*rows, email_row])), expected)
    assert_rows(find_personal_data(documents(spark, [])), [])


def test_job_counts_and_lists_spans_in_single_scan(spark, corpus_dir, corpus):
    report = jobs.personal_data_report(spark, corpus_dir)
    plan = get_physical_plan(report)
    assert "Exchange" not in plan and plan.count("over_slices") == 1
    rows = report.collect()
    assert len(rows) == len(corpus) and any("secret:" in row.spans for row in rows)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = find_pii_spans(corpus[doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        assert digest == sha256(",".join(span_strings)) and set(span_strings) <= set(
            reported_spans.split(",")
        )
