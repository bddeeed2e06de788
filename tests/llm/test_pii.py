"""Test PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import re
from collections import Counter

import pytest

from tallyhouse.llm.pii import find_pii, passes_luhn, passes_mod97, redact_pii
from tallyhouse.llm.reports import pii_report
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import to_multiset


def is_luhn_valid(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def extract_digits(match):
    return re.sub(r"\D", "", match)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
}


def build_reference_report(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def collect_findings(spark, texts):
    rows = sorted(find_pii(documents(spark, list(enumerate(texts)))).collect())
    for text, (_, findings) in zip(texts, rows):
        yield [(f.kind, text[f.start : f.end], f.score) for f in findings]


def test_base_findings_match_reference_regexes_on_random_text(spark, chance, tmp_path):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        " ",
        "-",
        "+1",
        "(",
        ")",
    ]
    fragments += [
        "\N{GRINNING FACE}",
        "4111 1111 1111 1111",
        "1.2.3",
        "5555",
        "\n",
        "x@y.z",
    ]
    texts = ["".join(chance.choices(fragments, k=25)) for _ in range(3000)]
    rows = [*generate_edge_case_rows(chance), *enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = pii_report(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in report) == Counter(
        (n, *build_reference_report(t)) for n, t in rows
    )
    assert all(sum(row[column] for row in report) > 100 for column in range(1, 5))
    assert all(row.spans.count(":") >= 2 * sum(row[1:5]) for row in report)


def test_checksums():
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97(
        "GB82WEST12345698765433"
    )


def test_detects_extended_pii_types_using_validators_and_context(spark):
    cases = {
        "pay BE71 0961 2345 6769 NOW": [("iban", "BE71 0961 2345 6769", 0.8)],
        "pay BE71 0961 2345 6760": [],
        "Amex: 378282246310005": [("card", "378282246310005", 0.6)],
        "just 378282246310005": [],
        "Amex: 378282246310006": [],
        "card 4111 1111 1111 1111 12/29": [("card", "4111 1111 1111 1111", 0.7)],
        "cvv 738 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 0.7)],
        # All 19 digits together pass the Luhn check, so the base rule matches them as one card.
        "cvv 737 4111-1111-1111-1111": [("card", "737 4111-1111-1111-1111", 1.0)],
        "card 4111 1111 1111 1112 12/29": [],
        "rows 4111 1111 1111 1111 1111": [],
        "from 2001:db8::8a2e:370:7334.": [("ip", "2001:db8::8a2e:370:7334", 0.6)],
        "client [FE80::1]:443": [("ip", "FE80::1", 0.9)],
        "at 2024:12:30 in std::deque": [],
        "call (555) 555-0134": [("phone", "(555) 555-0134", 0.6)],
        "call about invoice 555-555-0134": [],
        "call +1 (555) 555-0134": [("phone", "+1 (555) 555-0134", 0.9)],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN 000-45-6789": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
    }
    assert dict(zip(cases, collect_findings(spark, cases))) == cases


@pytest.mark.parametrize("run", ["a", "7", "7 ", "7.", "a@", "2001:"])
def test_scans_long_repetitive_input_in_linear_time(spark, run):
    (findings,) = collect_findings(spark, [run * 100_000 + "9999, x@y.test, 1.2.3.4"])
    assert [text for _, text, _ in findings[-2:]] == ["x@y.test", "1.2.3.4"]


def test_redacts_overlapping_spans_once_and_preserves_other_data(spark, chance):
    edge_cases = generate_edge_case_rows(chance)
    pii_text = "é 10.0.0.1@mail.test, or 4111-1111-1111-1111."
    redacted_df = redact_pii(documents(spark, [*edge_cases, (1, pii_text)]))
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, [*edge_cases, (1, "é <EMAIL>, or <CARD>.")])
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert find_pii(docs_df).isEmpty() and redact_pii(docs_df).isEmpty()
