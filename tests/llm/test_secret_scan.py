"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, digits

import pytest

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.reports import secret_report
from tallyhouse.llm.secret_scan import (
    find_secrets,
    build_training_samples,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import to_multiset, create_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
RANDOM_KEY = "q7Zp0Xw9Kd3LmV8sTb2RjY6h"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        build_training_samples(read_documents(spark, sample_dir), 150)
    )


def build_reference_report(text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in findings)
    digest = hashlib.sha256(
        ",".join(label for *_, label in findings).encode()
    ).hexdigest()
    return counts[0], counts[1], counts[2], digest


def test_rule_findings_match_reference_regexes_on_random_fragments(
    spark, chance, tmp_path
):
    fragments = [
        "Token",
        "API_KEY=",
        "passwd:",
        "to\N{KELVIN SIGN}en=",
        "ſecret=",
        "=",
        '"',
        " ",
    ]
    fragments += [
        "AKIA",
        "AKIA",
        "QWERTY7",
        "0123456789",
        "abcdef",
        "é",
        "\N{GRINNING FACE}",
        ".",
    ]
    texts = ["".join(chance.choices(fragments, k=25)) for _ in range(3000)]
    rows = [*generate_edge_case_rows(chance)[:-1], *enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = secret_report(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in report) == Counter(
        (n, *build_reference_report(t)) for n, t in rows
    )
    assert all(sum(row[column] for row in report) > 100 for column in range(1, 4))
    assert all(row.spans.count(":") >= 2 * sum(row[1:4]) for row in report)


@pytest.mark.parametrize(
    "alphabet",
    [ascii_letters + digits + "+/", digits + "ABCDEF", ascii_lowercase + "234567"],
    ids=["base64", "hex", "base32"],
)
def test_model_flags_unseen_random_keys(model, chance, alphabet):
    keys = ["".join(chance.choices(alphabet, k=32)).encode() for _ in range(1000)]
    assert (model.score(keys) >= model.min_ratio).mean() > 0.97


def test_model_does_not_flag_words_or_identifiers(spark, model, sample_dir):
    benign_text = (
        "internationalization getElementsByTagName MAXIMUM_RETRY_COUNT read_parquet_metadata "
        "/usr/share/documentation state-of-the-art-results AbstractSingletonProxyFactoryBean "
        "Donaudampfschifffahrtsgesellschaft -------------------- 2025-09-16/2025-10-14"
    )
    assert (
        find_secrets(documents(spark, [(1, benign_text)]), model).first().findings == []
    )
    docs = read_documents(spark, sample_dir)
    texts = dict(docs.select("doc_id", "text").collect())
    for doc_id, findings in find_secrets(docs, model).collect():
        assert all(re.search("[0-9]", texts[doc_id][f.start : f.end]) for f in findings)


def test_redaction_masks_only_rule_and_model_findings(spark, model, chance):
    edge_rows = generate_edge_case_rows(chance)
    raw = f"é\N{GRINNING FACE} {RANDOM_KEY}, token = {RANDOM_KEY} and {'0af3' * 4}."
    redacted = redact_secrets(documents(spark, [*edge_rows, (1, raw)]), model)
    expected = "é\N{GRINNING FACE} <RANDOM>, <ASSIGN> and <HEX>."
    assert to_multiset(redacted) == to_multiset(
        documents(spark, [*edge_rows, (1, expected)])
    )


def test_model_trained_on_single_class_flags_nothing(spark):
    samples = [("word", False), (None, True), ("", True), ("x9", None)]
    model = train_randomness_model(
        create_df(spark, "sample string, is_random boolean", samples)
    )
    assert (
        find_secrets(documents(spark, [(1, RANDOM_KEY)]), model).first().findings == []
    )


def test_no_documents(spark):
    docs = documents(spark, [])
    assert find_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    ).isEmpty()
