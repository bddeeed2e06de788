"""Test quality metrics against plain Python, and host blocking against hand-computed results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map

from tallyhouse.llm import quality
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.quality import (
    QUALITY_METRICS,
    assess_quality,
    drop_low_quality,
    fit_beta_prior,
    extract_host,
)
from tallyhouse.llm.reports import quality_report
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import to_multiset, create_df

SCHEMA = "doc_id bigint, text string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        len(lines),
    )


def test_metrics_match_python_reference(spark, chance):
    long_words = ["x" * 8, "x" * 9, "x" * 16, "x" * 17, "x" * 16 + "y", "x" * 8 + "\0"]
    edge_case_texts = [
        "a a a a a a",
        "a b c d e",
        "a b c d e",
        "one\none\r\none\n\n \n \none",
        "#<a>|*$%&\x0b\x0c\x1c\N{NEXT LINE}z",
        " ".join(f"{word} 1 2 3 4" for word in long_words),
        *("".join(chance.choices(["a ", "b ", "\n", "é "], k=60)) for _ in range(40)),
    ]
    rows = [
        (*row, "s")
        for row in [*generate_edge_case_rows(chance), *enumerate(edge_case_texts)]
    ]
    assessed_df = assess_quality(documents(spark, rows, SCHEMA))
    assert to_multiset(assessed_df, "doc_id", *QUALITY_METRICS) == Counter(
        (n, *compute_reference_metrics(t)) for n, t, _ in rows
    )


def test_report_computes_metrics_and_keeps_high_quality_documents(spark, sample_dir):
    report = {row.doc_id: row for row in quality_report(spark, sample_dir).collect()}
    for doc in read_documents(spark, sample_dir).collect():
        n_words, *other_metrics, n_repeated, _ = compute_reference_metrics(doc.text)
        base_failed = n_words < 10 or 100 * n_repeated > 20 * n_words
        assert report[doc.doc_id][1:7] == (
            n_words,
            *other_metrics,
            n_repeated,
            base_failed,
        )
        assert not (base_failed and report[doc.doc_id].kept)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    confusion_matrix = Counter(
        (label.quality, report[label.doc_id].kept) for label in labels
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_blocks_only_hosts_with_enough_failing_documents(spark, chance):
    counts_by_source = {f"https://site{n}.test/page": (n % 4, 20) for n in range(30)}
    counts_by_source |= {
        "http://WWW.farm.test:80/x?y": (85, 15),
        "small.test": (2, 1),
        None: (9, 1),
    }
    rows = [
        (None, text, source)
        for source, (n_bad, n_good) in counts_by_source.items()
        for text in ["junk"] * n_bad
        + [generate_text(chance, 10) for _ in range(n_good)]
    ]
    docs_df = documents(spark, rows, SCHEMA)
    assessed_df = assess_quality(docs_df)
    assert set(to_multiset(assessed_df.where("host_blocked"), "host")) == {
        ("farm.test",)
    }
    assert (
        0.1 < assessed_df.where("host = 'small.test'").first().host_failure_rate < 0.5
    )
    expected_df = docs_df.where(
        "text != 'junk' AND (source IS NULL OR source NOT LIKE '%farm%')"
    )
    assert to_multiset(drop_low_quality(docs_df)) == to_multiset(expected_df)
    assert assessed_df.where("kept").count() == expected_df.count()


def test_salts_skewed_hosts_without_changing_results(
    cluster_like_spark, chance, monkeypatch
):
    monkeypatch.setattr(quality, "_LARGEST_BLOCKED_HOSTS", 1)
    counts_by_source = {f"site{n}.test": (0, 3) for n in range(20)}
    counts_by_source |= {
        "hot.test": (5, 200),
        None: (5, 100),
        "farm.test": (90, 10),
        "barn.test": (45, 5),
    }
    good_text = generate_text(chance, 10)
    rows = [
        (None, text, source)
        for source, (n_bad, n_good) in counts_by_source.items()
        for text in ["junk"] * n_bad + [good_text] * n_good
    ]
    expected = [
        row
        for row in rows
        if row[1] == good_text and row[2] not in ("farm.test", "barn.test")
    ]
    docs_df = documents(cluster_like_spark, rows, SCHEMA).withColumn(
        "tags", create_map()
    )

    assessed_df = assess_quality(docs_df)
    assert "_salt" in assessed_df._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(assessed_df, "host") == Counter((source,) for *_, source in rows)
    assert to_multiset(assessed_df.where("kept"), "host") == Counter(
        (source,) for *_, source in expected
    )

    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text", "source") == Counter(expected)


def test_thresholds_are_inclusive(spark, chance):
    phrase = generate_text(chance, 5)
    texts = [
        generate_text(chance, 10),
        generate_text(chance, 9),
        f"{phrase} {generate_text(chance, 40)} {phrase}",
        f"{phrase} {generate_text(chance, 39)} {phrase}",
        generate_text(chance, 20) + "##",
        generate_text(chance, 20) + "###",
    ]
    docs_df = documents(
        spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA
    )
    assert sorted(row.doc_id for row in drop_low_quality(docs_df).collect()) == [
        0,
        2,
        4,
    ]


def test_recovers_beta_prior_despite_large_outlier_host(spark, chance):
    sizes = [chance.choice([2, 10, 100]) for _ in range(5000)]
    hosts = [
        (size, chance.binomialvariate(size, chance.betavariate(2, 8))) for size in sizes
    ]
    counts_df = create_df(
        spark, "n_docs bigint, n_failed bigint", [*hosts, (10**9, 10**9)]
    )
    assert fit_beta_prior(counts_df) == pytest.approx((2, 8), rel=0.15)


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    hosts = {
        "https://u:p@A.test:8/b@c": "a.test",
        "src1": "src1",
        "//x": None,
        "[::1]:80": "[::1]",
    }
    origins_df = create_df(spark, "origin string", list(zip(hosts)))
    assert (
        dict(origins_df.select("origin", extract_host(col("origin"))).collect())
        == hosts
    )


def test_empty_input(spark):
    docs_df = documents(spark, [], SCHEMA)
    assert assess_quality(docs_df).isEmpty() and drop_low_quality(docs_df).isEmpty()
