"""Test language identification on held-out documents, and its filters against exact sets."""

import zlib

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.language import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tallyhouse.llm.reports import language_report
from tests.llm.corpora import documents, generate_edge_case_rows

SCHEMA = "doc_id bigint, text string, lang string"


def predict_languages(spark, filters, texts):
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), filters
    )
    return [(lang, score) for _, lang, score in sorted(predictions_df.collect())]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_documents(spark, sample_dir).select("doc_id", "lang").collect())
    report = language_report(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in report)


def test_training_excludes_held_out_and_unlabelled_documents(spark, tmp_path):
    held_out = [n for n in range(20) if zlib.crc32(str(n).encode()) % 4 == 2]
    rows = [
        (n, "zzz yyy", "held") if n in held_out else (n, "aaa bbb", "seen")
        for n in range(20)
    ]
    docs_df = documents(spark, [*rows, (None, "qqq", None)], SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in language_report(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_supports_multiple_bit_slices_and_scores_full_text(spark, chance):
    alphabets = {
        f"l{n:02d}": [chr(0x4E00 + 70 * n + i) for i in range(6)] for n in range(19)
    }

    def sample_text(lang, size):
        return "".join(chance.choices([*alphabets[lang], " "], k=size))

    filters = train_language_filters(
        documents(
            spark, [(0, sample_text(lang, 3000), lang) for lang in alphabets], SCHEMA
        )
    )
    mixed_text = sample_text("l00", 200_000) + sample_text("l18", 300_000)
    predictions = predict_languages(
        spark, filters, [*(sample_text(lang, 30) for lang in alphabets), mixed_text]
    )
    assert [lang for lang, _ in predictions] == [*alphabets, "l18"]


def test_corrects_for_false_positives_of_saturated_filter(spark, chance):
    sparse = train_language_filters(
        documents(spark, [(0, "abab baba abab", "a")], SCHEMA)
    )
    noise = (np.random.default_rng(1).random(sparse.slices.shape) < 0.9).astype(
        np.uint8
    ) << 1
    filters = LanguageFilters(
        ["a", "full"], sparse.slices | noise, np.array([0, 0.9**3])
    )
    text = "abab baba " * 300 + "".join(chance.choices("cdefghijklmnop", k=7000))
    ((lang, score),) = predict_languages(spark, filters, [text])
    assert (lang, score) == ("a", pytest.approx(0.3, abs=0.01))


def test_handles_edge_case_rows_and_ties(spark, chance):
    labelled = [
        (1, "same words", "b"),
        (1, "same words", "a"),
        (2, None, "c"),
        (3, "12", "d"),
    ]
    filters = train_language_filters(documents(spark, labelled, SCHEMA))
    assert predict_languages(
        spark, filters, ["SAME words", "q", None, "", "12 \N{EURO SIGN}!"]
    ) == [
        ("a", 1.0),
        ("a", 0.0),
        *[("und", 0.0)] * 3,
    ]
    edge_cases = generate_edge_case_rows(chance)
    assert identify_languages(documents(spark, edge_cases), filters).count() == len(
        edge_cases
    )


def test_empty_input(spark):
    docs_df = documents(spark, [], SCHEMA)
    filters = train_language_filters(docs_df)
    assert identify_languages(docs_df, filters).isEmpty()
    assert predict_languages(spark, filters, ["word"]) == [("und", 0.0)]
