"""Test the pipeline end to end with one injected case per stage. The email address is synthetic."""

from collections import Counter

import corpus_pipeline
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.tokenization import decode
from tallyhouse.llm.vocabulary import load_vocabulary
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_input_folder(spark, folder, rows, items):
    docs_df = documents(spark, [(*row, None, None, None) for row in rows], SCHEMA)
    docs_df.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = create_df(spark, "item_id bigint, text string", items)
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, chance, tmp_path):
    original = generate_text(chance, 200)
    item = generate_text(chance, 15)
    email_body = generate_text(chance, 30)
    edge_cases = generate_edge_case_rows(chance)
    clean_rows = [
        *{row for row in edge_cases if len(row[1] or "") > 100},
        (1, original),
    ]
    injected_rows = [
        (2, "buy now " * 30),
        (3, replace_random_words(chance, original, 1)),
        (4, f"{generate_text(chance, 40)} {item}"),
        (5, f"{email_body} ann@mail.test"),
    ]
    folder = write_input_folder(
        spark, tmp_path, [*edge_cases, (1, original), *injected_rows], [(1, item)]
    )

    docs_df = read_documents(spark, folder)
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == expected_dtypes
        remaining_injected = docs_df.where("doc_id BETWEEN 2 AND 5").collect()
        ids_by_stage.append(sorted(row.doc_id for row in remaining_injected))
    assert ids_by_stage == [[3, 4, 5], [4, 5], [5], [5]]
    assert docs_df.where("n_chars IS DISTINCT FROM length(text)").isEmpty()

    decoded_df = tokenize(spark, docs_df, folder).select(
        "doc_id", decode("ids", load_vocabulary())
    )
    assert to_multiset(decoded_df) == Counter(
        [*clean_rows, (5, f"{email_body} <EMAIL>")]
    )


def test_empty_input(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [], []))
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "ids", "round_trip"]
        and encoded_df.isEmpty()
    )
