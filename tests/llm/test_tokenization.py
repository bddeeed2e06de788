"""Tests for the parallel-scan tokenizer against the sequential SentencePiece encoder."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.lattice import NO_PIECE, Lattice, find_best_states
from tallyhouse.llm.reports import token_report
from tallyhouse.llm.tokenization import decode, encode_documents
from tallyhouse.llm.vocabulary import load_vocabulary
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import create_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def sequential(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.serialized)


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return Lattice(vocabulary)


def generate_adversarial_texts(rng):
    """Return texts with long unbroken runs, where an early token determines much later ones."""
    return [
        *("a" * length for length in (63, 64, 65, 500, 501)),
        "-" * 333,
        "x" + " " * 200 + "y",
        "the" * 150,
        "".join(rng.choices("etaoinsr", k=2000)),
        "\N{GRINNING FACE}\U00020000語\n\0" * 60,
        "<s> </s> <unk> <0x41> " * 9,
        generate_text(rng, 300),
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab e-=\n"), max_size=6))
def test_best_paths_match_sequential_encoding(lattice, sequential, texts):
    normalized = list(map(sequential.normalize, texts))
    ids, offsets = lattice.best_paths(normalized, [NO_PIECE] * len(texts))
    assert [list(ids[a:b]) for a, b in pairwise(offsets)] == list(
        map(sequential.encode, texts)
    )


@pytest.mark.parametrize("count", range(1, 8))
def test_best_states_match_brute_force(count):
    rng = np.random.default_rng(count)
    sizes = rng.integers(1, 4, count + 1)
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]

    def score_path(path):
        return sum(matrix[step] for matrix, step in zip(matrices, pairwise(path)))

    assert tuple(find_best_states(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


@pytest.mark.parametrize(("chunk_chars", "with_giant"), [(64, False), (1 << 14, True)])
def test_chunked_encoding_matches_sequential_and_round_trips(
    spark, vocabulary, sequential, chance, chunk_chars, with_giant
):
    rows = [
        *generate_edge_case_rows(chance)[: None if with_giant else -1],
        *enumerate(generate_adversarial_texts(chance)),
    ]
    encoded = encode_documents(documents(spark, rows), vocabulary, chunk_chars)
    actual = encoded.select("doc_id", decode("ids", vocabulary), "ids").collect()
    assert Counter(
        (doc_id, text, repr(ids)) for doc_id, text, ids in actual
    ) == Counter(
        (doc_id, text, repr(None if text is None else sequential.encode(text)))
        for doc_id, text in rows
    )


def test_unigram_encoding_matches_viterbi_score(spark, vocabulary, chance, tmp_path):
    # Use synthetic scores that are multiples of 1/64 so floating-point sums are exact.
    model = ModelProto.FromString(vocabulary.serialized)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -chance.randrange(64, 640) / 64
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram = load_vocabulary(str(tmp_path / "unigram.model"))
    viterbi = SentencePieceProcessor(model_proto=unigram.serialized)
    texts = generate_adversarial_texts(chance)
    for row in encode_documents(
        documents(spark, list(enumerate(texts))), unigram, 64
    ).collect():
        text = texts[row.doc_id]
        assert viterbi.decode(row.ids) == text
        assert (
            unigram.scores[row.ids].sum() == unigram.scores[viterbi.encode(text)].sum()
        )


def test_decode_handles_control_pieces_invalid_bytes_and_nulls(
    spark, vocabulary, sequential
):
    word, space, invalid_byte = (
        sequential.piece_to_id(p) for p in ("▁the", "<0x20>", "<0xFF>")
    )
    id_lists = [
        [1, word, word, 2],
        [space, word],
        [word, invalid_byte],
        [0, word],
        [1],
        [],
    ]
    rows = [*enumerate(id_lists), (6, [None, word]), (7, None)]
    decoded = create_df(spark, "n int, ids array<int>", rows).select(
        "n", decode("ids", vocabulary)
    )
    expected = [*map(sequential.decode, id_lists[:-1]), "", "the", None]
    assert [text for _, text in sorted(decoded.collect())] == expected


def test_flags_texts_that_do_not_round_trip(spark, vocabulary):
    texts = {"a b": True, "a▁b": False, "a b" * 30: True, "a▁b" * 30: False, None: True}
    encoded = encode_documents(documents(spark, list(enumerate(texts))), vocabulary, 64)
    assert [row.round_trip for row in sorted(encoded.collect())] == list(texts.values())


def test_report_matches_sequential_encoding_on_sample_data(
    spark, sequential, sample_dir
):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    expected = {doc_id: sequential.encode(text) for doc_id, text in texts.items()}
    assert {row[0]: row[1:] for row in token_report(spark, sample_dir).collect()} == {
        doc_id: (len(ids), ids, True) for doc_id, ids in expected.items()
    }


def test_no_documents(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()
