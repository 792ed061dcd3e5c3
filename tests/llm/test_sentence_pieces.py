import struct

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterproof.llm import jobs, sentence_pieces
from meterproof.llm.byte_bpe import vocabulary_path
from meterproof.llm.piece_lattice import Lattice
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted,
    read_stored_rows,
    table,
)

WORDS = st.text("abc", min_size=1, max_size=8)


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(library):
    return sentence_pieces.PieceModel(library.serialized_model_proto())


def spaced(piece: str) -> bytes:
    return f"{piece} ".encode()


def encode_to_ids(model: sentence_pieces.PieceModel, text: str) -> list[int]:
    word_ids, (words,) = model.encode_words([text])
    return (
        memoryview(b"".join(word_ids.take(words.values).to_pylist())).cast("i").tolist()
    )


def build_unigram_model_proto(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model as protobuf. Each piece has a text, score and type."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    return b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )
        for piece, score, piece_type in pieces
    )


def enumerate_segmentations(word: str, pieces):
    if not word:
        yield ()
    for n in range(1, len(word) + 1):
        if n == 1 or word[:n] in pieces:
            yield from (
                (word[:n], *rest) for rest in enumerate_segmentations(word[n:], pieces)
            )


@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.floats(-9, -1)),
    st.sets(WORDS),
)
def test_unigram_segmentation_matches_brute_force_optimum(scores, words):
    def score_path(path):
        return sum(scores.get(piece, -20) for piece in path)

    paths = Lattice(scores, False, -20, spaced).segment(sorted(words))
    for word, encoded_path in zip(sorted(words), paths, strict=True):
        path = encoded_path.decode().split()
        assert "".join(path) == word
        assert score_path(path) == pytest.approx(
            max(map(score_path, enumerate_segmentations(word, scores)))
        )


def test_shared_prefix_is_scored_once():
    lattice = Lattice({"a": -1.5, "ab": -2.5}, False, -20, spaced)
    calls = []
    original_best_ending = lattice._best_ending
    lattice._best_ending = lambda *args: calls.append(args) or original_best_ending(
        *args
    )
    list(lattice.segment(["abab", "ababa", "ababb", "b"]))
    assert len(calls) == len({"a", "ab", "aba", "abab", "ababa", "ababb", "b"})


@settings(deadline=None, max_examples=500)
@given(
    st.text("ethsa .\n\t-=é▁梦🙂\x00", max_size=50)
    | st.text(" a", max_size=60)
    | st.text()
)
@example("thes" * 100_000)
def test_bpe_token_ids_match_sentencepiece(model, library, text):
    assert encode_to_ids(model, text) == library.encode(text)


@settings(deadline=None)
@given(st.text("abcx ", max_size=40))
def test_unigram_token_ids_match_sentencepiece(text):
    pieces = ["▁", "a", "b", "c", "▁a", "ab", "bc", "▁ca", "abc", "cab"]
    proto = build_unigram_model_proto(
        {piece: -((2 + 3 * n) ** 0.5) for n, piece in enumerate(pieces)}
    )
    expected = SentencePieceProcessor(model_proto=proto).encode(text)
    assert encode_to_ids(sentence_pieces.PieceModel(proto), text) == expected


def test_job_matches_sentencepiece_and_round_trips(spark, sample_dir, library):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = sort_rows((doc_id, library.encode(text), True) for doc_id, text in texts)
    assert collect_sorted(jobs.piece_ids(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip(odd_docs, model_path):
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(odd_docs, model_path), model_path
    )
    assert collect_sorted(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_flags_text_containing_word_boundary_marker(spark, model_path):
    encoded_df = sentence_pieces.encode(
        documents(spark, [(1, "a▁b"), (2, "a b")]), model_path
    )
    assert collect_sorted(encoded_df, "doc_id", "round_trips") == [
        (1, False),
        (2, True),
    ]


def test_decodes_edge_case_token_ids(spark, model_path, library):
    word_id, invalid_byte_id = library.piece_to_id(["▁the", "<0xFF>"])
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, invalid_byte_id],
        [word_id, None],
        [word_id, 10**6],
    ]
    encoded_df = table(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
    texts = [
        text
        for _, text in collect_sorted(sentence_pieces.decode(encoded_df, model_path))
    ]
    assert texts == ["", "", "the", "the�", *[library.decode([word_id, 0])] * 2]


def test_handles_empty_input(no_docs, model_path):
    assert sentence_pieces.decode(
        sentence_pieces.encode(no_docs, model_path), model_path
    ).isEmpty()
