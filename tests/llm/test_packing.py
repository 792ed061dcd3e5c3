import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterproof.llm import jobs, packing
from meterproof.llm.byte_bpe import load_vocabulary, encode_text, vocabulary_path
from meterproof.llm.packing import PackingConfig, Piece
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    collect_sorted,
    read_stored_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t'sé東🙂.\xa0\x85\u2003\x1c",
    "\n\n",
    " \xa0",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def check_packed_lengths(pieces, key_col: str, offset_col: str) -> dict:
    """Assert that each key's pieces are contiguous from 0 and return the total length per key."""
    total_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == total_lengths[piece[key_col]]
        total_lengths[piece[key_col]] += piece.length
    return total_lengths


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_token_ids_match_tokenizers_library(vocabulary, plain_ids, fragments):
    assert encode_text(vocabulary, "".join(fragments)) == plain_ids("".join(fragments))


def test_long_whitespace_run_round_trips(vocabulary):
    text = "a" + " " * 1_500_000 + "b"
    assert vocabulary.decode(encode_text(vocabulary, text)) == text


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(vocabulary_path("word_bpe_49k.json"))


def test_job_packs_every_token_once_with_minimal_padding(spark, sample_dir, plain_ids):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in texts
    }
    pieces = jobs.packing_plan(spark, sample_dir).collect()
    assert check_packed_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        assert doc_tokens == len(ids_by_doc[doc_id])
    seq_lengths = check_packed_lengths(pieces, "sequence_id", "offset")
    assert all(
        seq_lengths[piece.sequence_id] <= piece.context <= 2048 for piece in pieces
    )
    assert (
        len({p.sequence_id for p in pieces if seq_lengths[p.sequence_id] < p.context})
        <= 1
    )


def test_shorter_tiers_backfill_longer_tiers_before_packing_remainder():
    windows = packing.pack_tiers([19, 6, 2, 3, 1, 5], [4, 8])
    assert windows[8] == [
        [Piece(8, 0, 0)],
        [Piece(8, 0, 8)],
        [Piece(6, 1, 0), Piece(2, 2, 0)],
        [Piece(5, 5, 0), Piece(3, 3, 0)],
    ]
    assert windows[4] == [[Piece(3, 0, 16), Piece(1, 4, 0)]]


@given(st.lists(st.integers(1, 70), max_size=40))
def test_packs_every_token_once_and_pads_at_most_one_window(lengths):
    windows_by_tier = packing.pack_tiers(lengths, [4, 16, 32])
    windows = [
        (tier, window)
        for tier, tier_windows in windows_by_tier.items()
        for window in tier_windows
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    tokens = [
        (p.doc, p.start + n)
        for _, window in windows
        for p in window
        for n in range(p.length)
    ]
    assert sorted(tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]


def test_each_step_balances_load_across_devices():
    lengths = np.random.default_rng(1).integers(1, 256, 4000).tolist()
    windows = packing.pack_tiers(lengths, [256])[256]
    for step in list(packing.balance_steps(windows, per_device=4, devices=8))[:-1]:
        costs = np.zeros(8)
        for device, window in step:
            costs[device] += sum(piece.length**2 for piece in window)
        assert len(step) == 32 and costs.max() <= 1.1 * costs.mean()


def test_pooled_packing_is_independent_of_input_partitioning(spark, vocabulary):
    docs_df = documents(
        spark, [(n, " ".join(generate_words(n, n % 90))) for n in range(300)]
    )
    config = PackingConfig(tiers=(32, 128), devices=2)
    plans = [
        packing.pack_documents(docs_df.repartition(n), vocabulary, config, 20_000)
        for n in (1, 7)
    ]
    assert collect_sorted(plans[0]) == collect_sorted(plans[1])
    pieces = plans[0].collect()
    assert max(check_packed_lengths(pieces, "sequence_id", "offset").values()) == 128
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    assert len({(p.step_id, p.context) for p in pieces}) == len(
        {p.step_id for p in pieces}
    )


def test_handles_edge_case_rows(odd_docs, vocabulary, plain_ids):
    pieces = packing.pack_documents(odd_docs, vocabulary).collect()
    actual = (
        (piece.doc_id, piece.start + n, int(token))
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    )
    expected = (
        (n, *indexed_token)
        for n, text in EDGE_CASE_ROWS
        for indexed_token in enumerate([*plain_ids(text), 1])
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_empty_input(no_docs, vocabulary):
    assert packing.pack_documents(no_docs, vocabulary).isEmpty()


def test_rejects_tiers_that_are_not_multiples():
    with pytest.raises(ValueError, match="multiple"):
        PackingConfig(tiers=(300, 512))
