"""Test tree-based packing against linear first-fit, and packed pieces against source tokens."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import packing, queries
from tillbook.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path


@given(st.lists(st.integers(1, 20)))
def test_tree_packing_matches_linear_first_fit(sizes):
    bins = []
    for size in sorted(sizes, reverse=True):
        if not (
            candidate_bins := [
                bin_items for bin_items in bins if sum(bin_items) + size <= 20
            ]
        ):
            bins.append([])
        (candidate_bins or bins[-1:])[0].append(size)
    packed = packing.first_fit_decreasing(sizes, 20)
    assert [[piece.length for piece in sequence.pieces] for sequence in packed] == bins


@given(st.lists(st.integers(1, 50)), st.integers(0, 4))
def test_fill_gaps_preserves_tokens_and_leaves_at_most_one_underfilled_sequence(
    sizes, max_gap
):
    filled = packing.fill_gaps(packing.first_fit_decreasing(sizes, 20), 20, max_gap)
    tokens = [
        (doc, start + n)
        for seq in filled
        for doc, start, length in seq.pieces
        for n in range(length)
    ]
    assert sorted(tokens) == [
        (doc, n) for doc, size in enumerate(sizes) for n in range(size)
    ]
    assert all(0 < sequence.length <= 20 for sequence in filled)
    assert sum(sequence.length < 20 - max_gap for sequence in filled) <= 1


def check_sequence_lengths(pieces) -> list[int]:
    """Assert that pieces are non-empty and contiguous, and return each sequence's token count."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


def test_edge_case_rows_pack_each_token_exactly_once(spark, plain_ids):
    rows = make_edge_case_rows() + [(7, "the same row")] * 3000
    docs = with_conflicting_columns(corpus(spark, rows))
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(), 256, group_bytes=5000
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist(), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, len(plain_ids(text)) + 1, position, token)
        for doc_id, text in rows
        for position, token in enumerate([*plain_ids(text), 0])
    )
    assert max(check_sequence_lengths(pieces)) == 256


def test_duplicate_rows_do_not_skew_packing_groups(spark):
    rows = [(n, generate_text(n, 20)) for n in range(1000)] + [
        (None, generate_text("copied", 20))
    ] * 1000
    pieces, reordered_pieces = (
        packing.pack_documents(
            docs, get_tokenizer_path(), 256, group_bytes=20_000
        ).collect()
        for docs in (corpus(spark, rows), corpus(spark, rows[::-1]).repartition(5))
    )
    assert_rows_equal(pieces, reordered_pieces)
    group_sizes = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert group_sizes.total() == len(rows)
    assert max(group_sizes.values()) < 2 * len(rows) / len(group_sizes)


def test_packing_without_gap_filling_is_partition_independent_and_keeps_short_documents_intact(
    spark,
):
    docs = corpus(spark, [(n, generate_text(n, 5 + n % 30)) for n in range(200)])
    baseline_df, repartitioned_df = (
        packing.pack_documents(
            df, get_tokenizer_path(), 256, max_gap=None, group_bytes=5000
        )
        for df in (docs, docs.repartition(5))
    )
    assert_rows_equal(baseline_df, repartitioned_df)
    assert baseline_df.count() == 200


@pytest.mark.parametrize("text, tokens, padded", [("a b c", 4, 4), ("a b c d", 5, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, plain_ids, text, tokens, padded
):
    pieces = packing.pack_documents(
        corpus(spark, [(1, text)]), get_tokenizer_path(), 16
    )
    sequence = packing.assemble_sequences(pieces, 16, pad_id=9).first()
    assert (sequence.n_tokens, sequence.offsets) == (tokens, [0])
    assert (
        np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        == [*plain_ids(text), 0, *[9] * 16][:padded]
    )


def test_empty_corpus_returns_no_pieces(spark):
    assert packing.pack_documents(corpus(spark, []), get_tokenizer_path()).isEmpty()


def test_generated_corpus_packs_with_high_utilisation(
    spark, data_dir, generated, plain_ids
):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.array([*plain_ids(generated[piece.doc_id]["text"]), 0], TOKEN_ID_DTYPE)
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        n: len(plain_ids(row["text"])) + 1 for n, row in generated.items()
    }
    lengths = check_sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.995 * 1024
