"""Test wavelet-matrix shards: lossless round trips, and lookups against the raw token ID array."""

import io
import zlib

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.token_shards import TokenShards, write_token_shards
from tillbook.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from tillbook.llm.wavelet import BLOCK_BITS, Shard, serialize_shard


def generate_skewed_ids(length: int, max_id: int) -> np.ndarray:
    return (np.random.default_rng(length).zipf(1.3, length) % (max_id + 1)).astype(
        TOKEN_ID_DTYPE
    )


@pytest.mark.parametrize("length", [1, 9, BLOCK_BITS, 2 * BLOCK_BITS + 3])
@pytest.mark.parametrize("largest", [0, 1, 255, 256, 200_000])
def test_access_count_and_occurrences_match_source_array(length, largest):
    ids = generate_skewed_ids(length, largest)
    shard = Shard(io.BytesIO(serialize_shard(ids, [None], np.array([0, length]))))
    assert np.array_equal(shard.tokens(), ids)
    assert np.array_equal(shard.access(np.arange(length)[::-7]), ids[::-7])
    for token in {0, 1, 2, int(ids.max()), int(ids[-1]), largest + 1}:
        assert shard.count(token) == np.count_nonzero(ids == token)
        assert np.array_equal(shard.occurrences(token), np.flatnonzero(ids == token))


def test_shard_is_compressed_and_lookup_avoids_full_scan():
    class CountingBytesIO(io.BytesIO):
        consumed = 0

        def read(self, size):
            self.consumed += size
            return super().read(size)

    ids = generate_skewed_ids(32 * BLOCK_BITS, 4000)
    file = CountingBytesIO(serialize_shard(ids, [1], np.array([0, len(ids)])))
    assert Shard(file).access(np.array([123_456])) == ids[123_456]
    assert 10 * file.consumed < len(file.getvalue()) < 1.2 * len(ids)


def test_edge_case_rows_round_trip_in_order_and_support_lookups(
    spark, tmp_path, plain_ids
):
    rows = [(n, generate_text(n, 40)) for n in range(60, 0, -1)] + make_edge_case_rows()
    path = tmp_path / "a corpus"
    docs = with_conflicting_columns(corpus(spark, rows))
    write_token_shards(docs, str(path), get_tokenizer_path(), shard_tokens=1000)
    (path / "shards" / "left-by-a-lost-task.wave").write_bytes(b"half a file")
    shards = TokenShards(spark, str(path))
    assert shards.manifest.count() > 3

    stored_rows = shards.documents().orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, bytes(row.ids)) for row in stored_rows],
        [
            (doc_id, np.array([*plain_ids(text), 2], TOKEN_ID_DTYPE).tobytes())
            for doc_id, text in rows
        ],
    )
    non_null_doc_ids = [row.doc_id for row in stored_rows[2:]]
    assert non_null_doc_ids == sorted(non_null_doc_ids)
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]

    ids = np.frombuffer(b"".join(row.ids for row in stored_rows), TOKEN_ID_DTYPE)
    tokens = [2, 13, 10**6]
    assert_rows_equal(
        shards.counts(tokens),
        [(token, (ids == token).sum().item()) for token in tokens],
    )
    assert_rows_equal(
        shards.occurrences(2),
        [
            (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1)
            for row in stored_rows
        ],
    )
    valid_positions = [0, 999, 1500, len(ids) - 1]
    positions_df = spark.createDataFrame(
        [(p,) for p in [*valid_positions, 0, -1, len(ids), None]], "position long"
    )
    assert_rows_equal(
        shards.tokens_at(positions_df),
        [(position, ids[position].item()) for position in valid_positions],
    )


def test_empty_corpus_is_readable_and_overwrite_is_rejected(spark, tmp_path):
    empty_df = corpus(spark, [])
    assert (
        write_token_shards(empty_df, str(tmp_path), get_tokenizer_path())
        .documents()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_shards(empty_df, str(tmp_path), get_tokenizer_path())


def test_generated_corpus_round_trips(spark, data_dir, generated, plain_ids):
    expected, start = [], 0
    for doc_id in sorted(generated):
        ids = np.array([*plain_ids(generated[doc_id]["text"]), 2], TOKEN_ID_DTYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.stored_tokens(spark, data_dir), expected)
