"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillbook.llm import near_duplicates, queries
from tillbook.llm.bottom_k import SimilarityConfig, Tile, compute_shingle_sets
from tillbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_components


def brute_force_near_duplicates(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    width = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = []
    for _, text in rows:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(rows)))
    for a, b in combinations(labels, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = []
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        expected.append(
            (doc_id, len(shingles), min_id := min(ids, default=None), min_id == doc_id)
        )
    return expected


def make_near_duplicate_rows() -> list[tuple]:
    """Build clusters near the similarity threshold, a chain of edits and boilerplate documents."""
    texts = [
        replace_random_words(generate_text("cloud", 150), n % 7, n) for n in range(90)
    ]
    texts += [
        replace_random_words(generate_text("long cloud", 1500), 8 + n, n)
        for n in range(40)
    ]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(n, n)}" for n in range(1, 40)
    ]
    texts += [generate_text("chain", 200)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 3, step))
    texts += [
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        *(generate_text(n, 50) for n in range(100, 130)),
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity, block_documents",
    [
        (SimilarityConfig(3, 0.85), 512),
        (SimilarityConfig(3, 0.85), 6),
        (SimilarityConfig(sketch_size=48), 16),
    ],
    ids=["whole neighbourhoods", "small blocks", "small sketches"],
)
def test_components_match_brute_force(spark, similarity, block_documents):
    rows = make_near_duplicate_rows()
    actual_df = near_duplicate_components(
        corpus(spark, rows), similarity, block_documents
    )
    assert_rows_equal(actual_df, brute_force_near_duplicates(rows, similarity))


def test_edge_case_rows_with_salted_joins(spark, configure):
    configure(broadcastBytes=-1, hotKeyRows=5)
    rows = make_edge_case_rows() + [
        (n, replace_random_words(generate_text("no id", 60), n % 2, n))
        for n in range(30)
    ]
    actual_df = near_duplicate_components(with_conflicting_columns(corpus(spark, rows)))
    assert_rows_equal(actual_df, brute_force_near_duplicates(rows, SimilarityConfig()))


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix: str, word_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(word_count))

    texts = [
        make_numbered_text("a", 1002),
        make_numbered_text("a", 852),
        make_numbered_text("b", 1002),
        make_numbered_text("b", 851),
    ]
    actual_df = near_duplicate_components(
        corpus(spark, enumerate(texts)), SimilarityConfig(3, 0.85)
    )
    assert_rows_equal(
        actual_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_near_duplicate_tile_uses_linear_number_of_exact_comparisons(monkeypatch):
    shingle_sets = compute_shingle_sets(
        pa.array(
            [replace_random_words(generate_text(0, 400), 1, n) for n in range(200)]
        ),
        5,
    )
    calls, original_links = [], SimilarityConfig.links
    monkeypatch.setattr(
        SimilarityConfig,
        "links",
        lambda *args: calls.append(1) or original_links(*args),
    )
    tile = Tile(
        SimilarityConfig(),
        [[0]] * len(shingle_sets),
        list(map(len, shingle_sets)),
        shingle_sets,
    )
    assert not tile.components(np.ones(len(shingle_sets), bool), confirm=True).any()
    assert len(calls) == len(shingle_sets) - 1


def test_large_group_avoids_pairwise_block_comparison(spark, monkeypatch):
    # The excerpt has no unique shingles, so it becomes the hub, but is too short to match.
    text = generate_text("popular", 100)
    rows = [(0, " ".join(words_of(text)[:70]))]
    rows += [(n, f"{text} reader{n}") for n in range(1, 2000)]
    rows += [
        (n, f"{text} {' '.join(f'w{n}x{k}' for k in range(24))}")
        for n in range(2000, 2600)
    ]
    unmatched_counts = []
    build_tiles = near_duplicates._stray_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_stray_tiles",
        lambda *args: unmatched_counts.append(args[1].count()) or build_tiles(*args),
    )
    actual_df = near_duplicate_components(corpus(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(actual_df, [(n, 1 if 0 < n < 2000 else n) for n, _ in rows])
    assert sum(unmatched_counts) < 10


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(0, 200)
    expected = [(3, text), (4, None), (5, ""), (6, "again"), (None, "no id")]
    docs = corpus(
        spark,
        [(9, replace_random_words(text, 1, 0)), (None, text), (6, "again"), *expected],
    )
    assert_rows_equal(
        drop_near_duplicates(with_conflicting_columns(docs)),
        with_conflicting_columns(corpus(spark, expected)),
    )


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    sources_by_id = {1: "bac", 2: "cba", None: "acb"}
    rows = [
        (n, generate_text(n, 30), "aa", source)
        for n, sources in sources_by_id.items()
        for source in sources
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(corpus(spark, rows))
    )
    assert_rows_equal(
        deduplicated_df,
        with_conflicting_columns(
            corpus(spark, [row for row in rows if row[-1] == "a"])
        ),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_components(corpus(spark, [])).isEmpty()


def test_rejects_sketch_size_too_small_for_full_recall():
    with pytest.raises(ValueError, match="sketch_size"):
        SimilarityConfig(sketch_size=4)


def test_generated_corpus_groups_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)
