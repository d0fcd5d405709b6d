"""Test repeated-passage removal against a brute-force n-gram count."""

import random
from collections import Counter

import duckdb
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
from tillbook.llm import queries
from tillbook.llm.substrings import remove_repeats


def brute_force_repeats(rows: list[tuple], width: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words_of(text)))
    expected = []
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        expected.append((doc_id, len(words), len(removed_indices), kept_text))
    return expected


def collect_results(result_df) -> list[tuple]:
    rows = result_df.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    return [(*row[:3], " ".join(words_of(row.kept_text))) for row in rows]


@pytest.mark.parametrize("crowd", [1, 4, 64])
def test_removal_near_length_threshold_matches_brute_force(spark, crowd):
    passage = words_of(generate_text("passage", 90))
    excerpts = [" ".join(passage[n:][: 30 + n % 9]) for n in range(50)]
    texts = [
        f"{generate_text(n, n)} {excerpt} {generate_text(-n, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        replace_random_words(generate_text("copied", 300), n % 5, n) for n in range(12)
    ]
    texts += [
        f"{generate_text(n, 5)} {generate_text(n // 2, 34 + n // 2 % 2)} end{n}"
        for n in range(100, 108)
    ]
    texts += [
        "la " * 35,
        "da " * 36,
        "a b c " * 500,
        f"{generate_text('own', 40)} x {generate_text('own', 40)}",
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(
        collect_results(remove_repeats(corpus(spark, rows), crowd=crowd)),
        brute_force_repeats(rows, 35),
    )


@pytest.mark.parametrize(
    "width, anchor, crowd", [(12, 4, 10**6), (12, 9, 8), (11, 11, 64)]
)
def test_two_word_vocabulary_matches_brute_force_despite_ties(
    spark, width, anchor, crowd
):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(40)]
    result_df = remove_repeats(corpus(spark, rows), width, anchor, crowd)
    assert_rows_equal(collect_results(result_df), brute_force_repeats(rows, width))


def test_edge_case_rows_with_salted_joins_and_small_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.tillbook.hotKeyRows", 2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = make_edge_case_rows() + [(n, generate_text("shared", 50)) for n in range(8)]
    result_df = remove_repeats(with_conflicting_columns(corpus(session, rows)))
    assert_rows_equal(
        collect_results(result_df.filter("seeds = 'mine' AND id_key = 'mine'")),
        brute_force_repeats(rows, 35),
    )


def test_reports_maximal_repeats_and_preserves_remaining_whitespace(spark):
    rows = [(1, "Keep\tthis. a b c d\nAnd  this. b c d"), (2, "a b  c")]
    assert_rows_equal(
        remove_repeats(corpus(spark, rows), min_words=3).select("repeats", "kept_text"),
        [([(2, 6), (8, 11)], "Keep\tthis. And  this. "), ([(0, 3)], "")],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).isEmpty()


def test_generated_corpus_repeats_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
