"""Tests for contamination retrieval against brute-force scoring. Items and leaks are synthetic."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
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
from tillbook.llm import decontamination, queries
from tillbook.llm.bm25 import BM25Index
from tillbook.llm.words import Words, hash_ngrams

ITEMS = [
    (n, generate_text(f"question {n}", 30), generate_text(f"answer {n}", 12))
    for n in range(40)
]
ITEMS += [(40, generate_text("essay", 500), "yes"), (41, "Who wrote Zorblat?", None)]
ITEMS += [
    (None, generate_text("unnamed", 20), ""),
    (42, None, None),
    (43, "?!", ""),
    ITEMS[0],
]


def create_items_df(spark, rows=ITEMS):
    return spark.createDataFrame(rows, "item_id long, question string, answer string")


@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.7, 1.0])
@pytest.mark.parametrize("size", [1, 30, 300])
def test_search_matches_brute_force_scoring(size, threshold):
    rng = np.random.default_rng(size)
    entries = np.repeat(np.arange(size), rng.integers(1, 25, size))
    index = BM25Index(entries, (rng.zipf(1.2, len(entries)) % 400).astype(np.uint64))
    weights = np.zeros((len(index.vocabulary), size))
    weights[index.term, index.entry] = index.weight
    query_term_mask = rng.random((120, len(weights))) < np.linspace(0, 1, 120)[:, None]
    scores = query_term_mask @ weights
    expected = [
        (*pair, scores[*pair])
        for pair in np.argwhere(scores >= threshold - 1e-9).tolist()
    ]
    hits = index.search(*np.tile(np.nonzero(query_term_mask), 2), threshold)
    assert expected
    assert_rows_equal(zip(*(column.tolist() for column in hits)), expected)


def test_weights_are_bm25_scores_normalized_per_entry():
    index = BM25Index(np.array([0, 0, 0, 1]), np.array([7, 7, 8, 8], np.uint64))
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_score = np.log(2) * 2 * 2.2 / (2 + length_norm)
    common_score = np.log(1.2) * 2.2 / (1 + length_norm)
    assert index.weight == pytest.approx(
        [
            rare_score / (rare_score + common_score),
            common_score / (rare_score + common_score),
            1,
        ]
    )


@pytest.mark.parametrize(
    "index_bytes", [2**22, 6000], ids=["one index", "three blocks"]
)
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_bytes):
    def get_item_text(item_id: int) -> str:
        return " ".join(ITEMS[item_id][1:])

    leaks = [
        (0, f"{generate_text(n, n)} {get_item_text(0)} {generate_text(-n, 140 - n)}")
        for n in range(1, 140, 3)
    ]
    leaks += [
        (1, get_item_text(1).upper().replace(" ", " ,\n ")),
        (2, f"{generate_text('a', 90)} {ITEMS[2][1]} {generate_text('b', 90)}"),
        (3, replace_random_words(get_item_text(3), 2, 0)),
        (4, f"{generate_text('long', 100_000)} {get_item_text(4)}"),
        (40, f"{generate_text('c', 33)} {get_item_text(40)}"),
        (
            40,
            f"{generate_text('d', 70)} {' '.join(words_of(get_item_text(40))[100:160])}",
        ),
        (41, "So who wrote zorblat, then?"),
        (None, generate_text("unnamed", 20)),
    ]
    clean_texts = [
        " ".join(sorted(words_of(get_item_text(5)))),
        " ".join(words_of(get_item_text(6))[:7]),
        "Who wrote?",
    ]
    docs = corpus(
        spark,
        [*enumerate([text for _, text in leaks] + clean_texts), *make_edge_case_rows()],
    )
    matches_df = decontamination.find_contamination(
        docs, create_items_df(spark), index_bytes=index_bytes
    )
    rows = matches_df.select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(n, item_id) for n, (item_id, _) in enumerate(leaks)],
    )
    overlaps = {row.item_id: row[2:] for row in rows}
    assert [overlaps[item_id] for item_id in (1, 2, 41)] == [
        (1.0, 1.0),
        (1.0, 0.0),
        (1.0, None),
    ]


def test_index_retains_terms_common_to_all_entries():
    words = np.arange(1200, dtype=np.uint64).reshape(200, 6)
    words[:, 0] = 0
    index = BM25Index(np.repeat(np.arange(200), 6), words.ravel())
    assert len(index.entry) == words.size


@pytest.mark.parametrize("length", [8, 30])
def test_detects_question_shared_by_one_third_of_items(spark, length):
    shared_question = generate_text("shared", length)
    items = [
        (
            n,
            generate_text(n, length) if n % 3 else shared_question,
            " ".join(f"rare{n}x{k}" for k in range(5)),
        )
        for n in range(200)
    ]
    docs = corpus(
        spark,
        [
            (1, f"{generate_text('a', 90)} {shared_question} {generate_text('b', 90)}"),
            (2, generate_text("c", 200)),
        ],
    )
    matches_df = decontamination.find_contamination(docs, create_items_df(spark, items))
    assert_rows_equal(
        matches_df.select(
            "doc_id", "item_id", "question_overlap", matches_df.score > 0
        ),
        [(1, n, 1.0, True) for n in range(0, 200, 3)],
    )


def test_detects_and_scores_every_twenty_word_excerpt(spark):
    items = [
        (length, generate_text(f"long {length}", length), "")
        for length in (59, 64, 128, 500)
    ]
    excerpts = [
        (length, " ".join(words_of(text)[start : start + 20]))
        for length, text, _ in items
        for start in range(length - 19)
    ]
    texts = [
        f"{generate_text(n, n % 130)} {text} {generate_text(-n, 40)}"
        for n, (_, text) in enumerate(excerpts)
    ]
    docs = corpus(spark, enumerate(texts))
    items_df = create_items_df(spark, ITEMS + items)
    matches, unpruned_matches = (
        decontamination.find_contamination(docs, items_df, criteria).collect()
        for criteria in (
            decontamination.ContaminationCriteria(),
            decontamination.ContaminationCriteria(min_score=1e-6),
        )
    )
    assert_rows_equal(
        [(row.doc_id, row.item_id) for row in matches],
        [(n, item_id) for n, (item_id, _) in enumerate(excerpts)],
    )
    assert (
        0
        < min(row.score for row in matches)
        < decontamination.ContaminationCriteria.min_score
    )
    assert_rows_equal(matches, unpruned_matches)


def test_matches_and_scores_are_independent_of_block_size(spark):
    excerpts = [
        " ".join(words_of(f"{ITEMS[n][1]} {ITEMS[n][2]}")[n % 35 :]) for n in range(40)
    ]
    docs = corpus(
        spark,
        [(n, f"{generate_text(n, 50)} {text}") for n, text in enumerate(excerpts)],
    )
    single_block_matches, multi_block_matches = (
        decontamination.find_contamination(
            docs, create_items_df(spark), index_bytes=size
        ).collect()
        for size in (2**22, 4000)
    )
    assert len(single_block_matches) > 25
    assert_rows_equal(multi_block_matches, single_block_matches)


def test_blocks_are_indexed_on_executors_and_searched_in_one_pass(
    spark, monkeypatch, capsys
):
    docs = corpus(spark, [(n, ITEMS[n][1]) for n in range(41)])
    with monkeypatch.context() as patch:
        for method_name in ("toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(docs),
                method_name,
                lambda *_: pytest.fail("the items were gathered"),
            )
        matches_df = decontamination.find_contamination(
            docs, create_items_df(spark), index_bytes=4000
        )
    matches_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"), [(n, n) for n in range(41)]
    )


def test_items_without_words_match_nothing(spark):
    docs = corpus(spark, [(1, "some text"), (2, "?!")])
    items = [(1, None, None), (2, "?!", "")]
    assert decontamination.find_contamination(
        docs, create_items_df(spark, items)
    ).isEmpty()


def test_flags_and_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (1008, ITEMS[7][1]),
        (None, ITEMS[8][1]),
        *[(5, f"{ITEMS[9][1]} {ITEMS[0][1]}")] * 2,
    ]
    docs = with_conflicting_columns(
        corpus(spark, make_edge_case_rows() + contaminated_rows)
    )
    items_df = with_conflicting_columns(create_items_df(spark))
    clean_df = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    assert_rows_equal(decontamination.drop_contaminated(docs, items_df), clean_df)
    assert_rows_equal(
        decontamination.flag_contamination(docs, items_df)[
            "doc_id", "contaminated", "item_ids"
        ],
        [(doc_id, False, []) for doc_id, _ in make_edge_case_rows()]
        + [(1008, True, [7]), (None, True, [8]), *[(5, True, [0, 9])] * 2],
    )


def test_empty_tables_return_no_matches(spark):
    assert decontamination.flag_contamination(
        corpus(spark, []), create_items_df(spark)
    ).isEmpty()
    docs = corpus(spark, [(1, "some text")])
    assert_rows_equal(
        decontamination.drop_contaminated(docs, create_items_df(spark, [])), docs
    )


def test_splits_plain_text_items_at_last_question_mark_or_midpoint(spark):
    texts = ["Why? Why not? Because.", " a b\nc ", None]
    items_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    )
    assert_rows_equal(
        decontamination.to_question_answer_pairs(items_df),
        [(0, "Why? Why not?", " Because."), (1, "a b", "c"), (2, "", "")],
    )


def test_flags_generated_documents_containing_benchmark_items(
    spark, data_dir, generated
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    ngrams = [
        " ".join(words[start : start + 8])
        for words in map(words_of, items)
        for start in range(len(words) - 7)
    ]
    result_rows = queries.contaminated_documents(spark, data_dir).collect()
    assert len(result_rows) == len(generated) and any(
        row.contaminated for row in result_rows
    )
    for row in result_rows:
        text = generated[row.doc_id]["text"]
        if row.contaminated:
            assert any(map(" ".join(words_of(text)).__contains__, ngrams))
        else:
            assert not any(item in text for item in items)


def build_benchmark_index(items, criteria=decontamination.ContaminationCriteria()):
    table = pa.table(list(map(list, zip(*items))), ["item_id", "question", "answer"])
    return decontamination._BenchmarkIndex(table, None, criteria)


def test_verifies_only_retrieved_candidates(monkeypatch):
    index = build_benchmark_index(ITEMS[:40])
    criteria = decontamination.ContaminationCriteria()
    words = Words.normalised(
        pa.array([ITEMS[3][1], " ".join(words_of(ITEMS[4][1])[:5])])
    )
    assert list(index.retrieve(words)) == [(0, 3)]
    assert [
        match[:2] for match in decontamination._find_matches(index, criteria, words)
    ] == [(0, 3)]
    monkeypatch.setattr(BM25Index, "search", lambda *_: (np.zeros(0, int),) * 3)
    assert not list(decontamination._find_matches(index, criteria, words))


def test_retrieval_depends_on_rarity_of_shared_terms():
    common_phrase = "which of the following is"
    rare_phrase = "zorblat wrote seven odd sonnets"
    items = [
        (
            n,
            f"{common_phrase} {generate_text(n, 20)} {'' if n else rare_phrase}",
            generate_text(-n, 12),
        )
        for n in range(40)
    ]
    assert list(
        build_benchmark_index(items).retrieve(
            Words.normalised(pa.array([common_phrase, rare_phrase]))
        )
    ) == [(1, 0)]


@pytest.mark.parametrize("run_words, min_words", [(5, 8), (3, 4), (2, 1)])
def test_retrieval_has_full_recall_of_verified_pairs(run_words, min_words):
    rng = np.random.default_rng(run_words)
    criteria = decontamination.ContaminationCriteria(
        run_words=run_words, min_words=min_words
    )

    def generate_zipf_text(word_limit: int) -> str:
        return " ".join(
            f"w{word % 30}" for word in rng.zipf(1.5, rng.integers(1, word_limit))
        )

    def get_sorted_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        return np.sort(hash_ngrams(hashes, ngram_size))

    items = [
        (n, generate_zipf_text(2 + n), generate_zipf_text(12) if n % 3 else "")
        for n in range(60)
    ]
    texts = [
        f"{generate_zipf_text(60)} {question} {generate_zipf_text(200)} {answer}"
        for _, question, answer in items
    ]
    index = build_benchmark_index(items, criteria)
    words = Words.normalised(pa.array(texts))
    verified_pairs = {
        (row, item)
        for row, hashes in enumerate(np.split(words.hashes, words.first[1:-1]))
        for item in range(len(items))
        if index.verify(item, partial(get_sorted_ngram_hashes, hashes), criteria)
    }
    retrieved_pairs = set(index.retrieve(words))
    assert (
        verified_pairs
        and verified_pairs <= retrieved_pairs
        and len(retrieved_pairs) < len(items) * len(texts)
    )
