"""Tests for language identification on known mixtures and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    SYLLABLES,
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import languages, queries


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    rows += [
        (1, None, "aa"),
        (2, "unlabelled", None),
        (3, "123", "digits"),
        (4, "abc", "und"),
    ]
    return languages.fit_language_model(corpus(spark, rows))


def mixed(**words: int) -> str:
    return " ".join(
        generate_text("mixed", count, lang) for lang, count in words.items()
    )


def test_em_converges_to_maximum_likelihood_proportions():
    likelihoods = np.array([[1.0] * 7 + [0.1] * 3, [0.2] * 7 + [1.0] * 3], np.float32)
    grid = np.linspace(0, 1, 1001)[:, None]
    expected = grid[
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]).sum(axis=1).argmax()
    ]
    proportions, _ = languages.estimate_proportions(likelihoods, np.array([10]))
    assert proportions[0] == pytest.approx(expected, abs=0.005)


def test_recovers_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [{"bb": 90}, {"aa": 140, "bb": 60}, {"cc": 150, "aa": 90, "bb": 60}]
    texts = [mixed(**word_counts) for word_counts in mixtures] + [mixed(aa=900, cc=1)]
    predictions_df = languages.identify_languages(
        corpus(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    for row, word_counts in zip(
        predictions_df.collect(), [*mixtures, {"aa": 1}], strict=True
    ):
        expected_proportions = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert dict(row.mixture) == pytest.approx(expected_proportions, abs=0.02)
        assert (row.lang_pred, row.score) == row.mixture[0] and row.lang_pred == next(
            iter(word_counts)
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = make_edge_case_rows() + [
        (1, "12 + 3 = 15 €"),
        (2, "😀"),
        (3, "ª"),
        (4, "όλα καλά εδώ " * 20),
    ]
    predictions = languages.identify_languages(
        with_conflicting_columns(corpus(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.results == "mine"
    assert [row[-2:] for row in predictions if row.doc_id == 4] == [
        (predictions[-1].lang_pred, [("und", 1.0)])
    ]


def test_drops_documents_without_dominant_language(spark, model):
    valid_rows = [(1, mixed(aa=60, bb=40), "wrong label"), (None, mixed(cc=3))]
    rejected_rows = [
        (2, mixed(aa=50, bb=50, cc=50)),
        (3, None),
        (4, "όλα καλά εδώ " * 20),
    ]
    docs = with_conflicting_columns(corpus(spark, valid_rows + rejected_rows))
    assert_rows_equal(
        languages.filter_identified_documents(docs, model),
        with_conflicting_columns(corpus(spark, valid_rows)),
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = languages.fit_language_model(
        corpus(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    predictions_df = languages.identify_languages(
        corpus(spark, [(1, "same")]), tied_model
    )
    assert predictions_df.first().lang_pred == "yy"


def test_empty_tables(spark, model):
    assert languages.identify_languages(corpus(spark, []), model).isEmpty()
    empty_model = languages.fit_language_model(corpus(spark, []))
    predictions_df = languages.identify_languages(
        corpus(spark, [(1, "word")]), empty_model
    )
    assert predictions_df.first().lang_pred == "und"
    assert (
        languages.filter_identified_documents(
            corpus(spark, [(1, "word")]), empty_model
        ).count()
        == 1
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_dir, generated, tmp_path
):
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == generated[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(generated) and np.mean(is_correct) > 0.98

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    masked_lang = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    docs = queries.documents(spark, data_dir).withColumn("lang", masked_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.predicted_languages(spark, str(tmp_path)), rows)
