"""Test text statistics (against plain Python) and robust fitting. Low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillbook.llm import queries
from tillbook.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    compute_text_statistics,
)
from tillbook.llm.robust import (
    chi_square_quantile,
    fit_cohorts,
    adjusted_squared_mahalanobis,
)


def compute_reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_and_base_rules_on_edge_case_rows(spark):
    rng = random.Random(5)
    fragments = ["a ", "b ", "\n", " ", "\r\n", "#", "<é>", "😀", "\x85", "\v"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ] + make_edge_case_rows()
    unique_words = [f"w{n}" for n in range(60)]
    rows += [(-n, " ".join(unique_words[:n] + ["x"] * 25)) for n in (24, 25, 26)]
    results = evaluate_quality(with_conflicting_columns(corpus(spark, rows))).collect()
    assert_rows_equal(
        [row[:7] for row in results],
        [(n, *compute_reference_counts(text)) for n, text in rows],
    )
    for row in results:
        assert (row.distance is None) == row.base_failed
        assert row.kept in (False, not row.base_failed)


def test_cohort_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[2, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 0.5]])
    rows = [
        (
            cohort,
            (point + 5 * cohort + (index % 3 == 0) * np.array([9, -9, 4])).tolist(),
        )
        for cohort in (0, 1)
        for index, point in enumerate(
            rng.multivariate_normal(np.zeros(3), covariance, 3000)
        )
    ]
    points_df = spark.createDataFrame(rows, "cohort long, x array<double>").checkpoint()
    estimates = fit_cohorts(points_df, [0.01] * 3).table.collect()
    assert len(estimates) == 2
    for estimate in estimates:
        fitted_covariance = np.linalg.inv(np.reshape(estimate.inverse, (3, 3)))
        assert estimate.centre == pytest.approx([5 * estimate.cohort] * 3, abs=0.12)
        assert fitted_covariance == pytest.approx(covariance, abs=0.25)
        assert estimate.log_det == pytest.approx(
            np.log(np.linalg.det(fitted_covariance))
        )


def test_cohort_estimate_is_independent_of_other_cohorts(spark):
    skewed = [
        (0, point)
        for point in np.random.default_rng(1).lognormal(size=(500, 3)).tolist()
    ]
    constant = [(cohort, [1.0, 2.0, 3.0]) for cohort in range(1, 500)]

    def fit_first_cohort(rows: list[tuple]) -> list[float]:
        points_df = spark.createDataFrame(
            rows, "cohort long, x array<double>"
        ).coalesce(2)
        fit = (
            fit_cohorts(points_df.checkpoint(), [0.01] * 3)
            .table.filter("cohort = 0")
            .first()
        )
        return [*fit.centre, *fit.inverse]

    assert fit_first_cohort(skewed + constant) == pytest.approx(
        fit_first_cohort(skewed)
    )


def test_documents_are_scored_within_their_cohort(spark, configure):
    configure(broadcastBytes=-1, hotKeyRows=40)
    inliers = [(generate_text(n, 200), "aa", "blog") for n in range(70)]
    inliers += [(generate_text(n, 200).upper(), "aa", "telex") for n in range(55)]
    inliers += [
        (generate_text(n, 200, "bb"), "bb", f"site {n % 20}") for n in range(60)
    ]
    inliers += [(generate_text(0, 200), None, None)] * 50
    outliers = [
        (generate_text(0, 200).upper(), "aa", "blog"),
        (generate_text(1, 200).replace(" ", " | "), "aa", "blog"),
        (generate_text(2, 200).replace(" ", "$$$ "), "aa", "blog"),
        (generate_text(3, 200, "bb").upper(), "bb", "a site of its own"),
    ]
    quality_df = evaluate_quality(
        corpus(spark, [(n, *row) for n, row in enumerate(outliers + inliers)])
    )
    rejected_df = quality_df.filter("NOT kept").select("doc_id", "base_failed")
    assert_rows_equal(rejected_df, [(n, False) for n in range(len(outliers))])


def test_high_repetition_ratio_is_allowed_only_in_short_documents(spark):
    def generate_lines(seed, count: int) -> list[str]:
        return [
            " ".join(words_of(generate_text(f"{seed} {n}", 20))) for n in range(count)
        ]

    heading = "Tano kite nake"
    inliers = [generate_lines(n, 3 + n) for n in range(80)]
    inliers += [
        [heading, *generate_lines("framed", count), heading] for count in (3, 10, 70)
    ]
    passage = generate_lines("passage", 15)
    outliers = [
        generate_lines("menu", 70) + ["Tanoki"] * 30,
        generate_lines("copies", 70) + generate_lines("copy", 1) * 30,
        [*passage, *generate_lines("echo", 70), " ".join(passage)],
    ]
    quality_df = evaluate_quality(
        corpus(spark, enumerate(map("\n".join, outliers + inliers)))
    )
    rejected_df = quality_df.filter("NOT kept").select("doc_id", "base_failed")
    assert_rows_equal(rejected_df, [(n, False) for n in range(len(outliers))])


def test_adjusted_mahalanobis_matches_distance_under_inflated_covariance(spark):
    rng = np.random.default_rng(2)
    covariance, (x, centre) = np.cov(rng.normal(size=(4, 9))), rng.normal(size=(2, 4))
    row = (x.tolist(), centre.tolist(), np.linalg.inv(covariance).ravel().tolist())
    df = spark.createDataFrame([row], ["x", "centre", "inverse"])
    actual = df.select(
        adjusted_squared_mahalanobis(4, 1, 3, F.lit(0.3), F.lit(2.0))
    ).first()[0]
    inflated_covariance = covariance + np.diag([0, 0.3, 0, 2.0])
    assert actual == pytest.approx(
        (x - centre) @ np.linalg.solve(inflated_covariance, x - centre)
    )


def test_chi_square_quantile_matches_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(corpus(spark, [])).isEmpty()


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    compute_text_statistics(queries.documents(spark, data_dir)).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array") == 1
    )


def test_generated_corpus_quality_matches_labels(spark, data_dir, generated):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert_rows_equal(
        [row[: len(COUNT_COLUMNS) + 2] for row in results.values()],
        [
            (doc_id, *compute_reference_counts(row["text"]))
            for doc_id, row in generated.items()
        ],
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labelled_rows = [(label["quality"], results[label["doc_id"]]) for label in labels]
    kept_by_label = [
        [
            row.kept
            for quality, row in labelled_rows
            if quality == q and not row.base_failed
        ]
        for q in (0, 1)
    ]
    assert np.mean(kept_by_label[0]) < 0.1 and np.mean(kept_by_label[1]) > 0.98
