"""Tests comparing sketches with exact results and model predictions with held-out outcomes."""

import datetime
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, create_duckdb_connection
from tests.samples import at, line, create_sales_df
from tillbook.models import (
    clusters,
    customer_value,
    invoice_scores,
    lapse,
    recommendations,
)
from tillbook.operators import sketches
from tillbook.operators.cleaning import with_line_amount
from tillbook.operators.customers import RFM_COLUMNS
from tillbook.queries import estimates
from tillbook.queries.customers import WITH_RFM
from tillbook.queries.inputs import WITH_SALES, clean_sql, sales
from tillbook.scratch import materialize


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return create_duckdb_connection(data_dir).sql(sql).fetchall()


def get_amounts_by_key(data_dir: str, key: str) -> dict:
    sql = f"{WITH_SALES} SELECT {key}, list(total_amount) FROM sales GROUP BY 1"
    return dict(run_reference_sql(data_dir, sql))


def assert_percentile(
    value: float, amounts: list, quantile: float, relative_error: float
):
    """Assert that the value's rank is within tolerance and return the matching exact amount."""
    exact_amount = next(amount for amount in amounts if float(amount) == value)
    tolerance = relative_error * len(amounts) + 1
    assert (
        sum(amount < exact_amount for amount in amounts)
        <= quantile * len(amounts) + tolerance
    )
    assert (
        sum(amount <= exact_amount for amount in amounts)
        >= quantile * len(amounts) - tolerance
    )
    return exact_amount


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_approx_reach_counts_are_within_tolerance_at_every_grain(spark, any_dir):
    expected = run_reference_sql(
        any_dir,
        f"""{WITH_SALES}
        SELECT ['country_month', 'country', 'month', 'total'][grouping(country, label) + 1],
            country, label, count(*), count(DISTINCT invoice_no), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS label FROM sales)
        GROUP BY CUBE (country, label)""",
    )
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_reach_counts(spark, any_dir).collect()
    }
    assert len(actual) == len(expected)
    for *key, line_count, invoice_count, customer_count in expected:
        assert actual[tuple(key)][0] == line_count
        assert actual[tuple(key)][1:] == pytest.approx(
            (invoice_count, customer_count), rel=0.05, abs=2
        )


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, any_dir):
    amounts_by_country = get_amounts_by_key(any_dir, "country")
    rows = estimates.approx_amount_percentiles(spark, any_dir).collect()
    assert {row.country: row.line_count for row in rows} == {
        k: len(v) for k, v in amounts_by_country.items()
    }
    for row in rows:
        for value, quantile in zip(row[2:], (0.01, 0.25, 0.5, 0.75, 0.99)):
            assert_percentile(value, amounts_by_country[row.country], quantile, 0.001)


def test_outlier_counts_are_exact_for_returned_quartiles(spark, any_dir):
    amounts_by_product = get_amounts_by_key(any_dir, "description")
    rows = estimates.approx_product_fences(spark, any_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(name, len(amounts_by_product[name])) for name in amounts_by_product],
    )
    for row in rows:
        amounts = amounts_by_product[row.description]
        q1 = assert_percentile(row.q1, amounts, 0.25, 0.01)
        q3 = assert_percentile(row.q3, amounts, 0.75, 0.01)
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        assert row.outlier_count == sum(not low <= amount <= high for amount in amounts)


def test_single_large_amount_is_not_an_outlier(spark):
    sales_df = create_sales_df(spark, [line(quantity=2**55 + 1, unit_price=2.675)])
    assert sketches.product_fences(sales_df).first().outlier_count == 0


def test_rfm_clusters_are_compact_and_numbered_by_mean_spend(spark, any_dir):
    result = estimates.rfm_clusters(spark, any_dir)
    expected = run_reference_sql(
        any_dir, f"{WITH_RFM} SELECT {', '.join(RFM_COLUMNS)} FROM rfm"
    )
    assert_rows_equal(result.drop("cluster"), expected)
    pdf = result.toPandas()
    features = np.c_[
        pdf.recency, np.log1p(pdf.frequency), np.log1p(pdf.monetary.clip(0))
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert pdf.groupby("cluster").monetary.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.cluster - 1].sum() <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_few_distinct_rfm_profiles_get_one_cluster_each(spark, profiles):
    spends = [0] * 500 + [10**n for n in range(1, profiles)]
    rows = [(n, 3, 1, spend) for n, spend in enumerate(spends)]
    rfm = spark.createDataFrame(rows, list(RFM_COLUMNS))
    result = clusters.assign_rfm_clusters(rfm).select("cluster", "monetary").distinct()
    assert_rows_equal(result, enumerate(sorted(set(spends)), 1))


def test_empty_kmeans_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: list(np.zeros((4, 3))))
    rows = [(n, n % 4 * 100 + n % 3, 1, 5) for n in range(60)]
    result = clusters.assign_rfm_clusters(
        spark.createDataFrame(rows, list(RFM_COLUMNS))
    )
    assert_rows_equal(
        result.groupBy("cluster").count(),
        [(cluster_id, 15) for cluster_id in (1, 2, 3, 4)],
    )


@pytest.mark.parametrize("months", [7, 9, 12])
def test_lapse_model_is_competitive_with_baselines_on_short_history(
    spark, data_dir, months
):
    sales_df = sales(spark, str(Path(data_dir).with_name("sf0.1")))
    start = sales_df.agg(F.add_months(F.max("invoice_ts"), -months)).first()[0]
    pdf = lapse.backtest_lapse_model(
        sales_df.where(F.to_date("invoice_ts") > start)
    ).toPandas()
    probability = pdf.lapse_probability
    lapsed = pdf.lapsed
    assert lapsed.value_counts().min() >= 100
    assert (
        compute_roc_auc(probability, lapsed)
        >= compute_roc_auc(pdf.recency, lapsed) - 0.05
    )
    assert ((probability - lapsed) ** 2).mean() <= lapsed.var(ddof=0) + 0.01


def test_spend_forecast_beats_recent_spend_baseline(spark, data_dir):
    result = estimates.customer_value_forecast(spark, data_dir)
    reference_sql = f"""{WITH_SALES}
        SELECT customer_id, sum(if(cutoff - day BETWEEN 1 AND 181, total_amount, 0)),
            sum(if(day >= cutoff, total_amount, 0))
        FROM (SELECT *, invoice_ts::DATE AS day, max(day) OVER () - 180 AS cutoff FROM sales)
        GROUP BY customer_id, cutoff HAVING min(day) < cutoff"""
    assert_rows_equal(
        result.drop("predicted_spend"), run_reference_sql(data_dir, reference_sql)
    )
    pdf = result.toPandas()
    predicted = pdf.predicted_spend
    actual = pdf.actual_spend.clip(0)

    def compute_sqrt_scale_mse(spend: pd.Series) -> float:
        return ((spend**0.5 - actual**0.5) ** 2).mean()

    assert (predicted >= 0).all() and 0.5 < predicted.sum() / actual.sum() < 2
    assert compute_sqrt_scale_mse(predicted) < 0.9 * compute_sqrt_scale_mse(
        pdf.recent_spend.clip(0)
    )


def test_spend_forecast_has_no_post_cutoff_leakage(spark, odd_dir):
    sales_df = materialize(sales(spark, odd_dir))
    cutoff = sales_df.agg(F.max("invoice_ts")).first()[0].date() - datetime.timedelta(
        days=100
    )
    history_df = sales_df.where(F.to_date("invoice_ts") < cutoff)
    with_future, without_future = (
        customer_value.forecast_spend(df, cutoff) for df in (sales_df, history_df)
    )
    assert_rows_equal(
        with_future.drop("actual_spend"), without_future.drop("actual_spend")
    )


def test_feature_count_scales_with_catalogue_size():
    assert [recommendations.choose_feature_count(size) for size in (1000, 50_000)] == [
        4096,
        262_144,
    ]


def test_lapse_model_beats_baselines_on_180_day_holdout(spark, data_dir):
    result = estimates.lapse_prediction(spark, data_dir)
    reference_sql = f"""{WITH_SALES}
        SELECT customer_id, min(cutoff - day) FILTER (day < cutoff), count(*) FILTER (day < cutoff),
            sum(total_amount) FILTER (day < cutoff), max(day) < cutoff
        FROM (SELECT *, invoice_ts::DATE AS day, max(day) OVER () - 180 AS cutoff FROM sales)
        GROUP BY customer_id, cutoff HAVING min(day) < cutoff"""
    assert_rows_equal(
        result.drop("lapse_probability"), run_reference_sql(data_dir, reference_sql)
    )
    pdf = result.toPandas()
    probability = pdf.lapse_probability
    lapsed = pdf.lapsed
    assert probability.between(0, 1).all()
    assert compute_roc_auc(probability, lapsed) > compute_roc_auc(pdf.recency, lapsed)
    assert ((probability - lapsed) ** 2).mean() < lapsed.var(ddof=0)


def test_lapse_backtest_has_no_post_cutoff_leakage(spark, odd_dir):
    sales_df = materialize(sales(spark, odd_dir))
    cutoff = sales_df.agg(F.max("invoice_ts")).first()[0].date() - datetime.timedelta(
        days=180
    )
    masked_customer_id = F.when(F.to_date("invoice_ts") >= cutoff, 42).otherwise(
        F.col("customer_id")
    )
    assert_rows_equal(
        lapse.backtest_lapse_model(sales_df).drop("lapsed"),
        lapse.backtest_lapse_model(
            sales_df.withColumn("customer_id", masked_customer_id)
        ).drop("lapsed"),
    )


def test_predict_lapse_scores_every_customer_without_training_data(spark):
    lines = [line(customer_id=1), line(customer_id=2, invoice_date=at(1))]
    first, second = (
        lapse.predict_lapse(create_sales_df(spark, lines))
        .orderBy("customer_id")
        .collect()
    )
    assert (first.recency, second.recency) == (1, 0)
    assert 0 < second.lapse_probability < first.lapse_probability < 1


def test_lapse_outlook_beats_recency_baseline_on_later_deliveries(spark, data_dir):
    pdf = estimates.lapse_outlook(spark, data_dir).toPandas()
    retained_customers_sql = f"""{WITH_SALES} SELECT DISTINCT customer_id FROM {clean_sql("landing_lines")}
        WHERE invoice_ts > (SELECT max(invoice_ts) FROM sales)"""
    lapsed = ~pdf.customer_id.isin(
        [row[0] for row in run_reference_sql(data_dir, retained_customers_sql)]
    )
    assert compute_roc_auc(pdf.lapse_probability, lapsed) > compute_roc_auc(
        pdf.recency, lapsed
    )


def test_recommendations_are_unseen_diverse_and_competitive_with_popularity_baseline(
    spark, data_dir
):
    def get_purchases(table: str) -> set[tuple]:
        lines_sql = f"{clean_sql(table)} WHERE quantity > 0 AND description IS NOT NULL"
        return set(
            run_reference_sql(
                data_dir, f"SELECT customer_id, description FROM {lines_sql}"
            )
        )

    history = get_purchases("raw_invoice_lines")
    holdout = get_purchases("landing_lines")
    buyer_counts = Counter(product for _, product in history)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (customer, position, product)
        for customer in {customer for customer, _ in history}
        for position, product in zip(
            range(1, 11),
            (name for name in ranked_products if (customer, name) not in history),
        )
    ]
    recs = estimates.product_recommendations(spark, data_dir).collect()
    pairs = {(rec.customer_id, rec.description) for rec in recs}
    assert sorted(rec[:2] for rec in recs) == sorted(rec[:2] for rec in baseline)
    assert len(pairs) == len(recs) and not pairs & history
    assert all(
        rec.hit == ((rec.customer_id, rec.description) in holdout) for rec in recs
    )
    assert len(pairs & holdout) >= 0.9 * sum(
        (c, product) in holdout for c, _, product in baseline
    )
    assert len({product for _, product in pairs}) > 2 * len(
        {rec[2] for rec in baseline}
    )


def test_recommends_remaining_products_when_customer_has_bought_nearly_all(spark):
    lines = [line(customer_id=1, description=f"P{n}") for n in range(1500)]
    lines += [line(customer_id=2, description="rare")]
    lines += [line(customer_id=1, description="rare", quantity=-1)]
    lines += [line(customer_id=3, description="only returned", quantity=-1)]
    recs = recommendations.recommend(create_sales_df(spark, lines))
    assert_rows_equal(recs.groupBy("customer_id").count(), [(1, 1), (2, 10)])
    assert_rows_equal(recs.where("customer_id = 1"), [(1, 1, "rare")])


def test_every_invoice_is_scored_and_few_need_review(spark, any_dir):
    result = estimates.learned_invoice_anomalies(spark, any_dir)
    reference_sql = f"{WITH_SALES} SELECT invoice_no, count(*), sum(total_amount) FROM sales GROUP BY 1"
    assert_rows_equal(
        result.select("invoice_no", "line_count", "invoice_total"),
        run_reference_sql(any_dir, reference_sql),
    )
    pdf = result.toPandas()
    assert np.isfinite(pdf.anomaly_score).all() and 0 < pdf.needs_review.mean() < 0.1


def test_injected_faults_score_higher_and_are_reported_as_main_signal(spark, data_dir):
    # Inject synthetic faults: inflate prices on some invoices and quantities on others.
    fault = F.get(
        F.lit(["price", "quantity"]), F.pmod(F.hash("invoice_no"), F.lit(200))
    )
    corrupted_df = sales(spark, data_dir).withColumns(
        {
            "unit_price": F.col("unit_price")
            * F.when(fault == "price", 10).otherwise(1),
            "quantity": F.col("quantity")
            * F.when(fault == "quantity", 500).otherwise(1),
        }
    )
    corrupted_df = materialize(with_line_amount(corrupted_df))
    pdf = (
        invoice_scores.score_invoices(corrupted_df)
        .withColumn("fault", fault)
        .toPandas()
    )
    faulty_invoices = pdf[pdf.fault.notna()]
    assert compute_roc_auc(pdf.anomaly_score, pdf.fault.notna()) > 0.95
    assert (faulty_invoices.main_signal == faulty_invoices.fault).mean() > 0.8
