"""Approximate distinct counts and percentiles from mergeable sketches with bounded error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import month_number_label
from tillbook.functions.money import decimal_literal
from tillbook.functions.times import month_number
from tillbook.operators.joins import lookup
from tillbook.operators.revenue import aggregate_at_grains
from tillbook.schema import MONEY
from tillbook.session import SMALL_SPLIT_SETTINGS, with_defaults

REACH_GRAINS = {
    "country_month": ("country", "label"),
    "country": ("country",),
    "month": ("label",),
    "total": (),
}
PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def reach_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of invoices and customers per country and month.

    Their standard error is about ``1.04 / sqrt(2 ** precision)``, 0.8% by default.
    """
    # Sketches ignore empty strings, but an empty invoice number must be counted, so hash it first.
    return (
        sales.groupBy("country", month_number().alias("label"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.xxhash64("invoice_no"), precision).alias("invoices"),
            F.hll_sketch_agg("customer_id", precision).alias("customers"),
        )
        .withColumn("label", month_number_label(F.col("label")))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoices and customers at each of ``REACH_GRAINS`` from sketches alone."""
    return aggregate_at_grains(
        sketches,
        REACH_GRAINS,
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("invoice_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )


def amount_percentiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate line amount ``PERCENTILES`` per country, within a rank error of ``1 / accuracy``."""
    amount = F.col("total_amount").cast("double")
    country_stats = sales.groupBy("country").agg(
        F.count("*").alias("line_count"),
        F.percentile_approx(amount, list(PERCENTILES.values()), accuracy).alias(
            "values"
        ),
    )
    percentile_cols = (
        F.col("values")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return country_stats.select("country", "line_count", *percentile_cols)


def product_fences(
    sales: DataFrame, spreads: float = 3, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quartiles and an exact count of outlier lines per product.

    Outliers lie more than ``spreads`` IQRs outside the quartiles, a bound they cannot inflate.
    """
    amount = F.col("total_amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    # The sketch stores doubles. Round large amounts to match so precision loss creates no outliers.
    amount = F.when(F.abs(amount) < 10**11, amount).otherwise(
        amount.cast("double").cast(MONEY)
    )
    quartile_agg = F.percentile_approx(amount, [0.25, 0.75], accuracy)
    quartiles = sales.groupBy("description").agg(
        quartile_agg[0].alias("q1"), quartile_agg[1].alias("q3")
    )
    iqr_margin = (q3 - q1) * decimal_literal(spreads)
    # Use small input splits: with many products, each task sorts all its input to build sketches.
    with with_defaults(sales.sparkSession, SMALL_SPLIT_SETTINGS):
        with_quartiles = lookup(sales, quartiles, ["description"])
    return (
        with_quartiles.groupBy("description", "q1", "q3")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~amount.between(q1 - iqr_margin, q3 + iqr_margin)).alias(
                "outlier_count"
            ),
        )
        .select("description", "line_count", "q1", "q3", "outlier_count")
    )
