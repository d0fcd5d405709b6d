"""Customer lifecycle analysis: cohort retention, segment migration and top products per segment."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import month_number_label
from tillbook.functions.money import ratio, sum_or_zero
from tillbook.functions.times import epoch_seconds, month_number
from tillbook.operators.customers import (
    AT_RISK,
    RFM_COLUMNS,
    SegmentRules,
    assign_rfm_segments,
    with_recency,
)
from tillbook.operators.joins import lookup
from tillbook.operators.products import product_sort_order
from tillbook.operators.ranking import top_n_per_group
from tillbook.scratch import materialize

NEW = "New"
_SHORTEST_MONTH_DAYS = 28


def _aggregate_purchases(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate purchases by customer and ``keys``. The results roll up to customer totals."""
    return sales.groupBy("customer_id", *keys).agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def _customer_total_aggs() -> list[Column]:
    return [
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    ]


def _segment_customers(
    purchases: DataFrame, rules: SegmentRules, *extra_aggs: Column
) -> DataFrame:
    totals = purchases.groupBy("customer_id").agg(*_customer_total_aggs(), *extra_aggs)
    return assign_rfm_segments(with_recency(materialize(totals)), rules)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    month = F.col("month_no")
    cohort_month = F.min(month).over(Window.partitionBy("customer_id"))
    cohort_activity = (
        _aggregate_purchases(sales, month_number().alias("month_no"))
        .withColumn("cohort_no", cohort_month)
        .groupBy("cohort_no", (month - F.col("cohort_no")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("monetary").alias("revenue"))
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_no"))
    return cohort_activity.select(
        month_number_label(F.col("cohort_no")).alias("cohort"),
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        ratio(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def _count_transitions_until_lapsed(
    activity: DataFrame, months: DataFrame, rules: SegmentRules
) -> DataFrame:
    """Count monthly segment transitions, tracking customers until inactivity puts them at risk."""
    months_to_lapse = math.ceil(rules.days_to_lapse / _SHORTEST_MONTH_DAYS) + 1
    customer_window = Window.partitionBy("customer_id").orderBy("index")
    end_index = F.least(
        F.lead("index").over(customer_window) - 1,
        F.col("index") + months_to_lapse,
        F.col("last_index"),
    )
    segment = rules.segment(
        F.datediff("month_end", "last_purchase"), F.col("frequency")
    )
    # With at most one row per calendar month, the lookup is always small enough to broadcast.
    return (
        activity.join(F.broadcast(months), "month_no")
        .withColumns(
            {"frequency": F.sum("frequency").over(customer_window), "until": end_index}
        )
        .select(
            "customer_id",
            "last_purchase",
            "frequency",
            F.explode(F.sequence("index", "until")).alias("index"),
        )
        .join(F.broadcast(months), "index")
        .withColumn("to_segment", segment)
        .withColumn("from_segment", F.lag("to_segment", 1, NEW).over(customer_window))
        .filter((F.col("from_segment") != AT_RISK) | (F.col("to_segment") != AT_RISK))
        .groupBy("month_no", "from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"))
    )


def compute_segment_migration(
    sales: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Count customer transitions between each pair of segments at every month end.

    Customers who stay at risk are derived by subtraction from the cumulative customer count, so
    the cost scales with active customer-months rather than all customers times all months.
    """
    activity = materialize(
        _aggregate_purchases(sales, month_number().alias("month_no")).drop("monetary")
    )
    month_window = Window.orderBy("month_no")
    months = materialize(
        activity.groupBy("month_no")
        .agg(F.max("last_purchase").alias("month_end"))
        .withColumn("index", F.row_number().over(month_window))
        .withColumn("last_index", F.max("index").over(Window.partitionBy()))
    )
    transitions = materialize(_count_transitions_until_lapsed(activity, months, rules))
    count = F.col("customer_count")
    still_at_risk = (
        transitions.unionByName(months.select("month_no"), allowMissingColumns=True)
        .groupBy("month_no")
        .agg(
            sum_or_zero(F.when(F.col("from_segment") == NEW, count)).alias("joined"),
            sum_or_zero(count).alias("counted"),
        )
        .select(
            "month_no",
            F.lit(AT_RISK).alias("from_segment"),
            F.lit(AT_RISK).alias("to_segment"),
            (F.sum("joined").over(month_window) - F.col("counted")).alias(
                "customer_count"
            ),
        )
        .filter(count > 0)
    )
    return transitions.unionByName(still_at_risk).select(
        month_number_label(F.col("month_no")).alias("label"),
        "from_segment",
        "to_segment",
        count,
    )


def at_risk_winback(
    sales: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Return all at-risk customers with their top product by spend and most recent country."""

    def build_sort_key(rank: Column, name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(rank.alias("rank"), name))

    latest_country = F.min(
        build_sort_key(-epoch_seconds(F.col("last_purchase")), "country")
    )
    purchases = (
        _aggregate_purchases(sales, "description", "country")
        .groupBy("customer_id", "description")
        .agg(*_customer_total_aggs(), latest_country.alias("destination"))
    )
    favourite_product = F.min(build_sort_key(-F.col("monetary"), "description"))[
        "description"
    ]
    customers = _segment_customers(
        purchases,
        rules,
        favourite_product.alias("favourite_product"),
        F.min("destination")["country"].alias("last_country"),
    )
    at_risk = customers.filter(F.col("segment") == AT_RISK)
    return at_risk.select(*RFM_COLUMNS, "favourite_product", "last_country")


def segment_top_products(
    sales: DataFrame, n: int = 10, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Return each segment's top ``n`` products by revenue, with buyer count and revenue share."""
    purchases = materialize(_aggregate_purchases(sales, "description"))
    customers = _segment_customers(purchases, rules)
    products = (
        lookup(purchases, customers.select("customer_id", "segment"), ["customer_id"])
        .groupBy("segment", "description")
        .agg(
            F.sum("monetary").alias("total_revenue"), F.count("*").alias("buyer_count")
        )
    )
    segment_totals = customers.groupBy("segment").agg(
        F.sum("monetary").alias("segment_revenue")
    )
    return (
        top_n_per_group(products, ["segment"], product_sort_order(), n)
        .join(F.broadcast(segment_totals), "segment")
        .withColumn(
            "revenue_share", ratio(F.col("total_revenue"), F.col("segment_revenue"))
        )
        .drop("segment_revenue")
    )
