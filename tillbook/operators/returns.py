"""Reports on returns (lines with a negative quantity). All other reports net them against sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import ratio, sum_or_zero, units
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import with_prefix_sums


def product_returns(sales: DataFrame) -> DataFrame:
    """Split each product's net revenue into sales and returns."""
    quantity, amount = units(), F.col("total_amount")
    return (
        sales.groupBy("description")
        .agg(
            sum_or_zero(F.when(quantity > 0, quantity)).alias("sold_units"),
            sum_or_zero(F.when(quantity < 0, -quantity)).alias("returned_units"),
            sum_or_zero(F.when(quantity > 0, amount)).alias("gross_revenue"),
            sum_or_zero(F.when(quantity < 0, -amount)).alias("returned_value"),
        )
        .withColumn("net_revenue", F.col("gross_revenue") - F.col("returned_value"))
        .withColumn("return_rate", ratio(F.col("returned_units"), F.col("sold_units")))
    )


def return_matches(sales: DataFrame) -> DataFrame:
    """Reconcile each return against the customer's purchases of that stock code up to that time.

    Lines in the same minute are aggregated, and ``sale_ts`` is the latest purchase. ``status`` is
    ``no_sale`` if there was none, ``exceeds_sale`` if ``returned_so_far`` (including this return)
    exceeds ``bought_so_far``, and ``matched`` otherwise.

    Purchases are numbered by a running count, which turns the as-of join into an equi-join.
    """
    join_keys = ["customer_id", "stock_code"]
    is_return = F.col("is_return")
    lines = sales.filter(F.col("stock_code").isNotNull() & (F.col("quantity") != 0))
    lines = lines.withColumn("is_return", F.col("quantity") < 0)
    events = (
        lookup(
            lines,
            lines.filter(is_return).select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, "invoice_ts", "is_return")
        .agg(
            F.abs(F.sum(units())).alias("units"), F.sum("total_amount").alias("amount")
        )
    )
    running_totals = with_prefix_sums(
        events,
        ["invoice_ts", "is_return"],
        by=join_keys,
        sale_no=(~is_return).cast("int"),
        bought=F.when(~is_return, F.col("units")),
        returned=F.when(is_return, F.col("units")),
    )
    purchases = running_totals.filter(~is_return).select(
        *join_keys,
        (F.col("sale_no") + 1).alias("sale_no"),
        F.col("invoice_ts").alias("sale_ts"),
        (F.col("bought") + F.col("units")).alias("bought_so_far"),
    )
    cumulative_returned = F.col("returned") + F.col("units")
    status = (
        F.when(F.col("sale_ts").isNull(), "no_sale")
        .when(cumulative_returned > F.col("bought_so_far"), "exceeds_sale")
        .otherwise("matched")
    )
    return lookup(
        running_totals.filter(is_return), purchases, [*join_keys, "sale_no"], "left"
    ).select(
        *join_keys,
        F.col("invoice_ts").alias("return_ts"),
        F.col("units").alias("returned_units"),
        (-F.col("amount")).alias("refund"),
        "sale_ts",
        "bought_so_far",
        cumulative_returned.alias("returned_so_far"),
        status.alias("status"),
    )
