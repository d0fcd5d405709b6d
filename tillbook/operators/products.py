"""Sales by product. Products are keyed by description; null descriptions form their own group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import month_number_label
from tillbook.functions.money import decimal_literal, ratio, units
from tillbook.functions.times import month_number
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import top_n, top_n_per_group, with_prefix_sums
from tillbook.scratch import materialize


def _revenue_and_units_aggs() -> list[Column]:
    return [
        F.sum("total_amount").alias("total_revenue"),
        F.sum(units()).alias("total_quantity"),
    ]


def product_sort_order(key: str = "description") -> list[Column]:
    """Return the order of all product lists: revenue descending, then ``key`` with nulls last."""
    return [F.desc("total_revenue"), F.asc_nulls_last(key)]


def product_sales(sales: DataFrame, key: str = "description") -> DataFrame:
    """Aggregate revenue and units per product, net of returns."""
    return sales.groupBy(key).agg(*_revenue_and_units_aggs())


def top_products(totals: DataFrame, n: int = 10, key: str = "description") -> DataFrame:
    """Return the top ``n`` rows of ``product_sales`` by revenue."""
    return top_n(totals, product_sort_order(key), n)


def build_product_catalog(
    totals: DataFrame, n: int = 100, key: str = "description"
) -> DataFrame:
    """Return the extended list of top products for the products page."""
    return top_products(totals, n, key)


def stock_code_sales(sales: DataFrame) -> DataFrame:
    """Return revenue, units, most frequent description and description count per stock code."""
    description_totals = sales.groupBy("stock_code", "description").agg(
        *_revenue_and_units_aggs(), F.count("*").alias("lines")
    )
    frequency_key = F.when(
        F.col("description").isNotNull(), F.struct(-F.col("lines"), "description")
    )
    return description_totals.groupBy("stock_code").agg(
        F.min(frequency_key)["description"].alias("description"),
        F.count("description").alias("description_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
    )


def get_top_products_by_market(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue for each country and month."""
    market_totals = sales.groupBy(
        "country", month_number().alias("month_no"), "description"
    ).agg(*_revenue_and_units_aggs())
    return top_n_per_group(
        market_totals, ["country", "month_no"], product_sort_order(), n
    ).select(
        "country",
        month_number_label(F.col("month_no")).alias("label"),
        "position",
        "description",
        "total_revenue",
        "total_quantity",
    )


def assign_abc_classes(
    sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and classify them by the revenue ranked above them.

    The class is A if that is under ``a_share`` of the total, B if under ``b_share``, otherwise C.
    """
    revenue = F.col("total_revenue")
    positive_totals = (
        product_sales(sales).filter(revenue > 0).select("description", revenue)
    )
    ranked = with_prefix_sums(
        positive_totals,
        product_sort_order(),
        rows_above=F.lit(1),
        revenue_above=revenue,
    )
    total = F.col("total")
    revenue_above = F.col("revenue_above")
    return ranked.withColumn("total", ranked.agg(F.sum(revenue)).scalar()).select(
        (F.col("rows_above") + 1).alias("position"),
        "description",
        revenue,
        ratio(revenue_above + revenue, total).alias("cumulative_share"),
        F.when(revenue_above < total * decimal_literal(a_share), "A")
        .when(revenue_above < total * decimal_literal(b_share), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_identity_groups(sales: DataFrame) -> DataFrame:
    """Resolve stock codes linked transitively by shared descriptions to a single product.

    Returns one row per code, with its group's minimum code, code count and revenue.
    """
    aliases = materialize(
        sales.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    # Link each code to its description's minimum code to connect them without generating all pairs.
    nonblank_aliases = aliases.filter(F.trim("description") != "")
    first_codes = nonblank_aliases.groupBy("description").agg(
        F.min("stock_code").alias("first_code")
    )
    edges = lookup(nonblank_aliases, first_codes, ["description"]).select(
        "stock_code", "first_code"
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")
    code_totals = materialize(
        aliases.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components, "stock_code", "left")
        .select(
            "stock_code",
            F.coalesce("root", "stock_code").alias("group_code"),
            "revenue",
        )
    )
    group_totals = code_totals.groupBy("group_code").agg(
        F.count("*").alias("code_count"), F.sum("revenue").alias("group_revenue")
    )
    return lookup(code_totals.drop("revenue"), group_totals, ["group_code"])
