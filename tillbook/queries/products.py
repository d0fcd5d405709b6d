"""Product sales queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.labels import product_label
from tillbook.functions.money import round_money
from tillbook.operators import products, returns
from tillbook.operators.frames import to_report_types
from tillbook.queries.inputs import WITH_SALES, rounded_sql, sales
from tillbook.scratch import stage

WITH_PRODUCTS = f"""{WITH_SALES},
products AS (
    SELECT row_number() OVER (ORDER BY sum(total_amount) DESC, description NULLS LAST) AS position,
        description, sum(total_amount) AS amount,
        TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM sales GROUP BY description)"""


def _load_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_sales(sales(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, quantity and a truncated chart label for each product."""
    label = product_label(F.col("description")).alias("label")
    totals = _load_product_totals(spark, data_dir)
    return to_report_types(
        totals, "description", label, "total_revenue", "total_quantity"
    )


PRODUCT_SALES_SQL = f"""{WITH_PRODUCTS}
SELECT description,
    if(length(description) > 20, substring(description, 1, 20) || '...', description) AS label,
    amount::DOUBLE AS total_revenue, total_quantity
FROM products"""


def stock_code_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and quantity by stock code, combining renamed and misspelled products."""
    return to_report_types(products.stock_code_sales(sales(spark, data_dir)))


STOCK_CODE_SALES_SQL = f"""{WITH_SALES}
SELECT stock_code,
    first(name ORDER BY lines DESC, name) FILTER (name IS NOT NULL) AS description,
    count(name) AS description_count, sum(amount)::DOUBLE AS total_revenue,
    TRY_CAST(sum(units) AS BIGINT) AS total_quantity
FROM (SELECT stock_code, description AS name, count(*) AS lines, sum(total_amount) AS amount,
          sum(quantity) AS units
      FROM sales GROUP BY ALL)
GROUP BY stock_code"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return to_report_types(products.top_products(_load_product_totals(spark, data_dir)))


TOP_PRODUCTS_SQL = f"""{WITH_PRODUCTS}
SELECT position, description, amount::DOUBLE AS total_revenue, total_quantity
FROM products WHERE position <= 10"""


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products, with quantity and rounded revenue, for the products page."""
    rounded_revenue = round_money("total_revenue").alias("total_revenue")
    catalog = products.build_product_catalog(_load_product_totals(spark, data_dir))
    return to_report_types(
        catalog, "position", "description", "total_quantity", rounded_revenue
    )


PRODUCT_CATALOG_SQL = f"""{WITH_PRODUCTS}
SELECT position, description, total_quantity, {rounded_sql("amount")} AS total_revenue
FROM products WHERE position <= 100"""


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue for each country and month."""
    return to_report_types(products.get_top_products_by_market(sales(spark, data_dir)))


TOP_PRODUCTS_BY_MARKET_SQL = f"""{WITH_SALES}
SELECT country, label,
    row_number() OVER (
        PARTITION BY country, label ORDER BY sum(total_amount) DESC, description NULLS LAST
    ) AS position,
    description, sum(total_amount)::DOUBLE AS total_revenue,
    TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS label FROM sales)
GROUP BY country, label, description QUALIFY position <= 10"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return to_report_types(products.assign_abc_classes(sales(spark, data_dir)))


PRODUCT_ABC_CLASSES_SQL = f"""{WITH_PRODUCTS}
SELECT position, description, amount::DOUBLE AS total_revenue,
    running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (running - amount) * 100 < total * 80 THEN 'A'
         WHEN (running - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, sum(amount) OVER (ORDER BY position) AS running, sum(amount) OVER () AS total
      FROM products WHERE amount > 0)"""


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's net revenue into gross sales and returns."""
    return to_report_types(returns.product_returns(sales(spark, data_dir)))


PRODUCT_RETURNS_SQL = f"""{WITH_SALES}
SELECT description, TRY_CAST(sum(sold) AS BIGINT) AS sold_units,
    TRY_CAST(-sum(returned) AS BIGINT) AS returned_units,
    sum(if(quantity > 0, total_amount, 0))::DOUBLE AS gross_revenue,
    sum(if(quantity < 0, -total_amount, 0))::DOUBLE AS returned_value,
    sum(total_amount)::DOUBLE AS net_revenue, -sum(returned) / nullif(sum(sold), 0) AS return_rate
FROM (SELECT *, greatest(quantity, 0) AS sold, least(quantity, 0) AS returned FROM sales)
GROUP BY description"""


def return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile returns against prior purchases to find unmatched or excess refunds."""
    return to_report_types(returns.return_matches(stage(sales(spark, data_dir))))


RETURN_MATCHES_SQL = f"""{WITH_SALES},
events AS (
    SELECT customer_id, stock_code, invoice_ts, quantity < 0 AS is_return,
        abs(sum(quantity)) AS units, sum(total_amount) AS amount,
        sum(units) OVER (
            PARTITION BY customer_id, stock_code, is_return ORDER BY invoice_ts) AS so_far
    FROM sales WHERE quantity != 0 AND stock_code IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT r.customer_id, r.stock_code, r.invoice_ts AS return_ts,
    TRY_CAST(r.units AS BIGINT) AS returned_units, -r.amount::DOUBLE AS refund,
    p.invoice_ts AS sale_ts, TRY_CAST(p.so_far AS BIGINT) AS bought_so_far,
    TRY_CAST(r.so_far AS BIGINT) AS returned_so_far,
    CASE WHEN p.so_far IS NULL THEN 'no_sale' WHEN r.so_far > p.so_far THEN 'exceeds_sale'
         ELSE 'matched' END AS status
FROM (FROM events WHERE is_return) r ASOF LEFT JOIN (FROM events WHERE NOT is_return) p
    ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code
    AND r.invoice_ts >= p.invoice_ts"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions and report each group's total revenue."""
    return to_report_types(products.product_identity_groups(sales(spark, data_dir)))


PRODUCT_IDENTITY_GROUPS_SQL = f"""{WITH_SALES},
codes AS (
    SELECT stock_code, sum(total_amount) AS amount FROM sales
    WHERE stock_code IS NOT NULL GROUP BY 1),
aliases AS (
    SELECT DISTINCT stock_code, description FROM sales
    WHERE stock_code IS NOT NULL AND replace(description, ' ', '') <> ''),
links AS (
    SELECT DISTINCT one.stock_code AS a, other.stock_code AS b
    FROM aliases one JOIN aliases other USING (description)),
reach(stock_code, reached) AS (
    SELECT stock_code, stock_code FROM codes
    UNION SELECT stock_code, b FROM reach JOIN links ON reached = a)
SELECT stock_code, group_code, count(*) OVER members AS code_count,
    (sum(amount) OVER members)::DOUBLE AS group_revenue
FROM codes JOIN (SELECT stock_code, min(reached) AS group_code FROM reach GROUP BY 1)
    USING (stock_code)
WINDOW members AS (PARTITION BY group_code)"""
