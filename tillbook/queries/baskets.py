"""Market basket analysis: frequent itemsets, association rules, co-purchases and affinity groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.labels import items_label
from tillbook.operators import baskets, pairs, rules
from tillbook.operators.cleaning import get_valid_lines
from tillbook.operators.frames import to_report_types
from tillbook.queries.inputs import (
    WITH_SALES,
    clean_sql,
    landing_lines,
    read_raw_lines,
    sales,
)
from tillbook.scratch import stage

# Below this basket count, rules mined at low support or in a small market are mostly noise.
MIN_RULE_BASKETS = 20
LONG_TAIL_SUPPORT = 0.004
LONG_TAIL_CONFIDENCE = 0.05


def with_rules_sql(
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = rules.MIN_CONFIDENCE,
    min_baskets: int = 1,
    market: str = "''",
) -> str:
    """Build the ``itemsets`` and ``rules`` CTEs, computed separately for each ``market`` value."""
    return f"""{WITH_SALES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY market, item) AS freq,
        count(DISTINCT invoice_no) OVER (PARTITION BY market) AS baskets
    FROM (SELECT DISTINCT {market} AS market, invoice_no, description AS item FROM sales)),
frequent AS MATERIALIZED (
    SELECT *, greatest({min_baskets}, ceil({min_support} * baskets)) AS needed FROM members
    WHERE item IS NOT NULL AND freq >= needed),
held(market, invoice_no, items, freq, baskets) AS (
    SELECT market, invoice_no, [item], freq, baskets FROM frequent
    UNION ALL
    SELECT h.market, h.invoice_no, list_append(items, item),
        count(*) OVER (PARTITION BY h.market, items, item) AS together, h.baskets
    FROM held h JOIN frequent f
        ON h.market IS NOT DISTINCT FROM f.market AND h.invoice_no = f.invoice_no
        AND item > items[-1]
    QUALIFY together >= needed),
itemsets AS MATERIALIZED (SELECT DISTINCT market, items, freq, baskets FROM held),
rules AS (
    SELECT xy.market, x.items AS if_items, array_to_string(x.items, ' + ') AS antecedent,
        consequent, xy.freq / x.freq AS confidence, confidence / (y.freq / xy.baskets) AS lift,
        xy.freq / xy.baskets AS support, round_even(100 * xy.freq / x.freq, 0) AS percent
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets) xy
    JOIN itemsets x ON x.market IS NOT DISTINCT FROM xy.market
        AND x.items = list_filter(xy.items, lambda item: item <> consequent)
    JOIN itemsets y ON y.market IS NOT DISTINCT FROM xy.market AND y.items = [consequent]
    WHERE xy.freq >= {min_confidence} * x.freq)"""


RULE_COLUMNS_SQL = "antecedent, consequent, confidence, lift, support"

_BASKET_ITEMS_SQL = "coalesce(list_sort(list(DISTINCT description) FILTER (description IS NOT NULL)), [])"

_WITH_PAIRS = f"""{WITH_SALES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS freq
    FROM (SELECT DISTINCT invoice_no, description AS item FROM sales)),
pairs AS (
    SELECT one.item AS a, other.item AS b, one.freq AS a_freq, other.freq AS b_freq,
        count(*) AS pair_count, (SELECT count(DISTINCT invoice_no) FROM sales) AS baskets
    FROM members one JOIN members other USING (invoice_no)
    WHERE one.item <> other.item GROUP BY 1, 2, 3, 4)"""


def _format_rules(rules_df: DataFrame, *group_cols: str) -> DataFrame:
    antecedent = items_label("antecedent").alias("antecedent")
    return rules_df.select(*group_cols, antecedent, "consequent", *rules.RULE_MEASURES)


def _load_basket_lines(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    """Stage the columns that mining reads repeatedly, so parsing and filtering run only once."""
    return stage(
        get_valid_lines(read_raw_lines(spark, data_dir)).select(
            *group_cols, "invoice_no", "description"
        )
    )


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of products on each invoice."""
    return to_report_types(baskets.build_invoice_baskets(sales(spark, data_dir)))


INVOICE_BASKETS_SQL = f"""{WITH_SALES}
SELECT invoice_no, {_BASKET_ITEMS_SQL} AS items, len(items) AS item_count FROM sales GROUP BY invoice_no"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets with at least 5% support."""
    itemsets = baskets.mine_frequent_itemsets(_load_basket_lines(spark, data_dir))
    return to_report_types(
        itemsets,
        items_label("items").alias("itemset"),
        F.size("items").alias("item_count"),
        "freq",
    )


FREQUENT_ITEMSETS_SQL = f"""{with_rules_sql()}
SELECT array_to_string(items, ' + ') AS itemset, len(items) AS item_count, freq FROM itemsets"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules with their confidence, lift and support."""
    return _format_rules(
        rules.mine_association_rules(_load_basket_lines(spark, data_dir))
    )


ASSOCIATION_RULES_SQL = f"{with_rules_sql()} SELECT {RULE_COLUMNS_SQL} FROM rules"


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rules by confidence, labelled for the dashboard."""
    rules_df = rules.mine_association_rules(_load_basket_lines(spark, data_dir))
    top_rules_df = rules.rule_labels(rules.get_top_rules(rules_df))
    return top_rules_df.select(
        "position", "if_items", "then_item", *rules.RULE_MEASURES, "confidence_pct"
    )


TOP_RULES_SQL = f"""{with_rules_sql()}
SELECT row_number() OVER (ORDER BY confidence DESC, support DESC, rules.if_items, consequent)
        AS position,
    antecedent AS if_items, consequent AS then_item, confidence, lift, support,
    percent::BIGINT AS confidence_pct
FROM rules QUALIFY position <= 10"""


def long_tail_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules with a low support threshold to cover products beyond the best sellers."""
    lines = _load_basket_lines(spark, data_dir)
    return _format_rules(
        rules.mine_association_rules(
            lines, LONG_TAIL_SUPPORT, LONG_TAIL_CONFIDENCE, MIN_RULE_BASKETS
        )
    )


LONG_TAIL_RULES_SQL = f"""
{with_rules_sql(LONG_TAIL_SUPPORT, LONG_TAIL_CONFIDENCE, MIN_RULE_BASKETS)}
SELECT {RULE_COLUMNS_SQL} FROM rules"""


def rules_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules per country to find local purchasing patterns."""
    lines = _load_basket_lines(spark, data_dir, "country")
    rules_df = rules.mine_association_rules(
        lines, min_baskets=MIN_RULE_BASKETS, by=["country"]
    )
    return _format_rules(rules_df, "country")


RULES_BY_COUNTRY_SQL = f"""{with_rules_sql(min_baskets=MIN_RULE_BASKETS, market="country")}
SELECT market AS country, {RULE_COLUMNS_SQL} FROM rules"""


def cross_sell_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mined rules to each basket to suggest products it does not already contain."""
    lines = _load_basket_lines(spark, data_dir)
    return rules.cross_sell_suggestions(lines, rules.mine_association_rules(lines))


CROSS_SELL_SUGGESTIONS_SQL = f"""{with_rules_sql()}
SELECT invoice_no, consequent AS suggestion, max(confidence) AS confidence, count(*) AS rule_count
FROM (SELECT invoice_no, {_BASKET_ITEMS_SQL} AS items FROM sales GROUP BY invoice_no)
JOIN rules ON list_has_all(items, if_items) AND NOT list_contains(items, consequent)
GROUP BY ALL"""


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rules mined from historical sales against a holdout of newly delivered invoices."""
    history = _load_basket_lines(spark, data_dir)
    new_lines = get_valid_lines(landing_lines(spark, data_dir))
    holdout_metrics = rules.rule_holdout_check(
        rules.mine_association_rules(history), history, new_lines
    )
    return holdout_metrics.withColumn("antecedent", items_label("antecedent"))


RULE_HOLDOUT_CHECK_SQL = f"""{with_rules_sql()},
arrived AS (
    SELECT invoice_no, {_BASKET_ITEMS_SQL} AS items FROM {clean_sql("landing_lines")}
    WHERE invoice_no NOT IN (SELECT invoice_no FROM sales) GROUP BY invoice_no)
SELECT antecedent, consequent, confidence, count(invoice_no) AS antecedent_baskets,
    count(*) FILTER (list_contains(items, consequent)) AS hit_baskets,
    hit_baskets / nullif(antecedent_baskets, 0) AS new_confidence
FROM rules LEFT JOIN arrived ON list_has_all(items, if_items)
GROUP BY if_items, antecedent, consequent, confidence"""


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least 1% support. The reported estimates are exact counts."""
    frequent_pairs = baskets.mine_frequent_pairs(_load_basket_lines(spark, data_dir))
    return frequent_pairs.withColumnsRenamed(
        {"freq": "pair_estimate", "baskets": "basket_count"}
    )


APPROX_FREQUENT_PAIRS_SQL = f"""{_WITH_PAIRS}
SELECT a AS item_a, b AS item_b, pair_count AS pair_estimate, baskets AS basket_count
FROM pairs WHERE a < b AND 100 * pair_count >= baskets"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products that most often appear on the same invoice."""
    return pairs.bought_together(sales(spark, data_dir))


BOUGHT_TOGETHER_SQL = f"""{_WITH_PAIRS}
SELECT a AS description, row_number() OVER (PARTITION BY a ORDER BY pair_count DESC, b) AS position,
    b AS partner, pair_count, pair_count / a_freq AS confidence,
    confidence / (b_freq / baskets) AS lift
FROM pairs QUALIFY position <= 5"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the product affinity graph, for bundling and shelf placement."""
    return pairs.group_products_by_affinity(
        pairs.build_affinity_edges(sales(spark, data_dir))
    )


PRODUCT_AFFINITY_GROUPS_SQL = f"""{_WITH_PAIRS},
links AS MATERIALIZED (
    SELECT a, b FROM pairs
    WHERE pair_count >= 3 AND 100 * pair_count >= 15 * greatest(a_freq, b_freq)
        AND pair_count * baskets >= 2 * a_freq * b_freq),
reach(description, reached) AS (
    SELECT a, a FROM links UNION SELECT description, b FROM reach JOIN links ON reached = a)
SELECT description, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, link_count
FROM (SELECT description, min(reached) AS group_name FROM reach GROUP BY 1)
JOIN (SELECT a AS description, count(*) AS link_count FROM links GROUP BY 1) USING (description)"""
