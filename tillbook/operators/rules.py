"""Association rule mining, cross-sell suggestions and holdout evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import items_label, rounded_percent
from tillbook.functions.money import decimal_literal, ratio
from tillbook.operators.baskets import MIN_SUPPORT, mine_frequent_itemsets
from tillbook.operators.joins import Lookup, join_on, lookup, anti_join_large_table
from tillbook.operators.ranking import top_n
from tillbook.scratch import materialize

MIN_CONFIDENCE = 0.1
RULE_MEASURES = ("confidence", "lift", "support")


def filter_rules_by_confidence(
    candidates: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep the candidate rules that meet ``min_confidence`` and add ``RULE_MEASURES``.

    Requires the basket counts ``freq``, ``antecedent_freq``, ``consequent_freq`` and ``baskets``.
    """
    freq = F.col("freq")
    basket_count = F.col("baskets")
    confidence = freq / F.col("antecedent_freq")
    return candidates.filter(
        freq >= F.col("antecedent_freq") * decimal_literal(min_confidence)
    ).withColumns(
        {
            "confidence": confidence,
            "lift": confidence / (F.col("consequent_freq") / basket_count),
            "support": freq / basket_count,
        }
    )


def mine_association_rules(
    sales: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_baskets: int = 1,
    by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Mine all rules with a sorted ``antecedent`` of any size and a single ``consequent``.

    Thresholds are inclusive. ``counts`` is passed to ``mine_frequent_itemsets``.
    """
    itemsets = materialize(
        mine_frequent_itemsets(sales, min_support, min_baskets, by, counts=counts)
    )
    itemset_size = F.size("items")
    candidates = (
        itemsets.filter(itemset_size > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )
    antecedents = itemsets.select(
        *by, F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.filter(itemset_size == 1).select(
        *by,
        F.get("items", 0).alias("consequent"),
        F.col("freq").alias("consequent_freq")
    )
    candidates = join_on(candidates, antecedents, [*by, "antecedent"])
    rules = filter_rules_by_confidence(
        join_on(candidates, consequents, [*by, "consequent"]), min_confidence
    )
    return rules.select(
        *by, "antecedent", "consequent", *RULE_MEASURES, "freq", "antecedent_freq"
    )


def get_top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rules by confidence."""
    return top_n(
        rules, [F.desc("confidence"), F.desc("support"), "antecedent", "consequent"], n
    )


def rule_labels(rules: DataFrame) -> DataFrame:
    """Add dashboard columns: ``if_items`` (full antecedent), ``then_item``, ``confidence_pct``."""
    return rules.withColumns(
        {
            "if_items": items_label("antecedent"),
            "then_item": F.col("consequent"),
            "confidence_pct": rounded_percent(F.col("freq"), F.col("antecedent_freq")),
        }
    )


def _match_rules_to_baskets(sales: DataFrame, rules: Lookup) -> DataFrame:
    """Join baskets to rules whose antecedent they contain; ``hit`` means the consequent is present.

    Baskets are filtered to the products that appear in rules, and the first antecedent item is the
    join key, which limits the candidate rules per basket.
    """
    rule_items = rules.table.select(
        F.explode(F.array_append("antecedent", F.col("consequent"))).alias(
            "description"
        )
    )
    baskets = (
        lookup(
            sales.select("invoice_no", "description"),
            rule_items.distinct(),
            ["description"],
        )
        .groupBy("invoice_no")
        .agg(F.sort_array(F.collect_set("description")).alias("items"))
        .withColumn("first_item", F.explode("items"))
    )
    rule_cols = ["*", F.get("antecedent", 0).alias("first_item")]
    return (
        rules.join_to(baskets, ["first_item"], columns=rule_cols)
        .filter(F.size(F.array_except("antecedent", "items")) == 0)
        .withColumn("hit", F.array_contains("items", F.col("consequent")))
    )


def cross_sell_suggestions(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rule-suggested products missing from each basket, with the highest confidence."""
    return (
        _match_rules_to_baskets(sales, Lookup(rules))
        .filter(~F.col("hit"))
        .groupBy("invoice_no", F.col("consequent").alias("suggestion"))
        .agg(F.max("confidence").alias("confidence"), F.count("*").alias("rule_count"))
    )


def rule_holdout_check(
    rules: DataFrame, history: DataFrame, incoming_sales: DataFrame
) -> DataFrame:
    """Evaluate each rule on the invoices in ``incoming_sales`` that are not in ``history``."""
    incoming_items = incoming_sales.select("invoice_no", "description").distinct()
    rule_lookup = Lookup(rules.select("antecedent", "consequent", "confidence"))
    counts = (
        _match_rules_to_baskets(
            anti_join_large_table(incoming_items, history, ["invoice_no"]), rule_lookup
        )
        .groupBy("antecedent", "consequent")
        .agg(
            F.count("*").alias("antecedent_baskets"),
            F.count_if("hit").alias("hit_baskets"),
        )
    )
    return (
        join_on(rule_lookup.table, counts, ["antecedent", "consequent"], "left")
        .fillna(0, ["antecedent_baskets", "hit_baskets"])
        .withColumn(
            "new_confidence", ratio(F.col("hit_baskets"), F.col("antecedent_baskets"))
        )
    )
