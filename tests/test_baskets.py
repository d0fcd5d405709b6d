"""Tests for frequent itemsets, association rules and pairs against brute force and MLlib."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import make_basket_lines, create_sales_df
from tillbook.operators import baskets, pairs, rules


def generate_baskets(
    seed: int, basket_count: int, item_count: int, sizes
) -> list[list[str]]:
    rng = random.Random(seed)
    names = [f"P{number}" for number in range(item_count - 3)] + ["", "Ａ", "🌿"]
    return [sorted(rng.sample(names, rng.choice(sizes))) for _ in range(basket_count)]


def count_subsets(transactions, sizes) -> Counter:
    return Counter(
        subset
        for basket in transactions
        for n in sizes
        for subset in itertools.combinations(basket, n)
    )


@pytest.mark.parametrize("support", ["0.05", "0.3"])
def test_frequent_itemsets_of_any_size_match_brute_force(spark, support):
    transactions = (
        generate_baskets(1, 57, 12, range(1, 9)) + generate_baskets(2, 1, 12, [11]) * 3
    )
    sales = create_sales_df(spark, make_basket_lines(transactions))
    counts = count_subsets(transactions, range(1, 13))
    assert_rows_equal(
        baskets.mine_frequent_itemsets(sales, float(support)).select("items", "freq"),
        [
            (items, freq)
            for items, freq in counts.items()
            if freq >= Fraction(support) * 60
        ],
    )


@pytest.mark.parametrize("items", [64, 65])
def test_frequent_itemsets_are_exact_across_64_bit_mask_boundary(spark, items):
    transactions = generate_baskets(4, 300, items, [2, 3])
    counts = count_subsets(transactions, range(1, 4))
    assert len(count_subsets(transactions, [1])) == items
    itemsets = baskets.mine_frequent_itemsets(
        create_sales_df(spark, make_basket_lines(transactions)), 0.001
    )
    assert_rows_equal(itemsets.select("items", "freq"), list(counts.items()))


def test_association_rules_match_mllib(spark):
    sales = create_sales_df(
        spark, make_basket_lines(generate_baskets(3, 90, 10, range(1, 7)) + [[None]])
    )
    model = FPGrowth(minSupport=0.05, minConfidence=0.4).fit(
        baskets.build_invoice_baskets(sales)
    )
    expected = model.associationRules.select(
        F.sort_array("antecedent"), F.get("consequent", 0), *rules.RULE_MEASURES
    )
    rules_df = rules.mine_association_rules(sales, min_confidence=0.4)
    assert rules_df.filter(F.size("antecedent") > 1).count() > 0
    assert_rows_equal(
        rules_df.select("antecedent", "consequent", *rules.RULE_MEASURES), expected
    )


def test_rule_thresholds_are_inclusive_and_support_counts_empty_baskets(spark):
    transactions = [["A", "B"]] * 7 + [["A"]] * 63 + [[None]] * 30

    def mine_rules(extra_baskets, support=0.07):
        sales = create_sales_df(spark, make_basket_lines(transactions + extra_baskets))
        return rules.mine_association_rules(sales, support).select(
            "consequent", "confidence"
        )

    assert_rows_equal(mine_rules([]), [("A", 1.0), ("B", 0.1)])
    assert_rows_equal(mine_rules([[None]]), [])
    assert_rows_equal(mine_rules([["A"]], support=0.05), [("A", 1.0)])


def test_tied_rules_are_ordered_by_item_array_not_label(spark):
    rules_df = rules.mine_association_rules(
        create_sales_df(spark, make_basket_lines([["A", "A !", "B"]]))
    )
    top_rules = (
        rules.rule_labels(rules.get_top_rules(rules_df, 5))
        .orderBy("position")
        .collect()
    )
    assert [row.if_items for row in top_rules] == ["A", "A", "A + A !", "A + B", "A !"]


def test_cross_sell_excludes_items_already_in_basket(spark):
    sales = create_sales_df(
        spark, make_basket_lines([["A", "B", "C"], ["A", "B"], ["D"]])
    )
    suggestions = rules.cross_sell_suggestions(
        sales, rules.mine_association_rules(sales)
    )
    assert_rows_equal(suggestions, [("1", "C", 0.5, 3)])


@pytest.mark.parametrize("wide_baskets, most_bits", [(1, 4096), (14, 8), (70, 4096)])
def test_bought_together_is_exact_with_wide_and_tiled_baskets(
    spark, wide_baskets, most_bits
):
    transactions = generate_baskets(4, 25, 60, [1, 2, 3])
    transactions += generate_baskets(5, wide_baskets, 80, range(9, 50))
    counts = count_subsets(transactions, [2])
    partners = {}
    for pair, count in counts.items():
        for item, partner in itertools.permutations(pair):
            partners.setdefault(item, []).append((-count, partner))
    result = pairs.bought_together(
        create_sales_df(spark, make_basket_lines(transactions)), 5, 4, most_bits
    )
    assert_rows_equal(
        result.select("description", "position", "partner", "pair_count"),
        [
            (item, position, partner, -count)
            for item, candidates in partners.items()
            for position, (count, partner) in enumerate(sorted(candidates)[:5], 1)
        ],
    )


@pytest.mark.parametrize(
    "wide_baskets, products, most_bits", [(5, 40, 2), (70, 500, 4096)]
)
def test_affinity_groups_are_exact_with_wide_and_tiled_baskets(
    spark, wide_baskets, products, most_bits
):
    transactions = generate_baskets(6, 60, 30, [1, 2, 3])
    transactions += generate_baskets(7, wide_baskets, products, range(15, 30))
    transactions += [[f"set {number:02}" for number in range(70)]] * 3
    counts = count_subsets(transactions, [1, 2])
    expected_edges = [
        (a, b)
        for (a, b), pair_count in count_subsets(transactions, [2]).items()
        if pair_count >= 3
        and 100 * pair_count >= 15 * max(counts[a,], counts[b,])
        and pair_count * len(transactions) >= 2 * counts[a,] * counts[b,]
    ]
    assert expected_edges
    degrees, groups = Counter(itertools.chain(*expected_edges)), {}
    for a, b in expected_edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    sales = create_sales_df(spark, make_basket_lines(transactions))
    edges = pairs.build_affinity_edges(sales, wide_basket=4, most_bits=most_bits)
    assert_rows_equal(
        pairs.group_products_by_affinity(edges),
        [
            (item, min(group), len(group), degrees[item])
            for item, group in groups.items()
        ],
    )


@pytest.mark.parametrize("count", [2, 12])
def test_bought_together_avoids_pair_explosion_on_huge_baskets(spark, count):
    products = spark.range(60_000).select(
        F.format_string("P%05d", "id").alias("description")
    )
    sales = products.withColumn(
        "invoice_no", F.explode(F.lit(list(map(str, range(count)))))
    )
    result = pairs.bought_together(sales).filter(F.col("description") > "P00004")
    assert_rows_equal(
        result.groupBy("partner", "pair_count").count(),
        [(f"P0000{n}", count, 59_995) for n in range(5)],
    )
