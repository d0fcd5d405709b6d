"""Exact product co-occurrence counts, without minimum-support pruning.

The number of pairs is quadratic in basket size, so only narrow baskets are exploded into pairs.
Each wide basket, such as a placeholder invoice number covering most of the catalogue, is instead
encoded as one bit in a per-product bitmap; ``wide_baskets`` finds pairs that co-occur only there.

Pairs are generated and counted in the partition of one of their products, and those that cannot
appear in the result are pruned before the next shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import decimal_literal, sum_or_zero
from tillbook.operators import wide_baskets
from tillbook.operators.baskets import get_basket_items
from tillbook.operators.components import connected_components
from tillbook.operators.frames import (
    compute_task_count,
    union_all,
    with_columns_no_pushdown,
)
from tillbook.operators.joins import Lookup, lookup
from tillbook.operators.ranking import top_n, top_n_per_group, with_position
from tillbook.scratch import materialize, measured, stage
from tillbook.session import get_setting

# A basket with more products than this is wide.
WIDE_BASKET = 128

# Maximum bitmap size (512 bytes per product). The widest baskets are assigned bits first; any
# remaining wide baskets are split into tiles and exploded into pairs.
MOST_BITS = 4096

# Tile size for bitmap comparisons, as a multiple of the wide-basket threshold.
_TILE_FACTOR = 8

# Approximate number of pairs that use as much memory as one sales line.
_PAIRS_PER_ROW = 4


@dataclass(frozen=True)
class _EncodedBaskets:
    """Baskets with products encoded as integers that preserve description sort order.

    ``products`` holds each product's basket count (``freq``) and bitmap-encoded basket count
    (``wide``). ``patterns`` holds the bitmap (``bits``) of each product with ``wide > 0``.
    ``members`` and ``pairs`` count the items and pairs in baskets that are not bitmap-encoded.
    """

    count: int
    words: int
    members: int
    pairs: int
    products: Lookup
    patterns: Lookup
    ordinary_members: DataFrame

    def describe(self, pairs: DataFrame, *names: str) -> DataFrame:
        """Join product attributes on codes ``a`` and ``b`` as ``a_<name>`` and ``b_<name>``."""
        return _join_pair_products(self.products, pairs, *names)

    def with_shared_wide(self, pairs: DataFrame) -> DataFrame:
        """Return ``(a, b, count)`` of staged ``pairs`` with their shared ``wide`` basket count."""
        popcounts = (
            f"bit_count(a_bits[{word}] & b_bits[{word}])" for word in range(self.words)
        )
        shared_count = F.coalesce(F.expr(" + ".join(["0", *popcounts])), F.lit(0))
        parts = [pairs.filter("a_wide = 0").withColumn("wide", F.lit(0))]
        if self.words:
            with_bitmaps = _join_pair_products(
                self.patterns, pairs.filter("a_wide > 0"), "bits"
            )
            parts.append(with_bitmaps.withColumn("wide", shared_count))
        return union_all(part.select("a", "b", "count", "wide") for part in parts)


def _join_pair_products(products: Lookup, pairs: DataFrame, *names: str) -> DataFrame:
    for side in ("a", "b"):
        columns = [F.col(name).alias(f"{side}_{name}") for name in names]
        columns.append(F.col("code").alias(side))
        pairs = pairs if products.is_small else stage(pairs)
        pairs = products.join_to(pairs, [side], "left", columns)
    return pairs


def _encode(sales: DataFrame, wide_basket: int, most_bits: int) -> _EncodedBaskets:
    """Encode wide baskets as per-product bitmaps and assign tile counts to the rest."""
    members = stage(get_basket_items(sales))
    size, bit = F.col("size"), F.col("bit")
    size_aggs = {"members": sum_or_zero(size), "pairs": sum_or_zero(size * size)}
    wide_lookup, totals = measured(
        members.groupBy("invoice_no").agg(F.count("item").alias("size")),
        lambda sizes: Lookup(sizes.filter(size > wide_basket), baskets=F.count("*")),
        baskets=F.count("*"),
        **size_aggs,
    )
    num_words = math.ceil(min(wide_lookup.metrics["baskets"], most_bits) / 64)
    widest, bitmap_totals = measured(
        top_n(wide_lookup.table, [size.desc(), "invoice_no"], most_bits), **size_aggs
    )
    bit_indices = widest.select(
        "invoice_no", (F.col("position") - 1).cast("int").alias("bit")
    )
    members = members.dropna(subset="item").join(
        F.broadcast(bit_indices), "invoice_no", "left"
    )
    item_counts = members.groupBy("item").agg(
        F.count("*").alias("freq"), F.count(bit).alias("wide")
    )
    products = Lookup(
        with_position(item_counts, ["item"]).withColumnRenamed("position", "code"),
        top_freq=F.coalesce(F.max("freq"), F.lit(0)),
    )
    bitmap_words = (
        F.expr(f"bit_or(if(bit DIV 64 = {word}, 1L << bit % 64, 0))")
        for word in range(num_words)
    )
    bitmaps = Lookup(
        products.join_to(members.filter(bit.isNotNull()), ["item"])
        .groupBy("code", "freq")
        .agg(F.array(*bitmap_words).cast("array<bigint>").alias("bits"))
    )
    narrow_members = wide_lookup.join_to(
        members.filter(bit.isNull()), ["invoice_no"], "left"
    )
    num_tiles = F.coalesce(F.ceil(size / wide_basket), F.lit(1)).alias("tiles")
    return _EncodedBaskets(
        count=totals["baskets"],
        words=num_words,
        members=totals["members"] - bitmap_totals["members"],
        pairs=totals["pairs"] - bitmap_totals["pairs"],
        products=products,
        patterns=bitmaps,
        ordinary_members=products.join_to(
            narrow_members.select("invoice_no", "item", num_tiles), ["item"]
        ),
    )


def _collect_tile_neighbours(
    members: DataFrame, member: Column, num_partitions: int
) -> DataFrame:
    """Return a row per ``member`` (``own``) and basket tile, with its members as ``others``."""
    own_tile = F.pmod(F.xxhash64("code"), F.col("tiles"))
    other_tile = F.col("other_tile")
    low = F.least(own_tile, other_tile).alias("low")
    high = F.greatest(own_tile, other_tile).alias("high")
    block_keys = ["invoice_no", "low", "high"]
    is_low = F.col("is_low")
    blocks = (
        members.withColumn(
            "other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        .select(
            "invoice_no",
            low,
            high,
            (own_tile <= other_tile).alias("is_low"),
            member.alias("member"),
        )
        .repartition(num_partitions, *block_keys)
        .groupBy(*block_keys)
        .agg(
            F.collect_list(F.when(is_low, F.col("member"))).alias("lows"),
            F.collect_list(F.when(~is_low, F.col("member"))).alias("highs"),
        )
    )
    opposite_members = F.when(F.col("low") == F.col("high"), F.col("lows")).otherwise(
        F.col("highs")
    )
    sides = F.stack(F.lit(2), "lows", opposite_members, "highs", "lows").alias(
        "owners", "others"
    )
    return blocks.select(sides).select(F.explode("owners").alias("own"), "others")


def _count_narrow_basket_pairs(
    baskets: _EncodedBaskets,
    partners: DataFrame,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count co-occurrences of product ``a`` with each ``b`` in its ``partners``, then ``prune``.

    Extra columns are attributes of ``a`` and are preserved. Repartitioning hot keys (``is_hot``)
    would cause skew, so their pairs are partially aggregated in place and then merged.
    """
    spark = partners.sparkSession
    is_hot = F.col("is_hot")
    num_partitions = compute_task_count(spark, baskets.pairs // _PAIRS_PER_ROW)
    parts = [partners.filter(~is_hot).repartition(num_partitions, "a")]
    if baskets.products.metrics["top_freq"] > get_setting(spark, "taskRows"):
        parts.append(partners.filter(is_hot))

    def count_pairs(part: DataFrame) -> DataFrame:
        pairs = part.withColumn("b", F.explode("partners")).drop("partners", "is_hot")
        counts = pairs.filter(F.col("a") != F.col("b")).groupBy(*pairs.columns).count()
        return prune(counts).withColumns(
            {side: F.col(side).cast("bigint") for side in ("a", "b")}
        )

    return stage(union_all(map(count_pairs, parts)))


def _build_partner_lists(
    baskets: _EncodedBaskets,
    members: DataFrame,
    metric_cols: Sequence[str] = (),
    pair_filter: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """List ``partners`` passing ``pair_filter`` per basket and product ``a``, with its metrics."""
    spark = members.sparkSession
    own = F.col("own")
    others = F.col("others")
    is_hot = (F.col("freq") > get_setting(spark, "taskRows")).alias("is_hot")
    member = F.struct(
        F.col("code").cast("int").alias("code"), is_hot, "wide", *metric_cols
    )
    if pair_filter:
        others = F.filter(others, lambda other: pair_filter(own, other))
    neighbours = _collect_tile_neighbours(
        members, member, compute_task_count(spark, baskets.members)
    )
    partner_lists = with_columns_no_pushdown(
        neighbours, partners=others["code"]
    ).filter(F.size("partners") > 0)
    product_metrics = (own[name].alias(f"a_{name}") for name in ("wide", *metric_cols))
    return partner_lists.select(
        own["code"].alias("a"), "own.is_hot", *product_metrics, "partners"
    )


def _symmetrize_pairs(pairs: DataFrame, metric: Column) -> DataFrame:
    return pairs.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"), metric)


def _best_partners(pairs: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(pairs, ["a"], [F.desc("pair_count"), "b"], n)


def _select_top_n_candidates(pairs: DataFrame, n: int) -> DataFrame:
    """Keep each product's top ``n`` partners, plus any that could qualify via wide baskets."""
    rank_window = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    wide_count = F.col("a_wide")
    cutoff = F.nth_value("count", max(n, 1)).over(running_window)
    is_candidate = (F.row_number().over(running_window) <= n) | (
        (wide_count > 0) & (F.col("count") + wide_count >= cutoff)
    )
    return (
        pairs.withColumn("contends", is_candidate).filter("contends").drop("contends")
    )


def bought_together(
    sales: DataFrame,
    n: int = 5,
    wide_basket: int = WIDE_BASKET,
    most_bits: int = MOST_BITS,
) -> DataFrame:
    """Return the exact top ``n`` co-purchased products per product, by shared invoice count."""
    baskets = _encode(sales, wide_basket, most_bits)
    partners = _build_partner_lists(baskets, baskets.ordinary_members)
    pairs = baskets.with_shared_wide(
        _count_narrow_basket_pairs(
            baskets, partners, partial(_select_top_n_candidates, n=n)
        )
    )
    pair_count = (F.col("count") + F.col("wide")).alias("pair_count")
    top_pairs = _best_partners(pairs.select("a", "b", pair_count), n)
    if baskets.words:
        tile_size = _TILE_FACTOR * wide_basket
        wide_candidates = wide_baskets.find_partner_candidates(
            baskets.patterns.table, n, tile_size
        )
        grouped_pairs = (
            top_pairs.drop("position").unionByName(wide_candidates).groupBy("a", "b")
        )
        top_pairs = _best_partners(
            grouped_pairs.agg(F.max("pair_count").alias("pair_count")), n
        )
    confidence = F.col("pair_count") / F.col("a_freq")
    return baskets.describe(top_pairs, "item", "freq").select(
        F.col("a_item").alias("description"),
        "position",
        F.col("b_item").alias("partner"),
        "pair_count",
        confidence.alias("confidence"),
        (confidence / (F.col("b_freq") / baskets.count)).alias("lift"),
    )


def build_affinity_edges(
    sales: DataFrame,
    min_baskets: int = 3,
    min_share: float = 0.15,
    min_lift: float = 2,
    wide_basket: int = WIDE_BASKET,
    most_bits: int = MOST_BITS,
) -> DataFrame:
    """Build the product affinity graph as ``(a_item, b_item, links)`` edges.

    Two products are linked if they share at least ``min_baskets`` baskets and ``min_share`` of each
    product's baskets, with a lift of at least ``min_lift``. Products that always occur in the same
    wide baskets form a clique, so one row can represent multiple ``links`` of its ``a_item``.
    """
    baskets = _encode(sales, wide_basket, most_bits)

    def min_shared_count(freq: Column) -> Column:
        return F.greatest(
            F.ceil(freq * decimal_literal(min_share)), F.lit(min_baskets)
        ).cast("bigint")

    def is_edge(shared_count: Column) -> Column:
        lift_threshold = decimal_literal(min_lift) * F.col("a_freq") * F.col("b_freq")
        has_min_support = shared_count >= min_shared_count(
            F.greatest("a_freq", "b_freq")
        )
        return has_min_support & (
            shared_count * decimal_literal(baskets.count) >= lift_threshold
        )

    def is_candidate_pair(own: Column, other: Column) -> Column:
        """Keep a pair under its rarer product, if its frequency meets the other's threshold."""
        wins_tiebreak = (own["freq"] == other["freq"]) & (own["code"] < other["code"])
        return (own["freq"] >= other["needed"]) & (
            (own["freq"] < other["freq"]) | wins_tiebreak
        )

    def prune_by_upper_bound(pairs: DataFrame) -> DataFrame:
        return pairs.filter(F.col("count") + F.col("a_wide") >= F.col("a_needed"))

    freq, wide_count = F.col("freq"), F.col("wide")
    is_eligible = (freq >= min_baskets) & (
        freq * decimal_literal(min_lift) <= baskets.count
    )
    members = baskets.ordinary_members.filter(is_eligible).withColumn(
        "needed", min_shared_count(freq)
    )
    partners = _build_partner_lists(
        baskets, members, ["freq", "needed"], is_candidate_pair
    )
    narrow_pairs = baskets.with_shared_wide(
        _count_narrow_basket_pairs(baskets, partners, prune_by_upper_bound)
    )
    pairs = baskets.describe(narrow_pairs, "freq")
    linked_pairs = pairs.filter(
        is_edge(F.col("count") + wide_count) & ~is_edge(wide_count)
    )
    edges = _symmetrize_pairs(linked_pairs, F.lit(1).alias("links"))
    if baskets.words:
        products = baskets.patterns.table.filter(is_eligible).withColumn(
            "needed", min_shared_count(freq)
        )
        lift_ratio = (Fraction(str(min_lift)) / baskets.count).as_integer_ratio()
        edges = edges.union(
            wide_baskets.find_wide_basket_edges(
                products, lift_ratio, _TILE_FACTOR * wide_basket
            )
        )
    return baskets.describe(edges, "item").select("a_item", "b_item", "links")


def group_products_by_affinity(edges: DataFrame) -> DataFrame:
    """Find connected components of ``build_affinity_edges``, each named after its first product."""
    edges = materialize(edges)
    components = connected_components(edges.drop("links")).withColumnRenamed(
        "node", "description"
    )
    products = materialize(
        edges.groupBy(F.col("a_item").alias("description"))
        .agg(F.sum("links").alias("link_count"))
        .join(components, "description", "left")
        .withColumn("group_name", F.coalesce("root", "description"))
    )
    group_sizes = products.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return lookup(products, group_sizes, ["group_name"]).select(
        "description", "group_name", "group_size", "link_count"
    )
