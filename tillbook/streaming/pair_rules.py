"""One-to-one association rules, updated incrementally for invoices that can span batches.

A single table stores the total basket count and the basket counts per product and per pair of
tracked products. A product becomes tracked when it reaches the minimum support and stays tracked
until it falls below half of it. This bounds the number of pairs and avoids repeatedly recounting
products near the threshold. Each batch appends only its basket, product and pair count deltas.
Pairs are backfilled only for historical baskets that contain a newly tracked product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.money import decimal_literal, sum_or_zero
from tillbook.operators.baskets import MIN_SUPPORT
from tillbook.operators.frames import in_ranges, union_all
from tillbook.operators.joins import KeySet, Lookup
from tillbook.operators.rules import (
    MIN_CONFIDENCE,
    RULE_MEASURES,
    filter_rules_by_confidence,
)
from tillbook.plans.totals import append_partial_totals
from tillbook.scratch import materialize, stage
from tillbook.sources.store import Store
from tillbook.streaming.ingest import ingest_lines
from tillbook.streaming.job import StreamJob

# ``size`` is 0 for the total basket count, 1 for a product and 2 for a pair sorted by name.
# Rows are additive deltas; ``tracked`` is also a delta and sums to 1 or 0.
_COUNTS_SCHEMA = "size int, item string, partner string, freq bigint, tracked bigint"


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    sums = (sum_or_zero(name).alias(name) for name in ("freq", "tracked"))
    return (
        changes.groupBy("size", "item", "partner")
        .agg(*sums)
        .filter("freq != 0 OR tracked != 0")
    )


class PairCounts:
    """Basket, product and pair counts maintained incrementally from a store's clean table."""

    def __init__(self, store: Store, min_support: float = MIN_SUPPORT):
        self._lines = store.clean
        self._min_support = min_support
        self._table = store.table(
            f"totals/pairs_at_{min_support}", schema=StructType.fromDDL(_COUNTS_SCHEMA)
        )

    def catch_up(self) -> None:
        """Count the lines added since the last call, or fully recompute if any were deleted."""
        snapshot = self._table.snapshot()
        target_version = self._lines.version
        if snapshot.source_version == target_version:
            return
        counts = self._table.read(version=snapshot.version)
        new_lines = self._lines.added_between(snapshot.source_version, target_version)
        if new_lines is None:
            lines = self._lines.read(version=target_version)
            full_counts = self._changes(counts.limit(0), lines.limit(0), lines)
            self._table.replace(full_counts, source_version=target_version)
        else:
            deltas = self._changes(
                counts, self._lines.read(version=snapshot.source_version), new_lines
            )
            append_partial_totals(
                self._table, deltas, _sum_count_deltas, snapshot, target_version
            )

    def _changes(
        self, counts: DataFrame, history: DataFrame, new_lines: DataFrame
    ) -> DataFrame:
        """Compute the deltas to ``counts`` from appending ``new_lines`` to ``history``."""
        basket_items = _get_affected_baskets(new_lines, history, new_lines)
        freq_deltas = _compute_basket_and_item_deltas(basket_items)
        tracking = self._watched(
            union_all([counts.filter(F.col("size") < 2), freq_deltas])
        )
        if tracking.metrics["promoted"]:
            newly_tracked = [
                F.when(F.col("change") > 0, F.col("item")).alias("description")
            ]
            item_lines = history.dropna(subset="description")
            to_backfill = tracking.join_to(
                item_lines, ["description"], "left_semi", newly_tracked
            )
            basket_items = _get_affected_baskets(
                union_all([to_backfill, new_lines]), history, new_lines
            )
        pair_deltas = union_all(
            [
                _retract_untracked_pairs(counts, tracking),
                _find_uncounted_pairs(basket_items, tracking),
            ]
        )
        tracking_deltas = tracking.table.select(
            "size", "item", F.col("change").alias("tracked")
        )
        return _sum_count_deltas(
            union_all(
                [freq_deltas, tracking_deltas, pair_deltas.withColumn("size", F.lit(2))]
            )
        )

    def _watched(self, counts: DataFrame) -> Lookup:
        """Look up ``is_tracked`` and its ``change`` for currently or previously tracked items."""
        basket_count = counts.filter(F.col("size") == 0).agg(F.sum("freq")).scalar()
        min_freq = decimal_literal(self._min_support) * basket_count
        freq = F.col("freq")
        was_tracked = F.col("tracked") == 1
        is_tracked = (freq >= min_freq) | (was_tracked & (2 * freq >= min_freq))
        change = (F.col("is_tracked").cast("bigint") - F.col("tracked")).alias("change")
        return Lookup(
            _sum_count_deltas(counts.filter(F.col("size") == 1))
            .withColumn("is_tracked", is_tracked)
            .filter(was_tracked | F.col("is_tracked"))
            .select("size", "item", "is_tracked", change),
            promoted=F.count_if(F.col("change") > 0),
        )

    def rules(self, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
        """Return the current rules, each with one ``antecedent`` and one ``consequent`` product."""
        counts = _sum_count_deltas(self._table.read())
        basket_count = counts.filter(F.col("size") == 0).agg(F.max("freq")).scalar()
        both_directions = F.stack(F.lit(2), "item", "partner", "partner", "item")
        candidates = (
            counts.filter(F.col("size") == 2)
            .withColumn("baskets", basket_count)
            .filter(
                F.col("freq") >= F.col("baskets") * decimal_literal(self._min_support)
            )
            .select(
                both_directions.alias("antecedent", "consequent"), "freq", "baskets"
            )
        )
        for side in ("antecedent", "consequent"):
            item_counts = counts.filter("tracked = 1").select(
                F.col("item").alias(side), F.col("freq").alias(f"{side}_freq")
            )
            candidates = candidates.join(item_counts, side)
        rules = filter_rules_by_confidence(candidates, min_confidence)
        return rules.select("antecedent", "consequent", *RULE_MEASURES)


def _get_affected_baskets(
    lines: DataFrame, history: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return the items of each invoice in ``lines``, marked ``is_new`` if only in ``new_lines``."""
    key_cols = ["invoice_no", "description"]
    existing = stage(KeySet(lines, "invoice_no").pick_from(history.select(*key_cols)))
    flagged = [
        existing.withColumn("is_new", F.lit(False)),
        new_lines.withColumn("is_new", F.lit(True)),
    ]
    return materialize(
        in_ranges(union_all(flagged), key_cols)
        .groupBy("invoice_no", F.col("description").alias("item"))
        .agg(F.bool_and("is_new").alias("is_new"))
    )


def _compute_basket_and_item_deltas(basket_items: DataFrame) -> DataFrame:
    """Return a size-0 row per new basket and a size-1 row per product newly added to a basket."""
    baskets = basket_items.groupBy("invoice_no").agg(
        F.bool_and("is_new").alias("is_new")
    )
    deltas = [
        baskets.filter("is_new").select(F.lit(0).alias("size")),
        basket_items.filter("is_new")
        .dropna(subset="item")
        .select(F.lit(1).alias("size"), "item"),
    ]
    return union_all(deltas).withColumn("freq", F.lit(1))


def _retract_untracked_pairs(counts: DataFrame, tracking: Lookup) -> DataFrame:
    """Return deltas that zero out stored pairs containing a product that is no longer tracked."""
    pairs = counts.filter(F.col("size") == 2)
    for side in ("item", "partner"):
        columns = [
            F.col("item").alias(side),
            F.col("is_tracked").alias(f"{side}_stays"),
        ]
        pairs = tracking.join_to(pairs, [side], columns=columns)
    untracked_pairs = pairs.filter(~(F.col("item_stays") & F.col("partner_stays")))
    return untracked_pairs.select("item", "partner", (-F.col("freq")).alias("freq"))


def _find_uncounted_pairs(basket_items: DataFrame, tracking: Lookup) -> DataFrame:
    """Return one row per basket and pair of tracked products not yet counted for that basket."""
    is_uncounted = F.col("is_new") | (F.col("change") > 0)
    baskets = (
        tracking.join_to(basket_items, ["item"])
        .filter("is_tracked")
        .groupBy("invoice_no")
        .agg(
            F.sort_array(F.collect_list(F.when(is_uncounted, F.col("item")))).alias(
                "fresh"
            ),
            F.collect_list(F.when(~is_uncounted, F.col("item"))).alias("counted"),
        )
    )
    partners = F.concat(F.slice("fresh", 1, F.col("at")), "counted")
    return (
        baskets.select("*", F.posexplode("fresh").alias("at", "one"))
        .select("one", F.explode(partners).alias("other"))
        .select(
            F.least("one", "other").alias("item"),
            F.greatest("one", "other").alias("partner"),
            F.lit(1).alias("freq"),
        )
    )


def live_pair_rules(
    landing: str, store: Store, min_support: float = MIN_SUPPORT
) -> StreamJob:
    """Create a streaming job that keeps ``PairCounts(store, min_support).rules()`` up to date."""
    return ingest_lines(
        landing, store, "live_pair_rules", PairCounts(store, min_support).catch_up
    )
