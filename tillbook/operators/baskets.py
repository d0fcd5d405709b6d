"""Market basket construction and frequent itemset mining.

A basket is the set of distinct descriptions on an invoice. Quantities are ignored, and an invoice
with no descriptions still counts as an empty basket. Duplicate lines do not affect baskets, so the
input only needs to be valid lines, which avoids the deduplication shuffle.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import decimal_literal
from tillbook.operators.frames import union_all, with_columns_no_pushdown
from tillbook.operators.joins import Lookup, lookup
from tillbook.scratch import materialize

MIN_SUPPORT = 0.05

# Once no prefix has more extensions than this, all remaining itemset sizes are counted in one pass.
_MAX_SHORT_TAIL_LENGTH = 7

# Maximum number of candidate items for which a basket is encoded as a bitmask.
_MASK_BITS = 64


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return one row per basket and ``item``, keeping null items to preserve empty baskets."""
    return sales.select("invoice_no", F.col("description").alias("item")).distinct()


def build_invoice_baskets(sales: DataFrame) -> DataFrame:
    """Collect each invoice's items into a sorted array. For export only; not used in mining."""
    return (
        get_basket_items(sales)
        .groupBy("invoice_no")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .withColumn("item_count", F.size("items"))
    )


def product_lines(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the line ``count`` per group and product, excluding null descriptions."""
    return sales.dropna(subset="description").groupBy(*by, "description").count()


def _count_items(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = product_lines(sales, by)
    totals = sales.groupBy(*by).agg(F.count_distinct("invoice_no").alias("baskets"))
    return (
        lookup(counts, totals, by)
        if by
        else counts.withColumn("baskets", totals.scalar())
    )


def _find_candidate_items(
    counts: DataFrame, min_support: float, min_baskets: int
) -> Lookup:
    """Return each group's potentially frequent products, with ids in ascending line count order.

    A product's line count is an upper bound on its basket count and can be aggregated map-side.
    """
    min_count = F.greatest(
        F.ceil(F.col("baskets") * decimal_literal(min_support)), F.lit(min_baskets)
    )
    return Lookup(
        counts.withColumn("needed", min_count.cast("bigint"))
        .filter(F.col("count") >= F.col("needed"))
        .orderBy("count", "description")
        .withColumn("id", F.monotonically_increasing_id()),
        last_id=F.coalesce(F.max("id"), F.lit(0)),
    )


def _encode_baskets(sales: DataFrame, items: Lookup, by: Sequence[str]) -> DataFrame:
    """Encode baskets as sorted candidate item ids (``tail``) with a basket count (``weight``).

    Bitmasks are used where possible: ``collect_set`` makes Spark sort all the rows in a task,
    whereas ``bit_or`` aggregates them incrementally.
    """
    matched = items.join_to(
        sales.select(*by, "invoice_no", "description"), [*by, "description"]
    )
    invoices = matched.groupBy(*by, "invoice_no", "needed")
    last_id = items.metrics["last_id"]
    if last_id >= _MASK_BITS:
        tails = invoices.agg(F.sort_array(F.collect_set("id")).alias("tail"))
        return tails.withColumn("weight", F.lit(1))
    ids = F.filter(
        F.sequence(F.lit(0), F.lit(last_id)), lambda bit: F.getbit("mask", bit) == 1
    )
    return (
        invoices.agg(F.bit_or(F.expr("shiftleft(1L, int(id))")).alias("mask"))
        .groupBy("mask", "needed")
        .agg(F.count("*").alias("weight"))
        .withColumn("tail", ids.cast("array<bigint>"))
    )


def _merge_projections(projections: DataFrame) -> DataFrame:
    """Merge duplicate projections into one row, summing their weights."""
    return projections.groupBy("prefix", "tail", "needed").agg(
        F.sum("weight").alias("weight")
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix and keeping later items as the tail."""
    return projections.select("*", F.posexplode("tail").alias("at", "id")).select(
        F.array_append("prefix", F.col("id")).alias("prefix"),
        F.slice("tail", F.col("at") + 2, F.size("tail")).alias("tail"),
        "needed",
        "weight",
    )


def _count_frequent_candidates(candidates: DataFrame, *keys: str) -> DataFrame:
    counts = candidates.groupBy(*keys, "needed").agg(F.sum("weight").alias("freq"))
    return counts.filter(F.col("freq") >= F.col("needed")).drop("needed")


def _find_frequent_extensions(projections: DataFrame) -> Lookup:
    """Return the items that extend each prefix to a frequent itemset, with support counts."""
    itemsets = _count_frequent_candidates(
        projections.withColumn("id", F.explode("tail")), "prefix", "id"
    )
    return Lookup(
        itemsets.groupBy("prefix").agg(
            F.collect_list(F.struct("id", "freq")).alias("extensions")
        ),
        longest=F.coalesce(F.max(F.size("extensions")), F.lit(0)),
    )


def _mine_short_tails(projections: DataFrame) -> DataFrame:
    """Return the frequent itemsets formed by a prefix and two or more items of its short tail."""
    subset_masks = F.sequence(F.lit(3), F.pow(F.lit(2), F.size("tail")).cast("int") - 1)
    subset_items = F.filter("tail", lambda _, index: F.getbit("subset", index) == 1)
    candidates = (
        projections.withColumn("subset", F.explode(subset_masks))
        .filter(F.bit_count("subset") > 1)
        .withColumn("ids", F.concat("prefix", subset_items))
    )
    return _count_frequent_candidates(candidates, "ids")


def _grow_itemsets(baskets: DataFrame, pairs_only: bool) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(ids, freq)`` whose union contains every frequent itemset."""
    projections = materialize(_merge_projections(baskets))
    singletons = _count_frequent_candidates(
        projections.withColumn("id", F.explode("tail")), "id"
    )
    yield singletons.select(F.array("id").alias("ids"), "freq")
    while True:
        projections = _extend_prefixes(projections)
        extensions = _find_frequent_extensions(projections)
        yield extensions.table.select("prefix", F.inline("extensions")).select(
            F.array_append("prefix", F.col("id")).alias("ids"), "freq"
        )
        if pairs_only or extensions.metrics["longest"] < 2:
            return
        can_extend_twice = F.size("tail") >= 2
        pruned_tail = F.sort_array(F.array_intersect("tail", F.col("extensions.id")))
        matched = extensions.join_to(projections.filter(can_extend_twice), ["prefix"])
        projections = _merge_projections(
            with_columns_no_pushdown(matched, tail=pruned_tail).filter(can_extend_twice)
        )
        if extensions.metrics["longest"] <= _MAX_SHORT_TAIL_LENGTH:
            yield _mine_short_tails(projections)
            return
        projections = materialize(projections)


def mine_frequent_itemsets(
    sales: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_baskets: int = 1,
    by: Sequence[str] = (),
    pairs_only: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Mine all itemsets that meet ``min_support`` and occur in at least ``min_baskets`` baskets.

    Returns the sorted ``items``, their exact ``freq`` and the total number of ``baskets``. With
    ``by``, all groups are mined together and support is computed per group. ``pairs_only`` limits
    itemsets to two items. Passing precomputed ``counts`` (``product_lines`` plus each group's
    ``baskets``) saves two passes over the data.

    This is pattern growth with aggregations instead of in-memory FP-trees, so no task holds all
    the baskets of a popular product. Each basket is first pruned to the candidate items, whose
    count is bounded by mean lines per invoice divided by ``min_support``, regardless of invoice
    size. It is then projected onto each frequent ``prefix`` it contains, keeping as ``tail`` only
    the items that can still extend that prefix.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    counts = _count_items(sales, by) if counts is None else counts
    items = _find_candidate_items(counts, min_support, min_baskets)
    baskets = _encode_baskets(sales, items, by).withColumn(
        "prefix", F.array().cast("array<bigint>")
    )
    itemsets = union_all(_grow_itemsets(baskets, pairs_only))
    return (
        items.join_to(itemsets.withColumn("id", F.explode("ids")), ["id"])
        .groupBy(*by, "ids", "freq", "baskets")
        .agg(F.sort_array(F.collect_list("description")).alias("items"))
        .select(*by, "items", "freq", "baskets")
    )


def mine_frequent_pairs(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the product pairs that meet ``min_support``, with their ``freq``.

    Pruning infrequent products first makes exact counts as cheap as an approximate sketch.
    """
    itemsets = mine_frequent_itemsets(sales, min_support, pairs_only=True)
    return itemsets.filter(F.size("items") == 2).select(
        F.get("items", 0).alias("item_a"),
        F.get("items", 1).alias("item_b"),
        "freq",
        "baskets",
    )
