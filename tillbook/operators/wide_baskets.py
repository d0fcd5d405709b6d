"""Product co-occurrence in wide baskets, computed without materializing all product pairs.

Each product has a ``bits`` bitmap with one bit per wide basket, widest first, so the co-occurrence
count of two products is the popcount of the AND of their bitmaps. Each basket is processed in
square tiles, and each task emits only a few results per product. A pair is evaluated in its
narrowest shared basket, so a product that requires t shared baskets skips its t - 1 widest.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.ranking import top_n_per_group
from tillbook.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TileSide = dict[str, np.ndarray]


def _set_bit_positions(word: Column, index: Column) -> Column:
    positions = F.sequence(64 * index, 64 * index + 63)
    set_positions = F.filter(positions, lambda bit: F.getbit(word, bit % 64) == 1)
    return F.when(word != 0, set_positions).otherwise(F.array())


def _explode_memberships(products: DataFrame, min_shared: Column) -> DataFrame:
    """Return one row per product and wide ``basket``, skipping its ``min_shared - 1`` widest."""
    basket_ids = F.flatten(F.transform("bits", _set_bit_positions))
    memberships = products.select(
        "*", F.posexplode(basket_ids).alias("wider", "basket")
    )
    return memberships.filter(F.col("wider") + 1 >= min_shared).drop("wider")


def _to_numpy_arrays(side: pa.ListScalar) -> TileSide:
    members = side.values
    columns = {field.name: members.field(field.name) for field in members.type}
    bits = (
        columns.pop("bits")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
    )
    return {name: values.to_numpy() for name, values in columns.items()} | {
        "bits": bits
    }


def _count_common_bits(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(rows), len(columns)), np.int16)
    for row_words, column_words in zip(rows.T, columns.T):
        counts += np.bitwise_count(row_words[:, None] & column_words)
    return counts


def _search_tiles(
    memberships: DataFrame,
    tile_size: int,
    search_fn: Callable[[int, TileSide, TileSide], tuple],
    output_cols: list[str],
) -> DataFrame:
    """Apply ``search_fn(basket, rows, columns)`` to each tile. Both sides are sorted by ``code``."""
    memberships, num_partitions = (
        stage(memberships),
        memberships.sparkSession.sparkContext.defaultParallelism,
    )
    block_counts = memberships.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("blocks")
    )
    member = F.struct("code", *memberships.drop("basket", "code").columns)
    block = F.pmod(F.xxhash64("code"), F.col("blocks"))
    other_block = F.col("other")
    sides = F.stack(
        F.lit(2),
        block,
        other_block,
        member,
        F.lit(None),
        other_block,
        block,
        F.lit(None),
        member,
    )
    tiles = (
        memberships.join(F.broadcast(block_counts), "basket")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("basket", sides.alias("down", "across", "row", "column"))
        # Tiles are compute-heavy relative to their size, so these partitions must not be coalesced.
        .repartition(num_partitions, "basket", "down", "across")
        .groupBy("basket", "down", "across")
        .agg(
            *(
                F.sort_array(F.collect_list(side)).alias(side)
                for side in ("row", "column")
            )
        )
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for basket, rows, columns in zip(
                batch["basket"], batch["row"], batch["column"]
            ):
                result = search_fn(
                    basket.as_py(), _to_numpy_arrays(rows), _to_numpy_arrays(columns)
                )
                yield pa.record_batch(
                    [values.astype(np.int64) for values in result], names=output_cols
                )

    return tiles.mapInArrow(
        search_batches, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _find_top_partners_in_tile(
    n: int, _basket: int, rows: TileSide, columns: TileSide
) -> tuple:
    pair_counts = _count_common_bits(rows["bits"], columns["bits"])
    top_indices = np.argsort(-pair_counts, axis=1, kind="stable")[:, :n]
    top_counts = np.take_along_axis(pair_counts, top_indices, axis=1)
    return (
        np.repeat(rows["code"], top_indices.shape[1]),
        columns["code"][top_indices].ravel(),
        top_counts.ravel(),
    )


def find_partner_candidates(products: DataFrame, n: int, tile_size: int) -> DataFrame:
    """Return ``(a, b, pair_count)`` for each product's top ``n`` partners in wide baskets only.

    Products with identical bitmaps tie, and ties are broken by code, so only the first ``n + 1``
    per bitmap can be a top partner and only those are searched. Similarly, a partner that shares
    just one basket must be among that basket's first ``n + 1`` products.
    """
    bitmaps = products.select("code", "bits").filter(
        F.exists("bits", lambda word: word != 0)
    )
    candidates = stage(top_n_per_group(bitmaps, ["bits"], ["code"], n + 1))
    multi_basket_pairs = _search_tiles(
        _explode_memberships(candidates.drop("position"), F.lit(2)),
        tile_size,
        partial(_find_top_partners_in_tile, n + 1),
        ["code", "b", "pair_count"],
    )
    memberships = _explode_memberships(
        candidates.withColumnRenamed("position", "place"), F.lit(1)
    )
    partners = memberships.select("basket", F.col("code").alias("b"))
    first_partners = top_n_per_group(partners, ["basket"], ["b"], n + 1)
    single_basket_pairs = memberships.filter("place = 1").join(
        F.broadcast(first_partners), "basket"
    )
    pair_counts = (
        multi_basket_pairs.union(single_basket_pairs.select("code", "b", F.lit(1)))
        .groupBy("code", "b")
        .agg(F.max("pair_count").alias("pair_count"))
    )
    top_pairs = top_n_per_group(
        pair_counts, ["code"], [F.desc("pair_count"), "b"], n + 1
    )
    partners_by_bitmap = top_pairs.join(
        candidates.filter("position = 1"), "code"
    ).select("bits", "b", "pair_count")
    return (
        lookup(bitmaps, partners_by_bitmap, ["bits"])
        .select(F.col("code").alias("a"), "b", "pair_count")
        .filter(F.col("a") != F.col("b"))
    )


def _find_edges_in_tile(
    lift: tuple[int, int], basket: int, rows: TileSide, columns: TileSide
) -> tuple:
    num_words = rows["bits"].shape[1]
    narrower_mask = np.packbits(
        np.arange(64 * num_words) > basket, bitorder="little"
    ).view("<u8")
    pair_counts = _count_common_bits(rows["bits"], columns["bits"])
    adjacency = (
        (pair_counts >= np.maximum.outer(rows["needed"], columns["needed"]))
        & (
            pair_counts * np.int64(lift[1])
            >= np.multiply.outer(rows["freq"] * lift[0], columns["freq"])
        )
        & np.not_equal.outer(rows["code"], columns["code"])
        & (_count_common_bits(rows["bits"] & narrower_mask, columns["bits"]) == 0)
    )
    row_codes = rows["code"][adjacency.any(axis=1)]
    adjacency = adjacency[adjacency.any(axis=1)]
    # Propagate minimum labels until each row holds the lowest column code in its component.
    sentinel = np.iinfo(np.int64).max
    col_labels = columns["code"]
    prev_labels = None
    while not np.array_equal(col_labels, prev_labels):
        row_labels = np.where(adjacency, col_labels, sentinel).min(axis=1)
        prev_labels = col_labels
        col_labels = np.where(adjacency, row_labels[:, None], sentinel).min(
            axis=0, initial=sentinel
        )
    has_edge = col_labels < sentinel
    return (
        np.append(row_codes, columns["code"][has_edge]),
        np.append(row_labels, col_labels[has_edge]),
        np.append(adjacency.sum(axis=1), np.zeros(has_edge.sum())),
    )


def find_wide_basket_edges(
    products: DataFrame, lift: tuple[int, int], tile_size: int
) -> DataFrame:
    """Return a reduced edge list ``(a, b, links)`` of products linked by wide baskets alone.

    Two products are linked if their co-occurrence count meets both ``needed`` thresholds and is at
    least the fraction ``lift`` of their ``freq`` values multiplied together. The reduced edges
    preserve connected components, and summing ``links`` per product gives its original degree.
    """
    memberships = _explode_memberships(
        products.select("code", "bits", "freq", "needed"), F.col("needed")
    )
    return _search_tiles(
        memberships, tile_size, partial(_find_edges_in_tile, lift), ["a", "b", "links"]
    )
