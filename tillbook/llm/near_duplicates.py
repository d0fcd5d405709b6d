"""Near-duplicate detection using bottom-k MinHash sketches.

1. Hash all shingles with one function and keep each document's k smallest hashes. Documents with
   identical shingle sets collapse into one node.
2. Similar nodes share most sketch values, so index each node under its rarest values only (prefix
   filtering). This keeps boilerplate out of the inverted lists.
3. Select a hub for each list. Lists with the same hub form a neighbourhood, which is split into
   blocks of bounded size.
4. Within a block, generate candidates from list overlaps, filter them with union sketches and
   verify them on the full sets. Each task emits only a spanning forest, not all matching pairs.
5. Replicate a few pivots to every block to connect most of a large cluster. Compare the remaining
   members with every block, unless their count of unique shingles rules out any match.

A cluster of duplicates therefore takes time linear in its size and is spread over many tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Columns,
    iter_column_batches,
    map_batches,
    iter_rows,
    flat_map_texts,
    unique_column_name,
)
from tillbook.llm.bottom_k import SimilarityConfig, Tile, compute_shingle_sets
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_id,
    key_columns,
    select_keyed_texts,
    find_duplicate_values,
    sanitize_text,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import Lookup, lookup, salted_join
from tillbook.scratch import stage

# Target documents per block. Documents above _USUAL_SHINGLES count proportionally more.
_BLOCK_DOCUMENTS = 512
_USUAL_SHINGLES = 2048
_MEMBERS_PER_PIVOT = 32

_MEMBER = ("hub", "node", "lists", "n_shingles", "values")


def _sketches(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    return (
        range(len(shingle_sets)),
        [len(hashes) for hashes in shingle_sets],
        [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        [hashes[: similarity.sketch_size] for hashes in shingle_sets],
    )


def _compute_full_shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> Columns:
    return range(len(texts)), compute_shingle_sets(texts, similarity.shingle_words)


def _build_inverted_lists(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each ``node`` by enough of its rarest values that similar nodes share a ``value``."""
    sketch_values = nodes.select(
        "node", "n_shingles", F.explode("sketch").alias("value")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("occurrences", "value")))
    num, denom = similarity.ratio
    max_unshared = F.least(
        F.floor(F.col("n_shingles") * (denom - num) / num),
        F.lit(similarity.most_unshared),
    )
    n_unique = F.least("n_shingles", F.lit(similarity.sketch_size)) - F.size("shared")
    prefix = F.slice(
        "shared.value", 1, F.greatest(max_unshared + 1 - n_unique, F.lit(0)).cast("int")
    )
    return (
        find_duplicate_values(sketch_values, "value")
        .groupBy("node", "n_shingles")
        .agg(by_frequency.alias("shared"))
        .select(
            "node",
            "n_shingles",
            n_unique.alias("private"),
            F.explode(prefix).alias("value"),
        )
    )


def _build_neighbourhoods(inverted_lists: DataFrame) -> DataFrame:
    """Return ``(hub, node, lists)``. A list's hub is its node with the fewest unique values."""
    hubs = (
        inverted_lists.groupBy("value")
        .agg(
            F.min(F.struct("private", "node"))["node"].alias("hub"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    return (
        lookup(inverted_lists, hubs.drop("size"), ["value"])
        .groupBy("hub", "node", "n_shingles")
        .agg(F.collect_list("value").alias("lists"))
    )


def _is_pivot() -> Column:
    """Flag nodes replicated to every block: the hub, plus a sample in case the hub is atypical."""
    is_sampled = (
        F.pmod(F.xxhash64("node", "hub"), F.col("blocks") * _MEMBERS_PER_PIVOT) == 0
    )
    return is_sampled | (F.col("node") == F.col("hub"))


def _link_tiles(
    members: DataFrame, similarity: SimilarityConfig, confirm: bool
) -> DataFrame:
    """Compute connected components within each tile.

    ``leader`` is the component's representative, a pivot if possible. ``alone`` marks singletons.
    """

    def iter_rows_with_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = batch["values"].to_numpy(zero_copy_only=False)
            for row, hashes in zip(
                iter_rows([batch.drop_columns("values")]), shingle_sets
            ):
                yield *row, hashes

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(iter_rows_with_arrays(batches), itemgetter(0, 4)):
            hubs, nodes, lists, sizes, _, probes, shingle_sets = zip(*rows)
            leaders = Tile(similarity, lists, sizes, shingle_sets).components(
                np.array(probes), confirm
            )
            is_singleton = np.bincount(leaders)[leaders] == 1
            yield from zip(
                hubs, nodes, np.array(nodes)[leaders].tolist(), is_singleton.tolist()
            )

    tiles = (
        members.select(*_MEMBER, "tile", "probe")
        .repartition("hub", "tile")
        .sortWithinPartitions("hub", "tile", ~_is_pivot(), "node")
    )
    return map_batches(
        tiles,
        lambda batches: iter_column_batches(link_partition(batches)),
        "hub bigint, node bigint, leader bigint, alone boolean",
    )


def _count_blocks(members: DataFrame, name: str, block_documents: int) -> DataFrame:
    weight = F.greatest(F.col("n_shingles") / _USUAL_SHINGLES, F.lit(1))
    return members.groupBy("hub").agg(
        F.ceil(F.sum(weight) / block_documents).alias(name)
    )


def _assigned_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _find_unlinkable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(hub, node)`` for members with too many unique shingles to match any neighbour.

    The smaller set of a matching pair shares enough shingles to match a set of its own size. Every
    member must therefore share enough to match the smallest set that meets this condition.
    """
    unique_counts = (
        members.select("hub", "node", F.explode("values").alias("value"))
        .groupBy("hub", "value")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("own"))
    )
    member_stats = stage(
        members.select("hub", "node", "n_shingles").join(
            unique_counts, ["hub", "node"], "left"
        )
    )
    size, (num, denom) = F.col("n_shingles"), similarity.ratio

    def can_match(other_size: Column) -> Column:
        return (size - F.coalesce("own", F.lit(0))) * (num + denom) >= num * (
            size + other_size
        )

    min_sizes = (
        member_stats.filter(can_match(size))
        .groupBy("hub")
        .agg(F.min(size).alias("smallest"))
    )
    return (
        lookup(member_stats, min_sizes, ["hub"], "left")
        .filter(~can_match(F.coalesce("smallest", size)))
        .select("hub", "node")
    )


def _find_unconnected_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return members that no block linked to their neighbourhood's most frequent leader."""
    with_leaders = stage(
        members.select("hub", "node", "n_shingles").join(links, ["hub", "node"])
    )
    leader_counts = with_leaders.groupBy("hub", "leader").count()
    top_leaders = leader_counts.groupBy("hub").agg(
        F.max(F.struct("count", "leader"))["leader"].alias("main")
    )
    return (
        lookup(with_leaders, top_leaders, ["hub"])
        .groupBy("hub", "node", "n_shingles")
        .agg(F.bool_or(F.col("leader") == F.col("main")).alias("connected"))
        .filter("NOT connected")
    )


def _stray_tiles(
    members: DataFrame, strays: DataFrame, block_documents: int
) -> DataFrame:
    """Pair each block of unconnected members (the probes) with every block of its neighbourhood."""
    block_counts = Lookup(_count_blocks(strays, "stray_blocks", block_documents))
    affected_members = block_counts.join_to(members, ["hub"])
    probes = affected_members.join(
        strays.select("hub", "node"), ["hub", "node"]
    ).withColumns(
        {
            "row": _assigned_block_id("stray_blocks"),
            "column": F.explode(_all_block_ids("blocks")),
        }
    )
    candidates = affected_members.withColumns(
        {
            "row": F.explode(_all_block_ids("stray_blocks")),
            "column": _assigned_block_id("blocks"),
        }
    )
    return (
        probes.withColumn("probe", F.lit(True))
        .unionByName(candidates.withColumn("probe", F.lit(False)))
        .withColumn("tile", F.col("row") * F.col("blocks") + F.col("column"))
    )


def _build_edges(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all verified matches."""
    members = stage(
        _build_neighbourhoods(stage(_build_inverted_lists(nodes, similarity)))
    )
    members = lookup(
        members, _count_blocks(members, "blocks", block_documents), ["hub"]
    )

    # Prune false positives using the sketches, before computing or shuffling any full shingle set.
    with_sketches = members.filter("blocks = 1").join(
        nodes.select("node", F.col("sketch").alias("values")), "node"
    )
    candidate_links = _link_tiles(
        with_sketches.withColumns({"tile": F.lit(0), "probe": F.lit(True)}),
        similarity,
        confirm=False,
    )
    members = stage(
        members.join(candidate_links.filter("alone"), ["hub", "node"], "left_anti")
    )

    candidate_keys = nodes.select("node", *DOCUMENT_KEY).join(
        members, "node", "left_semi"
    )
    texts = (
        lookup(select_keyed_texts(docs), candidate_keys, DOCUMENT_KEY)
        .select("node", "text")
        .distinct()
    )
    shingle_sets = stage(
        flat_map_texts(
            texts,
            partial(_compute_full_shingle_sets, similarity),
            "values array<bigint>",
        )
    )
    unlinkable = _find_unlinkable_members(
        members.filter("blocks > 1").join(shingle_sets, "node"), similarity
    )
    members = members.join(unlinkable, ["hub", "node"], "left_anti").join(
        shingle_sets, "node"
    )

    tile_ids = F.when(_is_pivot(), _all_block_ids("blocks")).otherwise(
        F.array(_assigned_block_id("blocks"))
    )
    blocks = members.withColumns({"tile": F.explode(tile_ids), "probe": F.lit(True)})
    block_links = stage(_link_tiles(blocks, similarity, confirm=True))

    multi_block_members = members.filter("blocks > 1")
    unconnected = stage(_find_unconnected_members(multi_block_members, block_links))
    if unconnected.isEmpty():
        return block_links.select("node", "leader")
    cross_block_links = _link_tiles(
        _stray_tiles(multi_block_members, unconnected, block_documents),
        similarity,
        confirm=True,
    )
    return block_links.union(cross_block_links).select("node", "leader")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``doc_id``, ``n_shingles`` and ``keeper`` for every row.

    ``keeper`` identifies the canonical document of the row's component.
    """
    sketches = flat_map_texts(
        docs.select(document_id(), *key_columns(), sanitize_text().alias("text")),
        partial(_sketches, similarity),
        "n_shingles bigint, fingerprint binary, sketch array<bigint>",
    )
    rows = stage(sketches.withColumn("node", F.monotonically_increasing_id()))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *DOCUMENT_KEY)
    distinct_sets = stage(
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("node").alias("node"), F.min(sort_key).alias("keeper"))
    )
    redundant_nodes = rows.select("node").join(distinct_sets, "node", "left_anti")
    nodes = lookup(rows, redundant_nodes, ["node"], "left_anti")

    roots = connected_components(_build_edges(docs, nodes, similarity, block_documents))
    with_roots = distinct_sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    canonical_docs = with_roots.groupBy("root").agg(F.min("keeper").alias("keeper"))
    with_canonical = salted_join(
        with_roots.select("fingerprint", "root"), canonical_docs, ["root"]
    ).drop("root")
    doc_metadata = rows.drop("sketch")
    return salted_join(doc_metadata, with_canonical, ["fingerprint"], "left").select(
        *DOCUMENT_KEY,
        "doc_id",
        "n_shingles",
        F.coalesce("keeper", sort_key).alias("keeper"),
    )


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = _BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. The threshold is inclusive. ``block_documents`` affects only task size.

    Null texts and texts without words match nothing. Rows with a null id are matched as usual, but
    ``component_id`` is null only if every id in the component is null. Duplicate input rows produce
    identical output rows. Other columns are ignored, and empty input returns an empty result.
    """
    component_id = F.col("keeper.doc_id")
    return _assign_components(docs, similarity, block_documents).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _deduplicate_by_key(repeated: DataFrame) -> DataFrame:
    """Keep one row per id and text, chosen deterministically so task retries pick the same row."""
    row = F.struct("*")
    first_row = F.min_by(row, F.to_json(row.dropFields("text"))).alias("first")
    return repeated.groupBy("doc_id", "text").agg(first_row).select("first.*")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row of ``docs`` per component, dropping exact duplicates as well.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    copies_col = unique_column_name(docs, "copies")
    is_canonical = F.struct(*DOCUMENT_KEY) == F.struct(
        *(f"keeper.{key}" for key in DOCUMENT_KEY)
    )
    duplicate_keys = (
        _assign_components(docs, similarity, _BLOCK_DOCUMENTS)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count_if(is_canonical).alias(copies_col))
        .filter(F.col(copies_col) != 1)
    )
    duplicate_lookup = Lookup(
        duplicate_keys, repeated=F.count_if(F.col(copies_col) > 1)
    )
    flagged_docs = join_results(docs, duplicate_lookup.hinted())
    deduplicated = flagged_docs.filter(F.isnull(copies_col))
    if duplicate_lookup.metrics["repeated"]:
        deduplicated = deduplicated.union(
            _deduplicate_by_key(flagged_docs.filter(F.col(copies_col) > 1))
        )
    return deduplicated.drop(copies_col)
