"""Pack documents into training sequences using first-fit-decreasing bin packing.

Documents are partitioned into groups by a seeded hash, and each group is packed independently. A
group holds hundreds of sequences, enough to pack them densely, and its texts are shuffled once.
Identical rows have the same hash, so heavily duplicated rows are counted and split into salted
bundles to avoid skew.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import Columns, map_batches, iter_rows
from tillbook.llm.documents import document_id, sanitize_text
from tillbook.llm.tokens import TOKEN_ID_DTYPE, broadcast_encoder
from tillbook.scratch import measured, stage

# Maximum number of hot rows to bundle. Any other row, with its copies, is a tiny corpus fraction.
_BUNDLING_ROW_THRESHOLD = 100_000
_BUNDLES_PER_GROUP = 32

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough free capacity and return its index."""
        free, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        bin_index = node - self._leaves
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return bin_index


class Piece(NamedTuple):
    """A span of ``length`` tokens beginning at token offset ``start`` in a document."""

    document: int
    start: int
    length: int


@dataclass
class Sequence:
    """The pieces of one training sequence, in order."""

    pieces: list[Piece] = field(default_factory=list)
    length: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.length += piece.length

    def cut_off(self, max_tokens: int) -> Piece:
        """Remove and return up to ``max_tokens`` tokens from the end of the last piece."""
        doc_index, start, length = self.pieces.pop()
        remaining = max(length - max_tokens, 0)
        if remaining:
            self.pieces.append(Piece(doc_index, start, remaining))
        self.length -= length - remaining
        return Piece(doc_index, start + remaining, length - remaining)


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[Sequence]:
    """Pack documents of the given lengths, splitting them only at multiples of ``capacity``."""
    pieces = [
        Piece(doc_index, start, min(capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    tree = CapacityTree(len(pieces), capacity)
    sequences = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bin_index = tree.place(piece.length)
        if bin_index == len(sequences):
            sequences.append(Sequence())
        sequences[bin_index].add(piece)
    return sequences


def fill_gaps(sequences: list[Sequence], capacity: int, max_gap: int) -> list[Sequence]:
    """Redistribute the shortest sequences until at most one has a gap larger than ``max_gap``."""
    underfilled = (
        sequence for sequence in sequences if capacity - sequence.length > max_gap
    )
    pending = deque(sorted(underfilled, key=lambda sequence: sequence.length))
    while len(pending) > 1:
        shortest, longest = pending[0], pending[-1]
        longest.add(shortest.cut_off(capacity - longest.length))
        if capacity - longest.length <= max_gap:
            pending.pop()
        if not shortest.pieces:
            pending.popleft()
    return [sequence for sequence in sequences if sequence.pieces]


def _split_copies(rows: DataFrame, max_copies: Column) -> DataFrame:
    """Split each row into rows of at most ``max_copies`` copies, salting the ``draw`` hash."""
    copies = F.col("copies")
    return rows.withColumn(
        "first", F.explode(F.sequence(F.lit(0), copies - 1, max_copies))
    ).select(
        "doc_id",
        "text",
        F.xxhash64("draw", "first").alias("draw"),
        F.least(max_copies, copies - F.col("first")).alias("copies"),
    )


def _bundle_duplicates(duplicates: DataFrame, bundle_bytes: int) -> DataFrame:
    """Collapse identical rows into bundles of about ``bundle_bytes``.

    The split takes two stages so that no single task writes all of a row's bundles.
    """
    counts = duplicates.groupBy("doc_id", "text", "draw").agg(
        F.count("*").alias("copies")
    )
    bundle_size = F.ceil(bundle_bytes / (F.octet_length("text") + 1))
    chunk_size = bundle_size * F.ceil(F.sqrt(F.col("copies") / bundle_size))
    n_partitions = int(duplicates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _split_copies(
        _split_copies(counts, chunk_size).repartition(n_partitions, "draw"), bundle_size
    )


def _shuffle_into_groups(docs: DataFrame, group_bytes: int, seed: int) -> DataFrame:
    """Partition documents into contiguous groups, each sorted by a seeded hash.

    Returns ``group``, ``doc_id``, ``text`` and ``copies``.
    """
    rows = docs.select(
        document_id(), sanitize_text().cast("binary").alias("text")
    ).withColumns(
        {"draw": F.xxhash64(F.lit(seed), "doc_id", "text"), "copies": F.lit(1)}
    )
    key_stats = rows.groupBy("draw").agg(
        F.count("*").alias("copies"), F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    is_hot = (F.col("copies") > 1) & (F.col("bytes") > group_bytes)
    key_stats, metrics = measured(
        key_stats, stage, bytes=F.sum("bytes"), hot=F.count_if(is_hot)
    )
    if metrics["hot"]:
        top_keys = (
            key_stats.filter(is_hot)
            .orderBy(F.desc("bytes"), "draw")
            .limit(_BUNDLING_ROW_THRESHOLD)
        )
        hot_keys = F.broadcast(top_keys.select("draw"))
        bundle_bytes = math.ceil(group_bytes / _BUNDLES_PER_GROUP)
        bundles = _bundle_duplicates(
            rows.join(hot_keys, "draw", "left_semi"), bundle_bytes
        )
        rows = rows.join(hot_keys, "draw", "left_anti").unionByName(bundles)
    group_id = F.pmod("draw", F.lit(math.ceil((metrics["bytes"] or 1) / group_bytes)))
    return (
        rows.withColumn("group", group_id)
        .repartition("group")
        .sortWithinPartitions("group", "draw")
        .select("group", "doc_id", "text", "copies")
    )


def _split_oversized_group(
    rows: Iterator[tuple], max_bytes: int
) -> Iterator[list[tuple]]:
    """Yield a group's rows in chunks, starting a new chunk only after reaching ``max_bytes``."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(row)
        chunk_bytes += len(row[-1]) + 1
    yield chunk


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    max_gap: int | None = 8,
    group_bytes: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    The columns are ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids``
    (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``. Every token,
    including the ``end_id`` appended to each document, belongs to exactly one piece.

    First-fit decreasing never splits a document that fits in one sequence. Gaps larger than
    ``max_gap`` tokens are then filled from the shortest sequences; ``None`` disables this step.

    A null or empty text yields a piece containing only ``end_id``, and a long text spans multiple
    sequences. Null ids and duplicate rows are packed like any other row. Ties are broken by the
    seeded hash, so the result does not depend on partitioning. Other columns are ignored, and empty
    input returns an empty result.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_chunk(chunk: list[tuple], sequence_ids: Iterator[int]) -> Iterator[tuple]:
        doc_ids, texts = zip(*chunk)
        token_ids, bounds = encoder.value.encode(
            pa.array(texts, pa.large_binary()), end_id
        )
        lengths = np.diff(bounds).tolist()
        sequences = first_fit_decreasing(lengths, sequence_length)
        if max_gap is not None:
            sequences = fill_gaps(sequences, sequence_length, max_gap)
        for sequence, sequence_id in zip(sequences, sequence_ids):
            offset = 0
            for doc_index, start, length in sequence.pieces:
                token_bytes = token_ids[bounds[doc_index] + start :][:length].tobytes()
                yield doc_ids[doc_index], start, length, token_bytes, lengths[
                    doc_index
                ], sequence_id, offset
                offset += length

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group_id, bundles in groupby(iter_rows(batches), itemgetter(0)):
            rows = (
                (doc_id, text)
                for _, doc_id, text, copies in bundles
                for _ in range(copies)
            )
            sequence_ids = count(group_id << 32)
            for chunk in _split_oversized_group(rows, 2 * group_bytes):
                yield list(zip(*pack_chunk(chunk, sequence_ids)))

    return map_batches(
        _shuffle_into_groups(docs, group_bytes, seed), pack_groups, _PIECES_SCHEMA
    )


def padded_length(n_tokens: Column, sequence_length: int = 1024) -> Column:
    """Return the sequence length after padding. Power-of-two lengths are not padded."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        F.lit(sequence_length)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, padded ``ids`` and attention-mask ``offsets`` for each sequence."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_bytes = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = (
        padded_length(F.col("n_tokens"), sequence_length) * TOKEN_ID_DTYPE.itemsize
    ).cast("int")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                token_bytes, n_bytes, F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
