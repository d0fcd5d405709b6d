"""Benchmark contamination detection using BM25 retrieval and n-gram overlap verification.

Each document is used as a query against a BM25 index of the benchmark items, searched with
block-max WAND. Only the retrieved candidates are verified. Terms are word n-grams, and each item's
threshold is the minimum score of any text that would pass verification, so pruning causes no false
negatives. With unigram terms, that threshold would be too low to prune anything.

For scoring, items are indexed as entries of at most ``_ENTRY_WORDS`` words. Documents are split
into overlapping passages of twice that length, so a copied entry always fits within one passage.
Each passage of a matched document is queried against the index, and no document text is shuffled.
Term statistics cover all items, so scores do not depend on how many blocks the index is split into.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import Columns, flat_map_texts, unique_column_name
from tillbook.llm.bm25 import CollectionStats, BM25Index, build_postings
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE_PATTERN,
    join_results,
    document_id,
    key_columns,
    sanitize_text,
)
from tillbook.llm.words import (
    Words,
    hash_ngrams,
    lookup_indices,
    concat_ranges,
    find_run_starts,
)
from tillbook.operators.joins import Lookup
from tillbook.operators.ranking import with_prefix_sums
from tillbook.scratch import measured, create_scratch_folder, stage
from tillbook.sources.files import Folder

_ENTRY_WORDS = 64
# Scores are rounded to six decimal places, so anything below this becomes zero.
_MIN_POSITIVE_SCORE = 1e-7
# Passages are searched in batches to keep at most this many scores in memory.
_SCORES_PER_SEARCH = 2**21

_MATCH_SCHEMA_TEMPLATE = (
    "item_id {}, score double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words that also occur in the document. Either overlap must reach ``min_overlap``,
    or the covered words must total at least half the item or ``enough_words``. A match of fewer
    than ``min_words`` words counts only if it covers the whole item.

    A passage's score is its BM25 score normalised by the entry's self-score. The first search uses
    ``min_score`` as its threshold. Lower-scoring matches need a second search but still count.
    """

    min_score: float = 0.3
    run_words: int = 5
    min_overlap: float = 0.7
    min_words: int = 8
    enough_words: int = 20


def _split_into_entries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Split items into evenly sized entries; return each word's entry and each entry's item."""
    entry_counts = -(-words.counts // _ENTRY_WORDS)
    item_idx = words.text_of
    entry_offsets = (
        (np.arange(len(item_idx)) - words.first[item_idx])
        * entry_counts[item_idx]
        // words.counts[item_idx]
    )
    return (np.cumsum(entry_counts) - entry_counts)[
        item_idx
    ] + entry_offsets, np.repeat(np.arange(len(entry_counts)), entry_counts)


def _build_item_postings(texts: pa.Array) -> Columns:
    """Return each posting's item, term and frequency, flagging the first posting of each entry."""
    words = Words.normalised(texts)
    entries, entry_to_item = _split_into_entries(words)
    vocabulary, term_idx, entry_idx, term_freqs = build_postings(entries, words.hashes)
    is_first = np.zeros(len(entry_idx), bool)
    is_first[np.unique(entry_idx, return_index=True)[1]] = True
    return (
        entry_to_item[entry_idx],
        vocabulary[term_idx].view(np.int64),
        term_freqs,
        is_first,
    )


def _min_shared_words(
    item_lengths: np.ndarray,
    question_lengths: np.ndarray,
    evidence: ContaminationCriteria,
) -> np.ndarray:
    """Return a lower bound on the number of words a text must share with each item to match."""
    part_lengths = np.array([question_lengths, item_lengths - question_lengths])
    part_threshold = np.where(
        part_lengths > 0, part_lengths * evidence.min_overlap, np.inf
    ).min(axis=0)
    total_threshold = np.minimum(item_lengths / 2, evidence.enough_words)
    required_words = np.floor(np.minimum(part_threshold, total_threshold))
    return np.maximum(
        required_words, np.minimum(item_lengths, evidence.min_words)
    ).clip(1)


class _Retriever:
    """A BM25 index over a subset of items, with n-grams of ``width`` words as terms."""

    def __init__(
        self, words: Words, items: np.ndarray, width: int, min_shared_words: np.ndarray
    ):
        self._width, self._items = width, items
        ngram_counts = words.counts[items] - width + 1
        ngrams = hash_ngrams(words.hashes, width)[
            concat_ranges(words.first[items], ngram_counts)
        ]
        min_shared_ngrams = np.ceil(min_shared_words[items] / width)
        self._index = BM25Index(
            np.repeat(np.arange(len(items)), ngram_counts),
            ngrams,
            needs=min_shared_ngrams,
        )

    def retrieve(self, words: Words) -> list[tuple[int, int]]:
        """Return the sorted (text, item) pairs that score high enough to need verification."""
        terms = lookup_indices(
            hash_ngrams(words.hashes, self._width), self._index.vocabulary
        )
        starts = np.flatnonzero(terms >= 0)
        rows = np.searchsorted(words.first, starts, "right") - 1
        is_within_text = starts + self._width <= words.first[rows + 1]
        rows, entries, _ = self._index.search(
            rows[is_within_text], terms[starts[is_within_text]], 1.0
        )
        return sorted(zip(rows.tolist(), self._items[entries].tolist()))


class _BenchmarkIndex:
    """Retrieval and scoring indexes for a block of items, plus word hashes for verification."""

    def __init__(
        self,
        items: pa.Table,
        collection_stats: CollectionStats,
        evidence: ContaminationCriteria,
    ):
        self.item_ids, questions, answers = (
            column.combine_chunks() for column in items.columns
        )
        words = Words.normalised(pc.binary_join_element_wise(questions, answers, " "))
        self._hashes = words.hashes
        self._first = words.first
        self._question_words = Words.normalised(questions).counts
        entries, self.item_of = _split_into_entries(words)
        self.index = (
            BM25Index(entries, words.hashes, collection_stats) if len(entries) else None
        )
        widths = np.minimum(words.counts, evidence.run_words)
        min_shared_words = _min_shared_words(
            words.counts, self._question_words, evidence
        )
        self._retrievers = [
            _Retriever(words, np.flatnonzero(widths == width), width, min_shared_words)
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def retrieve(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield candidate (text, item) pairs from BM25, a superset of those ``verify`` accepts."""
        for retriever in self._retrievers:
            yield from retriever.retrieve(words)

    def verify(
        self,
        item: int,
        get_ngrams: Callable[[int], np.ndarray],
        evidence: ContaminationCriteria,
    ) -> list[float | None] | None:
        """Return question and answer overlap with a text's sorted n-grams, or None if too low."""
        item_hashes = self._hashes[self._first[item] : self._first[item + 1]]
        width = min(evidence.run_words, len(item_hashes))
        item_ngrams = hash_ngrams(item_hashes, width)
        text_ngrams = get_ngrams(width)
        is_shared = np.searchsorted(text_ngrams, item_ngrams, "left") < np.searchsorted(
            text_ngrams, item_ngrams, "right"
        )
        is_covered = np.convolve(is_shared, np.ones(width, bool))
        if is_covered.sum() < min(evidence.min_words, len(item_hashes)):
            return None
        parts = np.split(is_covered, [self._question_words[item]])
        overlaps = [float(part.mean()) if len(part) else None for part in parts]
        meets_part_threshold = (
            max(overlap or 0 for overlap in overlaps) >= evidence.min_overlap
        )
        meets_total_threshold = is_covered.sum() >= min(
            len(item_hashes) / 2, evidence.enough_words
        )
        return overlaps if meets_part_threshold or meets_total_threshold else None


def _split_into_passages(
    words: Words, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and start and end word offsets of each passage in texts ``rows``."""
    passage_counts = np.maximum(-(-words.counts[rows] // _ENTRY_WORDS) - 1, 1)
    rows = np.repeat(rows, passage_counts)
    starts = words.first[rows] + _ENTRY_WORDS * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    return rows, starts, np.minimum(starts + 2 * _ENTRY_WORDS, words.first[rows + 1])


def _compute_best_scores(
    benchmark: _BenchmarkIndex,
    words: Words,
    pairs: set[tuple[int, int]],
    threshold: float,
) -> dict[tuple[int, int], float]:
    """Return the highest passage score for each (text, item) pair that reaches ``threshold``."""
    texts, items = np.array(list(pairs)).T
    rows, starts, ends = _split_into_passages(words, np.unique(texts))
    best_scores = {}
    batch_size = max(_SCORES_PER_SEARCH // benchmark.index.size, 1)
    for offset in range(0, len(rows), batch_size):
        batch = np.arange(offset, min(offset + batch_size, len(rows)))
        lengths = ends[batch] - starts[batch]
        hashes = words.hashes[concat_ranges(starts[batch], lengths)]
        terms = lookup_indices(hashes, benchmark.index.vocabulary)
        passages, entries, scores = benchmark.index.search(
            np.repeat(batch, lengths)[terms >= 0], terms[terms >= 0], threshold
        )
        hit_rows = rows[passages]
        hit_items = benchmark.item_of[entries]
        is_requested = np.isin(hit_rows << 32 | hit_items, texts << 32 | items)
        hit_pairs = zip(
            hit_rows[is_requested].tolist(), hit_items[is_requested].tolist()
        )
        for pair, score in zip(hit_pairs, scores[is_requested].round(6).tolist()):
            best_scores[pair] = max(score, best_scores.get(pair, 0.0))
    return best_scores


def _find_matches(
    benchmark: _BenchmarkIndex, evidence: ContaminationCriteria, words: Words
) -> Iterator[tuple]:
    """Yield (text index, item id, score, question overlap, answer overlap) for each match."""

    @lru_cache(maxsize=1)
    def get_sorted_ngrams(row: int, width: int) -> np.ndarray:
        return np.sort(
            hash_ngrams(words.hashes[words.first[row] : words.first[row + 1]], width)
        )

    verified = {
        (row, item): overlaps
        for row, item in benchmark.retrieve(words)
        if (
            overlaps := benchmark.verify(
                item, partial(get_sorted_ngrams, row), evidence
            )
        )
    }
    scores = {}
    for threshold in (
        max(evidence.min_score, _MIN_POSITIVE_SCORE),
        _MIN_POSITIVE_SCORE,
    ):
        if unscored := verified.keys() - scores.keys():
            scores |= _compute_best_scores(benchmark, words, unscored, threshold)
    for (row, item), overlaps in verified.items():
        yield row, benchmark.item_ids[item].as_py(), scores.get(
            (row, item), 0.0
        ), *overlaps


@lru_cache(maxsize=1)
def _load_index(name: str) -> list[_BenchmarkIndex]:
    """Load the index block from a file written by ``_stage_indexes``; empty if it has no rows."""
    with pq.ParquetFile(SparkFiles.get(name)) as file:
        return [
            pickle.loads(blob.as_buffer())
            for blob in file.read(use_threads=False)["index"]
        ]


def _match_texts(
    indexes: list[str], evidence: ContaminationCriteria, texts: pa.Array
) -> Columns:
    words = Words.normalised(texts)
    blocks = (block for name in indexes for block in _load_index(name))
    matches = [
        match for block in blocks for match in _find_matches(block, evidence, words)
    ]
    return list(zip(*matches)) or [[]] * 5


def to_question_answer_pairs(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, keeping its ``item_id``.

    The answer is the text after the last question mark or, without one, the last half of the words.
    """
    text = sanitize_text()
    question_length = F.length(text) - F.length(F.substring_index(text, "?", -1))
    words = F.split(F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " ")), " ")
    midpoint = F.ceil(F.size(words) / 2).cast("int")
    halves = F.slice(words, 1, midpoint), F.slice(words, midpoint + 1, midpoint)
    question, answer = (F.array_join(half, " ") for half in halves)
    return items.select(
        "item_id",
        F.when(question_length > 0, F.left(text, question_length))
        .otherwise(question)
        .alias("question"),
        F.when(question_length > 0, F.substr(text, question_length + 1))
        .otherwise(answer)
        .alias("answer"),
    )


def _assign_blocks(items: DataFrame, index_bytes: int) -> DataFrame:
    """Deduplicate items and assign them to blocks of at most ``index_bytes`` plus one item."""
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    item_bytes = (
        F.octet_length("question").cast("bigint") + F.octet_length("answer") + 16
    )
    distinct_df, metrics = measured(
        items.select("item_id", *text_cols).distinct(), bytes=F.sum(item_bytes)
    )
    if (metrics["bytes"] or 0) <= index_bytes:
        return distinct_df.withColumn("block", F.lit(0))
    offsets_df = with_prefix_sums(distinct_df, distinct_df.columns, before=item_bytes)
    block = F.floor(F.col("before") / index_bytes).alias("block")
    return stage(offsets_df.select(*distinct_df.columns, block))


def _stage_indexes(
    items: DataFrame, index_bytes: int, evidence: ContaminationCriteria
) -> list[str]:
    """Index each block of items in a Spark task, using term statistics from all blocks.

    Write the indexes to the shared scratch folder and return their ``SparkFiles`` names.
    """
    assigned_df = _assign_blocks(items, index_bytes)
    texts_df = assigned_df.select(
        "block", F.concat_ws(" ", "question", "answer").alias("text")
    )
    term_stats_df = (
        flat_map_texts(
            texts_df,
            _build_item_postings,
            "term bigint, frequency bigint, is_first boolean",
        )
        .groupBy("block", "term")
        .agg(
            F.count("*").alias("holders"),
            F.count_if("is_first").alias("entries"),
            F.sum("frequency").alias("words"),
        )
        .withColumn("holders", F.sum("holders").over(Window.partitionBy("term")))
    )
    term_stats_df, totals = measured(
        term_stats_df, stage, entries=F.sum("entries"), words=F.sum("words")
    )

    def build_block_index(block: pa.Table, term_stats: pa.Table) -> pa.Table:
        terms, doc_freqs = (term_stats[name].to_numpy() for name in ("term", "holders"))
        collection_stats = CollectionStats(
            **totals, terms=terms.view(np.uint64), holders=doc_freqs
        )
        benchmark = _BenchmarkIndex(
            block.drop_columns("block"), collection_stats, evidence
        )
        return pa.table({"index": [pickle.dumps(benchmark, pickle.HIGHEST_PROTOCOL)]})

    spark = items.sparkSession
    path = f"{create_scratch_folder(spark, 'indexes')}/blocks"
    blocks = assigned_df.groupBy("block").cogroup(term_stats_df.groupBy("block"))
    blocks.applyInArrow(build_block_index, "index binary").write.option(
        "maxRecordsPerFile", 1
    ).parquet(path)
    folder = Folder(spark, path)
    file_names = folder.names()
    for name in file_names:
        spark.sparkContext.addFile(f"{folder.path}/{name}")
    return file_names


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
    index_bytes: int = 2**22,
) -> DataFrame:
    """Return one row per match between a document and a benchmark item.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``DOCUMENT_KEY``,
    ``doc_id``, ``item_id``, the highest passage ``score``, ``question_overlap`` and
    ``answer_overlap``. Matching ignores case, punctuation and spacing. A benchmark larger than
    ``index_bytes`` is indexed in blocks of that size, which gives the same result and still takes
    a single pass over the documents.

    Texts and items are never truncated. Those that are null or have no words match nothing, and a
    question or answer without words has a null overlap. Null ids are preserved. Items are
    deduplicated, tied items are all reported, and duplicate documents are reported once per
    occurrence. Other columns are ignored. If either input is empty, the result is empty.
    """
    texts_df = docs.select(*key_columns(), document_id(), sanitize_text().alias("text"))
    schema = _MATCH_SCHEMA_TEMPLATE.format(
        items.schema["item_id"].dataType.simpleString()
    )
    indexes = _stage_indexes(items, index_bytes, evidence)
    return flat_map_texts(texts_df, partial(_match_texts, indexes, evidence), schema)


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and top scores."""
    matches_df = (
        find_contamination(docs, items, evidence)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(
                F.max(name).alias(name)
                for name in ("score", "question_overlap", "answer_overlap")
            ),
        )
    )
    return (
        docs.select(*key_columns(), document_id())
        .join(matches_df, list(DOCUMENT_KEY), "left")
        .select(
            "doc_id",
            F.isnotnull("score").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *matches_df.columns[-3:],
        )
        .fillna(0.0, matches_df.columns[-3:])
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    flag_col = unique_column_name(docs, "contaminated")
    matches_df = find_contamination(docs, items, evidence).select(
        *DOCUMENT_KEY, F.lit(True).alias(flag_col)
    )
    return (
        join_results(docs, Lookup(matches_df.distinct()).hinted())
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )
