"""Exact substring deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for each window of ``min_words``
words: the shorter n-gram with the minimum hash. Identical windows select the same anchor, so
joining documents on about a twelfth of their words finds every repeat. Seeds that share an anchor
are extended word by word in both directions across the windows that selected them, and matches of
at least ``min_words`` are merged into each document's maximal repeats.

Seeds of high-frequency anchors skip the pairwise comparison. Each is expanded into its windows,
which are then counted. This finds the same matches for any number of duplicates.

Recomputing the winnowing is cheaper than shuffling its output. Seeds are therefore shuffled as
indices within their document, and documents that share an anchor are winnowed again to recover
each seed's words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import Columns, map_batches, flat_map_texts, with_text_results
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    key_columns,
    select_keyed_texts,
    find_duplicate_values,
    sanitize_text,
)
from tillbook.llm.words import (
    Words,
    hash_ngrams,
    concat_ranges,
    find_run_starts,
    sliding_reduce,
)
from tillbook.scratch import stage

_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>,"
    " kept_text string"
)

# Matches are packed as ``start * _LENGTHS + length``, a quarter of the size of a struct.
_LENGTHS = 2**32


class _Seeds:
    """The winnowing seeds for a batch of texts, ordered by position.

    For each seed, ``rows`` holds the text index, ``anchors`` the anchor hash and ``at`` the index
    of the anchor's first word. The windows that selected it span the words ``[first, stop)``.
    """

    def __init__(self, min_words: int, anchor_words: int, texts: pa.Array):
        self.words = words = Words(texts)
        hashes = hash_ngrams(words.hashes, anchor_words)
        sort_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        windows = words.window_starts(min_words)
        min_keys = sliding_reduce(sort_keys, min_words - anchor_words + 1, np.minimum)
        anchor_starts = min_keys[windows].astype(np.uint32).astype(np.int64)
        run_starts = find_run_starts(anchor_starts)
        self.at = anchor_starts[run_starts]
        self.first = windows[run_starts]
        self.stop = (
            self.first + np.diff(run_starts, append=len(windows)) + min_words - 1
        )
        self.rows, self.anchors = words.text_of[self.at], hashes[self.at].view(np.int64)
        self._before = np.searchsorted(self.rows, np.arange(len(texts)))

    def numbers(self) -> np.ndarray:
        """Return the index of each seed within its text."""
        return np.arange(len(self.rows)) - self._before[self.rows]

    def numbered(self, index_lists: pa.Array) -> np.ndarray:
        """Convert per-text lists of seed indices to indices into the whole batch."""
        rows, local_indices = _listed(index_lists)
        return self._before[rows] + local_indices


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Explode a nullable list array into row indices and values."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy()


def _extract_anchors(min_words: int, anchor_words: int, texts: pa.Array) -> Columns:
    """Return each seed's anchor hash and its index within its text."""
    seeds = _Seeds(min_words, anchor_words, texts)
    return seeds.rows, seeds.anchors, seeds.numbers()


def _extract_contexts(
    min_words: int, anchor_words: int, texts: pa.Array, numbers: pa.Array
) -> Columns:
    """Return each selected seed with the ``lead`` words before its anchor and the words after."""
    seeds = _Seeds(min_words, anchor_words, texts)
    words = seeds.words
    selected = seeds.numbered(numbers)
    rows = seeds.rows[selected]
    starts = seeds.first[selected]
    anchor_starts = seeds.at[selected]
    offsets = np.append(words.starts, len(words.data))
    data = words.data.tobytes()
    bounds = offsets[
        [starts, anchor_starts, anchor_starts + anchor_words, seeds.stop[selected]]
    ]
    contexts = [data[a:b] + data[c:d] for a, b, c, d in bounds.T.tolist()]
    return (
        rows,
        seeds.anchors[selected],
        starts - words.first[rows],
        anchor_starts - starts,
        contexts,
    )


def _hash_seed_windows(
    min_words: int, anchor_words: int, texts: pa.Array, numbers: pa.Array
) -> Columns:
    """Return the start and hash of every window belonging to the selected seeds."""
    seeds = _Seeds(min_words, anchor_words, texts)
    words = seeds.words
    selected = seeds.numbered(numbers)
    starts = concat_ranges(
        seeds.first[selected], (seeds.stop - seeds.first)[selected] - min_words + 1
    )
    rows = words.text_of[starts]
    hashes = hash_ngrams(words.hashes, min_words)[starts]
    return rows, starts - words.first[rows], hashes.view(np.int64)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor spans multiple batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_run_start = find_run_starts(batch["anchor"].to_numpy())[-1]
        yield batch[:last_run_start]
        remainder = batch[last_run_start:]
    if remainder is not None:
        yield remainder


def _extend_seeds(min_words: int, anchor_words: int, seeds: pa.RecordBatch) -> Columns:
    """Return the union of each seed's matches of at least ``min_words`` with other seeds."""
    words = Words(seeds["context"])
    anchor, start, lead = (
        seeds[name].to_numpy() for name in ("anchor", "start", "lead")
    )
    # One row per seed, aligned on the anchor. The outermost columns fall outside every context.
    centre = min_words - anchor_words + 1
    positions = lead[:, None] + np.arange(-centre, centre)
    in_bounds = (positions >= 0) & (positions < words.counts[:, None])
    hashes = np.pad(words.hashes, (0, 1)).take(
        words.first[:-1, None] + positions, mode="clip"
    )

    left, right = np.zeros((2, len(anchor)), np.int64)
    for offset in range(1, len(anchor)):
        rows_a = np.flatnonzero(anchor[:-offset] == anchor[offset:])
        can_extend = left + right < words.counts + anchor_words
        rows_a = rows_a[can_extend[rows_a] | can_extend[rows_a + offset]]
        if not len(rows_a):
            break
        rows_b = rows_a + offset
        is_equal = (
            (hashes[rows_a] == hashes[rows_b]) & in_bounds[rows_a] & in_bounds[rows_b]
        )
        backward = is_equal[:, centre - 1 :: -1].argmin(axis=1)
        forward = anchor_words + is_equal[:, centre:].argmin(axis=1)
        is_match = backward + forward >= min_words
        for rows in (rows_a[is_match], rows_b[is_match]):
            left[rows] = np.maximum(left[rows], backward[is_match])
            right[rows] = np.maximum(right[rows], forward[is_match])
    matched_rows = np.flatnonzero(right)
    keys = (seeds[name].take(matched_rows) for name in DOCUMENT_KEY)
    return (
        *keys,
        (start + lead - left)[matched_rows],
        (start + lead + right)[matched_rows],
    )


def _remove_matches(texts: pa.Array, matches: pa.Array) -> Columns:
    """Merge each text's matched spans and remove them along with their trailing whitespace."""
    words = Words(texts)
    rows, packed = _listed(matches)
    local_starts, lengths = np.divmod(packed, _LENGTHS)
    starts = words.first[rows] + local_starts
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    rows = words.text_of[starts]
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_new_span]
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]

    contents = texts.cast(pa.large_binary()).to_pylist()
    repeats = [[] for _ in contents]
    segments = [[] for _ in contents]
    cursors = [0] * len(contents)
    word_offsets = np.append(words.starts, len(words.data))
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        repeats[row].append((start - words.first[row], end - words.first[row]))
        segments[row].append(
            contents[row][cursors[row] : word_offsets[start] - words.offsets[row]]
        )
        cursors[row] = word_offsets[end] - words.offsets[row]
    kept_texts = [
        b"".join([*parts, text[pos:]])
        for parts, text, pos in zip(segments, contents, cursors)
    ]
    n_removed = np.bincount(rows, ends - starts, len(contents)).astype(np.int64)
    return words.counts, n_removed, repeats, kept_texts


def _find_matches(
    docs: DataFrame, min_words: int, anchor_words: int, crowd: int
) -> DataFrame:
    """Return spans (``DOCUMENT_KEY``, ``start``, ``end``) that cover all repeated windows."""
    extract_anchors = partial(_extract_anchors, min_words, anchor_words)
    seeds = stage(
        flat_map_texts(
            select_keyed_texts(docs), extract_anchors, "anchor bigint, number int"
        )
    )
    # Flag high-frequency anchors in the lowest bit so both kinds of seed share one shuffle.
    flagged_seed = 2 * F.col("number") + (F.col("occurrences") > crowd).cast("int")
    seeds_by_doc = (
        find_duplicate_values(seeds, "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(flagged_seed).alias("seeds"))
    )
    docs_with_seeds = join_results(docs.select("doc_id", "text"), seeds_by_doc)

    def flat_map_seeds(is_frequent: bool, func, schema: str) -> DataFrame:
        selected = F.filter("seeds", lambda seed: seed % 2 == int(is_frequent))
        seed_indices = F.sort_array(
            F.transform(selected, lambda seed: F.shiftright(seed, 1))
        )
        candidates = docs_with_seeds.filter(F.size(selected) > 0).select(
            *key_columns(), sanitize_text().alias("text"), seed_indices.alias("numbers")
        )
        return flat_map_texts(
            candidates,
            partial(func, min_words, anchor_words),
            schema,
            ["text", "numbers"],
        )

    contexts = flat_map_seeds(
        False, _extract_contexts, "anchor bigint, start int, lead int, context string"
    )
    extended_matches = map_batches(
        contexts.repartition("anchor").sortWithinPartitions("anchor"),
        lambda batches: map(
            partial(_extend_seeds, min_words, anchor_words), _rebatch_by_anchor(batches)
        ),
        "id_key bigint, text_key int, start int, end int",
    )
    windows = flat_map_seeds(True, _hash_seed_windows, "start int, window bigint")
    # Skip staging so that all joins against the texts reuse a single shuffle of the texts.
    duplicate_windows = find_duplicate_values(
        windows, "window", save=lambda counts: counts
    )
    return extended_matches.union(
        duplicate_windows.select(*DOCUMENT_KEY, "start", F.col("start") + min_words)
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int | None = None,
    crowd: int = 64,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed,
    including the first and those within a single document. Adds ``n_words``, ``n_removed``,
    ``repeats`` (maximal ranges of word indices) and ``kept_text`` (original whitespace preserved).

    ``anchor_words`` defaults to a third of ``min_words``. ``crowd`` is the maximum number of seeds
    an anchor can have and still be compared pairwise. Both affect performance, never the result.

    Null and empty texts have no words, and long texts are never truncated. Each input row produces
    one output row, even without an id; duplicate rows count as repeats of each other. Existing
    columns with the output names are overwritten, and all others are preserved.
    """
    anchor_words = anchor_words or -(-min_words // 3)
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    matches = _find_matches(docs, min_words, anchor_words, crowd)
    packed = F.col("start") * _LENGTHS + (F.col("end") - F.col("start"))
    matches_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(packed).alias("repeats")
    )
    docs_with_matches = join_results(docs, matches_by_doc)
    return with_text_results(
        docs_with_matches,
        _remove_matches,
        _RESULT_SCHEMA,
        sanitize_text(),
        F.col("repeats"),
    )
