"""BM25 index with threshold search using block-max WAND (Ding and Suel, 2011).

Weights are normalized by each entry's score against itself, so one threshold works for entries of
any length. The cursors of all queries in a slice advance together, so NumPy can vectorize each step.
"""

from typing import NamedTuple

import numpy as np

from tillbook.llm.words import lookup_indices, find_run_starts

K1, B = 1.2, 0.75

# Postings whose entry IDs differ only in this many low bits belong to the same block.
_BLOCK_BITS = 4

_LOW_32_MASK = 2**32 - 1
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Total entry and word counts, and the document frequencies (``holders``) of ``terms``."""

    entries: int
    words: int
    terms: np.ndarray
    holders: np.ndarray


def build_postings(entries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the vocabulary and each posting's term, entry and term frequency, sorted by term."""
    vocabulary, term_ids = np.unique(words, return_inverse=True)
    posting_keys, term_freq = np.unique(term_ids << 32 | entries, return_counts=True)
    return vocabulary, posting_keys >> 32, posting_keys & _LOW_32_MASK, term_freq


class BM25Index:
    """Inverted index built from parallel arrays of entry IDs and word hashes.

    If the entries are a subset of a larger collection, pass its ``collection_stats`` to get the
    same weights as in the full index.

    ``needs`` optionally gives the required number of matching words per entry. Weights are then
    scaled so that any query matching that many words, counting repeats, scores at least 1.
    """

    def __init__(
        self,
        entries: np.ndarray,
        words: np.ndarray,
        collection_stats: CollectionStats | None = None,
        needs: np.ndarray | None = None,
    ):
        self.size = int(entries.max()) + 1
        vocabulary, term, entry, term_freq = build_postings(entries, words)
        stats = collection_stats or CollectionStats(
            self.size, len(words), vocabulary, np.bincount(term)
        )

        doc_freq = stats.holders[lookup_indices(vocabulary, stats.terms)][term]
        idf = np.log1p((stats.entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (
            1 - B + B * np.bincount(entries)[entry] * stats.entries / stats.words
        )
        weight = idf * term_freq * (K1 + 1) / (term_freq + length_norm)

        self.vocabulary = vocabulary
        self.term = term
        self.entry = entry
        normalizer = np.bincount(entry, weight)
        if needs is not None:
            min_word_weight = np.full(self.size, np.inf)
            np.minimum.at(min_word_weight, entry, weight / term_freq)
            normalizer = needs * min_word_weight
        self.weight = weight / normalizer[entry]

        self._keys = self.term << 32 | self.entry
        self._list_start = find_run_starts(self.term)
        self._list_end = np.append(self._list_start[1:], len(self.term))
        self._list_max = np.maximum.reduceat(self.weight, self._list_start)
        block_starts = find_run_starts(self._keys >> _BLOCK_BITS)
        block_max = np.maximum.reduceat(self.weight, block_starts)
        self._block_max = np.repeat(
            block_max, np.diff(block_starts, append=len(self.term))
        )
        # A cursor packs its query ID and its posting's rank by entry, so one sort orders by both.
        self._posting_of = np.argsort(self.entry, kind="stable")
        self._rank_of = np.argsort(self._posting_of)

    def _seek(
        self, posting: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's first posting at or after its target entry, and whether it exists."""
        to_advance = np.flatnonzero(self.entry[posting] < target)
        term = self.term[posting[to_advance]]
        positions = np.searchsorted(self._keys, term << 32 | target[to_advance])
        posting = posting.copy()
        posting[to_advance] = np.minimum(positions, self._list_end[term] - 1)
        return posting, self.entry[posting] >= target

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query, entry, score)`` arrays for all scores of at least ``threshold``.

        ``term_ids`` are indices into ``vocabulary``, and ``query_ids`` gives each term's query.
        """
        threshold -= _ROUNDING_TOLERANCE
        cursors = np.sort(query_ids << 32 | self._rank_of[self._list_start[term_ids]])
        cursors = cursors[find_run_starts(cursors)]
        hits = [(cursors[:0], cursors[:0], np.zeros(0))]
        while len(cursors):
            query = cursors >> 32
            posting = self._posting_of[cursors & _LOW_32_MASK]
            entry = self.entry[posting]
            starts = find_run_starts(query)
            ends = np.append(starts[1:], len(cursors))

            # The pivot is the first entry whose cumulative score upper bound reaches the threshold.
            bound = np.cumulative_sum(
                self._list_max[self.term[posting]], include_initial=True
            )
            pivot_cursor = np.searchsorted(bound, bound[starts] + threshold) - 1
            has_pivot = pivot_cursor < ends
            pivot = np.where(has_pivot, entry.take(pivot_cursor, mode="clip"), -1)
            query_idx = np.repeat(np.arange(len(starts)), ends - starts)
            up_to_pivot = entry <= pivot[query_idx]
            pending_cursors = cursors[~up_to_pivot & has_pivot[query_idx]]
            query_idx = query_idx[up_to_pivot]
            posting = posting[up_to_pivot]

            # Score the pivot only if the tighter block-max bound also reaches the threshold.
            posting, has_posting = self._seek(posting, pivot[query_idx])
            query_idx = query_idx[has_posting]
            posting = posting[has_posting]
            current_entry = self.entry[posting]
            block = pivot >> _BLOCK_BITS
            in_block = current_entry >> _BLOCK_BITS == block[query_idx]
            block_bound = np.bincount(
                query_idx, self._block_max[posting] * in_block, len(starts)
            )
            is_candidate = block_bound >= threshold
            to_score = is_candidate[query_idx] & (current_entry == pivot[query_idx])
            score = np.bincount(
                query_idx[to_score], self.weight[posting[to_score]], len(starts)
            )
            is_hit = score >= threshold
            hits.append((query[starts[is_hit]], pivot[is_hit], score[is_hit]))

            # Skip blocks that cannot reach the threshold, but stop at the next posting list's
            # current entry, since that list was not included in the bound.
            next_cursor = starts + np.add.reduceat(up_to_pivot, starts, dtype=np.int64)
            next_entry = np.where(
                next_cursor < ends, entry.take(next_cursor, mode="clip"), self.size
            )
            next_block = (block + 1) << _BLOCK_BITS
            target = np.where(
                is_candidate, pivot + 1, np.minimum(next_block, next_entry)
            )
            posting, has_posting = self._seek(posting, target[query_idx])
            advanced_cursors = (
                query[starts[query_idx[has_posting]]] << 32
                | self._rank_of[posting[has_posting]]
            )
            cursors = np.sort(np.concatenate([pending_cursors, advanced_cursors]))
        return tuple(map(np.concatenate, zip(*hits)))
