"""Shingle sets, bottom-k sketches, and near-duplicate clustering within a tile of documents.

A shingle set is an ascending array of 64-bit hashes, so its sketch is simply its first k values.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.words import CASE_FOLDED, Words, hash_ngrams, find_run_starts


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive
    words per shingle) is at least ``threshold``. Sketches hold ``sketch_size`` values, and their
    estimates get enough tolerance to limit the false negative probability to ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("shingle_words must be positive and threshold in (0, 1]")
        if self.most_unshared >= self.sketch_size:
            raise ValueError(
                "sketch_size is too small for this threshold and miss_chance"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def most_unshared(self) -> int:
        """The maximum number of values in a matching pair's union sketch found in only one set."""
        size, tail_prob = self.sketch_size, 0.0
        for n_unshared in range(size, 0, -1):
            prob = (1 - self.threshold) ** n_unshared * self.threshold ** (
                size - n_unshared
            )
            tail_prob += math.comb(size, n_unshared) * prob
            if tail_prob > self.miss_chance:
                return n_unshared
        return 0

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full sets meets the threshold."""
        n_shared = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        numerator, denominator = self.ratio
        return denominator * n_shared >= numerator * (len(left) + len(right) - n_shared)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words has a single shingle, or none if it has no words.
    """
    words = Words(texts, CASE_FOLDED)
    shingles = hash_ngrams(words.hashes, width)
    shingle_sets = []
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        if 0 < count < width:
            text_hash = xxhash.xxh3_64_intdigest(words.hashes[start : start + count])
            hashes = np.array([text_hash], np.uint64)
        else:
            hashes = shingles[start : start + max(count - width + 1, 0)]
        hashes = np.sort(hashes.view(np.int64))
        shingle_sets.append(hashes[find_run_starts(hashes)])
    return shingle_sets


def _build_rank_matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """Return a matrix of dense ranks and the distinct value count, which also pads short rows."""
    distinct, ranks = np.unique(np.concatenate(rows), return_inverse=True)
    lengths = np.array([len(row) for row in rows])
    matrix = np.full((len(rows), lengths.max()), len(distinct))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = ranks
    return matrix, len(distinct)


class Tile:
    """A bounded group of documents with their posting list keys, set sizes and shingle sets.

    Sketches can be passed instead of full sets if matches do not need exact verification.
    """

    def __init__(
        self,
        config: SimilarityConfig,
        list_keys: list,
        sizes: list[int],
        shingle_sets: list[np.ndarray],
    ):
        self._similarity = config
        self._sets = shingle_sets
        self._sizes = np.array(sizes)
        self._sketches, self._values = _build_rank_matrix(
            [row[: config.sketch_size] for row in shingle_sets]
        )
        self._lists, n_lists = _build_rank_matrix(list_keys)
        self._listed = np.zeros((n_lists + 1, len(shingle_sets)), bool)
        self._listed[self._lists, np.arange(len(shingle_sets))[:, None]] = True
        self._listed[n_lists] = False

    def _plausible(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose union sketch with ``doc`` allows a match, most likely first."""
        config = self._similarity
        sketches = self._sketches[candidates]
        in_doc = np.zeros(self._values + 1, bool)
        in_doc[self._sketches[doc]] = True
        in_doc[-1] = False
        in_both = in_doc[sketches]
        rank_in_union = np.cumsum(in_doc)[sketches] + np.cumsum(~in_both, axis=1)
        n_shared = (in_both & (rank_in_union <= config.sketch_size)).sum(axis=1)
        total_sizes = self._sizes[doc] + self._sizes[candidates]
        n_unshared = (
            np.minimum(total_sizes - in_both.sum(axis=1), config.sketch_size) - n_shared
        )
        # Max symmetric difference of matching sets; it also bounds size and sketch differences.
        numerator, denominator = config.ratio
        max_diff = total_sizes * (denominator - numerator) // (denominator + numerator)
        may_match = (n_unshared <= np.minimum(max_diff, config.most_unshared)) & (
            np.abs(self._sizes[doc] - self._sizes[candidates]) <= max_diff
        )
        return candidates[may_match][np.argsort(n_unshared[may_match], kind="stable")]

    def components(self, probe_mask: np.ndarray, confirm: bool) -> np.ndarray:
        """Label each document with the lowest index in its connected component.

        Only pairs with at least one document in ``probe_mask`` are considered. Pairs that are
        already connected are skipped, so a tile of duplicates needs one exact check per document.
        """
        labels = np.arange(len(self._sets))
        is_eligible = ~probe_mask
        for doc in np.flatnonzero(probe_mask).tolist():
            shares_list = self._listed[self._lists[doc]].any(axis=0)
            candidates = np.flatnonzero(
                shares_list & is_eligible & (labels != labels[doc])
            )
            is_eligible[doc] = True
            for candidate in (
                self._plausible(doc, candidates).tolist() if len(candidates) else ()
            ):
                low, high = sorted((labels[doc], labels[candidate]))
                if low == high:
                    continue
                if not confirm or self._similarity.links(
                    self._sets[doc], self._sets[candidate]
                ):
                    labels[labels == high] = low
        return labels
