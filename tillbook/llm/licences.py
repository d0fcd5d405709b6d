"""Licence detection from a file's own notice, falling back to the nearest ancestor licence file.

A notice can appear anywhere in a file, so each template is compared with a sliding window of the
same length, using cosine similarity of sparse TF-IDF vectors of word bigrams. Windows that contain
too little of a template's weight to reach the threshold are pruned before their vectors are built.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import Columns, with_text_results
from tillbook.llm.documents import sanitize_text
from tillbook.llm.licence_texts import TEMPLATES, UNKNOWN_LICENCE
from tillbook.llm.words import Words, hash_ngrams, lookup_indices, concat_ranges
from tillbook.operators.joins import lookup
from tillbook.scratch import stage

# Matches names such as LICENSE, LICENCE.md, LICENSE-MIT and COPYING.LESSER, but not license.py.
_LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
)

# Short notices occur inside longer ones, so ranking adds this bonus times ln(template length).
_LENGTH_BONUS = 0.05
# Number of bigrams to vectorise per batch.
_BIGRAMS_PER_BATCH = 2**19


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each word bigram."""
    words = Words.normalised(texts)
    starts = words.window_starts(2)
    return hash_ngrams(words.hashes, 2)[starts], words.text_of[starts]


class TemplateIndex:
    """Unit TF-IDF vectors of ``(licence, text)`` templates. Unseen bigrams get the highest IDF."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.licences = [licence for licence, _ in templates]
        bigrams, template_idx = _hash_bigrams(
            pa.array([text for _, text in templates], pa.string())
        )
        self.vocabulary, terms = np.unique(bigrams, return_inverse=True)
        self.lengths = np.bincount(template_idx, minlength=len(templates))
        if not len(templates) or not self.lengths.all():
            raise ValueError("there must be templates, each of at least two words")
        term_counts = [
            np.unique(terms[template_idx == n], return_counts=True)
            for n in range(len(templates))
        ]
        doc_freqs = np.append(
            np.bincount(np.concatenate([term_ids for term_ids, _ in term_counts])), 0
        )
        self.idf = 1 + np.log((1 + len(templates)) / (1 + doc_freqs))
        self.vectors = [
            (
                term_ids,
                counts
                * self.idf[term_ids]
                / np.linalg.norm(counts * self.idf[term_ids]),
            )
            for term_ids, counts in term_counts
        ]


class _BigramMatcher:
    """Precomputes the bigrams of a batch of texts for comparison with each template."""

    def __init__(self, templates: TemplateIndex, texts: pa.Array):
        self._idf = templates.idf
        self._pairs, self.rows = _hash_bigrams(texts)
        self._terms = lookup_indices(self._pairs, templates.vocabulary)
        self._known = np.flatnonzero(self._terms >= 0)
        self._first = np.searchsorted(self.rows, np.arange(len(texts) + 1))

    def _ends(self, starts: np.ndarray, length: int) -> np.ndarray:
        return np.minimum(starts + length, self._first[self.rows[starts] + 1])

    def promising_windows(
        self, weights: np.ndarray, length: int, threshold: float
    ) -> np.ndarray:
        """Return the start offsets of windows whose Cauchy-Schwarz bound reaches ``threshold``."""
        hits = self._known[weights[self._terms[self._known]] > 0]
        cum_sq_weights = np.cumulative_sum(
            weights[self._terms[hits]] ** 2, include_initial=True
        )

        def prune_windows(starts: np.ndarray) -> np.ndarray:
            low, high = np.searchsorted(hits, [starts, self._ends(starts, length)])
            return starts[
                cum_sq_weights[high] - cum_sq_weights[low] >= threshold**2 - 1e-9
            ]

        # A window's bound cannot exceed that of the window starting at its first hit.
        anchors = prune_windows(hits)
        earliest_starts = np.maximum(
            anchors - length + 1, np.append(0, anchors + 1)[:-1]
        )
        starts = concat_ranges(earliest_starts, anchors - earliest_starts + 1)
        is_full_length = self._ends(starts, length) - starts == length
        return prune_windows(
            starts[is_full_length | (starts == self._first[self.rows[starts]])]
        )

    def cosines(
        self, starts: np.ndarray, weights: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the cosine similarity between each window and the template."""
        sizes = self._ends(starts, length) - starts
        positions = concat_ranges(starts, sizes)
        window_ids = np.repeat(np.arange(len(starts)), sizes)
        _, bigram_ids = np.unique(self._pairs[positions], return_inverse=True)
        _, first_idx, counts = np.unique(
            window_ids << 32 | bigram_ids, return_index=True, return_counts=True
        )
        window_ids = window_ids[first_idx]
        terms = self._terms[positions[first_idx]]
        tfidf = counts * self._idf[terms]
        return (
            np.bincount(window_ids, tfidf * weights[terms])
            / np.bincount(window_ids, tfidf**2) ** 0.5
        )


def _find_best_matches(
    templates: TemplateIndex, threshold: float, texts: pa.Array
) -> Columns:
    matcher = _BigramMatcher(templates, texts)
    best_template = np.full(len(texts), -1)
    similarity = np.zeros(len(texts))
    best_score = np.zeros(len(texts))
    for template_idx, ((terms, tfidf), length) in enumerate(
        zip(templates.vectors, templates.lengths)
    ):
        weights = np.zeros(len(templates.idf))
        weights[terms] = tfidf
        starts, cosine = matcher.promising_windows(
            weights, length, threshold
        ), np.zeros(len(texts))
        batch_size = max(_BIGRAMS_PER_BATCH // length, 1)
        for batch in (
            starts[offset : offset + batch_size]
            for offset in range(0, len(starts), batch_size)
        ):
            np.maximum.at(
                cosine,
                matcher.rows[batch],
                matcher.cosines(batch, weights, length).round(6),
            )
        score = cosine + _LENGTH_BONUS * np.log(length)
        is_better = (cosine >= threshold) & (score > best_score)
        best_template[is_better], similarity[is_better], best_score[is_better] = (
            template_idx,
            cosine[is_better],
            score[is_better],
        )
    licences = [*templates.licences, None]
    return [licences[template_idx] for template_idx in best_template], pa.array(
        similarity, mask=best_template < 0
    )


def detect_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add the ``licence`` declared in each text and its ``similarity``; both are null if no match.

    Longer templates are preferred when similarities are close, and ties go to the first template.
    """
    match_fn = partial(_find_best_matches, TemplateIndex(templates), min_similarity)
    return with_text_results(
        docs, match_fn, "licence string, similarity double", sanitize_text()
    )


def _licence_struct() -> Column:
    return F.struct(
        F.coalesce("licence", F.lit(UNKNOWN_LICENCE)).alias("licence"),
        "similarity",
        "path",
    )


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Map each ``folder`` to the nearest licence file in it or an ancestor, as column ``above``."""
    sort_key = F.struct(-F.coalesce("similarity", F.lit(0.0)), "path", "licence")
    folder_licences_df = (
        files.filter("is_licence_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min_by(_licence_struct(), sort_key).alias("above"))
    )
    folder = F.col("folder")
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(folder)), lambda n: F.slice(folder, 1, n)
    )
    ancestors_df = (
        files.filter(folder.isNotNull())
        .select(folder)
        .distinct()
        .select(folder, F.explode(ancestors).alias("ancestor"))
    )
    return (
        lookup(ancestors_df, folder_licences_df, ["ancestor"])
        .groupBy(folder)
        .agg(F.max_by("above", F.size("ancestor")).alias("above"))
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Replace each file's ``text`` with ``licence``, ``similarity``, ``origin`` and ``stated_in``.

    ``origin`` is ``header`` for a file's own notice, ``licence_file`` for a licence file itself,
    ``inherited`` when taken from the nearest licence file up its ``path``, or ``none``, in which
    case the other result columns are null. A licence file that matches no template is
    ``NOASSERTION`` and still overrides those in parent folders. If a folder has several licence
    files, the one with the highest similarity is used, with ties broken by path.

    Texts are searched in full; null or empty texts match nothing. Files with a null path inherit no
    licence. Each input row, including duplicates, produces one output row. Existing columns with
    the same names as the results are overwritten.
    """
    result_cols = ["licence", "similarity", "origin", "stated_in"]
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_licence_file = F.concat_ws("", F.try_element_at(path_parts, F.lit(-1))).rlike(
        _LICENCE_FILE_PATTERN
    )
    packed_df = files.drop(*result_cols).select(
        F.struct("*").dropFields("text").alias("own"),
        "path",
        "text",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folder"
        ),
        is_licence_file.alias("is_licence_file"),
    )
    detected_df = stage(
        detect_licences(packed_df, templates, min_similarity).drop("text")
    )

    origin = (
        F.when(F.col("is_licence_file"), "licence_file")
        .when(F.isnotnull("licence"), "header")
        .when(F.isnotnull("above"), "inherited")
        .otherwise("none")
    )
    resolved = F.when(
        origin.isin("licence_file", "header"), _licence_struct()
    ).otherwise(F.col("above"))
    result_exprs = (
        resolved["licence"],
        resolved["similarity"],
        origin,
        resolved["path"],
    )
    return lookup(
        detected_df, _resolve_inherited_licences(detected_df), ["folder"], "left"
    ).select(
        "own.*", *(expr.alias(name) for name, expr in zip(result_cols, result_exprs))
    )
