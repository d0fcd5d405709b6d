"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed byte trigrams, which gives each word a likelihood.
Expectation-maximisation (EM) estimates each document's maximum-likelihood mixture proportions.
Languages are added greedily while the likelihood gain exceeds a penalty (cf. Lui, Lau and Baldwin,
2014). An extra uniform component represents languages not seen in training.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    iter_slices,
    unique_column_name,
    with_text_results,
)
from tillbook.llm.documents import sanitize_text
from tillbook.llm.words import ALPHABETIC, SPACE, Words, concat_ranges

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
# A model takes 256 KB per language, so this limits the size of the collect and the broadcast.
_MAX_LANGUAGES = 512
# Smoothing weights for a language's own distribution, the mean of all languages, and the uniform.
_OWN, _POOLED, _UNIFORM = 0.97, 0.02, 0.01
# Cap on how much a single word can count against a language, in nats.
_MAX_LOG_LIKELIHOOD_RATIO = 14.0
_EM_STEPS = 20

_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods by language and trigram bucket. The last row represents unknown languages."""

    languages: list[str]
    log_likelihoods: np.ndarray


def _hash_trigrams(words: Words) -> np.ndarray:
    """Hash each byte trigram to a bucket; trigrams centred on a space map to ``_NUM_BUCKETS``."""
    data = words.data.astype(np.uint32)
    trigrams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    buckets = (trigrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return np.maximum(buckets, (data[1:-1] == SPACE) * np.uint32(_NUM_BUCKETS)).astype(
        np.intp
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            langs = batch["lang"][rows]
            texts = batch["text"][rows]
            for lang in langs.unique():
                words = Words.normalised(
                    texts.filter(pc.equal(langs, lang)), ALPHABETIC
                )
                counts[lang.as_py()] += np.bincount(
                    _hash_trigrams(words), minlength=_NUM_BUCKETS + 1
                )
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:_NUM_BUCKETS])
        yield [lang] * len(buckets), buckets, bucket_counts[buckets]


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a trigram model on the full ``text`` of each row labelled with a ``lang``.

    Rows whose ``lang`` is null or ``und`` are ignored, and languages whose texts contain no letters
    are omitted. Rows are not deduplicated.
    """
    lang = F.col("lang").cast("string").alias("lang")
    training_df = labelled_docs.select(lang, sanitize_text().alias("text")).filter(
        F.col("lang") != UNDETERMINED
    )
    if training_df.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    counts_table = (
        map_batches(
            training_df, _count_trigrams, "lang string, bucket int, count bigint"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts_table["lang"].unique().to_pylist())
    likelihoods = np.full((len(languages) + 1, _NUM_BUCKETS + 1), 1 / _NUM_BUCKETS)
    if languages:
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        lang_idx = pc.index_in(counts_table["lang"], pa.array(languages)).to_numpy()
        counts[lang_idx, counts_table["bucket"].to_numpy()] = counts_table[
            "count"
        ].to_numpy()
        probs = counts / counts.sum(axis=1, keepdims=True)
        likelihoods[:-1, :-1] = (
            _OWN * probs + _POOLED * probs.mean(axis=0) + _UNIFORM / _NUM_BUCKETS
        )
    # Normalise against the uniform distribution; divide by 3 as each byte is in three trigrams.
    return LanguageModel(
        languages, (np.log(likelihoods * _NUM_BUCKETS) / 3).astype(np.float32)
    )


def _compute_word_log_likelihoods(model: LanguageModel, words: Words) -> np.ndarray:
    """Return log-likelihoods by language and word, relative to each word's most likely language."""
    buckets = _hash_trigrams(words)
    log_likelihoods = np.stack(
        [
            np.add.reduceat(row.take(buckets), words.starts - 1)
            for row in model.log_likelihoods
        ]
    )
    return np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_MAX_LOG_LIKELIHOOD_RATIO
    )


def _sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Segments must be non-empty."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=-1)


def estimate_proportions(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched EM; return proportions by language and document, and per-word likelihoods."""
    proportions = np.full(
        (len(likelihoods), len(word_counts)), 1 / len(likelihoods), np.float32
    )
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(proportions, word_counts, axis=1)
        proportions = _sum_segments(
            joint / joint.sum(axis=0), word_counts
        ) / word_counts.astype(np.float32)
    return proportions, (likelihoods * np.repeat(proportions, word_counts, axis=1)).sum(
        axis=0
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, word_counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return proportions by language and document, adding languages while gain exceeds penalty."""
    doc_starts = np.cumsum(word_counts) - word_counts
    active_docs = np.arange(len(word_counts))
    selected_langs = _sum_segments(log_likelihoods, word_counts).argmax(axis=0)[None]
    mixtures = np.zeros((len(log_likelihoods), len(word_counts)))
    mixtures[selected_langs, active_docs] = 1
    current_ll = np.take_along_axis(
        log_likelihoods, np.repeat(selected_langs, word_counts, axis=1), axis=0
    )[0]
    while len(active_docs) and len(selected_langs) < len(log_likelihoods):
        word_idx = concat_ranges(doc_starts[active_docs], word_counts[active_docs])
        # Upper bound on each language's gain: assign it only the words whose likelihood it raises.
        gain_bounds = _sum_segments(
            np.maximum(
                log_likelihoods.take(word_idx, axis=1) - current_ll[word_idx], 0
            ),
            word_counts[active_docs],
        )
        np.put_along_axis(gain_bounds, selected_langs, -1, axis=0)
        can_improve = gain_bounds.max(axis=0) > penalties[active_docs]
        selected_langs = np.vstack([selected_langs, gain_bounds.argmax(axis=0)])[
            :, can_improve
        ]
        active_docs = active_docs[can_improve]

        lengths = word_counts[active_docs]
        word_idx = concat_ranges(doc_starts[active_docs], lengths)
        likelihoods = np.exp(
            log_likelihoods[np.repeat(selected_langs, lengths, axis=1), word_idx]
        )
        proportions, mixture_likelihoods = estimate_proportions(likelihoods, lengths)
        has_improved = (
            _sum_segments(np.log(mixture_likelihoods) - current_ll[word_idx], lengths)
            > penalties[active_docs]
        )
        current_ll[word_idx] = np.log(mixture_likelihoods)
        selected_langs = selected_langs[:, has_improved]
        active_docs = active_docs[has_improved]
        mixtures[selected_langs, active_docs] = proportions[:, has_improved]
    return mixtures


def _identify_batch(
    model: LanguageModel, penalty: float, word_penalty: float, texts: pa.Array
) -> Columns:
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    words = Words.normalised(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), ALPHABETIC
    )
    nonempty_rows = np.flatnonzero(words.counts)
    if model.languages and len(nonempty_rows):
        word_counts = words.counts[nonempty_rows]
        log_likelihoods = _compute_word_log_likelihoods(model, words)
        mixtures = infer_mixtures(
            log_likelihoods,
            word_counts,
            penalty + np.log(word_counts) + word_penalty * word_counts,
        )
        known_shares = mixtures[:-1]
        fallback_langs = _sum_segments(log_likelihoods[:-1], word_counts).argmax(axis=0)
        top_langs = np.where(
            known_shares.any(axis=0), known_shares.argmax(axis=0), fallback_langs
        ).tolist()
        labels = [*model.languages, UNDETERMINED]
        for row, top_lang, shares in zip(
            nonempty_rows.tolist(), top_langs, mixtures.round(4).T.tolist()
        ):
            mixture = [(label, share) for label, share in zip(labels, shares) if share]
            mixture.sort(key=lambda component: -component[1])
            results[row] = labels[top_lang], shares[top_lang], mixture
    return list(zip(*results))


def _get_slice_bytes(model: LanguageModel) -> int:
    """Return the slice size, reduced for larger models as each word has a likelihood per language."""
    return SLICE_BYTES // (1 + len(model.languages) // 16)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 4.0,
    word_penalty: float = 0.02,
) -> DataFrame:
    """Add ``lang_pred``, its proportion of the words as ``score``, and the full ``mixture``.

    Only the text is used, and it is never truncated. For a text of n words, each additional
    language must raise the log-likelihood by ``penalty + ln n + word_penalty * n``. Words in unknown
    languages appear as ``und`` in the mixture; if all words are unknown, ``lang_pred`` is the
    closest known language with score 0. Ties are broken by language name.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Each input row, including duplicates, produces one output row. Existing columns with
    the same names as the results are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        docs,
        lambda texts: _identify_batch(
            broadcast_model.value, penalty, word_penalty, texts
        ),
        _RESULT_SCHEMA,
        sanitize_text(),
        size=_get_slice_bytes(model),
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents in which one known language has a proportion of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, all documents are kept.
    """
    if not model.languages:
        return docs
    row_col = unique_column_name(docs, "row")
    identified_df = identify_languages(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identified_df.filter(is_identified).select(f"{row_col}.*")
