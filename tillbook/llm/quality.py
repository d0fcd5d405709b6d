"""Quality filtering with two fixed rules and robust per-cohort outlier detection. No Python UDFs.

All-caps text, menus, symbol-heavy text and duplicate lines shift a few simple statistics far from
those of normal prose. The baseline varies by language and source, so it is fitted per cohort, using
a robust estimator that tolerates up to 40% outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import document_id, sanitize_text
from tillbook.llm.robust import (
    chi_square_quantile,
    fit_cohorts,
    adjusted_squared_mahalanobis,
)
from tillbook.operators.joins import Lookup
from tillbook.scratch import stage

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Variance-stabilised features and their minimum standard deviations. Several features are zero for
# most prose, so the minimum prevents a few symbols from making a document an outlier.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / (n_words + n_symbols))": 0.05,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(1 - n_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.05,
}

# A heading repeated in the footer is a large fraction of a short document, but not of a long one.
# The last two features therefore get extra variance, which decays with length above these sizes.
_SHORT_VARIANCE = 0.14**2 - 0.05**2
_SHORT_SIZES = {"n_lines": 6, "n_words": 200}


def _sorted_windows(words: Column) -> Column:
    """Return word trigrams with their position ``at``, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    )
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("at")
    return F.sort_array(F.arrays_zip(*shifted, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by duplicate trigrams. ``trigrams`` must be sorted."""

    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left.word3 == right.word3)
            & (left.word2 == right.word2)
            & (left.word1 == right.word1)
        )

    def is_duplicate(trigram: Column, index: Column) -> Column:
        return is_equal(trigram, F.get(trigrams, index - 1)) | is_equal(
            trigram, F.get(trigrams, index + 1)
        )

    positions = F.transform(
        F.filter(trigrams, is_duplicate).at, lambda pos: F.sequence(pos, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and the line, letter and uppercase counts of each document.

    The result also includes ``doc_id``, ``lang`` and ``source``.
    """
    metadata_cols = ["doc_id", "lang", "source"]
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def length_without(char_class: str) -> Column:
        return F.length(F.regexp_replace("joined", f"{char_class}+", ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("word_chars") - length_without("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_letters": F.col("word_chars") - length_without(r"[\p{L}\p{M}]"),
        "n_capitals": F.col("word_chars") - length_without(r"\p{Lu}"),
    }
    normalised_text = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    return (
        docs.select(document_id(), "lang", "source", sanitize_text().alias("text"))
        .select(
            *metadata_cols,
            F.array_remove(F.split(normalised_text, " "), "").alias("words"),
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
            ).alias("lines"),
        )
        .withColumns(
            {"joined": F.array_join(words, ""), "windows": _sorted_windows(words)}
        )
        .withColumn("word_chars", F.length("joined"))
        .select(
            *metadata_cols,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def _cohort_ids() -> list[Column]:
    """Return a document's cohort ids at three levels: language and source, language, and corpus."""
    lang, source = (F.struct(F.isnull(name), name) for name in ("lang", "source"))
    return [
        F.xxhash64(F.lit(0), lang, source),
        F.xxhash64(F.lit(1), lang),
        F.xxhash64(F.lit(2)),
    ]


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-5,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in duplicate trigrams. The remaining documents are fitted per
    ``lang`` and ``source``. Each is kept unless the p-value of its Mahalanobis ``distance``,
    assuming Gaussian data, is below ``false_positive_rate``. A cohort with fewer than
    ``min_cohort_size`` passing documents falls back to its language, then to the whole corpus.
    Documents with fewer lines and words are allowed a higher fraction of repetition.

    Null or empty texts have zero counts, fail the base rules and get a null distance. Long texts
    are not truncated. A null language or source is treated as its own value, and null ids are
    passed through. Duplicate rows are each counted and get the same result, and a cohort of
    identical documents is kept. Other columns are ignored, and empty input returns an empty result.
    """
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    features = F.when(~base_failed, F.array(*map(F.expr, _STATISTICS)))
    doc_stats = stage(
        compute_text_statistics(docs).select(
            "doc_id",
            *COUNT_COLUMNS,
            "n_lines",
            base_failed.alias("base_failed"),
            features.alias("x"),
            F.array(*_cohort_ids()).alias("cohorts"),
        )
    )
    passing_docs = doc_stats.filter(~F.col("base_failed"))
    group_counts = passing_docs.groupBy("cohorts").count()
    cohort_levels = group_counts.select(
        "*", F.posexplode("cohorts").alias("level", "cohort")
    )
    cohort_sizes = cohort_levels.groupBy("cohort").agg(F.sum("count").alias("peers"))
    cohort_lookup = Lookup(
        cohort_levels.join(cohort_sizes, "cohort")
        .filter((F.col("peers") >= min_cohort_size) | (F.col("level") == 2))
        .groupBy(F.col("cohorts")[0].alias("group"))
        .agg(F.min_by("cohort", "level").alias("cohort"))
    )
    memberships = passing_docs.select("x", F.explode("cohorts").alias("cohort"))
    points = stage(
        cohort_lookup.join_to(memberships, ["cohort"], "left_semi", ["cohort"])
    )
    estimates = fit_cohorts(points, list(_STATISTICS.values()))

    with_cohort = cohort_lookup.join_to(
        doc_stats.withColumn("group", F.col("cohorts")[0]), ["group"], "left"
    )
    n_features = len(_STATISTICS)
    extra_variances = (
        _SHORT_VARIANCE * n / F.greatest(size_col, F.lit(n))
        for size_col, n in _SHORT_SIZES.items()
    )
    squared_distance = adjusted_squared_mahalanobis(
        n_features, n_features - 2, n_features - 1, *extra_variances
    )
    is_inlier = squared_distance <= chi_square_quantile(
        1 - false_positive_rate, n_features
    )
    return estimates.join_to(with_cohort, ["cohort"], "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.round(F.sqrt(F.abs(squared_distance)), 4).alias("distance"),
    )
