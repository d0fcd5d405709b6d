"""Helpers for building document keys and joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import unique_column_name
from tillbook.operators.joins import salted_join
from tillbook.scratch import stage

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# 96-bit join key for results. Both parts depend on the text, so null or duplicate ids do not cause
# different texts to collide. Identical texts with different ids always differ in ``id_key``.
DOCUMENT_KEY = ("id_key", "text_key")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions, which are never null."""
    return [
        F.xxhash64("text", document_id()).alias("id_key"),
        F.hash("text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and sanitized ``text`` of each document."""
    return docs.select(*key_columns(), sanitize_text().alias("text"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``DOCUMENT_KEY``.

    Result columns overwrite columns of the same name and are null for unmatched documents.
    """
    key_aliases = {key: unique_column_name(docs, key) for key in DOCUMENT_KEY}
    keyed_df = docs.withColumns(dict(zip(key_aliases.values(), key_columns())))
    return (
        keyed_df.drop(*results.drop(*DOCUMENT_KEY).columns)
        .join(
            results.withColumnsRenamed(key_aliases), list(key_aliases.values()), "left"
        )
        .drop(*key_aliases.values())
    )


def find_duplicate_values(
    df: DataFrame, column: str, save: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Return rows with a duplicate value in ``column``, adding its count as ``occurrences``.

    Counts are partially aggregated before the shuffle, and skewed keys are salted in the join.
    Both ``df`` and the counts are read twice; the counts are materialised with ``save``.
    """
    counts_df = save(
        df.groupBy(column)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return salted_join(df, counts_df, [column], row_counts=counts_df)
