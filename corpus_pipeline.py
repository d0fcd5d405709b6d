"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
consumes the previous stage's output. All but the last preserve the ``documents`` columns and any
extra columns, regardless of name. Texts are never truncated, and empty input yields empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.credentials import redact_credentials
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.languages import fit_language_model, filter_identified_documents
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import benchmark_items, documents
from tillbook.llm.tokens import get_tokenizer_path
from tillbook.scratch import stage
from tillbook.session import create_session_builder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one of the corpus's labelled languages makes up at least 50%.

    Null and empty texts, and texts without letters, are dropped. Rows with a null ``lang`` are
    classified but excluded from training; if no row is labelled, all rows are kept. Duplicate
    rows and texts exactly at the 50% threshold are kept.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8).

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Exact duplicate rows are
    reduced to one. Distinct rows that contain no words are not treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and linked credential parts, and update ``n_chars`` for redacted texts.

    No rows are dropped. Rows without findings, including those with null text, are unchanged.
    """
    return redact_credentials(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its token ids.

    All rows are packed, including duplicates and rows with a null id. Null text counts as empty.
    """
    return pack_documents(docs, get_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = documents(spark, sf_dir)
    *filter_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in filter_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session_builder("corpus").getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
