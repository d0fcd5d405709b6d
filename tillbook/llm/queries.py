"""Predefined corpus queries over the ``documents`` and ``benchmark`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bottom_k import SimilarityConfig
from tillbook.llm.credentials import STRONG_RULES, find_credentials
from tillbook.llm.decontamination import to_question_answer_pairs, flag_contamination
from tillbook.llm.documents import WHITESPACE_PATTERN
from tillbook.llm.languages import fit_language_model, identify_languages
from tillbook.llm.near_duplicates import near_duplicate_components
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import evaluate_quality
from tillbook.llm.substrings import remove_repeats
from tillbook.llm.token_shards import write_token_shards
from tillbook.llm.tokens import get_tokenizer_path
from tillbook.queries.inputs import read_table
from tillbook.scratch import create_scratch_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training, as question-answer pairs."""
    return to_question_answer_pairs(read_table(spark, data_dir, "benchmark"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    return flag_contamination(
        documents(spark, data_dir), benchmark_items(spark, data_dir)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(documents(spark, data_dir), get_tokenizer_path())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using three-word shingles and a Jaccard threshold of 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_components(documents(spark, data_dir), similarity)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    stored_docs = write_token_shards(
        documents(spark, data_dir), output_dir, get_tokenizer_path()
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    return evaluate_quality(documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(is_held_out, F.lit(False))
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.to_json("mixture").alias("mixture"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words; return word counts and the remaining text's hash."""
    normalised_text = F.trim(F.regexp_replace("kept_text", WHITESPACE_PATTERN, " "))
    return remove_repeats(documents(spark, data_dir), min_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def _listed(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _count_spans(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets and related credential parts as ``kind:start:end`` spans."""
    strong_spans = F.filter("spans", lambda span: span.strong)
    return find_credentials(documents(spark, data_dir)).select(
        "doc_id",
        *(_count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in STRONG_RULES),
        F.sha2(_listed(strong_spans), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_NUMBERED_SQL = """
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM worded"""
_FOLDED_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL.format(_FOLDED_SQL)} AS w FROM documents),
words AS ({_NUMBERED_SQL}),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER d, lead(word, 2) OVER d) AS shingle
    FROM words WINDOW d AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 2, 1)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

REPEATED_PASSAGES_SQL = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
words AS ({_NUMBERED_SQL}),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words),
judged AS (SELECT *, i + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
