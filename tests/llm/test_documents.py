"""Tests that results map to the correct document when ids are not unique. The secrets are fake."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.samples import corpus
from tillbook.llm.credentials import redact_credentials


@pytest.fixture(scope="module")
def look_alikes(spark) -> tuple[str, str]:
    """A harmless text and a secret whose 32-bit hashes collide."""
    text_col = F.expr(
        "concat(if(id % 2 = 0, 'a harmless note ', 'token=made-up-'), id)"
    )
    texts_df = spark.range(600_000).select(text_col.alias("text"))
    pairs_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    return tuple(
        pairs_df.filter("a LIKE 'a %' AND b LIKE 'token%'").select("a", "b").first()
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_results_map_to_correct_rows_despite_id_and_hash_collision(
    spark, look_alikes, doc_id
):
    docs = corpus(spark, [(doc_id, text) for text in look_alikes])
    assert_rows_equal(
        redact_credentials(docs).select("text"), [(look_alikes[0],), ("[REDACTED]",)]
    )
