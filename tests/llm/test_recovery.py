"""Test recovery from the loss of an executor's shuffle files and cached blocks.

All documents, conversation turns and passwords are synthetic.
"""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_rows_equal
from tests.llm.samples import corpus, replace_random_words, generate_text
from tillbook.llm.chat import audit_conversations, format_conversations, text_parts
from tillbook.llm.credentials import find_credentials
from tillbook.llm.near_duplicates import near_duplicate_components
from tillbook.llm.packing import pack_documents
from tillbook.llm.substrings import remove_repeats
from tillbook.llm.tokens import get_tokenizer_path


def packed(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, get_tokenizer_path(), sequence_length=128, group_bytes=4000
    )


def audited(docs: DataFrame) -> DataFrame:
    turns_df = docs.selectExpr(
        "doc_id DIV 9 AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    turns_df = turns_df.withColumn("parts", text_parts())
    return audit_conversations(
        format_conversations(turns_df, get_tokenizer_path(), segment_turns=16)
    )


def get_map_output_tracker(spark: SparkSession):
    return spark.sparkContext._jsc.sc().env().mapOutputTracker()


def get_shuffle_ids(spark: SparkSession) -> set[int]:
    return set(
        map(
            int,
            get_map_output_tracker(spark)
            .shuffleStatuses()
            .keys()
            .mkString(" ")
            .split(),
        )
    )


def simulate_shuffle_output_loss(spark: SparkSession, shuffle_ids: set[int]) -> list:
    """Unregister one map output per shuffle and return the affected shuffle statuses."""
    affected_statuses = []
    for shuffle_id in shuffle_ids:
        status_option = get_map_output_tracker(spark).shuffleStatuses().get(shuffle_id)
        if status_option.isDefined() and status_option.get().numAvailableMapOutputs():
            status = status_option.get()
            map_index, map_status = next(
                pair for pair in enumerate(status.mapStatuses()) if pair[1]
            )
            status.removeMapOutput(map_index, map_status.location())
            affected_statuses.append(status)
    get_map_output_tracker(spark).incrementEpoch()
    return affected_statuses


@pytest.mark.parametrize(
    "operator",
    [packed, audited, find_credentials, remove_repeats, near_duplicate_components],
)
def test_lost_outputs_are_recomputed_with_identical_results(spark, operator):
    rows = [
        (
            n,
            f"{replace_random_words(generate_text(n % 12, 120), n % 3, n)} token=madeup{n}",
        )
        for n in range(48)
    ]
    # Disable auto-broadcast so joins shuffle, as they would on a large corpus.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    existing_shuffle_ids = get_shuffle_ids(spark)
    result_df = operator(corpus(session, rows))
    expected = result_df.collect()

    affected_statuses = simulate_shuffle_output_loss(
        spark, get_shuffle_ids(spark) - existing_shuffle_ids
    )
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    remaining_outputs = sum(
        status.numAvailableMapOutputs() for status in affected_statuses
    )

    assert_rows_equal(result_df.collect(), expected)
    assert (
        sum(status.numAvailableMapOutputs() for status in affected_statuses)
        > remaining_outputs
    )
