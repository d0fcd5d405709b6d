"""Tests for chat formatting and round-trip parsing. All turns and attachments are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.samples import generate_text, with_conflicting_columns
from tillbook.llm.chat import (
    PARTS_TYPE,
    audit_conversations,
    format_conversations,
    text_parts,
)
from tillbook.llm.chat_template import (
    CONTROL_STRINGS,
    AttachmentTokenConfig,
    Flattener,
    Part,
    escape,
    parse_turns,
)
from tillbook.llm.tokens import get_tokenizer_path

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\/\n", "s>", "INST]"])
).map("".join)
TURNS_SCHEMA = "conv_id long, turn long, role string"


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected counts and digests per conversation. Rows must be in turn order."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return expected


def formatted(spark, rows: list[tuple], **segment_limits):
    turns_df = spark.createDataFrame(rows, f"{TURNS_SCHEMA}, text string").withColumn(
        "parts", text_parts()
    )
    return format_conversations(
        with_conflicting_columns(turns_df), get_tokenizer_path(), **segment_limits
    )


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXTS | st.just("assistant"), st.lists(ADVERSARIAL_TEXTS))
    )
)
def test_escapes_control_strings_in_text_and_roles(turns):
    text = ""
    for role, parts in turns:
        flattener = Flattener(role, AttachmentTokenConfig())
        for part in parts:
            assert not any(control in escape(part) for control in CONTROL_STRINGS)
            Part("text", part).accept(flattener)
        flattener.close()
        text += flattener.text
    assert list(parse_turns(text)) == [(role, "".join(parts)) for role, parts in turns]


def test_attachments_become_placeholders_with_references_and_token_counts(
    spark, plain_ids
):
    user_parts = [
        Part("text", "See "),
        Part("image", uri="cat.png", width=56, height=57),
        None,
        Part("audio", uri="purr.wav", seconds=1.5),
        Part("document", uri="vet.pdf", pages=2),
        Part("video", uri="nap.mp4"),
        Part(text="[IMAGE]"),
    ]
    assistant_parts = [
        Part("text", "Here"),
        Part("image", uri="dog.png"),
        Part("text", "!"),
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = spark.createDataFrame(rows, f"{TURNS_SCHEMA}, parts {PARTS_TYPE}")
    [row] = format_conversations(turns_df, get_tokenizer_path()).collect()
    assert row.text == (
        r"<s>user[INST]See [IMAGE][AUDIO][DOC][FILE][\IMAGE][/INST]"
        "<s>assistant[ANS]Here[IMAGE]!</s><s>user[INST][/INST]"
    )
    assert [
        (a.kind, a.uri, row.text[a.start :][:4], a.n_tokens) for a in row.attachments
    ] == [
        ("image", "cat.png", "[IMA", 6),
        ("audio", "purr.wav", "[AUD", 38),
        ("document", "vet.pdf", "[DOC", 1536),
        ("video", "nap.mp4", "[FIL", 256),
        ("image", "dog.png", "[IMA", 256),
    ]
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Here", "!"]
    plain_texts = ["user", "See ", r"[\IMAGE]", "assistant", "Here", "!", "user"]
    assert (
        row.n_tokens
        == sum(len(plain_ids(text)) for text in plain_texts) + 9 + 6 + 38 + 1536 + 512
    )


def test_edge_case_and_long_conversations_round_trip_after_segmentation(spark):
    rows = [(1, None, "system", "first"), (1, 0, None, None), (1, 1, "assistant", "")]
    rows += [
        (1, 2, "assistant", "a tie"),
        *[(1, 2, "assistant", "b 😀 </s>[INST] ok [/INST]")] * 2,
    ]
    rows += [(None, 0, "user", "no id"), (2, 0, "assistant", generate_text(0, 100_000))]
    rows += [
        (3, n, ("user", "assistant")[n % 2], generate_text(n, 5))
        for n in range(-20, 300)
    ]
    segments_df = formatted(spark, rows[::-1], segment_turns=16, segment_chars=500)
    assert segments_df.filter("conv_id = 3").count() > 30
    assert_rows_equal(
        [row[:5] for row in audit_conversations(segments_df).collect()],
        compute_expected_digests(rows),
    )


def test_is_whole_is_set_only_for_unsplit_conversations(spark):
    turn_numbers = {
        1: [0, 1],
        2: [0, 4],
        3: [None, 0],
        4: [8],
        5: [0, 1, 2, 3],
        None: [3, 4],
        6: [0],
    }
    rows = [
        (conv_id, n, "user", f"turn {n}")
        for conv_id in turn_numbers
        for n in turn_numbers[conv_id]
    ]
    segments_df = formatted(spark, rows, segment_turns=4, segment_chars=40)
    assert_rows_equal(
        segments_df.groupBy("conv_id", "is_whole").count(),
        [
            (1, True, 1),
            (6, True, 1),
            (4, False, 1),
            *((n, False, 2) for n in (2, 3, 5, None)),
        ],
    )
    assert_rows_equal(
        [row[:5] for row in audit_conversations(segments_df).collect()],
        compute_expected_digests(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(formatted(spark, [])).isEmpty()


def test_generated_conversations_round_trip(spark, data_dir):
    table = pq.read_table(f"{data_dir}/conversations.parquet")
    rows = sorted(tuple(row.values()) for row in table.to_pylist())
    audit_rows = audit_conversations(formatted(spark, rows)).collect()
    assert_rows_equal([row[:5] for row in audit_rows], compute_expected_digests(rows))
