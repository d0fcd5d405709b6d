"""Format conversations for training, with loss masks, attachments and token counts.

Turns are flattened and tokenized before the shuffle, then concatenated into segments of complete
turns, so an arbitrarily long conversation is spread across tasks and never held in a single value.
Segments that hold an entire conversation are flagged so downstream readers can skip a shuffle.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import Columns, iter_column_batches, map_batches, iter_rows
from tillbook.llm.chat_template import (
    AttachmentTokenConfig,
    Flattener,
    Part,
    parse_turns,
    unescape,
)
from tillbook.llm.documents import sanitize_text
from tillbook.llm.tokens import broadcast_encoder

PARTS_TYPE = (
    "array<struct<kind: string, text: string, uri: string, width: int, height: int,"
    " seconds: double, pages: int>>"
)

_CONTENT_SCHEMA = (
    "text string, loss_spans array<struct<start: int, end: int>>,"
    " attachments array<struct<kind: string, uri: string, start: int, n_tokens: bigint>>,"
    " n_tokens bigint"
)
_SEGMENTS_SCHEMA = (
    "conv_id bigint, segment struct<block: bigint, piece: int>, is_whole boolean, n_turns bigint,"
    f" {_CONTENT_SCHEMA}"
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_tokens bigint, n_attachments bigint"
)


def text_parts() -> Column:
    """Build the ``parts`` array for a text-only turn from its ``text`` column."""
    return F.array(F.struct(F.lit("text").alias("kind"), sanitize_text().alias("text")))


def _flatten_turns(
    encoder: Broadcast,
    expansion: AttachmentTokenConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for conv_ids, turn_numbers, roles, contents in iter_column_batches(
        iter_rows(batches), step=512
    ):
        turns = [Flattener(role or "", expansion) for role in roles]
        for turn, parts in zip(turns, contents):
            for fields in filter(None, parts or ()):
                Part(*map(fields.get, Part._fields)).accept(turn)
        fixed_tokens = [turn.close() for turn in turns]
        plain_texts = list(chain.from_iterable(turn.plain_texts for turn in turns))
        _, token_offsets = encoder.value.encode(
            pa.array(plain_texts, pa.large_string())
        )
        turn_offsets = np.cumsum([0, *(len(turn.plain_texts) for turn in turns)])
        formatted = zip(
            *((turn.text, turn.loss_spans, turn.attachments) for turn in turns)
        )
        yield conv_ids, turn_numbers, *formatted, np.diff(
            token_offsets[turn_offsets]
        ) + fixed_tokens


def _concat_turns(turns: Iterator[tuple], max_chars: int) -> tuple:
    """Concatenate turns until ``max_chars`` is reached, and return the turn count and content."""
    texts, spans, attachments, offset, n_tokens = [], [], [], 0, 0
    for _, _, text, turn_spans, turn_attachments, turn_tokens in turns:
        texts.append(text)
        spans += [(offset + span["start"], offset + span["end"]) for span in turn_spans]
        attachments += [
            item | {"start": offset + item["start"]} for item in turn_attachments
        ]
        offset, n_tokens = offset + len(text), n_tokens + turn_tokens
        if offset >= max_chars:
            break
    return len(texts), "".join(texts), spans, attachments, n_tokens


def _build_segments(
    max_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Concatenate each block's turns into segments.

    A leading sentinel row with null text indicates that the conversation has other blocks.
    """
    for (conv_id, block), turns in groupby(iter_rows(batches), itemgetter(0, 1)):
        piece, next_turn = 0, next(turns)
        if has_other_blocks := next_turn[2] is None:
            next_turn = next(turns, None)
        while next_turn:
            content = _concat_turns(chain([next_turn], turns), max_chars)
            next_turn = next(turns, None)
            is_whole = (
                (block, piece) == (0, 0) and not has_other_blocks and not next_turn
            )
            yield conv_id, (block, piece), is_whole, *content
            piece += 1


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    segment_turns: int = 1024,
    segment_chars: int = 2**19,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (of type ``PARTS_TYPE``).

    Each output row is one segment of a conversation, usually the only one. Concatenating the texts
    in ``segment`` order gives the full conversation. A new segment starts at each multiple of
    ``segment_turns`` and once ``segment_chars`` is reached. Each has ``n_turns``, ``text``,
    ``loss_spans`` covering the assistant's text, ``attachments`` and ``n_tokens``, which counts
    each delimiter as one token and attachments at their expanded size. ``is_whole`` is true if the
    conversation has a single segment and all its turn numbers are below ``segment_turns``.

    A null role is treated as empty, null or empty parts produce an empty turn, and long turns are
    never split. Rows with a null ``conv_id`` form one conversation. Null turn numbers sort first,
    ties are broken by formatted text, and duplicate rows are kept. Other columns are ignored, and
    empty input produces empty output.
    """
    typed_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.make_valid_utf8(F.col("role").cast("string")),
        "parts",
    )
    flatten = partial(
        _flatten_turns,
        broadcast_encoder(turns_df.sparkSession, tokenizer_path),
        expansion,
    )
    flattened_df = map_batches(
        typed_df, flatten, f"conv_id bigint, turn bigint, {_CONTENT_SCHEMA}"
    )
    block = F.expr(f"turn DIV {segment_turns}")
    sentinels_df = typed_df.filter(~block.eqNullSafe(0)).select("conv_id").distinct()
    sorted_df = (
        flattened_df.select("conv_id", block.alias("block"), *flattened_df.columns[1:])
        .unionByName(
            sentinels_df.withColumn("block", F.lit(0)), allowMissingColumns=True
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "text", "attachments")
        .drop("turn")
    )
    return map_batches(
        sorted_df,
        lambda batches: iter_column_batches(
            _build_segments(segment_chars, batches), step=64
        ),
        _SEGMENTS_SCHEMA,
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, segments in groupby(iter_rows(batches, step=64), itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
        for _, text, spans, segment_tokens, segment_attachments in segments:
            for role, content in parse_turns(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = unescape(text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(text)
            n_tokens += segment_tokens
            n_attachments += segment_attachments
        loss_fields = loss_chars, loss_hash.hexdigest()
        yield conv_id, n_turns, turns_hash.hexdigest(), *loss_fields, formatted_chars, n_tokens, n_attachments


def audit_conversations(segments_df: DataFrame) -> DataFrame:
    """Parse formatted segments and checksum each conversation to detect lost or leaked content.

    ``turns_sha256`` hashes the role and content of every turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask. Hashing is
    sequential, so all segments of a split conversation stream through one task. Only those
    segments are shuffled; whole conversations are hashed in their input partition.
    """

    def compute_checksums(sorted_df: DataFrame) -> DataFrame:
        projected_df = sorted_df.select(
            "conv_id", "text", "loss_spans", "n_tokens", F.size("attachments")
        )
        return map_batches(
            projected_df,
            lambda batches: iter_column_batches(_compute_digests(batches)),
            _DIGESTS_SCHEMA,
        )

    split_df = segments_df.filter("NOT is_whole").repartition("conv_id")
    return compute_checksums(segments_df.filter("is_whole")).union(
        compute_checksums(split_df.sortWithinPartitions("conv_id", "segment"))
    )
