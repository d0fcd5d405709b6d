"""Detect and redact secrets, including credentials whose parts are harmless in isolation.

A random-looking string, username or host is rarely sensitive alone, but together they can grant
access to an account. Strong matches are always reported. Weak candidates are tagged with a role,
and a range join reports those that have a complementary part nearby in the same scope.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Columns,
    flat_map_texts,
    unique_column_name,
    with_text_results,
)
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_id,
    key_columns,
    select_keyed_texts,
    sanitize_text,
)
from tillbook.operators.joins import Lookup
from tillbook.scratch import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of credential part.

    ``pattern`` must work in both RE2 and ``re``. ``group`` is the capture group to report.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    group: int = 0


def _case_insensitive_pattern(pattern: str) -> str:
    return re.sub("[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", pattern)


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""({_case_insensitive_pattern(key_pattern)})["']?\x20*[:=]\x20*["']?({value_pattern})"""


def _looks_random(match: re.Match) -> bool:
    token = match[0]
    has_all_classes = all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and len(set(token)) >= 14


def _is_not_url_scheme(match: re.Match) -> bool:
    return not match.string.startswith("://", match.end())


STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Rule("hex", SECRET, "[0-9a-f]{24,}"),
)

_USERINFO_PATTERN = r"[^\x00-\x20:/@]+"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_ACCOUNT_NAMES = "user(?:_?name)?|login|(?:client|account|app|tenant|key)_?id"
_HOST_NAMES = "host(?:name)?|server|endpoint"
_SECRET_NAMES = "pass(?:word|wd|phrase)?|pwd|(?:secret|access)_?key|secret"

# Ordered by precedence: a weak candidate that overlaps an earlier match is discarded.
WEAK_RULES = (
    Rule(
        "url_user",
        IDENTIFIER,
        f"://({_USERINFO_PATTERN}):{_USERINFO_PATTERN}@",
        group=1,
    ),
    Rule(
        "url_password",
        SECRET,
        f"://{_USERINFO_PATTERN}:({_USERINFO_PATTERN})@",
        group=1,
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        f"://(?:{_USERINFO_PATTERN}(?::{_USERINFO_PATTERN})?@)?({_HOST_PATTERN})",
        group=1,
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        _assignment_pattern(_HOST_NAMES, _HOST_PATTERN),
        _is_not_url_scheme,
        group=2,
    ),
    Rule(
        "account",
        IDENTIFIER,
        _assignment_pattern(_ACCOUNT_NAMES, "[A-Za-z0-9@_.-]{3,}"),
        group=2,
    ),
    Rule("session_id", IDENTIFIER, "ASIA[A-Z0-9]{16,}"),
    Rule(
        "short_secret",
        SECRET,
        _assignment_pattern(_SECRET_NAMES, r"""[^\x00-\x20"',;]{4,}"""),
        group=2,
    ),
    Rule("random_key", SECRET, "[A-Za-z0-9+/_-]{32,}={0,2}", _looks_random),
)

_RULES = STRONG_RULES + WEAK_RULES

# A scope ends at a blank line or before a section header such as "[production]".
_SCOPE_BOUNDARY_PATTERN = re.compile(r"\n[\t\r ]*(?=\n|\[[^\]\n]{1,80}\][\t\r ]*\n)")

_PARTS_SCHEMA = "rule int, role string, scope int, start int, end int"


def _find_credential_parts(text: str, rule_ids: list[int]) -> Iterator[tuple]:
    scope_boundaries = [
        match.start() for match in _SCOPE_BOUNDARY_PATTERN.finditer(text)
    ]
    is_covered = np.zeros(len(text), bool)
    for rule_id in rule_ids:
        rule = _RULES[rule_id]
        for match in filter(rule.accepts, re.finditer(rule.pattern, text)):
            start, end = match.span(rule.group)
            if rule_id < len(STRONG_RULES) or not is_covered[start:end].any():
                is_covered[start:end] = True
                yield rule_id, rule.role, bisect_right(
                    scope_boundaries, start
                ), start, end


def candidate_parts(texts: pa.Array) -> Columns:
    """Find candidate credential parts in each text.

    RE2 acts as a fast prefilter; only the matching rules are rerun with ``re`` to get offsets.
    """
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in _RULES)
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, combined_pattern))
    matched_texts = texts.take(indices)
    rule_masks = np.column_stack(
        [pc.match_substring_regex(matched_texts, rule.pattern) for rule in _RULES]
    )
    parts = [
        (row_idx, *part)
        for row_idx, text, rule_mask in zip(
            indices.to_pylist(), matched_texts.to_pylist(), rule_masks
        )
        for part in _find_credential_parts(text, np.flatnonzero(rule_mask).tolist())
    ]
    return list(zip(*parts)) or [[]] * 6


def _explode_range_bins(start: Column, end: Column, bin_size: int) -> Column:
    return F.explode(
        F.sequence(F.floor(start / bin_size), F.floor(end / bin_size))
    ).alias("cell")


def _find_linked_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return weak parts with a complementary part within ``reach`` characters in the same scope.

    Offsets are bucketed into bins of size ``reach``. The secrets and non-secrets overlapping a bin
    are each aggregated to their min start and max end, which bounds join fan-out on dense matches.
    """
    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    join_keys = [*DOCUMENT_KEY, "scope", "cell", "wants_secret"]
    bin_bounds_df = (
        parts_df.select(
            "*", _explode_range_bins(start, end, reach), is_secret.alias("wants_secret")
        )
        .groupBy(*join_keys)
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    return (
        parts_df.filter(F.col("rule") >= len(STRONG_RULES))
        .select(
            "*",
            _explode_range_bins(start - reach, end + reach, reach),
            (~is_secret).alias("wants_secret"),
        )
        .join(bin_bounds_df, join_keys)
        .filter((F.col("first") <= end + reach) & (F.col("last") >= start - reach))
        .select(*parts_df.columns)
    )


def _find_credential_spans(docs: DataFrame, reach: int, output_col: str) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and sorted spans in ``output_col`` for each document with spans."""
    parts_df = stage(
        flat_map_texts(select_keyed_texts(docs), candidate_parts, _PARTS_SCHEMA)
    )
    findings_df = parts_df.filter(F.col("rule") < len(STRONG_RULES)).union(
        _find_linked_parts(parts_df, reach)
    )
    kinds = F.lit([rule.kind for rule in _RULES])

    def to_span(part: Column) -> Column:
        fields = (part[field].alias(field) for field in ("start", "end", "role"))
        is_strong = part["rule"] < len(STRONG_RULES)
        return F.struct(
            kinds[part["rule"]].alias("kind"), *fields, is_strong.alias("strong")
        )

    sorted_parts = F.sort_array(F.collect_set(F.struct("start", "rule", "end", "role")))
    return findings_df.groupBy(*DOCUMENT_KEY).agg(
        F.transform(sorted_parts, to_span).alias(output_col)
    )


def find_credentials(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Return the ``doc_id`` and credential ``spans`` of each document.

    Each span has ``kind``, ``start``, ``end``, ``role`` and a ``strong`` flag. Offsets are
    zero-based code points, with exclusive ends. A weak secret requires an identifier or endpoint,
    and vice versa, within ``reach`` characters in the same paragraph or section. Spans are sorted
    by start offset, then by rule order.

    Each input row produces one output row, even if its ID is null or duplicated. Texts are scanned
    in full, and null or empty texts have no spans. Other columns are ignored, and empty input
    produces empty output.
    """
    ids_df = docs.select(*key_columns(), document_id())
    joined_df = ids_df.join(
        _find_credential_spans(docs, reach, "spans"), list(DOCUMENT_KEY), "left"
    )
    return joined_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _split_around_spans(text: str, starts: list[int], ends: list[int]) -> Iterator[str]:
    """Yield the text before, between and after the spans, merging any that overlap or touch."""
    yield text[: starts[0]]
    merged_end = ends[0]
    for start, end in zip(starts, ends):
        if start > merged_end:
            yield text[merged_end:start]
        merged_end = max(merged_end, end)
    yield text[merged_end:]


def redact_credentials(
    docs: DataFrame,
    reach: int = 256,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each merged credential span with ``mask``. Rows without spans are kept unchanged.

    If ``length_column`` exists in ``docs``, it is updated to the new length of each redacted text.
    """
    spans_col = unique_column_name(docs, "spans")
    joined_df = join_results(
        docs, Lookup(_find_credential_spans(docs, reach, spans_col)).hinted()
    )
    spans = F.col(spans_col)
    redacted_col = unique_column_name(joined_df, "redacted")

    def redact(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> Columns:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return [
            [mask.join(_split_around_spans(*row)) if row[1] else None for row in rows]
        ]

    text_to_redact = F.when(spans.isNotNull(), sanitize_text()).otherwise("")
    updates = {"text": F.coalesce(redacted_col, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(redacted_col), length_column)
    redacted_df = with_text_results(
        joined_df,
        redact,
        f"{redacted_col} string",
        text_to_redact,
        spans.start,
        spans.end,
    )
    return redacted_df.withColumns(updates).drop(spans_col, redacted_col)
