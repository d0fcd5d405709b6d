"""Tests for credential detection and redaction. All keys, passwords, accounts and hosts are fake."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.samples import corpus, make_edge_case_rows, with_conflicting_columns
from tillbook.llm import credentials, queries

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
FAKE_SECRET_KEY = "madeUpForTheTest0123456789/NotRealKey+xy"
KEYWORDS = "password|passwd|secret|token|api_?key"
BASE_PATTERNS = {
    "assign": (rf"""(?ai)({KEYWORDS})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def generate_fuzz_texts() -> list[str]:
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        FAKE_SECRET_KEY,
        "ab12" * 6,
        "ab12" * 5,
        "PassWord",
        "to\u212aen",
        "'",
    ]
    fragments += [
        "api_key = ",
        "secret:",
        "abcde",
        " user=bob ",
        " host: db.test ",
        " pwd=1234 ",
    ]
    fragments += [
        "😀",
        "=",
        " ",
        " ",
        "\n",
        "\n\n",
        "." * 30,
        " ftp://me:pw@files.test/x ",
    ]
    rng = random.Random(9)
    return ["".join(rng.choices(fragments, k=size % 40)) for size in range(400)]


def test_strong_spans_match_regex_reference(spark, generated, tmp_path):
    texts = generate_fuzz_texts() + [row["text"] for row in generated.values()]
    rows = [*enumerate(texts), *make_edge_case_rows(), *[(1007, FAKE_ACCESS_KEY)] * 2]
    with_conflicting_columns(corpus(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text in rows:
        spans = find_reference_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in BASE_PATTERNS
        )
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, spans))
    actual_rows = queries.secret_spans(spark, str(tmp_path)).collect()
    strong_span_pattern = re.compile(r"(?:assign|access|hex):\d+:\d+")
    assert_rows_equal(
        [(*row[:-1], strong_span_pattern.findall(row.spans)) for row in actual_rows],
        expected,
    )


def test_weak_parts_require_nearby_complementary_part(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=bob host=db.test": [],
        f"{FAKE_SECRET_KEY} pwd=1234": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "random_key"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET_KEY}": ["access", "random_key"],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_SECRET_KEY}": ["access"],
        "login: bob\npwd: 1234\nserver = db.test:5432": [
            "account",
            "short_secret",
            "endpoint",
        ],
        "postgres://bob:s3cr!t@db.test/shop": ["url_user", "url_password", "endpoint"],
        "endpoint=https://api.test token=abcdef": ["endpoint", "assign"],
    }
    result_df = credentials.find_credentials(corpus(spark, enumerate(cases)))
    assert_rows_equal(
        result_df.select("doc_id", "spans.kind"), enumerate(cases.values())
    )


def test_redacts_credential_parts_of_any_length(spark):
    cases = {}
    for length in (129, 300, 100_000):
        key = (FAKE_SECRET_KEY * length)[:length]
        filler = "x" * length
        cases[f"https://bob:{filler}@db.test/shop"] = "https://*:*@*/shop"
        cases[f"https://{filler}:s3cr!t@db.test/shop"] = "https://*:*@*/shop"
        cases[f"{FAKE_ACCESS_KEY} {key}"] = cases[f"{key} {FAKE_ACCESS_KEY}"] = "* *"
    redacted_df = credentials.redact_credentials(
        corpus(spark, enumerate(cases)), mask="*"
    )
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_interval_join_matches_brute_force_comparison(spark):
    texts, max_distance = generate_fuzz_texts(), 20
    parts = list(zip(*credentials.candidate_parts(pa.array(texts))))
    expected = [
        (row, start, end)
        for row, rule, role, scope, start, end in parts
        if rule < len(credentials.STRONG_RULES)
        or any(
            other[0] == row
            and other[3] == scope
            and (other[2] == "secret") != (role == "secret")
            and other[4] - end <= max_distance
            and start - other[5] <= max_distance
            for other in parts
        )
    ]
    result_df = credentials.find_credentials(
        corpus(spark, enumerate(texts)), max_distance
    )
    assert len(expected) < len(parts)
    assert_rows_equal(
        result_df.select("doc_id", F.inline("spans"))["doc_id", "start", "end"],
        expected,
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    def create_docs_df(rows):
        docs = with_conflicting_columns(corpus(spark, rows + make_edge_case_rows()))
        return docs.withColumn("n_chars", F.length("text"))

    input_rows = [
        (1008, f"é token={'ab12' * 8} and {FAKE_ACCESS_KEY}"),
        *[(None, f"{FAKE_SECRET_KEY} {FAKE_ACCESS_KEY}.")] * 2,
    ]
    expected_rows = [(1008, "é * and *"), *[(None, "* *.")] * 2]
    redacted_df = credentials.redact_credentials(
        create_docs_df(input_rows), mask="*", length_column="n_chars"
    )
    assert_rows_equal(redacted_df, create_docs_df(expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert credentials.find_credentials(corpus(spark, [])).isEmpty()
