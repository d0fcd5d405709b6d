"""Tests for fetching and loading the JSON feed, using synthetic valid and malformed responses."""

import io
import time
import urllib.error
from email.message import Message

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.plain_loaders import parse_response
from tests.samples import make_feed_body, line
from tillbook.plans.loading import accepted, fetch_feed, load_feed_urls, load_json_feed
from tillbook.queries import loading
from tillbook.schema import REQUIRED_FIELDS, SALE_FIELDS
from tillbook.sources import fetch
from tillbook.sources.archive import unpack_files
from tillbook.sources.json_feed import audit_responses, parse_responses

VALID_BODY = make_feed_body([line()])
MALFORMED_BODIES = [
    "",
    "null",
    "{}",
    "[1]",
    "[null]",
    "[[{}]]",
    '[{},""]',
    "[{},]",
    "[{'a': 1}]",
    None,
]
MALFORMED_BODIES += [
    VALID_BODY[:-1],
    f"{VALID_BODY} x",
    f"{VALID_BODY}]",
    f"{VALID_BODY},{VALID_BODY}",
    f'{{"records": {VALID_BODY}}}',
]
MALFORMED_BODIES += [
    '[{"a": NaN}]',
    '[{"a": 01}]',
    '[{"a": "\n"}]',
    "[{}] // note",
    '[],[{"end":"1"}]',
]
MALFORMED_BODIES += [
    "[{1: 2}]",
    *(f'[{{"a": {text}}}]' for text in ("1.", "+1", "-", ".5", "1e", "1 2")),
]
WELL_FORMED_BODIES = [
    "[]",
    "[{}]",
    f" \n{make_feed_body([line(), line()], indent=2)}\n",
    '[{"InvoiceNo": 7, "StockCode": 12345678901234567890, "Description": "", "country": "x"}]',
    '[{"Quantity": " 4.2e1 ", "UnitPrice": 2.67505, "CustomerID": 9007199254740993.0}]',
    '[{"Quantity": true, "UnitPrice": {"net": 1}, "CustomerID": [1], "Country": "\\u00e9\\n"}]',
    '[{"Quantity": 1.5, "UnitPrice": "NaN", "CustomerID": 1e19}, {"Quantity": 4.2e1}]',
    '[{"Zone": 5, "Channel": "web", "Note": null}, {"Channel": "web", "Zone": "5"}]',
]
RESPONSES = [(200, body) for body in MALFORMED_BODIES + WELL_FORMED_BODIES] + [
    (None, VALID_BODY),
    (400, VALID_BODY),
    (399, VALID_BODY),
]


def create_responses_df(spark, responses):
    rows = [(response_id, *response) for response_id, response in enumerate(responses)]
    return spark.createDataFrame(
        rows, "response_id bigint, http_status int, body string"
    )


def make_audit_row(response_id, status, records):
    complete_count = sum(
        all(record[name] is not None for name in REQUIRED_FIELDS) for record in records
    )
    return response_id, status, len(records), complete_count


def test_edge_case_parsing_matches_standard_library(spark):
    parsed = dict(enumerate(parse_response(*response) for response in RESPONSES))
    assert all(
        parsed[response_id][0] == "malformed"
        for response_id in range(len(MALFORMED_BODIES))
    )
    responses_df = create_responses_df(spark, RESPONSES)
    assert_rows_equal(
        audit_responses(responses_df), [make_audit_row(n, *parsed[n]) for n in parsed]
    )
    assert_rows_equal(
        accepted(parse_responses(responses_df)),
        [(n, *record.values()) for n in parsed for record in parsed[n][1]],
    )


def test_preserves_numeric_precision_in_any_notation(spark):
    cases = [
        ('"CustomerID":9.007199254740993e15', "customer_id", 9007199254740993),
        ('"Quantity":1.00000000000000001e0', "quantity", None),
        ('"Quantity":1e-400', "quantity", None),
        (f'"InvoiceNo":{"1234567" * 7}', "invoice_no", "1234567" * 7),
        (f'"Quantity":{"9" * 1200},"CustomerID":7', "customer_id", 7),
        ('"Fee":1.50', "extra_fields", '{"Fee":"1.50"}'),
        ('"Fee":"1.50"', "extra_fields", '{"Fee":"1.50"}'),
        (r'"Description":"a\":5,\\","Quantity":-3', "description", 'a":5,\\'),
    ]
    responses_df = create_responses_df(
        spark, [(200, f"[{{{fields}}}]") for fields, _, _ in cases]
    )
    rows = accepted(parse_responses(responses_df)).orderBy("response_id").collect()
    assert all(
        row[name] == value for row, (_, name, value) in zip(rows, cases, strict=True)
    )


def test_load_feed_urls_loads_valid_urls_and_preserves_table_on_failure(store, folder):
    (folder / "good").write_text(VALID_BODY)
    (folder / "blank").write_text("")
    valid_url, blank_url, missing_url = (
        (folder / name).as_uri() for name in ("good", "blank", "gone")
    )
    assert load_feed_urls(valid_url, store, schemes=["file"]) == 1
    assert load_feed_urls([blank_url, missing_url], store, schemes=["file"]) == 0
    assert_rows_equal(store.raw.read().select(*SALE_FIELDS), [line()])
    assert_rows_equal(
        store.quarantine("addresses")
        .read()
        .select("url", "reason", F.isnotnull("error")),
        [(blank_url, "malformed", False), (missing_url, "no_answer", True)],
    )


def test_tolerates_duplicate_json_keys(spark):
    responses_df = create_responses_df(
        spark, [(200, '[{"Quantity": 1, "Till": "a", "Till": "b"}]')]
    )
    assert accepted(parse_responses(responses_df)).first().quantity == 1


def test_load_and_audit_match_python_reference(spark, any_dir):
    responses = pq.read_table(f"{any_dir}/feed_responses.parquet").to_pylist()
    parsed = {
        row["response_id"]: parse_response(row["http_status"], row["body"])
        for row in responses
    }
    assert_rows_equal(
        loading.feed_response_audit(spark, any_dir),
        [make_audit_row(n, *parsed[n]) for n in parsed],
    )
    assert_rows_equal(
        loading.load_json_feed(spark, any_dir),
        [(n, *map(record.get, SALE_FIELDS)) for n in parsed for record in parsed[n][1]],
    )


def test_invalid_responses_are_quarantined_without_overwriting_table(spark, store):
    quarantine = store.quarantine("answers")
    assert (
        load_json_feed(
            create_responses_df(spark, [(200, VALID_BODY)]), store.raw, quarantine
        )
        == 1
    )
    invalid_responses = [(200, "[]"), (200, "[{"), (503, "busy"), (None, None)]
    assert (
        load_json_feed(
            create_responses_df(spark, invalid_responses), store.raw, quarantine
        )
        == 0
    )
    assert_rows_equal(store.raw.read().select(*SALE_FIELDS), [line()])
    assert_rows_equal(
        quarantine.read(),
        [
            (0, "empty", "[]"),
            (1, "malformed", "[{"),
            (2, "http_error", "busy"),
            (3, "no_answer", None),
        ],
    )


def test_fetch_preserves_bodies_and_records_errors(spark, store, folder):
    bodies = [VALID_BODY.encode(), b"", "é🌿\r\n".encode() * 50_000, b"\xff\xfe"]
    for index, body in enumerate(bodies):
        (folder / str(index)).write_bytes(body)
    urls = [(folder / str(index)).as_uri() for index in range(5)] + ["no address", None]
    urls_df = spark.createDataFrame(
        list(enumerate(urls)), "response_id bigint, url string"
    )
    responses_table = store.table("answers")
    assert fetch_feed(urls_df, responses_table, schemes=["file"]) == len(urls)
    assert_rows_equal(
        responses_table.read().select(
            "response_id", F.col("body").cast("binary"), F.col("error").isNull()
        ),
        [(n, body, True) for n, body in enumerate(bodies)]
        + [(n, None, False) for n in (4, 5, 6)],
    )
    assert (
        load_json_feed(responses_table.read(), store.raw, store.quarantine("answers"))
        == 1
    )


def test_file_urls_are_rejected_by_default(spark, folder):
    (folder / "private").write_text("x")
    urls_df = spark.createDataFrame(
        [(1, (folder / "private").as_uri())], ["response_id", "url"]
    )
    response = fetch.fetch_responses(urls_df).first()
    assert response.body is None and "must start with" in response.error


class _FakeResponse(io.BytesIO):
    status = 200
    headers = {"Content-Length": "5"}


class _SlowResponse(_FakeResponse):
    def read1(self, size):
        time.sleep(0.01)
        return b"x"


@pytest.mark.parametrize(
    "outcome, status, error",
    [
        (_FakeResponse(b"12345"), 200, None),
        (_FakeResponse(b"123"), None, "ConnectionError"),
        (_SlowResponse(), None, "TimeoutError"),
        (
            urllib.error.HTTPError("", 503, "busy", Message(), io.BytesIO()),
            503,
            "HTTP Error 503",
        ),
    ],
)
def test_fetch_reports_truncated_bodies_timeouts_and_http_errors(
    monkeypatch, outcome, status, error
):
    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    response = fetch.fetch_one("https://shop.invalid/lines", timeout=0.1)
    assert response.get("http_status") == status
    assert (
        response["error"].startswith(error) if error else response["body"] == b"12345"
    )


def test_unpack_files_preserves_bytes_and_rejects_path_traversal(spark, folder):
    archive_df = spark.createDataFrame(
        [("a b/1.gz", "\ufeffx\r\n"), ("2", "")], ["name", "content"]
    )
    unpack_files(archive_df, F.col("name"), F.col("content"), str(folder / "100% new"))
    assert (folder / "100% new/a b/1.gz").read_bytes() == b"\xef\xbb\xbfx\r\n"
    assert (folder / "100% new/2").read_bytes() == b""
    with pytest.raises(PythonException, match="leads out of the folder"):
        unpack_files(archive_df, F.lit("../escaped"), F.col("content"), str(folder))
