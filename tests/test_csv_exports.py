"""Tests for loading CSV exports. The files and their malformed records are synthetic."""

import gzip
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.plain_loaders import read_export
from tests.samples import HEADER, make_csv_text, line
from tillbook.plans.loading import accepted, load_csv_exports
from tillbook.queries import loading
from tillbook.schema import SALE_FIELDS
from tillbook.sources.csv_exports import audit_exports, parse_exports
from tillbook.sources.csv_files import read_documents

RECORD = "1,S1,MUG,2,2023-01-01 10:00,1.5,7,Norland"
EDGE_CASE_CSVS = [
    "",
    "\ufeff\r\n\n",
    HEADER,
    f"\ufeff{HEADER}\r\n{RECORD}\r\n",
    f"\n\n{HEADER}\n\n{RECORD}\r\n\r\n{RECORD}",
    f'{HEADER}\n{HEADER}\n \n,\n""\n{RECORD},\n1,S1\n',
    f'{HEADER}\n"1","","A, ""B""\r\n\nC\\"," 2 ","","1e0","7.0"," x "\n',
    f'{HEADER}\n1,S1,9" PLATE,2,,,,\n2,S2,"""",2,,,,\n3,S3,"{'a""b,' * 20_000}",2,,,,\n',
    f"Till,{HEADER},Note\nT1,{RECORD},n\n,{RECORD},\nT1,{RECORD}\n",
    make_csv_text([line()], columns=SALE_FIELDS[::-1]),
    f"{HEADER.lower()}\n{RECORD}\n",
    f"{HEADER.replace(',Country', ', Country')}\n{RECORD}\n",
    f"{HEADER}\n{RECORD}\n".replace(",", ";"),
]


def documents(spark, contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content string"
    )


def test_edge_case_parsing_matches_standard_library(spark):
    audits, records = zip(*map(read_export, EDGE_CASE_CSVS))
    files = documents(spark, EDGE_CASE_CSVS)
    assert_rows_equal(
        audit_exports(files), [(n, *audit) for n, audit in enumerate(audits)]
    )
    assert_rows_equal(
        accepted(parse_exports(files)),
        [
            (n, *record.values())
            for n, file_records in enumerate(records)
            for record in file_records
        ],
    )


def test_malformed_quotes_and_duplicate_columns_do_not_affect_other_files(spark):
    malformed_csvs = [f'{HEADER}\n1,"never closed\n{RECORD}', '"', '"a"b"']
    malformed_csvs += [f"{HEADER},Till,Till\n{RECORD},a,b"]
    accepted_df = accepted(
        parse_exports(documents(spark, [f"{HEADER}\n{RECORD}", *malformed_csvs]))
    )
    assert [row.quantity for row in accepted_df.collect() if row.file_id == 0] == [2]


def test_load_and_audit_match_python_reference(spark, any_dir):
    files = pq.read_table(f"{any_dir}/csv_exports.parquet").to_pylist()
    expected = {file["file_id"]: read_export(file["content"]) for file in files}
    assert_rows_equal(
        loading.csv_file_audit(spark, any_dir), [(n, *expected[n][0]) for n in expected]
    )
    assert_rows_equal(
        loading.load_csv_exports(spark, any_dir),
        [
            (n, *map(record.get, SALE_FIELDS))
            for n in expected
            for record in expected[n][1]
        ],
    )


def test_rejected_records_are_quarantined_with_raw_text(store, folder):
    (folder / "good [1].csv").write_text(f"{HEADER}\n{RECORD}\n{RECORD},too many\n")
    (folder / "nested").mkdir()
    (folder / "nested" / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{RECORD}".encode())
    )
    (folder / "other.csv").write_text("a;b\n1;2\n")
    (folder / "blank.csv").write_text("\n")
    (folder / "no bytes, 0%.csv").write_text("")
    quarantine = store.quarantine("exports")
    assert load_csv_exports(str(folder), store.raw, quarantine) == 2
    assert_rows_equal(
        quarantine.read().select("reason", "rejected_text"),
        [
            ("long_record", f"{RECORD},too many"),
            ("missing_columns", "a;b"),
            ("missing_columns", "1;2"),
            ("empty", None),
            ("empty", None),
        ],
    )


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_load_overwrites_table_unless_input_is_empty(store, folder, format):
    raw_table = store.table("raw", format=format)
    quarantine = store.quarantine("exports")
    for content in (
        make_csv_text([line()]),
        make_csv_text([line(description=' "é"\n')]),
        HEADER,
    ):
        (folder / "export.csv").write_text(content, newline="")
        load_csv_exports(str(folder), raw_table, quarantine)
    assert_rows_equal(
        store.raw.read().select(*SALE_FIELDS), [line(description=' "é"\n')]
    )


@pytest.fixture
def small_splits(spark, configure):
    configure(wholeFileBytes=1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("page_lines", [1, 7])
def test_large_files_are_split_on_record_boundaries(
    spark, small_splits, folder, page_lines
):
    rng = random.Random(3)
    fragments = ["a", '"', "\n", "\r\n", ",", '",\n"', "\n\n", "é"]
    descriptions = ["".join(rng.choices(fragments, k=n % 5)) for n in range(400)]
    lines = [line(quantity=n, description=text) for n, text in enumerate(descriptions)]
    contents = [
        "\ufeff\n\n" + make_csv_text(lines),
        make_csv_text(
            lines[:200], columns=SALE_FIELDS[::-1], lineterminator="\n"
        ).rstrip("\n"),
        f"{HEADER}\n" + f'1,S1,9" PLATE,2,,,,\n{RECORD}\n' * 101,
        make_csv_text(lines[:3]),
    ]
    for number, content in enumerate(contents):
        (folder / f"{number}.csv").write_text(content, newline="")
    chunks = read_documents(spark, str(folder), page_lines=page_lines)
    assert chunks.agg(F.max(F.length("content"))).first()[0] < len(contents[0]) / 5
    assert_rows_equal(
        accepted(parse_exports(chunks.select("content"))),
        [record for content in contents for record in read_export(content)[1]],
    )


@pytest.mark.parametrize("page_lines", [1, 101])
def test_multiline_quoted_fields_are_not_split_across_chunks(
    spark, small_splits, folder, page_lines
):
    note = "\n".join(f'line "{number}", cont.' for number in range(101))
    content = make_csv_text(
        [line(quantity=number, description=note) for number in range(70)]
    )
    (folder / "notes.csv").write_text(content, newline="")
    chunks = read_documents(spark, str(folder), page_lines=page_lines).select("content")
    assert chunks.agg(F.max(F.length("content"))).first()[0] < 3 * len(note)
    assert_rows_equal(accepted(parse_exports(chunks)), read_export(content)[1])


@pytest.mark.parametrize("whole_file_bytes", [1000, 10**6], ids=["in pages", "whole"])
def test_text_after_unclosed_quote_is_quarantined(
    spark, configure, folder, whole_file_bytes
):
    configure(wholeFileBytes=whole_file_bytes)
    records = f"{RECORD}\n" * 200
    (folder / "broken.csv").write_text(f'{HEADER}\n{records}1,"never closed\n{records}')
    (folder / "blank.csv").write_text("\n" * 2000)
    rows = parse_exports(read_documents(spark, str(folder), page_lines=7)).collect()
    rejected_texts = [
        row.rejected_text for row in rows if row.reason == "unclosed_quote"
    ]
    assert sum(text.count(RECORD) for text in rejected_texts) == 200
    assert max(map(len, rejected_texts)) < whole_file_bytes
    other_reason_counts = Counter(
        row.reason for row in rows if row.reason != "unclosed_quote"
    )
    assert other_reason_counts == {None: 200, "empty": 1}
