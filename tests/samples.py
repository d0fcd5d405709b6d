"""Sample invoice lines, CSV exports and feed responses. All data, valid or not, is synthetic."""

import csv
import datetime
import io
import json
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_sales
from tillbook.schema import SOURCE_COLUMN_NAMES
from tillbook.scratch import materialize

_SALE_FIELD_TYPES = {
    "invoice_no": pa.string(),
    "stock_code": pa.string(),
    "description": pa.string(),
    "quantity": pa.int64(),
    "invoice_date": pa.string(),
    "unit_price": pa.float64(),
    "customer_id": pa.int64(),
    "country": pa.string(),
}
_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "raw_invoice_lines": pa.schema({"record_id": pa.int64(), **_SALE_FIELD_TYPES}),
    "landing_lines": pa.schema(
        {"delivery_id": pa.int64(), "arrived_at": _TIMESTAMP_TYPE, **_SALE_FIELD_TYPES}
    ),
    "invoice_revisions": pa.schema(
        {"revision_id": pa.int64(), "arrived_at": _TIMESTAMP_TYPE, **_SALE_FIELD_TYPES}
    ),
    "csv_exports": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "arrived_at": _TIMESTAMP_TYPE,
            "content": pa.string(),
        }
    ),
    "feed_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "url": pa.string(),
            "fetched_at": _TIMESTAMP_TYPE,
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    ),
}

HEADER = ",".join(SOURCE_COLUMN_NAMES.values())
START = datetime.datetime(2023, 1, 1)


def at(days: float = 0, minutes: int = 0) -> str:
    """Return the timestamp string at the given offset from ``START``."""
    return f"{START + datetime.timedelta(days=days, minutes=minutes):%Y-%m-%d %H:%M}"


def line(**fields) -> dict:
    """Build a valid raw invoice line with an amount of 1, applying ``fields`` as overrides."""
    return {
        "invoice_no": "1",
        "stock_code": "S1",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": at(),
        "unit_price": 1.0,
        "customer_id": 1,
        "country": "Norland",
        **fields,
    }


def make_basket_lines(baskets: Iterable[Iterable[str | None]], **fields) -> list[dict]:
    """Build one invoice per basket, with one line per item."""
    return [
        line(invoice_no=str(invoice_no), description=item, **fields)
        for invoice_no, basket in enumerate(baskets)
        for item in basket
    ]


def create_raw_df(spark: SparkSession, lines: Sequence[dict]) -> DataFrame:
    """Create a DataFrame of raw invoice lines, with ``record_id`` starting at 1."""
    rows = [
        {"record_id": record_id, **fields} for record_id, fields in enumerate(lines, 1)
    ]
    return create_input_df(spark, "raw_invoice_lines", rows)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def create_sales_df(spark: SparkSession, lines: Sequence[dict]) -> DataFrame:
    """Clean raw invoice lines and return the materialized sales DataFrame."""
    return materialize(clean_sales(create_raw_df(spark, lines)))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all five input tables as Parquet and return the folder. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_landing_file(folder: Path, lines: Sequence[dict]) -> None:
    """Atomically write the lines to a new Parquet file in the landing folder."""
    table = pa.Table.from_pylist(list(lines), SCHEMAS["landing_lines"])
    temp_path = folder / ".draft"
    pq.write_table(table, temp_path)
    temp_path.rename(folder / f"delivery-{len(list(folder.iterdir()))}.parquet")


def make_csv_text(
    lines: Sequence[dict],
    columns: Sequence[str] = tuple(SOURCE_COLUMN_NAMES),
    **csv_options,
) -> str:
    """Serialize invoice lines as a CSV export."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **csv_options)
    writer.writerow(SOURCE_COLUMN_NAMES.get(name, name) for name in columns)
    writer.writerows([fields.get(name) for name in columns] for fields in lines)
    return buffer.getvalue()


def make_feed_body(lines: Sequence[dict], **json_options) -> str:
    """Serialize invoice lines as the JSON body of a feed response."""
    payload = [
        {SOURCE_COLUMN_NAMES.get(k, k): v for k, v in fields.items()}
        for fields in lines
    ]
    return (
        json.dumps(payload, **json_options)
        .replace("NaN", '"NaN"')
        .replace("Infinity", "1e999")
    )


_EDGE_CASE_VALUES = {
    "invoice_no": [None, "", "007", "7", "CN7"],
    "stock_code": [None, "", "S1", "s1"],
    "description": [None, "", "  ", "café", "café", "Ａ", "🌿" * 21, 'A, "B"\r\nC\\'],
    "quantity": [None, 0, -3, 900, -900],
    "invoice_date": [
        None,
        "",
        "nan",
        "2023-02-30 10:00",
        "2023-03-01 9:00",
        "2023-03-01 24:00",
    ],
    "unit_price": [None, float("nan"), float("inf"), 1e14, 0.0, -2.5, 2.67505, 0.005],
    "customer_id": [None, -1, 0, 2**63 - 1],
    "country": [None, "", "NORLAND", "Norland "],
}


def _make_edge_case_lines(
    rng: random.Random, invoice_numbers: range, days: Sequence[int]
) -> list[dict]:
    """Generate lines with customer key skew, co-purchased items, duplicates and edge-case values."""
    lines = []
    for invoice_no in invoice_numbers:
        invoice_fields = {
            "invoice_no": str(invoice_no),
            "invoice_date": at(rng.choice(days), rng.choice([0, 1, 725, 1439])),
            "customer_id": 5_000_000_000
            + rng.choice([0, rng.randrange(12), rng.randrange(90)]),
            "country": rng.choice(["Norland", "Norland", "Norland", "Sudmark", None]),
        }
        items = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 4))]
        items += [0] * rng.randrange(2) + rng.choice(
            [[], [], [], [60, 61, 62], [62, 63]]
        )
        for item in items:
            fields = line(
                stock_code=f"S{item + (rng.random() < 0.02)}",
                description=f"ITEM {item}",
                quantity=rng.randrange(1, 6),
                unit_price=1 + item / 8,
                **invoice_fields,
            )
            if rng.random() < 0.15:
                name = rng.choice(list(_EDGE_CASE_VALUES))
                fields[name] = rng.choice(_EDGE_CASE_VALUES[name])
            lines += [fields] * rng.choice([1] * 9 + [3])
    lines += [
        fields | {"stock_code": f"{fields['stock_code']} ".lower()}
        for fields in lines[:9]
    ]
    rng.shuffle(lines)
    return lines


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small edge-case datasets for all five input tables, with a two-month sales gap."""
    rng = random.Random(seed)
    days = [*range(150), *range(215, 760, 3), *[*range(700, 760)] * 4]
    historical_lines = _make_edge_case_lines(rng, range(500), days)
    landing_lines = (
        _make_edge_case_lines(rng, range(480, 560), [20, 200, *range(755, 775)])
        + historical_lines[:40]
    )
    jitter_seconds = [0, 0, 0.5, 30]

    def make_arrival_time(hours: int) -> datetime.datetime:
        return START + datetime.timedelta(
            days=761, hours=hours, seconds=rng.choice(jitter_seconds)
        )

    revised_lines = _make_edge_case_lines(
        rng, range(470, 520), days
    ) + _make_edge_case_lines(rng, range(480, 530), days)
    revised_lines += [
        dict.fromkeys(line()) | {"invoice_no": str(n)} for n in range(460, 490, 3)
    ]
    columns = [*SOURCE_COLUMN_NAMES, "Till"]
    exports = [
        make_csv_text(
            [
                sale | {"Till": rng.choice([None, "T1"])}
                for sale in historical_lines[start : start + 150]
            ],
            rng.sample(columns, len(columns)) if start % 200 else columns[:-1],
        )
        for start in range(0, len(historical_lines), 100)
    ]
    exports += ["", f"\ufeff{HEADER}\r\n", "InvoiceNo;Country\n1;X"]
    exports += [f"{HEADER}\n1,2\n\n1,2,3,4,5,6,7,8,9\n"]
    responses = [
        (200, make_feed_body(historical_lines[start : start + 300]))
        for start in range(100, 2000, 250)
    ]
    responses += [
        (None, None),
        (500, make_feed_body(landing_lines)),
        (200, make_feed_body(landing_lines)[:-9]),
        (204, ""),
    ]
    return {
        "raw_invoice_lines": [
            {"record_id": n - 5, **fields} for n, fields in enumerate(historical_lines)
        ],
        "landing_lines": [
            {
                "delivery_id": (n := rng.randrange(0, 300, 12)),
                "arrived_at": make_arrival_time(n),
                **fields,
            }
            for fields in landing_lines
        ],
        "invoice_revisions": [
            {
                "revision_id": rng.randrange(3),
                "arrived_at": make_arrival_time(rng.randrange(300)),
                **fields,
            }
            for fields in revised_lines
            if fields["invoice_no"] is not None
        ],
        "csv_exports": [
            {
                "file_id": n - 2,
                "file_name": "../a.csv",
                "arrived_at": make_arrival_time(n),
                "content": text,
            }
            for n, text in enumerate(exports)
        ],
        "feed_responses": [
            dict(
                response_id=n,
                url="",
                fetched_at=make_arrival_time(n),
                http_status=code,
                body=body,
            )
            for n, (code, body) in enumerate(responses)
        ],
    }
