"""Pure-Python reference loaders for tests, built on the standard library's parsers."""

import csv
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal

from tillbook.schema import SOURCE_COLUMN_NAMES

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def _parse_number(text: str | None) -> Decimal | None:
    return (
        Decimal(text) if text is not None and _NUMBER_PATTERN.fullmatch(text) else None
    )


def whole(text: str | None) -> int | None:
    """Parse text as a bigint, or return None if it is invalid, fractional or out of range."""
    number = _parse_number(text)
    if number is None or not -(2**63) <= number < 2**63:
        return None
    return int(number) if number == number.to_integral_value() else None


def price(text: str | None) -> Decimal | None:
    """Parse a price rounded to four decimal places, or return None if invalid or out of range."""
    number = _parse_number(text)
    if number is None or number.copy_abs() >= Decimal("99999999999999.99995"):
        return None
    return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _parse_fields(raw_fields: dict[str, str | None]) -> dict:
    parsers = {"quantity": whole, "unit_price": price, "customer_id": whole}
    extras = {
        k: v
        for k, v in raw_fields.items()
        if k not in SOURCE_COLUMN_NAMES.values() and v is not None
    }
    fields = {
        name: raw_fields.get(source) for name, source in SOURCE_COLUMN_NAMES.items()
    }
    fields |= {name: parse(fields[name]) for name, parse in parsers.items()}
    extras_json = json.dumps(
        extras, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    return fields | {"extra_fields": extras_json if extras else None}


def read_export(content: str) -> tuple[tuple, list[dict]]:
    """Parse a CSV export and return its audit metrics and records."""
    buffer = io.StringIO(content.removeprefix("\ufeff"), newline="")
    header, *rows = [fields for fields in csv.reader(buffer) if fields] or [[]]
    missing_columns = sorted(set(SOURCE_COLUMN_NAMES.values()) - set(header))
    status = "accepted" if rows else "no_records"
    if missing_columns:
        status, rows = "missing_columns" if header else "empty", []
    valid_rows = [fields for fields in rows if len(fields) <= len(header)]
    audit = (
        status,
        ",".join(missing_columns),
        sum(name not in SOURCE_COLUMN_NAMES.values() for name in header),
        len(valid_rows),
        sum(len(fields) < len(header) for fields in valid_rows),
        len(rows) - len(valid_rows),
    )
    return audit, [
        _parse_fields({k: v or None for k, v in zip(header, fields)})
        for fields in valid_rows
    ]


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_response(http_status: int | None, body: str | None) -> tuple[str, list[dict]]:
    """Parse a feed response and return its load status and records."""
    if http_status is None or http_status >= 400:
        return "no_answer" if http_status is None else "http_error", []
    try:
        payload = json.loads(
            body or "",
            parse_float=str,
            parse_int=str,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return "malformed", []
    if not isinstance(payload, list) or not all(
        isinstance(item, dict) for item in payload
    ):
        return "malformed", []

    def stringify(value) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    records = [
        _parse_fields({key: stringify(value) for key, value in item.items()})
        for item in payload
    ]
    return "accepted" if records else "empty", records
