"""Column expressions for parsing CSV text with RFC 4180 quoting.

Each export has its own header, but Spark's CSV reader applies one column order to all files in
a scan and cannot distinguish missing fields from empty ones. Like the built-in reader, these
expressions run in the JVM. A quote opens a quoted section only at the start of a field, so a
mid-field quote, as in ``9" PLATE``, is treated as a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_OPEN_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"[^,\r\n]*+"
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTED_PATTERN}"|(?!")){_UNQUOTED_PATTERN}[,\r\n])*+"'
)


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into an array of unparsed records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(lines: Column, starts_inside: bool) -> Column:
    """Check whether complete lines, including the final line break, end inside a quoted field."""
    return (F.concat(F.lit('"'), lines) if starts_inside else lines).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
