"""Parse saved JSON sales feed responses (``response_id``, ``http_status`` and ``body``).

A response is accepted only if its entire body is one valid JSON array of objects. Within an
accepted response, an invalid value affects only its own field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import extra_fields_json, parse_sale_fields
from tillbook.operators.cleaning import is_complete
from tillbook.operators.frames import with_columns_no_pushdown
from tillbook.schema import EXTRA_FIELDS, SOURCE_COLUMN_NAMES

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text from the previous match to the next numeric JSON value, then the value itself.
# Matching stops at an invalid number, leaving it for the parser to reject.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,\]}])"
)


def _with_parsed_objects(responses_df: DataFrame) -> DataFrame:
    """Add ``objects``, an array of string maps that is null unless the entire body is valid.

    Spark ignores trailing content after the first JSON value. To detect it, the body is followed
    by a sentinel that it cannot contain, which is parsed only if nothing comes in between.
    Numbers are quoted first to preserve their original text and avoid conversion to doubles.
    Values are parsed as variants to normalize the formatting of nested JSON.
    """
    body = F.when(F.col("http_status") < 400, F.col("body"))
    sentinel = F.xxhash64(body).cast("string")
    quoted = F.regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"')
    wrapped = F.concat(F.lit("["), quoted, F.lit(',[{"end":"'), sentinel, F.lit('"}]]'))
    parsed = F.from_json(
        wrapped, "array<array<map<string,variant>>>", _STRICT_JSON_OPTIONS
    )
    objects = F.get("parsed", 0)
    has_sentinel = F.get(F.get("parsed", 1), 0)["end"] == sentinel
    all_non_null = F.forall(objects, lambda item: item.isNotNull())
    parsed_df = with_columns_no_pushdown(
        responses_df, parsed=parsed.cast("array<array<map<string,string>>>")
    )
    return with_columns_no_pushdown(
        parsed_df, objects=F.when(has_sentinel & all_non_null, objects)
    ).drop("parsed")


def _rejection_reason() -> Column:
    return (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") >= 400, "http_error")
        .when(F.col("objects").isNull(), "malformed")
        .when(F.size("objects") == 0, "empty")
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per JSON object, with typed sale fields and any extra fields.

    A response that yields no objects produces one row with its body in ``rejected_text`` and a
    ``reason``: ``no_answer``, ``http_error``, ``malformed`` or ``empty``.
    """
    validated_df = _with_parsed_objects(responses_df).select(
        "response_id",
        "objects",
        _rejection_reason().alias("reason"),
        F.when(_rejection_reason().isNotNull(), F.col("body")).alias("rejected_text"),
    )
    record = F.col("record")
    return validated_df.withColumn("record", F.explode_outer("objects")).select(
        "response_id",
        *parse_sale_fields(
            {name: record[name] for name in SOURCE_COLUMN_NAMES.values()}
        ),
        extra_fields_json(F.map_entries(record)).alias(EXTRA_FIELDS),
        "reason",
        "rejected_text",
    )


def audit_responses(responses_df: DataFrame) -> DataFrame:
    """Return the ``status``, record count and complete record count of each response."""
    is_accepted = F.col("reason").isNull()
    return (
        parse_responses(responses_df)
        .groupBy("response_id", F.coalesce("reason", F.lit("accepted")).alias("status"))
        .agg(
            F.count_if(is_accepted).alias("record_count"),
            F.count_if(is_accepted & is_complete()).alias("complete_count"),
        )
    )
