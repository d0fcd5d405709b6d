"""Jobs that load the raw table from CSV exports or the JSON feed."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import with_line_amount, get_valid_lines
from tillbook.operators.frames import union_all
from tillbook.schema import CLEAN_FIELDS, LINE_FIELDS, SALE_FIELDS
from tillbook.scratch import materialize, measured
from tillbook.sources.csv_exports import parse_exports
from tillbook.sources.csv_files import read_documents
from tillbook.sources.fetch import WEB_SCHEMES, fetch_responses
from tillbook.sources.json_feed import parse_responses
from tillbook.sources.store import Store
from tillbook.sources.tables import Table

_MIN_ROWS_PER_FILE = 50_000


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection reason, as raw lines."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "rejected_text")


def split_valid_and_rejected(
    parsed: DataFrame, source_col: str
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the valid raw lines and the rejects (``source_col``, reason, text)."""
    parsed, stats = measured(parsed, rows=F.count("*"))
    rejected = parsed.dropna(subset="reason").select(
        source_col, "reason", "rejected_text"
    )
    # Coalesce so that thousands of small inputs do not produce thousands of small files.
    lines = accepted(parsed).coalesce(stats["rows"] // _MIN_ROWS_PER_FILE + 1)
    return lines, rejected.hint("rebalance")


def _load(parsed: DataFrame, source_col: str, raw: Table, quarantine: Table) -> int:
    lines, rejected = split_valid_and_rejected(parsed, source_col)
    quarantine.replace(rejected)
    return raw.replace(lines, unless_empty=True)


def load_csv_exports(folder: str, raw: Table, quarantine: Table) -> int:
    """Overwrite ``raw`` with the records of the exports in ``folder`` and return the row count.

    Existing rows are kept if no records are valid. Rejected files and records go to ``quarantine``.
    """
    return _load(
        parse_exports(read_documents(raw.spark, folder)), "source_file", raw, quarantine
    )


def load_json_feed(responses: DataFrame, raw: Table, quarantine: Table) -> int:
    """Overwrite ``raw`` with the records of saved feed responses and return the row count.

    Existing rows are kept if no records are valid. Failed and malformed responses go to
    ``quarantine``.
    """
    return _load(parse_responses(responses), "response_id", raw, quarantine)


def fetch_feed(
    urls: DataFrame,
    responses_table: Table,
    timeout: float = 30.0,
    schemes: Collection[str] = WEB_SCHEMES,
) -> int:
    """Fetch each URL once and save all responses for loading, including failures with errors."""
    return responses_table.replace(fetch_responses(urls, timeout, schemes=schemes))


def load_feed_urls(
    urls: str | Sequence[str] | DataFrame,
    store: Store,
    timeout: float = 30.0,
    schemes: Collection[str] = WEB_SCHEMES,
) -> int:
    """Fetch each URL once, overwrite the raw table with the records, and return the row count.

    ``urls`` is a single URL, a list (assigned IDs from 1), or a DataFrame of ``response_id`` and
    ``url``. Existing rows are kept if there are no records. Each URL that yields no records is
    written to the ``addresses`` quarantine table with its ``reason`` and ``error``.
    """
    if not isinstance(urls, DataFrame):
        url_array = pa.array([urls] if isinstance(urls, str) else urls, pa.string())
        response_ids = pa.array(range(1, len(url_array) + 1), pa.int64())
        urls = store.spark.createDataFrame(
            pa.table({"response_id": response_ids, "url": url_array})
        )
    responses_table = store.table("answers")
    fetch_feed(urls, responses_table, timeout, schemes)
    responses = responses_table.read()
    lines, rejected = split_valid_and_rejected(
        parse_responses(responses), "response_id"
    )
    failures = responses.select("response_id", "url", "error").join(
        rejected, "response_id"
    )
    store.quarantine("addresses").replace(failures)
    return store.raw.replace(lines, unless_empty=True)


def combine_sources(
    documents: DataFrame, responses: DataFrame, target_table: Table
) -> int:
    """Clean CSV documents and feed responses into one table, deduplicating across both sources.

    The sources have different extra fields, so only the sale fields are compared. The ``in_csv``
    and ``in_feed`` flags record which sources contain each line.
    """
    sources = {
        "in_csv": parse_exports(documents),
        "in_feed": parse_responses(responses),
    }
    raw = union_all(
        accepted(parsed).select(*SALE_FIELDS, F.lit(name).alias("source"))
        for name, parsed in sources.items()
    )
    lines = (
        get_valid_lines(materialize(raw))
        .groupBy(*LINE_FIELDS)
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
    )
    return target_table.replace(with_line_amount(lines).select(*CLEAN_FIELDS, *sources))
